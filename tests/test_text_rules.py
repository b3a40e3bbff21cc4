"""Text and nesting rules on texts made up for the tests, with answers written by hand."""

from pyspark.sql import functions as F

from quarry.functions.text import html_links, sentences, strip_wiki_markup, wiki_link_targets
from quarry.operators.features import flatten_json_features
from quarry.sources.xml_rows import parse_vote_lines


def _value(spark, text, rule):
    return spark.createDataFrame([(text,)], "t string").select(rule(F.col("t"))).first()[0]


def test_templates_of_any_depth_go(spark):
    assert _value(spark, "a " + "{{x " * 9 + "}}" * 9 + "b {{open", strip_wiki_markup) == "a b {{open"


def test_links_inside_links(spark):
    text = "[[File:Pic.jpg|thumb [[Town#Old|the [[Inner]] town]]]] and [[ Plain ]] but [[open"
    assert _value(spark, text, strip_wiki_markup) == "thumb the Inner town and  Plain  but [[open"
    assert sorted(_value(spark, text, wiki_link_targets)) == ["File:Pic.jpg", "Inner", "Plain", "Town"]


def test_links_of_every_quoting(spark):
    text = """<a href="x?a='1'&amp;b">1</a><a title='a > b' href = ' y
'>2</a><a data-href="no" href=z>3</a><a data-href="no">4</a><abbr href="no">5</abbr>"""
    assert _value(spark, text, html_links) == ["x?a='1'&b", "y", "z"]


def test_sentences_have_no_space_at_their_ends(spark):
    assert _value(spark, "\n One two three.\n\tFour five six  ! No more", sentences) == ["One two three", "Four five six"]


def test_json_of_any_depth(spark):
    text = '{"a":' * 9 + '{"b}{":true}' + "}" * 9
    rows = flatten_json_features(spark.createDataFrame([(1, text), (2, None)], "id int, j string"), "id", "j").collect()
    assert [tuple(r) for r in rows] == [(1, "a_" * 9 + "b}{", 1.0)]


def test_bare_ampersand_is_not_well_formed(spark):
    line = '<row Id="1" PostId="2" VoteTypeId="2" CreationDate="2014-05-13T00:00:00.000" Note="a {} b" />'
    lines = spark.createDataFrame([(line.replace("{}", x),) for x in ("&amp;", "&#38;", "&", "&amp")], "line string")
    assert [r.is_valid for r in parse_vote_lines(lines).collect()] == [True, True, False, False]
