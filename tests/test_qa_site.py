import pytest

from quarry.plans import qa_site as q
from quarry.sources import xml_rows
from tests.oracle import assert_matches_sql, duck

CASES = [
    (q.votes_xml_ingest, q.VOTES_XML_INGEST_SQL),
    (q.bad_xml, q.BAD_XML_SQL),
    (q.posts_load_checked, q.POSTS_LOAD_CHECKED_SQL),
    (q.upvote_percentage, q.UPVOTE_PERCENTAGE_SQL),
    (q.answer_percentage, q.ANSWER_PERCENTAGE_SQL),
    (q.post_counts, q.POST_COUNTS_SQL),
    (q.quick_answers, q.QUICK_ANSWERS_SQL),
    (q.quick_answer_intervals, q.QUICK_ANSWER_INTERVALS_SQL),
    (q.identify_veterans, q.IDENTIFY_VETERANS_SQL),
    (q.monthly_site_activity, q.MONTHLY_SITE_ACTIVITY_SQL),
    (q.post_score_describe, q.POST_SCORE_DESCRIBE_SQL),
    (q.view_count_quantiles, q.VIEW_COUNT_QUANTILES_SQL),
    (q.view_count_histogram, q.VIEW_COUNT_HISTOGRAM_SQL),
    (q.tag_counts, q.TAG_COUNTS_SQL),
    (q.post_links, q.POST_LINKS_SQL),
    (q.reputation_quantile, q.REPUTATION_QUANTILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def test_vote_line_grammar(spark):
    # Made-up dump lines covering each kind of damage.
    lines = [
        '  <row Id="1" PostId="7" VoteTypeId="2" CreationDate="2014-05-13T00:00:00.000" />',
        '  <row Id="2" PostId="7" VoteTypeId="5" UserId="9" CreationDate="2014-05-13T00:00:00.000" />',
        '  <row Id="3" PostId="7" VoteTypeId="2" ',                       # split row, first half
        '    CreationDate="2014-05-13T00:00:00.000" />',                  # continuation, not data
        '  <row Id="4" PostId="7" VoteTypeId="2',                         # truncated
        '  <row Id="5" PostId="7" VoteTypeId=2" CreationDate="2014-05-13T00:00:00.000" />',  # unquoted
        '  <row Id="6" PostId="x" VoteTypeId="2" CreationDate="2014-05-13T00:00:00.000" />',  # bad integer
        '  <row Id="7" PostId="7" VoteTypeId="8" BountyAmount="50" CreationDate="2014-05-13T00:00:00.000" />',
        '  <row Id="8" PostId="7" PostId="9" VoteTypeId="2" CreationDate="2014-05-13T00:00:00.000" />',  # repeated name
        '<?xml version="1.0" encoding="utf-8"?>', '<votes>', '</votes>',
    ]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    counts = xml_rows.line_counts(df).first()
    assert (counts.data_lines, counts.rejected, counts.valid, counts.non_data) == (8, 5, 3, 4)
    v = {r.vote_id: r for r in xml_rows.valid_votes(df).collect()}
    assert set(v) == {1, 2, 7}
    assert v[2].user_id == 9 and v[7].bounty_amount == 50 and v[1].user_id is None


def test_vote_files_and_rerun(spark, sf, tmp_out):
    raw = spark.read.parquet(sf + "/vote_rows.parquet")
    # Rebuild dump files from the lines, then read them back as files.
    import os
    os.makedirs(tmp_out + "/dump")
    for name, grp in raw.toPandas().sort_values(["file_name", "line_no"]).groupby("file_name"):
        with open(os.path.join(tmp_out, "dump", name), "w") as fh:
            fh.write("\n".join(grp.line))
    lines = xml_rows.read_xml_line_files(spark, tmp_out + "/dump")
    back = lines.join(raw.withColumnRenamed("line", "raw_line"), ["file_name", "line_no"])
    assert back.count() == raw.count()
    assert back.filter("line != raw_line").count() == 0
    first = q.write_votes(spark, lines, tmp_out + "/out").first()
    again = q.write_votes(spark, lines, tmp_out + "/out").first()
    assert first == again
    assert spark.read.parquet(tmp_out + "/out/votes").count() == q.votes_xml_ingest(spark, sf).count()
    assert spark.read.parquet(tmp_out + "/out/quarantine").count() == first.rejected


def test_approx_quantiles_within_rank_error(spark, sf):
    exact = q.view_count_quantiles(spark, sf).toPandas().set_index("p")
    approx = q.view_count_quantiles_approx(spark, sf).toPandas().set_index("p")
    views = duck(sf).execute("SELECT DISTINCT id, view_count FROM posts WHERE post_type_id = 1 AND view_count IS NOT NULL").df()
    n = len(views)
    import math
    for p in exact.index:
        v = approx.loc[p, "value"]
        lo = (views.view_count < v).sum() + 1
        hi = (views.view_count <= v).sum()
        target = math.ceil(p * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_checked_posts_written_by_year(spark, sf, tmp_out):
    stats = q.write_checked_posts(spark, sf, tmp_out + "/posts")
    assert stats["copies_removed"] >= 0 and stats["posts"] > 0
    assert "year" in spark.read.parquet(tmp_out + "/posts").columns


def test_sentences_known_case(spark):
    from pyspark.sql import functions as F
    from quarry.functions.text import html_to_text, sentences
    # A made-up post body.
    body = "<p>One two three. Too short! Is this the [3] end?</p><pre><code>x = 1. y = 2. z = 3.</code></pre>"
    df = spark.createDataFrame([(body,)], "body string")
    got = df.select(sentences(html_to_text(F.col("body")))).first()[0]
    assert got == ["One two three", "Is this the  end"]
