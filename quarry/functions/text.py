"""Column expressions for text: tokenisers, entity decoding, HTML and wiki markup.

All of these run inside the JVM (regular expressions, built-in string
functions and the commons-text entity decoder that ships with Spark), so they
stay in whole-stage code generation or at least never leave the executor JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns (Java regular expressions).
WORD = r"[\p{L}\p{N}_]+"            # letters, digits and underscore
ALNUM = r"[\p{L}\p{N}]+"            # letters and digits
LETTERS_APOSTROPHE = r"[\p{L}']+"   # letters and apostrophes
TAG = r"<([^<>]+)>"                 # one tag of a '<a><b-c>' tag list


def tokens(col: Column | str, pattern: str = WORD, lower: bool = True) -> Column:
    """Array of the maximal runs of ``pattern`` in the text (empty for null text)."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.lower(c) if lower else c
    return F.coalesce(F.regexp_extract_all(c, F.lit(f"({pattern})"), 1), F.array().cast("array<string>"))


def tag_list(col: Column | str) -> Column:
    """Tags of a '<a><b-c>' string in order, case kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TAG), 1)


def unescape_html(col: Column) -> Column:
    """Decode HTML entities (named and numeric)."""
    return F.call_function("java_method", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeHtml4"), col)


def unescape_xml(col: Column) -> Column:
    """Decode the XML entities and numeric character references."""
    return F.call_function("java_method", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeXml"), col)


def trim_space(col: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


# The value of an <a> element's href with its quotes; other attributes and their values are passed over.
HREF = r"""(?is)<a(?:\s|\s(?:[^>"']|"[^"]*"|'[^']*')*?\s)href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
QUOTES = r"""^["']|["']$"""


def html_links(col: Column) -> Column:
    """``href`` values of ``<a>`` elements, quoted in either way or not at all, entities decoded and trimmed."""
    raw = F.regexp_extract_all(col, F.lit(HREF), 1)
    return F.transform(raw, lambda h: trim_space(unescape_html(F.regexp_replace(h, QUOTES, ""))))


def html_to_text(col: Column, drop_code: bool = True) -> Column:
    """Visible text of an HTML fragment: code blocks dropped, tags removed, entities decoded."""
    c = col
    if drop_code:
        c = F.regexp_replace(c, r"(?is)<pre\b[^>]*>.*?</pre\s*>", "")
        c = F.regexp_replace(c, r"(?is)<code\b[^>]*>.*?</code\s*>", "")
    c = F.regexp_replace(c, r"(?s)<[^>]*>", "")
    return unescape_html(c)


def sentences(col: Column, min_words: int = 3, word: str = ALNUM) -> Column:
    """Sentences of plain text, split at '.', '!' or '?' followed by white space or the end.

    The splitting mark is not part of the sentence.  Bracketed reference
    numbers such as ``[3]`` are dropped first; sentences are trimmed and kept
    when they hold at least ``min_words`` words.
    """
    c = F.regexp_replace(col, r"\[\d+\]", "")
    parts = F.split(c, r"[.!?](?=\s|$)")
    parts = F.transform(parts, trim_space)
    return F.filter(parts, lambda s: F.size(F.regexp_extract_all(s, F.lit(f"({word})"), 1)) >= min_words)


def nesting_depth(col: Column, opening: str, closing: str) -> Column:
    """How deep pairs of two literal marks are nested in a text, at most."""
    marks = F.regexp_extract_all(col, F.lit(f"{re.escape(opening)}|{re.escape(closing)}"), 0)

    def follow(state: Column, mark: Column) -> Column:
        now = F.greatest(F.lit(0), state["now"] + F.when(mark == opening, 1).otherwise(-1))
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    return F.aggregate(marks, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), follow, lambda state: state["most"])


def _replace_nested(col: Column, pattern: str, replacement: str, opening: str, closing: str) -> Column:
    """Replace the innermost matches first, as often as marks are nested."""
    passes = F.sequence(F.lit(0), nesting_depth(col, opening, closing))
    return F.aggregate(passes, col, lambda text, _: F.regexp_replace(text, pattern, replacement))


def strip_wiki_markup(col: Column) -> Column:
    """Plain text of wiki markup.

    Templates ``{{...}}`` go with their contents, however deeply nested;
    ``<ref>...</ref>`` goes with its contents; other tags go; ``[[Target|label]]``
    keeps the label and ``[[Target]]`` the target, links inside links first;
    ``[url label]`` keeps the label; bare URLs, heading '=' runs and ''' quotes go.
    """
    c = _replace_nested(col, TEMPLATE, "", "{{", "}}")
    for pattern, repl in WIKI_MARKUP_RULES:
        c = _replace_nested(c, LINK, repl, "[[", "]]") if pattern == LINK else F.regexp_replace(c, pattern, repl)
    return c


TEMPLATE = r"\{\{[^{}]*\}\}"  # one innermost {{template}}
LINK = r"\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]"  # one innermost [[Target|label]] or [[Target]]
LINK_TARGET = r"\[\[([^\[\]|#]*)[^\[\]]*\]\]"

# Markup removed after templates, in order: (pattern, replacement).
WIKI_MARKUP_RULES = [
    (r"(?is)<ref\b[^>]*/>", ""),                            # self-closing references
    (r"(?is)<ref\b[^>]*>.*?</ref\s*>", ""),                 # references with contents
    (r"(?s)<[^>]*>", ""),                                    # other tags
    (LINK, "$1"),                                            # the label, or else the target
    (r"\[(?:https?|ftp)://[^\s\]]*\s+([^\]]*)\]", "$1"),     # [url label] -> label
    (r"\[(?:https?|ftp)://[^\s\]]*\]", ""),                  # [url]
    (r"(?:https?|ftp)://[^\s\]<>]*", ""),                    # bare URLs
    (r"={2,}", ""),                                          # heading '=' runs
    (r"'{2,}", ""),                                          # bold and italic quotes
]


def wiki_link_targets(col: Column) -> Column:
    """Distinct internal link targets: the part of ``[[...]]`` before '|' or '#', trimmed.

    A link may hold other links, as picture captions do; all of them count.
    """
    def take_innermost(state: Column, _: Column) -> Column:
        found = F.regexp_extract_all(state["text"], F.lit(LINK_TARGET), 1)
        return F.struct(F.regexp_replace(state["text"], LINK_TARGET, "").alias("text"), F.concat(state["found"], found).alias("found"))

    nothing = F.struct(col.alias("text"), F.array().cast("array<string>").alias("found"))
    raw = F.aggregate(F.sequence(F.lit(0), nesting_depth(col, "[[", "]]")), nothing, take_innermost, lambda state: state["found"])
    return F.array_distinct(F.filter(F.transform(raw, lambda t: F.trim(t)), lambda t: t != ""))


def ngrams(arr: Column, n: int = 2, sep: str = " ") -> Column:
    """Adjacent n-grams of a token array joined by ``sep``."""
    idx = F.sequence(F.lit(0), F.size(arr) - n)
    grams = F.transform(idx, lambda i: F.array_join(F.slice(arr, i + 1, n), sep))
    return F.when(F.size(arr) >= n, grams).otherwise(F.array().cast("array<string>"))
