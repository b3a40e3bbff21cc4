"""People's names in short photo captions, as column expressions.

A caption lists people as "A, B and C"; couples sharing a last name appear
as "A and B Last".  The caption is cut at commas and at the word "and" into
segments; a leading title is dropped; a segment's name is its leading run of
capitalised words when that run has two or three words.  A lone first name
directly followed by "and" and a full name borrows that name's last word.
Names are written with each word capitalised and the rest in lower case.
Everything runs as Spark higher-order functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Titles dropped from the front of a segment (any case).
TITLES = ["Dr.", "Mr.", "Mrs.", "Ms.", "Mayor", "Senator", "Prof."]
MAX_CAPTION = 250
_TITLE_RE = r"^(?i)(?:" + "|".join(t.replace(".", r"\.") for t in TITLES) + r")(?:\s+|$)"
_AND_RE = r"(?i)\band\b"


def with_caption_names(df: DataFrame, caption: str = "caption", out_col: str = "names",
                       max_len: int = MAX_CAPTION) -> DataFrame:
    """Add ``out_col``: the distinct names found in each caption (empty over ``max_len`` characters).

    Built in small projection steps so each intermediate array is computed
    once per row rather than repeated inside later expressions.
    """
    text = F.trim(F.col(caption))

    def per_part(part):
        subs = F.split(part, _AND_RE)
        return F.transform(subs, lambda s, i: F.struct(
            F.trim(F.regexp_replace(F.trim(s), _TITLE_RE, "")).alias("seg"),
            (i < F.size(subs) - 1).alias("and_next")))

    def words_of(s):
        return F.struct(F.filter(F.split(s["seg"], r"\s+"), lambda w: w != "").alias("words"),
                        s["and_next"].alias("and_next"))

    def run_length(s):
        start = F.struct(F.lit(0).alias("n"), F.lit(True).alias("go"))

        def step(acc, w):
            more = acc["go"] & w.rlike(r"^\p{Lu}")
            return F.struct(F.when(more, acc["n"] + 1).otherwise(acc["n"]).alias("n"), more.alias("go"))

        return F.struct(s["words"].alias("words"), F.aggregate(s["words"], start, step)["n"].alias("n"),
                        s["and_next"].alias("and_next"))

    def with_run(s):
        return F.struct(F.slice(s["words"], 1, F.greatest(s["n"], F.lit(1))).alias("run"), s["n"].alias("n"),
                        (s["and_next"] & (F.size(s["words"]) == 1)).alias("and_next"))

    segs = F.col("__segs")

    def name_at(s, i):
        full = (s["n"] >= 2) & (s["n"] <= 3)
        nxt = F.element_at(segs, i + 2)
        # A first name alone before "and" borrows the next name's last word; "Ada smiles and ..." does not.
        borrowed = ((s["n"] == 1) & s["and_next"] & (i + 1 < F.size(segs))
                    & (nxt["n"] >= 2) & (nxt["n"] <= 3))
        return (F.when(full, F.initcap(F.array_join(s["run"], " ")))
                 .when(borrowed, F.initcap(F.concat_ws(" ", F.element_at(s["run"], 1), F.element_at(nxt["run"], -1)))))

    out = (df.withColumn("__text", text)
             .withColumn("__segs", F.flatten(F.transform(F.split("__text", ","), per_part)))
             .withColumn("__segs", F.transform("__segs", words_of))
             .withColumn("__segs", F.transform("__segs", run_length))
             .withColumn("__segs", F.transform("__segs", with_run)))
    names = F.array_distinct(F.filter(F.transform(segs, name_at), lambda x: x.isNotNull()))
    out = out.withColumn(out_col, F.when(F.length("__text") <= max_len, names)
                         .otherwise(F.array().cast("array<string>")))
    return out.drop("__text", "__segs")


def name_pairs(names: Column) -> Column:
    """Every unordered pair of distinct names as ``struct(name_a, name_b)`` with ``name_a < name_b``."""
    return F.flatten(F.transform(names, lambda a: F.transform(
        F.filter(names, lambda b: a < b), lambda b: F.struct(a.alias("name_a"), b.alias("name_b")))))
