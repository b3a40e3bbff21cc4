"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each is written as Parquet to the shared
checkpoint folder and read again by the next, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.line_dedup import drop_shared_lines
from quarry.llm.near_duplicates import keep_one_of_each
from quarry.llm.packing import pack_documents
from quarry.llm.quality_rules import filter_documents
from quarry.llm.secret_scan import redact_documents
from quarry.llm.staged import staged
from quarry.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after a change of texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the newest quality policy rejects go."""
    return filter_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that three or more documents share stay in the latest of them only."""
    return _measured(drop_shared_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents alike in 0.8 of their five-word shingles, the first stays."""
    return keep_one_of_each(docs, words=5, percent=80)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in texts are replaced by a note; no document goes."""
    return _measured(redact_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
