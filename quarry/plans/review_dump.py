"""Loading the review dump: nested JSON lines into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.json_lines import LoadReport, load_json_lines, read_json_lines

REVIEW_FIELDS = "review_id string, business_id string, user_id string, stars int, date string, text string, votes struct<useful: int>"
REVIEW_COLUMNS = ["review_id", "business_id", "user_id", "stars", "review_date", "text", "useful"]


def typed_reviews(lines: DataFrame) -> DataFrame:
    """Typed rows of the readable lines; a date without a zone is taken as UTC, one that can't be read is null."""
    zoned = F.col("date").rlike(r"([Zz]|[+-]\d\d(:?\d\d)?)$") & F.col("date").contains(":")
    date = F.when(zoned, F.col("date")).otherwise(F.concat(F.when(F.col("date").contains(":"), F.col("date"))
                                                          .otherwise(F.concat("date", F.lit("T00:00:00"))), F.lit("Z")))
    return (lines.where("record is not null").select("record.*")
            .withColumn("review_date", date.try_cast("timestamp")).withColumn("useful", F.col("votes.useful")).select(REVIEW_COLUMNS))


def load_review_dump(spark: SparkSession, dump_path: str, out_path: str) -> LoadReport:
    """Load the dump's files (plain or compressed) into ``<out_path>/reviews``; unreadable lines go to ``<out_path>/rejected``."""
    lines = read_json_lines(spark, dump_path, REVIEW_FIELDS, "review_id")
    return load_json_lines(lines, typed_reviews(lines), "review_id", f"{out_path}/reviews", f"{out_path}/rejected")


def loaded_reviews(spark: SparkSession, out_path: str) -> DataFrame:
    """The typed table that ``load_review_dump`` wrote."""
    return spark.read.parquet(f"{out_path}/reviews").select(REVIEW_COLUMNS)
