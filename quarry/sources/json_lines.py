"""Dumps of one JSON object per line, with the lines that are no such object set apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "_end_of_line"


@dataclass(frozen=True)
class LoadReport:
    """What became of a dump's lines: rows written, further lines with the key of such a row, and unreadable lines."""
    loaded: int
    repeated: int
    rejected: int


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str, key: str) -> DataFrame:
    """Lines of the files under ``path`` as (``file_name``, ``line``, ``record``); blank lines are skipped.

    ``record`` is null unless the line is exactly one complete JSON object with a
    ``key``.  Spark's parser stops after the first value of a text, so each line
    is parsed as a list together with an end mark: cut lines, several objects and
    trailing text then give anything but a list of two.  Fields that the schema
    doesn't name are ignored, and nested ones follow the schema's structs.
    """
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    marked = T.ArrayType(T.StructType([*fields.fields, T.StructField(END, T.BooleanType())]))
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    parsed = lines.where(F.col("line").rlike(r"\S")).withColumn(
        "parsed", F.from_json(F.concat(F.lit("["), "line", F.lit(f', {{"{END}": true}}]')), marked))
    whole = (F.size("parsed") == 2) & F.col("parsed")[1][END] & F.col("line").rlike(r"^\s*\{") & F.col("parsed")[0][key].isNotNull()
    record = F.struct(*(F.col("parsed")[0][f.name].alias(f.name) for f in fields.fields))
    return parsed.select("file_name", "line", F.when(whole, record).alias("record"))


def load_json_lines(lines: DataFrame, rows: DataFrame, key: str, table_path: str, rejected_path: str) -> LoadReport:
    """Write one row per ``key`` and the unreadable lines with their file names, and count both.

    ``rows`` are the typed rows of the readable ``lines``.  The table also tells in
    ``copies`` how many lines held the row, so that no further pass has to count them.
    """
    others = [c for c in rows.columns if c != key]
    (rows.groupBy(key).agg(F.min(F.struct(*others)).alias("row"), F.count("*").alias("copies"))
     .select(key, "row.*", "copies").write.parquet(table_path))
    lines.where("record is null").select("file_name", "line").write.parquet(rejected_path)
    read = lines.sparkSession.read
    found = read.parquet(table_path).agg(F.count("*").alias("rows"), F.coalesce(F.sum("copies"), F.lit(0)).alias("lines")).first()
    return LoadReport(found["rows"], found["lines"] - found["rows"], read.parquet(rejected_path).count())
