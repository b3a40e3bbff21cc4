"""Line-oriented XML dumps: one ``<row .../>`` element per line.

Dumps arrive as files where each data line holds a self-closing ``<row>``
element whose attributes are the record's fields.  Real dumps carry damage:
rows split over two lines, truncated rows and unquoted attributes.  The
parser here checks each line against the grammar of a complete element with
quoted attributes, types the wanted attributes, and sets aside the data lines
that fail, so they can be counted and inspected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A complete, self-closing element with only quoted attributes, '&' standing in entities alone.
ENTITY = r"&(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);"
VALUE = rf"""(?:"[^"<&]*(?:{ENTITY}[^"<&]*)*"|'[^'<&]*(?:{ENTITY}[^'<&]*)*')"""
ROW_ELEMENT = rf"""^\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_:.]*\s*=\s*{VALUE})*\s*/>\s*$"""
INTEGER = r"^-?[0-9]+$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Vote attributes: (attribute, output column, type, required)
VOTE_FIELDS = [("Id", "vote_id", "bigint", True), ("PostId", "post_id", "bigint", True),
               ("VoteTypeId", "vote_type_id", "int", True), ("UserId", "user_id", "bigint", False),
               ("BountyAmount", "bounty_amount", "int", False)]


def is_data_line(line: Column) -> Column:
    """A data line starts with '<row' after leading spaces."""
    return F.ltrim(line).startswith("<row")


ATTRIBUTE = r"""\s([A-Za-z_:][-A-Za-z0-9_:.]*)\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def attributes(line: Column) -> Column:
    """Map of attribute name to raw value, one regular-expression pass per capture group.

    A line naming an attribute twice is not well-formed XML: it gets a null
    map, and ``parse_vote_lines`` rejects it.
    """
    names = F.regexp_extract_all(line, F.lit(ATTRIBUTE), 1)
    dq = F.regexp_extract_all(line, F.lit(ATTRIBUTE), 2)
    sq = F.regexp_extract_all(line, F.lit(ATTRIBUTE), 3)
    values = F.zip_with(dq, sq, lambda a, b: F.when(a != "", a).otherwise(b))
    return F.when(F.size(names) == F.size(F.array_distinct(names)), F.map_from_arrays(names, values))


def _typed_int(raw: Column, typ: str) -> Column:
    return F.when(raw.rlike(INTEGER), raw.try_cast(typ))


def parse_vote_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify and parse vote dump lines.

    Adds ``is_data`` and ``is_valid`` flags and the typed vote columns (null on
    invalid lines).  A valid line is a complete element whose Id, PostId and
    VoteTypeId are integers, whose CreationDate is an ISO timestamp and whose
    optional UserId and BountyAmount are integers when present.
    """
    line = F.col(line_col)
    out = (lines.withColumn("is_data", is_data_line(line))
                .withColumn("__attrs", F.when(F.col("is_data"), attributes(line))))
    attrs = F.col("__attrs")
    cols = {}
    ok = line.rlike(ROW_ELEMENT) & attrs.isNotNull()
    for attr, name, typ, required in VOTE_FIELDS:
        raw = F.element_at(attrs, F.lit(attr))
        val = _typed_int(raw, typ)
        cols[name] = val
        ok = ok & (val.isNotNull() if required else (raw.isNull() | val.isNotNull()))
    date_raw = F.element_at(attrs, F.lit("CreationDate"))
    created = F.when(date_raw.rlike(ISO_TIMESTAMP),
                     F.try_to_timestamp(F.regexp_replace(date_raw, "T", " ")).cast("timestamp_ntz"))
    ok = ok & created.isNotNull()
    out = out.withColumn("is_valid", F.col("is_data") & F.coalesce(ok, F.lit(False)))
    for name, val in cols.items():
        out = out.withColumn(name, F.when(F.col("is_valid"), val))
    return out.withColumn("creation_date", F.when(F.col("is_valid"), created)).drop("__attrs")


VOTE_COLUMNS = ["vote_id", "post_id", "vote_type_id", "user_id", "bounty_amount", "creation_date"]


def valid_votes(lines: DataFrame) -> DataFrame:
    """One row per distinct vote Id among the valid lines (re-deliveries collapse)."""
    parsed = parse_vote_lines(lines).filter("is_valid").select(*VOTE_COLUMNS)
    return parsed.dropDuplicates(["vote_id"])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail to parse, with their file and line number."""
    return (parse_vote_lines(lines).filter(F.col("is_data") & ~F.col("is_valid"))
            .select("file_name", "line_no", "line"))


def line_counts(lines: DataFrame) -> DataFrame:
    """One row: data lines, rejected data lines, valid lines and non-data lines."""
    p = parse_vote_lines(lines)
    return p.agg(F.count_if("is_data").alias("data_lines"),
                 F.count_if(F.col("is_data") & ~F.col("is_valid")).alias("rejected"),
                 F.count_if("is_valid").alias("valid"),
                 F.count_if(~F.col("is_data")).alias("non_data"))


def read_xml_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Dump files as ``(file_name, line_no, line)`` with 1-based line numbers.

    Files are read whole so line numbers are exact; dumps are cut into chunk
    files of bounded size, so each file fits one task.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), "value")
    exploded = files.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
