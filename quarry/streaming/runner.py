"""File-stream sources and an idempotent micro-batch sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 folder: bool = False) -> DataFrame:
    """Stream the Parquet files of one table.

    ``<data_dir>/<name>.parquet`` may be one file or a folder of part files;
    with ``folder=True`` every file under ``<data_dir>/<name>`` is a part of
    the stream (new files arriving later are picked up by later micro-batches).
    """
    schema = spark.read.parquet(table_path(data_dir, name) if not folder else f"{data_dir}/{name}").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if folder:
        return reader.parquet(f"{data_dir}/{name}")
    # A file stream takes a single file only by a pattern: the bracket makes the path one and matches just this table.
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and its per-batch output."""
    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = scratch_path(spark, f"stream-{name}")
        return cls(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def run_available(stream: DataFrame, run: StreamRun, output_mode: str, query_name: str | None = None) -> None:
    """Process everything available now, then stop; resumes from ``run.checkpoint``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(_batch_writer(run.output))
              .option("checkpointLocation", run.checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def latest_complete(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Result of a complete-mode job: the rows written by its last batch."""
    out = spark.read.parquet(run.output)
    last = out.select(F.max("batch_id")).scalar()
    return out.filter(F.col("batch_id") == last).drop("batch_id")


def latest_per_key(spark: SparkSession, run: StreamRun, keys: Sequence[str]) -> DataFrame:
    """Result of an update-mode job: each key's row from the last batch that updated it."""
    out = spark.read.parquet(run.output)
    cols = [c for c in out.columns if c != "batch_id"]
    packed = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col("batch_id"))
    agg = out.groupBy(*keys).agg(packed.alias("__r"))
    return agg.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols if c not in keys])
