"""Token sequences in files of length-delimited binary records, with an offset index.

A record is: the payload's length (8 bytes, little-endian), the masked checksum
of those 8 bytes (4), the payload, and its masked checksum (4).  The payload is
one byte, the width of an id (2 or 4), followed by the ids, little-endian.  The
checksum is CRC-32, rotated right by 15 bits plus a constant, so that a checksum
over bytes that hold checksums stays useful.  The index, a Parquet table, has the
file, offset and length of each record, so records can be read in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokenizer_files import RUN_BYTES, id_encoder
from quarry.llm.words import text_slices
from quarry.session import scratch_path
from quarry.sources.tables import read_table

INDEX = "doc_id long, file string, offset long, n_bytes long, n_tokens long, start_in_file long"
HEAD, HEAD_SIZE = "<QI", 12


def masked_checksum(data: bytes) -> int:
    """CRC-32 of the data, rotated and shifted by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One sequence as a record."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return length + masked_checksum(length).to_bytes(4, "little") + payload + masked_checksum(payload).to_bytes(4, "little")


def unframe(record: bytes) -> np.ndarray:
    """The ids of one record; an error if a checksum or the length does not agree."""
    length, check = struct.unpack_from(HEAD, record)
    payload = record[HEAD_SIZE:HEAD_SIZE + length]
    if (masked_checksum(record[:8]) != check or len(record) != HEAD_SIZE + length + 4
            or masked_checksum(payload) != int.from_bytes(record[-4:], "little")):
        raise ValueError("damaged record")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4")


def write_sequences(sequences: DataFrame, folder: str, column: str = "ids",
                    encode: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """Write ids (binary, 32-bit) in the rows' order under ``folder``; return the index, also kept there.

    With ``encode`` the column holds what that function turns into ids.  It runs
    in the process that writes, so ids need no second one and no way through the JVM.

    Every attempt of a task writes a file of its own and only the index names
    files, so a task that is run again leaves no wrong record.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"records-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:8]}.bin"
        offset = start = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                sizes, counts = [], []
                for ids in (i for run in text_slices(batch[column], RUN_BYTES) for i in (encode(run) if encode else run)):
                    sequence = np.frombuffer(ids.as_py(), "<u4")
                    record = frame(sequence)
                    out.write(record)
                    sizes.append(len(record))
                    counts.append(len(sequence))
                ends, totals = offset + np.cumsum(sizes, dtype=np.int64), start + np.cumsum(counts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([name] * len(sizes), pa.string()), pa.array(ends - sizes), pa.array(sizes, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(totals - counts)],
                    ["doc_id", "file", "offset", "n_bytes", "n_tokens", "start_in_file"])
                if sizes:
                    offset, start = int(ends[-1]), int(totals[-1])

    sequences.select("doc_id", column).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(sequences.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``: the tokens of all records before this one.

    Only a table with a row per file is summed in order.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return (index.join(F.broadcast(files), "file")
            .withColumn("start", F.col("file_start") + F.col("start_in_file")).drop("file_start", "start_in_file"))


def read_sequences(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the rows of an index name, in the rows' order, checking every checksum; adds ``ids``."""
    columns = ["doc_id", "start", "n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                ids = []
                for file, offset, size in zip(*(part[c].to_pylist() for c in ("file", "offset", "n_bytes")), strict=True):
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    ids.append(unframe(source.read_at(size, offset)).tobytes())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), pa.array(ids, pa.binary())], [*columns, "ids"])

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, each ended by id 0, to record files, and describe what the files hold.

    A null or empty text is a record with the end id alone.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_path(spark, "records")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_sequences(ordered, folder, "text", id_encoder(path, True, 0))
    index = read_index(spark, folder).repartition("file").sortWithinPartitions("file", "offset")
    return read_sequences(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
