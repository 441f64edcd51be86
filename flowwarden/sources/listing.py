"""List files and read their lines on the executors to avoid per-file work on the driver.

Spark's built-in readers skip names starting with an underscore or a dot, return no rows for empty files, and cannot
distinguish a header from an identical later line. Flow meter and packet sniffer output includes all of these cases.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.sources import files
from flowwarden.sources.tables import create_local_df
from flowwarden.sources.workspace import checkpoint_df

SPLIT_BYTES = 32 << 20

_MIN_TASK_BYTES = 256 << 10
_MAX_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_FILES_PER_BATCH = 10_000


@contextmanager
def opened(path: str) -> Iterator[BinaryIO]:
    """Open a listed file as a buffered, seekable stream. Runs on an executor."""
    fs, fs_path = files.resolve_worker_path(path)
    with io.BufferedReader(fs.open_input_file(fs_path), 64 << 10) as stream:
        yield stream


def _list_file_batches(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for root in (root for batch in batches for root in batch["path"].to_pylist()):
        fs, fs_path = files.resolve_worker_path(root)
        entries = [fs.get_file_info(fs_path)]
        if not entries[0].is_file:
            entries = fs.get_file_info(
                pyarrow.fs.FileSelector(fs_path, recursive=recursive)
            )
        for file_batch in batched(
            (entry for entry in entries if entry.is_file), _FILES_PER_BATCH
        ):
            yield pa.record_batch(
                {
                    "path": [
                        root + entry.path.removeprefix(fs_path) for entry in file_batch
                    ],
                    "file_bytes": [entry.size for entry in file_batch],
                }
            )


def list_files(
    spark: SparkSession, paths: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Return a snapshot of ``path`` and ``file_bytes`` for the given files and all files in the given folders."""
    for path in paths:
        if not files.exists(spark, path):
            raise FileNotFoundError(f"{path} does not exist")
    roots_df = create_local_df(
        spark,
        [{"path": files.qualify_path(spark, path)} for path in paths],
        "path string",
    )
    return checkpoint_df(
        roots_df.mapInArrow(
            partial(_list_file_batches, recursive=recursive),
            "path string, file_bytes bigint",
        )
    )


def _read_split_lines(
    batches: Iterable[pa.RecordBatch], keep: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read the lines that begin in each split's byte range ``(start, stop]``, which always excludes the header."""
    for batch in batches:
        for index, split in enumerate(
            batch.select(["path", "start", "stop"]).to_pylist()
        ):
            with opened(split["path"]) as stream:
                stream.seek(split["start"])
                stream.readline()
                while (remaining_bytes := split["stop"] - stream.tell()) >= 0:
                    if not (
                        chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
                        + stream.readline()
                    ):
                        break
                    lines = [
                        line.removesuffix(b"\r")
                        for line in chunk.split(b"\n")
                        if line not in (b"", b"\r")
                    ]
                    passthrough_columns = {
                        name: pa.repeat(batch[name][index], len(lines)) for name in keep
                    }
                    yield pa.record_batch(
                        {**passthrough_columns, "line": pa.array(lines, pa.binary())}
                    )


def read_data_lines(listing_df: DataFrame, total_bytes: int, *keep: str) -> DataFrame:
    """Read each file's non-empty lines after the header as ``line``, along with the listing columns in ``keep``.

    A trailing carriage return is stripped, and invalid UTF-8 is replaced with U+FFFD. Large files are split.
    """
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_bytes / _MAX_TASK_BYTES),
        min(total_bytes // _MIN_TASK_BYTES + 1, parallelism),
    )
    splits_df = listing_df.withColumn(
        "start", F.explode(F.expr(f"sequence(0, file_bytes, {SPLIT_BYTES})"))
    ).select(
        *keep,
        "path",
        "start",
        F.least(F.col("start") + SPLIT_BYTES, "file_bytes").alias("stop"),
    )
    schema = listing_df.select(*keep, F.lit(b"").alias("line")).schema
    lines_df = splits_df.repartition(num_partitions).mapInArrow(
        partial(_read_split_lines, keep=keep), schema
    )
    return lines_df.withColumn("line", F.make_valid_utf8(F.col("line").cast("string")))
