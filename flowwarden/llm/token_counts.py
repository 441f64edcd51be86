"""Count tokens per document in flat, unindexed token files."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.llm.splits import SPLIT_BYTES, FileSplits
from flowwarden.sources import files
from flowwarden.sources.workspace import stage

_BLOCK_SCHEMA = "file string, start long, ends array<long>, open_end long"


def _scan(
    blocks: Iterable[pa.RecordBatch], separator: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document ends as token offsets in the file. ``open_end`` marks an end with no separator."""
    for block in (block for batch in blocks for block in batch.to_pylist()):
        if block["file_bytes"] % dtype.itemsize:
            raise ValueError(
                f"{block['file']} ends in the middle of a {dtype.itemsize}-byte token"
            )
        filesystem, path = files.resolve_worker_path(block["file"])
        with filesystem.open_input_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(block["stop"] - block["start"], block["start"]), dtype
            )
        ends = np.flatnonzero(tokens == separator) + block["start"] // dtype.itemsize
        unterminated_end = None
        if block["stop"] == block["file_bytes"] and tokens[-1] != separator:
            unterminated_end = block["stop"] // dtype.itemsize
            ends = np.append(ends, unterminated_end)
        yield pa.record_batch(
            {
                "file": [block["file"]],
                "start": [block["start"]],
                "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
                "open_end": pa.array([unterminated_end], pa.int64()),
            }
        )


def document_lengths(
    spark: SparkSession,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Compute the token offset and token count of each document.

    Returns ``file``, ``document_no`` and ``first_token`` (both 0-based), ``n_tokens`` and ``terminated``.

    The files are raw arrays of token ids of a NumPy ``dtype``. Each document is followed by ``separator``, which is
    not counted. Tasks scan blocks of ``block_bytes`` for separators. A prefix scan over one summary row per block
    then computes the number of preceding documents and the end offset of the last one, so a document may span any
    number of blocks. Tokens are never shuffled.

    Two consecutive separators produce a document of 0 tokens. Tokens after a file's last separator form a document
    with ``terminated`` set to false. Documents are not deduplicated. Empty files and folders produce no rows; a
    file that ends mid-token raises an error.
    """
    token_dtype = np.dtype(dtype)
    splits = FileSplits(
        spark,
        folder,
        pattern,
        max(block_bytes // token_dtype.itemsize, 1) * token_dtype.itemsize,
    )
    blocks_df = stage(
        splits.ranges()
        .mapInArrow(
            partial(_scan, separator=separator, dtype=token_dtype), _BLOCK_SCHEMA
        )
        .filter("size(ends) > 0")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = blocks_df.selectExpr(
        "file", "start", "size(ends) AS documents", "element_at(ends, -1) AS last_end"
    ).select(
        "file",
        "start",
        F.zeroifnull(F.sum("documents").over(preceding_window)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    spans_expr = "transform(ends, (end, at) -> struct(coalesce(get(ends, at - 1), end_before) + 1 AS first, end))"
    return (
        blocks_df.join(offsets_df, ["file", "start"])
        .selectExpr(
            "file",
            "documents_before",
            "open_end",
            f"posexplode({spans_expr}) AS (at, span)",
        )
        .selectExpr(
            "file",
            "documents_before + at AS document_no",
            "span.first AS first_token",
            "span.end - span.first AS n_tokens",
            "span.end IS DISTINCT FROM open_end AS terminated",
        )
    )
