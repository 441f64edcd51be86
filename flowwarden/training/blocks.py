"""Training data cached as NumPy blocks, for algorithms that make hundreds of passes over a large dataset.

Each pass aggregates a partition's blocks into a few arrays of sums whose size is independent of the row count.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators.scaling import Scaler
from flowwarden.workers import initialize_worker

# PySpark compresses serialised storage, so cache deserialised to avoid decompressing on every pass.
STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

_BLOCK_ROWS = 16_384
_MIN_TASK_ROWS = 80_000
_MAX_TASK_ROWS = 1_000_000
_MAX_RESULTS_AT_ONCE = 32

# Row-aligned arrays: features, ``is_attack`` labels and ``record_id`` hashes (the ``ticket`` column).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingBlocks:
    """Inputs for one block-based fit. ``cuts`` returns the candidate split thresholds for each scaled feature.

    ``first_bins`` caches the result of the first factory passed to it and returns it to all fits on these blocks.
    """

    spark: SparkSession
    blocks: RDD
    feature_count: int
    scaler: Scaler | None
    attack_weight: float
    total_weight: float
    cuts: Callable[[], Sequence[np.ndarray]]
    first_bins: Callable[[Callable[[], tuple]], tuple]

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-feature center and scale, or zeros and ones if there is no scaler."""
        if self.scaler:
            return np.array(self.scaler.center), np.array(self.scaler.scale)
        return np.zeros(self.feature_count), np.ones(self.feature_count)


class PrepickledFunction:
    """A function pickled once for reuse by thousands of jobs. Pickling it per job would block concurrent fits.

    The function is pickled at definition time, so its helpers must be defined before it.
    """

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args, **named):
        return self._function(*args, **named)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def choose_task_count(rows: int, cores: int) -> int:
    """Return a multiple of the core count, or fewer tasks if scheduling overhead would outweigh their work."""
    return max(
        min(
            round(rows / _MIN_TASK_ROWS),
            cores * math.ceil(rows / (cores * _MAX_TASK_ROWS)),
        ),
        1,
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    initialize_worker()
    for batch in batches:
        columns = batch["features"].flatten(), batch["is_attack"], batch["ticket"]
        yield pa.record_batch(
            [[column.to_numpy().tobytes()] for column in columns], batch.schema.names
        )


def cache_blocks(rows: DataFrame, row_count: int) -> RDD:
    """Convert a feature matrix with ``row_count`` rows to a cached RDD of NumPy blocks."""
    element_type = (
        "float" if dict(rows.dtypes)["features"] == "array<float>" else "double"
    )
    dtypes = np.float32 if element_type == "float" else np.float64, np.int8, np.uint32

    def concat_batches(batches: Sequence[Row]) -> Block:
        values, is_attack, row_hashes = (
            np.frombuffer(b"".join(buffers), dtype)
            for buffers, dtype in zip(zip(*batches), dtypes)
        )
        return values.reshape(len(row_hashes), -1), is_attack, row_hashes

    def build_blocks(batches: Iterator[Row]) -> Iterator[Block]:
        initialize_worker()
        pending = []
        for batch in batches:
            pending.append(batch)
            if (
                sum(len(pending_batch["is_attack"]) for pending_batch in pending)
                >= _BLOCK_ROWS
            ):
                yield concat_batches(pending)
                pending = []
        if pending:
            yield concat_batches(pending)

    typed_df = rows.select(
        F.col("features").cast(f"array<{element_type}>"),
        F.col("is_attack").cast("byte"),
        F.hash("record_id").alias("ticket"),
    )
    serialized_df = typed_df.mapInArrow(
        _serialize_batches, "features binary, is_attack binary, ticket binary"
    )
    task_count = choose_task_count(
        row_count, rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        serialized_df.coalesce(task_count)
        .rdd.mapPartitions(build_blocks)
        .persist(STORAGE)
    )


def _add_arrays(
    some: Sequence[np.ndarray], others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.add(left, right, dtype=np.float64) for left, right in zip(some, others)]


@PrepickledFunction
def _summarize_partition(
    summarize: Callable, _: int, blocks: Iterator
) -> list[Sequence[np.ndarray]]:
    initialize_worker()
    return [summarize(blocks)]


def add_up(
    blocks: RDD, summarize: Callable[[Iterator], Sequence[np.ndarray]]
) -> Sequence[np.ndarray]:
    """Apply ``summarize`` to each partition in a single pass and sum the resulting arrays element-wise."""
    partial_sums = blocks.mapPartitionsWithIndex(
        partial(_summarize_partition, summarize)
    )
    if blocks.getNumPartitions() > _MAX_RESULTS_AT_ONCE:
        return partial_sums.treeReduce(_add_arrays)
    return reduce(_add_arrays, partial_sums.collect())
