"""A feature matrix with split assignments, materialized once and reused across fits."""

import logging
import math
import threading
from collections.abc import Callable, Sequence
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.scaling import Scaler
from flowwarden.schema import MODEL_FEATURES
from flowwarden.sources.workspace import checkpoint_df
from flowwarden.training import blocks
from flowwarden.training.algorithms import ALGORITHMS

MAX_FITS_AT_ONCE = 8
# Below this size, fit time is dominated by job launch overhead, which is lower in MLlib than in Python.
MIN_ROWS_FOR_BLOCKS = 100_000

_TASKS_PER_CORE = 3
_FIRST_TASK_ROWS = 2_500
_MAX_ROWS_PER_TASK = 1_000_000

log = logging.getLogger(__name__)


def choose_partition_count(rows: int) -> int:
    """Return the partition count for a fit. MLlib samples per partition, so this must not depend on cluster size.

    Every tree level and solver iteration is a Spark job. Partition count and size therefore grow together, until
    a partition reaches the maximum number of binned rows that fit in memory.
    """
    return max(
        math.isqrt(rows // _FIRST_TASK_ROWS), math.ceil(rows / _MAX_ROWS_PER_TASK), 1
    )


class TrainingSet:
    """A dataset with ``record_id``, ``features``, ``label``, ``is_attack`` and ``split_name`` columns."""

    def __init__(
        self, features_df: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
    ):
        self.spark = features_df.sparkSession
        self.feature_names = list(feature_names)
        # Checkpoint because nearly every pass reads the features, which Parquet would encode and decode per element.
        self.rows = checkpoint_df(features_df)
        counts = self.rows.groupBy("split_name", "is_attack").count().collect()
        self._counts = {(split, is_attack): count for split, is_attack, count in counts}
        self._shared: dict[tuple, Any] = {}
        self._preparing: dict[tuple, threading.Lock] = {}
        if not self.size("train"):
            log.error("there are no clean flows to train on")

    def size(self, *splits: str) -> int:
        return sum(
            count for (split, _), count in self._counts.items() if split in splits
        )

    def attacks(self, *splits: str) -> int:
        return sum(self._counts.get((split, 1), 0) for split in splits)

    def part(self, *splits: str) -> DataFrame:
        return self.rows.filter(F.col("split_name").isin(*splits))

    def suits_blocks(self, algorithm: str, *splits: str) -> bool:
        """Return whether the algorithm can fit on ``blocks`` and the splits are large enough and have both classes."""
        row_count = self.size(*splits)
        attack_count = self.attacks(*splits)
        return (
            bool(ALGORITHMS[algorithm].fit_on_blocks)
            and row_count >= MIN_ROWS_FOR_BLOCKS
            and 0 < attack_count < row_count
        )

    def fits_at_once(
        self, max_concurrency: int = MAX_FITS_AT_ONCE, algorithm: str | None = None
    ) -> int:
        """Return how many fits to run concurrently. This affects only scheduling, never the fitted models.

        Each fit caches a copy of the rows. Small fits leave cores idle between their many short jobs, so several
        run concurrently; a fit that saturates the cluster runs alone. Block-based fits need fewer tasks and far
        less memory. If ``algorithm`` is omitted, all supported algorithms are considered.
        """
        cores = self.spark.sparkContext.defaultParallelism
        rows = self.size("train")
        algorithm_names = [algorithm] if algorithm else list(ALGORITHMS)
        use_blocks = all(self.suits_blocks(name, "train") for name in algorithm_names)
        task_count = (
            blocks.choose_task_count(rows, cores)
            if use_blocks
            else choose_partition_count(rows)
        )
        tasks_per_core = (
            1
            if use_blocks
            and all(ALGORITHMS[name].long_passes for name in algorithm_names)
            else _TASKS_PER_CORE
        )
        return min(max(tasks_per_core * cores // task_count, 1), max_concurrency)

    def shared(self, key: tuple, factory: Callable[[], Any]) -> Any:
        """Return the cached value for ``key``, calling ``factory`` on a miss. Other keys are not blocked."""
        with self._preparing.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = factory()
            return self._shared[key]

    def for_fitting(self, *splits: str) -> DataFrame:
        """Return the given splits with deterministic ordering and partitioning, backed by a reliable checkpoint.

        MLlib samples rows by position, so this keeps a seeded fit reproducible, even if an executor is lost
        during the fit.
        """
        rows = self.part(*splits).select("record_id", "features", "is_attack")
        repartitioned_df = rows.repartition(
            choose_partition_count(self.size(*splits)), "record_id"
        )
        return self.shared(
            ("rows", splits),
            lambda: checkpoint_df(repartitioned_df.sortWithinPartitions("record_id")),
        )

    def for_measuring(self, *splits: str) -> DataFrame:
        """Return the given splits for evaluation, checkpointed once so search trials avoid scanning other splits."""
        return self.shared(
            ("apart", splits),
            lambda: checkpoint_df(self.part(*splits).select("features", "is_attack")),
        )

    def blocks(self, *splits: str) -> RDD:
        """Return the given splits as cached NumPy blocks, shared across fits."""
        return self.shared(
            ("blocks", splits),
            lambda: blocks.cache_blocks(self.for_fitting(*splits), self.size(*splits)),
        )

    def scaler(self, method: str, *splits: str) -> Scaler:
        """Return the scaler fitted on the given splits, shared across search trials."""
        return self.shared(
            ("scaler", method, splits),
            lambda: Scaler.fit(method, self.for_fitting(*splits)),
        )
