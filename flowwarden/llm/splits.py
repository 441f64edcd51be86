"""Split a folder's files into byte ranges so that large binary files can be read in parallel."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.sources import files
from flowwarden.sources.workspace import stage

SPLIT_BYTES = 16 << 20

_BYTES_PER_TASK = 128 << 20


class FileSplits:
    """Byte ranges ``[start, stop)`` of the non-empty files under a folder whose names match a glob pattern."""

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str, split_bytes: int
    ):
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter=pattern, recursiveFileLookup=True
        )
        files_df = reader.load(files.literal_path(folder)).selectExpr(
            "path AS file", "length AS file_bytes"
        )
        self.files = stage(files_df.filter("file_bytes > 0"))
        self.split_bytes = split_bytes
        total_bytes, max_file_bytes = self.files.agg(
            F.sum("file_bytes"), F.max("file_bytes")
        ).first()
        self.most_per_file = math.ceil((max_file_bytes or 1) / split_bytes)
        self.tasks = max(
            math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
            2 * spark.sparkContext.defaultParallelism,
        )

    def ranges(self) -> DataFrame:
        """Return one row per split with ``file``, ``file_bytes``, ``start`` and ``stop``."""
        starts_df = self.files.withColumn(
            "start",
            F.explode(F.expr(f"sequence(0, file_bytes - 1, {self.split_bytes})")),
        )
        return self.dealt(
            starts_df.withColumn(
                "stop", F.least(F.col("start") + self.split_bytes, "file_bytes")
            )
        )

    def dealt(self, splits: DataFrame) -> DataFrame:
        """Repartition a DataFrame with one row per split, using a partition count based on the total file size."""
        return splits.repartition(self.tasks, "file", "start")
