"""Keyed streaming state stored as a partitioned Parquet table, so each batch reads only the partitions it needs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwarden.sources import files
from flowwarden.sources.tables import create_local_df

MAX_PARTITIONS_PER_WRITE = 24
MAX_PARTITIONS_PER_READ = 1024

_HEX_WIDTH = 16


def _to_sortable_hex(position: Column) -> Column:
    """Encode a signed integer as a fixed-width hex string that preserves its sort order."""
    return F.lpad(
        F.hex(F.zeroifnull(position).cast("long").bitwiseXOR(-(1 << 63))),
        _HEX_WIDTH,
        "0",
    )


def get_partition_prefixes(df: DataFrame, position: Column) -> set[str]:
    """Return one partition prefix per distinct position, or shorter prefixes if that would exceed the read limit."""
    encoded_df = df.select(_to_sortable_hex(position).alias("slot"))
    for prefix_len in range(_HEX_WIDTH, 0, -1):
        prefix_rows = (
            encoded_df.select(F.left("slot", F.lit(prefix_len)))
            .distinct()
            .take(MAX_PARTITIONS_PER_READ + 1)
        )
        if len(prefix_rows) <= MAX_PARTITIONS_PER_READ:
            break
    return {prefix for (prefix,) in prefix_rows}


@dataclass(frozen=True)
class PrefixPartitionedTable:
    """An append-only table keyed by ``key`` and partitioned by an integer ``position``, such as the hour.

    The ``slot`` partition column is a prefix of the hex-encoded position. A live batch writes one partition per
    position; a backfill spanning many positions writes fewer, coarser partitions. Each row is tagged with its
    batch name, and reads keep the latest row per key. A batch replayed after a restart writes identical rows, so
    nothing is ever rewritten or deleted. Batch names must sort in batch order; a small marker file records the
    last committed batch.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    position: Column

    @property
    def _record(self) -> str:
        return f"{self.path}/_last_batch"

    def last_batch(self) -> str:
        """Return the name of the last committed batch, or an empty string if there is none."""
        return (
            files.read_text(self.spark, self._record)
            if files.exists(self.spark, self._record)
            else ""
        )

    def upsert(
        self, df: DataFrame, batch_name: str, prefixes: Collection[str] | None = None
    ) -> None:
        """Append a batch's rows and commit it. Pass ``prefixes`` if the prefixes covering the rows are already known.

        Each task writes its own rows. Repartitioning by ``slot`` would skew a large batch onto a few tasks.
        """
        if batch_name == (last_committed := self.last_batch()):
            return
        if batch_name < last_committed:
            raise ValueError(
                f"{self.path} already holds {last_committed}, which would hide the rows of {batch_name}"
            )
        prefixes = (
            get_partition_prefixes(df, self.position) if prefixes is None else prefixes
        )
        if prefixes:
            prefix_len = min(map(len, prefixes))
            while (
                len({prefix[:prefix_len] for prefix in prefixes})
                > MAX_PARTITIONS_PER_WRITE
            ):
                prefix_len -= 1
            metadata_cols = {
                "batch": F.lit(batch_name),
                "slot": F.left(_to_sortable_hex(self.position), F.lit(prefix_len)),
            }
            df.withColumns(metadata_cols).write.partitionBy("slot").parquet(
                self.path, "append"
            )
        files.write_text(self.spark, self._record, batch_name)

    def slots_from(self, prefixes: Collection[str]) -> set[str]:
        """Return the stored partition prefixes that overlap or sort after the lowest given prefix."""
        stored_prefixes = (
            path.rpartition("=")[2]
            for path in files.glob_paths(self.spark, self.path, "slot=*")
        )
        return {
            prefix
            for prefix in stored_prefixes
            if prefixes and prefix >= min(prefixes)[: len(prefix)]
        }

    def revisions(
        self, schema: StructType | str, prefixes: Collection[str] = ("",)
    ) -> DataFrame:
        """Read the partitions overlapping ``prefixes``, including ``batch`` and any superseded or duplicate rows."""
        parent_prefixes = {
            prefix[:prefix_len]
            for prefix in prefixes
            for prefix_len in range(1, len(prefix))
        }
        pattern = ",".join([*parent_prefixes, *[f"{prefix}*" for prefix in prefixes]])
        partition_paths = (
            files.glob_paths(self.spark, self.path, f"slot={{{pattern}}}")
            if prefixes
            else []
        )
        empty_df = create_local_df(self.spark, [], schema).withColumn(
            "batch", F.lit("")
        )
        if not partition_paths:
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(
            *map(files.literal_path, partition_paths)
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Return a snapshot of the table as of the last committed batch, even during a concurrent write."""
        is_committed = F.col("batch") <= self.last_batch()
        return self.current(self.revisions(schema).filter(is_committed))

    def current(self, revisions_df: DataFrame) -> DataFrame:
        """Deduplicate ``revisions_df``, keeping the latest revision for each key."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return (
            revisions_df.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_age", "batch")
        )
