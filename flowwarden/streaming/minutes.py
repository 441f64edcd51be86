"""Per-minute flow summaries, updated incrementally as packets arrive.

A late packet changes the inter-arrival times around it, so exact features require its neighbouring packets. A
watermark would drop late packets, and a packet list in the state store would put an entire flood into one value.
Instead, packets are stored in a table, and each micro-batch recomputes only the affected minutes of each flow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators import packets
from flowwarden.operators.joins import lookup
from flowwarden.sources.workspace import checkpoint_df
from flowwarden.streaming.slots import PrefixPartitionedTable, get_partition_prefixes

MINUTE_US = 60_000_000


def to_epoch_hour(micros_expr: str) -> Column:
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {60 * MINUTE_US})) DIV {60 * MINUTE_US}"
    )


class MinuteSummaries:
    """Maintains the ``summaries`` table: one packet summary per ``keys`` and ``minute_us`` (start of the minute).

    The table is partitioned by ``position``, which should be the expression that readers filter on.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], position: Column
    ):
        self._slice = [*keys, "minute_us"]
        self._packets = PrefixPartitionedTable(
            spark,
            f"{folder}/packets",
            ["capture_id", "frame_no"],
            to_epoch_hour("minute_us"),
        )
        self.summaries = PrefixPartitionedTable(
            spark, f"{folder}/minutes", self._slice, position
        )

    def absorb(self, batch: DataFrame, name: str) -> DataFrame:
        """Ingest a batch of packets and return the updated summaries. Reads are pruned to the batch's hours."""
        valid_df = packets.filter_valid_packets(batch).withColumn(
            "minute_us", F.expr(f"ts_us - pmod(ts_us, {MINUTE_US})")
        )
        # Joining on a hash is null-safe. A collision only causes an extra minute to be recomputed.
        incoming_df = valid_df.withColumn("slice_hash", F.xxhash64(*self._slice)).drop(
            "ts", "arrived_at", "protocol"
        )
        hour_prefixes = get_partition_prefixes(incoming_df, self._packets.position)
        self._packets.upsert(incoming_df, name, hour_prefixes)
        stored_df = self._packets.revisions(incoming_df.schema, hour_prefixes)
        affected_df = stored_df.filter(F.col("batch") == name)
        previous_df = stored_df.filter(F.col("batch") < name)
        if not previous_df.isEmpty():
            # The aggregation takes two passes, so checkpoint to avoid running the join twice.
            neighbours_df = lookup(
                previous_df,
                affected_df.select("slice_hash").distinct(),
                ["slice_hash"],
                "left_semi",
            )
            affected_df = affected_df.unionByName(checkpoint_df(neighbours_df))
        updated_df = checkpoint_df(packets.summarize(affected_df, self._slice))
        self.summaries.upsert(updated_df, name)
        return updated_df
