"""Security dashboard metrics, updated incrementally as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowwarden.operators import dashboard
from flowwarden.sources.parts import PartTable
from flowwarden.streaming.feeds import foreach_named_batch


class HourlyCounters:
    """Event count, attack count and mean threat probability per hour and event type, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "window_start timestamp_ntz, event_type string, event_count bigint, attacks bigint, "
            "mean_threat_probability double"
        )
        self._counters = PartTable(
            spark, f"{folder}/counters", schema, key=["window_start", "event_type"]
        )

    def read(self) -> DataFrame:
        return self._counters.read()

    def follow(self, events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts the hourly aggregates.

        No watermark is used: late events must be counted, and the state is only one row per hour and event type.
        """
        counts_df = (
            events.filter("event_ts IS NOT NULL AND event_type IS NOT NULL")
            .groupBy(
                F.window("event_ts", "1 hour")["start"].alias("window_start"),
                "event_type",
            )
            .agg(
                F.count("*").alias("event_count"),
                dashboard.attack_count(),
                dashboard.mean_threat_probability(),
            )
        )
        return foreach_named_batch(counts_df, self._store, stateful=True).outputMode(
            "update"
        )

    def _store(self, updates_df: DataFrame, batch_name: str) -> None:
        self._counters.upsert(updates_df, batch_name)
        self._counters.compact()


class LiveSummaryCard:
    """Maintains the latest events and their summary card under one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, events: int = dashboard.CARD_EVENTS
    ):
        schema = (
            "event_id bigint, is_attack int, threat_probability double, synced boolean"
        )
        self._events = events
        self._latest = PartTable(spark, f"{folder}/latest_events", schema)
        self._card = PartTable(spark, f"{folder}/card")

    def read(self) -> DataFrame:
        return (
            self._card.read()
            if self._card.exists()
            else dashboard.latest_summary_card(self._latest.read())
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge a micro-batch with the stored events, keep the latest ones and refresh the card."""
        combined_df = self._latest.read().union(batch_df.select(dashboard.CARD_INPUTS))
        latest_df = self._latest.replace(
            dashboard.latest(combined_df, self._events), batch_name
        )
        self._card.replace(
            dashboard.latest_summary_card(latest_df, self._events), batch_name
        )
