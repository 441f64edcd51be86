"""Sessionization and alerting on a live packet stream.

A session is published on its first packet and updated as more arrive. A late packet can change a session's
start time or merge two sessions; the superseded rows are then marked as ``withdrawn``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.features import get_feature
from flowwarden.operators import packets, scoring
from flowwarden.operators.packets import CONNECTION_KEYS, SESSION_COLUMNS
from flowwarden.operators.scoring import ServedModel
from flowwarden.sources.parts import PartTable
from flowwarden.sources.workspace import checkpoint_df
from flowwarden.streaming.minutes import MinuteSummaries, to_epoch_hour
from flowwarden.streaming.slots import PrefixPartitionedTable, get_partition_prefixes

# Must be at least one minute, so that all packets in a per-minute summary belong to the same session.
_IDLE_TIMEOUT_US = packets.IDLE_TIMEOUT_SECONDS * 1_000_000
_SESSION_KEY = [*CONNECTION_KEYS, "start_us"]

_REVISION_SCHEMA = (
    "src_ip string, src_port int, dst_ip string, dst_port int, ip_protocol int, start_us bigint, end_us bigint, "
    "withdrawn boolean"
)
_STORED_SESSION_SCHEMA = (
    f"{_REVISION_SCHEMA}, published_before boolean, features array<double>"
)
_STORED_ALERT_SCHEMA = (
    f"{_REVISION_SCHEMA}, packet_count bigint, version_id bigint, probability double"
)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with null-safe key equality. The leading hash condition only speeds up the join's sort."""
    key_aliases = {key: f"_{key}" for key in keys}
    conditions = [F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())]
    conditions += [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions).drop(
        *key_aliases.values()
    )


def _get_connection_time_ranges(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.groupBy(*CONNECTION_KEYS).agg(
        F.min("start_us").alias("from_us"), F.max("end_us").alias("to_us")
    )


class SessionTable:
    """Sessions built from a packet stream, stored under a single directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._minutes = MinuteSummaries(
            spark, folder, CONNECTION_KEYS, to_epoch_hour("minute_us")
        )
        self._sessions = PrefixPartitionedTable(
            spark, f"{folder}/sessions", _SESSION_KEY, to_epoch_hour("end_us")
        )

    def read(self) -> DataFrame:
        """Return the current sessions, including those that are still open."""
        sessions_df = self._sessions.read(_STORED_SESSION_SCHEMA)
        return (
            packets.with_session_times(sessions_df)
            .filter("NOT withdrawn")
            .select(*SESSION_COLUMNS, "features")
        )

    def absorb(self, batch: DataFrame, batch_name: str) -> DataFrame:
        """Ingest a batch of packets and return the inserted, updated and withdrawn sessions.

        Only sessions within the idle timeout of the batch are rebuilt, using the per-minute summaries for the
        hours they span. Sessions are partitioned by end hour, which never decreases on update, so partition
        pruning skips sessions that ended before the batch's first packet.
        """
        interval_cols = [*_SESSION_KEY, "end_us"]
        summaries_df = self._minutes.absorb(batch, batch_name)
        batch_intervals_df = summaries_df.select(interval_cols)

        candidate_prefixes = self._sessions.slots_from(
            get_partition_prefixes(
                batch_intervals_df, to_epoch_hour(f"(start_us - {_IDLE_TIMEOUT_US})")
            )
        )
        previous_df = self._sessions.revisions(
            _REVISION_SCHEMA, candidate_prefixes
        ).filter(F.col("batch") < batch_name)
        within_timeout = f"end_us >= from_us - {_IDLE_TIMEOUT_US} AND start_us <= to_us + {_IDLE_TIMEOUT_US}"
        matched_df = _null_safe_join(
            previous_df,
            _get_connection_time_ranges(batch_intervals_df),
            CONNECTION_KEYS,
        ).filter(within_timeout)
        stale_df = checkpoint_df(
            self._sessions.current(matched_df)
            .filter("NOT withdrawn")
            .select(interval_cols)
        )

        affected_df = batch_intervals_df.union(stale_df)
        summary_table = self._minutes.summaries
        hours_df = affected_df.select(
            F.explode(
                F.sequence(to_epoch_hour("start_us"), to_epoch_hour("end_us"))
            ).alias("hour")
        )
        stored_df = summary_table.revisions(
            summaries_df.schema, get_partition_prefixes(hours_df, F.col("hour"))
        )
        in_range_df = _null_safe_join(
            stored_df, _get_connection_time_ranges(affected_df), CONNECTION_KEYS
        ).filter("start_us BETWEEN from_us AND to_us")
        minutes_df = summary_table.current(in_range_df)
        rebuilt_df = packets.with_features(
            packets.merge_summaries(
                minutes_df, CONNECTION_KEYS, ["minute_us"], _IDLE_TIMEOUT_US
            )
        )

        combined_df = rebuilt_df.select(*interval_cols, "features").unionByName(
            stale_df, allowMissingColumns=True
        )
        changes_df = combined_df.groupBy(*_SESSION_KEY).agg(
            F.expr("max(end_us) AS end_us"),
            F.expr("first(features, true) AS features"),
            F.expr("count(features) = 0 AS withdrawn"),
            F.expr("count(features) < count(*) AS published_before"),
        )
        checkpointed_changes_df = checkpoint_df(changes_df)
        self._sessions.upsert(checkpointed_changes_df, batch_name)
        return checkpointed_changes_df


class AlertTable:
    """Alerts for streaming sessions that a model classifies as attacks, stored under a single directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._sessions = SessionTable(spark, folder)
        self._alerts = PartTable(
            spark, f"{folder}/alerts", _STORED_ALERT_SCHEMA, _SESSION_KEY
        )

    def read(self) -> DataFrame:
        """Return the active alerts, each covering an entire session."""
        return (
            packets.with_session_times(self._alerts.read())
            .filter("NOT withdrawn")
            .select(*SESSION_COLUMNS, "packet_count", "version_id", "probability")
        )

    def absorb(
        self, batch: DataFrame, batch_name: str, model: ServedModel | None
    ) -> None:
        """Score the sessions changed by a batch and upsert their alerts, withdrawing any now classified as benign."""
        scored_df = scoring.score(
            self._sessions.absorb(batch, batch_name), model, only_if="NOT withdrawn"
        ).withColumns(
            {
                "packet_count": get_feature("Total_Fwd_Packets").cast("bigint"),
                "withdrawn": F.expr("prediction IS DISTINCT FROM 1"),
            }
        )
        updates_df = scored_df.filter("published_before OR NOT withdrawn")
        self._alerts.upsert(
            updates_df.select(
                *_SESSION_KEY,
                "end_us",
                "withdrawn",
                "packet_count",
                "version_id",
                "probability",
            ),
            batch_name,
        )
        self._alerts.compact()
