"""Event log queries for the security dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.jsontext import parse_members
from flowwarden.functions.numeric import is_finite

CARD_EVENTS = 200
FEED_EVENTS = 2000
CARD_INPUTS = ["event_id", "is_attack", "threat_probability", "synced"]
METRIC_PREFIX = "flow_"

_MAX_SCAN_TASKS = 4096


def latest(events_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` events with the highest IDs, without a full sort.

    Each task keeps only its top ``limit`` rows. Capping the number of tasks bounds the size of the final merge.
    """
    return events_df.coalesce(_MAX_SCAN_TASKS).orderBy(F.desc("event_id")).limit(limit)


def attack_count() -> Column:
    return F.expr("coalesce(sum(is_attack), 0) AS attacks")


def mean_threat_probability() -> Column:
    probability = F.col("threat_probability")
    return F.avg(F.when(is_finite(probability), probability)).alias(
        "mean_threat_probability"
    )


def summary_cards(events_df: DataFrame, *group_keys: str) -> DataFrame:
    """Compute summary card metrics, including attacks pending export, per group or across all events."""
    totals_df = events_df.groupBy(*group_keys).agg(
        F.expr("count(*) AS total_requests"),
        attack_count(),
        mean_threat_probability(),
        F.expr("count_if(synced) AS synced_count"),
        F.expr("count_if(is_attack = 1 AND NOT synced) AS pending_attacks"),
    )
    return totals_df.selectExpr(
        *group_keys,
        "total_requests",
        "attacks",
        "total_requests - attacks AS benign",
        "coalesce(try_divide(100D * attacks, total_requests), 0D) AS attack_rate_pct",
        "mean_threat_probability",
        "synced_count",
        "pending_attacks",
    )


def latest_summary_card(events_df: DataFrame, limit: int = CARD_EVENTS) -> DataFrame:
    """Compute the summary card for the latest events."""
    return summary_cards(latest(events_df.select(CARD_INPUTS), limit)).drop(
        "pending_attacks"
    )


def type_breakdown(events_df: DataFrame, limit: int = CARD_EVENTS) -> DataFrame:
    """Count the latest events by type, with each type's rank by count in ``place``."""
    latest_df = latest(events_df, limit).filter("event_type IS NOT NULL")
    counts_df = latest_df.groupBy("event_type").agg(F.count("*").alias("event_count"))
    return counts_df.withColumn(
        "place",
        F.row_number().over(Window.orderBy(F.desc("event_count"), "event_type")),
    )


def request_log(
    events_df: DataFrame,
    event_types: Sequence[str] | None = None,
    limit: int = FEED_EVENTS,
) -> DataFrame:
    """Select the latest events without their large detail columns, then filter by ``event_types`` if provided."""
    log_df = events_df.select(
        "event_id",
        "event_ts",
        "client_ip",
        "event_type",
        "status_code",
        "threat_probability",
        "is_attack",
        "synced",
    )
    return latest(log_df, limit).filter(
        F.lit(True) if event_types is None else F.col("event_type").isin(*event_types)
    )


def event_details(events_df: DataFrame, event_id: int | None) -> DataFrame:
    """Return one row for each header and flow metric of the given event."""
    matched_df = events_df.filter(F.col("event_id") == F.lit(event_id))
    sections_df = matched_df.unpivot(
        "event_id", ["headers", "flow_metrics"], "section", "document"
    )
    fields_df = sections_df.select(
        "event_id", "section", F.inline(parse_members(F.col("document")))
    )
    return fields_df.selectExpr(
        "event_id",
        "section",
        "key AS field_name",
        "text AS text_value",
        "number AS number_value",
    )


def flow_metric_rows(events_df: DataFrame) -> DataFrame:
    """Explode ``flow_metrics`` into one row per event and key, without assuming a fixed set of keys."""
    fields_df = events_df.select(
        "event_id", F.inline(parse_members(F.col("flow_metrics")))
    )
    return fields_df.selectExpr(
        "event_id", f"'{METRIC_PREFIX}' || key AS metric_name", "number AS metric_value"
    )
