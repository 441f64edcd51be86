"""Jobs on the security event log: dashboard views and CSV exports.

The views read the ``security_events`` table by default. If ``event_log`` is set, they read the log at that path,
which the serving jobs write and the exports update with sync status.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators import dashboard
from flowwarden.operators.verdicts import GATEWAY_ATTACKS
from flowwarden.plans.periods import SECOND_EXPORT_START_DATE, is_before
from flowwarden.sources import exports
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def _events(
    spark: SparkSession,
    data_dir: str,
    event_log: str | None = None,
    latest: int | None = None,
) -> DataFrame:
    if event_log is None:
        return read_table(spark, data_dir, "security_events")
    return (
        EventLog(spark, event_log).read()
        if latest is None
        else EventLog(spark, event_log).latest(latest)
    )


def soc_summary(
    spark: SparkSession,
    data_dir: str,
    events: int = dashboard.CARD_EVENTS,
    event_log: str | None = None,
) -> DataFrame:
    """Compute the dashboard's summary card over the latest events."""
    return dashboard.latest_summary_card(
        _events(spark, data_dir, event_log, events), events
    )


def soc_daily_summary(
    spark: SparkSession, data_dir: str, event_log: str | None = None
) -> DataFrame:
    """Compute the summary card for each day in the log, including the number of attacks pending export."""
    events_df = _events(spark, data_dir, event_log).withColumn(
        "event_date", F.col("event_ts").cast("date")
    )
    return dashboard.summary_cards(events_df, "event_date")


def soc_type_breakdown(
    spark: SparkSession,
    data_dir: str,
    events: int = dashboard.CARD_EVENTS,
    event_log: str | None = None,
) -> DataFrame:
    """Count the latest events by type, most frequent first."""
    return dashboard.type_breakdown(_events(spark, data_dir, event_log, events), events)


def soc_threat_feed(
    spark: SparkSession,
    data_dir: str,
    events: int = dashboard.FEED_EVENTS,
    event_types: Sequence[str] = GATEWAY_ATTACKS,
    event_log: str | None = None,
) -> DataFrame:
    """Filter the latest events by ``event_types``, by default the gateway's attack types."""
    return dashboard.request_log(
        _events(spark, data_dir, event_log, events), event_types, events
    )


def inspect_event(
    spark: SparkSession,
    data_dir: str,
    event_id: int | None = None,
    event_log: str | None = None,
) -> DataFrame:
    """Return the headers and flow metrics of one event, by default the latest attack."""
    events_df = _events(spark, data_dir, event_log)
    if event_id is None:
        event_id = events_df.filter("is_attack = 1").agg(F.max("event_id")).first()[0]
    return dashboard.event_details(events_df, event_id)


def flatten_flow_metrics(
    spark: SparkSession, data_dir: str, event_log: str | None = None
) -> DataFrame:
    """Explode each event's flow metrics into one name-value row per metric."""
    return dashboard.flow_metric_rows(_events(spark, data_dir, event_log))


def export_attack_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include_synced: bool = False,
    include_benign: bool = False,
) -> DataFrame:
    """Export unsynced attacks to dated CSV files, mark them as synced in a copy of the log, and read them back.

    Reruns with the same ``out_dir`` are incremental: they export exactly the attacks added since the last run.
    """
    out_dir = resolve_output_folder(spark, "export", out_dir)
    event_log = EventLog(spark, f"{out_dir}/event_log").adopt(_events(spark, data_dir))
    export = exports.export_pending_events(
        event_log, f"{out_dir}/exports", include_synced, include_benign
    )
    log.info("exported %d events to %s", export.event_count, export.folder)
    return exports.read_exports(spark, [export])


def export_all_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill: export the whole log, benign and synced events included, and read it back."""
    return export_attack_events(
        spark, data_dir, out_dir, include_synced=True, include_benign=True
    )


def mark_events_synced(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundary: str = SECOND_EXPORT_START_DATE,
) -> DataFrame:
    """Ingest and export events in two batches split at ``boundary``; return their sync status and export run.

    A final run confirms that nothing is left to export.
    """
    out_dir = resolve_output_folder(spark, "export", out_dir)
    events_df = _events(spark, data_dir)
    in_first_batch = is_before("event_ts", boundary)
    event_log = EventLog(spark, f"{out_dir}/event_log")
    export_dir = f"{out_dir}/exports"
    exports.export_pending_events(
        event_log.adopt(events_df.filter(in_first_batch)), export_dir
    )
    exports.export_pending_events(
        event_log.adopt(events_df.filter(~in_first_batch)), export_dir, first_run=2
    )
    log.info(
        "%d events were left to export",
        exports.export_pending_events(event_log, export_dir).event_count,
    )
    return event_log.read().select("event_id", "synced", "export_run")
