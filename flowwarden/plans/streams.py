"""Streaming jobs. Each processes the available input in micro-batches and returns its persisted output.

A job rerun with the same ``out_dir`` resumes from its checkpoint. If ``every`` is set to a trigger interval,
such as "30 seconds", the job keeps polling its source tables for new files instead of returning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowwarden.operators import requests, verdicts
from flowwarden.plans.serving import GATEWAY_COLUMNS
from flowwarden.sources import exports
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.models import SERVED_MODEL
from flowwarden.sources.workspace import resolve_output_folder
from flowwarden.streaming import dashboard, feeds, flows, gateway, sessions
from flowwarden.training.serving import open_models


def _read_stream(
    spark: SparkSession, data_dir: str, table: str, out_dir: str
) -> DataFrame:
    return feeds.read_table_stream(spark, data_dir, table, f"{out_dir}/feeds")


def _run(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, every: str | None
) -> None:
    feeds.start(spark, writer, out_dir, every).awaitTermination()


def stream_clean_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming flow records and write them to a deduplicated training table."""
    out_dir = resolve_output_folder(spark, "clean-stream", out_dir)
    _run(
        spark,
        flows.write_clean_stream(
            _read_stream(spark, data_dir, "flows", out_dir), f"{out_dir}/clean"
        ),
        out_dir,
        every,
    )
    return spark.read.schema(flows.CLEAN_SCHEMA).parquet(f"{out_dir}/clean")


def stream_session_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table with the 64 base features of every session in the packet stream."""
    out_dir = resolve_output_folder(spark, "session-stream", out_dir)
    session_table = sessions.SessionTable(spark, out_dir)
    _run(
        spark,
        feeds.foreach_named_batch(
            _read_stream(spark, data_dir, "packets", out_dir), session_table.absorb
        ),
        out_dir,
        every,
    )
    return session_table.read()


def stream_session_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Sessionize incoming packets, score the sessions with the champion model and maintain an alert table."""
    out_dir = resolve_output_folder(spark, "alert-stream", out_dir)
    alert_table = sessions.AlertTable(spark, out_dir)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        alert_table.absorb(
            batch_df,
            batch_name,
            open_models(spark, data_dir, project_dir).served(model_name),
        )

    _run(
        spark,
        feeds.foreach_named_batch(
            _read_stream(spark, data_dir, "packets", out_dir), process_batch
        ),
        out_dir,
        every,
    )
    return alert_table.read()


def stream_gateway_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Join the request and packet streams and log one verdict per request."""
    out_dir = resolve_output_folder(spark, "gateway-stream", out_dir)
    processor = gateway.Gateway(spark, out_dir)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        processor.absorb(
            batch_df,
            batch_name,
            open_models(spark, data_dir, project_dir).served(model_name),
        )

    combined_df = gateway.union_streams(
        *[
            _read_stream(spark, data_dir, table, out_dir)
            for table in ("gateway_requests", "packets")
        ]
    )
    _run(spark, feeds.foreach_named_batch(combined_df, process_batch), out_dir, every)
    return processor.event_log.read().select(GATEWAY_COLUMNS)


def stream_predict_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Score incoming JSON requests and log each once. The champion model is resolved for every micro-batch."""
    out_dir = resolve_output_folder(spark, "service-stream", out_dir)
    event_log = EventLog(spark, f"{out_dir}/event_log")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        scored_df = verdicts.score_requests(
            batch_df, open_models(spark, data_dir, project_dir).served(model_name)
        )
        event_log.append(
            verdicts.build_service_events(scored_df), batch_name, known_new=True
        )

    deduplicated_df = requests.deduplicate_requests(
        _read_stream(spark, data_dir, "predict_requests", out_dir)
    )
    _run(
        spark,
        feeds.foreach_named_batch(deduplicated_df, process_batch, stateful=True),
        out_dir,
        every,
    )
    return event_log.read().select(
        "request_id", "event_ts", "client_ip", *verdicts.VERDICT_COLUMNS, "synced"
    )


def stream_attack_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Export each micro-batch's unsynced attacks to dated CSV files exactly once, and return all exported rows."""
    out_dir = resolve_output_folder(spark, "export-stream", out_dir)
    export_dir = f"{out_dir}/exports"
    attacks_df = exports.filter_pending_events(
        _read_stream(spark, data_dir, "security_events", out_dir)
    )
    writer = feeds.foreach_named_batch(
        attacks_df,
        lambda batch_df, batch_name: exports.write_events(
            batch_df, export_dir, batch_name
        ),
    )
    _run(spark, writer, out_dir, every)
    return exports.read_exports(
        spark, exports.list_completed_exports(spark, export_dir)
    )


def stream_soc_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running counts of events and attacks per hour and event type."""
    out_dir = resolve_output_folder(spark, "counter-stream", out_dir)
    counters = dashboard.HourlyCounters(spark, out_dir)
    _run(
        spark,
        counters.follow(_read_stream(spark, data_dir, "security_events", out_dir)),
        out_dir,
        every,
    )
    return counters.read()


def stream_soc_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the summary card of the latest 200 events as new events arrive."""
    out_dir = resolve_output_folder(spark, "card-stream", out_dir)
    summary_card = dashboard.LiveSummaryCard(spark, out_dir)
    _run(
        spark,
        feeds.foreach_named_batch(
            _read_stream(spark, data_dir, "security_events", out_dir),
            summary_card.absorb,
        ),
        out_dir,
        every,
    )
    return summary_card.read()
