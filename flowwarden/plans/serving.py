"""Jobs that score traffic with the champion model and log the verdicts.

The champion is loaded from the registry tables in ``data_dir`` or, if ``project_dir`` is given, from that training
project, so a retrained model is served as soon as it is promoted.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.features import get_feature, from_base_columns
from flowwarden.operators import dashboard, requests, scoring, verdicts
from flowwarden.operators.aliases import CHALLENGER
from flowwarden.operators.scoring import ServedModel
from flowwarden.plans.periods import NEW_TRAFFIC_START_DATE, is_before
from flowwarden.plans.traffic import capture_flow_features
from flowwarden.session import run_concurrently
from flowwarden.sources import exports, pcap
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.models import SERVED_MODEL
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import has_table, create_local_df, read_table
from flowwarden.sources.workspace import resolve_output_folder, stage
from flowwarden.training.serving import open_models

GATEWAY_COLUMNS = ["request_id", "client_ip", "user_agent", *verdicts.VERDICT_COLUMNS]

_SCORE = ["version_id", "probability", "prediction"]

log = logging.getLogger(__name__)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.deduplicate_requests(
        read_table(spark, data_dir, "predict_requests")
    )


def _stage_gateway_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate gateway requests and stage them, since scoring and reconciliation take several passes."""
    return stage(
        requests.deduplicate_requests(
            read_table(spark, data_dir, "gateway_requests").select(
                verdicts.GATEWAY_INPUT_COLUMNS
            )
        )
    )


def _sync_event_log(spark: SparkSession, data_dir: str, out_dir: str) -> EventLog:
    """Return the working copy of the event log, synced with ``security_events`` if that table exists."""
    event_log = EventLog(spark, f"{out_dir}/event_log")
    if has_table(spark, data_dir, "security_events"):
        event_log.adopt(read_table(spark, data_dir, "security_events"))
    return event_log


def _build_verdict_events(
    spark: SparkSession, data_dir: str, model: ServedModel | None
) -> DataFrame:
    gateway_events = verdicts.build_gateway_events(
        _stage_gateway_requests(spark, data_dir),
        capture_flow_features(spark, data_dir),
        model,
    )
    return gateway_events.union(
        verdicts.build_service_events(
            verdicts.score_requests(_requests(spark, data_dir), model)
        )
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the features supplied in each valid scoring request to the 71 model features in canonical order."""
    return (
        requests.parse(_requests(spark, data_dir))
        .filter("valid")
        .select("request_id", "features")
    )


def score_flows(
    spark: SparkSession,
    data_dir: str,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Score every flow record with the champion and its threshold. Return no rows if either is missing."""
    champion = open_models(spark, data_dir, project_dir).served(model_name)
    scored = scoring.score(
        read_table(spark, data_dir, "flows"), champion, from_base_columns
    )
    return scored.filter(F.lit(champion is not None)).select("record_id", *_SCORE)


def shadow_score_challenger(
    spark: SparkSession,
    data_dir: str,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Score the same flows with the champion and challenger and count their disagreements per label."""
    store = open_models(spark, data_dir, project_dir)
    champion = store.served(model_name)
    challenger = store.served(model_name, CHALLENGER)
    return scoring.shadow_comparison(
        read_table(spark, data_dir, "flows"), champion, challenger, from_base_columns
    )


def score_with_model_reload(
    spark: SparkSession,
    data_dir: str,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Score each request with the champion active when it was received, or return status 503 if there was none."""
    champion_history = open_models(spark, data_dir, project_dir).reigns(model_name)
    scored = scoring.score_as_of(
        requests.parse(_requests(spark, data_dir)).filter("valid"),
        "received_at",
        champion_history,
    )
    status_expr = "IF(version_id IS NULL, 503, 200) AS status_code"
    return scored.selectExpr(
        "request_id",
        status_expr,
        "version_id",
        "threshold",
        "probability",
        "prediction",
    )


def score_pcap_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    capture_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Extract one flow from each capture file, save it as a JSON scoring request, and score it.

    Files are read from ``capture_dir`` if given, otherwise from the ``pcap_files`` table.
    """
    captures = (
        pcap.read_folder(spark, capture_dir)
        if capture_dir
        else read_table(spark, data_dir, "pcap_files")
    )
    flows = stage(pcap.extract_file_flows(captures))
    payloads = flows.filter("status = 'ok'").join(
        captures.select("file_id", "file_name"), "file_id"
    )
    payloads = payloads.select(
        "file_id",
        "file_name",
        requests.to_feature_map(F.col("features")).alias("features"),
    )
    PartTable(
        spark,
        f"{resolve_output_folder(spark, 'probe', out_dir)}/requests",
        format="json",
    ).replace(payloads)

    output_features = (
        "Destination_Port",
        "Flow_Duration",
        "Total_Fwd_Packets",
        "Flow_Bytes_s",
    )
    enriched_flows = flows.withColumns(
        {name.lower(): get_feature(name) for name in output_features}
    )
    champion = open_models(spark, data_dir, project_dir).served(model_name)
    scored = scoring.score(enriched_flows, champion, only_if="status = 'ok'")
    return scored.select("file_id", "status", *map(str.lower, output_features), *_SCORE)


def gateway_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Score each request's packets, apply the header rules, allow or block the request, and log the event.

    Requests with no matching packets get no verdict and are written to ``out_dir/unmatched_requests``.
    """
    out_dir = resolve_output_folder(spark, "gateway", out_dir)
    event_log = EventLog(spark, f"{out_dir}/event_log")
    champion, gateway_requests, flows = run_concurrently(
        spark,
        lambda: open_models(spark, data_dir, project_dir).served(model_name),
        lambda: _stage_gateway_requests(spark, data_dir),
        lambda: capture_flow_features(spark, data_dir),
    )
    event_log.append(verdicts.build_gateway_events(gateway_requests, flows, champion))
    logged_events = event_log.read().filter("producer = 'gateway'")

    unmatched_requests = gateway_requests.select("request_id", "capture_id").join(
        logged_events, "request_id", "left_anti"
    )
    if (
        unmatched_count := PartTable(spark, f"{out_dir}/unmatched_requests")
        .replace(unmatched_requests)
        .count()
    ):
        log.warning(
            "%d requests got no verdict; see %s/unmatched_requests",
            unmatched_count,
            out_dir,
        )
    return logged_events.select(GATEWAY_COLUMNS)


def score_predict_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Validate JSON requests, score the valid ones with the champion, and log one event per scored request."""
    champion = open_models(spark, data_dir, project_dir).served(model_name)
    scored = stage(verdicts.score_requests(_requests(spark, data_dir), champion))
    event_log = EventLog(
        spark, f"{resolve_output_folder(spark, 'service', out_dir)}/event_log"
    )
    event_log.append(verdicts.build_service_events(scored))
    return scored.select("request_id", "valid", *_SCORE, "event_type")


def log_security_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
) -> DataFrame:
    """Append gateway and scoring service verdicts to a copy of the event table and return the stored rows."""
    champion = open_models(spark, data_dir, project_dir).served(model_name)
    event_log = _sync_event_log(
        spark, data_dir, resolve_output_folder(spark, "events", out_dir)
    )
    event_log.append(_build_verdict_events(spark, data_dir, champion))
    return (
        event_log.read()
        .filter("producer IS NOT NULL")
        .select(
            *verdicts.REQUEST_KEY,
            "event_id",
            "event_ts",
            "client_ip",
            *verdicts.VERDICT_COLUMNS,
            "headers",
            "flow_metrics",
            "synced",
        )
    )


def serve_export_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    project_dir: str | None = None,
    boundary: str = NEW_TRAFFIC_START_DATE,
    events: int = dashboard.CARD_EVENTS,
    event_types: Sequence[str] = (verdicts.MALICIOUS, verdicts.REST_ATTACK),
) -> DataFrame:
    """Log gateway and scoring service verdicts to one event log, export attacks, and compute dashboard metrics.

    Requests are processed in two batches: those before ``boundary``, then the rest. The result has one metrics
    snapshot after each append and each export. Reruns with the same ``out_dir`` process only new data.
    """
    out_dir = resolve_output_folder(spark, "serving", out_dir)
    event_log = _sync_event_log(spark, data_dir, out_dir)
    export_dir = f"{out_dir}/exports"
    verdict_events = stage(
        _build_verdict_events(
            spark,
            data_dir,
            open_models(spark, data_dir, project_dir).served(model_name),
        )
    )

    def collect_metrics() -> dict:
        latest_events = event_log.latest(events)
        overall_summary, latest_summary, feed_count, exported_count = run_concurrently(
            spark,
            dashboard.summary_cards(event_log.read()).first,
            dashboard.latest_summary_card(latest_events, events).first,
            dashboard.request_log(latest_events, event_types, events).count,
            exports.read_exports(
                spark, exports.list_completed_exports(spark, export_dir)
            ).count,
        )
        totals = {
            "log_events": overall_summary["total_requests"],
            "pending_attacks": overall_summary["pending_attacks"],
        }
        return {
            **totals,
            **latest_summary.asDict(),
            "feed_events": feed_count,
            "exported_events": exported_count,
        }

    snapshots = []
    for round_no, period_filter in enumerate(
        [is_before("event_ts", boundary), ~is_before("event_ts", boundary)], 1
    ):
        event_log.append(verdict_events.filter(period_filter))
        snapshots.append({"round_no": round_no, "stage": "logged", **collect_metrics()})
        exports.export_pending_events(event_log, export_dir)
        snapshots.append(
            {"round_no": round_no, "stage": "exported", **collect_metrics()}
        )
    return create_local_df(
        spark,
        snapshots,
        "round_no int, stage string, log_events bigint, pending_attacks bigint, exported_events bigint, "
        "total_requests bigint, attacks bigint, benign bigint, attack_rate_pct double, "
        "mean_threat_probability double, synced_count bigint, feed_events bigint",
    )
