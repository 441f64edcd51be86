"""Request verdicts for the two producers of security events: the gateway and the scoring service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.features import get_feature, element_sql
from flowwarden.functions.headers import header_value, headers_json
from flowwarden.operators import requests, scoring
from flowwarden.operators.joins import salted_lookup
from flowwarden.operators.scoring import ServedModel
from flowwarden.schema import BENIGN, FEATURE_INDEX

# Event types.
PORT_SCAN = "SYN_PORT_SCAN"
FLOOD = "DOS_EXPLOIT_FLOOD"
MALICIOUS = "MALICIOUS_FLOW"
REST_ATTACK = "REST_API_ATTACK"
REST_BENIGN = "REST_API_BENIGN"
GATEWAY_ATTACKS = (PORT_SCAN, FLOOD, MALICIOUS)

HTTP_OK = 200
HTTP_FORBIDDEN = 403
FORCED_PROBABILITY = 0.999
DEFAULT_CLIENT_IP = "127.0.0.1"
UNKNOWN_AGENT = "unknown"

GATEWAY_INPUT_COLUMNS = [
    "request_id",
    "received_at",
    "client_ip",
    "headers",
    "capture_id",
]
REQUEST_KEY = ["producer", "request_id"]
VERDICT_COLUMNS = ["event_type", "status_code", "threat_probability", "is_attack"]


def _to_json_object(**fields: Column) -> Column:
    return F.to_json(
        F.struct(*[value.alias(key) for key, value in fields.items()]),
        {"ignoreNullFields": False},
    )


def _to_events(verdicts: DataFrame, producer: str) -> DataFrame:
    return verdicts.select(
        F.lit(producer).alias("producer"),
        "request_id",
        F.col("received_at").alias("event_ts"),
        F.coalesce("client_ip", F.lit(DEFAULT_CLIENT_IP)).alias("client_ip"),
        *VERDICT_COLUMNS,
        header_value(F.col("headers"), "user-agent", UNKNOWN_AGENT).alias("user_agent"),
        headers_json(F.col("headers")).alias("headers"),
        "flow_metrics",
    )


def _apply_header_rules(scored_requests: DataFrame) -> DataFrame:
    """Add verdicts. Headers can force an attack verdict and set its type; "dos" alone only sets the type."""
    with_headers_df = scored_requests.withColumns(
        {
            "hint": F.lower(header_value(F.col("headers"), "x-attack", "")),
            "flag": F.lower(header_value(F.col("headers"), "x-flag", "")),
        }
    )
    attack_header = F.col("hint")
    is_scan = attack_header.contains("scan") | F.col("flag").contains("syn")
    is_forced = is_scan | attack_header.contains("flood")
    attack_type = (
        F.when(is_scan, PORT_SCAN)
        .when(attack_header.contains("flood") | attack_header.contains("dos"), FLOOD)
        .otherwise(MALICIOUS)
    )
    classified_df = with_headers_df.withColumns(
        {
            "event_type": F.when(
                is_forced | (F.col("prediction") == 1), attack_type
            ).otherwise(BENIGN),
            "threat_probability": F.greatest(
                "probability", F.when(is_forced, FORCED_PROBABILITY)
            ),
        }
    )
    # Also block requests whose rounded probability meets the threshold even though the exact one does not.
    is_blocked = (F.col("event_type") != BENIGN) | (
        F.col("threat_probability") >= F.col("threshold")
    )
    return classified_df.withColumns(
        {
            "status_code": F.when(is_blocked, HTTP_FORBIDDEN).otherwise(HTTP_OK),
            "is_attack": is_blocked.cast("int"),
        }
    )


def build_gateway_events(
    gateway_requests: DataFrame, flows: DataFrame, model: ServedModel | None
) -> DataFrame:
    """Build an allow or block event for each request whose capture is in ``flows``; empty if there is no model.

    Requests must be deduplicated. Each flow is scored once, before the join, even if many requests share its capture.
    """
    flow_metrics = _to_json_object(
        Destination_Port=get_feature("Destination_Port"),
        Flow_Duration_us=get_feature("Flow_Duration"),
        Total_Packets=get_feature("Total_Fwd_Packets"),
        Flow_Bytes_s=F.round(get_feature("Flow_Bytes_s"), 2),
    )
    scored_df = scoring.score(flows.filter(F.lit(model is not None)), model).select(
        "capture_id",
        "threshold",
        "probability",
        "prediction",
        flow_metrics.alias("flow_metrics"),
    )
    requests_df = gateway_requests.select(GATEWAY_INPUT_COLUMNS)
    matched_df = salted_lookup(
        requests_df, scored_df, ["capture_id"], spread_by=["request_id"]
    )
    return _to_events(_apply_header_rules(matched_df), "gateway")


def score_requests(predict_requests: DataFrame, model: ServedModel | None) -> DataFrame:
    """Add a ``valid`` flag to each request and, if there is a model, a score and ``event_type`` to the valid ones."""
    prediction = F.col("prediction")
    logged_features = ("Destination_Port", "Flow_Duration", "Total_Fwd_Packets")
    scored_df = scoring.score(
        requests.parse(predict_requests), model, element_sql, only_if="valid"
    ).withColumns(
        {
            "event_type": F.when(prediction == 1, REST_ATTACK).when(
                prediction == 0, REST_BENIGN
            ),
            "flow_metrics": _to_json_object(
                **{
                    name: F.col("given")[FEATURE_INDEX[name]]
                    for name in logged_features
                }
            ),
        }
    )
    return scored_df.drop("given", "features")


def build_service_events(scored_requests: DataFrame) -> DataFrame:
    """Build an event for each request that ``score_requests`` scored. The service never blocks a request."""
    verdicts_df = scored_requests.filter("version_id IS NOT NULL").withColumns(
        {
            "status_code": F.lit(HTTP_OK),
            "threat_probability": F.col("probability"),
            "is_attack": F.col("prediction"),
        }
    )
    return _to_events(verdicts_df, "rest")
