"""Tests for request parsing, scoring and gateway verdicts. Bodies, headers and models are synthetic."""

import json
import math
from datetime import timedelta

import pytest

from flowwarden.operators import requests
from flowwarden.plans import serving
from flowwarden.schema import MODEL_FEATURES
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.parts import PartTable
from tests.support import (
    INF,
    NAN,
    START_TIME,
    alias,
    event,
    make_flow,
    make_leaf,
    make_packet,
    make_packet_count_model,
    records,
    make_request,
    make_table_df,
    version,
    write_tables,
)


def parse_requests(spark, *bodies):
    requests_df = make_table_df(
        spark,
        "predict_requests",
        [make_request(i, body=body) for i, body in enumerate(bodies)],
    )
    return records(requests.parse(requests_df).orderBy("request_id"))


def get_non_zero_features(spark, features_json):
    values = parse_requests(spark, f'{{"features": {features_json}}}')[0]["features"]
    return {
        name: value for name, value in zip(MODEL_FEATURES, values, strict=True) if value
    }


def test_malformed_bodies_are_invalid(spark):
    bodies = [
        None,
        "",
        "{}",
        "[]",
        '[{"features": {}}]',
        '{"features": {}} x',
        '{"features": {}}{}',
        '{"features": {}},{}',
        '{"features": {"a": 1}',
        '{"Features": {}}',
        '{"features": null}',
        '{"features": [1]}',
        '{"features": ""}',
        '{"features": "{}"}',
        '{"features": {}, "features": 1}',
        "{'features': {}}",
        *[
            f'{{"features": {{"a": {value}}}}}'
            for value in ("null", "true", "NaN", "1e999", '"inf"', '"1d"', "[1]")
        ],
    ]
    assert [
        body
        for body, row in zip(bodies, parse_requests(spark, *bodies))
        if row["valid"] or row["features"]
    ] == []


def test_duplicate_feature_key_uses_last_value(spark):
    assert get_non_zero_features(
        spark, '{"Protocol": "tcp", "Protocol": " 17 ", "protocol": 1}'
    ) == {"Protocol": 17}


def test_default_values_are_not_used_to_derive_features(spark):
    assert get_non_zero_features(spark, "{}") == {"Protocol": 6}
    provided = {
        "Total_Fwd_Packets": 3,
        "RST_Flag_Count": 2,
        "RST_Density": 9,
        "Fwd_to_Bwd_Packet_Ratio": 7,
    }
    assert get_non_zero_features(spark, json.dumps(provided)) == {
        **provided,
        "Protocol": 6,
        "RST_Density": 0.5,
    }


def test_derived_features_are_not_recomputed_when_packet_density_is_provided(spark):
    provided = {
        "Total_Fwd_Packets": 3,
        "RST_Flag_Count": 2,
        "RST_Density": 9,
        "Flow_Packet_Density": 0.1,
    }
    assert get_non_zero_features(spark, json.dumps(provided)) == {
        **provided,
        "Protocol": 6,
    }


def test_model_without_finite_leaves_returns_probability_one_half(spark, tmp_path):
    model = {
        **make_packet_count_model(),
        "model_leaves": [make_leaf(0, NAN), make_leaf(1, INF)],
    }
    assert serving.score_flows(
        spark, write_tables(tmp_path, flows=[make_flow(1)], **model)
    ).collect() == [(1, 1, 0.5, 1)]


def test_missing_threshold_is_reported_and_never_defaulted(spark, tmp_path, caplog):
    request_rows = [make_request(1, body='{"features": {}}')]
    data_dir = write_tables(
        tmp_path,
        flows=[make_flow(1)],
        predict_requests=request_rows,
        **make_packet_count_model("{}"),
    )
    assert serving.score_flows(spark, data_dir).isEmpty()
    assert "missing_threshold" in caplog.text
    assert serving.score_predict_requests(spark, data_dir).collect() == [
        (1, True, None, None, None, None)
    ]


def test_scoring_uses_champion_as_of_request_time(spark, tmp_path):
    changes = [(1, 1, 10), (2, 2, 20), (3, None, 30), (4, 2, 50), (5, 3, 40)]
    data_dir = write_tables(
        tmp_path,
        predict_requests=[
            make_request(second, body='{"features": {}}')
            for second in (9, 10, 20, 30, 55)
        ],
        model_versions=[
            version(1),
            version(2, "{}"),
            version(3, '{"decision_threshold": "0.7"}'),
        ],
        alias_log=[
            alias(
                change_id, version_id, changed_at=START_TIME + timedelta(seconds=offset)
            )
            for change_id, version_id, offset in changes
        ],
    )
    assert sorted(
        serving.score_with_model_reload(spark, data_dir).drop("probability").collect()
    ) == [
        (9, 503, None, None, None),
        (10, 200, 1, 0.5, 1),
        (20, 503, None, None, None),
        (30, 503, None, None, None),
        (55, 200, 3, 0.7, 0),
    ]


HARMLESS, HOSTILE = 1, 2
TRAFFIC = [
    make_packet(HARMLESS, 1, 0),
    make_packet(HOSTILE, 1, 0),
    make_packet(HOSTILE, 2, 3),
]


def test_header_rules(spark, tmp_path):
    cases = [
        (HARMLESS, None, ("BENIGN", 200, 0.1192)),
        (HARMLESS, [("X-Attack", "DoS")], ("BENIGN", 200, 0.1192)),
        (HARMLESS, [("x-attack", None), ("X-ATTACK", "scan")], ("BENIGN", 200, 0.1192)),
        (
            HARMLESS,
            [(None, "x"), ("X-Attack", "Flood")],
            ("DOS_EXPLOIT_FLOOD", 403, 0.999),
        ),
        (
            HARMLESS,
            [("x-attack", "flood"), ("X-Flag", "SYN")],
            ("SYN_PORT_SCAN", 403, 0.999),
        ),
        (HOSTILE, [("x-attack", "dos")], ("DOS_EXPLOIT_FLOOD", 403, 0.8808)),
        (HOSTILE, [], ("MALICIOUS_FLOW", 403, 0.8808)),
    ]
    request_rows = [
        make_request(i, headers, capture_id=capture_id)
        for i, (capture_id, headers, _) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path,
        gateway_requests=request_rows,
        packets=TRAFFIC,
        **make_packet_count_model(),
    )
    verdicts_df = serving.gateway_verdicts(spark, data_dir).orderBy("request_id")
    assert verdicts_df.select(
        "event_type", "status_code", "threat_probability"
    ).collect() == [case[2] for case in cases]


def test_probability_rounded_up_to_threshold_is_blocked_but_labelled_benign(
    spark, tmp_path
):
    model = make_packet_count_model('{"decision_threshold": "0.8808"}')
    data_dir = write_tables(
        tmp_path,
        gateway_requests=[make_request(1, capture_id=HOSTILE)],
        packets=TRAFFIC,
        **model,
    )
    assert serving.gateway_verdicts(spark, data_dir).collect() == [
        (1, "127.0.0.1", "unknown", "BENIGN", 403, 0.8808, 1)
    ]


def test_gateway_logs_each_request_once_and_reports_unmatched_requests(
    spark, tmp_path, out
):
    request_rows = [make_request(1, capture_id=HOSTILE)] * 2 + [
        make_request(2, capture_id=None),
        make_request(3, capture_id=99),
    ]
    data_dir = write_tables(
        tmp_path,
        gateway_requests=request_rows,
        packets=TRAFFIC,
        **make_packet_count_model(),
    )
    for _ in range(2):
        serving.gateway_verdicts(spark, data_dir, out)
    assert EventLog(spark, f"{out}/event_log").read().select(
        "request_id", "synced"
    ).collect() == [(1, False)]
    assert sorted(PartTable(spark, f"{out}/unmatched_requests").read().collect()) == [
        (2, None),
        (3, 99),
    ]


def test_gateway_and_rest_events_are_appended_after_existing_events(
    spark, tmp_path, out
):
    headers = [
        ("User-Agent", "madeup/1"),
        ("user-agent", "other"),
        (None, "x"),
        ("Empty", None),
    ]
    data_dir = write_tables(
        tmp_path,
        security_events=[event(40, user_agent="kept")],
        gateway_requests=[make_request(1, headers, capture_id=HOSTILE)],
        predict_requests=[
            make_request(1, None, body='{"features": {"Flow_Duration": "5"}}'),
            make_request(2, body="{"),
        ],
        packets=TRAFFIC,
        **make_packet_count_model(),
    )
    for _ in range(2):
        gateway_event, rest_event = records(
            serving.log_security_events(spark, data_dir, out).orderBy("producer")
        )
    assert json.loads(gateway_event["headers"]) == {
        "user-agent": "madeup/1",
        "empty": None,
    }
    assert json.loads(gateway_event["flow_metrics"]) == {
        "Destination_Port": 443,
        "Flow_Duration_us": 3e6,
        "Total_Packets": 2,
        "Flow_Bytes_s": 66.67,
    }
    assert rest_event["headers"] == "{}"
    assert json.loads(rest_event["flow_metrics"]) == {
        "Destination_Port": None,
        "Flow_Duration": 5,
        "Total_Fwd_Packets": None,
    }
    stored_df = (
        EventLog(spark, f"{out}/event_log").read().select("event_id", "user_agent")
    )
    assert sorted(stored_df.collect()) == [
        (40, "kept"),
        (41, "madeup/1"),
        (42, "unknown"),
    ]
