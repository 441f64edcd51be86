"""Tests for reporting jobs on small synthetic datasets with hand-calculated expected values."""

import json
import math
from datetime import date, timedelta

import pytest

from flowwarden.plans import (
    drift,
    evaluation,
    events,
    preparation,
    registry,
    serving,
    traffic,
)
from flowwarden.schema import BASE_COLUMNS
from tests.support import (
    INF,
    NAN,
    START_TIME,
    alias,
    event,
    make_flow,
    make_leaf,
    make_packet,
    make_request,
    version,
    write_tables,
)

NEW = START_TIME + timedelta(days=14)


def assert_rows_equal(df, expected):
    assert sorted(map(tuple, df.collect()), key=repr) == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]


def test_null_profile_and_summaries(spark, tmp_path):
    flows = [
        make_flow(1),
        make_flow(2),
        make_flow(3, total_fwd_packets=3.0, ack_flag_count=0.0),
        make_flow(4, "Bot", idle_max=NAN),
        make_flow(5, "Bot", idle_max=-INF),
        make_flow(6, "Bot", idle_max=None, source_port=80),
    ]
    data_dir = write_tables(tmp_path, flows=flows)
    assert_rows_equal(
        preparation.null_profile(spark, data_dir),
        [("idle_max", 1, 1, 1, 6), ("source_port", 5, 0, 0, 6)],
    )
    assert_rows_equal(
        preparation.dataset_summary(spark, data_dir), [(3, 1, 2, 100 / 3, 200 / 3)]
    )
    assert_rows_equal(
        preparation.label_feature_summary(spark, data_dir),
        [
            (
                "BENIGN",
                0,
                2,
                200 / 3,
                1,
                0.5,
                (1 / 1.00001 + 1 / 3.00001) / 2,
                0.5,
                0.375,
                math.log(2),
                1.5,
            ),
            ("Bot", 1, 1, 100 / 3, 0.5, 0.5, 1 / 1.00001, 0, 0.5, math.log(2), 1),
        ],
    )


def test_inter_arrival_times_and_bidirectional_flow_features(spark, tmp_path):
    reply_fields = {"src_ip": "198.51.100.7", "src_port": 443, "frame_bytes": 60}
    packets = [
        make_packet(1, 1, 0),
        make_packet(1, 1, 0),
        make_packet(1, 4, 1, frame_bytes=400),
        make_packet(1, 2, 4),
        make_packet(1, 3, 1, **reply_fields),
        make_packet(1, 5, None),
    ]
    data_dir = write_tables(tmp_path, packets=packets)
    expected_inter_arrivals = [
        (1, 1, 1, None),
        (1, 3, 2, 1e6),
        (1, 4, 3, 0),
        (1, 2, 4, 3e6),
    ]
    assert_rows_equal(
        traffic.packet_inter_arrival(spark, data_dir), expected_inter_arrivals
    )
    length_stats = (400, 100, 200, math.sqrt(20_000), 60, 60, 60, 0)
    assert_rows_equal(
        traffic.two_way_flow_features(spark, data_dir),
        [
            (
                1,
                4e6,
                3,
                1,
                600,
                60,
                *length_stats,
                4e6,
                2e6,
                1e6,
                3e6,
                1e6,
                0,
                0,
                0,
                0,
                0,
            )
        ],
    )


def test_shadow_scoring(spark, tmp_path):
    # Each model version has one leaf: flows that match it get probability 3/4, and all others get 1/2.
    leaves = [
        make_leaf(0, math.log(3), ("Idle_Max", 2, None)),
        make_leaf(0, math.log(3), ("Idle_Min", 2, None), version_id=2),
    ]
    data_dir = write_tables(
        tmp_path,
        flows=[
            make_flow(1),
            make_flow(2, idle_max=2.0),
            make_flow(3, idle_max=2.0, idle_min=2.0),
            make_flow(4, None, idle_min=5.0),
        ],
        model_versions=[
            version(version_id, '{"decision_threshold": "0.7"}')
            for version_id in (1, 2)
        ],
        alias_log=[alias(1, 1), alias(2, 2, "challenger")],
        model_leaves=leaves,
    )
    expected = [
        ("BENIGN", 3, 1, 1, 0, 1, 2 / 3, 1.75 / 3),
        (None, 1, 0, 0, 1, 0, 0.5, 0.75),
    ]
    assert_rows_equal(serving.shadow_score_challenger(spark, data_dir), expected)


def test_dashboard_views(spark, tmp_path):
    security_events = [
        event(1, event_type="MALICIOUS_FLOW", threat_probability=0.9),
        event(2, event_type="SYN_PORT_SCAN", threat_probability=0.6, synced=True),
        event(3, is_attack=0, threat_probability=NAN),
        event(4, is_attack=None, event_type=None),
        event(5, event_ts=None, synced=None),
    ]
    data_dir = write_tables(tmp_path, security_events=security_events)
    expected_by_day = [
        (START_TIME.date(), 4, 2, 2, 50, 0.75, 1, 1),
        (None, 1, 1, 0, 100, None, 0, 0),
    ]
    assert_rows_equal(events.soc_daily_summary(spark, data_dir), expected_by_day)
    expected_by_type = [
        ("BENIGN", 2, 1),
        ("MALICIOUS_FLOW", 1, 2),
        ("SYN_PORT_SCAN", 1, 3),
    ]
    assert_rows_equal(events.soc_type_breakdown(spark, data_dir), expected_by_type)
    assert_rows_equal(
        events.soc_threat_feed(spark, data_dir, events=4).select("event_id"), [(2,)]
    )
    assert_rows_equal(
        events.soc_threat_feed(spark, data_dir, event_types=["BENIGN"]).select(
            "event_id"
        ),
        [(3,), (5,)],
    )


@pytest.fixture(scope="module")
def scored_dir(tmp_path_factory):
    """Write scores: v1 has a false negative (Bot) and a false positive on test; v2 and v3 have identical, perfect predictions."""
    labels = ["Bot", "DDoS", "BENIGN", "BENIGN"]
    perfect_probs = [0.9, 0.8, 0.005, 0.005]
    scores = [
        {
            "version_id": version_id,
            "sample_id": sample_id,
            "split_name": split,
            "label": label,
            "is_attack": int(label != "BENIGN"),
            "probability": probability,
            "latency_ms": 5.0 * version_id,
        }
        for version_id, test_probs in [
            (1, [0.001, 0.9, 0.7, 0.005]),
            (2, perfect_probs),
            (3, perfect_probs),
        ]
        for split, probabilities, start_id in [
            ("val", perfect_probs, 0),
            ("test", test_probs, 4),
        ]
        for sample_id, (label, probability) in enumerate(
            zip(labels, probabilities), start_id
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        model_scores=scores,
        model_versions=map(version, (1, 2, 3)),
        alias_log=[alias(1, 1), alias(2, 2, "challenger")],
    )


def test_score_curves_slice_metrics_and_quality_gates(spark, scored_dir):
    def get_v1_results(job):
        return job(spark, scored_dir).filter("version_id = 1").drop("version_id")

    assert_rows_equal(
        get_v1_results(evaluation.score_curve_points)
        .filter("split_name = 'test'")
        .drop("split_name"),
        [
            (0.9, 1, 0, 0.5, 0, 1),
            (0.7, 1, 1, 0.5, 0.5, 0.5),
            (0.005, 1, 2, 0.5, 1, 1 / 3),
            (0.001, 2, 2, 1, 1, 0.5),
        ],
    )
    assert_rows_equal(
        get_v1_results(evaluation.slice_metrics),
        [
            ("BENIGN", 2, 0, 2, 1, 0, 0, 0, 0.5),
            ("Bot", 1, 1, 0, 0, 0, 0, 0, 0),
            ("DDoS", 1, 1, 0, 1, 1, 1, 1, 1),
        ],
    )
    assert_rows_equal(
        get_v1_results(evaluation.quality_gate_audit),
        [
            ("recall", "min", 0.9, 0.5, False, False),
            ("f1", "min", 0.85, 0.5, False, False),
            ("roc_auc", "min", 0.9, 0.5, False, False),
            ("pr_auc", "min", 0.9, 0.75, False, False),
            ("latency_p95_ms", "max", 20, 5, True, False),
        ],
    )


def test_candidate_selection_challenger_comparison_and_promotion_replay(
    spark, scored_dir
):
    assert_rows_equal(
        evaluation.choose_candidate(spark, scored_dir),
        [(version_id, "edge", 0.01, 1, version_id == 1) for version_id in (1, 2, 3)],
    )
    comparison_df = registry.compare_champion_challenger(spark, scored_dir)
    assert dict(comparison_df.select("metric", "delta").collect()) == {
        "true_negatives": 1,
        "true_positives": 1,
        "false_positives": -1,
        "false_negatives": -1,
        **dict.fromkeys(["accuracy", "precision", "recall", "f1", "roc_auc"], 0.5),
        "false_positive_rate": -0.5,
        "false_negative_rate": -0.5,
        "pr_auc": 0.25,
        "latency_p95_ms": 5,
    }
    expected_promotions = [
        (1, "edge", None, False, None),
        (2, "edge", None, True, 2),
        (3, "edge", 2, False, 2),
    ]
    assert_rows_equal(
        registry.replay_promotions(spark, scored_dir), expected_promotions
    )


def test_ranking_logged_runs(spark, tmp_path):
    metrics = [
        (0.9, 0.5, 0.7),
        (0.9, 0.6, NAN),
        (None, 1.0, 0.7),
        (0.8, 0.1, 0.9),
        (1.0, 1.0, 1.0),
    ]
    runs = [
        {
            "run_id": run_id,
            "study_id": 1,
            "run_kind": "baseline",
            "algorithm_name": "tree",
            "status": "FAILED" if run_id == 5 else "SUCCESS",
            "val_recall": recall,
            "val_f1": f1,
            "val_roc_auc": auc,
        }
        for run_id, (recall, f1, auc) in enumerate(metrics, 1)
    ]
    data_dir = write_tables(tmp_path, training_runs=runs)
    assert_rows_equal(
        registry.rank_tournament_runs(spark, data_dir).select("place", "run_id"),
        [(1, 2), (2, 1), (3, 4)],
    )
    assert_rows_equal(
        registry.select_baseline_by_metric(spark, data_dir).select(
            "place", "run_id", "selection_score", "selected"
        ),
        [(1, 4, 0.9, True), (2, 1, 0.7, False), (3, 3, 0.7, False), (4, 2, 0, False)],
    )


def test_drift_between_periods_and_against_requests(spark, tmp_path):
    shifted_features = dict.fromkeys(BASE_COLUMNS[-13:], 7.0)
    flows = [make_flow(i, destination_port=float(i)) for i in range(10)]
    flows += [
        make_flow(10 + i, destination_port=float(i), flow_start=NEW) for i in range(10)
    ]
    flows += [
        make_flow(
            20 + i,
            destination_port=float(i),
            flow_start=NEW + timedelta(1),
            **shifted_features,
        )
        for i in range(10)
    ]
    requests = [
        make_request(i, body=json.dumps({"features": {"Destination_Port": 5 + i}}))
        for i in range(5)
    ]
    data_dir = write_tables(tmp_path, flows=flows, predict_requests=requests)

    psi_df = drift.psi_feature_drift(spark, data_dir).filter(
        "feature IN ('destination_port', 'idle_min')"
    )
    assert_rows_equal(
        psi_df,
        [
            ("destination_port", 10, 0),
            ("idle_min", 2, 0.5 * math.log(2) + 0.4999 * math.log(5000)),
        ],
    )
    assert_rows_equal(
        drift.daily_drift_decision(spark, data_dir),
        [
            (date(2025, 3, 17), 10, 64, 0, 0, False),
            (date(2025, 3, 18), 10, 64, 13, 13 / 64, True),
        ],
    )
    # Two-sample KS test on 20 distinct flows and 5 requests: z = 0.5 * sqrt(20 * 5 / 25) = 1.
    serving_drift_df = drift.serving_feature_drift(spark, data_dir).filter(
        "feature = 'destination_port'"
    )
    assert_rows_equal(
        serving_drift_df, [("destination_port", 20, 5, 0.5, 0.2699997, False)]
    )
