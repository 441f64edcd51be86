"""Tests for validation, cleaning, features, splits and scalers against hand-computed results."""

import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.operators import cleaning, features, splitting, validation
from flowwarden.operators.scaling import Scaler
from flowwarden.plans import preparation
from flowwarden.schema import DERIVED_COLUMNS, FEATURE_INDEX, MODEL_COLUMNS
from flowwarden.sources.tables import create_local_df, read_table
from tests.support import (
    INF,
    NAN,
    assert_within_rank_error,
    make_flow,
    records,
    make_table_df,
    write_tables,
)

DIRTY_FLOWS = [
    make_flow(1, source_ip="192.0.2.1"),
    make_flow(2, source_ip="192.0.2.2", bwd_psh_flags=None),
    make_flow(3, "benign"),
    make_flow(4, "BENIGN "),
    make_flow(5, idle_min=-INF),
    make_flow(6, flow_duration=-1.0),
    make_flow(7, None),
    make_flow(8, protocol=None, idle_min=INF),
    make_flow(9, flow_duration=NAN, idle_max=-0.0),
    make_flow(10, flow_duration=-NAN, idle_max=0.0),
]


def test_cleaning_deduplicates_valid_records_keeping_first(spark):
    cleaned = {
        row["record_id"]: row
        for row in records(cleaning.clean(make_table_df(spark, "flows", DIRTY_FLOWS)))
    }
    assert {record_id: row["is_attack"] for record_id, row in cleaned.items()} == {
        1: 0,
        3: 0,
        4: 1,
        9: 0,
    }
    assert math.copysign(1, cleaned[9]["features"][FEATURE_INDEX["Idle_Max"]]) == 1


def test_audit_assigns_first_matching_reason(spark):
    audit_df = (
        cleaning.audit_cleaning(make_table_df(spark, "flows", DIRTY_FLOWS))
        .filter("label <=> 'BENIGN'")
        .drop("label")
    )
    assert dict(audit_df.collect()) == {
        "kept": 2,
        "duplicate": 2,
        "infinite_value": 1,
        "negative_duration": 1,
        "missing_value": 1,
    }


def test_clean_with_source_columns_accepts_arbitrary_schema(spark):
    df = spark.sql("""SELECT * FROM VALUES
        ('a', 0L, 100D, 5, 'BENIGN'), ('b', 0L, double('inf'), 6, 'DDoS'), ('c', 0L, 300D, 7, 'PortScan'),
        ('d', 1L, 300D, 7, 'PortScan'), ('e', 0L, 400D, NULL, 'Bot')
        AS t (Flow_ID, Bwd_PSH_Flags, Flow_Duration, Total_Fwd_Packets, Label)""")
    assert sorted(cleaning.clean_with_source_columns(df).collect()) == [
        (100, 5, "BENIGN", 0),
        (300, 7, "PortScan", 1),
    ]


def test_strict_label_check_reports_unknown_labels(spark, tmp_path):
    flows = [
        make_flow(1),
        make_flow(2, None),
        make_flow(3, "Web Attack � XSS"),
        make_flow(4, "Made-Up-Worm"),
    ]
    with pytest.raises(validation.ValidationError, match=r"\['Made-Up-Worm'\]"):
        preparation.check_label_domain(
            spark, write_tables(tmp_path, flows=flows), strict=True
        )


def test_validate_leading_rows_checks_only_lowest_ids(spark, tmp_path):
    report_df = preparation.validate_leading_rows(
        spark, write_tables(tmp_path, flows=DIRTY_FLOWS[::-1]), rows=3
    )
    assert tuple(report_df.first()) == (3, 3, 2, 1, 2, False)


def test_merge_new_flows_is_idempotent(spark, tmp_path, out):
    late_start = datetime(2025, 3, 20)
    flows = [
        make_flow(1, flow_start=late_start),
        make_flow(2),
        make_flow(3, "Bot", flow_start=None),
        make_flow(4, "Bot", flow_start=late_start),
    ]
    data_dir = write_tables(tmp_path, flows=flows)
    for _ in range(2):
        merged_df = preparation.merge_new_flows(spark, data_dir, out).select(
            "record_id", "load_no"
        )
        assert sorted(map(tuple, merged_df.collect())) == [(2, 1), (3, 2)]


def compute_derived_features(spark, **overrides):
    row = features.with_derived_columns(
        make_table_df(spark, "flows", [make_flow(1, **overrides)])
    ).first()
    return [row[name] for name in DERIVED_COLUMNS]


def test_derived_features_match_hand_computed_values(spark):
    actual = compute_derived_features(
        spark,
        total_fwd_packets=10.0,
        total_backward_packets=5.0,
        total_length_of_fwd_packets=1000.0,
        total_length_of_bwd_packets=500.0,
        ack_flag_count=3.0,
        rst_flag_count=2.0,
        flow_duration=1000.0,
    )
    assert actual == pytest.approx(
        [10 / 6, 1000 / 501, 1000 / 10.00001, -2, 2 / 11, math.log(1001), 15 / 1001]
    )


def test_derived_features_follow_ieee_rules(spark):
    assert (
        compute_derived_features(
            spark, total_fwd_packets=-3.0, total_backward_packets=-1.0
        )[0]
        == -INF
    )
    assert (
        compute_derived_features(
            spark, total_fwd_packets=0.0, total_backward_packets=-1.0
        )[0]
        == 0
    )
    assert compute_derived_features(spark, flow_duration=None)[5:] == [0, 0]
    assert compute_derived_features(spark, flow_duration=-9.0)[5:] == [0, 2]


def test_feature_is_derived_only_if_input_columns_exist(spark):
    partial_df = spark.sql("SELECT 3 AS Flow_Duration, 7 AS unrelated")
    assert features.with_derived_columns(partial_df).columns == [
        *partial_df.columns,
        "log_flow_duration",
    ]
    aligned = dict(
        zip(MODEL_COLUMNS, features.align_features(partial_df).first()["features"])
    )
    expected = {"protocol": 6, "flow_duration": 3, "log_flow_duration": math.log(4)}
    assert {name: value for name, value in aligned.items() if value} == pytest.approx(
        expected
    )


def test_training_values_are_finite(spark):
    extreme_flow = make_flow(
        1,
        idle_mean=NAN,
        idle_std=1e300,
        idle_max=-1e39,
        idle_min=2.0**100,
        total_backward_packets=-1.0,
    )
    values = features.build_training_features(
        cleaning.clean(make_table_df(spark, "flows", [extreme_flow]))
    ).first()["features"]
    assert values[60:65] == [0, 1e9, -1e9, 2.0**100, 1e9]


def make_labelled_df(spark, count):
    label_expr = "CASE WHEN id % 10 = 0 THEN 'DDoS' WHEN id % 10 = 1 THEN 'Heartbleed' ELSE 'BENIGN' END AS label"
    return spark.range(count).selectExpr(
        "id AS record_id", label_expr, "int(id % 10 < 2) AS is_attack"
    )


def get_split_assignments(split_df):
    return {row["record_id"]: row["split_name"] for row in records(split_df)}


@pytest.mark.parametrize(
    ("count", "each"),
    [(0, 0), (1, 0), (4, 1), (10, 2), (30, 4), (100, 15), (20_001, 3000)],
)
def test_stratified_split_has_exact_sizes_and_class_proportions(spark, count, each):
    rows = records(splitting.stratified(make_labelled_df(spark, count)))
    assert len(rows) == count
    for split_name in ("val", "test"):
        labels = [row["is_attack"] for row in rows if row["split_name"] == split_name]
        assert len(labels) == each
        assert (
            abs(sum(labels) * count - each * sum(row["is_attack"] for row in rows))
            <= count
        )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, 500)
    baseline = get_split_assignments(splitting.stratified(df))
    assert baseline == get_split_assignments(
        splitting.stratified(df.repartition(5, "label"))
    )
    assert baseline != get_split_assignments(splitting.stratified(df, seed=7))


def test_split_ratios_must_sum_to_one(spark):
    with pytest.raises(ValueError, match="sum to 1"):
        splitting.stratified(make_labelled_df(spark, 10), 0.7, 0.2, 0.2)


@settings(database=None, deadline=None)
@given(st.integers(1, 500), st.integers(0, 500), st.floats(0, 1))
def test_allocation_is_proportional_to_class_counts(n_benign, n_attacks, fraction):
    class_counts = {0: n_benign, 1: n_attacks}
    size = round(fraction * (n_benign + n_attacks))
    quotas = splitting.allocate_proportionally(size, class_counts, class_counts)
    assert sum(quotas.values()) == size
    assert all(
        abs(quotas[label] - size * count / (n_benign + n_attacks)) < 1
        for label, count in class_counts.items()
    )


def test_holdout_test_split_contains_exactly_the_held_out_families(spark):
    rows = records(splitting.hold_out_families(make_labelled_df(spark, 102), ["DDoS"]))
    assert {row["label"] for row in rows if row["split_name"] == "test"} == {"DDoS"}
    assert Counter(row["split_name"] for row in rows) == {
        "test": 11,
        "val": 19,
        "train": 72,
    }


def test_split_and_sample_jobs_use_exactly_the_clean_flows(spark, tiny_dir):
    def get_record_ids(job):
        return sorted(row["record_id"] for row in records(job(spark, tiny_dir)))

    clean_ids = get_record_ids(preparation.clean_flows)
    sampled_ids = get_record_ids(preparation.sample_flows)
    assert (
        get_record_ids(preparation.stratified_split)
        == get_record_ids(preparation.holdout_family_split)
        == clean_ids
    )
    assert (
        len(set(sampled_ids) & set(clean_ids))
        == len(sampled_ids)
        == len(clean_ids) // 20
    )


def test_sample_is_exact_and_unbiased(spark):
    rows = records(splitting.exact_sample(make_labelled_df(spark, 40_019), 0.05))
    assert len(rows) == 2000
    assert np.mean([row["is_attack"] for row in rows]) == pytest.approx(0.2, abs=0.04)
    assert np.mean([row["record_id"] < 20_000 for row in rows]) == pytest.approx(
        0.5, abs=0.05
    )


@pytest.mark.parametrize(
    ("method", "scaled"),
    [("standard", 7 / 12.5**0.5), ("minmax", 10 / 9), ("robust", 8.5 / 3)],
)
def test_scalers_fit_on_training_rows_only(spark, method, scaled):
    train_df = create_local_df(
        spark, [{"features": [x, 0.1]} for x in (0, 1, 2, 9)], "features array<double>"
    )
    test_df = spark.sql("SELECT array(10D, 2.1D) AS features")
    assert Scaler.fit(method, train_df).transform(test_df).first()[0] == pytest.approx(
        [scaled, 2]
    )


def test_saved_scaler_reproduces_scaled_features(spark, tiny_dir, out):
    scaled_df = preparation.scale_robust(spark, tiny_dir, out).select(
        "record_id", "features"
    )
    loaded_scaler = Scaler(**json.loads(Path(out, "robust.json").read_text()))
    actual_df = loaded_scaler.transform(
        preparation.feature_matrix(spark, tiny_dir)
    ).select("record_id", "features")
    assert sorted(scaled_df.collect()) == sorted(actual_df.collect())


def test_approximate_quartiles_stay_within_their_rank_error(spark, data_dir):
    train_ids_df = (
        read_table(spark, data_dir, "flows")
        .filter("flow_start < '2025-03-17'")
        .select("record_id")
    )
    train_df = preparation.feature_matrix(spark, data_dir).join(
        train_ids_df, "record_id"
    )
    matrix = np.array([row["features"] for row in records(train_df)])
    estimates = records(preparation.approx_robust_scaler(spark, data_dir))
    assert len(estimates) == len(MODEL_COLUMNS)
    for row in estimates:
        assert row["train_rows"] == len(matrix)
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert_within_rank_error(
                row[name], matrix[:, MODEL_COLUMNS.index(row["feature"])], quantile
            )
