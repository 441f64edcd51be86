"""Test metrics, thresholds, quality gates and drift detection against hand-computed or brute-force values."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwarden.config import ConfigError, Gate, Policy, ThresholdSearch
from flowwarden.operators import evaluation, metrics, thresholds
from flowwarden.plans import drift as drift_jobs
from flowwarden.plans import evaluation as evaluation_jobs
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import create_local_df, read_table
from tests.support import NAN, assert_within_rank_error, records, make_table_df


def scores(spark, labels, probabilities, split_name="val"):
    rows = [
        {
            "version_id": 1,
            "split_name": split_name,
            "is_attack": label,
            "probability": probability,
        }
        for label, probability in zip(labels, probabilities)
    ]
    return make_table_df(spark, "model_scores", rows)


def test_confusion_matrix_counts_only_valid_scores(spark):
    df = scores(
        spark,
        [0, 0, 1, 1, 1, 1, 1, 1, 2],
        [0.1, 0.5, 0.4, 0.9, 1.0, NAN, None, 1.1, 0.9],
    )
    assert metrics.confusion_matrix(df, []).first() == pytest.approx(
        (1, 1, 1, 2, 0.6, 2 / 3, 2 / 3, 2 / 3, 0.5, 1 / 3)
    )


def test_auc_with_tied_scores(spark, either_blocking):
    df = scores(spark, [0, 0, 1, 1, 1, 0], [0.1, 0.7, 0.4, 0.9, 0.85, 0.4])
    assert metrics.ranking_metrics(df, []).first() == pytest.approx(
        (3, 3, 5 / 6, 13 / 15)
    )


@pytest.mark.parametrize("truth", [0, 1])
@pytest.mark.parametrize(
    "measure", [metrics.ranking_metrics, metrics.approximate_ranking_metrics]
)
def test_auc_is_zero_with_single_class(spark, measure, truth):
    assert measure(scores(spark, [truth] * 2, [0.2, 0.8]), ["version_id"]).first()[
        -2:
    ] == (0, 0)


@pytest.mark.parametrize("attack_share", [0.002, 0.5])
def test_approximate_auc_is_accurate_when_scores_cluster_near_one(spark, attack_share):
    df = spark.range(200_000).selectExpr(
        "1 AS version_id", f"int(rand(1) < {attack_share}) AS is_attack"
    )
    df = df.withColumn(
        "probability", F.expr("1 / (1 + exp(-30 - 2 * is_attack - 3 * randn(2)))")
    ).checkpoint()
    exact = metrics.ranking_metrics(df, ["version_id"]).first()
    assert metrics.approximate_ranking_metrics(
        df, ["version_id"]
    ).first() == pytest.approx(exact, abs=1e-3)


@pytest.mark.parametrize(
    ("estimating", "estimate", "measuring", "exact", "allowed"),
    [
        (
            evaluation_jobs.approx_ranking_metrics,
            "roc_auc_estimate",
            evaluation_jobs.roc_auc,
            "roc_auc",
            0.002,
        ),
        (
            evaluation_jobs.approx_ranking_metrics,
            "pr_auc_estimate",
            evaluation_jobs.average_precision,
            "pr_auc",
            0.005,
        ),
        (
            drift_jobs.approx_ks_drift,
            "ks_estimate",
            drift_jobs.ks_feature_drift,
            "ks_statistic",
            0.01,
        ),
    ],
)
def test_approximate_jobs_are_within_tolerance(
    spark, data_dir, estimating, estimate, measuring, exact, allowed
):
    approx_df = estimating(spark, data_dir)
    exact_df = measuring(spark, data_dir)
    joined = records(
        approx_df.join(
            exact_df,
            [name for name in approx_df.columns if name in exact_df.columns],
            "full",
        )
    )
    assert max(abs(row[estimate] - row[exact]) for row in joined) <= allowed


def test_approximate_latency_percentiles_are_within_rank_error(spark, data_dir):
    timed_calls = records(
        read_table(spark, data_dir, "model_scores").filter(
            "abs(latency_ms) < double('inf')"
        )
    )
    estimates = records(evaluation_jobs.approx_latency_percentiles(spark, data_dir))
    assert {row["version_id"] for row in estimates} == {
        None,
        *[call["version_id"] for call in timed_calls],
    }
    for row in estimates:
        latencies = [
            call["latency_ms"]
            for call in timed_calls
            if row["version_id"] in (None, call["version_id"])
        ]
        assert row["timed_calls"] == len(latencies)
        for name, quantile in metrics.LATENCY_QUANTILES.items():
            assert_within_rank_error(row[name], latencies, quantile)


def best(df, *search_args):
    return thresholds.find_best_thresholds(
        df, [], {"only": ThresholdSearch(*search_args)}
    ).first()[1:]


def test_ties_resolve_to_lowest_threshold(spark):
    df = scores(spark, [0, 0, 1, 1], [0.05, 0.2, 0.35, 0.5])
    assert best(df, "f1") == (0.208, 1)
    assert best(df, "recall") == (0.01, 1)
    assert best(df, "recall", 0.6) == (0.0595, 1)


def test_keeps_default_threshold_when_all_predictions_are_wrong(spark):
    assert best(scores(spark, [0, 1], [1.0, 0.0]), "youden_j") == (0.5, -1)


def test_threshold_sweep_endpoints_are_exact(spark):
    sweep_df = thresholds.sweep_thresholds(
        scores(spark, [1, 1], [0.01, 0.99]), []
    ).filter("step IN (0, 1, 99)")
    assert sorted(sweep_df.select("step", "tp").collect()) == [(0, 2), (1, 1), (99, 1)]


@pytest.mark.parametrize(("enabled", "threshold"), [(True, 0.208), (False, 0.5)])
def test_threshold_tuning_ignores_test_split(spark, enabled, threshold):
    df = scores(spark, [0, 1], [0.2, 0.4]).union(
        scores(spark, [0, 1], [0.8, 0.9], "test")
    )
    test_df = evaluation.get_scores_with_threshold(df, ThresholdSearch(enabled=enabled))
    assert test_df.select("split_name", "threshold").distinct().collect() == [
        ("test", threshold)
    ]


def test_gates_pass_on_equality_skip_missing_limits_and_explain_failures(spark):
    metrics_df = spark.sql("SELECT 0.9D AS recall, 0.1D AS f1, 25D AS latency_p95_ms")
    result_df = evaluation.with_gate_results(
        metrics_df,
        [Gate("recall", min=0.9), Gate("f1"), Gate("latency_p95_ms", max=20)],
    )
    assert result_df.select("checks.passed", "gates_passed", "failures").first() == (
        [True, False],
        False,
        ["latency_p95_ms fails the maximum rule: 25.0000 against a limit of 20.0000"],
    )
    assert evaluation.with_gate_results(metrics_df, []).first()["gates_passed"]


@pytest.mark.parametrize(
    "text",
    [
        "- a list",
        "gates: {luck: {min: 1}}",
        "gates: {f1: {least: 1}}",
        "threshold: {objective: luck}",
        "a: [",
    ],
)
def test_invalid_policy_raises_config_error(spark, tmp_path, text):
    (tmp_path / "policy.yaml").write_text(text)
    with pytest.raises(ConfigError):
        Policy.load(spark, str(tmp_path / "policy.yaml"))


def test_evaluation_writes_per_version_reports_and_slice_metrics(spark, tiny_dir, out):
    results = records(evaluation_jobs.evaluate_candidates(spark, tiny_dir, out))
    reports = {
        row["version_id"]: row
        for row in records(PartTable(spark, f"{out}/reports", format="json").read())
    }
    for row in results:
        report = reports[row["version_id"]][row["setting"]]
        assert (report["threshold"], report["tp"]) == (row["threshold"], row["tp"])
        assert bool(report["failures"]) != row["gates_passed"]
    slices_df = PartTable(spark, f"{out}/slices", format="json").read()
    assert slices_df.count() == evaluation_jobs.slice_metrics(spark, tiny_dir).count()


def make_two_period_df(spark, reference_features, current_features):
    rows = [
        {"features": list(values), "is_current": False} for values in reference_features
    ]
    rows += [
        {"features": list(values), "is_current": True} for values in current_features
    ]
    return create_local_df(spark, rows, "features array<double>, is_current boolean")


def test_rerun_overwrites_drift_report(spark, tiny_dir, out):
    for limit, expected_drift in ((0.0, True), (1.0, False)):
        drift_jobs.drift_report(spark, tiny_dir, out, drift_share=limit)
        report = json.loads(Path(out, "drift.json").read_text())
        assert (
            report["limit"],
            report["dataset_drift"],
            len(report["largest_shifts"]),
        ) == (limit, expected_drift, 10)
