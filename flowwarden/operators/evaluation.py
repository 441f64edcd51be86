"""Model evaluation: select a threshold on the validation split, apply it to the test split, and check metric gates.

Score DataFrames have ``version_id``, ``split_name``, ``label``, ``is_attack``, ``probability`` and ``latency_ms``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.config import Gate, Policy, ThresholdSearch
from flowwarden.functions.metrics import VERSION_METRICS
from flowwarden.operators import metrics, thresholds
from flowwarden.session import run_concurrently

VERSION_KEYS = ["version_id"]

_CHECK_TYPE = "struct<metric: string, rule: string, limit_value: double, actual_value: double, passed: boolean>"


def get_scores_with_threshold(
    scores_df: DataFrame, search: ThresholdSearch, split: str = "test"
) -> DataFrame:
    """Return a split's scores with the ``threshold`` selected from each version's validation scores."""
    split_df = scores_df.filter(F.col("split_name") == split)
    return thresholds.with_chosen_threshold(
        split_df, scores_df.filter("split_name = 'val'"), VERSION_KEYS, search
    )


def measure(scores_df: DataFrame, search: ThresholdSearch) -> DataFrame:
    """Compute ``VERSION_METRICS`` for each version with test scores, per threshold ``setting`` (default, selected)."""
    test_df, auc_df, latency_df = run_concurrently(
        scores_df.sparkSession,
        lambda: get_scores_with_threshold(scores_df, search),
        lambda: metrics.ranking_metrics(
            scores_df.filter("split_name = 'test'"), VERSION_KEYS
        ),
        lambda: metrics.latency_stats(scores_df, VERSION_KEYS).withColumnRenamed(
            "p95_ms", "latency_p95_ms"
        ),
    )
    settings_sql = f"stack(2, 'default', {float(search.default)}D, 'selected', threshold) AS (setting, threshold)"
    stacked_df = test_df.selectExpr(
        *VERSION_KEYS, "is_attack", "probability", settings_sql
    )
    group_keys = [*VERSION_KEYS, "setting", "threshold"]
    confusion_df = metrics.confusion_matrix(stacked_df, group_keys, F.col("threshold"))
    return (
        confusion_df.join(auc_df, VERSION_KEYS)
        .join(latency_df, VERSION_KEYS)
        .select(*group_keys, *VERSION_METRICS)
    )


def build_check(
    metric: str, rule: str, limit: float, actual: Column, passed: Column
) -> Column:
    """Build a struct holding the result of one rule check."""
    return F.struct(F.lit(metric), F.lit(rule), F.lit(limit), actual, passed).cast(
        _CHECK_TYPE
    )


def build_check_array(checks: Sequence[Column]) -> Column:
    """Build an array of the non-null checks."""
    return F.array_compact(F.array(*checks, F.lit(None).cast(_CHECK_TYPE)))


def build_limit_checks(gates: Sequence[Gate], metrics_struct: Column) -> list[Column]:
    """Build a ``minimum`` or ``maximum`` check on a struct of metrics for each gate limit. Limits are inclusive."""
    checks = []
    for gate in gates:
        actual = metrics_struct[gate.metric]
        if gate.min is not None:
            checks.append(
                build_check(
                    gate.metric, "minimum", gate.min, actual, actual >= gate.min
                )
            )
        if gate.max is not None:
            checks.append(
                build_check(
                    gate.metric, "maximum", gate.max, actual, actual <= gate.max
                )
            )
    return checks


def all_passed(checks: Column) -> Column:
    return F.forall(checks, lambda check: check["passed"])


def failure_reasons(checks: Column) -> Column:
    """Return an array with one message per failed check."""

    def format_failure(check: Column) -> Column:
        fields = [
            check[name] for name in ("metric", "rule", "actual_value", "limit_value")
        ]
        return F.format_string(
            "%s fails the %s rule: %.4f against a limit of %.4f", *fields
        )

    return F.transform(F.filter(checks, lambda check: ~check["passed"]), format_failure)


def with_gate_results(metrics_df: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """Add ``checks``, ``gates_passed`` and human-readable ``failures`` to each row of metrics."""
    checked_df = metrics_df.withColumn(
        "checks",
        build_check_array(build_limit_checks(gates, F.struct(*metrics_df.columns))),
    )
    checks = F.col("checks")
    return checked_df.withColumns(
        {"gates_passed": all_passed(checks), "failures": failure_reasons(checks)}
    )


def evaluate(scores_df: DataFrame, policy: Policy) -> DataFrame:
    """Compute metrics for each version and check them against the policy's gates."""
    return with_gate_results(measure(scores_df, policy.threshold), policy.gates)


def gate_audit(evaluation_df: DataFrame) -> DataFrame:
    """Return one row per version and gate check at the selected threshold."""
    checks_df = evaluation_df.filter("setting = 'selected'").select(
        *VERSION_KEYS, F.inline("checks"), "gates_passed"
    )
    return checks_df.selectExpr(
        *VERSION_KEYS,
        "metric",
        "IF(rule = 'minimum', 'min', 'max') AS bound",
        "limit_value AS required_value",
        "actual_value",
        "passed",
        "gates_passed AS all_passed",
    )


def version_reports(evaluation_df: DataFrame) -> DataFrame:
    """Build one report row per version with the threshold, metrics and gate failures for both settings."""
    result = F.struct("threshold", *VERSION_METRICS, "gates_passed", "failures")
    return (
        evaluation_df.groupBy(*VERSION_KEYS)
        .pivot("setting", ["default", "selected"])
        .agg(F.first(result))
    )


def choose_by_recall(
    scores_df: DataFrame, versions_df: DataFrame, search: ThresholdSearch
) -> DataFrame:
    """Flag each model's version with the highest validation recall at its selected threshold.

    Ties are broken in favor of the earliest version.
    """
    val_df = get_scores_with_threshold(scores_df, search, "val")
    recall_df = metrics.confusion_matrix(
        val_df, [*VERSION_KEYS, "threshold"], F.col("threshold")
    ).join(versions_df, VERSION_KEYS)
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("recall"), "version_no", *VERSION_KEYS
    )
    is_best = F.row_number().over(rank_window) == 1
    return recall_df.select(
        *VERSION_KEYS,
        "model_name",
        "threshold",
        F.col("recall").alias("val_recall"),
        is_best.alias("chosen"),
    )
