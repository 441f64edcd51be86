"""Jobs that evaluate model versions on their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import (
    BUNDLED_CONFIGS,
    OBJECTIVES,
    ThresholdSearch,
    load_evaluation_policy,
)
from flowwarden.operators import aliases, evaluation, metrics, thresholds
from flowwarden.operators.evaluation import VERSION_KEYS
from flowwarden.operators.joins import lookup
from flowwarden.sources.reports import store_evaluation
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import resolve_output_folder

_VERSION_AND_SPLIT = [*VERSION_KEYS, "split_name"]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and error rates per version and split at ``threshold``."""
    return metrics.confusion_matrix(
        _read_scores(spark, data_dir), _VERSION_AND_SPLIT, threshold
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per version and split."""
    return metrics.ranking_metrics(
        _read_scores(spark, data_dir), _VERSION_AND_SPLIT
    ).drop("pr_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve per version and split."""
    return metrics.ranking_metrics(
        _read_scores(spark, data_dir), _VERSION_AND_SPLIT
    ).drop("roc_auc")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and PR AUC without sorting the scores."""
    estimates_df = metrics.approximate_ranking_metrics(
        _read_scores(spark, data_dir), _VERSION_AND_SPLIT
    )
    return estimates_df.withColumnsRenamed(
        {"roc_auc": "roc_auc_estimate", "pr_auc": "pr_auc_estimate"}
    )


def score_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves per version and split."""
    return metrics.curve_points(_read_scores(spark, data_dir), _VERSION_AND_SPLIT)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 100 candidate thresholds on each version's validation scores."""
    return thresholds.sweep_thresholds(
        _read_scores(spark, data_dir).filter("split_name = 'val'"), VERSION_KEYS
    )


def best_threshold(
    spark: SparkSession, data_dir: str, min_precision: float = 0.85
) -> DataFrame:
    """Find each version's best validation threshold per objective, and for recall subject to ``min_precision``."""
    searches = {objective: ThresholdSearch(objective) for objective in OBJECTIVES}
    searches["recall_at_precision"] = ThresholdSearch("recall", min_precision)
    return thresholds.find_best_thresholds(
        _read_scores(spark, data_dir).filter("split_name = 'val'"),
        VERSION_KEYS,
        searches,
    )


def apply_bound_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a prediction using the threshold registered for its version."""
    thresholds_df = aliases.get_version_thresholds(
        read_table(spark, data_dir, "model_versions")
    ).drop("status")
    prediction = thresholds.decide(F.col("probability"), F.col("threshold")).alias(
        "prediction"
    )
    scores_df = lookup(
        _read_scores(spark, data_dir), thresholds_df, VERSION_KEYS, "left"
    )
    return scores_df.select(*VERSION_KEYS, "sample_id", "threshold", prediction)


def slice_metrics(
    spark: SparkSession, data_dir: str, config_dir: str = BUNDLED_CONFIGS
) -> DataFrame:
    """Compute each version's test metrics per attack family, at the threshold tuned on the validation split."""
    search = load_evaluation_policy(spark, config_dir).threshold
    test_scores_df = evaluation.get_scores_with_threshold(
        _read_scores(spark, data_dir), search
    )
    return metrics.metrics_by_label(test_scores_df, VERSION_KEYS, F.col("threshold"))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact inference latency statistics per version."""
    return metrics.latency_stats(_read_scores(spark, data_dir), VERSION_KEYS)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per version and overall in a single scan."""
    return metrics.approximate_latency_stats(
        _read_scores(spark, data_dir), "version_id"
    )


def evaluate_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
) -> DataFrame:
    """Evaluate every version on the test split, at 0.5 and at its validation threshold, and check the quality gates.

    Writes a JSON report per version, with the reason for each failed gate, and the test metrics per label.
    """
    policy = load_evaluation_policy(spark, config_dir)
    out_dir = resolve_output_folder(spark, "evaluation", out_dir)
    return store_evaluation(_read_scores(spark, data_dir), policy, out_dir).drop(
        "checks", "failures"
    )


def quality_gate_audit(
    spark: SparkSession, data_dir: str, config_dir: str = BUNDLED_CONFIGS
) -> DataFrame:
    """List every configured quality gate for every version, with the required and the actual value."""
    policy = load_evaluation_policy(spark, config_dir)
    return evaluation.gate_audit(
        evaluation.evaluate(_read_scores(spark, data_dir), policy)
    )


def choose_candidate(
    spark: SparkSession, data_dir: str, config_dir: str = BUNDLED_CONFIGS
) -> DataFrame:
    """Select each model's version with the highest validation recall at its own tuned threshold."""
    versions_df = read_table(spark, data_dir, "model_versions")
    search = load_evaluation_policy(spark, config_dir).threshold
    return evaluation.choose_by_recall(
        _read_scores(spark, data_dir), versions_df, search
    )
