"""Jobs for the model registry and the training run log.

Jobs that modify the registry in ``data_dir`` work on a copy in ``out_dir``. If ``project_dir`` is given, the job
uses that training project's registry instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import BUNDLED_CONFIGS, load_promotion_policy
from flowwarden.operators import aliases, promotion, runs
from flowwarden.sources.registry import Registry
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import resolve_output_folder
from flowwarden.training.project import Project


def _read_registry_logs(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    if project_dir:
        registry = Project(spark, project_dir).registry
        return registry.versions.read(), registry.alias_log.read()
    return read_table(spark, data_dir, "model_versions"), read_table(
        spark, data_dir, "alias_log"
    )


def _create_working_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Registry:
    return Registry(spark, resolve_output_folder(spark, "registry", out_dir)).adopt(
        *_read_registry_logs(spark, data_dir)
    )


def alias_state(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Return the model version that each alias currently points to."""
    return aliases.current(_read_registry_logs(spark, data_dir, project_dir)[1])


def resolve_alias_threshold(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Return the decision threshold for each champion and challenger, or the reason it cannot be served."""
    return aliases.resolve(*_read_registry_logs(spark, data_dir, project_dir))


def rank_tournament_runs(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the top baseline runs of each logged tournament, ranked by validation recall."""
    top_runs = runs.get_top_baselines(read_table(spark, data_dir, "training_runs"), top)
    return top_runs.select(
        "study_id",
        "place",
        "run_id",
        "algorithm_name",
        "val_recall",
        "val_f1",
        "val_precision",
        "val_roc_auc",
    )


def select_baseline_by_metric(
    spark: SparkSession, data_dir: str, metric: str = "roc_auc"
) -> DataFrame:
    """Rank the baseline runs of each logged tournament by a single metric and flag the best."""
    return runs.rank_baselines(read_table(spark, data_dir, "training_runs"), metric)


def best_trial_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial's configuration for each logged hyperparameter search, one row per parameter."""
    return runs.tuned_parameters(read_table(spark, data_dir, "training_runs"))


def register_tournament_winners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each tournament's winning run as its model's next version, skipping runs already registered."""
    winners = runs.get_top_baselines(
        read_table(spark, data_dir, "training_runs"), top=1
    )
    tagged_runs = winners.selectExpr(
        "run_id",
        "model_name",
        "started_at",
        "map('source_uri', 'runs:/' || run_id || '/model') AS tags",
    )
    registered_versions = _create_working_registry(spark, data_dir, out_dir).register(
        tagged_runs
    )
    return registered_versions.selectExpr(
        "run_id",
        "model_name",
        "version_no",
        "tags.source_uri AS source_uri",
        "version_id",
    )


def rollback_champion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str | None = None,
    project_dir: str | None = None,
) -> DataFrame:
    """Restore the previous champion and its threshold for ``model_name``, or for all models if omitted.

    A second rollback undoes the first, because the rolled-back version becomes the previous champion.
    """
    registry = (
        Project(spark, project_dir).registry
        if project_dir
        else _create_working_registry(spark, data_dir, out_dir)
    )
    return registry.roll_back(model_name)


def compare_champion_challenger(
    spark: SparkSession, data_dir: str, config_dir: str = BUNDLED_CONFIGS
) -> DataFrame:
    """Evaluate each model's champion and challenger under the same protocol and return the delta per metric."""
    scores = read_table(spark, data_dir, "model_scores")
    alias_log = read_table(spark, data_dir, "alias_log")
    return promotion.compare(
        scores, alias_log, load_promotion_policy(spark, config_dir)
    )


def promote_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
) -> DataFrame:
    """Promote each model's latest version if it beats the champion under the policy, and record the reasons."""
    scores = read_table(spark, data_dir, "model_scores")
    policy = load_promotion_policy(spark, config_dir)
    return (
        _create_working_registry(spark, data_dir, out_dir)
        .promote(scores, policy)
        .selectExpr(
            "model_name",
            "candidate_id",
            "champion_before",
            "first_release",
            "deltas.pr_auc AS pr_auc_delta",
            "promoted",
            "champion_after",
        )
    )


def promotion_rule_checks(
    spark: SparkSession, data_dir: str, config_dir: str = BUNDLED_CONFIGS
) -> DataFrame:
    """Return the promotion rule results for each model's latest version, without modifying the registry."""
    scores = read_table(spark, data_dir, "model_scores")
    policy = load_promotion_policy(spark, config_dir)
    decisions = promotion.decide(
        scores, promotion.candidates(*_read_registry_logs(spark, data_dir)), policy
    )
    checks = decisions.select("model_name", "candidate_id", F.inline("checks"))
    return checks.select(
        "model_name",
        "metric",
        "rule",
        "candidate_id",
        "limit_value",
        "actual_value",
        "passed",
    )


def replay_promotions(
    spark: SparkSession, data_dir: str, config_dir: str = BUNDLED_CONFIGS
) -> DataFrame:
    """Replay the promotion policy over each model's version history to show which champions it would select."""
    scores = read_table(spark, data_dir, "model_scores")
    versions = read_table(spark, data_dir, "model_versions")
    return promotion.replay(scores, versions, load_promotion_policy(spark, config_dir))
