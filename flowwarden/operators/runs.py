"""Queries over the training run log: baseline rankings and hyperparameter search results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.jsontext import parse_members
from flowwarden.operators.ordering import with_row_numbers

TUNED_SUFFIX = "_tuned"
TIE_BREAKERS = ("f1", "precision", "roc_auc")


def _validation_score(metric: str) -> Column:
    return F.expr(f"coalesce(nanvl(val_{metric}, 0D), 0D)")


def _filter_successful_runs(runs: DataFrame, run_kind: str) -> DataFrame:
    return runs.filter((F.col("run_kind") == run_kind) & (F.col("status") == "SUCCESS"))


def get_top_baselines(
    runs: DataFrame, top: int = 3, metric: str = "recall", direction: str = "maximize"
) -> DataFrame:
    """Return each study's ``top`` successful baselines with their rank as ``place``. A missing metric counts as 0.

    Spark applies the limit per task before the shuffle, so a large study is never collected in one task.
    """
    score_cols = {
        f"val_{name}": _validation_score(name) for name in (metric, *TIE_BREAKERS)
    }
    primary_col, *tie_breaker_cols = score_cols
    order = [
        F.desc(primary_col) if direction == "maximize" else F.asc(primary_col),
        *map(F.desc, tie_breaker_cols),
    ]
    rank = F.row_number().over(
        Window.partitionBy("study_id").orderBy(*order, "algorithm_name", "run_id")
    )
    ranked = (
        _filter_successful_runs(runs, "baseline")
        .withColumns(score_cols)
        .withColumn("place", rank)
    )
    return ranked.filter(F.col("place") <= top)


def rank_baselines(runs: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """Rank the successful baselines within each study by one metric, breaking ties in favour of the earlier run."""
    baselines = _filter_successful_runs(runs, "baseline").select(
        "run_id",
        "study_id",
        "algorithm_name",
        _validation_score(metric).alias("selection_score"),
    )
    with_sort_key = baselines.withColumn("shortfall", F.expr("0D - selection_score"))
    ranked = with_row_numbers(
        with_sort_key, ["study_id"], ["shortfall", "run_id"], "place"
    )
    return ranked.selectExpr(
        *baselines.columns, "int(place) AS place", "place = 1 AS selected"
    )


def tuned_parameters(runs: DataFrame) -> DataFrame:
    """Return one row per parameter of each study's best trial, with trial values overriding the base parameters."""
    trials = _filter_successful_runs(runs, "trial").filter(
        "val_recall IS NOT NULL AND NOT isnan(val_recall)"
    )
    rank = F.row_number().over(
        Window.partitionBy("study_id").orderBy(F.desc("val_recall"), "run_id")
    )
    best_trials = trials.withColumn("place", rank).filter("place = 1")
    parsed = best_trials.withColumns(
        {
            name: F.filter(
                parse_members(F.col(name)), lambda entry: entry["text"].isNotNull()
            )
            for name in ("base_params", "trial_params")
        }
    )
    merged_params_sql = """inline(flatten(array_compact(array(
        transform(trial_params, own -> (own.key, own.text, true)),
        transform(
            filter(base_params, base -> array_contains(trial_params.key, base.key) IS NOT TRUE),
            base -> (base.key, base.text, false))
    )))) AS (param_name, param_value, tuned)"""
    return parsed.selectExpr(
        "study_id",
        merged_params_sql,
        "run_id",
        f"algorithm_name || '{TUNED_SUFFIX}' AS config_name",
        "val_recall AS best_score",
    )
