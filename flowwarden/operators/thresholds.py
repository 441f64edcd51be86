"""Selection of the probability threshold at which a flow is classified as an attack.

All cutoffs are evaluated in one pass: scores are bucketed by the number of cutoffs they meet or exceed, so a group
of any size is aggregated into a histogram with one entry per cutoff.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.config import ThresholdSearch
from flowwarden.functions.metrics import rates
from flowwarden.functions.numeric import constant_array
from flowwarden.operators.joins import lookup
from flowwarden.operators.metrics import filter_valid_scores
from flowwarden.operators.ordering import with_bucket_index

# Objective values within this tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12
_WORST_SCORE = -1


def sweep_thresholds(
    scores: DataFrame, keys: Sequence[str], search: ThresholdSearch = ThresholdSearch()
) -> DataFrame:
    """Compute the confusion matrix and objectives at each exact cutoff. The reported ``threshold`` is rounded."""
    cutoffs = constant_array(search.cutoffs(), "double")
    histograms_df = (
        with_bucket_index(
            filter_valid_scores(scores),
            "reached",
            F.col("probability"),
            cutoffs,
            search.steps,
        )
        .groupBy(*keys, "reached", "is_attack")
        .agg(F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("reached", "is_attack", "n")).alias("bins"))
        .filter("size(bins) > 0")
    )

    def build_count_sql(name: str, true_label: int, comparison: str) -> str:
        predicate = f"bin.is_attack = {true_label} AND bin.reached {comparison} step"
        return f"aggregate(bins, 0L, (total, bin) -> total + IF({predicate}, bin.n, 0L)) AS {name}"

    count_exprs = [
        build_count_sql("tn", 0, "<="),
        build_count_sql("fp", 0, ">"),
        build_count_sql("fn", 1, "<="),
        build_count_sql("tp", 1, ">"),
    ]
    per_cutoff_df = histograms_df.select(
        *keys, "bins", F.posexplode(cutoffs).alias("step", "cutoff")
    )
    confusion_df = per_cutoff_df.selectExpr(
        *keys, "step", "round(cutoff, 4) AS threshold", *count_exprs
    )
    return confusion_df.withColumns(rates("precision", "recall", "f1", "youden_j"))


def _objective(search: ThresholdSearch) -> Column:
    if search.min_precision is None:
        return F.col(search.objective)
    return F.when(
        F.col("precision") >= search.min_precision, F.col(search.objective)
    ).otherwise(0.0)


def find_best_thresholds(
    scores: DataFrame, keys: Sequence[str], searches: Mapping[str, ThresholdSearch]
) -> DataFrame:
    """Return the lowest ``threshold`` that achieves the objective's ``best_score``, per group and named search."""
    first_search = next(iter(searches.values()))
    if any(
        (search.cutoffs(), search.default)
        != (first_search.cutoffs(), first_search.default)
        for search in searches.values()
    ):
        raise ValueError(
            "searches that share a pass must share their cutoffs and default"
        )
    objective_structs = [
        F.struct(F.lit(name).alias("objective"), _objective(search).alias("score"))
        for name, search in searches.items()
    ]
    scored_df = sweep_thresholds(scores, keys, first_search).select(
        *keys, "threshold", F.inline(F.array(*objective_structs))
    )
    best_score = F.max("score").over(Window.partitionBy(*keys, "objective"))
    best_df = scored_df.withColumn("best_score", best_score).filter(
        F.col("score") >= F.col("best_score") - _TIE_TOLERANCE
    )
    threshold = F.when(
        F.max("best_score") > _WORST_SCORE, F.min("threshold")
    ).otherwise(first_search.default)
    return best_df.groupBy(*keys, "objective").agg(
        threshold.alias("threshold"), F.max("best_score").alias("best_score")
    )


def with_chosen_threshold(
    df: DataFrame,
    validation_scores: DataFrame,
    keys: Sequence[str],
    search: ThresholdSearch,
) -> DataFrame:
    """Add the ``threshold`` tuned on each group's validation scores, or the default if it has none."""
    if not search.enabled:
        return df.withColumn("threshold", F.lit(float(search.default)))
    thresholds_df = find_best_thresholds(
        validation_scores, keys, {search.objective: search}
    ).select(*keys, "threshold")
    return lookup(df, thresholds_df, keys, "left").fillna(
        {"threshold": float(search.default)}
    )


def decide(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if ``probability >= threshold``, else 0; null if either is null or the probability is not in [0, 1]."""
    return F.when(probability.between(0.0, 1.0), (probability >= threshold).cast("int"))
