"""Classification quality and latency metrics per group.

Scores have a ground-truth label, ``is_attack``, and a ``probability``. Only rows that pass
``filter_valid_scores`` are counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.metrics import RATES, confusion_counts, rates
from flowwarden.functions.numeric import constant_array, is_finite, safe_divide
from flowwarden.operators.joins import lookup
from flowwarden.operators.ordering import with_bucket_index, running_counts
from flowwarden.operators.quantiles import approximate_quantiles, exact_quantiles

LATENCY_QUANTILES = {"median_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_BROADCAST_EDGES = 4_000_000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the scores with a binary label and a probability within [0, 1]."""
    return scores.filter("is_attack IN (0, 1) AND probability BETWEEN 0D AND 1D")


def confusion_matrix(
    scores: DataFrame, keys: Sequence[str], threshold: float | Column = 0.5
) -> DataFrame:
    """Compute the confusion matrix and error rates, predicting an attack when probability >= ``threshold``."""
    counts = confusion_counts(F.col("probability") >= threshold)
    return (
        filter_valid_scores(scores)
        .groupBy(*keys)
        .agg(*counts)
        .withColumns(rates(*RATES))
    )


def metrics_by_label(
    scores: DataFrame, keys: Sequence[str], threshold: float | Column
) -> DataFrame:
    """Compute detection metrics per ``label``, since overall recall hides rare attack families."""
    return confusion_matrix(scores, [*keys, "label"], threshold).selectExpr(
        *keys,
        "label",
        "tn + fp + fn + tp AS sample_count",
        "tp + fn AS true_attacks",
        "tn + fp AS true_benign",
        "tp + fp AS predicted_attacks",
        "recall",
        "precision",
        "f1",
        "accuracy",
    )


def _class_counts() -> dict[str, Column]:
    return {
        "attacks": F.expr("count_if(is_attack = 1)"),
        "benign": F.expr("count_if(is_attack = 0)"),
    }


def _scores_as_cutoffs(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_valid_scores(scores).selectExpr(
        *keys, "is_attack", "probability + 0D AS cutoff"
    )


def _cumulative_class_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return running_counts(
        _scores_as_cutoffs(scores, keys),
        keys,
        "cutoff",
        _class_counts(),
        descending=True,
    )


def curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ROC and precision-recall curve points, with TP and FP counts, at every distinct probability."""
    true_positives = F.col("attacks_upto")
    false_positives = F.col("benign_upto")
    return _cumulative_class_counts(scores, keys).select(
        *keys,
        "cutoff",
        true_positives.alias("tp"),
        false_positives.alias("fp"),
        safe_divide(true_positives, F.col("attacks_total")).alias("recall"),
        safe_divide(false_positives, F.col("benign_total")).alias(
            "false_positive_rate"
        ),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
    )


def _compute_auc(
    steps: DataFrame, keys: Sequence[str], precision_sql: str
) -> DataFrame:
    sums = steps.groupBy(*keys).agg(
        F.expr(
            "sum(attacks * (benign_total - benign_upto + benign / 2D)) AS ordered_pairs"
        ),
        F.expr(f"sum(attacks * {precision_sql}) AS precisions"),
        F.expr("coalesce(sum(attacks), 0) AS attacks"),
        F.expr("coalesce(sum(benign), 0) AS benign"),
    )
    has_both_classes = "attacks > 0 AND benign > 0"
    return sums.selectExpr(
        *keys,
        "attacks",
        "benign",
        f"IF({has_both_classes}, least(ordered_pairs / (double(attacks) * benign), 1D), 0D) AS roc_auc",
        f"IF({has_both_classes}, least(precisions / attacks, 1D), 0D) AS pr_auc",
    )


def ranking_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count half) and ``pr_auc`` (a step sum); both are 0 if a class is absent.

    MLlib's evaluator bins the scores and interpolates the precision-recall curve, which overestimates its area.
    """
    return _compute_auc(
        _cumulative_class_counts(scores, keys),
        keys,
        "(attacks_upto / (attacks_upto + benign_upto))",
    )


def approximate_ranking_metrics(
    scores: DataFrame, keys: Sequence[str], bins: int = 2000
) -> DataFrame:
    """Estimate ``ranking_metrics`` in two scans that shuffle only sketches and bin counts.

    The bin edges are quantiles of each group's attack scores, and every edge gets its own bin. Ordering is
    therefore lost only between adjacent edges, a range that holds at most about 1.4/``bins`` of the attacks
    regardless of skew or ties. That bounds the error of ``roc_auc`` by 0.7/``bins``, and that of ``pr_auc`` by
    the same bound times the total variation of precision, which grows only logarithmically with the row count.
    """
    cutoffs = _scores_as_cutoffs(scores, keys)
    attack_quantiles = F.percentile_approx(
        F.expr("IF(is_attack = 1, cutoff, NULL)"),
        constant_array([i / bins for i in range(bins + 1)], "double"),
        10 * bins,
    )
    edges = cutoffs.groupBy(*keys).agg(attack_quantiles.alias("edges"))
    with_edges = lookup(cutoffs, edges, keys, max_rows=_BROADCAST_EDGES // bins)
    bucketed = with_bucket_index(
        with_edges, "passed", F.col("cutoff"), F.col("edges"), bins + 1
    )
    bin_no = F.expr("2 * passed - IF(get(edges, passed - 1) = cutoff, 1, 0)").alias(
        "bin_no"
    )
    bin_counts = bucketed.groupBy(*keys, bin_no).agg(
        *[count.alias(name) for name, count in _class_counts().items()]
    )

    group_window = Window.partitionBy(*keys)
    for name in ("attacks", "benign"):
        bin_counts = bin_counts.withColumns(
            {
                f"{name}_upto": F.sum(name).over(
                    group_window.orderBy(F.desc("bin_no"))
                ),
                f"{name}_total": F.sum(name).over(group_window),
            }
        )
    # In a bin between two edges, an attack ranks below half of the bin's other rows on average.
    fraction_below = "IF(bin_no % 2 = 0, 0.5D, 0D)"
    tp_sql = f"(attacks_upto - {fraction_below} * (attacks - 1))"
    return _compute_auc(
        bin_counts,
        keys,
        f"({tp_sql} / ({tp_sql} + benign_upto - {fraction_below} * benign))",
    )


def latency_stats(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact statistics of the finite ``latency_ms`` values, rounded to 4 decimals; 0 if there are none."""
    latencies = calls.select(
        *keys, F.when(is_finite(F.col("latency_ms")), F.col("latency_ms")).alias("ms")
    )
    basic_stats = latencies.groupBy(*keys).agg(
        F.count("ms").alias("timed_calls"),
        F.avg("ms").alias("mean_ms"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
    )
    quantiles = exact_quantiles(
        latencies.filter("ms IS NOT NULL"), keys, "ms", LATENCY_QUANTILES
    )
    stat_cols = ["mean_ms", *LATENCY_QUANTILES, "min_ms", "max_ms"]
    return basic_stats.join(quantiles, list(keys), "left").selectExpr(
        *keys,
        "timed_calls",
        *[f"coalesce(round({name}, 4), 0D) AS {name}" for name in stat_cols],
    )


def approximate_latency_stats(calls: DataFrame, key: str) -> DataFrame:
    """Estimate latency percentiles per ``key`` and overall in one scan. The overall row has a null key."""
    timed_calls = calls.filter(is_finite(F.col("latency_ms")))
    exploded = timed_calls.select(
        F.explode(F.array(key, F.lit(None))).alias(key), "latency_ms"
    )
    return approximate_quantiles(
        exploded, [key], "latency_ms", LATENCY_QUANTILES
    ).withColumnRenamed("n", "timed_calls")
