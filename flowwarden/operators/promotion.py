"""Champion/challenger model promotion: compare versions and decide which one to serve."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.config import Policy
from flowwarden.functions.metrics import LOWER_IS_BETTER, VERSION_METRICS
from flowwarden.operators import aliases, evaluation
from flowwarden.operators.joins import lookup
from flowwarden.sources.workspace import checkpoint_df

_SPELLED_OUT = {
    "tn": "true_negatives",
    "fp": "false_positives",
    "fn": "false_negatives",
    "tp": "true_positives",
}


def compute_version_metrics(
    scores: DataFrame, policy: Policy, versions: DataFrame | None = None
) -> DataFrame:
    """Return ``version_id`` and a ``measured`` struct of metrics for each version with test scores.

    If ``versions`` is given, only those versions are evaluated.
    """
    if versions is not None:
        scores = lookup(
            scores,
            versions.select("version_id").distinct(),
            ["version_id"],
            "left_semi",
        )
    selected_metrics = evaluation.measure(scores, policy.threshold).filter(
        "setting = 'selected'"
    )
    return checkpoint_df(
        selected_metrics.select(
            "version_id", F.struct(*VERSION_METRICS).alias("measured")
        )
    )


def _with_version_metrics(
    pairs: DataFrame, scores: DataFrame, policy: Policy
) -> DataFrame:
    """Add the metric structs ``candidate`` and ``champion``; each is null for a version without test scores."""
    version_ids = pairs.select(
        F.explode(F.array("candidate_id", "champion_id")).alias("version_id")
    )
    version_metrics = compute_version_metrics(scores, policy, version_ids)
    for role in ("candidate", "champion"):
        pairs = pairs.join(
            version_metrics.toDF(f"{role}_id", role), f"{role}_id", "left"
        )
    return pairs


def _delta(metric: str, candidate: Column, champion: Column) -> Column:
    """Return the candidate's metric minus the champion's, rounded so that a negligible gain counts as zero."""
    return F.round(candidate[metric] - champion[metric], 4).cast("double")


def build_policy_checks(policy: Policy, candidate: Column, champion: Column) -> Column:
    """Build the policy's checks for a candidate. Improvement is required only if the champion has metrics."""
    checks = evaluation.build_limit_checks(policy.gates, candidate)
    for gate in policy.gates:
        if gate.improve:
            delta = _delta(gate.metric, candidate, champion)
            is_improved = delta < 0 if gate.metric in LOWER_IS_BETTER else delta > 0
            improvement_check = evaluation.build_check(
                gate.metric, "improvement", 0.0, delta, is_improved
            )
            checks.append(F.when(champion.isNotNull(), improvement_check))
    return F.when(candidate.isNotNull(), evaluation.build_check_array(checks))


def _is_promotable(checks: Column) -> Column:
    return F.coalesce(evaluation.all_passed(checks), F.lit(False))


def compare(scores: DataFrame, alias_log: DataFrame, policy: Policy) -> DataFrame:
    """Compare each model's champion and challenger on every metric; ``delta`` is challenger minus champion."""
    champions = aliases.resolve_alias(alias_log, aliases.CHAMPION, "champion_id")
    pairs = champions.join(
        aliases.resolve_alias(alias_log, aliases.CHALLENGER, "candidate_id"),
        "model_name",
    )
    challenger = F.col("candidate")
    champion = F.col("champion")
    metric_structs = [
        F.struct(
            F.lit(_SPELLED_OUT.get(metric, metric)).alias("metric"),
            "champion_id",
            F.col("candidate_id").alias("challenger_id"),
            champion[metric].cast("double").alias("champion_value"),
            challenger[metric].cast("double").alias("challenger_value"),
            _delta(metric, challenger, champion).alias("delta"),
        )
        for metric in VERSION_METRICS
    ]
    with_metrics = _with_version_metrics(pairs, scores, policy).filter(
        challenger.isNotNull() & champion.isNotNull()
    )
    return with_metrics.select("model_name", F.inline(F.array(*metric_structs)))


def candidates(versions: DataFrame, alias_log: DataFrame) -> DataFrame:
    """Return each model's latest version as ``candidate_id``, unless it is already the ``champion_id``."""
    latest_version = F.max_by("version_id", F.struct("version_no", "version_id")).alias(
        "candidate_id"
    )
    champions = aliases.resolve_alias(alias_log, aliases.CHAMPION, "champion_id")
    pairs = (
        versions.groupBy("model_name")
        .agg(latest_version)
        .join(champions, "model_name", "left")
    )
    return pairs.filter("NOT candidate_id <=> champion_id")


def decide(scores: DataFrame, pairs: DataFrame, policy: Policy) -> DataFrame:
    """Return a promotion decision per row of ``candidates``, with its ``checks``, ``reasons`` and metric ``deltas``."""
    candidate = F.col("candidate")
    champion = F.col("champion")
    checks = F.col("checks")
    deltas = F.struct(
        *[
            _delta(metric, candidate, champion).alias(metric)
            for metric in VERSION_METRICS
        ]
    )
    reasons = (
        F.when(F.col("promoted"), F.lit(["every rule is met"]))
        .when(candidate.isNull(), F.lit(["the candidate has no test scores"]))
        .otherwise(evaluation.failure_reasons(checks))
    )
    return (
        _with_version_metrics(pairs, scores, policy)
        .withColumn("checks", build_policy_checks(policy, candidate, champion))
        .withColumn("promoted", _is_promotable(checks))
        .select(
            "model_name",
            "candidate_id",
            F.col("champion_id").alias("champion_before"),
            champion.isNull().alias("first_release"),
            "promoted",
            F.expr("IF(promoted, candidate_id, champion_id) AS champion_after"),
            "candidate",
            "champion",
            deltas.alias("deltas"),
            "checks",
            reasons.alias("reasons"),
        )
    )


def replay(scores: DataFrame, versions: DataFrame, policy: Policy) -> DataFrame:
    """Apply the policy to every model's versions in order, starting without a champion.

    Each decision depends on the previous one, so a model's evaluated versions are collected into one array and
    reduced in order. The array size depends on the number of registered versions, not the number of scores.
    """
    with_metrics = versions.join(compute_version_metrics(scores, policy), "version_id")
    history = F.sort_array(
        F.collect_list(F.struct("version_no", "version_id", "measured"))
    )

    def append_if_promoted(champions: Column, version: Column) -> Column:
        checks = build_policy_checks(
            policy,
            version["measured"],
            F.try_element_at(champions, F.lit(-1))["measured"],
        )
        return F.when(
            _is_promotable(checks), F.concat(champions, F.array(version))
        ).otherwise(champions)

    champion_history = F.aggregate(
        "history", F.slice("history", 1, 0), append_if_promoted
    )
    promoted_ids = (
        with_metrics.groupBy("model_name")
        .agg(history.alias("history"))
        .select(F.explode(champion_history["version_id"]).alias("promoted_id"))
    )
    model_window = Window.partitionBy("model_name").orderBy("version_no", "version_id")
    champion = F.last("promoted_id", ignorenulls=True).over(
        model_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.join(promoted_ids, F.col("version_id") == F.col("promoted_id"), "left")
        .withColumn("champion_before", champion)
        .selectExpr(
            "version_id",
            "model_name",
            "champion_before",
            "promoted_id IS NOT NULL AS promoted",
            "coalesce(promoted_id, champion_before) AS champion_after",
        )
    )
