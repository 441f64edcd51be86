"""DuckDB reference queries for ``plans.evaluation``, using a cross join of scores and cutoffs."""

from flowwarden.plans.shared_sql import REGISTRY_CTES


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"if({denominator} = 0, 0, ({numerator}) / ({denominator}))"


def _counts(threshold: str) -> str:
    return f"""count(*) FILTER (is_attack = 0 AND probability < {threshold}) AS tn,
        count(*) FILTER (is_attack = 0 AND probability >= {threshold}) AS fp,
        count(*) FILTER (is_attack = 1 AND probability < {threshold}) AS fn,
        count(*) FILTER (is_attack = 1 AND probability >= {threshold}) AS tp"""


_ACCURACY = f"{_safe_divide_sql('tp + tn', 'tp + tn + fp + fn')} AS accuracy"
_DETECTION = f"""{_safe_divide_sql("tp", "tp + fp")} AS "precision", {_safe_divide_sql("tp", "tp + fn")} AS recall,
    {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1"""
_RATES = f"""{_ACCURACY}, {_DETECTION}, {_safe_divide_sql("fp", "fp + tn")} AS false_positive_rate,
    {_safe_divide_sql("fn", "fn + tp")} AS false_negative_rate"""

# isfinite is required: Parquet statistics exclude NaN, and DuckDB skips a range filter they appear to satisfy.
_IN_RANGE = "isfinite(probability) AND probability BETWEEN 0 AND 1"

PROTOCOL = f"""usable AS (SELECT * FROM model_scores WHERE is_attack IN (0, 1) AND {_IN_RANGE}),
curve AS (
    SELECT version_id, split_name, probability + 0e0 AS cutoff,
           count(*) FILTER (is_attack = 1) AS hits, count(*) FILTER (is_attack = 0) AS alarms,
           (sum(hits) OVER (whole ORDER BY probability DESC))::BIGINT AS tp,
           (sum(alarms) OVER (whole ORDER BY probability DESC))::BIGINT AS fp,
           (sum(hits) OVER whole)::BIGINT AS attacks, (sum(alarms) OVER whole)::BIGINT AS benign
    FROM usable GROUP BY version_id, split_name, probability WINDOW whole AS (PARTITION BY version_id, split_name)),
areas AS (
    SELECT version_id, split_name, attacks, benign,
           {_safe_divide_sql("sum(alarms * (tp - hits / 2))", "attacks * benign")} AS roc_auc,
           if(benign = 0, 0, {_safe_divide_sql("sum(hits * tp / (tp + fp))", "attacks")}) AS pr_auc
    FROM curve GROUP BY version_id, split_name, attacks, benign),
sweep AS (
    SELECT version_id, step::INT AS step, round(cutoff, 4) AS threshold, {_counts("cutoff")}, {_DETECTION},
           recall + {_safe_divide_sql("tn", "tn + fp")} - 1 AS youden_j
    FROM usable, (SELECT range AS step, if(step = 99, 0.99e0, 0.01e0 + step * 0.98e0 / 99) AS cutoff FROM range(100))
    WHERE split_name = 'val' GROUP BY version_id, step, cutoff),
objectives AS (
    SELECT version_id, threshold,
           unnest(['f1', 'recall', 'precision', 'youden_j', 'recall_at_precision']) AS objective,
           unnest([f1, recall, "precision", youden_j, if("precision" < 0.85, 0, recall)]) AS score
    FROM sweep),
best AS (
    SELECT version_id, objective, if(best_score = -1, 0.5, min(threshold)) AS threshold, best_score
    FROM (SELECT *, max(score) OVER (PARTITION BY version_id, objective) AS best_score FROM objectives)
    WHERE score >= best_score - 1e-12 GROUP BY version_id, objective, best_score),
latency AS (
    SELECT version_id, count(ms) AS timed_calls, coalesce(round(avg(ms), 4), 0) AS mean_ms,
           coalesce(round(median(ms), 4), 0) AS median_ms,
           coalesce(round(quantile_cont(ms, 0.95), 4), 0) AS p95_ms,
           coalesce(round(quantile_cont(ms, 0.99), 4), 0) AS p99_ms,
           coalesce(round(min(ms), 4), 0) AS min_ms, coalesce(round(max(ms), 4), 0) AS max_ms
    FROM (SELECT version_id, CASE WHEN isfinite(latency_ms) THEN latency_ms END AS ms FROM model_scores)
    GROUP BY version_id),
settings AS (
    SELECT version_id, objective, coalesce(threshold, 0.5) AS threshold
    FROM (SELECT DISTINCT version_id, unnest(['none', 'youden_j', 'f1']) AS objective FROM usable)
    LEFT JOIN best USING (version_id, objective)),
measured AS (
    SELECT version_id, objective, threshold, {_counts("threshold")}, {_RATES},
           roc_auc, pr_auc, p95_ms AS latency_p95_ms
    FROM usable JOIN settings USING (version_id) JOIN areas USING (version_id, split_name)
    JOIN latency USING (version_id)
    WHERE split_name = 'test' GROUP BY version_id, objective, threshold, roc_auc, pr_auc, p95_ms)"""

CLASSIFICATION_METRICS = f"""WITH {PROTOCOL}
SELECT version_id, split_name, {_counts("0.5")}, {_RATES} FROM usable GROUP BY version_id, split_name"""

ROC_AUC = f"WITH {PROTOCOL} SELECT * EXCLUDE (pr_auc) FROM areas"
AVERAGE_PRECISION = f"WITH {PROTOCOL} SELECT * EXCLUDE (roc_auc) FROM areas"
THRESHOLD_SWEEP = f"WITH {PROTOCOL} SELECT * FROM sweep"
BEST_THRESHOLD = f"WITH {PROTOCOL} SELECT * FROM best"
LATENCY_SUMMARY = f"WITH {PROTOCOL} SELECT * FROM latency"

SCORE_CURVE_POINTS = f"""WITH {PROTOCOL}
SELECT version_id, split_name, cutoff, tp, fp, {_safe_divide_sql("tp", "attacks")} AS recall,
       {_safe_divide_sql("fp", "benign")} AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM curve"""

SLICE_METRICS = f"""WITH {PROTOCOL},
slices AS (
    SELECT version_id, label, {_counts("threshold")}, {_ACCURACY}, {_DETECTION}
    FROM usable JOIN settings USING (version_id)
    WHERE split_name = 'test' AND objective = 'youden_j' GROUP BY version_id, label)
SELECT version_id, label, tn + fp + fn + tp AS sample_count, fn + tp AS true_attacks, tn + fp AS true_benign,
       fp + tp AS predicted_attacks, recall, "precision", f1, accuracy
FROM slices"""

APPLY_BOUND_THRESHOLD = f"""WITH {REGISTRY_CTES}
SELECT version_id, sample_id, threshold,
       CASE WHEN {_IN_RANGE} THEN (probability >= threshold)::INT END AS prediction
FROM model_scores LEFT JOIN bound USING (version_id)"""

EVALUATE_CANDIDATES = f"""WITH {PROTOCOL}
SELECT version_id, if(objective = 'none', 'default', 'selected') AS setting, * EXCLUDE (version_id, objective),
       least(recall, roc_auc, pr_auc) >= 0.9 AND f1 >= 0.85 AND latency_p95_ms <= 20 AS gates_passed
FROM measured WHERE objective <> 'f1'"""

QUALITY_GATE_AUDIT = f"""
SELECT * EXCLUDE (all_passed),
       if(bound = 'min', actual_value >= required_value, actual_value <= required_value) AS passed, all_passed
FROM (SELECT version_id, unnest(['recall', 'f1', 'roc_auc', 'pr_auc', 'latency_p95_ms']) AS metric,
             unnest(['min', 'min', 'min', 'min', 'max']) AS bound,
             unnest([0.9, 0.85, 0.9, 0.9, 20]::DOUBLE[]) AS required_value,
             unnest([recall, f1, roc_auc, pr_auc, latency_p95_ms]) AS actual_value, gates_passed AS all_passed
      FROM ({EVALUATE_CANDIDATES}) WHERE setting = 'selected')"""

CHOOSE_CANDIDATE = f"""WITH {PROTOCOL},
recalls AS (
    SELECT version_id, threshold, {_counts("threshold")}, {_DETECTION}
    FROM usable JOIN settings USING (version_id)
    WHERE split_name = 'val' AND objective = 'youden_j' GROUP BY version_id, threshold)
SELECT version_id, model_name, threshold, recall AS val_recall,
       row_number() OVER (PARTITION BY model_name ORDER BY recall DESC, version_no, version_id) = 1 AS chosen
FROM recalls JOIN model_versions USING (version_id)"""
