"""DuckDB SQL equivalents of the ``plans.registry`` jobs."""

from flowwarden.plans.evaluation_sql import PROTOCOL
from flowwarden.plans.shared_sql import REGISTRY_CTES, json_members_sql, fill_zero_sql

ALIAS_STATE = f"WITH {REGISTRY_CTES} SELECT * FROM aliases"

RESOLVE_ALIAS_THRESHOLD = f"""WITH {REGISTRY_CTES}
SELECT model_name, alias_name, aliases.version_id,
       CASE WHEN aliases.version_id IS NULL THEN 'no_alias'
            WHEN bound.version_id IS NULL THEN 'unknown_version'
            WHEN tagged IS NOT TRUE THEN 'missing_threshold'
            WHEN threshold IS NULL THEN 'invalid_threshold' ELSE 'ok' END AS status,
       threshold
FROM (SELECT DISTINCT model_name, unnest(['champion', 'challenger']) AS alias_name FROM model_versions)
LEFT JOIN aliases USING (model_name, alias_name) LEFT JOIN bound ON bound.version_id = aliases.version_id"""

_SCORES = [
    f"{fill_zero_sql(name)} AS {name}"
    for name in ("val_recall", "val_f1", "val_precision", "val_roc_auc")
]
_BASELINES = f"""(
    SELECT study_id, run_id, algorithm_name, {", ".join(_SCORES)}
    FROM training_runs WHERE run_kind = 'baseline' AND status = 'SUCCESS')"""

RANK_TOURNAMENT_RUNS = f"""
SELECT study_id, (row_number() OVER ranking)::INT AS place, run_id, algorithm_name,
       val_recall, val_f1, val_precision, val_roc_auc
FROM {_BASELINES}
WINDOW ranking AS (PARTITION BY study_id
                   ORDER BY val_recall DESC, val_f1 DESC, val_precision DESC, val_roc_auc DESC, algorithm_name, run_id)
QUALIFY place <= 3"""

SELECT_BASELINE_BY_METRIC = f"""
SELECT run_id, study_id, algorithm_name, val_roc_auc AS selection_score,
       (row_number() OVER (PARTITION BY study_id ORDER BY val_roc_auc DESC, run_id))::INT AS place,
       place = 1 AS selected
FROM {_BASELINES}"""

BEST_TRIAL_CONFIG = f"""
WITH best AS (
    SELECT * FROM training_runs WHERE run_kind = 'trial' AND status = 'SUCCESS' AND NOT isnan(val_recall)
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY val_recall DESC, run_id) = 1),
layers AS (SELECT run_id, unnest([false, true]) AS tuned, unnest([base_params, trial_params]) AS params FROM best)
SELECT study_id, name AS param_name, text AS param_value, tuned, run_id, algorithm_name || '_tuned' AS config_name,
       val_recall AS best_score
FROM best JOIN {json_members_sql("layers", "run_id, tuned", "params")} USING (run_id) WHERE text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY tuned DESC) = 1"""

REGISTER_TOURNAMENT_WINNERS = f"""
SELECT run_id, model_name,
       ((SELECT coalesce(max(version_no), 0) FROM model_versions v WHERE v.model_name = r.model_name)
        + row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id))::INT AS version_no,
       'runs:/' || run_id || '/model' AS source_uri,
       (SELECT coalesce(max(version_id), 0) FROM model_versions)
        + row_number() OVER (ORDER BY started_at, run_id) AS version_id
FROM training_runs r ANTI JOIN model_versions USING (run_id)
WHERE run_id IN (SELECT run_id FROM ({RANK_TOURNAMENT_RUNS}) WHERE place = 1)"""

ROLLBACK_CHAMPION = f"""WITH {REGISTRY_CTES},
moves AS (
    SELECT model_name, version_id AS champion_before,
           (SELECT arg_max(l.version_id, l.change_id) FROM alias_log l
            WHERE l.model_name = a.model_name AND l.alias_name = 'champion' AND l.version_id <> a.version_id) AS earlier
    FROM aliases a WHERE alias_name = 'champion')
SELECT model_name, champion_before, coalesce(earlier, champion_before) AS champion_after,
       earlier IS NOT NULL AS rolled_back, threshold
FROM moves LEFT JOIN bound ON version_id = coalesce(earlier, champion_before)"""

_CONTESTS = f"""{REGISTRY_CTES}, {PROTOCOL},
contenders AS (
    SELECT *, least(pr_auc, recall, roc_auc) >= 0.9 AND least("precision", f1) >= 0.85 AND latency_p95_ms <= 20
              AS qualifies
    FROM measured WHERE objective = 'f1'),
figures AS (
    UNPIVOT (SELECT version_id, tn AS true_negatives, fp AS false_positives, fn AS false_negatives,
                    tp AS true_positives, * EXCLUDE (version_id, objective, threshold, tn, fp, fn, tp, qualifies)
             FROM contenders)
    ON COLUMNS(* EXCLUDE (version_id)) INTO NAME metric VALUE figure),
decisions AS (
    SELECT n.model_name, candidate_id, a.version_id AS champion_before, old.version_id IS NULL AS first_release,
           round(new.pr_auc - old.pr_auc, 4) AS pr_auc_delta,
           coalesce(new.qualifies AND (first_release OR pr_auc_delta > 0), false) AS promoted,
           if(promoted, candidate_id, champion_before) AS champion_after
    FROM (SELECT model_name, last(version_id ORDER BY version_no, version_id) AS candidate_id
          FROM model_versions GROUP BY model_name) n
    LEFT JOIN aliases a ON a.model_name = n.model_name AND a.alias_name = 'champion'
    LEFT JOIN contenders new ON new.version_id = candidate_id
    LEFT JOIN contenders old ON old.version_id = a.version_id
    WHERE candidate_id IS DISTINCT FROM a.version_id)"""

PROMOTE_CANDIDATES = f"WITH {_CONTESTS} SELECT * FROM decisions"

COMPARE_CHAMPION_CHALLENGER = f"""WITH {_CONTESTS},
held AS (SELECT * FROM aliases JOIN figures USING (version_id))
SELECT model_name, metric, a.version_id AS champion_id, b.version_id AS challenger_id, a.figure AS champion_value,
       b.figure AS challenger_value, round(b.figure - a.figure, 4) AS delta
FROM held a JOIN held b USING (model_name, metric) WHERE a.alias_name = 'champion' AND b.alias_name = 'challenger'"""

PROMOTION_RULE_CHECKS = f"""WITH {_CONTESTS},
rules (metric, rule, limit_value) AS (VALUES
    ('pr_auc', 'minimum', 0.9e0), ('recall', 'minimum', 0.9e0), ('roc_auc', 'minimum', 0.9e0),
    ('precision', 'minimum', 0.85e0), ('f1', 'minimum', 0.85e0), ('latency_p95_ms', 'maximum', 20e0),
    ('pr_auc', 'improvement', 0e0))
SELECT model_name, metric, rule, candidate_id, limit_value,
       if(rule = 'improvement', pr_auc_delta, figure) AS actual_value,
       CASE rule WHEN 'minimum' THEN actual_value >= limit_value WHEN 'maximum' THEN actual_value <= limit_value
                 ELSE actual_value > limit_value END AS passed
FROM decisions JOIN figures ON version_id = candidate_id JOIN rules USING (metric)
WHERE rule <> 'improvement' OR NOT first_release"""

REPLAY_PROMOTIONS = f"""WITH RECURSIVE {_CONTESTS},
queue AS MATERIALIZED (
    SELECT version_id, model_name, pr_auc, qualifies,
           row_number() OVER (PARTITION BY model_name ORDER BY version_no, version_id) AS turn
    FROM model_versions LEFT JOIN contenders USING (version_id)),
turns (version_id, model_name, champion_before, promoted, champion_after, best, turn) AS (
    SELECT DISTINCT NULL::BIGINT, model_name, NULL::BIGINT, false, NULL::BIGINT, NULL::DOUBLE, 0::BIGINT FROM queue
    UNION ALL
    SELECT q.version_id, q.model_name, t.champion_after,
           coalesce(q.qualifies AND (t.best IS NULL OR round(q.pr_auc - t.best, 4) > 0), false) AS wins,
           if(wins, q.version_id, t.champion_after), if(wins, q.pr_auc, t.best), q.turn
    FROM turns t JOIN queue q ON q.model_name = t.model_name AND q.turn = t.turn + 1)
SELECT version_id, model_name, champion_before, promoted, champion_after FROM turns WHERE turn > 0"""
