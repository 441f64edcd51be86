"""DuckDB SQL equivalents of ``plans.serving``. Scoring evaluates every flow against every tree leaf."""

from flowwarden.plans.shared_sql import (
    ALIGNED_CTES,
    BASE_COLUMNS_SQL,
    DERIVED_EXPRESSIONS,
    REGISTRY_CTES,
    fill_zero_sql,
    string_list_sql,
)
from flowwarden.plans.traffic_sql import CAPTURE_FLOW_FEATURES, SESSION_FLOW_FEATURES
from flowwarden.schema import BASE_COLUMNS, MODEL_FEATURES

_ALL_FEATURES = f"[{fill_zero_sql('x')} FOR x IN [{BASE_COLUMNS_SQL}]] || [{', '.join(DERIVED_EXPRESSIONS.values())}]::DOUBLE[] AS inputs"
_UNPACKED = ", ".join(
    f"features[{index}] AS {name}" for index, name in enumerate(BASE_COLUMNS, 1)
)
_CHAMPION = "(SELECT * FROM served WHERE alias_name = 'champion')"


def _scored_cte(rows: str) -> str:
    """Build the ``scored`` CTE from a query with ``inputs``, ``version_id`` and ``threshold`` columns."""
    feature_value = "coalesce(inputs[c.position], 0)"
    return f"""unscored AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({rows})),
    leaves AS (
        SELECT version_id, leaf_value,
               [{{position: list_position({string_list_sql(MODEL_FEATURES)}, c.feature), low: c.low, high: c.high}}
                FOR c IN conditions] AS tests
        FROM model_leaves WHERE isfinite(leaf_value)),
    margins AS (
        SELECT row_no, sum(leaf_value) AS margin FROM unscored JOIN leaves USING (version_id)
        WHERE len([c FOR c IN tests IF {feature_value} < c.low OR {feature_value} >= c.high]) = 0 GROUP BY row_no),
    scored AS (
        SELECT *, CASE WHEN version_id IS NOT NULL THEN 1 / (1 + exp(-coalesce(margin, 0))) END AS exact,
               round(exact, 4) AS probability, (exact >= threshold)::INT AS prediction
        FROM unscored LEFT JOIN margins USING (row_no))"""


ALIGN_REQUEST_FEATURES = f"WITH {ALIGNED_CTES} SELECT * FROM aligned"

SCORE_FLOWS = f"""WITH {REGISTRY_CTES},
{_scored_cte(f"SELECT record_id, version_id, threshold, {_ALL_FEATURES} FROM flows, {_CHAMPION}")}
SELECT record_id, version_id, probability, prediction FROM scored"""

SHADOW_SCORE_CHALLENGER = f"""WITH {REGISTRY_CTES},
{_scored_cte(f"SELECT record_id, label, served.*, {_ALL_FEATURES} FROM flows, served")}
SELECT a.label, count(*) AS flow_count,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_flag,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 0) AS champion_only,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 1) AS challenger_only,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 0) AS neither_flags,
       avg(a.exact) AS champion_mean, avg(b.exact) AS challenger_mean
FROM scored a JOIN scored b USING (record_id)
WHERE a.alias_name = 'champion' AND b.alias_name = 'challenger' GROUP BY a.label"""

SCORE_WITH_MODEL_RELOAD = f"""WITH {REGISTRY_CTES}, {ALIGNED_CTES},
in_force AS (
    SELECT request_id, last(version_id ORDER BY change_id) AS version_id
    FROM bodies JOIN alias_log ON model_name = 'edge' AND alias_name = 'champion' AND changed_at <= received_at
    GROUP BY request_id),
servable AS (SELECT * FROM in_force JOIN bound USING (version_id) WHERE threshold IS NOT NULL),
{_scored_cte("SELECT *, features AS inputs FROM aligned LEFT JOIN servable USING (request_id)")}
SELECT request_id, if(version_id IS NULL, 503, 200) AS status_code, version_id, threshold, probability, prediction
FROM scored"""

SCORE_PREDICT_REQUESTS = f"""WITH {REGISTRY_CTES}, {ALIGNED_CTES},
{_scored_cte(f"SELECT *, features AS inputs FROM aligned LEFT JOIN {_CHAMPION} ON true")}
SELECT request_id, inputs IS NOT NULL AS valid, version_id, probability, prediction,
       ['REST_API_BENIGN', 'REST_API_ATTACK'][prediction + 1] AS event_type
FROM bodies LEFT JOIN scored USING (request_id)"""

LOGGED_PREDICT_REQUESTS = f"""
SELECT DISTINCT request_id, received_at AS event_ts, coalesce(client_ip, '127.0.0.1') AS client_ip, event_type,
       200 AS status_code, probability AS threat_probability, prediction AS is_attack, false AS synced
FROM ({SCORE_PREDICT_REQUESTS}) JOIN predict_requests USING (request_id) WHERE prediction IS NOT NULL"""


def _header_value_sql(name: str, default: str) -> str:
    return f"coalesce([h.value FOR h IN headers IF lower(h.name) = '{name}'][1], '{default}')"


GATEWAY_VERDICTS = f"""WITH {REGISTRY_CTES},
captures AS (SELECT capture_id, {_UNPACKED} FROM ({CAPTURE_FLOW_FEATURES})),
{_scored_cte(f"SELECT capture_id, version_id, threshold, {_ALL_FEATURES} FROM captures, {_CHAMPION}")},
asked AS (
    SELECT DISTINCT request_id, capture_id, coalesce(client_ip, '127.0.0.1') AS client,
           {_header_value_sql("user-agent", "unknown")} AS user_agent, lower({_header_value_sql("x-attack", "")}) AS hint,
           contains(hint, 'scan') OR contains(lower({_header_value_sql("x-flag", "")}), 'syn') AS scan,
           scan OR contains(hint, 'flood') AS forced
    FROM gateway_requests),
typed AS (
    SELECT *, if(forced, greatest(probability, 0.999), probability) AS threat_probability,
           CASE WHEN NOT forced AND prediction = 0 THEN 'BENIGN'
                WHEN scan THEN 'SYN_PORT_SCAN'
                WHEN regexp_matches(hint, 'flood|dos') THEN 'DOS_EXPLOIT_FLOOD'
                ELSE 'MALICIOUS_FLOW' END AS event_type,
           event_type <> 'BENIGN' OR threat_probability >= threshold AS blocked
    FROM asked JOIN scored USING (capture_id))
SELECT request_id, client AS client_ip, user_agent, event_type, if(blocked, 403, 200) AS status_code,
       threat_probability, blocked::INT AS is_attack
FROM typed"""

_SESSION = "src_ip, src_port, dst_ip, dst_port, ip_protocol, session_start, session_end"

SESSION_ALERTS = f"""WITH {REGISTRY_CTES},
sessions AS (SELECT {_SESSION}, {_UNPACKED} FROM ({SESSION_FLOW_FEATURES})),
{_scored_cte(f"SELECT {_SESSION}, total_fwd_packets, version_id, threshold, {_ALL_FEATURES} FROM sessions, {_CHAMPION}")}
SELECT {_SESSION}, total_fwd_packets::BIGINT AS packet_count, version_id, probability
FROM scored WHERE prediction = 1"""
