"""DuckDB SQL fragments shared by the ``*_sql`` modules. CTE fragments include their own table names."""

from collections.abc import Iterable

from flowwarden.schema import (
    BASE_COLUMNS,
    DERIVED_COLUMNS,
    MODEL_COLUMNS,
    MODEL_FEATURES,
)

BOUNDARY_SQL = "TIMESTAMP '2025-03-17'"
BASE_COLUMNS_SQL = ", ".join(BASE_COLUMNS)


def string_list_sql(values: Iterable[str]) -> str:
    return "['" + "', '".join(values) + "']"


def number(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def cast_float_sql(expr: str) -> str:
    """Build a cast to FLOAT that returns signed infinity on overflow."""
    return f"coalesce(TRY_CAST({expr} AS FLOAT), (({expr}) * 'inf'::DOUBLE)::FLOAT)"


def fill_zero_sql(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} ELSE 0 END"


def json_members_sql(table: str, key_column: str, json_column: str) -> str:
    """Build a subquery with one row per JSON object member, keeping the last value of a duplicate name."""
    json_object = f"CASE WHEN json_valid({json_column}) THEN CASE WHEN json_type({json_column}) = 'OBJECT' THEN {json_column} END END"
    return f"""(
        SELECT {key_column}, m.key AS name, m.type, m.value AS json,
               CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS text,
               CASE WHEN m.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN m.value::DOUBLE END AS number
        FROM {table}, json_each({json_object}) m
        QUALIFY row_number() OVER (PARTITION BY {key_column}, m.key ORDER BY m.id DESC) = 1)"""


_DURATION_SQL = "(CASE WHEN flow_duration < 0 THEN 0 ELSE flow_duration END + 1)"
DERIVED_FORMULAS = dict(
    zip(
        DERIVED_COLUMNS,
        [
            "total_fwd_packets / (total_backward_packets + 1)",
            "total_length_of_fwd_packets / (total_length_of_bwd_packets + 1)",
            "total_length_of_fwd_packets / (total_fwd_packets + 1e-5)",
            "syn_flag_count * (1 - ack_flag_count)",
            "rst_flag_count / (total_fwd_packets + 1)",
            f"ln({_DURATION_SQL})",
            f"(total_fwd_packets + total_backward_packets) / {_DURATION_SQL}",
        ],
    )
)
DERIVED_EXPRESSIONS = {
    name: fill_zero_sql(cast_float_sql(formula))
    for name, formula in DERIVED_FORMULAS.items()
}

REJECT_REASON_SQL = f"""
    CASE WHEN label IS NULL OR list_count([{BASE_COLUMNS_SQL}]) < {len(BASE_COLUMNS)} THEN 'missing_value'
         WHEN list_bool_or([isinf(x) FOR x IN [{BASE_COLUMNS_SQL}]]) THEN 'infinite_value'
         WHEN flow_duration < 0 THEN 'negative_duration' END"""

CLEAN_CTE = f"""clean AS (
    SELECT *, (upper(label) <> 'BENIGN')::INT AS is_attack
    FROM flows WHERE ({REJECT_REASON_SQL}) IS NULL
    QUALIFY row_number() OVER (PARTITION BY label, {BASE_COLUMNS_SQL} ORDER BY record_id) = 1)"""

MATRIX_CTES = f"""{CLEAN_CTE},
matrix AS (
    SELECT record_id, label, is_attack, flow_start,
           [(CASE WHEN isnan(y) THEN 0 WHEN isinf(y) THEN sign(y) * 1e9 ELSE y END)::FLOAT
            FOR y IN [{cast_float_sql("x")} FOR x IN [{BASE_COLUMNS_SQL}, {", ".join(DERIVED_EXPRESSIONS.values())}]]] AS features
    FROM clean)"""


def unnest_features_sql(table: str) -> str:
    """Unnest finite ``features`` into ``position``, ``feature`` and ``value``, keeping the other columns."""
    return f"""(
        SELECT *, {string_list_sql(MODEL_COLUMNS)}[position] AS feature
        FROM (SELECT * EXCLUDE (features), generate_subscripts(features, 1) AS position,
                     unnest(features)::DOUBLE AS value FROM {table})
        WHERE isfinite(value))"""


REGISTRY_CTES = f"""aliases AS (
    SELECT model_name, alias_name, version_id, change_id, changed_at FROM alias_log
    QUALIFY change_id = max(change_id) OVER (PARTITION BY model_name, alias_name) AND version_id IS NOT NULL),
bound AS (
    SELECT v.version_id, coalesce(t.number, {number("t.text")}) AS threshold, t.type <> 'NULL' AS tagged
    FROM model_versions v LEFT JOIN {json_members_sql("model_versions", "version_id", "tags")} t
      ON t.version_id = v.version_id AND t.name = 'decision_threshold'),
served AS (
    SELECT alias_name, version_id, threshold FROM aliases JOIN bound USING (version_id)
    WHERE model_name = 'edge' AND threshold IS NOT NULL)"""

_PIVOT_FEATURES_SQL = ", ".join(
    f"max(value) FILTER (name = '{name}') AS {name.lower()}" for name in MODEL_FEATURES
)
_FILLED_FEATURE_EXPRESSIONS = [
    f"coalesce({name}, {6 if name == 'protocol' else 0})" for name in BASE_COLUMNS
] + [
    f"coalesce(CASE WHEN flow_packet_density IS NULL AND ({DERIVED_FORMULAS[name]}) IS NOT NULL "
    f"THEN ({DERIVED_EXPRESSIONS[name]})::DOUBLE ELSE {name} END, 0)"
    for name in DERIVED_COLUMNS
]

ALIGNED_CTES = f"""bodies AS (SELECT DISTINCT request_id, received_at, client_ip, body FROM predict_requests),
objects AS (
    SELECT request_id, json AS stated FROM {json_members_sql("bodies", "request_id", "body")}
    WHERE name = 'features' AND type = 'OBJECT'),
stated AS (
    SELECT request_id, name, coalesce(number, {number("text")}) AS value
    FROM objects LEFT JOIN {json_members_sql("objects", "request_id", "stated")} USING (request_id)),
given AS (SELECT request_id, {_PIVOT_FEATURES_SQL} FROM stated GROUP BY request_id HAVING count(name) = count(value)),
aligned AS (SELECT request_id, [{", ".join(_FILLED_FEATURE_EXPRESSIONS)}]::DOUBLE[] AS features FROM given)"""
