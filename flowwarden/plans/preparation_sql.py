"""DuckDB SQL equivalents of the ``plans.preparation`` jobs."""

from flowwarden.plans.shared_sql import (
    BASE_COLUMNS_SQL,
    BOUNDARY_SQL,
    CLEAN_CTE,
    REJECT_REASON_SQL,
    DERIVED_EXPRESSIONS,
    MATRIX_CTES,
    unnest_features_sql,
    string_list_sql,
)
from flowwarden.schema import (
    APPROVED_LABELS,
    DERIVED_COLUMNS,
    MEASURE_COLUMNS,
    MODEL_COLUMNS,
)

_APPROVED = f"list_contains({string_list_sql(APPROVED_LABELS)}, replace(label, chr(65533), chr(150)))"
_NUMERIC = ("source_port", *MEASURE_COLUMNS)

CHECK_LABEL_DOMAIN = f"""
SELECT label, count(*) AS flow_count, min(record_id) AS first_record_id, {_APPROVED} AS approved
FROM flows WHERE label IS NOT NULL GROUP BY label"""

NULL_PROFILE = f"""
SELECT column_name, count(*) - count(value) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count, count(*) AS total_rows
FROM (SELECT unnest({string_list_sql(_NUMERIC)}) AS column_name, unnest([{", ".join(_NUMERIC)}]) AS value FROM flows)
GROUP BY column_name HAVING null_count + nan_count + infinite_count > 0"""

VALIDATE_LEADING_ROWS = f"""
SELECT count(*) AS sample_rows, max(record_id) AS last_record_id, count(DISTINCT label) AS distinct_labels,
       count(DISTINCT label) FILTER (NOT {_APPROVED}) AS unknown_labels,
       {" + ".join(f"(count({name}) < count(*))::INT" for name in _NUMERIC)} AS columns_with_nulls,
       unknown_labels = 0 AS passed
FROM (SELECT * FROM flows ORDER BY record_id LIMIT 50000)"""

CLEAN_FLOWS = f"WITH {CLEAN_CTE} SELECT record_id, [x + 0e0 FOR x IN [{BASE_COLUMNS_SQL}]] AS features, label, is_attack FROM clean"

DISTINCT_CLEAN_FLOWS = f"SELECT * EXCLUDE (record_id) FROM ({CLEAN_FLOWS})"

DATASET_SUMMARY = f"""WITH {CLEAN_CTE}
SELECT count(*) AS total_records, count(*) FILTER (is_attack = 1) AS attacks, total_records - attacks AS benign,
       100 * attacks / greatest(total_records, 1) AS attack_pct, 100 * benign / greatest(total_records, 1) AS benign_pct
FROM clean"""

CLEANING_AUDIT = f"""
SELECT label, outcome, count(*) AS flow_count
FROM (SELECT label, coalesce({REJECT_REASON_SQL},
             if(row_number() OVER (PARTITION BY label, {BASE_COLUMNS_SQL} ORDER BY record_id) = 1, 'kept', 'duplicate')) AS outcome
      FROM flows)
GROUP BY label, outcome"""

MERGE_NEW_FLOWS = f"""
SELECT record_id, CASE WHEN flow_start < {BOUNDARY_SQL} THEN 1 ELSE 2 END AS load_no, label,
       (upper(label) <> 'BENIGN')::INT AS is_attack
FROM flows WHERE ({REJECT_REASON_SQL}) IS NULL
QUALIFY row_number() OVER (PARTITION BY label, {BASE_COLUMNS_SQL} ORDER BY load_no, record_id) = 1"""

DERIVE_FLOW_FEATURES = f"""
SELECT record_id, {", ".join(f"{formula} AS {name}" for name, formula in DERIVED_EXPRESSIONS.items())} FROM flows"""

FEATURE_MATRIX = (
    f"WITH {MATRIX_CTES} SELECT record_id, features, label, is_attack FROM matrix"
)

_MEANS = [
    f"avg(features[{MODEL_COLUMNS.index(name) + 1}]::DOUBLE) AS mean_{name}"
    for name in DERIVED_COLUMNS
]

LABEL_FEATURE_SUMMARY = f"""WITH {MATRIX_CTES}
SELECT label, is_attack, count(*) AS flow_count, 100e0 * count(*) / sum(count(*)) OVER () AS share_pct,
       {", ".join(_MEANS)}
FROM matrix GROUP BY label, is_attack"""


def _scaling_sql(center_expr: str, scale_expr: str) -> str:
    return f"""WITH {MATRIX_CTES},
    cells AS (SELECT *, coalesce(flow_start < {BOUNDARY_SQL}, false) AS is_train FROM {unnest_features_sql("matrix")}),
    fitted AS (
        SELECT position, {center_expr} AS center, if(min(value) = max(value), 1, coalesce(nullif({scale_expr}, 0), 1)) AS scale
        FROM cells WHERE is_train GROUP BY position)
    SELECT record_id, is_train, list((value - center) / scale ORDER BY position) AS features
    FROM cells JOIN fitted USING (position) GROUP BY record_id, is_train"""


SCALE_STANDARD = _scaling_sql("avg(value)", "stddev_pop(value)")
SCALE_MINMAX = _scaling_sql("min(value)", "max(value) - min(value)")
SCALE_ROBUST = _scaling_sql(
    "median(value)", "quantile_cont(value, 0.75) - quantile_cont(value, 0.25)"
)
