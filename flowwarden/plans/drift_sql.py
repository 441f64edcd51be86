"""DuckDB reference queries for ``plans.drift``, using a full sort of every feature."""

from flowwarden.plans.shared_sql import (
    ALIGNED_CTES,
    BASE_COLUMNS_SQL,
    BOUNDARY_SQL,
    MATRIX_CTES,
    unnest_features_sql,
    cast_float_sql,
)

_RAW = f"""(
    SELECT flow_start::DATE AS day, flow_start >= {BOUNDARY_SQL} AS is_current, [{BASE_COLUMNS_SQL}] AS features
    FROM flows WHERE flow_start IS NOT NULL)"""


def _drift_tests_cte(rows: str, keys: str = "position, feature") -> str:
    """Build the ``tests`` CTE from a relation with ``is_current`` and ``features`` columns."""
    return f"""steps AS (
        SELECT {keys}, count(*) FILTER (NOT is_current) AS old, count(*) FILTER (is_current) AS new,
               sum(old) OVER whole AS n, sum(new) OVER whole AS m,
               abs(sum(old) OVER (whole ORDER BY value) * m - sum(new) OVER (whole ORDER BY value) * n) AS gap
        FROM {unnest_features_sql(rows)} GROUP BY {keys}, value WINDOW whole AS (PARTITION BY {keys})),
    distances AS (
        SELECT {keys}, n::BIGINT AS reference_count, m::BIGINT AS current_count, max(gap) / (n * m) AS ks_statistic,
               ks_statistic * sqrt(n * m / (n + m)) AS z
        FROM steps WHERE n > 0 AND m > 0 GROUP BY {keys}, n, m),
    tests AS (
        SELECT * EXCLUDE (z),
               if(z < 0.2, 1, list_sum([2 * pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 200)]))
                   AS p_value,
               p_value < 0.05 AS drifted
        FROM distances)"""


KS_FEATURE_DRIFT = (
    f"WITH {_drift_tests_cte(_RAW)} SELECT * EXCLUDE (position) FROM tests"
)

SERVING_FEATURE_DRIFT = f"""WITH {MATRIX_CTES}, {ALIGNED_CTES},
sides AS (
    SELECT false AS is_current, features FROM matrix
    UNION ALL SELECT true, [{cast_float_sql("x")} FOR x IN features] FROM aligned),
{_drift_tests_cte("sides")}
SELECT * EXCLUDE (position) FROM tests"""

DRIFT_REPORT = f"""WITH {MATRIX_CTES},
sides AS (SELECT flow_start >= {BOUNDARY_SQL} AS is_current, features FROM matrix WHERE flow_start IS NOT NULL),
{_drift_tests_cte("sides")}
SELECT feature, (row_number() OVER (ORDER BY ks_statistic DESC, position))::INT AS place, ks_statistic, p_value,
       (count(*) FILTER (drifted) OVER ())::INT AS drifted_count, drifted_count / 71 AS drifted_share,
       drifted_share >= 0.2 AS dataset_drift
FROM tests QUALIFY place <= 10"""

DAILY_DRIFT_DECISION = f"""
WITH days AS (SELECT day AS flow_date, count(*) AS flow_count FROM {_RAW} WHERE is_current GROUP BY day),
sides AS (SELECT flow_date, is_current, features FROM days JOIN {_RAW} ON day = flow_date OR NOT is_current),
{_drift_tests_cte("sides", "flow_date, position")}
SELECT flow_date, flow_count, count(drifted)::INT AS tested_count, (count(*) FILTER (drifted))::INT AS drifted_count,
       drifted_count / 64 AS drifted_share, drifted_share >= 0.2 AS dataset_drift
FROM days LEFT JOIN tests USING (flow_date) GROUP BY flow_date, flow_count"""

PSI_FEATURE_DRIFT = f"""WITH cells AS {unnest_features_sql(_RAW)},
sorted AS (SELECT feature, list(value ORDER BY value) AS earlier FROM cells WHERE NOT is_current GROUP BY feature),
cuts AS (
    SELECT feature, list_distinct([earlier[ceil(k * len(earlier) / 10)::INT] FOR k IN range(1, 10)]) AS edges
    FROM sorted),
bins AS (
    SELECT feature, len(edges)::INT + 1 AS bin_count, len([e FOR e IN edges IF e < value]) AS bin,
           count(*) FILTER (NOT is_current) AS old, count(*) FILTER (is_current) AS new
    FROM cells JOIN cuts USING (feature) GROUP BY ALL),
shares AS (
    SELECT feature, bin_count, greatest(old / sum(old) OVER whole, 1e-4) AS p,
           greatest(new / sum(new) OVER whole, 1e-4) AS q
    FROM bins WINDOW whole AS (PARTITION BY feature) QUALIFY sum(new) OVER whole > 0)
SELECT feature, bin_count, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY feature, bin_count"""
