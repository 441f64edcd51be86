"""Compare every SQL-expressible job with its reference query in DuckDB."""

import pytest

from flowwarden import cli
from flowwarden.plans import (
    drift_sql,
    evaluation_sql,
    events_sql,
    ingestion_sql,
    preparation_sql,
    registry_sql,
    serving_sql,
    traffic_sql,
)
from tests.support import assert_matches_sql, write_tables

JOBS = cli.discover_jobs()
SQL_MODULES = (
    ingestion_sql,
    preparation_sql,
    traffic_sql,
    serving_sql,
    events_sql,
    evaluation_sql,
    registry_sql,
    drift_sql,
)
EXPECTED_SQL = {
    **{
        name.lower(): sql
        for module in SQL_MODULES
        for name, sql in vars(module).items()
        if name.lower() in JOBS
    },
    "stream_clean_flows": preparation_sql.DISTINCT_CLEAN_FLOWS,
    "stream_session_flows": traffic_sql.SESSION_FLOW_FEATURES,
    "stream_session_verdicts": serving_sql.SESSION_ALERTS,
    "stream_gateway_verdicts": serving_sql.GATEWAY_VERDICTS,
    "stream_predict_scoring": serving_sql.LOGGED_PREDICT_REQUESTS,
    "stream_attack_export": events_sql.EXPORT_ATTACK_EVENTS,
    "stream_soc_counters": events_sql.HOURLY_COUNTERS,
    "stream_soc_summary": events_sql.SOC_SUMMARY,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), EXPECTED_SQL[name], data_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), EXPECTED_SQL[name], empty_dir)
