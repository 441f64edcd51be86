"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from flowwarden.operators import ordering
from flowwarden.plans import (
    drift,
    evaluation,
    events,
    preparation,
    registry,
    serving,
    traffic,
)


@pytest.fixture
def executed(spark, tiny_dir, monkeypatch, capsys):
    """Return a function that runs a job with large-input settings and returns its final physical plan."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_BLOCK", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)

    def get_executed_plan(job):
        df = job(session, tiny_dir)
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        traffic.packet_inter_arrival,
        traffic.session_flow_features,
        traffic.two_way_flow_features,
        evaluation.score_curve_points,
        evaluation.latency_summary,
        drift.daily_drift_decision,
        registry.select_baseline_by_metric,
    ],
)
def test_ordered_jobs_partition_by_block_and_avoid_single_partition(executed, job):
    plan = executed(job)
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython|collect_list", plan
    )
    assert re.search(rf"windowspecdefinition\([^)]*{ordering.BLOCK}#\d+,", plan)


def test_capture_flows_shuffle_packets_once_then_only_aggregates(executed):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        executed(traffic.capture_flow_features),
    )
    assert [re.sub(r"#\w+", "", keys) for keys in shuffles] == [
        "capture_id",
        f"capture_id, {ordering.BLOCK}",
    ]


@pytest.mark.parametrize(
    "job",
    [
        serving.score_flows,
        preparation.derive_flow_features,
        events.flatten_flow_metrics,
    ],
)
def test_row_wise_jobs_do_not_shuffle(executed, job):
    assert "Exchange" not in executed(job)


def test_scan_uses_predicate_pushdown_and_column_pruning(executed):
    plan = executed(evaluation.threshold_sweep)
    assert "EqualTo(split_name,val)" in plan
    assert (
        "ReadSchema: struct<version_id:bigint,split_name:string,is_attack:int,probability:double>"
        in plan
    )
