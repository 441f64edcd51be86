"""Tests for aliases, thresholds, registration and promotion on a small synthetic model registry."""

import json

import pytest

from flowwarden.config import Gate, Policy, load_promotion_policy
from flowwarden.operators import aliases, promotion
from flowwarden.plans import registry as registry_jobs
from flowwarden.sources.registry import Registry
from tests.support import START_TIME, alias, make_table_df, version, write_tables


def make_scores(version_id, n_misranked, latency_ms=1.0):
    """Build 40 attack and 40 benign rows per split, with `n_misranked` benign rows scored above all attacks."""
    samples = (
        [(1, 0.8)] * 40 + [(0, 0.9)] * n_misranked + [(0, 0.1)] * (40 - n_misranked)
    )
    common_fields = {"version_id": version_id, "latency_ms": latency_ms}
    return [
        {
            **common_fields,
            "split_name": split,
            "is_attack": is_attack,
            "probability": probability,
        }
        for split in ("val", "test")
        for is_attack, probability in samples
    ]


def get_current_aliases(registry):
    return {
        (row[0], row[1]): row[2]
        for row in aliases.current(registry.alias_log.read()).collect()
    }


@pytest.mark.parametrize(
    ("tags", "status", "threshold"),
    [
        ('{"decision_threshold": " 4.5e-1 "}', "ok", 0.45),
        ('{"decision_threshold": "x", "decision_threshold": 0.3}', "ok", 0.3),
        ('{"decision_threshold": "NaN"}', "invalid_threshold", None),
        ('{"decision_threshold": true}', "invalid_threshold", None),
        (
            '{"decision_threshold": "0.3", "decision_threshold": null}',
            "missing_threshold",
            None,
        ),
        ('[{"decision_threshold": "0.3"}]', "missing_threshold", None),
        (None, "missing_threshold", None),
    ],
)
def test_thresholds_are_parsed_strictly(spark, tags, status, threshold):
    thresholds_df = aliases.get_version_thresholds(
        make_table_df(spark, "model_versions", [version(1, tags)])
    )
    assert thresholds_df.collect() == [(1, status, threshold)]


def test_alias_to_unregistered_version_is_reported(spark):
    resolved_df = aliases.resolve(
        make_table_df(spark, "model_versions", [version(1)]),
        make_table_df(spark, "alias_log", [alias(1, 9)]),
    )
    assert sorted(resolved_df.select("alias_name", "status").collect()) == [
        ("challenger", "no_alias"),
        ("champion", "unknown_version"),
    ]


@pytest.fixture
def contest(spark, out):
    """Return a registry and scores where each candidate is better, equal, too slow, unscored or has no champion."""
    models = [
        "better",
        "better",
        "equal",
        "equal",
        "slow",
        "slow",
        "unscored",
        "unscored",
        "first",
    ]
    versions = [version(i, model_name=name) for i, name in enumerate(models, 1)]
    champions = [alias(i, i, model_name=models[i]) for i in (1, 3, 5, 7)]
    score_specs = [(1, 1), (2, 0), (3, 1), (4, 1), (5, 1), (6, 0, 20.1), (7, 1), (9, 1)]
    scores_df = make_table_df(
        spark,
        "model_scores",
        [row for spec in score_specs for row in make_scores(*spec)],
    )
    registry = Registry(spark, out)
    return (
        registry.adopt(
            make_table_df(spark, "model_versions", versions),
            make_table_df(spark, "alias_log", champions),
        ),
        scores_df,
    )


CHAMPIONS = {
    (model, "champion"): version_id
    for model, version_id in {
        "better": 2,
        "equal": 3,
        "slow": 5,
        "unscored": 7,
        "first": 9,
    }.items()
}


def test_promotes_only_candidates_that_pass_gates_and_beat_champion(spark, contest):
    registry, scores_df = contest
    reasons = dict(
        registry.promote(scores_df, load_promotion_policy(spark))
        .select("model_name", "reasons")
        .collect()
    )
    assert get_current_aliases(registry) == CHAMPIONS
    assert "improvement" in reasons["equal"][0]
    assert "latency_p95_ms" in reasons["slow"][0]
    challengers_df = registry.alias_log.read().filter(
        "alias_name = 'challenger' AND version_id IS NOT NULL"
    )
    assert sorted(row["version_id"] for row in challengers_df.collect()) == [2, 4, 6, 8]


def test_promotion_recovers_from_failure_and_is_idempotent(spark, contest, monkeypatch):
    registry, scores_df = contest
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(promotion, "decide", lambda *_: 1 / 0)
        registry.promote(scores_df, load_promotion_policy(spark))
    assert get_current_aliases(registry)["better", "challenger"] == 2
    for _ in range(2):
        registry.promote(scores_df, load_promotion_policy(spark))
        assert get_current_aliases(registry) == CHAMPIONS


def test_latency_improvement_gate_rejects_slower_candidate(contest):
    registry, scores_df = contest
    decisions_df = registry.promote(
        scores_df, Policy(gates=(Gate("latency_p95_ms", improve=True),)), "slow"
    )
    assert decisions_df.select("promoted", "deltas.latency_p95_ms").collect() == [
        (False, 19.1)
    ]


def test_rollback_skips_alias_removals_and_duplicate_assignments(spark, tmp_path, out):
    history = [
        alias(1, 1),
        alias(2, None),
        alias(3, 2),
        alias(4, 2),
        alias(5, 3, model_name="lab"),
    ]
    versions = [
        version(1, '{"decision_threshold": "0.37"}'),
        version(2),
        version(3, None, "lab"),
    ]
    data_dir = write_tables(tmp_path, alias_log=history, model_versions=versions)
    rollbacks_df = registry_jobs.rollback_champion(spark, data_dir, out)
    assert sorted(rollbacks_df.collect()) == [
        ("edge", 2, 1, True, 0.37),
        ("lab", 3, 3, False, None),
    ]
    appended_df = (
        Registry(spark, out).alias_log.read().filter("change_id > 5").drop("changed_at")
    )
    assert appended_df.collect() == [(6, "edge", "champion", 1)]


def test_winners_are_versioned_per_model_and_registered_once(spark, tmp_path, out):
    common_fields = {
        "run_kind": "baseline",
        "status": "SUCCESS",
        "algorithm_name": "tree",
        "started_at": START_TIME,
    }
    model_by_run = {4: "edge", 11: "edge", 12: "lab", 13: "edge"}
    runs = [
        {**common_fields, "run_id": run, "study_id": run, "model_name": model}
        for run, model in model_by_run.items()
    ]
    data_dir = write_tables(tmp_path, training_runs=runs, model_versions=[version(4)])
    registered_df = registry_jobs.register_tournament_winners(spark, data_dir, out)
    assert sorted(registered_df.select("run_id", "version_no").collect()) == [
        (11, 5),
        (12, 1),
        (13, 6),
    ]
    assert registry_jobs.register_tournament_winners(spark, data_dir, out).isEmpty()
    assert (
        Registry(spark, out).versions.read().select("version_id").distinct().count()
        == 4
    )
    assert {"run_id", "registered_at"} <= json.loads(
        Registry(spark, out).version(5)["tags"]
    ).keys()
