"""Tests for training jobs: held-out accuracy of the bundled baselines, and workflows run with lightweight configs."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
import yaml
from pyspark import SparkContext

from flowwarden import cli
from flowwarden.config import BUNDLED_CONFIGS
from flowwarden.operators import cleaning, runs
from flowwarden.plans import drift, preparation, registry, serving, streams, training
from flowwarden.schema import MODEL_COLUMNS
from flowwarden.sources.workspace import stage
from flowwarden.training import dataset
from flowwarden.training.configs import ModelConfig
from flowwarden.training.dataset import TrainingSet
from flowwarden.training.detector import Detector
from flowwarden.training.project import Project, split_for_training
from tests.support import compute_f1, make_flow, records, compute_roc_auc, write_tables
from tests.test_captures import HEADER, make_archive_rows

QUICK_CONFIGS = {
    "models/decision_tree": {
        "algorithm": "decision_tree",
        "parameters": {"max_depth": 4, "min_samples_leaf": 5},
    },
    "models/boosted_trees": {
        "algorithm": "boosted_trees",
        "parameters": {"n_estimators": 3, "max_depth": 3},
    },
    "models/stump_tuned": {"algorithm": "decision_tree"},
    "searches/decision_tree": {
        "model": "decision_tree",
        "metric": "recall",
        "trials": 3,
        "space": {"max_depth": {"type": "int", "low": 5, "high": 7}},
    },
    "promotion": {"gates": {"pr_auc": {"min": 0.3, "improve": True}}},
}


def write_configs(folder, configs):
    for name, config in configs.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, f"{name}.yaml").write_text(yaml.safe_dump(config))
    return str(folder)


@pytest.fixture
def config_dir(tmp_path):
    folder = write_configs(tmp_path / "configs", QUICK_CONFIGS)
    shutil.copy(f"{BUNDLED_CONFIGS.removeprefix('file:')}/evaluation.yaml", folder)
    return folder


@pytest.fixture
def project(spark, out, config_dir):
    return Project(spark, out, config_dir)


@pytest.fixture(scope="module")
def data(spark, tiny_dir):
    return split_for_training(stage(preparation.clean_flows(spark, tiny_dir)))


@pytest.mark.parametrize(
    ("job", "least_f1", "least_auc"),
    [
        (training.train_decision_tree, 0.75, 0),
        (training.train_random_forest, 0.75, 0.9),
        (training.train_boosted_trees, 0.8, 0.9),
        (training.train_linear_svm, 0.65, 0),
    ],
)
def test_baselines_meet_minimum_validation_metrics(
    spark, data_dir, out, job, least_f1, least_auc
):
    val_rows = records(job(spark, data_dir, out).filter("split_name = 'val'"))
    assert compute_f1(val_rows) >= least_f1
    assert compute_roc_auc(val_rows) >= least_auc
    metadata = json.loads(next(Path(out).glob("models/*/detector.json")).read_text())
    assert (metadata["feature_count"], metadata["metrics"]["f1"]) == (
        71,
        pytest.approx(compute_f1(val_rows)),
    )
    assert ("roc_auc" in metadata["metrics"]) == (job is not training.train_linear_svm)


@pytest.mark.parametrize(
    ("job", "trials", "least_recall"),
    [(training.tune_decision_tree, 10, 0.75), (training.tune_random_forest, 5, 0.7)],
)
def test_bundled_searches_meet_minimum_recall(
    spark, data_dir, job, trials, least_recall
):
    rows = records(job(spark, data_dir))
    assert [(row["trial_no"], row["status"]) for row in rows] == [
        (trial_no, "SUCCESS") for trial_no in range(trials)
    ]
    (best_trial,) = [row for row in rows if row["best"]]
    assert best_trial is max(rows, key=lambda row: row["val_recall"])
    assert best_trial["val_recall"] >= least_recall


def test_best_trial_is_selected_per_linear_model(spark, tiny_dir, out, config_dir):
    space = {"c": {"type": "float", "low": 0.01, "high": 10, "log": True}}
    for name in ("logistic_regression", "linear_svm"):
        write_configs(
            config_dir,
            {
                f"models/{name}": {
                    "algorithm": name,
                    "scaling": "standard",
                    "parameters": {"max_iter": 8},
                },
                f"searches/{name}": {
                    "model": name,
                    "metric": "recall",
                    "trials": 2,
                    "space": space,
                },
            },
        )
    best_trials = records(
        training.tune_linear_models(spark, tiny_dir, out, config_dir).filter("best")
    )
    assert [row["algorithm_name"] for row in best_trials] == [
        "logistic_regression",
        "linear_svm",
    ]
    for row in best_trials:
        assert (
            Project(spark, out, config_dir)
            .best_known_config(row["algorithm_name"])
            .parameters["c"]
            == row["c"]
        )


def test_refit_uses_tuned_parameters(spark, data_dir, out, config_dir):
    space = {
        "max_depth": {"type": "int", "low": 5, "high": 6},
        "attack_weight": {"type": "float", "low": 1, "high": 2},
    }
    write_configs(
        config_dir,
        {
            "searches/boosted_trees": {
                "model": "boosted_trees",
                "trials": 2,
                "space": space,
            }
        },
    )
    training.tune_boosted_trees(spark, data_dir, out, config_dir)
    scored_df = training.refit_tuned_model(spark, data_dir, out, config_dir)
    assert compute_f1(records(scored_df.filter("split_name = 'test'"))) >= 0.75
    assert len(list(Path(out).glob("models/boosted_trees_tuned-*"))) == 2


def test_logistic_weights_minimise_l2_regularised_loss(spark, data_dir):
    weights = dict(training.train_logistic_regression(spark, data_dir).collect())
    labels_df = preparation.clean_flows(spark, data_dir).select(
        "record_id", "is_attack"
    )
    rows = records(
        preparation.scale_standard(spark, data_dir)
        .filter("is_train")
        .join(labels_df, "record_id")
    )
    signed_features = np.array([[*row["features"], 1] for row in rows]) * np.array(
        [[2 * row["is_attack"] - 1] for row in rows]
    )
    penalty_mask = np.array([1.0] * 71 + [0.0])

    def objective(coefficients):
        return (
            0.5 * (penalty_mask * coefficients**2).sum()
            + np.logaddexp(0, -signed_features @ coefficients).sum()
        )

    optimum = np.zeros(72)
    for _ in range(50):
        error_prob = np.exp(-np.logaddexp(0, signed_features @ optimum))
        hessian = np.diag(penalty_mask) + signed_features.T @ (
            signed_features * (error_prob * (1 - error_prob))[:, None]
        )
        newton_step = np.linalg.solve(
            hessian, penalty_mask * optimum - signed_features.T @ error_prob
        )
        optimum = min(
            (optimum - newton_step / 2**halvings for halvings in range(12)),
            key=objective,
        )
    assert objective(
        np.array([weights[term] for term in (*MODEL_COLUMNS, "intercept")])
    ) <= 1.01 * objective(optimum)


@pytest.mark.parametrize("scaling", ["none", "robust"])
def test_detector_scores_match_after_save_and_load(spark, data, out, scaling):
    detector = Detector.fit(
        ModelConfig("quick", "logistic_regression", scaling, {"max_iter": 5}), data
    )
    detector.save(spark, out)
    assert sorted(Detector.load(spark, out).score(data.rows).collect()) == sorted(
        detector.score(data.rows).collect()
    )
    assert all(
        0 < row["latency_ms"] < 10_000
        for row in records(detector.score_timed(data.rows))
    )


def test_detector_is_fitted_on_training_split_only(data):
    config = ModelConfig(
        "quick", "random_forest", "standard", {"n_estimators": 3, "seed": 1}
    )
    train_only = TrainingSet(data.part("train").repartition(3))
    scores = [
        sorted(Detector.fit(config, training_set).score(data.rows).collect())
        for training_set in (data, train_only)
    ]
    assert scores[0] == scores[1]


def test_model_is_independent_of_core_count(data, monkeypatch):
    monkeypatch.setattr(dataset, "_FIRST_TASK_ROWS", 20)
    config = ModelConfig(
        "quick", "random_forest", parameters={"n_estimators": 3, "seed": 1}
    )
    scores = []
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        detector = Detector.fit(config, TrainingSet(data.rows))
        assert detector.partitions == 3
        scores.append(sorted(detector.score(data.rows).collect()))
    assert scores[0] == scores[1]


def test_bundled_tournament_models_meet_minimum_metrics(spark, data_dir):
    ranking = records(training.baseline_tournament(spark, data_dir).orderBy("place"))
    assert [row["status"] for row in ranking] == ["SUCCESS"] * 5
    assert ranking[0]["recall"] >= 0.75
    min_metrics = {
        "decision_tree": (0.75, 0),
        "boosted_trees": (0.8, 0.9),
        "random_forest": (0.75, 0.9),
    }
    for row in ranking:
        min_f1, min_auc = min_metrics.get(row["algorithm_name"], (0.65, 0))
        assert row["f1"] >= min_f1 and (row["roc_auc"] or 0) >= min_auc, row


def test_adaptive_search_fits_all_trees_in_trials_and_refit(
    spark, tiny_dir, config_dir, monkeypatch
):
    space = {"n_estimators": {"type": "int", "low": 8, "high": 12}}
    write_configs(
        config_dir,
        {
            "models/boosted_trees": {
                "algorithm": "boosted_trees",
                "parameters": {"max_depth": 1, "learning_rate": 1e-6},
            },
            "searches/boosted_trees": {
                "model": "boosted_trees",
                "metric": "recall",
                "space": space,
            },
        },
    )
    original_fit, detectors = Detector.fit, []
    monkeypatch.setattr(
        Detector,
        "fit",
        lambda *args: detectors.append(original_fit(*args)) or detectors[-1],
    )
    training.adaptive_parameter_search(spark, tiny_dir, config_dir=config_dir, trials=2)
    assert [
        detector.model.getNumTrees - detector.config.parameters["n_estimators"]
        for detector in detectors
    ] == [0, 0, 0]


def test_adaptive_search_tries_every_variant_first(spark, tiny_dir, config_dir):
    settings = {"model": "boosted_trees", "metric": "recall"}
    write_configs(
        config_dir,
        {
            "searches/boosted_trees": {
                **settings,
                "space": {"max_depth": {"type": "int", "low": 1, "high": 3}},
            },
            "searches/boosted_trees_b": {
                **settings,
                "space": {"attack_weight": {"type": "float", "low": 1, "high": 4}},
            },
        },
    )
    trials = records(
        training.adaptive_parameter_search(
            spark, tiny_dir, config_dir=config_dir, trials=4
        )
    )
    assert [trial["algorithm_name"] for trial in trials[:2]] == [
        "boosted_trees",
        "boosted_trees_b",
    ]
    assert [trial["val_recall"] for trial in trials if trial["best"]] == [
        max(trial["val_recall"] for trial in trials)
    ]


@pytest.mark.parametrize(
    ("options", "action"),
    [
        ({"drift_share": 0.0}, "tune"),
        ({"drift_share": 1.0}, "refit"),
        ({"drift_share": 1.0, "force_tuning": True}, "tune"),
        ({"force_tuning": True, "skip_tuning": True}, "refit"),
        ({"force_tuning": True, "model": "boosted_trees"}, "refit"),
    ],
)
def test_drift_triggers_tuning_unless_overridden(
    spark, tiny_dir, out, config_dir, options, action
):
    result = training.drift_triggered_tuning(
        spark, tiny_dir, out, config_dir, **options
    ).first()
    assert (result["action"], Path(out, "tuned").exists()) == (action, action == "tune")
    assert sum(result[-4:]) == result["test_rows"] > 0


def test_drift_triggered_tuning_cleans_flows_once(
    spark, tiny_dir, tmp_path, out, config_dir, monkeypatch
):
    drift.drift_report(spark, tiny_dir, f"{tmp_path}/alone")
    original_clean, clean_calls = cleaning.clean, []
    monkeypatch.setattr(
        cleaning, "clean", lambda *args: clean_calls.append(1) or original_clean(*args)
    )
    training.drift_triggered_tuning(spark, tiny_dir, out, config_dir, skip_tuning=True)
    assert len(clean_calls) == 1
    assert (
        Path(out, "reports", "drift.json").read_text()
        == Path(tmp_path, "alone", "drift.json").read_text()
    )


def test_recall_is_reported_per_held_out_family(spark, tiny_dir, out, config_dir):
    scored_rows = records(
        training.unseen_family_detection(
            spark, tiny_dir, out, config_dir, "decision_tree"
        )
    )
    for family in json.loads(Path(out, "reports", "unseen_families.json").read_text()):
        predictions = [
            row["prediction"]
            for row in scored_rows
            if row["label"] == family["label"] and row["held_out"]
        ]
        assert family["recall"] == pytest.approx(np.mean(predictions))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (training.train_decision_tree, 0),
        (training.train_logistic_regression, 0),
        (training.refit_tuned_model, 0),
        (training.retrain_and_promote, 0),
        (training.baseline_tournament, 2),
        (training.tune_decision_tree, 3),
        (training.drift_triggered_tuning, 1),
        (training.scheduled_retraining, 2),
        (training.refresh_and_retrain, 0),
        (training.release_and_rollback, 0),
        (training.capture_files_to_champion, 0),
    ],
)
def test_no_model_is_fitted_without_clean_flows(
    spark, tmp_path, out, config_dir, job, rows
):
    assert (
        job(
            spark, write_tables(tmp_path, flows=[make_flow(1, None)]), out, config_dir
        ).count()
        == rows
    )
    assert not Path(out, "models").exists()


def test_training_handles_single_benign_flow(spark, tmp_path, config_dir):
    scored_df = training.retrain_and_promote(
        spark, write_tables(tmp_path, flows=[make_flow(1)]), config_dir=config_dir
    )
    assert scored_df.select("split_name", "prediction", "promoted").collect() == [
        ("train", 0, False)
    ]


def test_rerun_rebuilds_clean_table_only_if_source_changed_or_forced(
    spark, tmp_path, out, config_dir, project
):
    def train_and_get_counts(**options):
        scored_df = training.train_decision_tree(
            spark, str(tmp_path), out, config_dir, **options
        )
        return scored_df.count(), len(project.clean_table.parts())

    write_tables(tmp_path, flows=[make_flow(1)])
    assert [train_and_get_counts(), train_and_get_counts()] == [(1, 1), (1, 1)]
    write_tables(tmp_path, flows=[make_flow(1), make_flow(2, "Bot")])
    assert [train_and_get_counts(), train_and_get_counts(force=True)] == [
        (2, 2),
        (2, 3),
    ]


def test_training_accepts_merged_and_streamed_clean_tables(spark, tmp_path, config_dir):
    data_dir = write_tables(
        tmp_path,
        flows=[make_flow(1), make_flow(2), make_flow(3, "Bot", flow_start=None)],
    )
    preparation.merge_new_flows(spark, data_dir, f"{tmp_path}/merged")
    streams.stream_clean_flows(spark, data_dir, f"{tmp_path}/streamed")
    for clean_dir in (f"{tmp_path}/merged", f"{tmp_path}/streamed/clean"):
        scored_df = training.train_decision_tree(
            spark, "unused", config_dir=config_dir, clean_dir=clean_dir
        )
        assert sorted(row["is_attack"] for row in records(scored_df)) == [0, 1]


def test_each_refresh_trains_on_exactly_the_stored_records(
    spark, tiny_dir, out, config_dir
):
    scored_rows = records(
        training.refresh_and_retrain(spark, tiny_dir, out, config_dir)
    )
    run1_ids, run2_ids, run3_ids = (
        {row["record_id"] for row in scored_rows if row["run_no"] == run_no}
        for run_no in (1, 2, 3)
    )
    merged_rows = records(preparation.merge_new_flows(spark, tiny_dir))
    assert (
        set()
        < run1_ids
        < run2_ids
        == {row["record_id"] for row in merged_rows if row["load_no"] == 1}
    )
    assert run3_ids == {row["record_id"] for row in merged_rows}
    assert len(list(Path(out).glob("models/*/detector.json"))) == 3


def test_rollback_restores_first_model_and_its_threshold(
    spark, tiny_dir, out, config_dir, project
):
    scored_rows = (
        training.release_and_rollback(spark, tiny_dir, out, config_dir)
        .orderBy("record_id")
        .collect()
    )
    stage1_rows, stage2_rows, stage3_rows = (
        [row[1:] for row in scored_rows if row["stage_no"] == stage_no]
        for stage_no in (1, 2, 3)
    )
    assert stage1_rows == stage3_rows != stage2_rows
    assert sorted({(row["stage_no"], row["version_no"]) for row in scored_rows}) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert all(
        row["prediction"] == (row["probability"] >= row["threshold"])
        for row in scored_rows
    )

    def run_cli_and_get_aliases(*command):
        cli.main([*command, "--project-dir", out], spark)
        return dict(
            registry.alias_state(spark, tiny_dir, out)
            .select("alias_name", "version_id")
            .collect()
        )

    assert run_cli_and_get_aliases(
        "set_alias", "--alias", "challenger", "--version-id", "2"
    ) == {"champion": 1, "challenger": 2}
    assert run_cli_and_get_aliases("remove_alias", "--alias", "challenger") == {
        "champion": 1
    }
    assert run_cli_and_get_aliases("rollback") == {"champion": 2}
    with pytest.raises(SystemExit, match="no version with the id 3"):
        run_cli_and_get_aliases("set_alias", "--alias", "champion", "--version-id", "3")
    with pytest.raises(ValueError, match="history of its own"):
        registry.rollback_champion(spark, tiny_dir, f"{out}/registry")


def test_each_capture_folder_releases_model_using_available_columns(
    spark, tmp_path, out, config_dir
):
    lines = [
        b"%d,f,%d,1,1,1,1,1,1,0,1,%s" % (i % 3, i, b"Bot" if i < 40 else b"BENIGN")
        for i in range(100)
    ]
    folders = {
        "both": lines,
        "calm": lines[40:],
        "strange": [*lines, lines[0] + b"nik"],
    }
    rows = [
        row
        for name, folder_lines in folders.items()
        for row in make_archive_rows(
            name, "a.csv", [b"Vlan Tag," + HEADER, *folder_lines]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        capture_lines=rows,
        flows=[make_flow(1), make_flow(2, flow_duration=99.0)],
    )
    both_classes, benign_only, unknown_label = sorted(
        training.capture_files_to_champion(spark, data_dir, out, config_dir).collect()
    )
    assert (benign_only[1:], unknown_label[1:]) == (
        ("missing_class", *[None] * 13),
        ("unknown_label", *[None] * 13),
    )
    assert both_classes[1:6] == ("success", 8 + 5, 70, 15, 15)
    assert (
        both_classes["tn"] + both_classes["fp"],
        both_classes["fn"] + both_classes["tp"],
        both_classes["promoted"],
    ) == (9, 6, True)
    scored_df = serving.score_flows(spark, data_dir, project_dir=f"{out}/from-both")
    assert sorted(scored_df.select("record_id", "prediction").collect()) == [
        (1, 1),
        (2, 0),
    ]
