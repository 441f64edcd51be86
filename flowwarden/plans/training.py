"""Jobs that train, tune and release detectors on the clean flows.

``out_dir`` is the training project directory. Jobs with the same ``out_dir`` share its clean dataset, tournament
report, tuned configurations and model registry. The clean dataset is rebuilt when its source files change or
``force`` is set. Pass ``clean_dir`` to train on another persisted clean table instead, such as one loaded
incrementally by ``merge_new_flows`` or ``stream_clean_flows``.

If no flows remain after cleaning, a job logs this, skips fitting and registration, and returns its usual schema.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import BUNDLED_CONFIGS, load_evaluation_policy
from flowwarden.functions.metrics import COUNTS
from flowwarden.operators import (
    cleaning,
    drift,
    features,
    metrics,
    splitting,
    thresholds,
)
from flowwarden.operators.aliases import CHALLENGER, CHAMPION
from flowwarden.plans.drift import assess_periods
from flowwarden.plans.ingestion import DropFolders, drop_folder_output_path
from flowwarden.plans.periods import (
    FIRST_REFRESH_START_DATE,
    NEW_TRAFFIC_START_DATE,
    is_before,
)
from flowwarden.schema import MODEL_COLUMNS
from flowwarden.session import map_concurrently
from flowwarden.sources import datasets, files
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import (
    fingerprint,
    create_local_df,
    read_table,
    table_path,
)
from flowwarden.sources.workspace import resolve_output_folder
from flowwarden.training import bootstrap, retraining, search, tournament
from flowwarden.training.configs import SearchConfig
from flowwarden.training.dataset import TrainingSet
from flowwarden.training.detector import Detector
from flowwarden.training.project import Project, split_for_training
from flowwarden.training.serving import detectors_of

_FLOW = "record_id bigint, is_attack int, split_name string"
_SCORE = "probability double, prediction int"
_TRIAL_OUTCOME = "status string, val_rows bigint, val_recall double, best boolean"
_COLUMN_TYPES = {"int": "int", "float": "double", "categorical": "string"}


def _create_project(
    spark: SparkSession, out_dir: str | None, config_dir: str
) -> Project:
    return Project(spark, resolve_output_folder(spark, "training", out_dir), config_dir)


def _load_clean_flows(
    project: Project,
    data_dir: str,
    clean_dir: str | None,
    force: bool,
    raw_dir: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    spark = project.spark
    prepared_dir = project.prepared_dir

    def build_clean_flows() -> DataFrame:
        if raw_dir is None:
            return cleaning.clean(read_table(spark, data_dir, "flows"), *keep)
        datasets.prepare(spark, raw_dir, prepared_dir, force=True)
        return datasets.read_clean(spark, prepared_dir)

    if clean_dir is not None:
        return datasets.read_clean(spark, clean_dir)
    return project.clean_flows(
        build_clean_flows,
        fingerprint(spark, raw_dir or table_path(data_dir, "flows")),
        force,
    )


def _train_baseline(project: Project, name: str, data: TrainingSet) -> Detector:
    """Train and log a baseline model, then reload it from storage and return it."""
    run = project.train(project.base_config(name), data)
    project.log_study("baseline", [run])
    return Detector.load(project.spark, run.model_path)


def _score_flows_or_empty(
    data: TrainingSet, schema: str, score: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``score`` and select the ``schema`` columns, or return an empty DataFrame if the train split is empty."""
    empty_df = create_local_df(data.spark, [], schema)
    return score().select(empty_df.columns) if data.size("train") else empty_df


def _train_and_score(
    project: Project, flows: DataFrame, name: str, score_schema: str = _SCORE
) -> DataFrame:
    data = split_for_training(flows)
    return _score_flows_or_empty(
        data,
        f"{_FLOW}, {score_schema}",
        lambda: _train_baseline(project, name, data).score(data.rows),
    )


def train_decision_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Train and save the decision tree baseline, and score all clean flows with it."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _train_and_score(project, flows, "decision_tree")


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Train and save the gradient-boosted tree baseline (usually the champion), and score all clean flows with it."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _train_and_score(project, flows, "boosted_trees")


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Train and save the random forest baseline, and score all clean flows with it."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _train_and_score(project, flows, "random_forest")


def train_linear_svm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Train and save the linear SVM baseline, which outputs margins instead of probabilities."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _train_and_score(project, flows, "linear_svm", f"margin double, {_SCORE}")


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    boundary: str = NEW_TRAFFIC_START_DATE,
) -> DataFrame:
    """Fit logistic regression on flows before ``boundary``, validate on the rest and return the model weights."""
    features_df = features.build_training_features(
        cleaning.clean(read_table(spark, data_dir, "flows"), "flow_start")
    )
    split_name = F.when(is_before("flow_start", boundary), "train").otherwise("val")
    data = TrainingSet(features_df.withColumn("split_name", split_name))
    weights = {}
    if 0 < data.attacks("train") < data.size("train"):
        model = _train_baseline(
            _create_project(spark, out_dir, config_dir), "logistic_regression", data
        ).model
        weights = {
            **dict(zip(MODEL_COLUMNS, model.coefficients.toArray().tolist())),
            "intercept": model.intercept,
        }
    weight_rows = [{"term": term, "weight": weight} for term, weight in weights.items()]
    return create_local_df(spark, weight_rows, "term string, weight double")


def refit_tuned_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    model: str = "boosted_trees",
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Refit a model on the train and validation splits without retuning, and score all clean flows.

    Configuration precedence: the project's tuned config, then ``config_dir/tuned``, then the base config.
    """
    project = _create_project(spark, out_dir, config_dir)
    data = split_for_training(_load_clean_flows(project, data_dir, clean_dir, force))
    config = project.best_known_config(model, f"{config_dir}/tuned")
    return _score_flows_or_empty(
        data,
        f"{_FLOW}, {_SCORE}",
        lambda: search.refit(project, data, config).detector.score(data.rows),
    )


def unseen_family_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    model: str = "random_forest",
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Train with three attack families held out, score all clean flows and report recall per held-out family."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    data = TrainingSet(
        features.build_training_features(splitting.hold_out_families(flows))
    )

    def train_and_evaluate() -> DataFrame:
        scored_df = (
            _train_baseline(project, model, data)
            .score(data.rows)
            .withColumn("model", F.lit(model))
        )
        threshold_policy = load_evaluation_policy(spark, config_dir).threshold
        scored_df = thresholds.with_chosen_threshold(
            scored_df,
            scored_df.filter("split_name = 'val'"),
            ["model"],
            threshold_policy,
        )
        family_metrics = sorted(
            metrics.metrics_by_label(
                scored_df.filter("held_out"), [], F.col("threshold")
            ).collect()
        )
        files.write_json(
            spark,
            project.report_path("unseen_families.json"),
            [row.asDict() for row in family_metrics],
        )
        return scored_df.withColumn(
            "prediction", thresholds.decide(F.col("probability"), F.col("threshold"))
        )

    flow_schema = "record_id bigint, label string, held_out boolean, split_name string"
    return _score_flows_or_empty(
        data,
        f"{flow_schema}, probability double, threshold double, prediction int",
        train_and_evaluate,
    )


def baseline_tournament(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    metric: str = "recall",
    sample_fraction: float | None = None,
    raw_dir: str | None = None,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Train every baseline on the same split, rank them by validation metric and save the models and report.

    If ``raw_dir`` is set, flows are read from its CSV files instead of the ``flows`` table.
    """
    project = _create_project(spark, out_dir, config_dir)
    data = split_for_training(
        _load_clean_flows(project, data_dir, clean_dir, force, raw_dir), sample_fraction
    )
    report = tournament.hold(project, data, metric)
    return create_local_df(
        spark,
        [
            {
                **report,
                **candidate,
                **candidate["metrics"],
                "algorithm_name": candidate["name"],
            }
            for candidate in report["candidates"]
        ],
        "algorithm_name string, status string, train_rows bigint, val_rows bigint, tn bigint, fp bigint, "
        "fn bigint, tp bigint, accuracy double, precision double, recall double, f1 double, roc_auc double, place int",
    )


def _build_trial_rows(data: TrainingSet, search_result: search.Outcome) -> list[dict]:
    return [
        {
            **trial.trial_params,
            "algorithm_name": trial.name,
            "trial_no": trial_no,
            "status": trial.status,
            "val_rows": data.size("val"),
            "val_recall": trial.metrics.get("recall"),
            "best": trial is search_result.best,
        }
        for trial_no, trial in enumerate(search_result.trials)
    ]


def _build_trial_schema(search_configs: Sequence[SearchConfig]) -> str:
    column_types = {
        name: _COLUMN_TYPES[dimension.type]
        for config in search_configs
        for name, dimension in config.space.items()
    }
    param_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return f"algorithm_name string, trial_no int, {param_schema}, {_TRIAL_OUTCOME}"


def _tune_models(project: Project, flows: DataFrame, *model_names: str) -> DataFrame:
    search_configs = [project.search(name) for name in model_names]
    data = split_for_training(flows)
    trial_rows = [
        row
        for config in search_configs
        for row in _build_trial_rows(data, search.tune(project, data, config))
    ]
    return create_local_df(
        project.spark, trial_rows, _build_trial_schema(search_configs)
    )


def tune_decision_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Tune the decision tree for validation recall, save and refit the best config, and return the trials."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _tune_models(project, flows, "decision_tree").drop("algorithm_name")


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Tune boosted-tree hyperparameters and class weight, save and refit the best config, and return the trials."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _tune_models(project, flows, "boosted_trees").drop("algorithm_name")


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Tune the random forest for validation recall, save and refit the best config, and return the trials."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _tune_models(project, flows, "random_forest").drop("algorithm_name")


def tune_linear_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Tune regularization for both linear baselines, save and refit each best config, and return the trials."""
    project = _create_project(spark, out_dir, config_dir)
    flows = _load_clean_flows(project, data_dir, clean_dir, force)
    return _tune_models(project, flows, "logistic_regression", "linear_svm")


def adaptive_parameter_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    trials: int = 15,
    budget_seconds: float = 1200.0,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Run a Bayesian search over all boosted-tree spaces, save and refit the best config, and return the trials.

    The first batch of trials samples each search space once, and later batches are proposed from earlier results.
    Every trial fits all of its trees (no early stopping); no new trial starts after ``budget_seconds``.
    """
    project = _create_project(spark, out_dir, config_dir)
    variants = project.searches("boosted_trees*")
    search_config = replace(
        project.search("boosted_trees"),
        adaptive=True,
        trials=trials,
        at_once=len(variants),
        budget_seconds=budget_seconds,
    )
    data = split_for_training(_load_clean_flows(project, data_dir, clean_dir, force))
    search_result = search.tune(project, data, search_config, variants)
    return create_local_df(
        spark, _build_trial_rows(data, search_result), _build_trial_schema(variants)
    )


def drift_triggered_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    model: str = "decision_tree",
    boundary: str = NEW_TRAFFIC_START_DATE,
    drift_share: float = drift.DRIFTED_SHARE,
    force_tuning: bool = False,
    skip_tuning: bool = False,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Retune a model if traffic since ``boundary`` has drifted, else refit its base config; evaluate on test data."""
    project = _create_project(spark, out_dir, config_dir)
    data = split_for_training(
        _load_clean_flows(project, data_dir, clean_dir, force, keep=["flow_start"])
    )
    drift_report = assess_periods(
        spark,
        data_dir,
        project.report_path("drift.json"),
        boundary,
        drift_share,
        data.rows,
    )
    tuning_rule = retraining.TuningRule(drift_share, force_tuning, skip_tuning)
    if tuning_rule.calls_for_tuning(drift_report):
        refit_result = retraining.refresh(project, data, model, True, tuning_rule)
    else:
        refit_result = search.refit(project, data, project.base_config(model))
    summary_row = {
        "drifted_share": drift_report.drifted_share,
        "action": "tune" if refit_result.trials else "refit",
        "test_rows": data.size("test"),
        **refit_result.config.parameters,
        **(
            refit_result.detector.measure(data.part("test"), with_auc=False)
            if refit_result.detector
            else dict.fromkeys(COUNTS, 0)
        ),
    }
    return create_local_df(
        spark,
        [summary_row],
        "drifted_share double, action string, max_depth int, min_samples_leaf int, test_rows bigint, "
        "tn bigint, fp bigint, fn bigint, tp bigint",
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    model: str | None = None,
    top_k: int = 3,
    trials: int | None = None,
    drift_share: float = drift.DRIFTED_SHARE,
    skip_tuning: bool = False,
    force_tuning: bool = False,
    keep_val_unseen: bool = False,
    raw_dir: str | None = None,
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Tune or refit the tournament's top models, evaluate and register the best, and promote it if it qualifies.

    Returns the selected model's prediction for every clean flow. An explicit ``out_dir`` must contain a tournament
    report unless ``model`` is set; with neither, a tournament is run in a new project. ``keep_val_unseen`` refits
    on the train split only, so the model and threshold are selected on held-out validation data.
    """
    project = _create_project(spark, out_dir, config_dir)
    data = split_for_training(
        _load_clean_flows(project, data_dir, clean_dir, force, raw_dir)
    )

    def retrain_and_score() -> DataFrame:
        if out_dir is None and model is None:
            tournament.hold(project, data)
        refit_splits = ("train",) if keep_val_unseen else search.TRAIN_AND_VAL
        tuning_rule = retraining.TuningRule(
            drift_share, force_tuning, skip_tuning, trials, refit_splits
        )
        candidate = retraining.retrain(project, data, model, top_k, tuning_rule)
        decision = retraining.release(project, data, candidate)
        return candidate.scores(project).withColumns(
            {
                "prediction": thresholds.decide(
                    F.col("probability"), candidate.threshold
                ),
                "algorithm_name": F.lit(candidate.name),
                "tuned": F.lit(candidate.tuned),
                "threshold": F.lit(candidate.threshold),
                "latency_p95_ms": F.lit(candidate.latency_p95_ms),
                "promoted": F.lit(decision["promoted"]),
            }
        )

    release_schema = "algorithm_name string, tuned boolean, threshold double, latency_p95_ms double, promoted boolean"
    return _score_flows_or_empty(
        data, f"{_FLOW}, {_SCORE}, {release_schema}", retrain_and_score
    )


def scheduled_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    boundary: str = NEW_TRAFFIC_START_DATE,
) -> DataFrame:
    """Run two fortnightly retraining cycles against one registry: on flows before ``boundary``, then on all flows.

    The second cycle's candidate is compared with the first cycle's champion. A rerun resumes at the unfinished stage.
    """
    project = _create_project(spark, out_dir, config_dir)
    flows = read_table(spark, data_dir, "flows")
    cycle_rows = []
    for cycle_no, cycle_flows in enumerate(
        [flows.filter(is_before("flow_start", boundary)), flows], 1
    ):
        cycle_name = f"cycle-{cycle_no}"
        data = split_for_training(
            PartTable(spark, f"{project.home}/cycles").replace(
                cleaning.clean(cycle_flows), cycle_name
            )
        )
        decision = retraining.run_cycle(project, cycle_name, data)
        champion = project.registry.version(decision["champion_after"])
        cycle_rows.append(
            {
                **decision,
                **(decision["candidate"] or {}),
                "cycle_no": cycle_no,
                "clean_rows": data.size("train", "val", "test"),
                "champion_pr_auc": decision["champion"]
                and decision["champion"]["pr_auc"],
                "champion_after": champion and champion["version_no"],
            }
        )
    return create_local_df(
        spark,
        cycle_rows,
        "cycle_no int, clean_rows bigint, version_no int, pr_auc double, roc_auc double, recall double, "
        "precision double, f1 double, latency_p95_ms double, champion_pr_auc double, promoted boolean, "
        "champion_after int",
    )


def refresh_and_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    model: str = "decision_tree",
    first_boundary: str = FIRST_REFRESH_START_DATE,
    second_boundary: str = NEW_TRAFFIC_START_DATE,
) -> DataFrame:
    """Refresh the persisted clean dataset in three runs, training a new model on its contents after each.

    Run 1 loads the flows before ``first_boundary``, run 2 forces a full refresh from those before
    ``second_boundary``, and run 3 merges in the rest. Each run re-splits the dataset and scores all its flows.
    """
    project = _create_project(spark, out_dir, config_dir)
    flows = read_table(spark, data_dir, "flows")
    source_fingerprint = fingerprint(spark, table_path(data_dir, "flows"))

    def build_clean_table(cutoff_date: str, force: bool) -> None:
        dataset_version = (
            f"{source_fingerprint}-before-{''.join(filter(str.isdigit, cutoff_date))}"
        )
        project.clean_flows(
            partial(cleaning.clean, flows.filter(is_before("flow_start", cutoff_date))),
            dataset_version,
            force,
        )

    updates = [
        partial(build_clean_table, first_boundary, force=False),
        partial(build_clean_table, second_boundary, force=True),
        partial(
            datasets.merge_load,
            project.clean_table,
            flows.filter(~is_before("flow_start", second_boundary)),
        ),
    ]
    run_dfs = []
    for run_no, update in enumerate(updates, 1):
        update()
        run_dfs.append(
            _train_and_score(project, project.clean_table.read(), model).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return reduce(DataFrame.union, run_dfs)


def release_and_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    first_model: str = "decision_tree",
    second_model: str = "boosted_trees",
    clean_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Exercise rollback: release one model, replace it with a second, then roll back, bypassing promotion gates.

    After each of the three stages, the current champion model scores all clean flows using its own threshold.
    Rollback does not retrain, so stages 1 and 3 must produce the same scores.
    """
    project = _create_project(spark, out_dir, config_dir)
    data = split_for_training(_load_clean_flows(project, data_dir, clean_dir, force))
    registry = project.registry

    def score_with_champion(stage_no: int) -> DataFrame:
        champion = detectors_of(project).served(project.model_name)
        return champion.detector(data.rows, "features").withColumns(
            {
                "stage_no": F.lit(stage_no),
                "version_no": F.lit(
                    registry.version(champion.version_id)["version_no"]
                ),
                "threshold": F.lit(champion.threshold),
                "prediction": thresholds.decide(
                    F.col("probability"), champion.threshold
                ),
            }
        )

    def run_stages() -> DataFrame:
        stage_dfs = []
        for model, aliases in (
            (first_model, [CHAMPION]),
            (second_model, [CHALLENGER, CHAMPION]),
        ):
            version = retraining.register_baseline(project, data, model)
            for alias in aliases:
                registry.point(project.model_name, alias, version["version_id"])
            stage_dfs.append(score_with_champion(len(stage_dfs) + 1))
        registry.roll_back(project.model_name)
        return reduce(DataFrame.union, [*stage_dfs, score_with_champion(3)])

    return _score_flows_or_empty(
        data,
        f"stage_no int, {_FLOW}, version_no int, threshold double, {_SCORE}",
        run_stages,
    )


def capture_files_to_champion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str = BUNDLED_CONFIGS,
    force: bool = False,
) -> DataFrame:
    """Train and release a model from each drop folder's raw CSV files, using the columns present in those files.

    Each folder is a separate project with its own registry. A folder that fails preparation, or lacks attack or
    benign flows, reports the reason without blocking the others.
    """
    out_dir, drop_folders = resolve_output_folder(spark, "sites", out_dir), DropFolders(
        spark, data_dir
    )

    def process_folder(name: str) -> dict:
        project = Project(spark, drop_folder_output_path(out_dir, name), config_dir)
        prepare_result = drop_folders.prepare(name, project.prepared_dir, force)
        return {
            "folder": name,
            **(
                bootstrap.train_and_release(project)
                if "total_records" in prepare_result
                else prepare_result
            ),
        }

    return create_local_df(
        spark,
        map_concurrently(spark, process_folder, drop_folders.names()),
        "folder string, status string, feature_count int, train_rows bigint, val_rows bigint, test_rows bigint, "
        "algorithm_name string, threshold double, tn bigint, fp bigint, fn bigint, tp bigint, roc_auc double, "
        "pr_auc double, promoted boolean",
    )
