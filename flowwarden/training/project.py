"""The project directory, which holds all training artifacts that persist across runs.

prepared/       raw flow files, validated and cleaned, with their original columns
clean_flows/    the clean dataset, versioned by the state of its source files
cycles/         a snapshot of the clean flows at the start of each scheduled cycle
models/         one directory per fitted detector
tuned/          configurations found by hyperparameter searches; base configurations are never modified
training_runs/  the run log, using the ``training_runs`` table schema
reports/        tournament, drift and evaluation reports
registry/       versions, aliases and promotion decisions
"""

import json
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import BUNDLED_CONFIGS
from flowwarden.functions.clock import utc_now
from flowwarden.operators import features, splitting
from flowwarden.operators.runs import TUNED_SUFFIX
from flowwarden.sources import files
from flowwarden.sources.models import SERVED_MODEL
from flowwarden.sources.parts import PartTable
from flowwarden.sources.registry import Registry
from flowwarden.sources.tables import SCHEMAS, create_local_df
from flowwarden.training.configs import RUN_METRICS, ModelConfig, SearchConfig, name_of
from flowwarden.training.dataset import TrainingSet
from flowwarden.training.detector import Detector

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


@dataclass
class Run:
    """One attempt to fit and evaluate a configuration."""

    name: str
    status: str = SUCCESS
    base_params: Mapping[str, Any] = field(default_factory=dict)
    trial_params: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, float] = field(default_factory=dict)
    model_path: str | None = None
    error: str | None = None
    started_at: datetime = field(default_factory=utc_now)


def _params_to_json(params: Mapping[str, Any]) -> str:
    return json.dumps({name: str(value) for name, value in params.items()})


class Project:
    """A training project rooted at ``home``. ``config_dir`` holds ``models/``, ``searches/`` and the two policies."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        config_dir: str = BUNDLED_CONFIGS,
        model_name: str = SERVED_MODEL,
    ):
        self.spark = spark
        self.home = home
        self.config_dir = config_dir
        self.model_name = model_name
        self.prepared_dir = f"{home}/prepared"
        self.tuned_dir = f"{home}/tuned"
        self.clean_table = PartTable(spark, f"{home}/clean_flows")
        self.registry = Registry(spark, f"{home}/registry")
        self.runs = PartTable(spark, f"{home}/training_runs", SCHEMAS["training_runs"])
        self._logging_runs = threading.Lock()

    def report_path(self, name: str) -> str:
        return f"{self.home}/reports/{name}"

    def clean_flows(
        self, build_fn: Callable[[], DataFrame], version: str, force: bool = False
    ) -> DataFrame:
        """Return the stored clean dataset, rebuilding it with ``build_fn`` if forced, missing or not at ``version``."""
        latest_part = self.clean_table.newest()
        if (
            force
            or latest_part is None
            or latest_part.name.rpartition(".")[0] != version
        ):
            self.clean_table.replace(build_fn(), f"{version}.{uuid.uuid4().hex[:8]}")
        return self.clean_table.read()

    def baseline_names(self) -> list[str]:
        """Return the names of the model configurations that enter a tournament, which excludes tuned ones."""
        names = map(
            name_of, files.glob_paths(self.spark, self.config_dir, "models/*.yaml")
        )
        return [name for name in names if not name.endswith(TUNED_SUFFIX)]

    def base_config(self, name: str) -> ModelConfig:
        return ModelConfig.load(self.spark, f"{self.config_dir}/models/{name}.yaml")

    def best_known_config(self, name: str, *other_tuned_dirs: str) -> ModelConfig:
        """Load the model's tuned configuration, falling back to its base configuration."""
        for tuned_dir in (self.tuned_dir, *other_tuned_dirs):
            if files.exists(
                self.spark, path := f"{tuned_dir}/{name}{TUNED_SUFFIX}.yaml"
            ):
                return ModelConfig.load(self.spark, path)
        return self.base_config(name)

    def search(self, name: str) -> SearchConfig:
        return SearchConfig.load(self.spark, f"{self.config_dir}/searches/{name}.yaml")

    def searches(self, pattern: str) -> list[SearchConfig]:
        """Load the search configurations whose names match a glob pattern."""
        paths = files.glob_paths(
            self.spark, self.config_dir, f"searches/{pattern}.yaml"
        )
        return [SearchConfig.load(self.spark, path) for path in paths]

    def store(self, detector: Detector, metrics: dict | None = None) -> str:
        """Save a detector to a new directory and return its path."""
        path = f"{self.home}/models/{detector.config.name}-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        detector.save(self.spark, path, metrics)
        return path

    def train(self, config: ModelConfig, data: TrainingSet) -> Run:
        """Fit a detector on the training split, evaluate it on the validation split and save it with its metrics."""
        run = Run(config.name, base_params=config.parameters)
        detector = Detector.fit(config, data)
        run.metrics = detector.measure(data.part("val"))
        run.model_path = self.store(detector, run.metrics)
        return run

    def log_study(self, run_kind: str, runs: Sequence[Run]) -> DataFrame:
        """Log the runs as a new study with sequential run IDs and return the logged rows."""
        with self._logging_runs:
            last_run_id, last_study_id = (
                self.runs.read().agg(F.max("run_id"), F.max("study_id")).first()
            )
            rows = [
                {
                    "run_id": run_id,
                    "study_id": (last_study_id or 0) + 1,
                    "run_kind": run_kind,
                    "model_name": self.model_name,
                    "algorithm_name": run.name,
                    "started_at": run.started_at,
                    "status": run.status,
                    "base_params": _params_to_json(run.base_params),
                    "trial_params": _params_to_json(run.trial_params),
                    **{
                        f"val_{metric}": run.metrics.get(metric)
                        for metric in RUN_METRICS
                    },
                }
                for run_id, run in enumerate(runs, (last_run_id or 0) + 1)
            ]
            return self.runs.append(
                create_local_df(self.spark, rows, SCHEMAS["training_runs"]).coalesce(1)
            )


def split_for_training(
    clean_flows: DataFrame, sample_fraction: float | None = None
) -> TrainingSet:
    """Build the feature matrix from the stored clean flows, optionally sampled, with a stratified 70/15/15 split."""
    if sample_fraction is not None:
        clean_flows = splitting.exact_sample(clean_flows, sample_fraction)
    return TrainingSet(
        features.build_training_features(splitting.stratified(clean_flows))
    )
