"""A fitted attack detector that bundles a configuration, its scaler and its MLlib model."""

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators import metrics
from flowwarden.operators.scaling import Scaler
from flowwarden.session import run_concurrently
from flowwarden.sources import files
from flowwarden.sources.workspace import checkpoint_df
from flowwarden.training import mllib_models
from flowwarden.training.algorithms import (
    ALGORITHMS,
    CLASS_PROBABILITIES_COLUMN,
    RAW_PREDICTION_COLUMN,
    TARGET_COLUMN,
    VECTOR_COLUMN,
    WEIGHT_COLUMN,
)
from flowwarden.training.blocks import TrainingBlocks
from flowwarden.training.configs import ModelConfig
from flowwarden.training.dataset import TrainingSet, choose_partition_count

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_FIT_METADATA_FIELDS = ("feature_names", "train_rows", "partitions", "fit_seconds")


def _with_vector(
    df: DataFrame, scaler: Scaler | None, features_col: str = "features"
) -> DataFrame:
    values = (
        scaler.scaled(F.col(features_col))
        if scaler
        else F.col(features_col).cast("array<double>")
    )
    return df.withColumn(VECTOR_COLUMN, array_to_vector(values))


def _clock_ns() -> Column:
    return F.expr("bigint(reflect('java.lang.System', 'nanoTime'))")


@dataclass(frozen=True)
class Detector:
    config: ModelConfig
    scaler: Scaler | None
    model: Model
    feature_names: Sequence[str]
    train_rows: int
    partitions: int
    fit_seconds: float

    @classmethod
    def fit(
        cls,
        config: ModelConfig,
        dataset: TrainingSet,
        splits: Sequence[str] = ("train",),
    ) -> "Detector":
        """Fit the scaler and model on the given splits only, with ``features`` as the sole input column."""
        start_time = time.perf_counter()
        row_count = dataset.size(*splits)
        if not row_count:
            raise ValueError(
                f"there are no {' or '.join(splits)} rows to fit {config.name} on"
            )
        train_df = dataset.for_fitting(*splits)
        scaler = (
            None
            if config.scaling == "none"
            else dataset.scaler(config.scaling, *splits)
        )
        attack_weight = float(config.parameters.get("attack_weight", 1))
        examples_df = _with_vector(train_df, scaler).select(
            VECTOR_COLUMN,
            F.col("is_attack")
            .cast("double")
            .alias(TARGET_COLUMN, metadata=_BINARY_LABEL_METADATA),
            F.when(F.col("is_attack") == 1, attack_weight)
            .otherwise(1.0)
            .alias(WEIGHT_COLUMN),
        )
        total_weight = row_count + (attack_weight - 1) * dataset.attacks(*splits)
        algorithm = ALGORITHMS[config.algorithm]
        estimator = algorithm.build(config.parameters, total_weight)

        def get_split_thresholds() -> list:
            cache_key = (
                "cuts",
                config.scaling,
                attack_weight,
                estimator.getMaxBins(),
                estimator.getSeed(),
                *splits,
            )
            return dataset.shared(
                cache_key, lambda: mllib_models.candidate_splits(estimator, examples_df)
            )

        if dataset.suits_blocks(config.algorithm, *splits) and attack_weight > 0:
            mllib_models.validate_params(estimator)
            blocks = dataset.blocks(*splits)
            feature_count = len(dataset.feature_names)
            get_cached_bins = partial(dataset.shared, ("bins", *splits))
            model = algorithm.fit_on_blocks(
                estimator,
                TrainingBlocks(
                    dataset.spark,
                    blocks,
                    feature_count,
                    scaler,
                    attack_weight,
                    total_weight,
                    get_split_thresholds,
                    get_cached_bins,
                ),
            )
        else:
            model = estimator.fit(examples_df)
        return cls(
            config,
            scaler,
            model,
            dataset.feature_names,
            row_count,
            choose_partition_count(row_count),
            time.perf_counter() - start_time,
        )

    @property
    def has_probabilities(self) -> bool:
        return ALGORITHMS[self.config.algorithm].has_probabilities

    def _for_scoring(self) -> tuple[Model, Scaler | None]:
        """Return the model and scaler to use for scoring.

        For linear models, scaling is folded into the coefficients to avoid interpreted per-element evaluation.
        """
        if not (self.scaler and hasattr(self.model, "coefficients")):
            return self.model, self.scaler
        weights = self.model.coefficients.toArray() / self.scaler.scale
        intercept = float(self.model.intercept - weights @ self.scaler.center)
        return (
            mllib_models.build_linear_model(
                type(self.model), self.model, weights, intercept
            ),
            None,
        )

    def score(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Replace the features column with ``margin``, ``probability`` and ``prediction`` (threshold 0.5).

        For models without probabilities, ``probability`` is 1.0 if the margin is positive and 0.0 otherwise.
        """
        margin = vector_to_array(F.col(RAW_PREDICTION_COLUMN))[1]
        if self.has_probabilities:
            probability = vector_to_array(F.col(CLASS_PROBABILITIES_COLUMN))[1]
        else:
            probability = (margin > 0).cast("double")
        passthrough_cols = [name for name in df.columns if name != features_col]
        model, scaler = self._for_scoring()
        transformed_df = model.transform(_with_vector(df, scaler, features_col))
        scored_df = transformed_df.select(
            *passthrough_cols, margin.alias("margin"), probability.alias("probability")
        )
        return scored_df.withColumn("prediction", F.expr("int(probability >= 0.5D)"))

    def score_timed(self, df: DataFrame) -> DataFrame:
        """Like ``score``, but add ``latency_ms``, the executor time spent scaling and scoring each flow."""
        scored_df = self.score(df.withColumn("_started_ns", _clock_ns()))
        # Conditioning on the probability forces Spark to compute it before reading the clock.
        finished_ns = F.when(F.col("probability") >= 0, _clock_ns())
        return scored_df.withColumn(
            "latency_ms", (finished_ns - F.col("_started_ns")) / 1e6
        ).drop("_started_ns")

    def measure(self, df: DataFrame, with_auc: bool = True) -> dict:
        """Return the confusion matrix and rates, plus ``roc_auc`` if requested and the model outputs probabilities."""
        scored_df = self.score(df).select("is_attack", "probability")
        if not (with_auc and self.has_probabilities):
            return metrics.confusion_matrix(scored_df, []).first().asDict()
        scored_df = checkpoint_df(scored_df)
        confusion_matrix, auc_metrics = run_concurrently(
            df.sparkSession,
            metrics.confusion_matrix(scored_df, []).first,
            lambda: metrics.ranking_metrics(scored_df, []).first(),
        )
        return {**confusion_matrix.asDict(), "roc_auc": auc_metrics["roc_auc"]}

    def save(
        self, spark: SparkSession, path: str, eval_metrics: dict | None = None
    ) -> None:
        """Save the detector to a new path. Metadata is written last, so a partially saved model cannot be loaded."""
        self.model.save(f"{path}/model")
        metadata = {
            "config": asdict(self.config),
            **{name: getattr(self, name) for name in _FIT_METADATA_FIELDS},
            "feature_count": self.model.numFeatures,
            "metrics": eval_metrics,
            "scaler": self.scaler and asdict(self.scaler),
        }
        files.write_json(spark, f"{path}/detector.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        metadata = files.read_json(spark, f"{path}/detector.json")
        config = ModelConfig(**metadata["config"])
        scaler = metadata["scaler"] and Scaler(**metadata["scaler"])
        model = ALGORITHMS[config.algorithm].model.load(f"{path}/model")
        return cls(
            config,
            scaler,
            model,
            **{name: metadata[name] for name in _FIT_METADATA_FIELDS},
        )
