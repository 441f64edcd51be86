"""Evaluation and promotion policies, read from YAML and validated before any job starts."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any, TypeVar

import yaml
from pyspark.sql import SparkSession

from flowwarden.functions.metrics import VERSION_METRICS
from flowwarden.sources import files

BUNDLED_CONFIGS = f"file:{Path(__file__).resolve().parent / 'configs'}"
OBJECTIVES = ("f1", "recall", "precision", "youden_j")

Settings = TypeVar("Settings")


class ConfigError(ValueError):
    """Raised when a configuration is invalid."""


def require(condition: Any, message: str) -> None:
    if not condition:
        raise ConfigError(message)


def is_number(value: Any) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def build(settings_cls: type[Settings], values: Any, **overrides: Any) -> Settings:
    """Instantiate a settings class from a mapping, raising ``ConfigError`` for unknown or missing keys."""
    require(
        isinstance(values, Mapping),
        f"{settings_cls.__name__} must be given as a mapping, not {values!r}",
    )
    try:
        return settings_cls(**{**values, **overrides})
    except TypeError as exc:
        raise ConfigError(str(exc)) from exc


def read_yaml(spark: SparkSession, path: str) -> dict:
    try:
        config = yaml.safe_load(files.read_text(spark, path))
    except yaml.YAMLError as exc:
        raise ConfigError(f"{path} is not YAML: {exc}") from exc
    require(isinstance(config, dict), f"{path} must hold a mapping")
    return config


@dataclass(frozen=True)
class ThresholdSearch:
    """Settings for a grid search over ``steps`` decision thresholds from ``low`` to ``high``.

    ``default`` is used when the search is disabled or no scores are available.
    """

    objective: str = "f1"
    min_precision: float | None = None
    low: float = 0.01
    high: float = 0.99
    steps: int = 100
    default: float = 0.5
    enabled: bool = True

    def __post_init__(self):
        require(
            self.objective in OBJECTIVES,
            f"objective {self.objective!r} is none of {OBJECTIVES}",
        )
        require(0 <= self.low < self.high <= 1, "cutoffs need 0 <= low < high <= 1")
        require(2 <= self.steps <= 10_000, "a threshold search takes 2 to 10,000 steps")

    def cutoffs(self) -> list[float]:
        step_size = (self.high - self.low) / (self.steps - 1)
        return [self.low + step * step_size for step in range(self.steps - 1)] + [
            self.high
        ]


@dataclass(frozen=True)
class Gate:
    """Quality gate on a single metric. Unset limits are not checked."""

    metric: str
    min: float | None = None
    max: float | None = None
    improve: bool = False

    def __post_init__(self):
        require(
            self.metric in VERSION_METRICS, f"gate on unknown metric {self.metric!r}"
        )
        for limit in (self.min, self.max):
            require(
                limit is None or is_number(limit),
                f"limit {limit!r} on {self.metric} is no number",
            )


@dataclass(frozen=True)
class Policy:
    """Threshold search settings and the quality gates a model version must pass."""

    threshold: ThresholdSearch = ThresholdSearch()
    gates: tuple[Gate, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Policy":
        config = read_yaml(spark, path)
        gates = config.get("gates") or {}
        return build(
            cls,
            config,
            threshold=build(ThresholdSearch, config.get("threshold") or {}),
            gates=tuple(
                build(Gate, limits or {}, metric=metric)
                for metric, limits in gates.items()
            ),
        )


def load_evaluation_policy(
    spark: SparkSession, config_dir: str = BUNDLED_CONFIGS
) -> Policy:
    return Policy.load(spark, f"{config_dir}/evaluation.yaml")


def load_promotion_policy(
    spark: SparkSession, config_dir: str = BUNDLED_CONFIGS
) -> Policy:
    return Policy.load(spark, f"{config_dir}/promotion.yaml")
