"""Model and hyperparameter search configurations, loaded from YAML and validated before training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

import yaml
from pyspark.sql import SparkSession

from flowwarden.config import build, is_number, read_yaml, require
from flowwarden.operators.scaling import METHODS
from flowwarden.sources import files
from flowwarden.training.algorithms import ALGORITHMS

RUN_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
DIRECTIONS = ("maximize", "minimize")


def name_of(path: str) -> str:
    """Return the configuration name: the file name without its ``.yaml`` extension."""
    return path.rpartition("/")[2].removesuffix(".yaml")


@dataclass(frozen=True)
class ModelConfig:
    name: str
    algorithm: str
    scaling: str = "none"
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        require(self.name, "a model configuration needs a name")
        require(
            self.algorithm in ALGORITHMS,
            f"algorithm {self.algorithm!r} is none of {list(ALGORITHMS)}",
        )
        require(self.scaling in ("none", *METHODS), f"unknown scaling {self.scaling!r}")
        require(isinstance(self.parameters, Mapping), "parameters must be a mapping")
        for parameter in self.parameters:
            require(
                ALGORITHMS[self.algorithm].accepts(parameter),
                f"{self.algorithm} takes no {parameter!r}",
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelConfig":
        return build(cls, read_yaml(spark, path), name=name_of(path))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_text(
            spark,
            f"{folder}/{self.name}.yaml",
            yaml.safe_dump(asdict(self), sort_keys=False),
        )

    def with_parameters(self, overrides: Mapping[str, Any]) -> "ModelConfig":
        """Return a copy with ``overrides`` merged into its parameters."""
        return replace(self, parameters={**self.parameters, **overrides})


@dataclass(frozen=True)
class Dimension:
    """The search range of one hyperparameter. Samplers treat every dimension as the unit interval [0, 1]."""

    type: str
    low: float | None = None
    high: float | None = None
    step: float | None = None
    log: bool = False
    choices: Sequence = ()

    def __post_init__(self):
        require(
            self.type in ("int", "float", "categorical"),
            f"unknown parameter type {self.type!r}",
        )
        if self.type == "categorical":
            require(
                isinstance(self.choices, (list, tuple)) and self.choices,
                "choices must be a non-empty list",
            )
            return
        require(
            is_number(self.low) and is_number(self.high),
            "a numeric parameter needs low and high",
        )
        require(
            self.low <= self.high,
            f"low bound {self.low} lies above high bound {self.high}",
        )
        require(self.step is None or self.step > 0, "a step must be positive")
        require(
            not self.log or (self.low > 0 and self.step is None),
            "a log scale needs low > 0 and no step",
        )

    def value_at(self, share: float) -> Any:
        """Map ``share``, a point in [0, 1], to a parameter value."""
        if self.type == "categorical":
            return self.choices[
                min(int(share * len(self.choices)), len(self.choices) - 1)
            ]
        step = self.step or (1 if self.type == "int" else None)
        if self.log:
            value = self.low * (self.high / self.low) ** share
        elif step:
            max_index = math.floor((self.high - self.low) / step + 1e-9)
            value = self.low + step * min(int(share * (max_index + 1)), max_index)
        else:
            value = self.low + share * (self.high - self.low)
        return round(value) if self.type == "int" else float(min(value, self.high))

    def share_of(self, value: Any) -> float | None:
        """Return the approximate position of ``value`` in [0, 1], or ``None`` if it is out of range."""
        if self.type == "categorical":
            return (
                (self.choices.index(value) + 0.5) / len(self.choices)
                if value in self.choices
                else None
            )
        if value is None or not self.low <= value <= self.high:
            return None
        scale = math.log if self.log else float
        width = scale(self.high) - scale(self.low)
        return (scale(value) - scale(self.low)) / width if width else 0.5


@dataclass(frozen=True)
class SearchConfig:
    """Hyperparameter search settings for the model configuration named ``model``.

    No trial starts after ``budget_seconds``. Up to ``at_once`` trials run concurrently, subject to cluster
    capacity. An ``adaptive`` search proposes each batch of ``at_once`` trials from previous results; otherwise
    random search is used. Both are reproducible for a given ``seed``.
    """

    name: str
    model: str
    space: Mapping[str, Dimension]
    metric: str = "roc_auc"
    direction: str = "maximize"
    trials: int = 30
    budget_seconds: float | None = None
    adaptive: bool = False
    at_once: int = 8
    seed: int = 42

    def __post_init__(self):
        require(self.space, "the search space is empty")
        require(
            self.metric in RUN_METRICS,
            f"metric {self.metric!r} is none of {RUN_METRICS}",
        )
        require(
            self.direction in DIRECTIONS,
            f"direction {self.direction!r} is none of {DIRECTIONS}",
        )
        require(
            self.trials > 0 and self.at_once > 0,
            "a search needs at least one trial at a time",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchConfig":
        document = read_yaml(spark, path)
        space = {
            name: build(Dimension, bounds)
            for name, bounds in (document.get("space") or {}).items()
        }
        return build(cls, document, name=name_of(path), space=space)
