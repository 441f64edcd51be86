"""Tests for model configs, search spaces and hyperparameter conversion."""

from random import Random
from statistics import mean, median

import pytest

from flowwarden.config import ConfigError, build
from flowwarden.training.algorithms import ALGORITHMS
from flowwarden.training.configs import Dimension, ModelConfig, SearchConfig
from flowwarden.training.project import Project


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"algorithm": "crystal_ball"},
        {"algorithm": "decision_tree", "scaling": "cubic"},
        {"algorithm": "decision_tree", "parameters": {"learning_rate": 0.1}},
        {"algorithm": "decision_tree", "parameters": [8]},
        {"algorithm": "decision_tree", "colour": "green"},
    ],
)
def test_rejects_invalid_model_config(settings):
    with pytest.raises(ConfigError):
        build(ModelConfig, settings, name="broken")


@pytest.mark.parametrize(
    "bounds",
    [
        {"type": "int", "low": 9, "high": 3},
        {"type": "float", "low": 1},
        {"type": "float", "low": 0, "high": 1, "log": True},
        {"type": "categorical", "choices": []},
        {"type": "complex"},
    ],
)
def test_rejects_invalid_search_dimension(bounds):
    with pytest.raises(ConfigError):
        Dimension(**bounds)


@pytest.mark.parametrize(
    "settings", [{"space": {}}, {"trials": 0}, {"direction": "up"}, {"metric": "luck"}]
)
def test_rejects_invalid_search_config(settings):
    with pytest.raises(ConfigError):
        SearchConfig(
            **{
                "name": "a",
                "model": "a",
                "space": {"c": Dimension("float", 0, 1)},
                **settings,
            }
        )


def test_absolute_parameters_are_converted_to_relative_spark_params(spark, out):
    project = Project(spark, out)
    tuned_config = project.best_known_config(
        "boosted_trees", f"{project.config_dir}/tuned"
    )
    estimator = ALGORITHMS["boosted_trees"].build(tuned_config.parameters, 1000.0)
    assert (estimator.getMaxIter(), estimator.getMinWeightFractionPerNode()) == (
        293,
        0.003,
    )
    assert ALGORITHMS["linear_svm"].build({"c": 2}, 1000.0).getRegParam() == 0.0005
