"""Supported algorithms and the mapping from their parameters to MLlib params."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib

from flowwarden.training import forest, linear, trees
from flowwarden.training.blocks import TrainingBlocks

# Temporary columns used only during fitting and scoring.
VECTOR_COLUMN = "_vector"
TARGET_COLUMN = "_target"
WEIGHT_COLUMN = "_weight"
RAW_PREDICTION_COLUMN = "_raw"
CLASS_PROBABILITIES_COLUMN = "_class_probabilities"


@dataclass(frozen=True)
class Algorithm:
    """An MLlib estimator class with its model class and parameter mapping.

    ``fit_on_blocks`` replaces the estimator's own ``fit`` on large training sets. ``long_passes`` indicates that
    this fit saturates its cores rather than idling between many short jobs.
    """

    estimator: type
    model: type
    parameters: Mapping[str, str]
    has_probabilities: bool = True
    fit_on_blocks: Callable[[Estimator, TrainingBlocks], Model] | None = None
    long_passes: bool = False

    def accepts(self, parameter: str) -> bool:
        return parameter in self.parameters or parameter == "attack_weight"

    def build(self, parameters: Mapping[str, Any], total_weight: float) -> Estimator:
        """Build the estimator for a training set whose sample weights sum to ``total_weight``.

        MLlib defines regularization and leaf weights relative to that total, whereas ``c`` and ``min_child_weight``
        are absolute: ``c`` scales the summed loss relative to the L2 penalty (half the sum of squared coefficients).
        """
        converters = {
            "c": lambda c: 1 / (c * total_weight),
            "min_child_weight": lambda weight: min(weight / total_weight, 0.49),
            "feature_share": lambda fraction: str(float(fraction)),
        }
        mllib_params = {
            self.parameters[name]: (
                converters[name](value) if name in converters else value
            )
            for name, value in parameters.items()
            if name in self.parameters
        }
        if "c" in self.parameters:
            mllib_params["standardization"] = False
        estimator = self.estimator(
            featuresCol=VECTOR_COLUMN,
            labelCol=TARGET_COLUMN,
            weightCol=WEIGHT_COLUMN,
            **mllib_params
        )
        estimator.setPredictionCol("_predicted").setRawPredictionCol(
            RAW_PREDICTION_COLUMN
        )
        return (
            estimator.setProbabilityCol(CLASS_PROBABILITIES_COLUMN)
            if self.has_probabilities
            else estimator
        )


_TREE_PARAMS = {
    "max_depth": "maxDepth",
    "min_samples_leaf": "minInstancesPerNode",
    "min_child_weight": "minWeightFractionPerNode",
    "max_bins": "maxBins",
    "seed": "seed",
}
_FOREST_PARAMS = {
    "n_estimators": "numTrees",
    "max_features": "featureSubsetStrategy",
    "row_share": "subsamplingRate",
}
_BOOSTING_PARAMS = {
    "n_estimators": "maxIter",
    "learning_rate": "stepSize",
    "row_share": "subsamplingRate",
    "feature_share": "featureSubsetStrategy",
}
_LINEAR_PARAMS = {"c": "regParam", "max_iter": "maxIter", "tolerance": "tol"}

ALGORITHMS = {
    "decision_tree": Algorithm(
        mllib.DecisionTreeClassifier,
        mllib.DecisionTreeClassificationModel,
        {**_TREE_PARAMS, "criterion": "impurity"},
        fit_on_blocks=trees.fit_decision_tree,
    ),
    "random_forest": Algorithm(
        mllib.RandomForestClassifier,
        mllib.RandomForestClassificationModel,
        {**_TREE_PARAMS, **_FOREST_PARAMS, "criterion": "impurity"},
        fit_on_blocks=forest.fit_random_forest,
        long_passes=True,
    ),
    "boosted_trees": Algorithm(
        mllib.GBTClassifier,
        mllib.GBTClassificationModel,
        {**_TREE_PARAMS, **_BOOSTING_PARAMS},
        fit_on_blocks=trees.fit_boosted_trees,
    ),
    "logistic_regression": Algorithm(
        mllib.LogisticRegression,
        mllib.LogisticRegressionModel,
        _LINEAR_PARAMS,
        fit_on_blocks=linear.fit_logistic_regression,
    ),
    "linear_svm": Algorithm(
        mllib.LinearSVC,
        mllib.LinearSVCModel,
        _LINEAR_PARAMS,
        has_probabilities=False,
        fit_on_blocks=linear.fit_linear_svm,
    ),
}
