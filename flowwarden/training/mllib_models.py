"""MLlib interop for block-based training: candidate splits, and MLlib models for scoring and persistence."""

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from flowwarden.sources import files
from flowwarden.sources.workspace import get_shared_folder

_SPLIT = pa.struct(
    {
        "featureIndex": pa.int32(),
        "leftCategoriesOrThreshold": pa.list_(pa.float64()),
        "numCategories": pa.int32(),
    }
)
_NODE = pa.struct(
    {
        "id": pa.int32(),
        "prediction": pa.float64(),
        "impurity": pa.float64(),
        "impurityStats": pa.list_(pa.float64()),
        "rawCount": pa.int64(),
        "gain": pa.float64(),
        "leftChild": pa.int32(),
        "rightChild": pa.int32(),
        "split": _SPLIT,
    }
)


def validate_params(estimator: Estimator) -> None:
    """Raise an error for parameters that the estimator's own ``fit`` would reject."""
    estimator._transfer_params_to_java()


def candidate_splits(estimator: Estimator, examples: DataFrame) -> list[np.ndarray]:
    """Return the tree estimator's candidate split thresholds for each feature, in ascending order."""
    jvm = examples.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        estimator._to_java(), examples._jdf, jvm.scala.Some(2)
    )
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def _metadata(
    spark: SparkSession, kind: str, uid: str, impurity: str, **sizes: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.{kind}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps(
        {**header, "paramMap": {"impurity": impurity}, "defaultParamMap": {}, **sizes}
    )


def _build_tree_model(
    spark: SparkSession,
    kind: type,
    estimator: Estimator,
    tables: Mapping[str, pa.Table],
    **sizes,
) -> Model:
    """Write the tables in MLlib's persistence format and load them, which is the only way to build a tree model."""
    metadata = _metadata(
        spark,
        f"classification.{kind.__name__}",
        estimator.uid,
        estimator.getImpurity(),
        **sizes,
    )
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        files.write_text(spark, f"{temp_dir}/metadata/part-00000", metadata)
        for name, table in tables.items():
            spark.createDataFrame(table).write.parquet(f"{temp_dir}/{name}")
        return estimator._copyValues(kind.load(temp_dir))


def decision_tree(
    spark: SparkSession, estimator: Estimator, nodes: Sequence[dict], feature_count: int
) -> Model:
    tables = {"data": pa.Table.from_pylist(nodes, pa.schema(_NODE))}
    model_class = mllib.DecisionTreeClassificationModel
    return _build_tree_model(
        spark, model_class, estimator, tables, numFeatures=feature_count, numClasses=2
    )


def _build_ensemble_tables(
    trees: Sequence[Sequence[dict]], weights: Sequence[float], metadata: str
) -> dict[str, pa.Table]:
    tree_ids = np.arange(len(trees), dtype=np.int32)
    nodes = pa.chunked_array([pa.array(tree, _NODE) for tree in trees]).combine_chunks()
    return {
        "treesMetadata": pa.table(
            {
                "treeID": tree_ids,
                "metadata": [metadata] * len(trees),
                "weights": weights,
            }
        ),
        "data": pa.table(
            {
                "treeID": tree_ids.repeat([len(tree) for tree in trees]),
                "nodeData": nodes,
            }
        ),
    }


def random_forest(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Sequence[dict]],
    feature_count: int,
) -> Model:
    class_name = "classification.DecisionTreeClassificationModel"
    sizes = {"numFeatures": feature_count, "numClasses": 2}
    metadata = _metadata(
        spark, class_name, estimator.uid, estimator.getImpurity(), **sizes
    )
    tables = _build_ensemble_tables(trees, [1.0] * len(trees), metadata)
    return _build_tree_model(
        spark,
        mllib.RandomForestClassificationModel,
        estimator,
        tables,
        numTrees=len(trees),
        **sizes,
    )


def boosted_trees(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Sequence[dict]],
    weights: Sequence[float],
    feature_count: int,
) -> Model:
    class_name = "regression.DecisionTreeRegressionModel"
    tables = _build_ensemble_tables(
        trees,
        weights,
        _metadata(
            spark, class_name, estimator.uid, "variance", numFeatures=feature_count
        ),
    )
    sizes = {"numFeatures": feature_count, "numTrees": len(trees)}
    return _build_tree_model(
        spark, mllib.GBTClassificationModel, estimator, tables, **sizes
    )


def build_linear_model(
    kind: type, estimator: Estimator | Model, coefficients: np.ndarray, intercept: float
) -> Model:
    java_class = f"org.apache.spark.ml.classification.{kind.__name__}"
    model = kind(
        kind._new_java_obj(
            java_class, estimator.uid, Vectors.dense(coefficients), intercept
        )
    )
    return estimator._copyValues(model)
