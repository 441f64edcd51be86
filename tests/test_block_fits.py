"""Compare block-based training, used for large training sets, with native MLlib training on the same rows."""

import gc
import threading

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext, cloudpickle
from pyspark.ml.wrapper import JavaEstimator

from flowwarden.session import map_concurrently
from flowwarden.training import blocks, dataset, forest, linear, mllib_models, trees
from flowwarden.training.configs import ModelConfig
from flowwarden.training.dataset import TrainingSet
from flowwarden.training.detector import Detector

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def matrix():
    # Synthetic features: Gaussian noise, heavy-tailed, binary, constant and a near duplicate of the first.
    rng = np.random.default_rng(0)
    noise = rng.normal(size=ROW_COUNT)
    skewed = rng.lognormal(0, 2, ROW_COUNT)
    flag = rng.integers(2, size=ROW_COUNT)
    values = np.stack(
        [
            noise,
            skewed,
            flag,
            np.full(ROW_COUNT, 7),
            noise + rng.normal(0, 0.01, ROW_COUNT),
        ],
        axis=1,
    )
    return values.astype(np.float32), (
        noise + np.log(skewed) * flag + rng.normal(size=ROW_COUNT) > 1
    ).astype(np.int32)


@pytest.fixture(scope="module")
def data(spark, matrix):
    values, is_attack = matrix
    columns = {
        "record_id": range(ROW_COUNT),
        "features": list(values),
        "is_attack": is_attack,
    }
    return TrainingSet(
        spark.createDataFrame(
            pa.table({**columns, "split_name": ["train"] * ROW_COUNT})
        ),
        list("abcde"),
    )


@pytest.fixture
def on_blocks(monkeypatch):
    def fit(config, data, min_task_rows=4_000):
        with monkeypatch.context() as patch:
            patch.setattr(dataset, "MIN_ROWS_FOR_BLOCKS", 1)
            patch.setattr(blocks, "_MIN_TASK_ROWS", min_task_rows)
            patch.setattr(JavaEstimator, "_fit", None)
            return Detector.fit(config, data)

    return fit


def scores(detector, data, column="probability"):
    return detector.score(data.rows).toArrow().sort_by("record_id")[column].to_numpy()


def test_boosted_trees_match_mllib(spark, data, on_blocks, out, monkeypatch):
    monkeypatch.setattr(trees, "_TREES_PER_LINEAGE", 2)
    monkeypatch.setattr(blocks, "_MAX_RESULTS_AT_ONCE", 1)
    parameters = {
        "n_estimators": 4,
        "max_depth": 4,
        "min_child_weight": 40,
        "attack_weight": 2.5,
        "seed": 1,
    }
    config = ModelConfig("quick", "boosted_trees", parameters=parameters)
    on_blocks(config, data).save(spark, out)
    loaded = Detector.load(spark, out)
    assert loaded.model.getNumTrees == 4
    assert scores(loaded, data) == pytest.approx(
        scores(Detector.fit(config, data), data), abs=1e-9
    )


def test_sampled_boosting_depends_on_seed_but_not_task_count(data, on_blocks):
    parameters = {
        "n_estimators": 2,
        "max_depth": 2,
        "row_share": 0.7,
        "feature_share": 0.5,
        "seed": 1,
    }
    config = ModelConfig("quick", "boosted_trees", parameters=parameters)
    parallel = on_blocks(config, data)
    serial = on_blocks(config, TrainingSet(data.rows, data.feature_names), ROW_COUNT)
    assert np.array_equal(scores(parallel, data), scores(serial, data))
    assert not np.array_equal(
        scores(parallel, data),
        scores(on_blocks(config.with_parameters({"seed": 2}), data), data),
    )
    sample_counts = [
        tree._java_obj.rootNode().impurityStats().rawCount()
        for tree in parallel.model.trees
    ]
    assert sample_counts == pytest.approx([0.7 * ROW_COUNT] * 2, rel=0.03)


def test_boosting_trials_run_concurrently_when_one_mllib_fit_would_saturate_cluster(
    data, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    monkeypatch.setattr(
        data, "_counts", {("train", 0): 2_000_000, ("train", 1): 500_000}
    )
    assert [
        data.fits_at_once(8, algorithm)
        for algorithm in ("boosted_trees", "random_forest")
    ] == [3, 1]


@pytest.mark.parametrize(
    ("algorithm", "c"),
    [("logistic_regression", 10), ("linear_svm", 0.001), ("linear_svm", 100)],
)
def test_linear_models_reach_mllib_objective_in_few_passes(
    spark, matrix, data, on_blocks, out, algorithm, c
):
    config = ModelConfig(
        "quick", algorithm, "standard", {"c": c, "attack_weight": 2, "tolerance": 1e-5}
    )
    passes = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            linear, "add_up", lambda *args: passes.append(1) or blocks.add_up(*args)
        )
        on_blocks(config, data).save(spark, out)

    def compute_objective(detector):
        margins = (2 * matrix[1] - 1) * scores(detector, data, "margin")
        losses = (
            np.maximum(1 - margins, 0)
            if algorithm == "linear_svm"
            else np.logaddexp(0, -margins)
        )
        return (
            c * (1 + matrix[1]) @ losses + detector.model.coefficients.norm(2) ** 2 / 2
        )

    loaded = Detector.load(spark, out)
    assert compute_objective(loaded) <= (1 + 1e-5) * compute_objective(
        Detector.fit(config, data)
    )
    assert loaded.model.coefficients[3] == 0
    assert len(passes) <= 40


@pytest.mark.parametrize(
    ("criterion", "scaling"), [("gini", "none"), ("entropy", "standard")]
)
def test_decision_trees_match_mllib_and_reuse_candidate_splits(
    data, on_blocks, monkeypatch, criterion, scaling
):
    config = ModelConfig(
        "quick",
        "decision_tree",
        scaling,
        {"criterion": criterion, "max_depth": 0, "seed": 1},
    )
    assert on_blocks(config, data).model.numNodes == 1
    monkeypatch.delattr(mllib_models, "candidate_splits")
    deep_config = config.with_parameters({"max_depth": 7, "min_samples_leaf": 5})
    assert np.array_equal(
        scores(on_blocks(deep_config, data), data),
        scores(Detector.fit(deep_config, data), data),
    )
    with pytest.raises(Exception, match="maxDepth"):
        on_blocks(config.with_parameters({"max_depth": -1}), data)


@pytest.mark.parametrize("leaves", [1, 5, 3_000])
def test_bundled_features_yield_exact_per_feature_histograms(leaves):
    rng = np.random.default_rng(0)
    widths = [32, 1, 2, 32, 7, 256, 3, 32]
    bins = np.array([rng.integers(width, size=ROW_COUNT) for width in widths], np.uint8)
    leaf_ids = rng.integers(leaves, size=ROW_COUNT)
    values = rng.integers(-9, 9, ROW_COUNT).astype(float)
    histograms = [
        np.bincount(leaf_ids * width + bin_ids, values, leaves * width)
        for bin_ids, width in zip(bins, widths)
    ]
    expected = np.hstack([histogram.reshape(leaves, -1) for histogram in histograms])
    assert np.array_equal(
        trees._sum_by_leaf_and_bin(bins, leaf_ids, values, leaves, widths), expected
    )
    assert len(trees._bundle_features(widths, 1024)) == 3


@pytest.mark.parametrize("depth", [0, 4])
def test_forest_without_sampling_matches_mllib_decision_tree(
    spark, data, on_blocks, out, monkeypatch, depth
):
    monkeypatch.setattr(
        forest, "_copies_by_draw", lambda fraction: np.ones(2**16, np.uint8)
    )
    parameters = {
        "max_depth": depth,
        "min_samples_leaf": 50,
        "attack_weight": 2.5,
        "seed": 1,
    }
    config = ModelConfig(
        "quick",
        "random_forest",
        parameters={**parameters, "n_estimators": 2, "max_features": "all"},
    )
    on_blocks(config, data).save(spark, out)
    tree = Detector.fit(
        ModelConfig("quick", "decision_tree", parameters=parameters), data
    )
    assert scores(Detector.load(spark, out), data) == pytest.approx(
        scores(tree, data), abs=1e-9
    )


def test_forest_matches_mllib_error_regardless_of_task_and_pass_count(
    matrix, data, on_blocks, monkeypatch
):
    parameters = {
        "n_estimators": 30,
        "max_depth": 5,
        "max_features": "sqrt",
        "row_share": 0.8,
        "seed": 1,
    }
    config = ModelConfig("quick", "random_forest", parameters=parameters)
    parallel = on_blocks(config, data)
    monkeypatch.setattr(forest, "_MAX_CELLS_PER_PASS", 10_000)
    serial = on_blocks(config, TrainingSet(data.rows, data.feature_names), ROW_COUNT)
    assert np.array_equal(scores(parallel, data), scores(serial, data))
    sample_counts = [
        tree._java_obj.rootNode().impurityStats().rawCount()
        for tree in parallel.model.trees
    ]
    assert sample_counts == pytest.approx([0.8 * ROW_COUNT] * 30, rel=0.04)
    assert len(set(sample_counts)) > 20
    errors = [
        np.mean((scores(detector, data) - matrix[1]) ** 2)
        for detector in (parallel, Detector.fit(config, data))
    ]
    assert errors[0] == pytest.approx(errors[1], rel=0.02)


def test_forest_features_per_node_matches_mllib():
    expected = {
        "auto": 9,
        "sqrt": 9,
        "log2": 7,
        "onethird": 24,
        "all": 71,
        "5": 5,
        "100": 71,
        "0.5": 36,
    }
    assert {
        strategy: forest._features_per_node(strategy, 71, 50) for strategy in expected
    } == expected


def test_large_fits_of_different_algorithms_run_concurrently(data, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    monkeypatch.setattr(
        data, "_counts", {("train", 0): 2_000_000, ("train", 1): 500_000}
    )
    assert data.fits_at_once() == 3


def test_bin_indices_are_bit_packed_losslessly():
    rng = np.random.default_rng(0)
    widths = [32, 32, 32, 2, 1, 300, 7, 16]
    bins = np.array(
        [rng.integers(width, size=ROW_COUNT) for width in widths], np.uint16
    )
    packed = trees._packed(bins, widths)
    assert packed[0].nbytes == 4 * ROW_COUNT
    assert np.array_equal(
        list(trees.unpack_bins(packed, range(len(widths))).values()), bins
    )


def test_boosting_pass_does_not_reserialize_task_code(data, on_blocks, monkeypatch):
    pickled = []
    reducer = cloudpickle.Pickler.reducer_override
    monkeypatch.setattr(
        cloudpickle.Pickler,
        "reducer_override",
        lambda self, obj: pickled.append(obj) or reducer(self, obj),
    )
    on_blocks(
        ModelConfig(
            "quick", "boosted_trees", parameters={"n_estimators": 2, "max_depth": 2}
        ),
        data,
    )
    assert pickled and not any(obj is trees.rows_by_leaf for obj in pickled)


def test_workers_exclude_loaded_modules_from_gc(spark):
    (freeze_count,) = blocks.add_up(
        spark.sparkContext.parallelize([], 1),
        lambda items: [*items, gc.get_freeze_count()],
    )
    assert freeze_count > 10_000


def test_shared_preprocessing_locks_per_cache_key(spark, data):
    barrier = threading.Barrier(2, timeout=10)
    results = map_concurrently(
        spark, lambda name: data.shared((name,), barrier.wait), ["one", "other", "one"]
    )
    assert results[0] == results[2] != results[1]


def test_training_rows_are_read_without_decoding_features(data, capsys):
    data.part("train").explain()
    assert "Scan ExistingRDD" in capsys.readouterr().out


def test_task_count_scales_with_row_count_up_to_parallelism():
    assert [
        blocks.choose_task_count(rows, 12)
        for rows in (1, 150_000, 250_000, 310_000, 5_000_000)
    ] == [1, 2, 3, 4, 12]


def test_binned_data_is_reused_for_same_splits_and_unpersisted_otherwise(
    data, on_blocks, monkeypatch
):
    bin_blocks = trees._binned
    rdds = []
    training_set = TrainingSet(data.rows, data.feature_names)
    monkeypatch.setattr(
        trees, "_binned", lambda *args: rdds.append(bin_blocks(*args)) or rdds[-1]
    )
    for parameters in (
        {"max_depth": 1},
        {"max_depth": 2},
        {"max_depth": 1, "max_bins": 8},
    ):
        on_blocks(
            ModelConfig("quick", "decision_tree", parameters=parameters), training_set
        )
    assert [rdd.is_cached for rdd in rdds] == [True, False]


@pytest.mark.parametrize("algorithm", ["linear_svm", "logistic_regression"])
def test_linear_models_score_without_scaling_each_row(matrix, data, algorithm, capsys):
    detector = Detector.fit(
        ModelConfig("quick", algorithm, "standard", {"max_iter": 5}), data
    )
    scaled = (matrix[0] - np.array(detector.scaler.center)) / detector.scaler.scale
    expected = scaled @ detector.model.coefficients.toArray() + detector.model.intercept
    assert scores(detector, data, "margin") == pytest.approx(expected, abs=1e-12)
    detector.score(data.rows).explain()
    assert "lambda" not in capsys.readouterr().out
