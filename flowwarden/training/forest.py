"""Random forest training for large datasets. Trees grow level by level, so one pass covers a level of many trees.

Candidate splits, gains, stopping criteria and leaves match MLlib. As in MLlib, each tree uses Poisson bootstrap
sampling and each node evaluates its own random feature subset. Sample counts are derived from a hash of the row ID,
so the samples use no memory and the forest does not depend on row order or partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import numpy as np
from pyspark.ml import Estimator, Model

from flowwarden.training import mllib_models, trees
from flowwarden.training.blocks import TrainingBlocks, add_up
from flowwarden.training.trees import (
    ATTACK_UNIT,
    BinnedBlock,
    Split,
    Tree,
    decode_class_counts,
    hash_with_seed,
    rows_by_leaf,
    unpack_bins,
)

# Limits the task result size. A level with more histogram cells is processed in several passes.
_MAX_CELLS_PER_PASS = 500_000
_DRAW_BITS = 16
_MAX_COPIES = 12

# A tree's seed, its splits, and the candidate features for each splittable leaf.
HistogramRequest = tuple[int, Sequence[Split], dict[int, list[int]]]


def _features_per_node(strategy: str, feature_count: int, tree_count: int) -> int:
    size_by_strategy = {
        "auto": math.sqrt(feature_count) if tree_count > 1 else feature_count,
        "all": feature_count,
        "sqrt": math.sqrt(feature_count),
        "log2": max(math.log2(feature_count), 1),
        "onethird": feature_count / 3,
    }
    if strategy in size_by_strategy:
        return math.ceil(size_by_strategy[strategy])
    return (
        min(int(strategy), feature_count)
        if strategy.isdigit()
        else math.ceil(float(strategy) * feature_count)
    )


def _copies_by_draw(share: float) -> np.ndarray:
    """Build an inverse CDF lookup table from uniform draws to Poisson sample counts with mean ``share``."""
    pmf = [math.exp(-share) * share**k / math.factorial(k) for k in range(_MAX_COPIES)]
    return (
        np.cumsum(pmf)
        .searchsorted((np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS)
        .astype(np.uint8)
    )


def _compute_histograms(
    blocks: Iterator[BinnedBlock],
    requests: Sequence[HistogramRequest],
    share: float,
    shape: tuple,
) -> list[np.ndarray]:
    """Count the sampled rows by class, requested leaf, candidate feature and bin."""
    counts = np.zeros((2, *shape), np.uint32)
    packed_counts = np.empty(shape)
    poisson_lookup = _copies_by_draw(share)
    for (packed_bins, layout), is_attack, row_hashes, _ in blocks:
        bins = unpack_bins((packed_bins, layout), range(len(layout)))
        encoded_labels = np.where(is_attack, float(ATTACK_UNIT), 1.0)
        leaf_histograms = iter(packed_counts)
        for seed, splits, features_by_leaf in requests:
            sample_counts = poisson_lookup.take(
                hash_with_seed(row_hashes, seed) >> 32 - _DRAW_BITS
            )
            indices_by_leaf = rows_by_leaf(
                splits, bins, np.flatnonzero(sample_counts > 0)
            )
            for (leaf, features), histogram in zip(
                features_by_leaf.items(), leaf_histograms
            ):
                row_indices = indices_by_leaf[leaf]
                weights = encoded_labels.take(row_indices) * sample_counts.take(
                    row_indices
                )
                histogram[:] = [
                    np.bincount(bins[feature].take(row_indices), weights, shape[2])
                    for feature in features
                ]
        counts += decode_class_counts(packed_counts)
    return [counts]


def fit_random_forest(estimator: Estimator, examples: TrainingBlocks) -> Model:
    """Fit a random forest classifier using seeded bootstrap samples and seeded per-node feature subsets."""
    thresholds = examples.cuts()
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    seeds = rng.integers(2**32, size=estimator.getNumTrees()).tolist()
    subset_size = _features_per_node(
        estimator.getFeatureSubsetStrategy().lower(), len(thresholds), len(seeds)
    )
    bin_count = max(map(len, thresholds)) + 1
    max_depth = estimator.getMaxDepth()
    forest = [Tree([]) for _ in seeds]

    def split_leaves(leaves: Sequence[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """Split the given (tree index, node) leaves in one pass and yield the children eligible for further splits."""
        feature_subsets = (
            rng.random((len(leaves), len(thresholds)))
            .argsort(axis=1)[:, :subset_size]
            .tolist()
        )
        requests = [
            (
                seeds[tree_idx],
                forest[tree_idx].splits,
                {node: subset for (_, node), subset in group},
            )
            for tree_idx, group in groupby(
                zip(leaves, feature_subsets), lambda pair: pair[0][0]
            )
        ]
        shape = len(leaves), subset_size, bin_count
        summarize = partial(
            _compute_histograms,
            requests=requests,
            share=estimator.getSubsamplingRate(),
            shape=shape,
        )
        left_counts = (
            add_up(binned_blocks, summarize)[0]
            .cumsum(axis=3, dtype=np.float64)
            .reshape(2, len(leaves), -1)
        )
        right_counts = left_counts[..., -1:] - left_counts
        gains = trees.compute_valid_gains(
            estimator,
            examples,
            partial(trees.class_gains, estimator, examples),
            left_counts,
            right_counts,
        )
        for leaf_idx, ((tree_idx, node), best_split) in enumerate(
            zip(leaves, gains.argmax(axis=1).tolist())
        ):
            tree = forest[tree_idx]
            if not node:
                tree.totals.append(left_counts[:, leaf_idx, -1].tolist())
            if max_depth and gains[leaf_idx, best_split] > 0:
                tree.splits.append(
                    (
                        node,
                        feature_subsets[leaf_idx][best_split // bin_count],
                        best_split % bin_count,
                    )
                )
                tree.gains.append(gains[leaf_idx, best_split])
                for child_counts in (
                    left_counts[:, leaf_idx, best_split].tolist(),
                    right_counts[:, leaf_idx, best_split].tolist(),
                ):
                    tree.totals.append(child_counts)
                    if (
                        all(child_counts)
                        and sum(child_counts) >= 2 * estimator.getMinInstancesPerNode()
                    ):
                        yield tree_idx, len(tree.totals) - 1

    active_leaves, leaves_per_pass = [
        (tree_idx, 0) for tree_idx in range(len(seeds))
    ], max(_MAX_CELLS_PER_PASS // (subset_size * bin_count), 1)
    with trees.in_bins(examples, thresholds) as binned_blocks:
        for _ in range(max(max_depth, 1)):
            active_leaves = [
                child
                for leaves in batched(active_leaves, leaves_per_pass)
                for child in split_leaves(leaves)
            ]
    nodes = [
        trees.build_classification_nodes(estimator, examples, tree, thresholds)
        for tree in forest
    ]
    return mllib_models.random_forest(
        examples.spark, estimator, nodes, examples.feature_count
    )
