"""Tree models for large training sets, grown level by level from histograms that Spark aggregates over all rows.

Candidate splits, gains, constraints and leaf values match MLlib's. Histogram subtraction saves work: only the smaller
child of a split is aggregated, and its sibling is derived from the parent. All sums are exact, so a tree does not
depend on row order or partitioning, and ties between splits go to the lowest feature index.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Model

from flowwarden.training import mllib_models
from flowwarden.training.blocks import (
    STORAGE,
    Block,
    TrainingBlocks,
    PrepickledFunction,
    add_up,
)

# (node, feature, last bin of the left child). The children of the k-th split are nodes 2k + 1 and 2k + 2.
Split = tuple[int, int, int]
# Bit-packed bin indices, several features per word: each row's words, and each feature's (word, shift, mask).
PackedBins = tuple[np.ndarray, list[tuple[int, int, int]]]
# Packed bins, then each row's ``is_attack`` label, sampling key (``tickets``) and margin under the current ensemble.
BinnedBlock = tuple[PackedBins, np.ndarray, np.ndarray, np.ndarray]

# An attack row adds this value and a benign row adds 1, so one exact sum encodes both class counts of a block.
ATTACK_UNIT = 2**26

# Recompute the margins from all trees at this interval to keep the RDD lineage short.
_TREES_PER_LINEAGE = 32
_LARGEST_RESIDUAL = 4
# Bin indices take far less memory than raw values, so this many blocks are merged into one.
_BLOCKS_PER_BINNED = 8
# Features share a joint histogram as long as it stays dense and fits in the CPU cache.
_MIN_ROWS_PER_CELL = 3
_MAX_JOINT_CELLS = 2**15


@dataclass
class Tree:
    """A binary tree. ``totals`` holds each node's benign count, attack count and, if boosting, weighted residual sum."""

    totals: list[list[float]]
    splits: list[Split] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)

    def nodes(
        self, cuts: Sequence[np.ndarray], stats_fn: Callable[..., dict]
    ) -> list[dict]:
        """Return the nodes in MLlib's persistence format, using ``stats_fn`` to derive statistics from their totals."""
        no_split = {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        }
        leaf = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": no_split}
        nodes = [
            {
                "id": node_id,
                "rawCount": int(totals[0] + totals[1]),
                **leaf,
                **stats_fn(*totals),
            }
            for node_id, totals in enumerate(self.totals)
        ]
        for i, ((node, feature, last_bin), gain) in enumerate(
            zip(self.splits, self.gains)
        ):
            split = {
                **no_split,
                "featureIndex": feature,
                "leftCategoriesOrThreshold": [cuts[feature][last_bin]],
            }
            nodes[node] |= {
                "gain": gain,
                "leftChild": 2 * i + 1,
                "rightChild": 2 * i + 2,
                "split": split,
            }
        return nodes


def _packed(bins: np.ndarray, widths: Sequence[int]) -> PackedBins:
    """Bit-pack the bin indices, because every pass transfers all blocks to a Python worker."""
    bit_widths = [(width - 1).bit_length() for width in widths]
    dtype = np.promote_types(bins.dtype, np.uint16)
    used_bits, layout = [0] * len(bit_widths), []
    for bit_width in bit_widths:
        word = next(
            i
            for i, offset in enumerate(used_bits)
            if offset + bit_width <= 8 * dtype.itemsize
        )
        layout.append((word, used_bits[word], 2**bit_width - 1))
        used_bits[word] += bit_width
    words = np.zeros((max(layout)[0] + 1, bins.shape[1]), dtype)
    for column, (word, shift, _) in zip(bins, layout):
        words[word] |= column.astype(dtype) << shift
    return words, layout


def unpack_bins(packed: PackedBins, features: Iterable[int]) -> dict[int, np.ndarray]:
    """Return the bin indices of the given features."""
    words, layout = packed
    fields = {feature: layout[feature] for feature in features}
    return {
        feature: words[word] >> shift & mask
        for feature, (word, shift, mask) in fields.items()
    }


class _LazyBinUnpacker:
    """Like ``unpack_bins``, but unpacks one feature at a time so that its bin indices stay in the CPU cache."""

    def __init__(self, packed: PackedBins):
        self._packed = packed

    def __getitem__(self, feature: int) -> np.ndarray:
        return unpack_bins(self._packed, [feature])[feature]


def _binned(examples: TrainingBlocks, cuts: Sequence[np.ndarray]) -> RDD:
    center, scale = examples.scaling()

    def bin_block(block: Block) -> tuple[np.ndarray, ...]:
        values, is_attack, sampling_keys = block
        bins = np.empty(values.shape[::-1], np.min_scalar_type(max(map(len, cuts))))
        for i, column in enumerate(values.T):
            bins[i] = cuts[i].searchsorted(
                (column.astype(np.float64) - center[i]) / scale[i]
            )
        return bins, is_attack, sampling_keys

    def bin_partition(blocks: Iterator[Block]) -> Iterator[BinnedBlock]:
        for batch in batched(map(bin_block, blocks), _BLOCKS_PER_BINNED):
            bins, is_attack, sampling_keys = (
                np.concatenate(parts, axis=-1) for parts in zip(*batch)
            )
            yield _packed(
                bins, [len(thresholds) + 1 for thresholds in cuts]
            ), is_attack, sampling_keys, np.zeros(len(sampling_keys))

    return examples.blocks.mapPartitions(bin_partition).persist(STORAGE)


@contextmanager
def in_bins(examples: TrainingBlocks, cuts: Sequence[np.ndarray]) -> Iterator[RDD]:
    """Yield a cached RDD of binned blocks. Only the RDD for the first ``cuts`` stays cached for later fits to reuse."""
    first_cuts, cached_rdd = examples.first_bins(
        lambda: (cuts, _binned(examples, cuts))
    )
    binned_rdd = cached_rdd if cuts is first_cuts else _binned(examples, cuts)
    try:
        yield binned_rdd
    finally:
        if binned_rdd is not cached_rdd:
            binned_rdd.unpersist()


def rows_by_leaf(
    splits: Sequence[Split], bins: Mapping[int, np.ndarray], rows: np.ndarray
) -> dict[int, np.ndarray]:
    leaf_rows = {0: rows}
    for i, (node, feature, last_bin) in enumerate(splits):
        node_rows = leaf_rows.pop(node)
        goes_left = bins[feature].take(node_rows) <= last_bin
        leaf_rows[2 * i + 1], leaf_rows[2 * i + 2] = node_rows.compress(
            goes_left
        ), node_rows.compress(~goes_left)
    return leaf_rows


def _bundle_features(widths: Sequence[int], room: int) -> list[list[int]]:
    """Group features into bundles of at most ``room`` bin combinations. A feature over the limit gets its own bundle."""
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    bundles = []
    while remaining:
        bundles.append([remaining.pop()])
        size = widths[bundles[-1][0]]
        while remaining and (size := size * widths[remaining[0]]) <= room:
            bundles[-1].append(remaining.pop(0))
    return bundles


def _sum_by_leaf_and_bin(
    bins: Mapping[int, np.ndarray],
    leaf_indices: np.ndarray,
    values: np.ndarray,
    leaves: int,
    widths: Sequence[int],
) -> np.ndarray:
    """Sum the values by leaf and bin, concatenated across features. ``leaf_indices`` holds each row's leaf.

    A single scan fills the joint histogram of several features, which is then marginalized for each feature.
    """
    histograms = [None] * len(widths)
    cells = np.empty(len(leaf_indices), np.intp)
    leaf_indices = leaf_indices.astype(
        np.min_scalar_type(max(leaves * max(widths), _MAX_JOINT_CELLS))
    )
    for bundle in _bundle_features(
        widths, min(len(leaf_indices) // _MIN_ROWS_PER_CELL, _MAX_JOINT_CELLS) // leaves
    ):
        codes = leaf_indices
        for feature in bundle:
            codes = codes * widths[feature] + bins[feature]
        cells[:] = codes
        joint = np.zeros(
            leaves * math.prod(widths[feature] for feature in bundle), values.dtype
        )
        np.add.at(joint, cells, values)
        for feature in bundle[:-1]:
            joint = joint.reshape(leaves, widths[feature], -1)
            histograms[feature], joint = joint.sum(axis=2), joint.sum(axis=1)
        histograms[bundle[-1]] = joint.reshape(leaves, -1)
    return np.concatenate(histograms, axis=1)


def decode_class_counts(encoded: np.ndarray) -> np.ndarray:
    """Decode sums of 1 and ``ATTACK_UNIT`` into benign and attack counts."""
    encoded_ints = encoded.astype(np.int64)
    return np.array(
        [encoded_ints & ATTACK_UNIT - 1, encoded_ints // ATTACK_UNIT], np.uint32
    )


@PrepickledFunction
def _compute_histograms(
    blocks: Iterator[BinnedBlock],
    splits: Sequence[Split],
    leaves: Sequence[int],
    widths: Sequence[int],
    sample: Callable[[np.ndarray], np.ndarray] | None = None,
    residuals: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class counts and optional residual sums by leaf and bin, concatenated across features."""
    counts = np.zeros((2, len(leaves), sum(widths)), np.uint32)
    residual_sums = np.zeros((1 if residuals else 0, *counts.shape[1:]))
    for (words, layout), is_attack, sampling_keys, margins in blocks:
        bins = unpack_bins((words, layout), [feature for _, feature, _ in splits])
        leaf_rows = rows_by_leaf(
            splits,
            bins,
            sample(sampling_keys) if sample else np.arange(len(sampling_keys)),
        )
        rows = np.concatenate([leaf_rows[leaf] for leaf in leaves])
        leaf_indices = np.arange(len(leaves)).repeat(
            [len(leaf_rows[leaf]) for leaf in leaves]
        )
        labels = is_attack.take(rows)
        values = np.array([1, ATTACK_UNIT], complex if residuals else float).take(
            labels
        )
        if residuals:
            # Store the residuals in the imaginary part to sum them in the same scan as the counts.
            values.imag = residuals(labels, margins.take(rows))
        selected_words = (
            words
            if not splits and len(rows) == len(sampling_keys)
            else words.take(rows, axis=1)
        )
        histograms = _sum_by_leaf_and_bin(
            _LazyBinUnpacker((selected_words, layout)),
            leaf_indices,
            values,
            len(leaves),
            widths,
        )
        counts += decode_class_counts(histograms.real)
        if residuals:
            residual_sums += histograms.imag
    return counts, residual_sums


def compute_valid_gains(
    estimator: Estimator,
    examples: TrainingBlocks,
    gain_fn: Callable,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the gain of each split, or 0 where a child is below the estimator's minimum row count or weight."""
    min_rows = estimator.getMinInstancesPerNode()
    min_weight = estimator.getMinWeightFractionPerNode() * examples.total_weight

    def is_valid_child(child: np.ndarray) -> np.ndarray:
        weight = child[0] + examples.attack_weight * child[1]
        return (child[0] + child[1] >= min_rows) & (weight >= min_weight) & (weight > 0)

    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            is_valid_child(left) & is_valid_child(right), gain_fn(left, right), 0
        )


def _grow_tree(
    estimator: Estimator,
    examples: TrainingBlocks,
    binned_rdd: RDD,
    widths: Sequence[int],
    gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    feature_mask_fn: Callable[[int], np.ndarray] | None = None,
    **histogram_kwargs: Callable | None,
) -> Tree:
    """Grow a tree in one pass per level. ``feature_mask_fn(n)`` returns the candidate feature masks for n nodes."""
    max_depth = estimator.getMaxDepth()
    feature_ends = np.cumsum(widths)
    cell_to_feature = np.arange(len(widths)).repeat(widths)
    cell_to_bin = np.concatenate([np.arange(width) for width in widths])

    def aggregate_histograms(splits: Sequence[Split], leaves: np.ndarray) -> np.ndarray:
        histogram_fn = partial(
            _compute_histograms,
            splits=splits,
            leaves=leaves.tolist(),
            widths=widths,
            **histogram_kwargs,
        )
        return np.concatenate(add_up(binned_rdd, histogram_fn), dtype=np.float64)

    nodes = np.array([0])
    histograms = aggregate_histograms([], nodes)
    totals = histograms[..., : widths[0]].sum(axis=2)
    tree = Tree(totals.T.tolist())
    for level in range(1, max_depth + 1):
        # Subtract the total from each feature's last bin so that a single cumulative sum resets at the next feature.
        left = histograms.copy()
        left[..., feature_ends - 1] -= totals[..., None]
        left = left.cumsum(axis=2, out=left)
        right = totals[..., None] - left
        gains = compute_valid_gains(estimator, examples, gain_fn, left, right)
        if feature_mask_fn:
            gains *= feature_mask_fn(len(nodes)).repeat(widths, axis=1)
        parents = np.flatnonzero(gains.max(axis=1) > 0)
        best_cells = gains.argmax(axis=1)[parents]
        child_totals = np.stack(
            [left[:, parents, best_cells], right[:, parents, best_cells]], axis=2
        )
        first_child = len(tree.totals)
        totals = child_totals.reshape(len(child_totals), -1)
        tree.splits += zip(
            nodes[parents].tolist(),
            cell_to_feature[best_cells].tolist(),
            cell_to_bin[best_cells].tolist(),
        )
        tree.gains += gains[parents, best_cells].tolist()
        tree.totals += totals.T.tolist()
        if level == max_depth or not len(parents):
            break
        smaller_children = 2 * np.arange(len(parents)) + (
            child_totals[0] + child_totals[1]
        ).argmin(axis=1)
        smaller_histograms = aggregate_histograms(
            tree.splits, first_child + smaller_children
        )
        histograms = np.concatenate(
            [smaller_histograms, histograms[:, parents] - smaller_histograms], axis=1
        )
        children = np.concatenate([smaller_children, smaller_children ^ 1])
        nodes = first_child + children
        totals = totals[:, children]
    return tree


def _impurity(criterion: str, benign: np.ndarray, attacks: np.ndarray) -> np.ndarray:
    proportions = np.array([benign, attacks]) / (benign + attacks)
    if criterion == "gini":
        return 1 - proportions[0] ** 2 - proportions[1] ** 2
    return -(
        proportions * (np.log(np.where(proportions > 0, proportions, 1)) / math.log(2))
    ).sum(axis=0)


def class_gains(
    estimator: Estimator, examples: TrainingBlocks, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the impurity decrease of each split, given the class counts of its left and right children."""
    impurity = partial(_impurity, estimator.getImpurity().lower())
    attack_weight = examples.attack_weight
    parent, *children = (
        (counts[0], attack_weight * counts[1])
        for counts in ((left + right)[..., :1], left, right)
    )
    weighted_impurities = [
        sum(child) / sum(parent) * impurity(*child) for child in children
    ]
    return impurity(*parent) - weighted_impurities[0] - weighted_impurities[1]


def build_classification_nodes(
    estimator: Estimator,
    examples: TrainingBlocks,
    tree: Tree,
    cuts: Sequence[np.ndarray],
) -> list[dict]:
    """Build the nodes of a classification tree. As in MLlib, sibling leaves that predict the same class are merged."""
    impurity = partial(_impurity, estimator.getImpurity().lower())

    def compute_node_stats(benign: float, attacks: float) -> dict:
        weights = [benign, examples.attack_weight * attacks]
        return {
            "prediction": float(weights[1] > benign),
            "impurity": impurity(*weights),
            "impurityStats": weights,
        }

    nodes = tree.nodes(cuts, compute_node_stats)
    for node in reversed(nodes):
        if node["leftChild"] >= 0:
            left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
            if (
                left["leftChild"] < 0
                and right["leftChild"] < 0
                and left["prediction"] == right["prediction"]
            ):
                node |= {
                    name: left[name]
                    for name in ("gain", "leftChild", "rightChild", "split")
                }
    return nodes


def fit_decision_tree(estimator: Estimator, examples: TrainingBlocks) -> Model:
    """Fit a single classification tree on all rows and features."""
    cuts = examples.cuts()
    gain_fn = partial(class_gains, estimator, examples)
    with in_bins(examples, cuts) as binned_rdd:
        tree = _grow_tree(
            estimator,
            examples,
            binned_rdd,
            [len(thresholds) + 1 for thresholds in cuts],
            gain_fn,
        )
    nodes = build_classification_nodes(estimator, examples, tree, cuts)
    return mllib_models.decision_tree(
        examples.spark, estimator, nodes, examples.feature_count
    )


@PrepickledFunction
def _compute_residuals(
    is_attack: np.ndarray, margins: np.ndarray, first: bool, weight: float, grain: float
) -> np.ndarray:
    """Return weighted pseudo-residuals, quantized to multiples of ``grain``. The first tree fits the signed labels."""
    signs = 2.0 * is_attack - 1
    with np.errstate(over="ignore"):
        targets = (
            signs
            if first
            else _LARGEST_RESIDUAL * signs / (1 + np.exp(2 * signs * margins))
        )
    return (
        np.rint(targets * np.array([1 / grain, weight / grain]).take(is_attack)) * grain
    )


def hash_with_seed(tickets: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row's sampling key with the seed to get a uniform 32-bit value."""
    mixed = (tickets ^ np.uint32(seed)) * np.uint32(0x85EBCA6B)
    return (mixed ^ mixed >> 13) * np.uint32(0xC2B2AE35)


@PrepickledFunction
def _sample_rows(tickets: np.ndarray, seed: int, share: float) -> np.ndarray:
    """Sample each row with probability ``share`` and return the selected indices."""
    return np.flatnonzero(hash_with_seed(tickets, seed) < int(share * 2**32))


@PrepickledFunction
def _with_margins(
    block: BinnedBlock, steps: Sequence[tuple[Sequence[Split], np.ndarray]]
) -> BinnedBlock:
    packed, is_attack, sampling_keys, margins = block
    margins = margins.copy()
    for splits, values in steps:
        bins = unpack_bins(packed, [feature for _, feature, _ in splits])
        for leaf, rows in rows_by_leaf(
            splits, bins, np.arange(len(sampling_keys))
        ).items():
            margins[rows] += values[leaf]
    return packed, is_attack, sampling_keys, margins


def fit_boosted_trees(estimator: Estimator, examples: TrainingBlocks) -> Model:
    """Fit gradient-boosted trees with logistic loss and seeded subsampling of rows per tree and features per node.

    Node variance does not affect the fit and is not computed; the model reports it as NaN.
    """
    cuts = examples.cuts()
    attack_weight = examples.attack_weight
    row_fraction = estimator.getSubsamplingRate()
    widths = [len(thresholds) + 1 for thresholds in cuts]
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    feature_fraction = estimator.getFeatureSubsetStrategy()
    feature_mask = np.arange(len(cuts)) < len(cuts) * (
        1 if feature_fraction == "all" else float(feature_fraction)
    )
    # Multiples of this value sum without rounding error, in any order.
    quantization_step = math.ulp(2 * _LARGEST_RESIDUAL * examples.total_weight)

    def sample_feature_masks(num_nodes: int) -> np.ndarray:
        return rng.permuted(np.tile(feature_mask, (num_nodes, 1)), axis=1)

    def compute_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_weight, right_weight = (
            child[0] + attack_weight * child[1] for child in (left, right)
        )
        gains = (
            left_weight
            * right_weight
            * (
                (left[2] / left_weight - right[2] / right_weight)
                / (left_weight + right_weight)
            )
            ** 2
        )
        return np.where(gains > max(quantization_step**2, math.ulp(1)), gains, 0)

    def compute_node_stats(benign: float, attacks: float, residuals: float) -> dict:
        weight = benign + attack_weight * attacks
        mean = residuals / weight if weight else 0.0
        return {
            "prediction": mean,
            "impurity": math.nan,
            "impurityStats": [weight, residuals, math.nan],
        }

    tree_weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    trees, steps = [], []
    with in_bins(examples, cuts) as base_rdd, ExitStack() as cleanup:
        current_rdd = previous_rdd = base_rdd
        cleanup.callback(
            lambda: [
                rdd.unpersist() for rdd in {previous_rdd, current_rdd} - {base_rdd}
            ]
        )
        for iteration, tree_weight in enumerate(tree_weights):
            if iteration % _TREES_PER_LINEAGE:
                current_rdd = previous_rdd.map(
                    partial(_with_margins, steps=steps[-1:])
                ).persist(STORAGE)
            elif iteration:
                current_rdd = base_rdd.map(
                    partial(_with_margins, steps=steps[:])
                ).persist(STORAGE)
            residuals = partial(
                _compute_residuals,
                first=not iteration,
                weight=attack_weight,
                grain=quantization_step,
            )
            sample = (
                partial(_sample_rows, seed=int(rng.integers(2**32)), share=row_fraction)
                if row_fraction < 1
                else None
            )
            tree = _grow_tree(
                estimator,
                examples,
                current_rdd,
                widths,
                compute_gains,
                sample_feature_masks,
                sample=sample,
                residuals=residuals,
            )
            trees.append(tree.nodes(cuts, compute_node_stats))
            steps.append(
                (
                    tree.splits,
                    tree_weight * np.array([node["prediction"] for node in trees[-1]]),
                )
            )
            if previous_rdd is not base_rdd:
                previous_rdd.unpersist()
            previous_rdd = current_rdd
    return mllib_models.boosted_trees(
        examples.spark, estimator, trees, tree_weights, examples.feature_count
    )
