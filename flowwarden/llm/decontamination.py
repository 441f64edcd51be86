"""Benchmark contamination detection: generate candidate windows from shared shingles, verify by weighted cosine.

A window has the same word count as its benchmark item. Their cosine similarity is bounded by the fraction of the
item's norm in their shared shingles, so every match contains one of the item's rarer shingles, and only those are
indexed (prefix filtering). Prefix sums give an upper bound on the similarity of every window around a hit, and
only windows that can reach the threshold are verified. Items shorter than a shingle are matched exactly against
word n-grams of the same length.

Optionally, candidates are generated from SimHash fingerprints of word bigrams instead. Window sizes are then item
lengths rounded down by less than 20%, and each item is indexed by its first and last window.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.batches import (
    lengths_to_bounds,
    configure_arrow_batch_size,
    ranges,
    slice_by_size,
    split_text_batches,
)
from flowwarden.llm.simhash import BitCounts, HammingIndex, fingerprint
from flowwarden.llm.words import (
    HashSequences,
    normalize_text,
    hash_words,
    mix64,
    hash_shingles,
)
from flowwarden.operators.joins import lookup
from flowwarden.sources.workspace import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A shard and its index use at most about 100 MB of worker memory.
SHARD_WORDS = 1_000_000

# Memory overhead of one item's index entries, measured in words.
_ITEM_OVERHEAD = 50
_FEATURE_WORDS = 2
_WINDOWS_AT_ONCE = 1 << 16
_SHINGLES_AT_ONCE = 1 << 19
# Subtracted from the threshold when checking bounds, so rounding error never prunes a true match.
_SLACK = 1e-6
# Fixed-point scale for prefix sums, so they do not accumulate floating-point error.
_PARTS = 1 << 20
_NO_WINDOWS = np.zeros((3, 0), np.int64)
_MATCH = "id long, item long, first_word long, n_words long, similarity double"


def round_window_size(features: int) -> int:
    """Round a feature count down to three significant bits: ..., 8, 10, 12, 14, 16, 20, 24, ..."""
    shift = max(features.bit_length() - 3, 0)
    return features >> shift << shift


def _to_list_array(sequences: HashSequences) -> pa.Array:
    return pa.ListArray.from_arrays(sequences.bounds, sequences.hashes.view(np.int64))


def _hash_with_owners(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with the index of its item or window into a composite key."""
    return hashes ^ mix64(owners.astype(np.uint64))


def _hash_items(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for rows in split_text_batches(batches):
        words = hash_words(normalize_text(rows["text"]))
        columns = {
            "item": rows["item"],
            "words": _to_list_array(words),
            "shingles": _to_list_array(hash_shingles(words, width)),
        }
        yield pa.record_batch(columns).filter(words.lengths() > 0)


def _compute_item_weights(items: DataFrame, width: int) -> DataFrame:
    """Return each item's ``words`` and, in ``common``, weights for shingles shared with differently worded items."""
    hashed_df = items.distinct().mapInArrow(
        partial(_hash_items, width=width),
        "item long, words array<long>, shingles array<long>",
    )
    hashed_df = stage(hashed_df.withColumn("wording", F.xxhash64("words")))
    shingles_df = hashed_df.select(
        "wording", F.explode("shingles").alias("shingle")
    ).distinct()
    weights_df = (
        shingles_df.groupBy("shingle")
        .count()
        .filter("count > 1")
        .selectExpr("shingle", "1 / (1 + ln(count)) AS weight")
    )
    common_df = (
        lookup(shingles_df, weights_df, ["shingle"])
        .groupBy("wording")
        .agg(F.collect_list(F.struct("shingle", "weight")).alias("common"))
    )
    return stage(hashed_df.drop("shingles").join(common_df, "wording", "left"))


def _split_into_shards(items: DataFrame, shard_words: int) -> list[DataFrame]:
    """Hash-partition items into shards of at most ``shard_words`` words. An oversized item gets its own shard."""
    items = items.withColumns(
        {
            "room": F.size("words") + _ITEM_OVERHEAD,
            "draw": F.xxhash64("item", "wording"),
        }
    )
    n_shards = max(
        math.ceil((items.agg(F.sum("room")).first()[0] or 0) / shard_words), 1
    )
    while True:
        shard_stats = (
            items.groupBy(F.pmod("draw", n_shards))
            .agg(F.sum("room"), F.count_distinct("draw"))
            .collect()
        )
        if all(size <= shard_words or n_items == 1 for _, size, n_items in shard_stats):
            return [
                items.filter(F.pmod("draw", n_shards) == shard_id)
                for shard_id, _, _ in shard_stats
            ] or [items]
        n_shards += math.ceil(n_shards / 4)


class _InvertedIndex:
    """Index from each hash to the items that contain it."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = items[order]

    def search(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe index and item of every hit, in chunks."""
        starts = np.searchsorted(self.hashes, probes)
        hits = np.flatnonzero(self.hashes.take(starts, mode="clip") == probes)
        counts = np.searchsorted(self.hashes, probes[hits], side="right") - starts[hits]
        for chunk in slice_by_size(counts, _WINDOWS_AT_ONCE):
            yield np.repeat(hits[chunk], counts[chunk]), self.items[
                ranges(starts[hits[chunk]], counts[chunk])
            ]


class _BenchmarkShard:
    """A worker-side benchmark shard: weighted item shingles plus an index for candidate generation."""

    def __init__(
        self, items: pa.Table, width: int, radius: int | None, threshold: float
    ):
        word_lists = items["words"].combine_chunks()
        common = items["common"].combine_chunks()
        words = HashSequences(
            word_lists.values.to_numpy().view(np.uint64),
            word_lists.offsets.to_numpy().astype(np.int64),
        )
        self.ids = items["item"].combine_chunks()
        self.lengths = words.lengths()
        self.width = width
        self.radius, self.threshold = radius, threshold

        shingles = hash_shingles(words, width)
        self.keys, first_idx, self.counts = np.unique(
            _hash_with_owners(shingles.hashes, shingles.owners()),
            return_index=True,
            return_counts=True,
        )
        common_hashes, common_weights = (
            field.to_numpy() for field in common.flatten().flatten()
        )
        self.weights = np.ones(len(self.keys))
        common_keys = _hash_with_owners(
            common_hashes.view(np.uint64), common.value_parent_indices().to_numpy()
        )
        self.weights[np.searchsorted(self.keys, common_keys)] = common_weights
        self.squared_norms = np.bincount(
            shingles.owners()[first_idx], (self.counts * self.weights) ** 2
        )
        self.short = self.lengths < max(width, _FEATURE_WORDS)
        self._index_short_items(words)
        if self.short.all():
            return
        if radius is None:
            self._index_rarer_shingles(
                shingles.hashes[first_idx], shingles.owners()[first_idx]
            )
        else:
            self._index_fingerprints(words)

    def _index_short_items(self, words: HashSequences) -> None:
        self.short_items = {}
        for length in np.unique(self.lengths[self.short]).tolist():
            item = np.flatnonzero(self.lengths == length)
            ngrams = hash_shingles(words, length)
            self.short_items[length] = _InvertedIndex(
                ngrams.hashes[ngrams.bounds[item]], item
            )

    def _index_rarer_shingles(self, hashes: np.ndarray, item: np.ndarray) -> None:
        """Build the prefix index, omitting each item's most frequent shingles that together stay below the threshold."""
        order = np.lexsort((self.weights, item))
        hashes, item = hashes[order], item[order]
        norm_fractions = (self.counts * self.weights)[order] ** 2 / self.squared_norms[
            item
        ]
        prefix_sums = np.concatenate([[0], np.cumsum(norm_fractions)])
        should_index = (
            np.sqrt(prefix_sums[1:] - prefix_sums[np.searchsorted(item, item)])
            >= min(self.threshold, 1) - _SLACK
        )
        should_index &= ~self.short[item]
        self.rarer = _InvertedIndex(hashes[should_index], item[should_index])

    def _index_fingerprints(self, words: HashSequences) -> None:
        features = hash_shingles(words, _FEATURE_WORDS)
        windows_by_size = defaultdict(list)
        for item, (start, count) in enumerate(
            zip(features.bounds.tolist(), features.lengths().tolist())
        ):
            if self.short[item]:
                continue
            size = round_window_size(count)
            for offset in {0, count - size}:
                windows_by_size[size].append(
                    (
                        fingerprint(features.hashes[start + offset :][:size]),
                        item,
                        offset,
                    )
                )
        self.indexes = {}
        for size, entries in windows_by_size.items():
            fingerprints, item, offset = map(np.array, zip(*entries))
            self.indexes[size] = HammingIndex(fingerprints, self.radius), item, offset

    def _in_items(
        self, hashes: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each shingle's count and weight in the corresponding item."""
        keys = _hash_with_owners(hashes, items)
        positions = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        in_item = self.keys[positions] == keys
        return in_item * self.counts[positions], np.where(
            in_item, self.weights[positions], 1.0
        )

    def _stretches(self, shingles: HashSequences) -> Iterator[np.ndarray]:
        """Yield window ranges around prefix index hits as (document, item, first shingle, window count, window size)."""
        lengths = shingles.lengths()
        for positions, item in self.rarer.search(shingles.hashes):
            order = np.lexsort((positions, item))
            positions, item = positions[order], item[order]
            doc = shingles.owner_at(positions)
            size = np.minimum(self.lengths[item] - self.width + 1, lengths[doc])
            first = np.maximum(positions - size + 1, shingles.bounds[doc])
            last = np.minimum(positions, shingles.bounds[doc + 1] - size)
            is_boundary = (
                (np.diff(item) != 0) | (np.diff(doc) != 0) | (first[1:] > last[:-1])
            )
            is_start = np.append(True, is_boundary)
            is_end = np.append(is_boundary, True)
            n_windows = last[is_end] - first[is_start] + 1
            window_ranges = np.stack(
                [
                    doc[is_start],
                    item[is_start],
                    first[is_start],
                    n_windows,
                    size[is_start],
                ]
            )
            for chunk in slice_by_size(n_windows + size[is_start], _SHINGLES_AT_ONCE):
                yield window_ranges[:, chunk]

    def _possible_windows(self, shingles: HashSequences) -> Iterator[np.ndarray]:
        """Yield all windows that may match. Treating a window's shingles as distinct gives a lower bound on its norm."""
        for doc, item, first, n_windows, size in self._stretches(shingles):
            span_lengths = n_windows + size - 1
            item_counts, weights = self._in_items(
                shingles.hashes[ranges(first, span_lengths)],
                np.repeat(item, span_lengths),
            )
            product_sums = lengths_to_bounds(np.ceil(item_counts * weights**2 * _PARTS))
            square_sums = lengths_to_bounds(np.floor(weights**2 * _PARTS))
            doc, item, size = np.repeat([doc, item, size], n_windows, axis=1)
            starts = ranges(lengths_to_bounds(span_lengths)[:-1], n_windows)
            dot_products, squared_norms = (
                (sums[starts + size] - sums[starts]) / _PARTS
                for sums in (product_sums, square_sums)
            )
            is_candidate = dot_products >= (self.threshold - _SLACK) * np.sqrt(
                squared_norms * self.squared_norms[item]
            )
            yield np.stack(
                [doc, item, ranges(first, n_windows) - shingles.bounds[doc]]
            )[:, is_candidate]

    def _near_windows(self, features: HashSequences) -> Iterator[np.ndarray]:
        max_size = max(self.indexes)
        for chunk_start in range(0, len(features.hashes), _WINDOWS_AT_ONCE):
            bit_counts = BitCounts(
                features.hashes[
                    chunk_start : chunk_start + _WINDOWS_AT_ONCE + max_size
                ],
                max_size,
            )
            for size, (index, item, offset) in self.indexes.items():
                window, entry = index.search(
                    bit_counts.fingerprints(size)[:_WINDOWS_AT_ONCE]
                )
                doc = features.owner_at(chunk_start + window)
                start = chunk_start + window - features.bounds[doc]
                within_doc = start + size <= features.lengths()[doc]
                yield np.stack([doc, item[entry], start - offset[entry]])[:, within_doc]

    def _near_short_texts(self, features: HashSequences) -> Iterator[np.ndarray]:
        """Yield SimHash candidates for documents shorter than a window, treating each as a single window."""
        lengths = features.lengths()
        short_docs = np.flatnonzero((lengths > 0) & (lengths < max(self.indexes)))
        fingerprints = np.array(
            [
                fingerprint(features.hashes[features.bounds[doc] :][: lengths[doc]])
                for doc in short_docs
            ],
            "<u8",
        )
        for size, (index, item, _) in self.indexes.items():
            is_shorter = lengths[short_docs] < size
            probe, entry = index.search(fingerprints[is_shorter])
            yield np.stack(
                [short_docs[is_shorter][probe], item[entry], np.zeros_like(probe)]
            )

    def candidates(self, words: HashSequences, shingles: HashSequences) -> np.ndarray:
        """Return deduplicated candidate windows, one (document, item, first word) column per window."""
        if self.short.all():
            return _NO_WINDOWS
        if self.radius is None:
            windows = [_NO_WINDOWS, *self._possible_windows(shingles)]
        else:
            features = hash_shingles(words, _FEATURE_WORDS)
            windows = [*self._near_windows(features), *self._near_short_texts(features)]
        doc, item, start = np.concatenate(windows, axis=1)
        start = np.maximum(
            np.minimum(start, words.lengths()[doc] - self.lengths[item]), 0
        )
        return np.unique(np.stack([doc, item, start]), axis=1)

    def short_copies(self, words: HashSequences) -> np.ndarray:
        """Return exact matches of short items as (document, item, first word) columns.

        The first occurrence of each item in each document is always included.
        """
        exact_matches = [_NO_WINDOWS]
        for length, postings in self.short_items.items():
            ngrams = hash_shingles(words, length)
            for positions, item in postings.search(ngrams.hashes):
                doc = ngrams.owner_at(positions)
                first_idx = np.unique(doc * len(self.ids) + item, return_index=True)[1]
                exact_matches.append(
                    np.stack([doc, item, positions - ngrams.bounds[doc]])[:, first_idx]
                )
        return np.concatenate(exact_matches, axis=1)

    def similarities(
        self,
        shingle_hashes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted cosine similarity between each window of ``shingle_hashes`` and its item."""
        window = np.repeat(np.arange(len(items)), sizes)
        hashes = shingle_hashes[ranges(starts, sizes)]
        _, first_idx, counts = np.unique(
            _hash_with_owners(hashes, window), return_index=True, return_counts=True
        )
        window = window[first_idx]
        item_counts, weights = self._in_items(hashes[first_idx], items[window])
        dot_products = np.bincount(window, item_counts * counts * weights**2)
        squared_norms = np.bincount(window, (counts * weights) ** 2)
        # Round off floating-point noise that depends on summation order.
        return np.round(
            dot_products / np.sqrt(squared_norms * self.squared_norms[items]), 12
        )

    def matches(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best verified window for each (document, item) pair."""
        words = hash_words(normalize_text(rows["text"]))
        shingles = hash_shingles(words, self.width)
        doc, item, start = self.candidates(words, shingles)
        n_words = np.minimum(self.lengths[item], words.lengths()[doc])
        starts = shingles.bounds[doc] + start
        sizes = np.maximum(n_words - self.width + 1, 1)
        similarity = np.zeros(len(doc))
        for chunk in slice_by_size(sizes, _SHINGLES_AT_ONCE):
            similarity[chunk] = self.similarities(
                shingles.hashes, starts[chunk], sizes[chunk], item[chunk]
            )
        exact_matches = self.short_copies(words)
        doc, item, start = np.concatenate([[doc, item, start], exact_matches], axis=1)
        n_words = np.append(n_words, self.lengths[exact_matches[1]])
        similarity = np.append(similarity, np.ones(exact_matches.shape[1]))
        order = np.lexsort((start, -similarity))
        order = order[similarity[order] >= self.threshold]
        best = order[
            np.unique(doc[order] * len(self.ids) + item[order], return_index=True)[1]
        ]
        return pa.record_batch(
            {
                "id": rows["id"].take(doc[best]),
                "item": self.ids.take(item[best]),
                "first_word": start[best],
                "n_words": n_words[best],
                "similarity": similarity[best],
            }
        )


def _scan(
    batches: Iterable[pa.RecordBatch],
    items: Broadcast,
    width: int,
    radius: int | None,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    shard = (
        _BenchmarkShard(items.value, width, radius, threshold)
        if len(items.value)
        else None
    )
    return (shard.matches(rows) for rows in split_text_batches(batches) if shard)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    radius: int | None = None,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair with an exact or near match. Clean documents are omitted.

    Each row has both integer ids and the ``first_word`` (zero-based), ``n_words`` and ``similarity`` of the best
    window, with ties going to the earliest. Every window that reaches a positive ``threshold`` is found, ignoring
    case and punctuation. Similarity is the cosine of weighted shingle counts: an item shingle that occurs in k
    differently worded items has weight 1 / (1 + ln k), and any other shingle has weight 1. If ``radius`` is set,
    only windows within that Hamming distance of an item's SimHash are verified, which finds all exact copies but
    can miss edited ones.

    Documents are scanned in full regardless of length and are never shuffled. The benchmark is broadcast in shards
    of at most ``shard_words`` words, with one scan per shard.

    An item shorter than a shingle matches wherever its words appear consecutively, so a common word or phrase
    matches many documents. Null texts and texts without words match nothing. Null ids are reported as null.
    Duplicate rows in either input produce one output row. Other columns are ignored; empty input returns no rows.
    """

    def select_texts(df: DataFrame, key_column: str, key_alias: str) -> DataFrame:
        return df.select(
            F.col(key_column).cast("long").alias(key_alias),
            F.make_valid_utf8(text_column).alias("text"),
        )

    configure_arrow_batch_size(documents.sparkSession)
    match_dfs = []
    for shard_df in _split_into_shards(
        _compute_item_weights(
            select_texts(benchmark, item_column, "item"), shingle_words
        ),
        shard_words,
    ):
        broadcast_items = documents.sparkSession.sparkContext.broadcast(
            shard_df.select("item", "words", "common").toArrow()
        )
        scan = partial(
            _scan,
            items=broadcast_items,
            width=shingle_words,
            radius=radius,
            threshold=threshold,
        )
        match_dfs.append(
            stage(select_texts(documents, id_column, "id").mapInArrow(scan, _MATCH))
        )
        broadcast_items.destroy()
    window = F.struct("first_word", "n_words", "similarity")
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column))
        .agg(
            F.min_by(
                window, F.struct(-F.col("similarity"), "first_word", "n_words")
            ).alias("best")
        )
        .select(id_column, item_column, "best.*")
    )
