"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Compute one sketch per text and collapse exact duplicates, so they add no downstream cost.
2. Bucket texts by the bands of their MinHash signatures (LSH). Large buckets are split into blocks, and each
   pair of blocks forms a tile of bounded size.
3. Within each tile, compare signatures incrementally and prune pairs that are very unlikely to reach the threshold.
4. Re-read only the texts in the remaining candidate pairs and shuffle them to their tiles. Each tile regenerates
   its pairs, computes exact shingle set intersections, and emits per-text link counts and a spanning forest.

Candidate pairs stay local to the task that evaluates them and are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm import minhash
from flowwarden.llm.batches import (
    TEXT_BATCH_BYTES,
    lengths_to_bounds,
    group_bounds,
    configure_arrow_batch_size,
    ranges,
    slice_by_size,
    split_text_batches,
    rebatch_by_group,
)
from flowwarden.llm.bloom import BloomFilter
from flowwarden.llm.components import connected_components, find_local_roots
from flowwarden.llm.words import (
    HashSequences,
    to_sorted_sets,
    normalize_text,
    hash_words,
    hash_shingles,
)
from flowwarden.operators.joins import salted_lookup
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources.workspace import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-7
# Block size limits. Buckets that would fit in a few blocks are split further to increase parallelism.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 500_000

_MAX_UNSPLIT_TEXTS = 48
_TILE_KEYS = ["bucket", "low", "high"]
_PAIR_BATCH_SIZE = 50_000
_BITSET_BATCH_WORDS = 1 << 20


def _shingle_sets(texts: pa.Array, width: int) -> HashSequences:
    return to_sorted_sets(hash_shingles(hash_words(normalize_text(texts)), width))


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int, scheme: minhash.SignatureScheme
) -> Iterator[pa.RecordBatch]:
    for rows in split_text_batches(batches, 2 * TEXT_BATCH_BYTES):
        shingle_sets = _shingle_sets(rows["text"], width)
        signatures = pa.array(
            [row.tobytes() for row in minhash.compute_signatures(shingle_sets, scheme)],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "id": rows["id"],
                "digest": rows["digest"],
                "size": shingle_sets.lengths(),
                "signature": signatures,
            }
        )


def _assign_tiles(
    texts_df: DataFrame, scheme: minhash.SignatureScheme, block_texts: int
) -> DataFrame:
    """Replicate each text's sketch to every tile where it is compared with other texts."""
    bucket_exprs = [
        f"xxhash64({start}, substring(signature, {2 * start + 1}, {2 * scheme.band_width}))"
        for start in scheme.band_starts()
    ]
    bands_df = texts_df.filter("size > 0").selectExpr(
        "id", "size", f"posexplode(array({', '.join(bucket_exprs)})) AS (band, bucket)"
    )
    clamped_size = F.least(
        F.greatest("size", F.lit(BLOCK_SHINGLES // block_texts)), F.lit(BLOCK_SHINGLES)
    )
    n_blocks = F.ceil(
        F.greatest(
            F.sum(clamped_size) / BLOCK_SHINGLES,
            F.sqrt(F.count("*") / _MAX_UNSPLIT_TEXTS),
        )
    )
    shared_buckets_df = stage(
        bands_df.groupBy("bucket")
        .agg(F.count("*").alias("texts"), n_blocks.cast("int").alias("blocks"))
        .filter("texts > 1")
        .drop("texts")
    )
    collisions_df = salted_lookup(
        BloomFilter(shared_buckets_df, "bucket").possible(
            bands_df.drop("size"), "bucket"
        ),
        shared_buckets_df,
        ["bucket"],
    )
    return (
        collisions_df.join(texts_df.drop("digest"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "block")


def _run_ends(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    bounds = group_bounds(rows, keys)
    return np.repeat(bounds[1:], np.diff(bounds))


def _generate_candidate_pairs(
    rows: pa.RecordBatch, scheme: minhash.SignatureScheme
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs that pass pruning, in ordered chunks. ``rows`` must contain complete tiles sorted by block."""
    size, band, low, high = (
        rows[name].to_numpy() for name in ("size", "band", "low", "high")
    )
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(
        len(rows), -1
    )
    row_idx = np.arange(len(rows))
    tile_end = _run_ends(rows, _TILE_KEYS)
    right_start = np.where(
        low == high, row_idx + 1, _run_ends(rows, [*_TILE_KEYS, "block"])
    )
    pair_counts = tile_end - right_start
    earlier_matches = minhash.earlier_band_matches(
        signatures, band, tile_end - 1, scheme
    )
    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_idx[chunk], pair_counts[chunk])
        right = ranges(right_start[chunk], pair_counts[chunk])
        unseen_idx = np.flatnonzero(earlier_matches[left] & earlier_matches[right] == 0)
        left, right = left[unseen_idx], right[unseen_idx]
        passes_size_filter = (
            np.minimum(size[left], size[right]) / np.maximum(size[left], size[right])
            >= scheme.threshold
        )
        yield minhash.prune_pairs(
            signatures,
            band,
            left[passes_size_filter],
            right[passes_size_filter],
            scheme,
        )


def _prune_tiles(
    batches: Iterable[pa.RecordBatch], scheme: minhash.SignatureScheme
) -> Iterator[pa.RecordBatch]:
    """Filter each tile to the texts that belong to at least one candidate pair after pruning."""
    for rows in rebatch_by_group(batches, _TILE_KEYS):
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _generate_candidate_pairs(rows, scheme):
            is_candidate[left] = is_candidate[right] = True
        yield rows.filter(is_candidate)


def _intersection_sizes(
    shingle_sets: HashSequences, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact intersection size using bitsets over the shingles that occur more than once."""
    _, shingle_idx, doc_freq = np.unique(
        shingle_sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_idx] > 1
    bit_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_idx[is_shared]]
    bitsets = np.zeros(
        (len(shingle_sets.bounds) - 1, bit_idx.max(initial=0) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (shingle_sets.owners()[is_shared], bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    counts = np.zeros(len(left), np.int64)
    for chunk in slice_by_size(
        np.full(len(left), bitsets.shape[1]), _BITSET_BATCH_WORDS
    ):
        counts[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return counts


def _find_similar_pairs(
    rows: pa.RecordBatch, width: int, scheme: minhash.SignatureScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs that reach the Jaccard threshold. ``rows`` must contain complete tiles."""
    left, right = map(np.concatenate, zip(*_generate_candidate_pairs(rows, scheme)))
    shingle_sets = _shingle_sets(rows["text"], width)
    overlap = np.empty_like(left)
    for start, stop in pairwise(group_bounds(rows, _TILE_KEYS).tolist()):
        pairs = slice(*np.searchsorted(left, [start, stop]))
        bounds = shingle_sets.bounds[start : stop + 1]
        tile_sets = HashSequences(
            shingle_sets.hashes[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
        overlap[pairs] = _intersection_sizes(
            tile_sets, left[pairs] - start, right[pairs] - start
        )
    size = shingle_sets.lengths()
    is_similar = overlap / (size[left] + size[right] - overlap) >= scheme.threshold
    return left[is_similar], right[is_similar]


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], width: int, scheme: minhash.SignatureScheme
) -> Iterator[pa.RecordBatch]:
    """For each linked text in a tile, yield its linked document count and the smallest id in its local component."""
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        tile_bounds = group_bounds(batch, _TILE_KEYS)
        tile_bytes = np.diff(
            lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[tile_bounds]
        )
        for chunk in slice_by_size(
            tile_bytes + np.diff(tile_bounds) ** 2, TEXT_BATCH_BYTES
        ):
            rows = batch[int(tile_bounds[chunk.start]) : int(tile_bounds[chunk.stop])]
            left, right = _find_similar_pairs(rows, width, scheme)
            copy_counts = rows["copies"].to_numpy()
            link_counts = np.zeros(len(rows), np.int64)
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            id_order = np.argsort(rows["id"].to_numpy())
            id_rank = np.argsort(id_order)
            root_ids = rows["id"].take(
                id_order[
                    find_local_roots(len(rows), id_rank[left], id_rank[right])[id_rank]
                ]
            )
            yield pa.record_batch(
                {"id": rows["id"], "root": root_ids, "links": link_counts}
            ).filter(link_counts > 0)


def cluster_by_jaccard(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster documents by linking those whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per integer id with ``class_id`` (the smallest id in its connected component), ``n_links`` (the
    number of other documents it is linked to, including exact duplicates), ``copy_of`` (the smallest id with the
    same text) and ``n_rows`` (the number of input rows with this id).

    Every link is verified against the 64-bit hashes of all shingles. The false negative rate is on the order of
    ``tolerance`` for pairs at the threshold and much lower for more similar pairs. Case and punctuation are ignored.

    A text shorter than a shingle is treated as one shingle; long texts are never truncated. A text without words
    is linked only to exact duplicates, and a null text is never linked. Rows with a null id are dropped. Rows that
    share an id count as one document; if their texts differ, the one with the smallest SHA-1 is used. Other
    columns are ignored, and empty input returns an empty result.
    """
    configure_arrow_batch_size(documents.sparkSession)
    scheme = minhash.SignatureScheme(threshold, tolerance)
    digest = F.unhex(F.sha1("text"))
    input_df = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.make_valid_utf8(text_column).alias("text"),
    ).filter("id IS NOT NULL")

    sketch = partial(_compute_sketches, width=shingle_words, scheme=scheme)
    sketches_df = stage(
        input_df.withColumn("digest", digest).mapInArrow(
            sketch, "id long, digest binary, size long, signature binary"
        )
    )
    doc_digests_df = sketches_df.groupBy("id").agg(
        F.min("digest").alias("digest"), F.count("*").alias("n_rows")
    )
    copy_counts_df = doc_digests_df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    unique_sketches_df = sketches_df.groupBy("digest").agg(
        F.first("size").alias("size"), F.first("signature").alias("signature")
    )
    texts_df = stage(copy_counts_df.join(unique_sketches_df, "digest"))

    tiles_df = _partition_by_tile(_assign_tiles(texts_df, scheme, block_texts))
    candidates_df = stage(
        tiles_df.mapInArrow(partial(_prune_tiles, scheme=scheme), tiles_df.schema)
    )
    prefiltered_df = BloomFilter(candidates_df.select("id").distinct(), "id").possible(
        input_df, "id"
    )
    candidate_texts_df = _partition_by_tile(
        candidates_df.join(
            prefiltered_df.groupBy("id").agg(F.min_by("text", digest).alias("text")),
            "id",
        )
    )
    verify = partial(_verify_candidates, width=shingle_words, scheme=scheme)
    links_df = stage(
        candidate_texts_df.mapInArrow(verify, "id long, root long, links long")
    )

    clusters_df = (
        texts_df.select("id", "digest", "copies")
        .join(links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(
            connected_components(links_df.select("id", "root")).withColumnRenamed(
                "node", "id"
            ),
            "id",
            "left",
        )
        .selectExpr(
            "digest",
            "id AS copy_of",
            "root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    return salted_lookup(doc_digests_df, clusters_df, ["digest"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("root", "copy_of", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copy_of", "id").alias("copy_of"),
        "n_rows",
    )
