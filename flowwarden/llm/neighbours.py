"""Nearest-neighbour search by cosine similarity, using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile. In a
tile, integer dot products estimate all similarities within a proven error bound. Only pairs that the bound cannot
prune are recomputed in double precision, so the result equals that of an exhaustive search.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flowwarden.llm.batches import slice_by_size
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources.workspace import stage

# Vector components per block: 32 MB in double precision.
BLOCK_NUMBERS = 4_000_000

_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 4096
_NUMBERS_AT_ONCE = 1 << 18
# Tolerance for rounding error, since the bounds are evaluated in single precision.
_SLACK = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scale * codes``, where ``error`` is the L2 norm of each residual."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
    return QuantisedVectors(codes, scale.astype(np.float32), error.astype(np.float32))


def cosine_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine similarity of every query-candidate pair.

    With u = u' + e and v = v' + f for quantised u' and v', dot(u, v) - dot(u', v') = dot(e, v) + dot(u', f), whose
    magnitude is at most |e| + (1 + |e|)|f|. The integer dot products use BLAS, in a floating-point type that
    represents their sums exactly.
    """
    exact_dtype = np.float32 if 127**2 * queries.codes.shape[1] < 2**24 else np.float64
    estimate = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimate *= np.outer(queries.scale, candidates.scale)
    margin = (
        np.outer(1 + queries.error, candidates.error)
        + (queries.error + _SLACK)[:, None]
    )
    return estimate - margin, estimate + margin


class _VectorBatch:
    """A batch of vectors of the same dimension, with their quantised codes and norms."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        raw_vectors = (
            rows["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
            .astype(np.float64)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        self.vectors = np.ldexp(
            raw_vectors, -np.frexp(np.abs(raw_vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms, self.quantised = np.linalg.norm(self.vectors, axis=1), quantise(
            self.vectors
        )


def _split_into_batches(rows: pa.Table, size: int) -> list[_VectorBatch]:
    return [
        _VectorBatch(rows.slice(offset, size)) for offset in range(0, len(rows), size)
    ]


def _update_top_k(
    queries: _VectorBatch, candidates: _VectorBatch, heaps: list[list], k: int
) -> None:
    """Merge a batch of candidates into each query's top-k heap of ``(cosine, ~id)`` entries."""
    lower, upper = cosine_bounds(queries.quantised, candidates.quantised)
    is_self_match = queries.ids[:, None] == candidates.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) > k:
        lower[is_self_match] = -np.inf
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    query_idx, candidate_idx = np.nonzero(
        (upper >= thresholds[:, None]) & ~is_self_match
    )

    # Sum row by row instead of using BLAS, so that identical vectors get identical scores in every tile.
    cosine = np.empty(len(query_idx))
    for chunk in slice_by_size(
        np.full(len(query_idx), queries.vectors.shape[1]), _NUMBERS_AT_ONCE
    ):
        cosine[chunk] = (
            queries.vectors[query_idx[chunk]] * candidates.vectors[candidate_idx[chunk]]
        ).sum(axis=1)
    cosine /= queries.norms[query_idx] * candidates.norms[candidate_idx]

    ids = candidates.ids[candidate_idx]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k = np.lexsort((ids, -cosine, query_idx))[rank < k]
    for i, *entry in zip(
        query_idx[top_k].tolist(), cosine[top_k].tolist(), (~ids[top_k]).tolist()
    ):
        (heapq.heappush if len(heaps[i]) < k else heapq.heappushpop)(heaps[i], entry)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidate_batches = _split_into_batches(candidates, _CANDIDATES_AT_ONCE)
    results = []
    for query_batch in _split_into_batches(queries, _QUERIES_AT_ONCE):
        heaps = [[] for _ in query_batch.ids]
        for candidate_batch in candidate_batches:
            _update_top_k(query_batch, candidate_batch, heaps, k)
        results += [
            (qid, ~inv_id, score)
            for qid, heap in zip(query_batch.ids.tolist(), heaps)
            for score, inv_id in heap
        ]
    result_type = pa.struct(
        {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(results, result_type))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return stage(
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        .filter(
            "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _group_by_tile(
    df: DataFrame,
    block_column: str,
    n_blocks: int,
    other_column: str,
    n_other_blocks: int,
    n_partitions: int,
) -> GroupedData:
    """Hash each vector to a block, replicate it for every block on the other side, and group by tile."""
    return (
        df.withColumn(block_column, F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
        .withColumn(
            other_column, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        .repartition(n_partitions, "query_block", "candidate_block", "length")
        .groupBy("query_block", "candidate_block", "length")
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_numbers: int = BLOCK_NUMBERS,
) -> DataFrame:
    """Find the top ``k`` candidates for each query by cosine similarity.

    Returns ``query_id``, ``rank`` (1-based), the candidate id and ``score``, the double-precision cosine similarity
    of the original vectors. Ties go to the smaller id, and self-matches by id are excluded. If there are fewer than
    ``k`` candidates, all are returned. Blocks hold about ``block_numbers`` components and are assigned by id, so
    a very common vector does not cause skew.

    Rows without an integer id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the
    smallest vector. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    valid_dfs = [
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    ]
    query_blocks, candidate_blocks = (
        math.ceil((df.agg(F.sum("length")).first()[0] or 1) / block_numbers)
        for df in valid_dfs
    )
    # Use smaller blocks than memory requires if there would otherwise be fewer tiles than partitions.
    candidate_blocks = max(candidate_blocks, math.isqrt(8 * n_partitions))
    query_blocks = max(query_blocks, math.ceil(2 * n_partitions / candidate_blocks))

    query_groups = _group_by_tile(
        valid_dfs[0],
        "query_block",
        query_blocks,
        "candidate_block",
        candidate_blocks,
        n_partitions,
    )
    candidate_groups = _group_by_tile(
        valid_dfs[1],
        "candidate_block",
        candidate_blocks,
        "query_block",
        query_blocks,
        n_partitions,
    )
    tile_top_k_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = tile_top_k_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked_df.filter(F.col("rank") <= k)
