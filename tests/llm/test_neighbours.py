import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwarden.llm import jobs, neighbours
from flowwarden.llm.neighbours import cosine_bounds, nearest_neighbours, quantise
from tests.llm.support import make_df
from tests.support import INF, NAN

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_stride, k=5):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], float)
    norms = np.linalg.norm(vectors, axis=1)
    expected = []
    for query_index in np.flatnonzero(ids % query_stride == 0):
        cosine = (vectors * vectors[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        nearest = [i for i in np.lexsort((ids, -cosine))[: k + 1] if i != query_index][
            :k
        ]
        expected += [
            (ids[query_index], rank, ids[i], cosine[i])
            for rank, i in enumerate(nearest, 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_cosine_bounds_are_valid_and_tight(length):
    left, right = np.random.default_rng(length).standard_t(5, (2, 200, length))
    cosine = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    lower, upper = cosine_bounds(quantise(left), quantise(right))
    assert (lower <= cosine).all() and (cosine <= upper).all()
    assert np.median(upper - lower) < 0.1


def test_tiled_search_with_exact_and_near_duplicates_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_CANDIDATES_AT_ONCE", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(scale=1e-3, size=(500, 16))
    rows = list(zip(range(-1500, 1500), vectors.tolist()))
    embeddings = make_df(spark, rows, VECTOR_SCHEMA)
    result = nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, block_numbers=4000
    )
    assert sorted(result.collect()) == brute_force_neighbours(rows, 20)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [INF, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1e-300, 0]),
        (3, [0, 1e300]),
        (3, [5, 5]),
        (4, [1, 0, 0]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("id", "rank", "score", "length")}
    )
    assert sorted(nearest_neighbours(embeddings, embeddings).collect()) == [
        (1, 1, 2, 1),
        (1, 2, 3, 0),
        (2, 1, 1, 1),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(empty_df, embeddings).collect()
        == nearest_neighbours(embeddings, empty_df).collect()
        == []
    )


def test_job_matches_brute_force(spark, data_dir):
    rows = (
        jobs.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sorted(
        jobs.search_embeddings(spark, data_dir).collect()
    ) == brute_force_neighbours(rows, 50)
