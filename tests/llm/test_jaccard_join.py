import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowwarden.llm import jobs
from flowwarden.llm.jaccard_join import cluster_by_jaccard
from flowwarden.llm.tables import read_table
from tests.llm.support import replace_words, make_random_text, make_shingles, make_df


def brute_force_clusters(rows, threshold=0.8):
    shingle_sets = {doc_id: set(make_shingles(text)) for doc_id, text in rows}
    adjacency = defaultdict(set)
    for i, (left_id, left_text) in enumerate(rows):
        for right_id, right_text in rows[:i]:
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            is_exact_duplicate = left_text is not None and left_text == right_text
            if (
                is_exact_duplicate
                or overlap
                and overlap
                / (len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap)
                >= threshold
            ):
                adjacency[left_id].add(right_id)
                adjacency[right_id].add(left_id)
    cluster_ids = {}
    for root_id in sorted(shingle_sets):
        frontier = {root_id} - set(cluster_ids)
        while frontier:
            cluster_ids |= dict.fromkeys(frontier, root_id)
            frontier = set().union(*(adjacency[node] for node in frontier)) - set(
                cluster_ids
            )
    return {
        doc_id: (cluster_ids[doc_id], len(adjacency[doc_id])) for doc_id in shingle_sets
    }


def collect_clusters(df):
    return {row.doc_id: (row.class_id, row.n_links) for row in df.collect()}


@pytest.mark.parametrize(("threshold", "block_texts"), [(0.8, 8), (0.6, 384)])
def test_dense_chained_and_shared_prefix_clusters_match_brute_force(
    spark, threshold, block_texts
):
    rng = random.Random(0)
    base_text = make_random_text(1, 150)
    chain_words = make_random_text(2, 400).split()
    texts = [
        *(
            replace_words(base_text, *rng.sample(range(150), rng.randint(0, 3)))
            for _ in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{make_random_text(3, 60)} {make_random_text(100 + suffix_length, suffix_length)}"
            for suffix_length in range(60)
        ),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters = cluster_by_jaccard(
        make_df(spark, rows), threshold=threshold, block_texts=block_texts
    )
    assert collect_clusters(clusters) == brute_force_clusters(rows, threshold)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(4, 300_000)
    threshold_text = make_random_text(5, 14)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?!"),
        (6, "Hello, world"),
        (7, "hello WORLD!"),
        (8, "hello"),
        (9, long_text),
        (10, replace_words(long_text, 299_990)),
        (11, long_text[: len(long_text) // 2] + make_random_text(6, 150_000)),
        (12, threshold_text),
        (13, threshold_text.rsplit(" ", 2)[0]),
        (14, "twice"),
        (14, "twice"),
        (None, "hello"),
        (15, None),
        (15, "hello"),
    ]
    conflicting_columns = {
        name: F.lit("x")
        for name in ("id", "digest", "size", "class_id", "n_links", "_salt")
    }
    result = {
        row[0]: tuple(row[1:])
        for row in cluster_by_jaccard(
            make_df(spark, rows).withColumns(conflicting_columns)
        ).collect()
    }
    assert result == {
        1: (1, 0, 1, 1),
        2: (2, 0, 2, 1),
        3: (3, 1, 3, 1),
        4: (3, 1, 3, 1),
        5: (5, 0, 5, 1),
        6: (6, 1, 6, 1),
        7: (6, 1, 7, 1),
        8: (8, 1, 8, 1),
        9: (9, 1, 9, 1),
        10: (9, 1, 10, 1),
        11: (11, 0, 11, 1),
        12: (12, 1, 12, 1),
        13: (12, 1, 13, 1),
        14: (14, 0, 14, 2),
        15: (8, 1, 8, 2),
    }


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(make_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert collect_clusters(
        jobs.find_near_duplicates(spark, data_dir)
    ) == brute_force_clusters(rows)
