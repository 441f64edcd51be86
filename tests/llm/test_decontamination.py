import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowwarden.llm import decontamination, jobs
from flowwarden.llm.decontamination import find_benchmark_matches, round_window_size
from flowwarden.llm.tables import read_table
from tests.llm.support import (
    replace_words,
    make_random_text,
    make_shingles,
    make_df,
    tokenize_words,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_matches(documents, items, threshold=0.8):
    doc_freq = Counter(
        shingle
        for text in {text for _, text in items}
        for shingle in set(make_shingles(text))
    )
    best_matches = {}
    for item_id, item_text in items:
        item_counts = Counter(make_shingles(item_text))
        weights = {
            shingle: 1 / (1 + math.log(doc_freq[shingle])) for shingle in item_counts
        }

        def weighted_dot(left, right, weights=weights):
            return sum(
                count * right[shingle] * weights.get(shingle, 1) ** 2
                for shingle, count in left.items()
            )

        for doc_id, doc_shingles in documents:
            shared_counts = Counter(
                {
                    shingle: item_counts[shingle]
                    for shingle in item_counts.keys() & doc_shingles
                }
            )
            if weighted_dot(shared_counts, shared_counts) < (
                threshold - 1e-9
            ) ** 2 * weighted_dot(item_counts, item_counts):
                continue
            for start in range(max(len(doc_shingles) - item_counts.total(), 0) + 1):
                window = Counter(doc_shingles[start : start + item_counts.total()])
                cosine = round(
                    weighted_dot(item_counts, window)
                    / math.sqrt(
                        weighted_dot(item_counts, item_counts)
                        * weighted_dot(window, window)
                    ),
                    12,
                )
                if (
                    cosine >= threshold
                    and cosine > best_matches.get((doc_id, item_id), (0, 0))[1]
                ):
                    best_matches[doc_id, item_id] = start, cosine
    return best_matches


def shingle_rows(rows):
    return [(doc_id, make_shingles(text)) for doc_id, text in rows]


def collect_matches(df):
    return {
        (row.doc_id, row.item_id): (row.first_word, row.similarity)
        for row in df.collect()
    }


def test_window_size_rounds_down_by_less_than_20_percent():
    assert all(
        0.8 * count < round_window_size(count) <= count for count in range(1, 5000)
    )


def test_finds_all_exact_copies_and_nearly_all_edited_copies(spark):
    rng = random.Random(0)
    items = [
        (
            item_id,
            f"which of the following is true {make_random_text(item_id, 5 + 2 * item_id)}",
        )
        for item_id in range(40)
    ]
    rows = []
    for doc_id in range(600):
        text = items[doc_id % 40][1]
        leaked_text = replace_words(
            text, *rng.sample(range(len(text.split())), doc_id // 40 % 5)
        )
        rows.append(
            (
                doc_id,
                f"{make_random_text(1000 + doc_id, doc_id % 7 * 9)} {leaked_text.upper()}, {make_random_text(2000 + doc_id, doc_id % 3 * 20)}",
            )
        )
    expected = brute_force_matches(shingle_rows(rows), items)
    result = collect_matches(
        find_benchmark_matches(
            make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA), shard_words=2500
        )
    )
    assert result.keys() <= expected.keys()
    assert len(result) >= 0.97 * len(expected)
    assert all(
        result[pair] == match for pair, match in expected.items() if match[1] == 1
    )
    assert all(
        0.8 <= similarity <= expected[pair][1] + 1e-9
        for pair, (_, similarity) in result.items()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_truncated_and_edited_items_match_brute_force(spark, threshold):
    # The benchmark items and their truncated or edited copies are synthetic.
    rng = random.Random(1)
    texts = [make_random_text(i, 15 + 2 * i) for i in range(23)]
    texts += [
        f"{make_random_text(100, 25)} {make_random_text(101 + i, 3 * i)}"
        for i in range(8)
    ]
    texts += [" ".join(rng.choices(["on", "off"], k=20 + 10 * i)) for i in range(3)]
    copies = []
    for seed, text in enumerate(texts):
        words = text.split()
        for fraction in (0.7, 0.75, 0.8, 0.85):
            num_words = round(fraction * len(words))
            head = " ".join(words[:num_words])
            tail = " ".join(words[-num_words:])
            copies += [
                head,
                tail,
                f"{make_random_text(200 + seed, 30)} {head}",
                f"{tail} {make_random_text(300 + seed, 30)}",
            ]
        for edit_length in (4, 5):
            edit_start = rng.randrange(len(words) - edit_length)
            copies.append(
                f"{make_random_text(400 + seed, 9)} {replace_words(text, *range(edit_start, edit_start + edit_length))} {make_random_text(500 + seed, 9)}"
            )
    rows = list(enumerate(copies))
    items = list(enumerate(texts))
    expected = brute_force_matches(shingle_rows(rows), items, threshold)
    result = collect_matches(
        find_benchmark_matches(
            make_df(spark, rows),
            make_df(spark, items, ITEM_SCHEMA),
            threshold=threshold,
        )
    )
    assert len(result) == len(expected) > 200
    assert result == {
        pair: (start, pytest.approx(cosine))
        for pair, (start, cosine) in expected.items()
    }


@pytest.mark.parametrize("radius", [None, 11])
@pytest.mark.parametrize("longer_items", [[], [(6, make_random_text(1, 20))]])
def test_items_shorter_than_a_shingle_use_exact_word_matching(
    spark, radius, longer_items
):
    # The questions are synthetic.
    question = "小明有三个苹果，吃了一个，还剩几个？"
    items = [
        (1, "Who built the mill?"),
        (2, question),
        (3, "Quorvex"),
        (4, "?!"),
        (5, "who built the mill"),
    ]
    rows = [
        (1, "WHO built the mill"),
        (2, "So: who built the mill? Who built the mill?"),
        (3, question),
        (4, f"练习：{question}答案是两个。"),
        (5, "a quorvex b"),
        (6, "who built"),
        (7, "the mill"),
        (8, "who built the bridge"),
        (9, "?!"),
        (10, None),
    ]
    documents = make_df(spark, rows).coalesce(1)
    matches = find_benchmark_matches(
        documents, make_df(spark, items + longer_items, ITEM_SCHEMA), radius=radius
    )
    assert sorted(map(tuple, matches.collect())) == [
        (1, 1, 0, 4, 1),
        (1, 5, 0, 4, 1),
        (2, 1, 1, 4, 1),
        (2, 5, 1, 4, 1),
        (3, 2, 0, 3, 1),
        (4, 2, 1, 3, 1),
        (5, 3, 1, 1, 1),
    ]


def test_handles_edge_case_rows(spark):
    item = make_random_text(1, 33)
    long_item = make_random_text(2, 3000)
    head = " ".join(item.split()[:16])
    tail = " ".join(item.split()[16:])
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, make_random_text(3, 5)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, f"{make_random_text(4, 300_000)} {item}"),
        (5, f"{item} {item}"),
        (5, f"{item} {item}"),
        (6, head),
        (7, tail),
        (8, f"so {long_item}"),
        (None, item),
        (9, make_random_text(3, 5)),
        (10, item.rsplit(" ", 1)[0]),
        (11, "again " * 5000),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("id", "item", "words", "similarity")
    }
    documents = (
        make_df(spark, rows)
        .withColumns({**conflicting_columns, "item_id": F.lit(0)})
        .coalesce(1)
    )
    matches = find_benchmark_matches(
        documents, make_df(spark, items, ITEM_SCHEMA).withColumns(conflicting_columns)
    )
    assert matches.count() == 7
    assert collect_matches(matches) == {
        (4, 1): (300_000, 1),
        (5, 1): (0, 1),
        (8, 2): (1, 1),
        (None, 1): (0, 1),
        (9, None): (0, 1),
        (10, 1): (0, pytest.approx(math.sqrt(28 / 29))),
        (3, 5): (0, 1),
    }


def test_finds_items_across_scan_batch_boundaries(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 16)
    item = make_random_text(1, 25)
    rows = [(offset, f"{make_random_text(2, offset)} {item}") for offset in range(40)]
    matches = find_benchmark_matches(
        make_df(spark, rows), make_df(spark, [(1, item)], ITEM_SCHEMA), radius=0
    )
    assert collect_matches(matches) == {
        (offset, 1): (offset, 1) for offset in range(40)
    }


def test_handles_empty_inputs(spark):
    rows = [(1, make_random_text(1, 30))]
    assert (
        find_benchmark_matches(
            make_df(spark, []), make_df(spark, rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            make_df(spark, rows), make_df(spark, [], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    items = [
        item
        for item in read_table(spark, data_dir, "benchmark").collect()
        if len(tokenize_words(item.text)) >= 5
    ]
    assert (
        collect_matches(jobs.find_benchmark_leaks(spark, data_dir))
        == brute_force_matches(shingle_rows(rows), items)
        != {}
    )
