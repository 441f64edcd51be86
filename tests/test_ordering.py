"""Compare block-wise ranks, running counts, quantiles and joins with brute force on skewed data with many ties."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwarden.functions.numeric import constant_array
from flowwarden.operators import joins, ordering, quantiles
from flowwarden.sources.tables import create_local_df
from tests.support import records


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        {
            "id": i,
            "key": rng.choice("aaabcd"),
            "x": rng.choice([0.0, 0.0, 1e-300, -5.5, rng.gauss(0, 1e6)]),
        }
        for i in range(3000)
    ] + [{"id": 3000, "key": "lone", "x": 7.0}]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return create_local_df(spark, rows, "id bigint, key string, x double")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)


@pytest.mark.parametrize(
    "cuts", [[], [2], [1, 2, 2, 5], list(range(7)), list(range(8))]
)
def test_bucket_index_matches_linear_scan(spark, cuts):
    boundaries = constant_array(cuts, "bigint")
    bucketed_df = ordering.with_bucket_index(
        spark.range(-1, 10), "reached", F.col("id"), boundaries, len(cuts)
    )
    bucketed_df = ordering.with_bucket_index(
        bucketed_df, "passed", F.col("id"), boundaries, len(cuts), strictly=True
    )
    for value, inclusive_idx, strict_idx in bucketed_df.collect():
        assert (inclusive_idx, strict_idx) == (
            sum(cut <= value for cut in cuts),
            sum(cut < value for cut in cuts),
        )


def test_blocks_follow_sort_order_and_split_group_with_tied_timestamps(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_BLOCK", 1)
    skewed_df = spark.range(30_000).selectExpr("1 AS key", "5L AS ts", "id")
    blocks = [
        row[ordering.BLOCK]
        for row in records(
            ordering.split_into_blocks(skewed_df, ["key"], ["ts", "id"]).rows
        )
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < 30_000 / 8


def test_detects_heavily_duplicated_sort_keys(spark):
    df = spark.range(90_000)
    assert not ordering.split_into_blocks(df, [], ["id"]).has_hot_copies
    assert ordering.split_into_blocks(
        df.selectExpr("IF(id % 3 = 0, 7, id) AS id"), [], ["id"]
    ).has_hot_copies


def test_row_numbers_match_plain_sort(frame, rows, either_blocking):
    row_numbers = {
        row["id"]: row["no"]
        for row in records(ordering.with_row_numbers(frame, ["key"], ["x", "id"], "no"))
    }
    counts_by_key = Counter()
    for row in sorted(rows, key=lambda row: (row["x"], row["id"])):
        counts_by_key[row["key"]] += 1
        assert row_numbers[row["id"]] == counts_by_key[row["key"]]


@pytest.mark.parametrize("descending", [False, True])
def test_running_counts_match_brute_force(frame, rows, descending, either_blocking):
    results = records(
        ordering.running_counts(frame, ["key"], "x", {"n": F.count("*")}, descending)
    )
    assert len(results) == len({(row["key"], row["x"]) for row in rows})
    for result in results:
        values = np.array([row["x"] for row in rows if row["key"] == result["key"]])
        in_window = values >= result["x"] if descending else values <= result["x"]
        assert (result["n_upto"], result["n_total"]) == (in_window.sum(), len(values))


def test_exact_quantiles_match_numpy(frame, rows, either_join, either_blocking):
    levels = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    results = records(quantiles.exact_quantiles(frame, ["key"], "x", levels))
    assert len(results) == 5
    for group in results:
        values = [row["x"] for row in rows if row["key"] == group["key"]]
        assert [group[name] for name in levels] == pytest.approx(
            np.quantile(values, list(levels.values()))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, frame, how, either_join):
    lookup_df = create_local_df(
        spark,
        [{"key": key, "name": key.upper()} for key in "abz"],
        "key string, name string",
    )
    left_df = frame.union(spark.sql("SELECT -1L, string(NULL), 0D"))
    assert sorted(
        map(str, joins.lookup(left_df, lookup_df, ["key"], how).collect())
    ) == sorted(map(str, left_df.join(lookup_df, ["key"], how).collect()))


def test_lookup_table_with_large_input_is_computed_once(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(joins, "REREAD_BYTES", 100)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    lookup_df = spark.range(500).mapInArrow(count_rows, "id long")
    assert joins.lookup(spark.range(800), lookup_df, ["id"]).count() == 500
    assert rows_computed.value == 500


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    skewed_df = session.range(600_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    joined_df = joins.salted_lookup(skewed_df, session.range(5000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 100_000
