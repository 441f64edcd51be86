"""Seeded samples and splits of exact size.

Each record's sort key is a seeded hash of its id, so the result does not depend on partitioning or row order.
A split of k rows takes the k lowest sort keys. Only the k-th key has to be computed, from the id and class
columns alone; the wide rows are then labelled by a comparison and never shuffled. The input is scanned several
times, so it should be materialized.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
HELD_OUT_FAMILIES = ("Bot", "PortScan", "DDoS")

# Sort keys are uniformly distributed, so their leading bits define range buckets of equal size.
_RANGE_BITS = 12


def allocate_proportionally(
    size: int, class_counts: Mapping[int, int], capacity: Mapping[int, int]
) -> dict[int, int]:
    """Allocate ``size`` rows proportionally across classes by largest remainder, capped at each class's capacity."""
    total = sum(class_counts.values())
    quotas = {
        class_id: Fraction(size * count, total)
        for class_id, count in class_counts.items()
    }
    allocation = {
        class_id: min(math.floor(quotas[class_id]), capacity[class_id])
        for class_id in class_counts
    }
    for _ in range(min(size, sum(capacity.values())) - sum(allocation.values())):
        eligible_classes = [
            class_id
            for class_id in sorted(class_counts)
            if allocation[class_id] < capacity[class_id]
        ]
        allocation[
            max(
                eligible_classes,
                key=lambda class_id: quotas[class_id] - allocation[class_id],
            )
        ] += 1
    return allocation


def _build_split_assignment(
    df: DataFrame,
    stratum: Column,
    get_split_sizes: Callable[[int], Mapping[str, int]],
    seed: int,
) -> Column:
    """Build an expression for each row's split name, null if unassigned. ``stratum`` must be 0 or 1."""
    sort_key = F.xxhash64(F.lit(seed), "record_id")
    sort_keys_df = df.select(stratum.alias("stratum"), sort_key.alias("ticket"))
    sort_keys_df = sort_keys_df.withColumn(
        "span", F.shiftright("ticket", 64 - _RANGE_BITS)
    )
    bucket_counts: dict[int, dict[int, int]] = {}
    for class_id, bucket, count in sorted(
        sort_keys_df.groupBy("stratum", "span").count().collect()
    ):
        bucket_counts.setdefault(class_id, {})[bucket] = count

    class_counts = {
        class_id: sum(counts.values()) for class_id, counts in bucket_counts.items()
    }
    remaining = dict(class_counts)
    cutoff_positions = {}
    for split_name, size in get_split_sizes(sum(class_counts.values())).items():
        for class_id, allocated in allocate_proportionally(
            size, class_counts, remaining
        ).items():
            remaining[class_id] -= allocated
            if allocated:
                cutoff_positions[split_name, class_id] = (
                    class_id,
                    *_locate_rank(
                        bucket_counts[class_id],
                        class_counts[class_id] - remaining[class_id],
                    ),
                )

    assignment = F.lit(None).cast("string")
    cutoff_keys = _get_sort_keys_at_ranks(sort_keys_df, list(cutoff_positions.values()))
    for (split_name, class_id), position in reversed(cutoff_positions.items()):
        assignment = F.when(
            (stratum == class_id) & (sort_key <= cutoff_keys[position]), split_name
        ).otherwise(assignment)
    return assignment


def _locate_rank(bucket_counts: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the sort key at ``rank``, and the key's rank within that bucket."""
    bucket, cumulative_count = next(
        pair
        for pair in zip(bucket_counts, accumulate(bucket_counts.values()))
        if pair[1] >= rank
    )
    return bucket, rank - (cumulative_count - bucket_counts[bucket])


def _get_sort_keys_at_ranks(
    sort_keys_df: DataFrame, positions: Sequence[tuple[int, int, int]]
) -> dict[tuple, int]:
    if not positions:
        return {}
    bucket_predicates = [
        f"(stratum = {class_id} AND span = {bucket})"
        for class_id, bucket, _ in positions
    ]
    rank = F.row_number().over(Window.partitionBy("stratum", "span").orderBy("ticket"))
    ranked_df = sort_keys_df.filter(" OR ".join(bucket_predicates)).withColumn(
        "rank", rank
    )
    matched_df = ranked_df.filter(
        " OR ".join(
            f"{predicate} AND rank = {position[2]}"
            for predicate, position in zip(bucket_predicates, positions)
        )
    )
    return {
        (row["stratum"], row["span"], row["rank"]): row["ticket"]
        for row in matched_df.collect()
    }


def exact_sample(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of exactly ``fraction`` of the rows, rounded down."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the sample fraction must lie in (0, 1], not {fraction}")
    exact_fraction = Fraction(str(fraction))
    return df.filter(
        _build_split_assignment(
            df, F.lit(0), lambda n: {"sample": math.floor(exact_fraction * n)}, seed
        ).isNotNull()
    )


def stratified(
    df: DataFrame,
    train: float = 0.70,
    val: float = 0.15,
    test: float = 0.15,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``, stratified by ``is_attack``. Val and test sizes are exact, rounded half to even."""
    if min(train, val, test) < 0 or not math.isclose(
        train + val + test, 1, abs_tol=1e-9
    ):
        raise ValueError(
            f"split ratios must be non-negative and sum to 1, not {train}, {val} and {test}"
        )

    def get_split_sizes(total: int) -> dict[str, int]:
        return {
            "test": round(Fraction(str(test)) * total),
            "val": round(Fraction(str(val)) * total),
        }

    return df.withColumn(
        "split_name",
        F.coalesce(
            _build_split_assignment(df, F.col("is_attack"), get_split_sizes, seed),
            F.lit("train"),
        ),
    )


def hold_out_families(
    df: DataFrame,
    families: Sequence[str] = HELD_OUT_FAMILIES,
    val: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add ``held_out`` and ``split_name``: ``families`` go to test, the rest is stratified into train and val."""
    flagged_df = df.withColumn("held_out", F.col("label").isin(*families))
    val_fraction = Fraction(str(val))
    assignment = _build_split_assignment(
        flagged_df.filter("NOT held_out"),
        F.col("is_attack"),
        lambda n: {"val": math.ceil(val_fraction * n)},
        seed,
    )
    return flagged_df.withColumn(
        "split_name",
        F.coalesce(F.when(F.col("held_out"), "test"), assignment, F.lit("train")),
    )
