"""Ranks and running totals over groups too large for one task.

A window partitioned by group sorts the whole group in one task. This module first range-partitions the rows
into consecutive *blocks* of about equal size. Windows then run per group and block, and a small table of block
totals supplies each block's offset. Block boundaries only balance the load; results never depend on them.

Ordering columns hold integers, text, or doubles other than NaN and -0.0. Neither they nor the group keys may be null.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.numeric import constant_array
from flowwarden.operators.joins import broadcast_if_small, materialize_if_large
from flowwarden.session import get_shuffle_partitions

BLOCK = "_block"
MAX_BLOCKS = 65_536
MIN_ROWS_PER_BLOCK = 20_000

_BLOCKS_PER_TASK = 4
_PROBES_PER_BLOCK = 4
# When most blocks will be pruned, smaller blocks leave fewer rows to sort.
_FINER = 16


def with_bucket_index(
    rows: DataFrame,
    name: str,
    value: Column,
    boundaries: Column,
    max_boundaries: int,
    strictly: bool = False,
) -> DataFrame:
    """Add column ``name``: how many of the sorted ``boundaries`` are <= ``value``, or < if ``strictly`` is set.

    This is a binary search with one projection per step, all of which Spark fuses into one generated loop.
    """
    rows = rows.withColumn(name, F.lit(0))
    bucket_index = F.col(name)
    for power in reversed(range(max_boundaries.bit_length())):
        step = 2**power
        boundary = F.get(boundaries, F.expr(f"{name} | {step - 1}"))
        should_advance = boundary < value if strictly else boundary <= value
        rows = rows.withColumn(
            name, bucket_index.bitwiseOR(F.when(should_advance, step).otherwise(0))
        )
    return rows


@dataclass(frozen=True)
class BlockedRows:
    """``rows`` with their ``BLOCK`` column, the number of ``blocks``, and whether any row is heavily duplicated.

    ``cuts`` holds the block boundaries in ascending order.
    """

    rows: DataFrame
    blocks: int
    has_hot_copies: bool
    cuts: Sequence[tuple]


def split_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], fine: bool = False
) -> BlockedRows:
    """Add ``BLOCK``, an index that is non-decreasing in ``order`` and splits the rows about evenly.

    One pass counts the rows and takes a fixed-size sample: the row with the lowest hash in each hash bucket.
    The sample is uniform over distinct rows, so duplicates cannot bias the boundaries; they show up as an
    oversized bucket instead. The boundaries become literals, so block assignment is stable across task retries.
    """
    split_factor = _FINER if fine else 1
    block_limit = min(
        get_shuffle_partitions(rows.sparkSession) * _BLOCKS_PER_TASK * split_factor,
        MAX_BLOCKS,
    )
    buckets = (
        rows.select(*order, F.xxhash64(*keys, *order).alias("_hash"))
        .groupBy(F.expr(f"pmod(_hash, {block_limit * _PROBES_PER_BLOCK})"))
        .agg(
            F.count("*").alias("_rows"),
            *[F.min_by(name, "_hash").alias(name) for name in order],
        )
        .toArrow()
        .to_pydict()
    )
    samples = sorted(set(zip(*[buckets[name] for name in order])))
    total_rows = sum(buckets["_rows"])
    block_size = max(total_rows / block_limit, MIN_ROWS_PER_BLOCK / split_factor)
    stride = math.ceil(len(samples) * block_size / total_rows) if total_rows else 1
    boundaries = samples[stride::stride]
    return BlockedRows(
        _with_block(rows, order, boundaries),
        len(boundaries) + 1,
        max(buckets["_rows"], default=0) > block_size,
        boundaries,
    )


def _with_block(
    rows: DataFrame, order: Sequence[str], boundaries: Sequence[tuple]
) -> DataFrame:
    if boundaries and len(order) == 1 and isinstance(boundaries[0][0], float):
        splits = sorted(
            {-math.inf, 0.0, math.inf, *[boundary[0] for boundary in boundaries]}
        )
        bucketed = Bucketizer(
            splits=splits, inputCol=order[0], outputCol=BLOCK
        ).transform(rows)
        return bucketed.withColumn(BLOCK, F.expr(f"coalesce(int({BLOCK}), 0)"))
    sort_key = F.struct(*order)
    boundary_array = constant_array(
        [dict(zip(order, b)) for b in boundaries],
        rows.select(*order).schema.simpleString(),
    )
    return with_bucket_index(rows, BLOCK, sort_key, boundary_array, len(boundaries))


def block_totals(
    blocked_df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Aggregate each count ``c`` per group and block.

    Returns ``c_inside`` for the block, ``c_before`` for the preceding blocks and ``c_total`` for the group.
    """
    group_window = Window.partitionBy(*keys).orderBy(
        F.desc(BLOCK) if descending else F.asc(BLOCK)
    )
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in counts:
        count_in_block = F.col(f"{name}_inside")
        totals[f"{name}_before"] = (
            F.sum(count_in_block).over(running_window) - count_in_block
        )
        totals[f"{name}_total"] = F.sum(count_in_block).over(full_window)
    agg_exprs = [count.alias(f"{name}_inside") for name, count in counts.items()]
    return blocked_df.groupBy(*keys, BLOCK).agg(*agg_exprs).withColumns(totals)


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the 1-based row number within each group, sorted by ``order`` then ``tie_breakers``."""
    split = split_into_blocks(rows, keys, order)
    row_in_block = F.row_number().over(
        Window.partitionBy(*keys, BLOCK).orderBy(*order, *tie_breakers)
    )
    numbered = split.rows.withColumn(name, row_in_block.cast("bigint"))
    if split.blocks > 1:
        offsets = block_totals(split.rows, keys, {"_rows": F.count("*")})
        numbered = numbered.join(offsets, [*keys, BLOCK]).withColumn(
            name, F.col("_rows_before") + F.col(name)
        )
    return numbered.select(*rows.columns, name)


def running_counts(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    counts: Mapping[str, Column],
    descending: bool = False,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute an exact cumulative distribution, with one row per group and distinct ``value``.

    ``counts`` are additive aggregates. Each count ``c`` is returned for the value itself, as ``c_upto``
    (including all earlier values) and as ``c_total``.

    ``narrow`` receives the ``block_totals`` and returns the blocks that can affect the caller's result. Values
    from other blocks may then be missing, because they are pruned before the shuffle.
    """
    block_keys = [*keys, BLOCK]
    split = split_into_blocks(rows, keys, [value], fine=narrow is not None)
    blocked_df = split.rows
    totals = block_totals(split.rows, keys, counts, descending)
    if narrow and split.blocks > 1:
        totals = materialize_if_large(narrow(totals))
        if (broadcast_totals := broadcast_if_small(totals)) is not None:
            blocked_df = blocked_df.join(broadcast_totals, block_keys, "left_semi")
            totals = broadcast_totals
    value_counts = blocked_df.groupBy(*block_keys, value).agg(
        *[count.alias(name) for name, count in counts.items()]
    )

    block_window = Window.partitionBy(*block_keys)
    running_window = block_window.orderBy(
        F.desc(value) if descending else F.asc(value)
    ).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = value_counts.withColumns(
        {f"{name}_upto": F.sum(name).over(running_window) for name in counts}
    )
    if split.blocks == 1:
        return cumulative.withColumns(
            {f"{name}_total": F.sum(name).over(block_window) for name in counts}
        ).drop(BLOCK)
    return cumulative.join(totals, block_keys).selectExpr(
        *keys,
        value,
        *counts,
        *[f"{name}_before + {name}_upto AS {name}_upto" for name in counts],
        *[f"{name}_total" for name in counts],
    )
