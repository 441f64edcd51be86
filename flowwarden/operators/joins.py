"""Many-to-one joins that handle key skew by broadcasting or salting."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numeric import constant_array
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources.workspace import checkpoint_df

# At this row count, a table with a few numeric columns stays within tens of megabytes.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20
MIN_ROWS_PER_SALT = 20_000
# Rescanning this much input takes about as long as checkpointing a result.
REREAD_BYTES = 64 << 20

_SLOTS_PER_TASK = 16


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Checkpoint the table for reuse, unless its inputs are small enough to rescan cheaply."""
    leaf_nodes = table._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return table if input_bytes <= REREAD_BYTES else checkpoint_df(table)


def broadcast_if_small(
    table: DataFrame, max_rows: int | None = None
) -> DataFrame | None:
    """Collect the table once and return it with a broadcast hint, or ``None`` if it exceeds the row or byte limit."""
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > BROADCAST_BYTES:
        return None
    return F.broadcast(table.sparkSession.createDataFrame(arrow_table, table.schema))


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join rows to a lookup table of any size that has one row per key, salting skewed keys.

    A first pass hashes the join key into a fixed number of buckets and counts the rows in each. Rows in a bucket
    too large for one task are salted by a hash of ``spread_by``, or of all columns by default. Only the lookup
    rows in those buckets are replicated, which grows a large table by about 1/16 at most.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    buckets = range(num_partitions * _SLOTS_PER_TASK)
    bucket = F.pmod(
        F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys]),
        len(buckets),
    ).cast("int")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(bucket_sizes.values()) / num_partitions, MIN_ROWS_PER_SALT)
    salts_per_bucket = [
        math.ceil(bucket_sizes.get(bucket_id, 1) / rows_per_salt)
        for bucket_id in buckets
    ]
    if max(salts_per_bucket) == 1:
        return rows.join(table, list(keys), how)

    num_salts = F.get(constant_array(salts_per_bucket, "bigint"), bucket)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*(spread_by or rows.columns)), num_salts)
    )
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join rows to a typically small lookup table with one row per key.

    Uses a broadcast join if the table is small enough, and falls back to a salted join otherwise.
    """
    table = materialize_if_large(table)
    broadcast_df = broadcast_if_small(table, max_rows)
    return (
        salted_lookup(rows, table, keys, how)
        if broadcast_df is None
        else rows.join(broadcast_df, list(keys), how)
    )
