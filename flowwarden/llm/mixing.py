"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.names import quoted
from flowwarden.operators.joins import salted_lookup
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources.tables import create_local_df
from flowwarden.sources.workspace import stage

SEED = 42
# Weights grow with the square root of a source's size, which halves the gap to uniform weights on a log scale.
SIZE_EXPONENT = 0.5

_ADDED = ("target_weight", "rate", "copy_no", "shuffle_key")
# Broadcast threshold: 32 MB of doubles.
_BROADCAST_NUMBERS = 4_000_000
_COPIES_PER_RUN = 32


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the smallest count that a 53-bit uniform draw can produce, and the Poisson CDF from that count on.

    Probabilities are computed in log space and scaled by their maximum to avoid underflow at large rates.
    """
    if rate == 0:
        return 0, np.ones(1)
    half_width = 9 * math.sqrt(rate) + 20
    counts = np.arange(max(int(rate - half_width), 0), int(rate + half_width) + 1)
    log_probs = np.concatenate([[0], np.cumsum(math.log(rate) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
    return int(counts[0]), cumulative / cumulative[-1]


def _poisson_tables(rates: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(poisson_table, rates), columns=["least", "cumulative"])


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_column: str = "source",
    size: Column | None = None,
    epochs: float = 1.0,
    exponent: float = SIZE_EXPONENT,
) -> DataFrame:
    """Compute the expected copies per document that each source needs to reach its target weight.

    Returns one row per ``source`` with its total ``size``, ``target_weight`` and ``rate``.

    The ``size`` expression measures a document, by default in characters of ``text``; null and negative values
    count as 0. The mixture is ``epochs`` times as large as the corpus. Without ``weights``, a source's weight is
    its size to the power ``exponent``. Null is treated as a regular source. A source that is missing from
    ``weights`` or has size 0 gets weight 0; the remaining weights are normalised to sum to 1.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_size = F.greatest(
        (F.length("text") if size is None else size).cast("long"), F.lit(0)
    )
    sizes_df = documents.groupBy(
        F.col(source_column).cast("string").alias("source")
    ).agg(F.sum(doc_size).alias("size"))
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", exponent))
    else:
        weight_rows = [
            {"named": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        lookup_df = create_local_df(
            documents.sparkSession, weight_rows, "named string, weight double"
        )
        weighted_df = sizes_df.join(
            lookup_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    weighted_df = stage(
        weighted_df.selectExpr(
            "source", "size", "IF(size > 0, coalesce(weight, 0D), 0D) AS weight"
        )
    )
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    # Round so that the rates do not depend on floating-point summation order.
    target_weight = F.format_string(
        "%.11e", F.col("weight") / (total_weight or 1)
    ).cast("double")
    rate = F.coalesce(
        F.try_divide(target_weight * epochs * (total_size or 0), "size"), F.lit(0.0)
    )
    return weighted_df.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def resample_documents(
    documents: DataFrame,
    rates: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times, and return all copies in random order.

    ``rates`` is the output of ``compute_repetition_rates``. A document's copy count is its source's inverse Poisson
    CDF evaluated at a hash of seed and id, and rows are sorted by a hash of seed, id and copy number. The result is
    therefore deterministic across partitionings and retries. Texts pass through unchanged.

    Adds ``target_weight``, ``rate``, ``copy_no`` (0-based) and ``shuffle_key``, replacing columns with these names.
    Rows with a null id are hashed by content. Rows with the same id share a random draw: each is repeated, and
    their relative order is undefined. Sources without a rate are dropped, and empty input returns no rows.
    """
    document = F.struct(
        *[quoted(name) for name in documents.columns if name.lower() not in _ADDED]
    )
    fallback_key = F.when(F.col(id_column).isNull(), F.to_json(document))
    draws_df = documents.select(
        document.alias("document"),
        F.array(F.col(source_column).cast("string")).alias("source"),
        F.xxhash64(F.lit(seed), id_column, fallback_key).alias("draw"),
    )
    poisson = F.pandas_udf(_poisson_tables, "least long, cumulative array<double>")(
        "rate"
    )
    # Wrap the join key in an array to make the join null-safe.
    lookup_df = stage(
        rates.select(
            F.array("source").alias("source"),
            "target_weight",
            "rate",
            poisson.alias("poisson"),
        )
    )
    row_size = F.size("poisson.cumulative") + F.coalesce(
        F.octet_length(F.col("source")[0]), F.lit(0)
    )
    lookup_size, max_rate = lookup_df.agg(F.sum(row_size), F.max("rate")).first()
    if (lookup_size or 0) <= _BROADCAST_NUMBERS:
        joined_df = draws_df.join(F.broadcast(lookup_df), "source")
    else:
        joined_df = salted_lookup(draws_df, lookup_df, ["source"], spread_by=["draw"])

    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    n_copies = F.col("poisson.least") + F.size(
        F.filter("poisson.cumulative", lambda prob: prob <= uniform)
    )
    runs_df = (
        joined_df.select(
            "document", "draw", "target_weight", "rate", n_copies.alias("copies")
        )
        .where("copies > 0")
        .withColumn(
            "run", F.explode(F.expr(f"sequence(0, copies - 1, {_COPIES_PER_RUN})"))
        )
    )
    if (max_rate or 0) > _COPIES_PER_RUN:
        # Avoid skew: the few tasks that read a small, heavily upsampled source would otherwise write all its copies.
        runs_df = runs_df.repartition(
            get_shuffle_partitions(documents.sparkSession), "draw", "run"
        )
    copies_df = runs_df.withColumn(
        "copy_no",
        F.explode(F.expr(f"sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1)")),
    )
    keyed_df = copies_df.withColumn("shuffle_key", F.xxhash64("draw", "copy_no"))
    return keyed_df.select("document.*", *_ADDED).orderBy("shuffle_key")
