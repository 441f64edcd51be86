"""Quantiles per group: exact without collecting a group in one task, or approximate from a mergeable sketch.

Spark's own exact ``percentile`` holds all of a group's distinct values in one task's memory.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numeric import constant_array
from flowwarden.operators.ordering import running_counts


def order_statistics(
    df: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's size ``n`` and the finite values at the given 1-based ranks.

    A rank is a SQL expression in ``n_total``, the group's size. Only blocks containing a requested rank are sorted.
    """

    def prune_blocks(blocks: DataFrame) -> DataFrame:
        predicates = [
            f"({rank}) BETWEEN n_before + 1 AND n_before + n_inside"
            for rank in ranks.values()
        ]
        return blocks.filter(" OR ".join(predicates))

    cumulative = running_counts(
        df, keys, value, {"n": F.count("*")}, narrow=prune_blocks
    )
    agg_exprs = [
        F.expr(
            f"max(IF(({rank}) BETWEEN n_upto - n + 1 AND n_upto, {value}, NULL))"
        ).alias(name)
        for name, rank in ranks.items()
    ]
    return cumulative.groupBy(*keys).agg(F.max("n_total").alias("n"), *agg_exprs)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n`` and each quantile q per group, linearly interpolated at the 0-based position q*(n-1)."""
    ranks = {}
    interpolation_exprs = []
    for name, q in quantiles.items():
        ranks[f"{name}_below"] = f"floor({q}D * (n_total - 1)) + 1"
        ranks[f"{name}_above"] = f"ceil({q}D * (n_total - 1)) + 1"
        interpolation_exprs.append(
            f"{name}_below + ({name}_above - {name}_below) * ({q}D * (n - 1) % 1) AS {name}"
        )
    return order_statistics(df, keys, value, ranks).selectExpr(
        *keys, "n", *interpolation_exprs
    )


def kll_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Aggregate the non-null values into an array of approximate quantiles, or null if there are none.

    Uses a KLL sketch, which is three times as fast as ``percentile_approx``. The normalized rank error is below
    ``rank_error`` with 99% confidence and practically never reaches three times that.
    """
    sketch = F.kll_sketch_agg_double(value, math.ceil(3 / rank_error))
    return F.when(
        F.count(value) > 0,
        F.kll_sketch_get_quantile_double(
            sketch, constant_array(probabilities, "double")
        ),
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float = 3e-4,
) -> DataFrame:
    """Return each group's exact ``n`` and its quantiles as estimated by ``kll_quantiles``, in a single pass."""
    quantile_array = kll_quantiles(F.col(value), list(quantiles.values()), rank_error)
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias("n"), quantile_array.alias("_found")
    )
    return aggregated.selectExpr(
        *keys, "n", *[f"_found[{i}] AS {name}" for i, name in enumerate(quantiles)]
    )
