"""Numeric expressions that behave the same with ANSI mode on or off, and helpers for large numeric arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number with optional exponent and whitespace. A plain cast would also accept "1d", "0x1p3" and "inf".
DECIMAL_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_finite(value: Column) -> Column:
    """Return whether a value is finite, or null for null. NaN yields false since Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & text.rlike(DECIMAL_NUMBER), number)


def with_parsed_numbers(rows: DataFrame, name: str, texts: Column) -> DataFrame:
    """Set column ``name`` to the result of ``parse_number`` on each element of a string array.

    ``transform`` does not support codegen, so it is only a fallback for the rare arrays where a cast could differ.
    """
    has_only_numeric_chars = F.array_join("_texts", "").rlike(r"^[0-9. eE+-]*+\z")
    cast_df = rows.withColumn("_texts", compute_once(texts)).withColumn(
        name,
        compute_once(
            F.when(has_only_numeric_chars, F.col("_texts").try_cast("array<double>"))
        ),
    )
    all_finite = is_finite(F.array_min(name)) & is_finite(F.array_max(name))
    numbers = F.when(all_finite, F.col(name)).otherwise(
        F.transform("_texts", parse_number)
    )
    return cast_df.withColumn(name, compute_once(numbers)).drop("_texts")


def ieee_divide_sql(dividend: str, divisor: str) -> str:
    """Return division SQL where a zero divisor yields signed infinity (NaN for 0/0) instead of null or an error."""
    return f"IF(({divisor}) = 0D, ({dividend}) * double('inf'), try_divide({dividend}, {divisor}))"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length in a single call. Pass struct elements as dictionaries."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def compute_once(value: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated only once. Intended for use with ``withColumn``.

    Predicate pushdown inlines a regular column's expression into every filter pushed through it. For a wide
    array, those copies make the generated method too large for the JVM to compile.
    """
    return F.explode(F.array(value))
