"""Clean flow records: drop uninformative columns, invalid rows and duplicates, and add the binary target.

Deduplication uses a group-by, which partially aggregates before the shuffle and treats NaN as equal to NaN and
-0.0 as equal to 0.0. Grouping by a single feature array is about three times as fast as grouping by 64 columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from flowwarden.functions.features import array_from_exprs, element_sql
from flowwarden.functions.labels import attack_flag
from flowwarden.functions.names import quoted
from flowwarden.functions.numeric import compute_once
from flowwarden.schema import (
    BASE_COLUMNS,
    CONSTANT_COLUMNS,
    DUPLICATE_COLUMNS,
    LABEL,
    METADATA_COLUMNS,
)

USELESS_COLUMNS = {*METADATA_COLUMNS, *CONSTANT_COLUMNS, *DUPLICATE_COLUMNS}

# array_contains returns null instead of false if the array has a null, so nulls are rejected too. NaN is allowed.
_NO_NULL_OR_INFINITY = "NOT array_contains(features, double('inf')) AND NOT array_contains(features, double('-inf'))"
_SOUND = f"label IS NOT NULL AND {_NO_NULL_OR_INFINITY} AND {element_sql('Flow_Duration')} >= 0D"


def _packed(flows: DataFrame, *keep: str) -> DataFrame:
    return flows.select(
        *keep, compute_once(array_from_exprs(BASE_COLUMNS)).alias("features"), "label"
    )


def filter_valid_flows(flows: DataFrame, *keep: str) -> DataFrame:
    """Return the valid records with the columns in ``keep``, ``features`` and ``label``."""
    return _packed(flows, *keep).filter(_SOUND)


def with_target(flows: DataFrame) -> DataFrame:
    return flows.withColumn("is_attack", attack_flag(F.col("label")))


def clean(flows: DataFrame, *keep: str) -> DataFrame:
    """Drop invalid records, deduplicate on ``features`` and ``label``, and add ``is_attack``.

    Each group of duplicates retains its lowest ``record_id``. Columns in ``keep`` come from that record.
    """
    keep_aggs = [F.min_by(name, "record_id").alias(name) for name in keep]
    deduplicated_df = (
        filter_valid_flows(flows, "record_id", *keep)
        .groupBy("features", "label")
        .agg(F.min("record_id").alias("record_id"), *keep_aggs)
    )
    return with_target(deduplicated_df).select(
        "record_id", "features", "label", "is_attack", *keep
    )


def audit_cleaning(flows: DataFrame) -> DataFrame:
    """Count, per label, the records that cleaning keeps and those it drops for each reason."""
    drop_reason_sql = f"""CASE WHEN {_SOUND} THEN NULL
        WHEN label IS NULL OR exists(features, x -> x IS NULL) THEN 'missing_value'
        WHEN exists(features, x -> abs(x) = double('inf')) THEN 'infinite_value' ELSE 'negative_duration' END"""
    flagged_df = _packed(flows).withColumn("defect", F.expr(drop_reason_sql))
    counts_df = flagged_df.groupBy(
        "label", "defect", F.expr("IF(defect IS NULL, features, NULL)")
    ).count()
    totals_df = counts_df.groupBy("label", "defect").agg(
        F.sum("count").alias("records"), F.count("*").alias("kinds")
    )
    outcomes_sql = """stack(2,
        coalesce(defect, 'kept'), IF(defect IS NULL, kinds, records),
        'duplicate', IF(defect IS NULL, records - kinds, 0L)) AS (outcome, flow_count)"""
    return totals_df.selectExpr("label", outcomes_sql).filter("flow_count > 0")


def filter_new_records(cleaned_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the cleaned rows with no match on features and label in ``existing_df``.

    Both inputs are already deduplicated, so the anti join has no key skew.
    """
    # The hash is the first join key, so it resolves nearly all sort comparisons; the values still determine equality.
    source_df, target_df = (
        df.withColumn("_hash", F.xxhash64("features", "label"))
        for df in (cleaned_df, existing_df)
    )
    join_keys = ["_hash", "features", "label"]
    return source_df.join(target_df.select(join_keys), join_keys, "left_anti").select(
        cleaned_df.columns
    )


def clean_with_source_columns(records: DataFrame) -> DataFrame:
    """Clean flow records with any schema, returning the source columns instead of a ``features`` array."""
    fields = [field for field in records.schema if field.name not in USELESS_COLUMNS]
    columns = [quoted(field.name) for field in fields]
    float_cols = [
        quoted(field.name)
        for field in fields
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    other_cols = [name for name in columns if name not in float_cols]

    packed_df = records.select(
        compute_once(array_from_exprs(float_cols).cast("array<double>")).alias(
            "features"
        ),
        *other_cols,
    )
    element_exprs = {name: f"get(features, {i})" for i, name in enumerate(float_cols)}
    predicates = [_NO_NULL_OR_INFINITY, *[f"{name} IS NOT NULL" for name in other_cols]]
    duration_col = quoted("Flow_Duration")
    if duration_col in columns:
        predicates.append(f"{element_exprs.get(duration_col, duration_col)} >= 0")
    deduplicated_df = packed_df.filter(" AND ".join(predicates)).distinct()
    unpacked_df = deduplicated_df.selectExpr(
        *[f"{element_exprs.get(name, name)} AS {name}" for name in columns]
    )
    return with_target(unpacked_df) if LABEL in records.columns else unpacked_df
