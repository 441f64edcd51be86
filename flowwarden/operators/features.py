"""Feature engineering: build the 71 model inputs from the base features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.features import (
    array_from_exprs,
    derived_sql,
    element_sql,
    get_input_features,
)
from flowwarden.functions.names import quoted
from flowwarden.functions.numeric import compute_once, is_finite
from flowwarden.schema import (
    BASE_COLUMNS,
    DERIVED_FEATURES,
    FEATURE_INDEX,
    LABEL,
    MODEL_FEATURES,
    TCP,
)
from flowwarden.sources.workspace import checkpoint_df

# Replaces infinite values in training data, which MLlib rejects.
INFINITY_REPLACEMENT = 1e9


def with_derived_columns(flows_df: DataFrame) -> DataFrame:
    """Add each derived feature whose input columns are present, using its lowercase name."""
    available_cols = {name.lower() for name in flows_df.columns}
    return flows_df.withColumns(
        {
            name.lower(): F.expr(derived_sql(name, str.lower))
            for name in DERIVED_FEATURES
            if all(dep.lower() in available_cols for dep in get_input_features(name))
        }
    )


def assemble_features(flows_df: DataFrame, *keep: str) -> DataFrame:
    """Assemble the 64 base feature columns into a ``features`` array, passing through the columns in ``keep``."""
    return flows_df.select(*keep, array_from_exprs(BASE_COLUMNS).alias("features"))


def with_finite_floats(df: DataFrame, column: str, values: Column) -> DataFrame:
    """Set ``column`` to ``values`` as 32-bit floats, replacing NaN with 0 and +/-inf with +/-``INFINITY_REPLACEMENT``."""
    # ``transform`` has no codegen, so apply it only to the rare rows that need it. Spark orders NaN as the largest value.
    all_finite_sql = (
        f"array_max({column}) < float('inf') AND array_min({column}) > float('-inf')"
    )
    to_finite_sql = f"IF(abs(x) = float('inf'), float(signum(x) * {INFINITY_REPLACEMENT}), nanvl(x, 0F))"
    float_df = df.withColumn(column, compute_once(values.cast("array<float>")))
    return float_df.withColumn(
        column,
        F.expr(
            f"IF({all_finite_sql}, {column}, transform({column}, x -> {to_finite_sql}))"
        ),
    )


def build_training_features(flows_df: DataFrame) -> DataFrame:
    """Extend ``features`` from 64 base values to 71 finite 32-bit floats."""
    all_features = F.concat(
        F.col("features").cast("array<float>"),
        array_from_exprs(map(derived_sql, DERIVED_FEATURES)),
    )
    return with_finite_floats(flows_df, "features", all_features)


def build_feature_matrix(prepared_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the feature matrix and feature names for a prepared dataset with any set of feature columns.

    The matrix contains all input features and the derived features that can be computed from them; missing
    features are not padded. Each row's ``record_id`` is a hash of its values.
    """
    input_cols = [
        name for name in prepared_df.columns if name not in (LABEL, "is_attack")
    ]
    derived_exprs = {
        name: derived_sql(name, quoted)
        for name in DERIVED_FEATURES
        if set(get_input_features(name)) <= set(input_cols)
    }
    feature_exprs = {
        name: f"float({quoted(name)})" for name in input_cols
    } | derived_exprs
    assembled_df = prepared_df.select(
        F.xxhash64(*map(quoted, prepared_df.columns)).alias("record_id"),
        array_from_exprs(feature_exprs.values()).alias("features"),
        F.col(LABEL).alias("label"),
        "is_attack",
    )
    return with_finite_floats(assembled_df, "features", F.col("features")), list(
        feature_exprs
    )


def impute_missing_features(df: DataFrame) -> DataFrame:
    """Impute missing (null) values in a 71-element ``features`` array.

    The protocol defaults to TCP. If packet density is provided, the caller is assumed to have computed the
    derived features already; otherwise, each one is computed if all its inputs are present. Remaining nulls are
    filled with 0 afterwards, so imputed values are never used to compute derived features.
    """
    is_precomputed = f"{element_sql('Flow_Packet_Density')} IS NOT NULL"
    derived_exprs = []
    for name in DERIVED_FEATURES:
        skip_derivation = " OR ".join(
            [
                is_precomputed,
                *[f"{element_sql(dep)} IS NULL" for dep in get_input_features(name)],
            ]
        )
        derived_exprs.append(
            f"IF({skip_derivation}, {element_sql(name)}, double({derived_sql(name)}))"
        )
    features_sql = (
        f"slice(features, 1, {len(BASE_COLUMNS)}) || array({', '.join(derived_exprs)})"
    )
    default_sql = f"IF(i = {FEATURE_INDEX['Protocol']}, {TCP}D, 0D)"
    return df.withColumn(
        "features",
        F.expr(f"transform({features_sql}, (x, i) -> coalesce(x, {default_sql}))"),
    )


def align_features(df: DataFrame, *keep: str) -> DataFrame:
    """Build the 71-element ``features`` array from any subset of the feature columns, in any order."""
    available_cols = {name.lower() for name in df.columns}
    raw_features = array_from_exprs(
        f"double({name if name.lower() in available_cols else 'NULL'})"
        for name in MODEL_FEATURES
    )
    return impute_missing_features(df.select(*keep, raw_features.alias("features")))


def explode_features(flows_df: DataFrame, *keep: str) -> DataFrame:
    """Explode ``features`` into one row per finite element, with the ``keep`` columns, ``position`` and ``value``."""
    exploded_df = flows_df.select(
        *keep, F.posexplode("features").alias("position", "value")
    )
    return exploded_df.filter(is_finite(F.col("value"))).withColumn(
        "value", F.expr("double(value) + 0D")
    )


def summarize_by_label(features_df: DataFrame) -> DataFrame:
    """Compute the row count, percentage of all rows, and mean of each derived feature per label."""
    mean_exprs = {
        f"mean_{name.lower()}": f"avg({element_sql(name)})" for name in DERIVED_FEATURES
    }
    summary_df = features_df.groupBy("label", "is_attack").agg(
        F.count("*").alias("flow_count"),
        *[F.expr(expr).alias(name) for name, expr in mean_exprs.items()],
    )
    summary_df = checkpoint_df(summary_df)
    share_pct = (
        100.0 * F.col("flow_count") / summary_df.agg(F.sum("flow_count")).scalar()
    )
    return summary_df.select(
        "label", "is_attack", "flow_count", share_pct.alias("share_pct"), *mean_exprs
    )
