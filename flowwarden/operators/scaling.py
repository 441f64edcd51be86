"""Feature scalers, fitted on training rows and then applied unchanged to any other rows.

MLlib's scalers differ in ways that matter here: they use the sample standard deviation, map a constant feature
to 0.5 and approximate the quartiles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.features import feature_name
from flowwarden.functions.numeric import constant_array
from flowwarden.operators.features import explode_features
from flowwarden.operators.quantiles import approximate_quantiles, exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _fit_standard(values: DataFrame) -> DataFrame:
    # Floating-point error can shift a constant feature's mean, so detect constants by comparing min and max.
    return values.groupBy("position").agg(
        F.expr("IF(min(value) = max(value), min(value), avg(value)) AS center"),
        F.expr("IF(min(value) = max(value), 0D, stddev_pop(value)) AS spread"),
    )


def _fit_minmax(values: DataFrame) -> DataFrame:
    value_range = F.max("value") - F.min("value")
    return values.groupBy("position").agg(
        F.min("value").alias("center"), value_range.alias("spread")
    )


def _fit_robust(values: DataFrame) -> DataFrame:
    quartiles = exact_quantiles(values, ["position"], "value", QUARTILES)
    return quartiles.selectExpr("position", "median AS center", "q3 - q1 AS spread")


METHODS = {"standard": _fit_standard, "minmax": _fit_minmax, "robust": _fit_robust}


@dataclass(frozen=True)
class Scaler:
    """Maps element i of ``features`` to ``(x - center[i]) / scale[i]``."""

    method: str
    center: list[float]
    scale: list[float]

    @classmethod
    def fit(cls, method: str, train_df: DataFrame) -> "Scaler":
        """Fit a scaler using one of ``METHODS``. A feature with zero spread gets a scale of 1."""
        if method not in METHODS:
            raise ValueError(
                f"unknown scaling {method!r}; choose from {', '.join(METHODS)}"
            )
        feature_stats = sorted(METHODS[method](explode_features(train_df)).collect())
        return cls(
            method,
            [row["center"] for row in feature_stats],
            [row["spread"] or 1.0 for row in feature_stats],
        )

    def scaled(self, features: Column) -> Column:
        """Scale a feature array, returning an array of doubles."""
        center = constant_array(self.center, "double")
        scale = constant_array(self.scale, "double")
        return F.transform(
            features, lambda x, i: (x.cast("double") - center[i]) / scale[i]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the ``features`` column. A scaler fitted on an empty training set returns no rows."""
        return df.filter(F.lit(bool(self.center))).withColumn(
            "features", self.scaled(F.col("features"))
        )


def approximate_quartiles(train_df: DataFrame) -> DataFrame:
    """Estimate the robust scaler's quartiles and scale per feature in a single pass, with a bounded rank error."""
    quartiles = approximate_quantiles(
        explode_features(train_df), ["position"], "value", QUARTILES
    )
    return quartiles.select(
        feature_name(F.col("position")).alias("feature"),
        F.col("n").alias("train_rows"),
        *QUARTILES,
        F.expr("IF(q3 = q1, 1D, q3 - q1) AS scale"),
    )
