"""Scoring requests: JSON bodies of the form ``{"features": {name: number}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.jsontext import parse_object
from flowwarden.functions.numeric import compute_once, constant_array, parse_number
from flowwarden.operators import features
from flowwarden.schema import BASE_FEATURES, DERIVED_FEATURES, MODEL_FEATURES


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. A stream keeps every id in state, so arbitrarily late duplicates are dropped."""
    return requests.dropDuplicates(["request_id"])


def parse(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``valid`` flag and two arrays of the 71 model features, both null unless valid.

    ``given`` holds the caller's values, with nulls for missing features; ``features`` has those imputed. A body
    is valid if every feature in it is a finite number or a string that parses as one.
    """
    # Most bodies hold only JSON numbers, which parse directly. The rest are parsed again with string values.
    numeric_map = parse_object(F.col("body"), "struct<features: map<string, double>>")[
        "features"
    ]
    string_map = parse_object(F.col("body"), "struct<features: map<string, string>>")[
        "features"
    ]
    feature_map = F.coalesce(
        numeric_map, F.transform_values(string_map, lambda _, text: parse_number(text))
    )
    # Reverse the entries so that a lookup finds the last occurrence of a duplicate key.
    parsed = requests.withColumn("_stated", compute_once(feature_map)).selectExpr(
        "*",
        "inline(array((reverse(map_keys(_stated)), reverse(map_values(_stated))))) AS (_names, _numbers)",
    )
    is_invalid = "(abs(number) < double('inf')) IS NOT TRUE AND array_position(_names, _names[at]) = at + 1"
    validated = parsed.withColumn(
        "valid", F.expr(f"size(filter(_numbers, (number, at) -> {is_invalid})) <=> 0")
    )

    # Fast path: probes send exactly the base features in canonical order, so no lookup by name is needed.
    is_canonical = F.col("_names") == constant_array(BASE_FEATURES[::-1], "string")
    by_position = F.concat(
        F.reverse("_numbers"), constant_array([None] * len(DERIVED_FEATURES), "double")
    )
    by_name = F.transform(
        constant_array(MODEL_FEATURES, "string"),
        lambda name: F.get(
            "_numbers", F.array_position("_names", name).cast("int") - 1
        ),
    )
    aligned = validated.withColumn(
        "given",
        F.when(F.col("valid"), F.when(is_canonical, by_position).otherwise(by_name)),
    )
    unimputed = aligned.drop("body", "_stated", "_names", "_numbers").withColumn(
        "features", F.col("given")
    )
    return features.impute_missing_features(unimputed)


def to_feature_map(base_features: Column) -> Column:
    """Convert the 64 base features to a map keyed by name, the format used in request bodies."""
    return F.map_from_arrays(constant_array(BASE_FEATURES, "string"), base_features)
