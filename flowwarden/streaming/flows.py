"""Stream incoming flow records into the training table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowwarden.operators import cleaning

CLEAN_SCHEMA = "features array<double>, label string, is_attack int"


def write_clean_stream(flows_df: DataFrame, path: str) -> DataStreamWriter:
    """Append valid records to a Parquet table, deduplicated by features and label.

    Duplicates can arrive arbitrarily late, so state is never evicted. To limit its size, the state holds a
    32-byte SHA-256 digest per record instead of the 64 feature values.
    """
    normalized_features = F.transform("features", lambda value: value + 0.0)
    valid_df = cleaning.filter_valid_flows(flows_df).withColumn(
        "features", normalized_features
    )
    digest = F.unhex(
        F.sha2(F.to_json(F.struct("features", "label")), 256)
    )  # -0.0 is normalized to 0.0 above
    deduplicated_df = (
        valid_df.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    )
    return (
        cleaning.with_target(deduplicated_df)
        .writeStream.format("parquet")
        .options(path=path, compression="snappy")
    )
