"""Table schemas and read helpers. Timestamps are stored in UTC without a time zone."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.schema import MEASURE_COLUMNS
from flowwarden.sources import files

_REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, arrived_at timestamp_ntz, client_ip string, "
    "headers array<struct<name: string, value: string>>"
)

SCHEMAS = {
    "capture_lines": "folder string, file_name string, line_no bigint, content binary",
    "flows": (
        "record_id bigint, flow_id string, source_ip string, source_port int, destination_ip string, "
        f"flow_start timestamp_ntz, {', '.join(f'{name} double' for name in MEASURE_COLUMNS)}, label string"
    ),
    "packets": (
        "capture_id bigint, frame_no bigint, ts timestamp_ntz, arrived_at timestamp_ntz, src_ip string, "
        "src_port int, dst_ip string, dst_port int, protocol int, frame_bytes int, tcp_flags string"
    ),
    "pcap_files": "file_id bigint, file_name string, content binary",
    "gateway_requests": f"{_REQUEST_SCHEMA}, http_method string, url_path string, capture_id bigint",
    "predict_requests": f"{_REQUEST_SCHEMA}, body string",
    "security_events": (
        "event_id bigint, event_ts timestamp_ntz, client_ip string, event_type string, status_code int, "
        "threat_probability double, is_attack int, user_agent string, headers string, flow_metrics string, "
        "synced boolean"
    ),
    "model_scores": (
        "version_id bigint, sample_id bigint, split_name string, label string, is_attack int, "
        "probability double, latency_ms double"
    ),
    "training_runs": (
        "run_id bigint, study_id bigint, run_kind string, model_name string, algorithm_name string, "
        "started_at timestamp_ntz, status string, base_params string, trial_params string, "
        "val_accuracy double, val_precision double, val_recall double, val_f1 double, val_roc_auc double"
    ),
    "model_versions": (
        "version_id bigint, model_name string, version_no int, run_id bigint, created_at timestamp_ntz, "
        "tags string"
    ),
    "alias_log": (
        "change_id bigint, changed_at timestamp_ntz, model_name string, alias_name string, version_id bigint"
    ),
    "model_leaves": (
        "version_id bigint, tree_no int, leaf_no int, "
        "conditions array<struct<feature: string, low: double, high: double>>, leaf_value double"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return files.exists(spark, table_path(data_dir, table_name))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. ``<table_name>.parquet`` may be a file or a folder of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes whenever a data file at or under ``path`` is added, removed or rewritten."""
    listing_df = spark.read.load(
        files.literal_path(path), "binaryFile", recursiveFileLookup=True
    )
    return listing_df.selectExpr(
        "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    ).first()[0]


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return rows
