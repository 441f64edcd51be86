"""Ingestion jobs for flow meter CSV files. Jobs that need more than headers restore files from ``capture_lines``."""

import logging
from dataclasses import asdict
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators.ordering import with_row_numbers
from flowwarden.operators.validation import ValidationError, with_column_check
from flowwarden.schema import (
    BASE_FEATURES,
    CONSTANT_COLUMNS,
    DUPLICATE_COLUMNS,
    LABEL,
    TEXT_COLUMNS,
)
from flowwarden.session import map_concurrently
from flowwarden.sources import archive, captures, datasets
from flowwarden.sources.tables import collect_bounded, create_local_df, read_table
from flowwarden.sources.workspace import (
    resolve_output_folder,
    checkpoint_df,
    create_scratch_folder,
)

MAX_DROP_FOLDERS = 10_000

log = logging.getLogger(__name__)


class DropFolders:
    """Archived files restored to a scratch folder. ``flow_files`` lists the selected files and their headers."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = f"{create_scratch_folder(spark)}/files"
        listing = archive.restore_files(
            read_table(spark, data_dir, "capture_lines"), self.root
        )
        self.flow_files = captures.with_headers(captures.select_flow_files(listing))
        self._folders = listing.select("folder").distinct()

    def names(self) -> list[str]:
        return sorted(
            row["folder"]
            for row in collect_bounded(self._folders, MAX_DROP_FOLDERS, "drop folders")
        )

    def prepare(self, name: str, output: str, force: bool) -> dict:
        """Prepare one folder and return its status and counts. On failure, log the error and return only the status."""
        folder_files = self.flow_files.filter(F.col("folder") == name)
        try:
            return asdict(
                datasets.prepare_from_listing(
                    self.spark, lambda: folder_files, output, force
                )
            )
        except (FileNotFoundError, ValidationError) as error:
            log.error("folder %s was not prepared: %s", name, error)
            return {
                "status": (
                    error.status if isinstance(error, ValidationError) else "no_files"
                )
            }


def drop_folder_output_path(out_dir: str, drop_folder: str) -> str:
    """Return a drop folder's output path, URL-encoding its name to make it path-safe."""
    return f"{out_dir}/from-{quote(drop_folder, safe='')}"


def _read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = checkpoint_df(
        archive.headers(read_table(spark, data_dir, "capture_lines"))
    )
    return captures.with_column_names(captures.select_flow_files(headers), "header")


def discover_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flow files and line counts per drop folder, matching the capture suffix or falling back to any CSV."""
    folders = DropFolders(spark, data_dir)
    selected_files = folders.flow_files.select(
        "folder", "file_name", "fallback"
    ).distinct()
    folders_with_files = {
        row["folder"] for row in selected_files.select("folder").distinct().collect()
    }
    for folder in sorted(set(folders.names()) - folders_with_files):
        log.error("no CSV files in folder %s", folder)
    line_counts = selected_files.join(
        archive.read_line_counts(spark, folders.root), ["folder", "file_name"]
    )
    numbered_files = with_row_numbers(
        checkpoint_df(line_counts), ["folder"], ["file_name"], "file_no"
    )
    return numbered_files.select(
        "folder", "file_name", "fallback", F.col("file_no").cast("int"), "line_count"
    )


def normalize_capture_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flow file's raw header fields to normalized, unique column names."""
    headers = _read_headers(spark, data_dir)
    fields_expr = (
        "transform(raw_names, (raw, at) -> struct(at + 1, raw, column_names[at]))"
    )
    return headers.selectExpr(
        "folder",
        "file_name",
        f"inline({fields_expr}) AS (column_no, raw_name, column_name)",
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each flow file's header for the required columns, without loading any data."""
    headers = _read_headers(spark, data_dir)
    return with_column_check(headers).select(
        "folder", "file_name", "column_count", "missing_columns", "status"
    )


def ingest_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all flow files into one typed table, tolerating schema differences and malformed values."""
    reader = captures.FlowFileReader(DropFolders(spark, data_dir).flow_files)
    numeric_columns = [
        "Source_Port",
        *BASE_FEATURES,
        *CONSTANT_COLUMNS,
        *DUPLICATE_COLUMNS,
        "Vlan_Tag",
    ]
    records = reader.read_packed(TEXT_COLUMNS, numeric_columns, "folder", "file_name")

    def get_text_column(name: str) -> Column:
        return F.col("texts")[TEXT_COLUMNS.index(name)]

    def slice_numeric_columns(*names: str) -> Column:
        return F.slice("numbers", numeric_columns.index(names[0]) + 1, len(names))

    return records.select(
        "folder",
        "file_name",
        get_text_column("Flow_ID").alias("flow_id"),
        get_text_column("Source_IP").alias("source_ip"),
        slice_numeric_columns("Source_Port")[0].alias("source_port"),
        get_text_column("Destination_IP").alias("destination_ip"),
        get_text_column("Timestamp").alias("timestamp_text"),
        slice_numeric_columns(*BASE_FEATURES).alias("features"),
        slice_numeric_columns(*CONSTANT_COLUMNS).alias("constant_values"),
        slice_numeric_columns(*DUPLICATE_COLUMNS).alias("copy_values"),
        slice_numeric_columns("Vlan_Tag")[0].alias("vlan_tag"),
        get_text_column(LABEL).alias("label"),
    )


def prepare_flow_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Build a validated, clean Parquet dataset per drop folder and report its counts or failure status."""
    out_dir, folders = resolve_output_folder(spark, "prepared", out_dir), DropFolders(
        spark, data_dir
    )

    def prepare_folder(name: str) -> dict:
        return {
            "folder": name,
            **folders.prepare(name, drop_folder_output_path(out_dir, name), force),
        }

    return create_local_df(
        spark,
        map_concurrently(spark, prepare_folder, folders.names()),
        "folder string, status string, total_records bigint, total_columns int, attacks bigint, benign bigint",
    )
