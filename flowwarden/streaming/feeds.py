"""Read stored tables as streams and write streams to idempotent sinks."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowwarden.functions.clock import to_micros
from flowwarden.session import STATE_STORE_SETTINGS
from flowwarden.sources import files
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import SCHEMAS, read_table, table_path
from flowwarden.sources.workspace import checkpoint_df

DEFAULT_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 20_000

# By default, Spark ignores new files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream a table with its declared schema, spreading existing files over about ``batch_count`` micro-batches.

    A table stored as a folder is monitored in place, so new files are picked up. If the table has too few files
    when the stream first starts, their rows are split into batches by arrival order and staged under ``folder``.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    staging_table = PartTable(spark, f"{folder}/{table_name}", SCHEMAS[table_name])
    manifest_path = f"{folder}/{table_name}/_files.json"
    input_files = df.inputFiles()
    if not files.exists(spark, manifest_path):
        files_to_split = input_files if len(input_files) < batch_count else []
        files.write_json(
            spark, manifest_path, [uri.rpartition("/")[2] for uri in files_to_split]
        )
    split_file_names = files.read_json(spark, manifest_path)
    is_split_file = F.col("_metadata.file_name").isin(split_file_names)

    def read_parquet_stream(source_path: str, files_per_batch: int) -> DataFrame:
        max_files = min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
        reader = spark.readStream.schema(SCHEMAS[table_name]).options(
            maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
        )
        return reader.parquet(source_path)

    streams = []
    if split_file_names:
        _split_into_batches(df.filter(is_split_file), staging_table, batch_count)
        part_folders = ",".join(
            part.path.rpartition("/")[2] for part in staging_table.parts()
        )
        staged_files_per_batch = math.ceil(
            len(staging_table.read().inputFiles()) / batch_count
        )
        streams.append(
            read_parquet_stream(
                f"{files.literal_path(staging_table.path)}/{{{part_folders}}}",
                staged_files_per_batch,
            )
        )
    if files.is_folder(spark, path):
        streams.append(
            read_parquet_stream(path, math.ceil(len(input_files) / batch_count))
            .filter(~is_split_file)
            .select(df.columns)
        )
    return reduce(DataFrame.union, streams)


def _split_into_batches(
    df: DataFrame, staging_table: PartTable, batch_count: int
) -> None:
    """Split rows by quantiles of arrival time, falling back to the leading ID column.

    The boundaries are persisted so that a restart reuses them.
    """
    spark = df.sparkSession
    boundaries_path = f"{staging_table.path}/_cuts.json"
    split_key = (
        to_micros("arrived_at") if "arrived_at" in df.columns else F.col(df.columns[0])
    )
    if not files.exists(spark, boundaries_path):
        probabilities = [
            batch_index / batch_count for batch_index in range(1, batch_count + 1)
        ]
        quantiles = df.agg(F.percentile_approx(split_key, probabilities, 100)).first()[
            0
        ]
        files.write_json(spark, boundaries_path, sorted(set(quantiles or []))[:-1])
    boundaries = files.read_json(spark, boundaries_path)
    batch_index_col = sum(
        ((split_key > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    for batch_index in range(len(boundaries) + 1):
        staging_table.append(
            df.filter(batch_index_col == batch_index), f"wave{batch_index}"
        )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query from the checkpoint in ``folder``.

    ``every`` is the trigger interval. Without it, the query processes the available input and stops.

    The state store defaults to RocksDB unless the session configures one. A query copies the session config
    on start, so the session's original settings are restored afterwards.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def foreach_named_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    stateful: bool = False,
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler`` with a name that is stable across retries and restarts.

    A ``stateful`` stream commits its state only when a batch is fully computed. Such batches are therefore
    materialized here exactly once, even if ``handler`` skips them as already written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(
            checkpoint_df(batch_df) if stateful else batch_df,
            f"stream{query_id[:8]}-batch{batch_id:09d}",
        )

    return stream_df.writeStream.foreachBatch(process_batch)
