"""Export security events as CSV for analysis and later training.

Each run writes to ``YYYY/MM/DD/<run>-<attempt>/`` under the export folder; read in file name order, the rows are
sorted by ``event_id``. It then overwrites the ``latest`` table, which resolves to its most recent completed
subfolder, so a complete copy is always available. Manifests in ``_runs/`` record each run's output path, so
a retry of an interrupted run can skip completed work, even on a later day.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions import jsontext
from flowwarden.functions.clock import utc_now
from flowwarden.functions.names import disambiguate_names, quoted
from flowwarden.functions.numeric import compute_once, constant_array, parse_number
from flowwarden.operators.dashboard import METRIC_PREFIX
from flowwarden.session import run_concurrently
from flowwarden.sources import files
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.parts import SUCCESS_MARKER_OPTIONS, PartTable
from flowwarden.sources.tables import create_local_df
from flowwarden.sources.workspace import checkpoint_df

# Flow metrics written by the gateway and the scoring service.
KNOWN_METRICS = (
    "Destination_Port",
    "Flow_Duration_us",
    "Total_Packets",
    "Flow_Bytes_s",
    "Flow_Duration",
    "Total_Fwd_Packets",
)

_EVENT_SCHEMA = (
    "event_id bigint, event_ts timestamp_ntz, client_ip string, event_type string, status_code int, "
    "threat_probability double, is_attack int, user_agent string, headers string"
)
_EVENT_COLUMNS = [field.split()[0] for field in _EVENT_SCHEMA.split(", ")]

# Standard CSV dialect that preserves whitespace, backslashes, line breaks and microsecond precision.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Export:
    """Summary of an export run. ``folder`` is ``None`` if there was nothing to export."""

    event_count: int = 0
    folder: str | None = None
    metric_keys: Sequence[str] = ()


def filter_pending_events(
    events: DataFrame, include_synced: bool = False, include_benign: bool = False
) -> DataFrame:
    """Return the events to export: by default, attacks that have not been synced yet."""
    if not include_synced:
        events = events.filter("NOT synced")
    return events if include_benign else events.filter("is_attack = 1")


def _get_csv_options(metric_keys: Sequence[str]) -> dict:
    """Return the CSV options with ``maxColumns`` sized to fit, since the parser needs that limit up front."""
    return {**_DIALECT, "maxColumns": len(_EVENT_COLUMNS) + len(metric_keys) + 1}


def _sort_and_parse_events(events: DataFrame) -> tuple[DataFrame, int, list[str]]:
    """Sort events once and flatten their ``metrics``; return the DataFrame, row count and distinct metric keys."""
    sorted_df = events.select(*_EVENT_COLUMNS, "flow_metrics").orderBy("event_id")
    parsed_df = checkpoint_df(
        sorted_df.select(
            *_EVENT_COLUMNS,
            jsontext.parse_raw_members(F.col("flow_metrics")).alias("metrics"),
        )
    )
    while True:
        entries_df = parsed_df.select(F.explode("metrics").alias("entry"))
        keys_df = entries_df.groupBy("entry.key").agg(
            F.bool_or(jsontext.is_nested(F.col("entry")))
        )
        event_count, key_rows = run_concurrently(
            events.sparkSession, parsed_df.count, keys_df.collect
        )
        if not any(is_nested for _, is_nested in key_rows):
            return parsed_df, event_count, sorted(key for key, _ in key_rows)
        parsed_df = checkpoint_df(
            parsed_df.withColumn("metrics", jsontext.flatten_members(F.col("metrics")))
        )


def _metric_columns(keys: Sequence[str]) -> dict[str, str]:
    """Map each metric key to its CSV column name."""
    return {
        key: METRIC_PREFIX + name
        for key, name in zip(keys, disambiguate_names(keys, KNOWN_METRICS))
    }


def _flatten_metrics(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = F.transform(
        constant_array(keys, "string"), lambda key: F.col("cells")[key]
    )
    metric_map = F.transform_values(
        F.map_from_entries("metrics"), lambda _, value: jsontext.to_plain_text(value)
    )
    aligned_df = parsed_df.withColumn("cells", compute_once(metric_map)).withColumn(
        "cells", compute_once(values)
    )
    metric_exprs = [
        f"get(cells, {index}) AS {quoted(name)}"
        for index, name in enumerate(_metric_columns(keys).values())
    ]
    return aligned_df.selectExpr(*_EVENT_COLUMNS, *metric_exprs)


def _finished(spark: SparkSession, record: str) -> Export | None:
    export = (
        Export(**files.read_json(spark, record))
        if files.exists(spark, record)
        else None
    )
    return (
        export if export and files.exists(spark, f"{export.folder}/_SUCCESS") else None
    )


def list_completed_exports(spark: SparkSession, root: str) -> list[Export]:
    """List the fully written export runs under ``root``."""
    return [
        export
        for record in files.glob_paths(spark, root, "_runs/*.json")
        if (export := _finished(spark, record))
    ]


def get_latest_export_table(spark: SparkSession, root: str) -> PartTable:
    """Return the table containing the events of the most recent non-empty export."""
    return PartTable(spark, f"{root}/latest", format="csv", options=_DIALECT)


def write_events(
    events: DataFrame,
    root: str,
    run: str,
    afterwards: Callable[[DataFrame], None] | None = None,
) -> Export:
    """Export events with one column per flow metric, then pass exactly those events to the ``afterwards`` callback.

    Every key becomes a column, with nested keys in dot notation. Strings, booleans and arrays are preserved along
    with numbers. Retrying a run with the same events writes only the outputs that were not completed.
    """
    spark = events.sparkSession
    manifest_path = f"{root}/_runs/{run}.json"
    parsed_df, event_count, keys = _sort_and_parse_events(events)
    if not event_count:
        return Export()
    output_df = _flatten_metrics(parsed_df, keys)

    export = _finished(spark, manifest_path)
    if export is None:
        export = Export(
            event_count,
            f"{root}/{utc_now():%Y/%m/%d}/{run}-{uuid.uuid4().hex[:8]}",
            keys,
        )
        files.write_json(spark, manifest_path, asdict(export))
        output_df.write.options(**_get_csv_options(keys), **SUCCESS_MARKER_OPTIONS).csv(
            export.folder
        )
    get_latest_export_table(spark, root).replace(output_df, run)
    if afterwards:
        afterwards(parsed_df)
    return export


def export_pending_events(
    log: EventLog,
    root: str,
    include_synced: bool = False,
    include_benign: bool = False,
    first_run: int = 1,
) -> Export:
    """Export pending events, marking them as synced only after the write so that a failure loses no events.

    A run interrupted between writing and marking is completed first to avoid duplicate exports. Empty runs
    are not recorded; callers that include them in their run numbering should pass ``first_run``.
    """

    def format_run_name(run: int) -> str:
        return f"log{log.identity()}-run{run:06d}"

    def export_and_mark_synced(events: DataFrame, run: int) -> Export:
        return write_events(
            events,
            root,
            format_run_name(run),
            lambda exported_df: log.mark_synced(exported_df, run),
        )

    run = max(log.last_export_run() + 1, first_run)
    if interrupted_export := _finished(
        log.spark, f"{root}/_runs/{format_run_name(run)}.json"
    ):
        export_and_mark_synced(
            log.read().join(
                read_exports(log.spark, [interrupted_export]), "event_id", "left_semi"
            ),
            run,
        )
        run += 1
    return export_and_mark_synced(
        filter_pending_events(log.read(), include_synced, include_benign), run
    )


def read_exports(
    spark: SparkSession, exports: Sequence[Export], keys: Sequence[str] = KNOWN_METRICS
) -> DataFrame:
    """Read exports into a DataFrame with one lowercase column for each metric in ``keys``."""
    folders_by_layout: dict[tuple, list[str]] = {}
    for export in exports:
        if export.folder:
            folders_by_layout.setdefault(tuple(export.metric_keys), []).append(
                files.literal_path(export.folder)
            )

    metric_fields = [f"{quoted(METRIC_PREFIX + key.lower())} double" for key in keys]
    dfs = [create_local_df(spark, [], ", ".join([_EVENT_SCHEMA, *metric_fields]))]
    for exported_keys, folders in folders_by_layout.items():
        columns = {
            key: quoted(name) for key, name in _metric_columns(exported_keys).items()
        }
        schema = ", ".join(
            [_EVENT_SCHEMA, *[f"{name} string" for name in columns.values()]]
        )
        raw_df = (
            spark.read.schema(schema)
            .options(**_get_csv_options(exported_keys))
            .csv(folders)
        )
        metric_values = [
            parse_number(F.expr(columns.get(key, "string(NULL)"))) for key in keys
        ]
        dfs.append(raw_df.select(*_EVENT_COLUMNS, *metric_values))
    return reduce(DataFrame.union, dfs)
