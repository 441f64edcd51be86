"""Test helpers for comparing results and building small synthetic tables."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.schema import MEASURE_COLUMNS
from flowwarden.sources.tables import SCHEMAS, create_local_df

NAN = float("nan")
INF = float("inf")
START_TIME = datetime(2025, 3, 3)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def records(df):
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, dict):
        exact_types_first = sorted(
            value.values(), key=lambda item: isinstance(item, (float, list))
        )
        return tuple(map(_sort_key, exact_types_first))
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def values_match(left, right, tolerance=1e-12):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of row dicts match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"in the row starting {list(expected_row.values())[:2]}: {mismatches}"


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert getattr(actual_field.type, "value_type", actual_field.type) == getattr(
            expected_field.type, "value_type", expected_field.type
        ), actual_field.name
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_within_rank_error(estimate, values, share, relative_error=0.001):
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((share - relative_error) * count)
    max_rank = math.ceil((share + relative_error) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def compute_f1(scored_rows):
    true_positives = sum(row["is_attack"] * row["prediction"] for row in scored_rows)
    return (
        2
        * true_positives
        / sum(row["is_attack"] + row["prediction"] for row in scored_rows)
    )


def compute_roc_auc(scored_rows):
    benign_scores, attack_scores = (
        [row["probability"] for row in scored_rows if row["is_attack"] == label]
        for label in (0, 1)
    )
    u_statistic = sum(
        (attack > benign) + (attack == benign) / 2
        for attack in attack_scores
        for benign in benign_scores
    )
    return u_statistic / (len(attack_scores) * len(benign_scores))


def make_table_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return create_local_df(spark, rows, SCHEMAS[table_name])


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(folder, **tables):
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        write_rows(
            f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_flow(record_id, label="BENIGN", **values):
    measures = dict.fromkeys(MEASURE_COLUMNS, 1.0)
    return {
        "record_id": record_id,
        "flow_start": START_TIME,
        **measures,
        "label": label,
        **values,
    }


def make_packet(capture_id, frame_no, seconds, **values):
    ts = None if seconds is None else START_TIME + timedelta(seconds=seconds)
    return {
        "capture_id": capture_id,
        "frame_no": frame_no,
        "ts": ts,
        "arrived_at": ts or START_TIME,
        "src_ip": "192.0.2.1",
        "src_port": 40000,
        "dst_ip": "198.51.100.7",
        "dst_port": 443,
        "protocol": 6,
        "frame_bytes": 100,
        "tcp_flags": "A",
        **values,
    }


def make_request(request_id, headers=(), **values):
    header_structs = headers and [
        {"name": name, "value": value} for name, value in headers
    ]
    ts = START_TIME + timedelta(seconds=request_id)
    return {
        "request_id": request_id,
        "received_at": ts,
        "arrived_at": ts,
        "headers": header_structs,
        **values,
    }


def event(event_id, **values):
    return {
        "event_id": event_id,
        "event_ts": START_TIME,
        "event_type": "BENIGN",
        "is_attack": 1,
        "synced": False,
        **values,
    }


def version(
    version_id, tags='{"decision_threshold": "0.5"}', model_name="edge", **values
):
    id_fields = {
        "version_id": version_id,
        "model_name": model_name,
        "version_no": version_id,
        "run_id": version_id,
    }
    return {**id_fields, "created_at": START_TIME, "tags": tags, **values}


def alias(
    change_id,
    version_id,
    alias_name="champion",
    model_name="edge",
    changed_at=START_TIME,
):
    name_fields = {"model_name": model_name, "alias_name": alias_name}
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        **name_fields,
        "version_id": version_id,
    }


def make_leaf(leaf_no, value, *conditions, version_id=1):
    condition_structs = [
        dict(zip(("feature", "low", "high"), condition)) for condition in conditions
    ]
    return {
        "version_id": version_id,
        "tree_no": 0,
        "leaf_no": leaf_no,
        "conditions": condition_structs,
        "leaf_value": value,
    }


def make_packet_count_model(tags='{"decision_threshold": "0.5"}'):
    """Build the tables for a champion model that predicts an attack only for flows with two or three forward packets."""
    feature = "Total_Fwd_Packets"
    leaves = [
        make_leaf(0, -2.0, (feature, None, 2)),
        make_leaf(1, 2.0, (feature, 2, 4)),
        make_leaf(2, -1.0, (feature, 4, None)),
    ]
    return {
        "model_versions": [version(1, tags)],
        "alias_log": [alias(1, 1)],
        "model_leaves": leaves,
    }
