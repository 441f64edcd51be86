"""Tests for PartTable, JSON file I/O and the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from flowwarden.sources import files, workspace
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import collect_bounded


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def make_key_value_df(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t (k, v)")


def test_reading_empty_table_requires_schema(spark, out):
    assert read_sorted_rows(PartTable(spark, out, "k int")) == []
    with pytest.raises(FileNotFoundError):
        PartTable(spark, out).read()


def test_named_append_is_idempotent(spark, out):
    table = PartTable(spark, f"{out}/odd [name]")
    table.append(make_key_value_df(spark, (1, "a")), "first")
    table.append(make_key_value_df(spark, (2, "b")), "first")
    table.append(make_key_value_df(spark, (3, "c")))
    assert read_sorted_rows(table) == [(1, "a"), (3, "c")]
    parquet_path = next(Path(out).rglob("*.parquet"))
    assert (
        pq.ParquetFile(parquet_path).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_failed_write_is_not_committed_and_can_be_retried(spark, out):
    table = PartTable(spark, out)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(4).selectExpr("IF(id = 3, raise_error('stopped'), id) AS id"),
            "load",
        )
    assert not table.exists()
    table.append(spark.range(2), "load")
    assert read_sorted_rows(table) == [(0,), (1,)]


def test_upsert_replace_and_compact(spark, out):
    table = PartTable(spark, out, key=["k"])
    table.append(make_key_value_df(spark, (1, "a"), (2, "b")))
    table.upsert(make_key_value_df(spark, (2, "B"), (3, "c")))
    assert read_sorted_rows(table) == [(1, "a"), (2, "B"), (3, "c")]
    table.compact(beyond_parts=1)
    assert read_sorted_rows(table) == [(1, "a"), (2, "B"), (3, "c")]
    assert table.revisions().count() == 3
    table.replace(make_key_value_df(spark, (9, "z")))
    assert read_sorted_rows(table) == [(9, "z")]


def test_write_json_overwrites_entire_file(spark, out):
    files.write_json(
        spark, f"{out}/report.json", {"text": "a much longer first version"}
    )
    files.write_json(spark, f"{out}/report.json", {"text": "ü"})
    assert files.read_json(spark, f"{out}/report.json") == {"text": "ü"}


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.stage(spark.range(3)).inputFiles()
    )
    assert workspace.resolve_output_folder(spark, "job").startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
