"""Tests for file-based streaming jobs with restarts, late data, duplicates and mid-batch failures."""

import itertools
import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flowwarden.plans import (
    events_sql,
    preparation_sql,
    serving_sql,
    streams,
    traffic_sql,
)
from flowwarden.sources import exports, files
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.models import LeafStore
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import read_table
from flowwarden.streaming import feeds, minutes
from flowwarden.streaming.dashboard import LiveSummaryCard
from flowwarden.streaming.gateway import Gateway, union_streams
from flowwarden.streaming.sessions import SessionTable
from flowwarden.streaming.slots import PrefixPartitionedTable, get_partition_prefixes
from tests.support import (
    NAN,
    START_TIME,
    assert_matches_sql,
    event,
    make_flow,
    make_packet,
    make_packet_count_model,
    make_request,
    make_table_df,
    write_rows,
)


class FileStreamSource:
    """A data directory with one subdirectory per table; each delivery adds a Parquet file to the given tables."""

    def __init__(self, folder):
        self.data_dir = str(folder)
        self._numbers = itertools.count()
        self.deliver(**make_packet_count_model())

    def deliver(self, **tables):
        for name, rows in tables.items():
            temp_path = Path(self.data_dir, f"{name}.parquet", "_unfinished")
            write_rows(temp_path, name, rows)
            temp_path.rename(temp_path.with_name(f"{next(self._numbers)}.parquet"))


@pytest.fixture
def arrivals(spark, tmp_path):
    return FileStreamSource(tmp_path / "tables")


@pytest.fixture
def resumed(spark, arrivals, out, monkeypatch):
    """Return a runner that injects one failure after each distinct write and restarts the job until it completes."""

    def run(job):
        interrupted_writes = set()

        def fail_once_after(write_fn, name_arg_index):
            def write_then_fail(table, *args):
                result = write_fn(table, *args)
                if (table.path, args[name_arg_index]) not in interrupted_writes:
                    interrupted_writes.add((table.path, args[name_arg_index]))
                    raise InterruptedError("stopped by the test")
                return result

            return write_then_fail

        with monkeypatch.context() as patch:
            patch.setattr(PartTable, "_write", fail_once_after(PartTable._write, 2))
            patch.setattr(
                PrefixPartitionedTable,
                "upsert",
                fail_once_after(PrefixPartitionedTable.upsert, 1),
            )
            while True:
                try:
                    return job(spark, arrivals.data_dir, out)
                except (InterruptedError, StreamingQueryException) as exc:
                    assert "stopped by the test" in str(exc)

    return run


def test_late_packets_extend_and_merge_sessions_and_clear_alerts(
    spark, arrivals, out, resumed
):
    no_ip = dict.fromkeys(["src_ip", "src_port", "dst_ip", "dst_port", "protocol"])
    first_batch = [
        make_packet(1, 1, 100),
        make_packet(1, 2, 110),
        make_packet(1, 4, 220),
        make_packet(1, 9, 90_000),
        make_packet(2, 2, 50, **no_ip),
    ]
    arrivals.deliver(packets=first_batch)
    initial_df = streams.stream_session_verdicts(spark, arrivals.data_dir, out)
    assert initial_df.select("src_port", "packet_count").collect() == [(40000, 2)]

    arrivals.deliver(
        packets=[
            make_packet(1, 3, 160),
            first_batch[1],
            make_packet(2, 1, 10, **no_ip),
            make_packet(3, 1, None),
        ]
    )
    final_df = resumed(streams.stream_session_verdicts)
    assert final_df.select("src_port", "packet_count").collect() == [(None, 2)]
    assert_matches_sql(final_df, serving_sql.SESSION_ALERTS, arrivals.data_dir)


def test_sessions_are_independent_of_arrival_order(spark, arrivals, out):
    rows = [
        make_packet(1, i, i * i * 7919 % 6000, src_port=i % 3, frame_bytes=i)
        for i in range(400)
    ]
    for batch_index in range(4):
        arrivals.deliver(packets=rows[batch_index::4] + rows[:5])
        sessions_df = streams.stream_session_flows(spark, arrivals.data_dir, out)
        assert_matches_sql(
            sessions_df, traffic_sql.SESSION_FLOW_FEATURES, arrivals.data_dir
        )


def test_updated_verdict_keeps_its_event_id(spark, arrivals, out, resumed):
    def read_logged_events():
        events_df = EventLog(spark, f"{out}/event_log").read()
        return sorted(
            events_df.select(
                "request_id", "event_id", "status_code", "synced"
            ).collect()
        )

    arrivals.deliver(
        gateway_requests=[make_request(1, capture_id=1), make_request(2, capture_id=2)],
        packets=[make_packet(1, 1, 0)],
    )
    streams.stream_gateway_verdicts(spark, arrivals.data_dir, out)
    assert read_logged_events() == [(1, 1, 200, False)]

    arrivals.deliver(
        gateway_requests=[make_request(1, capture_id=1), make_request(3, capture_id=1)],
        packets=[
            make_packet(1, 1, 0),
            make_packet(1, 2, -90_000),
            make_packet(2, 1, 5),
        ],
    )
    assert_matches_sql(
        resumed(streams.stream_gateway_verdicts),
        serving_sql.GATEWAY_VERDICTS,
        arrivals.data_dir,
    )
    assert read_logged_events() == [
        (1, 1, 403, False),
        (2, 2, 200, False),
        (3, 3, 403, False),
    ]


def test_request_is_logged_once_across_restarts(arrivals, resumed):
    attack = make_request(1, body='{"features": {"Total_Fwd_Packets": 2}}')
    for batch in (
        [attack, attack, make_request(2, body="{")],
        [attack, make_request(0, body='{"features": {}}')],
    ):
        arrivals.deliver(predict_requests=batch)
        logged_df = resumed(streams.stream_predict_scoring)
        assert_matches_sql(
            logged_df, serving_sql.LOGGED_PREDICT_REQUESTS, arrivals.data_dir
        )


def test_training_table_is_deduplicated_across_batches(spark, arrivals, out):
    first_batch = [make_flow(1, idle_min=-0.0, idle_max=NAN), make_flow(2, None)]
    for batch in (
        first_batch,
        [make_flow(3, idle_min=0.0, idle_max=-NAN), make_flow(4, "Bot")],
    ):
        arrivals.deliver(flows=batch)
        clean_df = streams.stream_clean_flows(spark, arrivals.data_dir, out)
    assert clean_df.count() == 2
    assert_matches_sql(
        clean_df, preparation_sql.DISTINCT_CLEAN_FLOWS, arrivals.data_dir
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_soc_counters, events_sql.HOURLY_COUNTERS),
        (streams.stream_soc_summary, events_sql.SOC_SUMMARY),
    ],
    ids=["counters", "card"],
)
def test_dashboard_counts_each_event_once(arrivals, resumed, job, sql):
    recent_events = [
        event(i, event_ts=START_TIME + timedelta(minutes=i), is_attack=i % 2)
        for i in range(10, 300)
    ]
    for batch in (
        recent_events,
        [
            event(1, threat_probability=0.5),
            event(2, event_ts=None),
            event(400, is_attack=None),
        ],
    ):
        arrivals.deliver(security_events=batch)
        assert_matches_sql(resumed(job), sql, arrivals.data_dir)


def test_each_attack_is_exported_once(spark, arrivals, out, monkeypatch):
    arrivals.deliver(
        security_events=[
            event(5, flow_metrics='{"Total_Packets": 3}'),
            event(6, is_attack=0),
        ]
    )
    original_write_events = exports.write_events
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            exports,
            "write_events",
            lambda *args: original_write_events(*args) and 1 / 0,
        )
        streams.stream_attack_export(spark, arrivals.data_dir, out)
    arrivals.deliver(
        security_events=[event(1, event_ts=None, flow_metrics='{"Flow_Duration": 8}')]
    )
    exported_df = streams.stream_attack_export(spark, arrivals.data_dir, out)
    assert_matches_sql(exported_df, events_sql.EXPORT_ATTACK_EVENTS, arrivals.data_dir)

    paths_before = sorted(Path(out, "exports").rglob("*"))
    streams.stream_attack_export(spark, arrivals.data_dir, out)
    assert sorted(Path(out, "exports").rglob("*")) == paths_before


def test_file_with_old_modification_time_is_processed(spark, arrivals, out):
    arrivals.deliver(security_events=[event(2)])
    streams.stream_soc_summary(spark, arrivals.data_dir, out)
    arrivals.deliver(security_events=[event(1)])
    os.utime(
        max(Path(arrivals.data_dir, "security_events.parquet").iterdir()),
        (86_400, 86_400),
    )
    assert (
        streams.stream_soc_summary(spark, arrivals.data_dir, out).first()[
            "total_requests"
        ]
        == 2
    )


def test_polling_stream_picks_up_new_files_while_running(spark, arrivals, out):
    arrivals.deliver(security_events=[event(1)])
    card = LiveSummaryCard(spark, out)
    events_df = feeds.read_table_stream(
        spark, arrivals.data_dir, "security_events", out
    )
    query = feeds.start(
        spark,
        feeds.foreach_named_batch(events_df, card.absorb),
        out,
        every="100 milliseconds",
    )
    try:
        for expected in (1, 2):
            # Call twice: the first call may return after a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert card.read().first()["total_requests"] == expected
            arrivals.deliver(security_events=[event(expected + 1)])
    finally:
        query.stop()


@pytest.mark.parametrize("path", ["packets.parquet", "packets.parquet/only.parquet"])
def test_single_file_is_split_into_batches_and_processed_once(
    spark, tiny_dir, tmp_path, out, path
):
    (tmp_path / path).parent.mkdir(exist_ok=True)
    shutil.copy(f"{tiny_dir}/packets.parquet", tmp_path / path)
    batch_sizes = []
    for _ in range(2):
        stream_df = feeds.read_table_stream(
            spark, str(tmp_path), "packets", f"{out}/feeds"
        )
        writer = feeds.foreach_named_batch(
            stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        feeds.start(spark, writer, out).awaitTermination()
    assert len(batch_sizes) == feeds.DEFAULT_BATCH_COUNT
    assert sum(batch_sizes) == read_table(spark, tiny_dir, "packets").count()


def test_deduplication_uses_rocksdb_state_store_without_changing_session_config(
    spark, arrivals, out
):
    arrivals.deliver(flows=[make_flow(1)])
    streams.stream_clean_flows(spark, arrivals.data_dir, out)
    assert (
        "RocksDBStateStoreProvider"
        in Path(out, "checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_coarse_and_fine_partitions_are_read_together(spark, out):
    table = PrefixPartitionedTable(spark, out, ["id"], F.col("id"))
    table.upsert(spark.range(-2000, 2000).withColumn("state", F.lit("old")), "batch1")
    updates_df = spark.range(-1, 2).withColumn("state", F.lit("new"))
    table.upsert(updates_df, "batch2")
    pruned_df = table.current(
        table.revisions(
            updates_df.schema, get_partition_prefixes(updates_df, F.col("id"))
        )
    )
    assert sorted(pruned_df.filter("abs(id) < 3").collect()) == [
        (-2, "old"),
        (-1, "new"),
        (0, "new"),
        (1, "new"),
        (2, "old"),
    ]
    assert pruned_df.count() == 512
    range_scan_df = table.revisions(
        updates_df.schema,
        table.slots_from(get_partition_prefixes(updates_df, F.lit(300))),
    )
    assert range_scan_df.selectExpr("min(id)", "max(id)").first() == (256, 1999)


def test_uncommitted_batch_is_not_visible_to_readers(spark, out, monkeypatch):
    table = PrefixPartitionedTable(spark, out, ["id"], F.col("id"))
    schema = "id long, state string"
    old_df, new_df = (
        spark.range(size).withColumn("state", F.lit(state))
        for size, state in [(1, "old"), (2, "new")]
    )
    assert table.read(schema).collect() == []
    table.upsert(old_df, "batch1")
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", lambda *_: None)
        table.upsert(new_df, "batch2")
    assert table.read(schema).collect() == [(0, "old")]
    table.upsert(new_df, "batch2")
    assert sorted(table.read(schema).collect()) == [(0, "new"), (1, "new")]
    with pytest.raises(ValueError, match="already holds batch2"):
        table.upsert(old_df, "batch1")


def test_small_batch_does_not_read_unrelated_partitions(
    spark, arrivals, out, monkeypatch
):
    gateway = Gateway(spark, f"{out}/gateway")
    sessions = SessionTable(spark, f"{out}/sessions")
    model = LeafStore.open(spark, arrivals.data_dir).served()
    original_revisions = PrefixPartitionedTable.revisions
    file_counts = []

    def read_and_count_files(*args):
        df = original_revisions(*args)
        file_counts[-1] += len(df.inputFiles())
        return df

    for day in range(3):
        if day == 1:
            monkeypatch.setattr(
                PrefixPartitionedTable, "revisions", read_and_count_files
            )
            monkeypatch.delattr(PartTable, "parts")
        file_counts.append(0)
        packets_df = make_table_df(
            spark, "packets", [make_packet(day << 20, 1, day * 86_400)]
        )
        requests_df = make_table_df(
            spark, "gateway_requests", [make_request(day, capture_id=day << 20)]
        )
        gateway.absorb(union_streams(requests_df, packets_df), f"batch{day}", model)
        sessions.absorb(packets_df, f"batch{day}")
    assert file_counts[1] == file_counts[2] == 5


def test_minute_lookup_joins_only_previously_stored_packets(spark, out, monkeypatch):
    summaries = minutes.MinuteSummaries(spark, out, ["capture_id"], F.lit(0))
    join_input_counts = []
    original_lookup = minutes.lookup
    monkeypatch.setattr(
        minutes,
        "lookup",
        lambda df, *args: join_input_counts.append(df.count())
        or original_lookup(df, *args),
    )
    summaries.absorb(
        make_table_df(spark, "packets", [make_packet(1, 1, 0), make_packet(2, 1, 0)]),
        "batch1",
    )
    second_batch_df = make_table_df(
        spark,
        "packets",
        [make_packet(1, 1, 0), make_packet(1, 2, 1), make_packet(3, 1, 1)],
    )
    assert sorted(
        summaries.absorb(second_batch_df, "batch2")
        .select("capture_id", "packets")
        .collect()
    ) == [(1, 2), (3, 1)]
    assert join_input_counts == [2]


def test_write_to_single_table_partition_uses_all_tasks(spark, out):
    table = PrefixPartitionedTable(spark, out, ["id"], F.lit(0))
    table.upsert(spark.range(400, numPartitions=4), "batch1")
    assert len(table.revisions("id long").inputFiles()) == 4
    assert table.read("id long").count() == 400


def test_gateway_scans_batch_three_times(spark, arrivals, out):
    requests_df = make_table_df(
        spark, "gateway_requests", [make_request(1, capture_id=1)]
    )
    batch_df = union_streams(
        requests_df, make_table_df(spark, "packets", [make_packet(1, 1, 0)])
    )
    rows_scanned = spark.sparkContext.accumulator(0)
    instrumented_df = spark.createDataFrame(
        batch_df.rdd.map(lambda row: rows_scanned.add(1) or row), batch_df.schema
    )
    Gateway(spark, out).absorb(
        instrumented_df, "batch1", LeafStore.open(spark, arrivals.data_dir).served()
    )
    assert rows_scanned.value == 3 * batch_df.count()
