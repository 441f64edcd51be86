"""Test event JSON parsing, the dashboard and CSV export. All malicious-looking input is synthetic."""

import csv
import json
from pathlib import Path

import pytest

from flowwarden.functions.clock import utc_now
from flowwarden.operators import dashboard
from flowwarden.plans import events
from flowwarden.sources import exports
from flowwarden.sources.event_log import EventLog
from tests.support import (
    INF,
    NAN,
    START_TIME,
    event,
    records,
    make_table_df,
    write_tables,
)


def read_csv_rows(folder):
    rows = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_event_ids(folder):
    return [int(row["event_id"]) for row in read_csv_rows(folder)]


def read_latest_export_ids(spark, root):
    return sorted(
        int(row["event_id"])
        for row in exports.get_latest_export_table(spark, root).read().collect()
    )


@pytest.fixture
def log_of(spark, tmp_path):
    return lambda *rows: EventLog(spark, str(tmp_path / "log")).adopt(
        make_table_df(spark, "security_events", rows)
    )


def test_only_json_objects_are_flattened(spark):
    documents = [
        None,
        "",
        "null",
        "[]",
        '"x"',
        '[{"a": 1}]',
        '{"a": 1} x',
        '{"a": NaN}',
        "{}",
    ]
    documents += [
        '{"a":1}]} junk }',
        '{"a":1}]}} junk }',
        '{"a":1}],"x":[{}',
        '{}]},"wrapper":{"x":[{"a":1}',
    ]
    documents.append(
        '{"a": 1, "a": 2e0, "A": "3", "b": null, "c": {"x": 1, "x": 2}, "d": true, "q\\"\\u00e9": -4}'
    )
    df = make_table_df(
        spark,
        "security_events",
        [event(i, flow_metrics=text) for i, text in enumerate(documents)],
    )
    assert sorted(dashboard.flow_metric_rows(df).drop("event_id").collect()) == [
        ("flow_A", None),
        ("flow_a", 2),
        ("flow_b", None),
        ("flow_c", None),
        ("flow_d", None),
        ('flow_q"é', -4),
    ]


def test_inspects_event_by_id_with_long_header_value(spark, tmp_path):
    long_text = "\\n" * 20_000
    rows = [
        event(1, headers=f'{{"cookie": "{long_text}"}}', flow_metrics='{"n": 5}'),
        event(2, headers='{"a": "b"}'),
    ]
    assert sorted(
        events.inspect_event(
            spark, write_tables(tmp_path, security_events=rows), 1
        ).collect()
    ) == [
        (1, "flow_metrics", "n", None, 5),
        (1, "headers", "cookie", "\n" * 20_000, None),
    ]


def test_summary_card_uses_highest_ids_and_skips_non_finite_probabilities(spark):
    rows = [
        event(1, threat_probability=0.9),
        event(2, threat_probability=NAN, is_attack=None),
        event(3, threat_probability=INF, synced=True),
        event(4, threat_probability=0.25, is_attack=0),
        event(9, is_attack=0, synced=None),
    ]
    assert dashboard.latest_summary_card(
        make_table_df(spark, "security_events", rows), 4
    ).first() == (4, 1, 3, 25, 0.25, 1)


def test_export_round_trips_special_characters(spark, log_of, out):
    texts = [' a,"b" ', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf\r"]
    texts += ["NA", "null", "测试 🐛", " ", '"', '""', "#", ""]
    timestamp = START_TIME.replace(microsecond=123456)
    log = log_of(
        *[
            event(i, user_agent=text, headers=text, event_ts=timestamp)
            for i, text in enumerate(texts)
        ]
    )
    export = exports.export_pending_events(log, out)
    exported_df = (
        exports.read_exports(spark, [export])
        .orderBy("event_id")
        .select("user_agent", "headers", "event_ts")
    )
    assert exported_df.collect() == [
        (text or None, text or None, timestamp) for text in texts
    ]
    assert [row["user_agent"] for row in read_csv_rows(export.folder)] == texts


def test_export_is_date_partitioned_and_sorted_with_one_column_per_key(
    spark, log_of, out
):
    metrics_json = '{"total_packets": 1, "Total_Packets": 2, "a.b`,": 3}'
    log = log_of(
        event(7, flow_metrics=metrics_json),
        event(3),
        event(5, synced=None),
        event(6, is_attack=0),
    )
    date_paths = {f"{utc_now():%Y/%m/%d}"}
    export = exports.export_pending_events(log, out)
    assert str(Path(export.folder).parent.relative_to(out)) in date_paths | {
        f"{utc_now():%Y/%m/%d}"
    }
    assert read_event_ids(export.folder) == read_latest_export_ids(spark, out) == [3, 7]
    assert list(read_csv_rows(export.folder)[1].items())[-3:] == [
        ("flow_Total_Packets", "2.0"),
        ("flow_a.b`,", "3.0"),
        ("flow_total_packets_", "1.0"),
    ]
    assert dict(log.read().select("event_id", "synced").collect()) == {
        3: True,
        5: None,
        6: False,
        7: True,
    }


def test_export_supports_thousands_of_metric_columns(spark, log_of, out):
    metrics_json = json.dumps(
        {"Total_Packets": 7, **{f"key{i}": i for i in range(2099)}}
    )
    export = exports.export_pending_events(
        log_of(event(1, flow_metrics=metrics_json)), out
    )
    (row,) = read_csv_rows(export.folder)
    assert (sum(name.startswith("flow_") for name in row), row["flow_key2098"]) == (
        2100,
        "2098.0",
    )
    assert exports.read_exports(spark, [export]).first()["flow_total_packets"] == 7


def test_export_preserves_strings_booleans_arrays_and_nested_values(spark, log_of, out):
    nested = {
        "tls": {"cipher": {"name": "s", "bits": 128}, "seen": True},
        "none": {},
        "gap": None,
    }
    metrics_json = json.dumps(
        {"note": "abc", "hops": ["s", 1, {"k": 'a"'}], "Total_Packets": "3", **nested}
    )
    export = exports.export_pending_events(
        log_of(event(1, flow_metrics=metrics_json)), out
    )
    assert {
        name[5:]: value
        for name, value in read_csv_rows(export.folder)[0].items()
        if name.startswith("flow_")
    } == {
        "note": "abc",
        "hops": '["s",1,{"k":"a\\""}]',
        "Total_Packets": '"3"',
        "tls.cipher.name": "s",
        "tls.cipher.bits": "128.0",
        "tls.seen": "true",
        "none": "{}",
        "gap": "",
    }
    assert exports.read_exports(spark, [export]).first()["flow_total_packets"] is None


def test_incremental_export_includes_only_new_events(spark, tmp_path, out):
    for event_ids, expected in [([5], [5]), ([5], []), ([2, 5, 9], [2, 9])]:
        data_dir = write_tables(tmp_path, security_events=list(map(event, event_ids)))
        assert (
            sorted(
                row["event_id"]
                for row in records(events.export_attack_events(spark, data_dir, out))
            )
            == expected
        )


def test_export_is_noop_without_pending_events(log_of, out):
    log = log_of(event(1))
    exports.export_pending_events(log, out)
    paths_before = sorted(Path(out).rglob("*"))
    assert exports.export_pending_events(log, out) == exports.Export()
    assert sorted(Path(out).rglob("*")) == paths_before


def test_failure_before_mark_synced_does_not_lose_or_duplicate_events(
    spark, log_of, out, monkeypatch
):
    log = log_of(event(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(log, "mark_synced", lambda *_: 1 / 0)
        exports.export_pending_events(log, out)
    exports.export_pending_events(
        log.adopt(make_table_df(spark, "security_events", [event(2)])), out
    )
    exported_df = exports.read_exports(
        spark, exports.list_completed_exports(spark, out)
    )
    assert sorted(row["event_id"] for row in records(exported_df)) == [1, 2]


def test_log_recreated_at_same_path_ignores_previous_exports(log_of, out):
    old_log = log_of(event(1, user_agent="old"))
    exports.export_pending_events(old_log, out)
    Path(old_log.path).rename(f"{old_log.path}-archived")
    export = exports.export_pending_events(log_of(event(1, user_agent="new")), out)
    assert [row["user_agent"] for row in read_csv_rows(export.folder)] == ["new"]


def test_successive_runs_write_separate_exports(spark, tmp_path, out):
    rows = [event(5), event(2, event_ts=None), event(8, synced=True)]
    synced_df = events.mark_events_synced(
        spark, write_tables(tmp_path, security_events=rows), out
    )
    assert sorted(synced_df.collect()) == [(2, True, 2), (5, True, 1), (8, True, None)]
    assert [
        read_event_ids(run.folder)
        for run in exports.list_completed_exports(spark, f"{out}/exports")
    ] == [[5], [2]]
    assert read_latest_export_ids(spark, f"{out}/exports") == [2]


def test_run_number_is_preserved_after_empty_first_run(spark, tmp_path):
    data_dir = write_tables(tmp_path, security_events=[event(2, event_ts=None)])
    assert events.mark_events_synced(spark, data_dir).collect() == [(2, True, 2)]
