"""Integration tests for the event log shared by producers, export and dashboard, and for registry syncing."""

from datetime import timedelta

import pytest

from flowwarden import cli
from flowwarden.operators import aliases
from flowwarden.plans import events, serving
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.registry import Registry, RegistryError
from tests.support import (
    START_TIME,
    alias,
    event,
    make_packet,
    make_packet_count_model,
    make_request,
    make_table_df,
    version,
    write_tables,
)

ATTACK_REQUEST_BODY = '{"features": {"Total_Fwd_Packets": 2}}'


def test_gateway_export_and_dashboard_share_one_log(spark, tmp_path, out):
    tables = {
        **make_packet_count_model(),
        "security_events": [event(4, threat_probability=1.0), event(7, is_attack=0)],
        "packets": [make_packet(1, 1, 0), make_packet(1, 2, 1), make_packet(2, 1, 0)],
        "gateway_requests": [
            make_request(5, capture_id=1, received_at=START_TIME),
            make_request(6, capture_id=2),
        ],
        "predict_requests": [
            make_request(0, body=ATTACK_REQUEST_BODY),
            make_request(
                1, body=ATTACK_REQUEST_BODY, received_at=START_TIME + timedelta(days=20)
            ),
        ],
    }
    columns = [
        "log_events",
        "pending_attacks",
        "exported_events",
        "attacks",
        "synced_count",
        "feed_events",
    ]

    def run_serving_loop():
        return (
            serving.serve_export_dashboard(spark, write_tables(tmp_path, **tables), out)
            .select(columns)
            .collect()
        )

    assert run_serving_loop() == [
        (5, 3, 0, 3, 0, 2),
        (5, 0, 3, 3, 3, 2),
        (6, 1, 3, 4, 3, 3),
        (6, 0, 4, 4, 4, 3),
    ]
    tables["security_events"] += [event(8), event(20, is_attack=0)]
    assert run_serving_loop() == [(8, 1, 4, 5, 4, 3), *[(8, 0, 5, 5, 5, 3)] * 3]

    log_dir = f"{out}/event_log"
    assert sorted(
        EventLog(spark, log_dir)
        .read()
        .select("event_id", "producer", "request_id", "source_id")
        .collect()
    ) == [
        (4, None, None, 4),
        (7, None, None, 7),
        (8, "gateway", 5, None),
        (9, "rest", 0, None),
        (10, "gateway", 6, None),
        (11, "rest", 1, None),
        (20, None, None, 20),
        (21, None, None, 8),
    ]
    assert events.soc_summary(spark, "unused", 3, log_dir).select(
        "attacks", "synced_count"
    ).first() == (2, 2)
    assert (
        events.inspect_event(spark, "unused", 8, log_dir)
        .filter("field_name = 'Total_Packets'")
        .first()[-1]
        == 2
    )
    assert [row["event_id"] for row in cli.dashboard(spark, log_dir, 4)["feed"]] == [
        21,
        20,
        11,
        10,
    ]
    assert [
        row["event_id"]
        for row in cli.dashboard(spark, log_dir, event_types=["REST_API_ATTACK"])[
            "feed"
        ]
    ] == [11, 9]


def test_json_with_trailing_content_is_rejected(spark, tmp_path):
    # These synthetic bodies and tags are deliberately malformed.
    bodies = [
        '{"features":{}}]} junk }',
        '{"features":{}}],"x":[{}',
        '{"features":{}},{}',
        ' {"features":{}} ',
    ]
    data_dir = write_tables(
        tmp_path,
        predict_requests=[make_request(i, body=body) for i, body in enumerate(bodies)],
    )
    assert serving.align_request_features(spark, data_dir).select(
        "request_id"
    ).collect() == [(3,)]
    versions_df = make_table_df(
        spark, "model_versions", [version(1, '{"decision_threshold":"0.3"}]}}')]
    )
    assert aliases.get_version_thresholds(versions_df).first() == (
        1,
        "missing_threshold",
        None,
    )


def test_registry_working_copy_syncs_from_source(spark, out):
    def sync_registry(versions, changes):
        return Registry(spark, out).adopt(
            make_table_df(spark, "model_versions", versions),
            make_table_df(spark, "alias_log", changes),
        )

    versions = [version(1), version(2)]
    changes = [alias(1, 1), alias(2, 2)]
    sync_registry(versions, changes).roll_back()
    assert sync_registry(versions, changes).holder("edge") == 1

    for _ in range(2):
        registry = sync_registry([*versions, version(3)], [*changes, alias(3, 3)])
        assert (
            registry.versions.read().count(),
            registry.alias_log.read().count(),
            registry.holder("edge"),
        ) == (3, 4, 3)
    with pytest.raises(RegistryError, match="version 3 is another one"):
        sync_registry([*versions, version(3, run_id=99)], changes)
