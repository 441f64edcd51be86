"""Tests for flow aggregation and PCAP decoding. All frames and corrupt files are synthetic."""

import json
import random
import socket
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowwarden.operators import packets
from flowwarden.plans import serving, serving_sql, traffic, traffic_sql
from flowwarden.schema import BASE_COLUMNS, BASE_FEATURES
from flowwarden.sources import pcap
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_packet,
    make_packet_count_model,
    records,
    run_sql,
    make_table_df,
    write_tables,
)


def extract_flow_features(spark, rows):
    return dict(
        zip(
            BASE_COLUMNS,
            packets.capture_flows(make_table_df(spark, "packets", rows)).first()[
                "features"
            ],
        )
    )


def test_flow_features_match_hand_computed_values(spark):
    duplicate = make_packet(1, 1, 1, frame_bytes=300, tcp_flags="PA", dst_port=9)
    rows = [
        make_packet(1, 2, 0, tcp_flags="S"),
        duplicate,
        duplicate,
        make_packet(1, 3, 4, frame_bytes=200),
        make_packet(1, 4, None),
    ]
    actual = extract_flow_features(spark, rows)
    expected = {
        "destination_port": 443,
        "flow_duration": 4e6,
        "total_fwd_packets": 3,
        "packet_length_variance": 20000 / 3,
        "flow_iat_mean": 2e6,
        "flow_iat_std": 1e6,
        "fwd_iat_min": 1e6,
        "flow_bytes_s": 600 / 4.00001,
        "ack_flag_count": 2,
        "fwd_psh_flags": 1,
        "fwd_header_length": 96,
        "total_backward_packets": 0,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_single_non_ip_packet_uses_defaults(spark):
    actual = extract_flow_features(
        spark, [make_packet(1, 1, 0, dst_port=None, protocol=None, tcp_flags=None)]
    )
    names = (
        "destination_port",
        "protocol",
        "flow_duration",
        "flow_iat_max",
        "flow_iat_std",
    )
    assert [actual[name] for name in names] == [80, 6, 100, 100, 0]


def test_periodic_beacon_has_exactly_zero_stddev(spark, either_blocking):
    actual = extract_flow_features(
        spark, [make_packet(1, i, i * 3600.000001) for i in range(500)]
    )
    assert (actual["flow_iat_std"], actual["packet_length_std"]) == (0, 0)


def test_sessions_split_only_on_gaps_over_one_minute(spark):
    rows = [
        make_packet(i, 1, seconds, src_ip=None)
        for i, seconds in enumerate([0, 60, 120.000001])
    ]
    sessions = records(packets.session_flows(make_table_df(spark, "packets", rows)))
    assert sorted(session["features"][3] for session in sessions) == [1, 2]


@pytest.mark.parametrize(
    "name",
    [
        "packet_inter_arrival",
        "capture_flow_features",
        "session_flow_features",
        "two_way_flow_features",
    ],
)
def test_matches_sql_with_skew_and_timestamp_ties_across_dst(
    spark, tmp_path, name, either_blocking
):
    rng = random.Random(2)
    dst_change_seconds = 6 * 86400 + 2 * 3600
    rows = [
        make_packet(
            rng.choice([1, 1, rng.randrange(50)]),
            i,
            dst_change_seconds + rng.choice([0, 0, rng.randrange(-9000, 9000)]),
            src_port=rng.choice([1, 2, None]),
            frame_bytes=rng.choice([None, 60, 1500]),
        )
        for i in range(3000)
    ]
    data_dir = write_tables(
        tmp_path, packets=rows + rows[:500] + [make_packet(1, -1, 0)] * 1500
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert_matches_sql(
        getattr(traffic, name)(session, data_dir),
        getattr(traffic_sql, name.upper()),
        data_dir,
    )


def build_ethernet_frame(protocol=6, options=0, fragment=0, flags=0x12):
    addresses = socket.inet_aton("192.0.2.1") + socket.inet_aton("198.51.100.200")
    ip_header = (
        struct.pack(">B5xHxB2x", 0x45 + options, fragment, protocol)
        + addresses
        + bytes(4 * options)
    )
    return (
        bytes(12) + b"\x08\x00" + ip_header + struct.pack(">HH9xB6x", 65000, 443, flags)
    )


def build_pcap(*frames, order="<", times=()):
    header = struct.pack(f"{order}IHH8xII", 0xA1B2C3D4, 2, 4, 65535, 1)
    return header + b"".join(
        struct.pack(f"{order}IIII", 1_700_000_000, micros, len(frame), 9999) + frame
        for micros, frame in zip(times or range(len(frames)), frames)
    )


def make_pcap_file_rows(*contents):
    return [
        {"file_id": i, "file_name": f"{i}.pcap", "content": content}
        for i, content in enumerate(contents)
    ]


@pytest.mark.parametrize("order", "<>")
def test_decodes_only_complete_headers(spark, order):
    cases = [
        (build_ethernet_frame(), ("198.51.100.200", 6, 65000, "SA")),
        (
            build_ethernet_frame(options=10, flags=0xFF, fragment=0x4000),
            ("198.51.100.200", 6, 65000, "FSRPAUEC"),
        ),
        (build_ethernet_frame(flags=0), ("198.51.100.200", 6, 65000, "")),
        (build_ethernet_frame(17)[:42], ("198.51.100.200", 17, 65000, None)),
        (build_ethernet_frame(1), ("198.51.100.200", 1, None, None)),
        (build_ethernet_frame(fragment=3), ("198.51.100.200", 6, None, None)),
        (build_ethernet_frame()[:53], ("198.51.100.200", 6, None, None)),
        (build_ethernet_frame(options=2)[:40], (None, None, None, None)),
        (
            build_ethernet_frame().replace(b"\x08\x00", b"\x08\x06", 1),
            (None, None, None, None),
        ),
        (b"", (None, None, None, None)),
    ]
    content = build_pcap(
        *[frame for frame, _ in cases], build_ethernet_frame(), order=order
    )[:-1]
    decoded_df = pcap.decode(
        make_table_df(
            spark,
            "pcap_files",
            make_pcap_file_rows(content, b"", b"no capture at all, just some text"),
        )
    )
    actual_df = decoded_df.orderBy("frame_no").select(
        "frame_bytes", "dst_ip", "protocol", "src_port", "tcp_flags"
    )
    assert actual_df.collect() == [(len(frame), *fields) for frame, fields in cases]


def decode_packets_sequentially(file_id, content):
    order = {b"\xa1\xb2\xc3\xd4": ">", b"\xd4\xc3\xb2\xa1": "<"}.get(content[:4])
    remaining = content[24:] if order else b""
    rows = []
    while (
        len(remaining) >= 16
        and len(remaining)
        >= 16 + (header := struct.unpack(f"{order}IIII", remaining[:16]))[2]
    ):
        frame = remaining[16 : 16 + header[2]]
        remaining = remaining[16 + header[2] :]
        row = {
            "file_id": file_id,
            "frame_no": len(rows) + 1,
            "ts": datetime(1970, 1, 1) + timedelta(0, *header[:2]),
        }
        row |= dict.fromkeys(["src_ip", "src_port", "dst_ip", "dst_port", "protocol"])
        row |= {"frame_bytes": len(frame), "tcp_flags": None}
        if frame[12:14] == b"\x08\x00":
            row.update(
                src_ip=socket.inet_ntoa(frame[26:30]),
                dst_ip=socket.inet_ntoa(frame[30:34]),
                protocol=frame[23],
            )
            ip_payload = frame[14 + 4 * (frame[14] & 15) :]
            if frame[23] in (6, 17):
                row["src_port"], row["dst_port"] = struct.unpack(">HH", ip_payload[:4])
            if frame[23] == 6:
                row["tcp_flags"] = "".join(
                    flag
                    for bit, flag in enumerate("FSRPAUEC")
                    if ip_payload[13] >> bit & 1
                )
        rows.append(row)
    return rows


@pytest.fixture(scope="module")
def stored_packets(data_dir):
    captures = pq.read_table(f"{data_dir}/pcap_files.parquet").to_pylist()
    return [
        row
        for capture in captures
        for row in decode_packets_sequentially(capture["file_id"], capture["content"])
    ]


def test_pcap_decoding_matches_sequential_decoder(spark, data_dir, stored_packets):
    assert_same_rows(
        records(traffic.decode_pcap_packets(spark, data_dir)), stored_packets
    )


def test_pcap_scores_match_sql_flow_scores(spark, data_dir, tmp_path, stored_packets):
    packets_dir = write_tables(
        tmp_path / "a",
        packets=[{**row, "capture_id": row["file_id"]} for row in stored_packets],
    )
    flows = run_sql(
        traffic_sql.unidirectional_flows_sql("packets", "capture_id", "frame_no", 0),
        packets_dir,
    ).to_pylist()
    flows = [
        {"record_id": flow["capture_id"], **dict(zip(BASE_COLUMNS, flow["features"]))}
        for flow in flows
    ]
    model = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in make_packet_count_model()
    }
    scored_df = serving.score_pcap_files(spark, data_dir).filter("status = 'ok'")
    actual_df = scored_df.selectExpr(
        "file_id AS record_id", "version_id", "probability", "prediction"
    )
    assert_matches_sql(
        actual_df,
        serving_sql.SCORE_FLOWS,
        write_tables(tmp_path / "b", flows=flows, **model),
    )


def test_pcap_scoring_reports_every_file_and_preserves_frame_order(
    spark, tmp_path, out
):
    files = make_pcap_file_rows(
        build_pcap()[:23],
        build_pcap(),
        build_pcap(build_ethernet_frame()),
        build_pcap(build_ethernet_frame(), build_ethernet_frame(), times=[30, 20]),
    )
    data_dir = write_tables(tmp_path, pcap_files=files, **make_packet_count_model())
    assert sorted(serving.score_pcap_files(spark, data_dir, out).collect()) == [
        (0, "unreadable", *[None] * 7),
        (1, "empty", *[None] * 7),
        (2, "ok", 443, 0, 1, 54 / 1e-5, 1, 0.1192, 0),
        (3, "ok", 443, -10, 2, float("inf"), 1, 0.8808, 1),
    ]
    bodies = [
        json.loads(line)
        for path in Path(out).rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    assert [tuple(body["features"]) for body in bodies] == [BASE_FEATURES] * 2


def test_pcap_scoring_reads_from_capture_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", **make_packet_count_model())
    (tmp_path / "sniffer" / "sensor").mkdir(parents=True)
    (tmp_path / "sniffer" / "sensor" / "a +%ü.pcap").write_bytes(
        build_pcap(build_ethernet_frame(), build_ethernet_frame())
    )
    (tmp_path / "sniffer" / "nothing.pcap").write_bytes(b"")
    scored_df = serving.score_pcap_files(
        spark, data_dir, capture_dir=str(tmp_path / "sniffer")
    )
    actual_df = scored_df.select("status", "total_fwd_packets", "prediction")
    assert sorted(actual_df.collect()) == [("ok", 2, 1), ("unreadable", None, None)]
