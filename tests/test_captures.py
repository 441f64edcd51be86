"""Test flow file ingestion and dataset preparation. All file content, including corrupt bytes, is synthetic."""

import json
from pathlib import Path

import pytest

from flowwarden import cli
from flowwarden.operators.validation import ValidationError
from flowwarden.plans import ingestion, ingestion_sql
from flowwarden.sources import archive, captures, datasets, listing
from flowwarden.sources.parts import PartTable
from tests.support import assert_matches_sql, records, make_table_df, write_tables

HEADER = (
    b"Flow ID, Flow Duration, Total Fwd Packets, Total Backward Packets, Total Length of Fwd Packets,"
    b" Total Length of Bwd Packets, Flow Bytes/s, Flow Packets/s, Bwd PSH Flags, Subflow Fwd Packets, Label"
)
LINES = [
    HEADER,
    b"a,10,1,1,1,1,1,1,0,1,BENIGN",
    b"b,20,2,2,2,2,2,2,0,2,Web Attack \x96 XSS",
    b"c,30,3,3,3,3,3,3,0,3,DDoS",
    b"d,3e1,3.0,3,3,3,3,3,NA,9,DDoS",
    b"e,-1,4,4,4,4,4,4,0,4,DDoS",
    b"f,50,5,5,5,5,Infinity,5,0,5,DDoS",
]


def write(folder, name, *lines, end=b"\n"):
    Path(folder).mkdir(parents=True, exist_ok=True)
    (Path(folder) / name).write_bytes(b"".join(line + end for line in lines))
    return f"{folder}/{name}"


def find_file_names(spark, source):
    return sorted(
        row["file_name"] for row in captures.find_files(spark, str(source)).collect()
    )


def test_prefers_capture_suffix_and_falls_back_to_plain_csv(spark, tmp_path):
    for name in ("b.csv", "C.CSV", "d.csv.tmp"):
        write(tmp_path, name, HEADER)
    assert find_file_names(spark, tmp_path) == ["b.csv"]
    write(tmp_path, "a.pcap_ISCX.csv", HEADER)
    assert find_file_names(spark, tmp_path) == ["a.pcap_ISCX.csv"]


def test_raises_when_directory_is_missing_or_has_no_csv_files(spark, tmp_path):
    write(tmp_path, "notes.txt", b"x")
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        find_file_names(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        find_file_names(spark, tmp_path / "absent")


def test_normalizes_column_names_and_suffixes_duplicates(spark, tmp_path):
    path = write(
        tmp_path,
        "odd [1]+%.csv",
        b'\xef\xbb\xbf Flow ID ,"a,b", Total/Fwd  Packets ,x, x,x ,X,',
        end=b"\r\n",
    )
    assert captures.read_captures(spark, path).columns == [
        "Flow_ID",
        "a,b",
        "Total_Fwd__Packets",
        "x",
        "x_duplicated_0",
        "x_duplicated_1",
        "X_",
        "_",
    ]


def test_malformed_lines_and_values_become_nulls(spark, tmp_path):
    lines = [
        b'"q, ""r""", 1.5e3 ,"ok"',
        b"NA,1d,null",
        b",0x1p3",
        b"",
        b"s,1e999, pad ,surplus",
        b"t\ru,.5,\x96",
    ]
    path = write(tmp_path, "a.csv", b"Flow ID,n,Label", *lines, end=b"\r\n")
    assert list(map(tuple, captures.read_captures(spark, path).collect())) == [
        ('q, "r"', 1500.0, "ok"),
        (None, None, None),
        (None, None, None),
        ("s", None, " pad "),
        ("t\ru", 0.5, "�"),
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 1 << 20])
def test_skips_only_header_and_empty_lines(spark, tmp_path, monkeypatch, split_bytes):
    monkeypatch.setattr(listing, "SPLIT_BYTES", split_bytes)
    (tmp_path / "a.csv").write_bytes(b"Label,n\n   \n\n\t\r\n\r\nLabel,n\n#x,1\nlast,2")
    assert sorted(captures.read_captures(spark, str(tmp_path)).collect()) == [
        ("\t", None),
        ("   ", None),
        ("#x", 1),
        ("Label", None),
        ("last", 2),
    ]


def test_reads_files_with_underscore_or_dot_prefix(spark, tmp_path):
    for index, name in enumerate(["a.csv", "_b.csv", ".c.csv"]):
        write(tmp_path, name, b"n", b"%d" % index)
    assert sorted(captures.read_captures(spark, str(tmp_path)).collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_all_unknown_labels_are_reported(spark, tmp_path, out):
    path = write(
        tmp_path,
        "a.csv",
        *LINES,
        *[b"z,1,1,1,1,1,1,1,0,1,Worm-%d" % index for index in range(70)],
    )
    with pytest.raises(ValidationError, match="70 unknown labels") as exc_info:
        datasets.prepare(spark, path, out)
    assert exc_info.value.offenders.count() == 70


def test_unions_files_by_column_name(spark, tmp_path):
    paths = [
        write(tmp_path, "a.csv", b"x,y", b"1,2"),
        write(tmp_path, "b.txt", b"z,x", b"3,4"),
    ]
    rows = sorted(
        records(captures.read_captures(spark, paths)), key=lambda row: row["x"]
    )
    assert rows == [{"x": 1, "y": 2, "z": None}, {"x": 4, "y": None, "z": 3}]


def test_prepare_cleans_caches_and_can_be_forced(spark, tmp_path, out):
    raw_dir = str(tmp_path / "raw")
    write(raw_dir, "monday.pcap_ISCX.csv", *LINES)
    assert datasets.prepare(spark, raw_dir, out) == datasets.Prepared(
        "success", 3, 9, 2, 1
    )
    assert {"Flow_ID", "Bwd_PSH_Flags", "Subflow_Fwd_Packets"}.isdisjoint(
        PartTable(spark, out).read().columns
    )

    write(
        raw_dir, "tuesday.pcap_ISCX.csv", HEADER, LINES[1], b"g,70,7,7,7,7,7,7,0,7,Bot"
    )
    assert datasets.prepare(spark, raw_dir, out) == datasets.Prepared(
        "cached", 3, 9, 2, 1
    )
    assert datasets.prepare(spark, raw_dir, out, force=True) == datasets.Prepared(
        "success", 4, 9, 3, 1
    )
    bot_row = datasets.read_clean(spark, out).filter("label = 'Bot'").first()
    assert (
        len(bot_row["features"]),
        bot_row["features"][:4],
        bot_row["is_attack"],
    ) == (64, [0, 6, 70, 7], 1)


def test_partial_output_is_not_treated_as_cached(spark, tmp_path, out, capsys):
    write(tmp_path / "raw", "a.csv", *LINES)
    write(f"{out}/000000001-replace--0123abcd", "part-00000.snappy.parquet", b"cut off")
    cli.main(["prepare", "--raw", str(tmp_path / "raw"), "--output", out], spark)
    assert json.loads(capsys.readouterr().out)["status"] == "success"


@pytest.mark.parametrize(
    ("lines", "status"),
    [
        ([HEADER.replace(b"Label", b"label")], "missing_label"),
        ([HEADER.replace(b"Flow Duration", b"Span")], "missing_columns"),
        ([*LINES, b"z,NA,1,1,1,1,1,1,0,1,Made-Up-Worm"], "unknown_label"),
    ],
)
def test_invalid_files_produce_no_output(spark, tmp_path, out, lines, status):
    with pytest.raises(ValidationError) as exc_info:
        datasets.prepare(spark, write(tmp_path, "a.csv", *lines), out)
    assert exc_info.value.status == status
    assert not Path(out).exists()


def make_archive_rows(folder, file_name, lines):
    return [
        {
            "folder": folder,
            "file_name": file_name,
            "line_no": 10 * index,
            "content": line,
        }
        for index, line in reversed(list(enumerate(lines)))
    ]


def test_restored_files_match_archived_bytes(spark, out):
    lines = [b"\xef\xbb\xbfa,b\r", b"", b"\x96\xff"]
    (restored,) = archive.restore_files(
        make_table_df(
            spark, "capture_lines", make_archive_rows("site", "a.csv", lines)
        ),
        out,
    ).collect()
    assert (restored["folder"], restored["file_name"]) == ("site", "a.csv")
    assert (
        Path(restored["path"].removeprefix("file:")).read_bytes()
        == b"\n".join(lines) + b"\n"
    )


def test_validates_headers_without_restoring_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(archive, "restore_files")
    headers = {
        "a.csv": HEADER,
        "b.csv": b"Label,Flow Duration,Flow Bytes/s",
        "c.csv": HEADER[:-7],
        "d.txt": b"",
    }
    lines = [
        row
        for name, header in headers.items()
        for row in make_archive_rows("site", name, [header, HEADER])
    ]
    result_df = ingestion.check_required_columns(
        spark, write_tables(tmp_path, capture_lines=lines)
    ).drop("folder")
    missing_columns = (
        "Total_Fwd_Packets,Total_Backward_Packets,Total_Length_of_Fwd_Packets,Total_Length_of_Bwd_Packets,"
        "Flow_Packets_s"
    )
    assert sorted(result_df.collect()) == [
        ("a.csv", 11, "", "ok"),
        ("b.csv", 3, missing_columns, "missing_columns"),
        ("c.csv", 10, "Label", "missing_label"),
    ]


def test_preserves_archived_names_with_special_characters(spark, tmp_path):
    names = [
        ("..", "../up.csv"),
        ("a=b", "_hidden.csv"),
        ("", "x: [1]*%+ü.csv"),
        ("_x", ".csv"),
    ]
    data_dir = write_tables(
        tmp_path,
        capture_lines=[
            row for name in names for row in make_archive_rows(*name, LINES)
        ],
    )
    discovered_files = ingestion.discover_capture_files(spark, data_dir).collect()
    assert sorted(map(tuple, discovered_files)) == sorted(
        (*name, True, 1, len(LINES)) for name in names
    )
    counts_df = (
        ingestion.ingest_capture_files(spark, data_dir)
        .groupBy("folder", "file_name")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (*name, len(LINES) - 1) for name in names
    )


@pytest.mark.parametrize(
    "name",
    [
        "discover_capture_files",
        "check_required_columns",
        "ingest_capture_files",
        "prepare_flow_dataset",
    ],
)
def test_chunked_restore_does_not_change_results(spark, tiny_dir, monkeypatch, name):
    monkeypatch.setattr(archive, "LINES_PER_PIECE", 6)
    assert_matches_sql(
        getattr(ingestion, name)(spark, tiny_dir),
        getattr(ingestion_sql, name.upper()),
        tiny_dir,
    )
