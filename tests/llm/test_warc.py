"""Tests for WARC reading and writing. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flowwarden.llm import jobs, jobs_sql
from flowwarden.llm.warc import read_archives, write_archives
from tests.llm.support import make_random_text, make_df
from tests.support import assert_matches_sql

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_header(content_length):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: %d\r\n\r\n"
        % content_length
    )


def record(payload):
    return make_warc_header(len(payload)) + payload + b"\r\n\r\n"


def make_uncompressed_gzip(content):
    """Return an uncompressed gzip member, so any magic bytes in the content appear verbatim."""
    return gzip.compress(content, 0)


def read_payloads(spark, folder, **options):
    return [
        row.payload
        for row in read_archives(spark, str(folder), **options)
        .orderBy("file", "offset")
        .collect()
    ]


@pytest.mark.parametrize("split_bytes", [61, 1000, 1 << 20])
def test_does_not_parse_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    payloads = [
        b"first",
        record(b"quoted") * 30,
        b"",
        b"a false record that ends where the true one does "
        + make_warc_header(4)
        + b"fake",
        make_uncompressed_gzip(record(b"quoted member")) * 10,
        b"WARC/1.0\r\n" * 50 + b"\x1f\x8b\x08" * 50 + make_warc_header(10**15),
        b"last",
    ]
    (tmp_path / "a b%.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(make_uncompressed_gzip(record(payload)) for payload in payloads)
    )
    (tmp_path / "c.warc").write_bytes(record(b"alone"))
    (tmp_path / "empty.warc").touch()
    assert read_payloads(spark, tmp_path, split_bytes=split_bytes) == [
        *payloads,
        *payloads,
        b"alone",
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_malformed_record_raises_if_strict_else_skips_rest_of_file(
    spark, tmp_path, pack
):
    valid_record = pack(record(b"whole"))
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk" + valid_record)
    assert (
        read_payloads(spark, tmp_path, split_bytes=len(valid_record), strict=False)
        == [b"whole"] * 2
    )
    with pytest.raises(
        PythonException,
        match=f"no well-formed WARC record at offset {len(valid_record)}",
    ):
        read_payloads(spark, tmp_path, split_bytes=len(valid_record))


def test_round_trips_edge_case_pages(spark, tmp_path):
    long_text = make_random_text(1, 400_000)
    rows = [
        (1, "http://a/\r\nWARC-Type: revisit", long_text),
        (2, None, long_text),
        (2, None, long_text),
        (None, "", long_text),
        (3, "http://é/" + "x" * 100_000, record(b"quoted").decode()),
        (4, "http://b/", None),
    ]
    pages = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("id", "digest", "payload", "original")}
    )
    assert (
        sum(
            row.records
            for row in write_archives(pages, str(tmp_path), compress=False).collect()
        )
        == 6
    )
    records = (
        read_archives(spark, str(tmp_path), split_bytes=1 << 20)
        .orderBy(F.col("fields")["page-id"])
        .collect()
    )
    assert [
        (row.fields.get("page-id"), row.record_type, row.target_uri, row.payload)
        for row in records
    ] == [
        (None, "revisit", "about:blank", b""),
        ("1", "revisit", "http://a/%0D%0AWARC-Type: revisit", b""),
        *[("2", "response", "about:blank", long_text.encode())] * 2,
        ("3", "response", rows[4][1], record(b"quoted")),
        ("4", "response", "http://b/", b""),
    ]
    assert records[1].fields["warc-refers-to"] == records[2].fields["warc-record-id"]
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_handles_empty_input(spark, out):
    assert (
        write_archives(make_df(spark, [], PAGE_SCHEMA), out).collect()
        == read_archives(spark, out).collect()
        == []
    )


def test_job_matches_reference_sql(spark, data_dir, tmp_path):
    texts = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        *(make_random_text(seed, 300) for seed in range(40)),
    ]
    pages = make_df(
        spark,
        [(page_id, "http://a/", texts[page_id % 44]) for page_id in range(120)],
        PAGE_SCHEMA,
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        jobs.archive_pages(spark, data_dir), jobs_sql.PAGE_RECORDS, data_dir
    )
    archived = jobs.archive_pages(spark, str(tmp_path), str(tmp_path / "crawl"))
    assert_matches_sql(archived, jobs_sql.PAGE_RECORDS, tmp_path)
    digest = hashlib.sha1(texts[3].encode()).hexdigest()
    assert archived.filter("page_id = 3").first() == (3, 1000, digest, "revisit", 91)
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "crawl").glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 120
    assert content.count(texts[4].encode()) == 1
