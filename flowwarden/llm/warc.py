"""Write pages as WARC archives with revisit records, and read archives in parallel without an index.

A task that starts in the middle of an archive cannot trust an apparent record boundary, because a payload may
embed an entire archive. Tasks therefore report every candidate record with the offset of its successor, and only
candidates reachable through the successor chain from the start of the file are read.
"""

import base64
import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowwarden.llm import warc_format
from flowwarden.llm.bloom import BloomFilter
from flowwarden.llm.splits import SPLIT_BYTES, FileSplits
from flowwarden.operators.joins import salted_lookup
from flowwarden.sources import files
from flowwarden.sources.listing import opened
from flowwarden.sources.workspace import stage

MIN_REVISIT_BYTES = 1000
# Standard WARC profile for a revisit record that omits a payload identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The Base32 alphabet (RFC 4648) used for WARC digests, and the corresponding radix-32 digits used by Spark's conv.
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RADIX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BATCH_BYTES = 4 << 20
_NODE_KEYS = ["file", "offset"]
_SPLIT_KEYS = ["file", "start"]
_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["file_bytes", "start", "stop"], pa.int64()),
        **dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64())),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(page_id: object, digest: bytes, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest.hex()} {date}')}>"


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"], date) if is_revisit else None
        ),
        "Page-ID": page["id"],
        "Refers-To-Page-ID": page["original"],
        "Content-Type": "application/http; msgtype=response",
    }
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return warc_format.encode(
        fields,
        header % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
        compress,
    )


def _write(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file, then rename it so that a retry replaces any earlier attempt."""
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_name = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    filesystem, output_dir = files.resolve_worker_path(folder)
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
        for record_count, page in enumerate(chain([first_page], pages), 1):
            stream.write(_encode_page_record(page, date, compress))
    filesystem.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> DataFrame:
    """Write one record per page to a new or empty folder; return each ``file`` and its number of ``records``.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a response record and the
    others as revisit records that reference it. IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID``
    fields. Only pages with a potentially duplicate payload are shuffled.

    A null or empty URL is written as ``about:blank``. Duplicate rows each produce a record of the same type. A
    page with a null ID has no ``Page-ID`` and is never referenced. Other columns are ignored, and an empty
    DataFrame produces no files.
    """
    folder = files.make_new_folder(pages_df.sparkSession, folder)
    payloads_df = pages_df.select(
        F.col(id_column).alias("id"),
        F.make_valid_utf8(url_column).alias("url"),
        F.coalesce(html_column, F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    originals_df = stage(
        payloads_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    flagged_df = BloomFilter(originals_df, "digest").mark(
        payloads_df, "digest", "repeated"
    )
    resolved_df = salted_lookup(
        flagged_df.where("repeated"), originals_df, ["digest"], "left", spread_by=["id"]
    )
    records_df = (
        flagged_df.where("NOT repeated")
        .unionByName(resolved_df, allowMissingColumns=True)
        .selectExpr(
            "id", "url", "payload", "digest", "nullif(original, id) AS original"
        )
    )
    write_partition = partial(
        _write,
        folder=folder,
        date=f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        compress=compress,
    )
    return stage(records_df.mapInArrow(write_partition, "file string, records long"))


def _find_magic_offsets(stream: BinaryIO, start: int, stop: int) -> Iterator[int]:
    stream.seek(0)
    is_gzipped = stream.read(len(warc_format.GZIP_MAGIC)) == warc_format.GZIP_MAGIC
    magic = warc_format.GZIP_MAGIC if is_gzipped else warc_format.PLAIN_MAGIC
    stream.seek(start)
    content = stream.read(stop - start + len(magic) - 1)
    position = -1
    while (position := content.find(magic, position + 1)) >= 0:
        yield start + position


def _follow_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Follow the successor chains among a split's candidates using pointer jumping.

    Returns the exit offset of each candidate's chain and a mask of the candidates reachable from offset ``entry``.
    """
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return successors[pointers], reachable


def _find_candidates(splits: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each split for candidate records and yield their start, successor and chain exit offsets."""
    for split in (split for batch in splits for split in batch.to_pylist()):
        with opened(split["file"]) as stream:
            edges = [
                (offset, record.successor)
                for offset in _find_magic_offsets(stream, split["start"], split["stop"])
                if (
                    record := warc_format.read_record(
                        stream, offset, split["file_bytes"], with_block=False
                    )
                )
            ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": _follow_chains(offsets, successors)[0],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], _CANDIDATE_SCHEMA)


def _find_split_entry_offsets(
    candidates_df: DataFrame, max_splits_per_file: int
) -> DataFrame:
    """Return the ``offset`` of the first top-level record in every split in which one starts.

    Only file starts and offsets at which a chain enters a split are considered. After k iterations, each pointer
    skips 2^k splits and the first 2^k entry offsets of the top-level chain are known.
    """
    reachable_df = candidates_df.where("start = 0").selectExpr(
        "file", "start AS offset"
    )
    chains_df = candidates_df.selectExpr(
        "file", "stop", "inline(arrays_zip(offsets, exits)) AS (offset, jump)"
    )
    exits_df = chains_df.where("jump >= stop").drop("stop")
    pointers_df = exits_df.join(
        reachable_df.union(exits_df.select("file", "jump")).distinct(),
        _NODE_KEYS,
        "left_semi",
    )
    for _ in range(math.ceil(math.log2(max_splits_per_file))):
        pointers_df = stage(pointers_df)
        reachable_df = stage(
            reachable_df.union(
                pointers_df.join(reachable_df, _NODE_KEYS).select("file", "jump")
            )
        )
        next_hop_df = pointers_df.selectExpr(
            "file", "offset AS jump", "jump AS further"
        )
        pointers_df = pointers_df.join(next_hop_df, ["file", "jump"]).selectExpr(
            "file", "offset", "further AS jump"
        )
    return reachable_df


def _reachable_offsets(split: dict, strict: bool) -> list[int]:
    offsets = np.array(split["offsets"], np.int64)
    successors = np.array(split["successors"], np.int64)
    exit_offsets, reachable = _follow_chains(offsets, successors, split["offset"])
    if (
        strict
        and (end_offset := exit_offsets[reachable].max(initial=split["offset"]))
        < split["stop"]
    ):
        raise ValueError(
            f"{split['file']} has no well-formed WARC record at offset {end_offset}"
        )
    return offsets[reachable].tolist()


def _read_splits(
    splits: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in splits for split in batch.to_pylist()):
        rows, buffered_bytes = [], 0
        with opened(split["file"]) as stream:
            for offset in _reachable_offsets(split, strict):
                record = warc_format.read_record(stream, offset, split["file_bytes"])
                type_and_uri = record.fields.get("warc-type"), record.fields.get(
                    "warc-target-uri"
                )
                rows.append(
                    (
                        split["file"],
                        offset,
                        *type_and_uri,
                        record.fields,
                        *warc_format.split_http(record),
                    )
                )
                if (
                    buffered_bytes := buffered_bytes + len(record.block)
                ) >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.{warc,warc.gz}",
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the archives under a folder, either uncompressed or gzipped per record, into one row per record.

    Returns ``file``, ``offset``, ``record_type``, ``target_uri``, all header ``fields`` with lowercase names,
    ``http_head`` and ``payload``. Files of any size are read in splits of ``split_bytes``, and a record may span
    multiple splits. Records embedded in a payload remain part of that payload. Payloads are never shuffled.

    If a corrupt or truncated file breaks the record chain, the job fails and reports the file and offset. With
    ``strict=False``, the records before that offset are returned instead. Empty files and folders produce no rows.
    """
    splits = FileSplits(spark, folder, pattern, split_bytes)
    candidates_df = stage(
        splits.ranges().mapInArrow(
            _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    entries_df = _find_split_entry_offsets(candidates_df, splits.most_per_file)
    splits_df = candidates_df.join(
        entries_df.withColumn("start", F.expr(f"offset - offset % {split_bytes}")),
        _SPLIT_KEYS,
    )
    return splits.dealt(splits_df.drop("exits")).mapInArrow(
        partial(_read_splits, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_payload_sha1(fields_column: str) -> Column:
    """Extract the payload SHA-1 from a record's header fields as lowercase hex, or null if there is none."""
    base32_digest = F.regexp_substr(
        F.col(fields_column)["warc-payload-digest"], F.lit("(?<=^sha1:)[A-Z2-7]{32}$")
    )
    digits = F.translate(base32_digest, _BASE32, _RADIX32)
    return F.lower(
        F.concat(
            *[
                F.lpad(F.conv(F.substring(digits, pos, 8), 32, 16), 10, "0")
                for pos in (1, 9, 17, 25)
            ]
        )
    )
