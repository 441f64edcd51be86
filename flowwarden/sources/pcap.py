"""Decode classic pcap files of Ethernet frames into one row per packet.

Each record's length determines the next record's offset, so only the offset scan is sequential. Protocol
header decoding is vectorized with NumPy. Malformed input never raises: truncated records are dropped and
non-pcap files yield no packets.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowwarden.functions.clock import from_micros
from flowwarden.functions.numeric import constant_array
from flowwarden.operators import packets
from flowwarden.schema import TCP, UDP
from flowwarden.sources.listing import list_files, opened

# The file's magic number determines its byte order.
_BYTE_ORDERS = {b"\xa1\xb2\xc3\xd4": ">", b"\xd4\xc3\xb2\xa1": "<"}
_FILE_HEADER_BYTES = 24
_RECORD_HEADER_BYTES = 16

# Header sizes in bytes.
_ETHERNET_HEADER_BYTES = 14
_MIN_IP_HEADER_BYTES = 20
_MAX_IP_HEADER_BYTES = 60
_TCP_HEADER_BYTES = 20
_UDP_HEADER_BYTES = 8

# TCP flag bits from lowest to highest: FIN, SYN, RST, PSH, ACK, URG, ECE, CWR.
_FLAG_LETTERS = "FSRPAUEC"

_STATUSES = ["ok", "empty", "unreadable"]
_RECORDS_PER_BATCH = 50_000
_FRAMES_PER_BLOCK = 100_000
_BYTES_PER_TASK = 128 << 20
_FRAME_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "status": pa.int8(),
        "frame_no": pa.int64(),
        "ts_us": pa.int64(),
        "frame_bytes": pa.int32(),
        "ip_protocol": pa.int32(),
        "src_ip": pa.int64(),
        "dst_ip": pa.int64(),
        "src_port": pa.int32(),
        "dst_port": pa.int32(),
        "tcp_flags": pa.int32(),
    }
)


def _read_file_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with opened(path) as stream:
            yield pa.record_batch({"file_name": [path], "content": [stream.read()]})


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into the ``pcap_files`` schema, using a hash of the path as ``file_id``."""
    listing_df = list_files(spark, [folder], recursive=True)
    total_bytes = listing_df.agg(F.sum("file_bytes")).first()[0] or 0
    repartitioned_df = listing_df.repartition(
        max(
            math.ceil(total_bytes / _BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
    )
    contents_df = repartitioned_df.mapInArrow(
        _read_file_contents, "file_name string, content binary"
    )
    return contents_df.select(F.xxhash64("file_name").alias("file_id"), "*")


def _iter_frame_offsets(
    content: memoryview, start: int, end: int, byte_order: str
) -> Iterator[int]:
    """Yield the frame offset of each complete record in a file."""
    unpack_length = struct.Struct(f"{byte_order}8xI").unpack_from
    start += _FILE_HEADER_BYTES + _RECORD_HEADER_BYTES
    while (
        start <= end
        and (
            frame_end := start + unpack_length(content, start - _RECORD_HEADER_BYTES)[0]
        )
        <= end
    ):
        yield start
        start = frame_end + _RECORD_HEADER_BYTES


def _runs(
    content: memoryview, file_ids: list[int], file_offsets: list[int]
) -> Iterator[tuple]:
    """Yield runs of consecutive frames as (file ID, status, first frame number, is little-endian, frame offsets).

    A file with no frames yields a single-row placeholder that only carries its status.
    """
    for file_id, start, end in zip(file_ids, file_offsets, file_offsets[1:]):
        byte_order = (
            _BYTE_ORDERS.get(bytes(content[start : start + 4]))
            if end - start >= _FILE_HEADER_BYTES
            else None
        )
        offset_iter = (
            _iter_frame_offsets(content, start, end, byte_order)
            if byte_order
            else iter(())
        )
        frame_no = 1
        while frame_offsets := list(islice(offset_iter, _RECORDS_PER_BATCH)):
            yield file_id, _STATUSES.index(
                "ok"
            ), frame_no, byte_order == "<", frame_offsets
            frame_no += len(frame_offsets)
        if frame_no == 1:
            yield file_id, _STATUSES.index(
                "empty" if byte_order else "unreadable"
            ), 1, False, [0]


def _decode_frames(content: memoryview, runs: list[tuple]) -> pa.RecordBatch:
    *run_metadata, offsets_per_run = zip(*runs)
    run_sizes = np.array([len(offsets) for offsets in offsets_per_run])
    file_id, status, first_frame_no, is_little_endian = (
        np.repeat(values, run_sizes) for values in run_metadata
    )
    frame_offsets = np.concatenate(offsets_per_run)
    octets = np.frombuffer(content or b"\0", np.uint8)

    def read_uint(offsets: np.ndarray, size: int = 1) -> np.ndarray:
        value = np.zeros(len(offsets), np.int64)
        for byte_index in range(size):
            value = value << 8 | octets.take(offsets + byte_index, mode="clip")
        return value

    def read_record_field(field_index: int) -> np.ndarray:
        value = read_uint(frame_offsets - _RECORD_HEADER_BYTES + 4 * field_index, 4)
        return np.where(is_little_endian, value.astype(np.uint32).byteswap(), value)

    is_frame = status == _STATUSES.index("ok")
    frame_bytes = read_record_field(2)
    ip_offsets = frame_offsets + _ETHERNET_HEADER_BYTES
    # The first IP byte holds the version (4) and the header length in 32-bit words (IHL).
    ip_header_bytes = 4 * (read_uint(ip_offsets) - (4 << 4))
    remaining_bytes = frame_bytes - _ETHERNET_HEADER_BYTES - ip_header_bytes
    protocol = read_uint(ip_offsets + 9)
    transport_offsets = ip_offsets + ip_header_bytes
    has_ip = (
        is_frame
        & (read_uint(ip_offsets - 2, 2) == 0x0800)
        & (ip_header_bytes >= _MIN_IP_HEADER_BYTES)
        & (ip_header_bytes <= _MAX_IP_HEADER_BYTES)
        & (remaining_bytes >= 0)
    )
    is_first_fragment = has_ip & (read_uint(ip_offsets + 6, 2) & 0x1FFF == 0)
    has_tcp = (
        is_first_fragment & (protocol == TCP) & (remaining_bytes >= _TCP_HEADER_BYTES)
    )
    has_ports = has_tcp | is_first_fragment & (protocol == UDP) & (
        remaining_bytes >= _UDP_HEADER_BYTES
    )
    fields = [
        (
            first_frame_no
            + np.arange(len(frame_offsets))
            - np.repeat(np.cumsum(run_sizes) - run_sizes, run_sizes),
            is_frame,
        ),
        (read_record_field(0) * 1_000_000 + read_record_field(1), is_frame),
        (frame_bytes, is_frame),
        (protocol, has_ip),
        (read_uint(ip_offsets + 12, 4), has_ip),
        (read_uint(ip_offsets + 16, 4), has_ip),
        (read_uint(transport_offsets, 2), has_ports),
        (read_uint(transport_offsets + 2, 2), has_ports),
        (read_uint(transport_offsets + 13), has_tcp),
    ]
    columns = [
        file_id,
        status,
        *[pa.array(values, mask=~is_valid) for values, is_valid in fields],
    ]
    return pa.record_batch(columns, _FRAME_SCHEMA.names).cast(_FRAME_SCHEMA)


def _decode_capture_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        captures = batch["content"].cast(pa.large_binary())
        _, offsets_buffer, data_buffer = captures.buffers()
        file_offsets = np.frombuffer(offsets_buffer, np.int64)[captures.offset :][
            : len(batch) + 1
        ].tolist()
        content = memoryview(data_buffer or b"")
        pending_runs = []
        frame_count = 0
        for run in _runs(content, batch["file_id"].to_pylist(), file_offsets):
            pending_runs.append(run)
            frame_count += len(run[-1])
            if frame_count >= _RECORDS_PER_BATCH:
                yield _decode_frames(content, pending_runs)
                pending_runs, frame_count = [], 0
        if pending_runs:
            yield _decode_frames(content, pending_runs)


def _format_ipv4(column_name: str) -> Column:
    octet_strings = constant_array(map(str, range(256)), "string")
    octets = [
        F.get(octet_strings, F.expr(f"int(shiftright({column_name}, {shift}) & 255)"))
        for shift in (24, 16, 8, 0)
    ]
    return F.when(F.col(column_name).isNotNull(), F.concat_ws(".", *octets))


def _parse_frames(captures_df: DataFrame) -> DataFrame:
    flag_strings = [
        "".join(
            letter for bit, letter in enumerate(_FLAG_LETTERS) if bitmask >> bit & 1
        )
        for bitmask in range(256)
    ]
    return (
        captures_df.select("file_id", "content")
        .mapInArrow(_decode_capture_batches, from_arrow_schema(_FRAME_SCHEMA))
        .withColumns(
            {
                "status": F.get(
                    constant_array(_STATUSES, "string"), F.col("status").cast("int")
                ),
                "src_ip": _format_ipv4("src_ip"),
                "dst_ip": _format_ipv4("dst_ip"),
                "tcp_flags": F.get(constant_array(flag_strings, "string"), "tcp_flags"),
            }
        )
    )


def decode(captures_df: DataFrame) -> DataFrame:
    """Decode pcap files (``file_id`` and ``content`` columns) into one typed row per complete record."""
    return (
        _parse_frames(captures_df)
        .where("status = 'ok'")
        .select(
            "file_id",
            "frame_no",
            from_micros("ts_us").alias("ts"),
            "src_ip",
            "src_port",
            "dst_ip",
            "dst_port",
            F.col("ip_protocol").alias("protocol"),
            "frame_bytes",
            "tcp_flags",
        )
    )


def extract_file_flows(captures_df: DataFrame) -> DataFrame:
    """Aggregate each file in frame order into one forward flow with a ``status`` and, if ok, base ``features``."""
    frames_df = _parse_frames(captures_df).withColumn(
        "block", F.expr(f"frame_no DIV {_FRAMES_PER_BLOCK}")
    )
    summaries_df = packets.summarize_blocks(
        frames_df, ["file_id", "status", "block"], ["frame_no"]
    )
    flows_df = packets.with_features(
        packets.merge_summaries(summaries_df, ["file_id", "status"], ["block"]),
        lone_us=0,
    )
    return flows_df.selectExpr(
        "file_id", "status", "IF(status = 'ok', features, NULL) AS features"
    )
