"""Aggregation of packets into flows.

A flood attack can account for a third of all packets, so to avoid skew no window or join runs over a whole
capture. Packets are split into blocks by time; each block of a flow is reduced to a mergeable *summary* (a
partial aggregate), and the few summaries of a flow are then merged, including the gaps between them.

A summary holds ``start_us``, ``end_us``, ``packets``, ``bytes``, the ``first_port`` and ``first_protocol``,
a count per TCP flag, and for ``length`` and ``gap`` the ``_min``, the ``_max`` and ``_m2``, the sum of squared
deviations from the mean. Unlike a sum of squares, ``_m2`` is numerically stable for long, regular flows.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.clock import from_micros, to_micros
from flowwarden.functions.features import array_from_exprs
from flowwarden.functions.numeric import ieee_divide_sql
from flowwarden.operators.ordering import BLOCK, BlockedRows, split_into_blocks
from flowwarden.schema import BASE_COLUMNS, TCP

CAPTURE_KEYS = ["capture_id"]
CONNECTION_KEYS = ["src_ip", "src_port", "dst_ip", "dst_port", "ip_protocol"]
SESSION_COLUMNS = [*CONNECTION_KEYS, "session_start", "session_end"]
IDLE_TIMEOUT_SECONDS = 60

# Defaults for flow features that cannot be derived from the packets.
SINGLE_PACKET_DURATION_US = 100
DEFAULT_PORT = 80
HEADER_BYTES = 32
WINDOW_BYTES = 65535

# TCP flags to count, mapped to their letter codes.
COUNTED_FLAGS = {"fin": "F", "syn": "S", "rst": "R", "psh": "P", "ack": "A", "urg": "U"}

TIME_ORDER = ["ts_us", "frame_no"]
_PACKET_ORDER = [*TIME_ORDER, *CAPTURE_KEYS]
_SUMMARY_INPUTS = ["frame_bytes", "dst_port", "ip_protocol", "tcp_flags"]


def filter_valid_packets(packets: DataFrame) -> DataFrame:
    """Return the packets that have a timestamp and a length, with ``ts_us`` and ``ip_protocol`` added."""
    valid_packets = packets.filter("ts IS NOT NULL AND frame_bytes IS NOT NULL")
    return valid_packets.withColumns(
        {"ts_us": to_micros("ts"), "ip_protocol": F.col("protocol")}
    )


def _split_into_time_blocks(valid_packets: DataFrame, *columns: str) -> BlockedRows:
    return split_into_blocks(
        valid_packets.select(*dict.fromkeys([*_PACKET_ORDER, *columns])),
        CAPTURE_KEYS,
        TIME_ORDER,
    )


def _deduplicate_packets(split: BlockedRows, keys: Sequence[str]) -> DataFrame:
    """Deduplicate packets, leaving them partitioned and sorted for windows over ``keys`` and block.

    Duplicates are adjacent in that order, so dropping them needs no extra shuffle. A ``distinct`` runs first
    only if some packet has enough duplicates to overload a task.
    """
    blocked_df = split.rows.distinct() if split.has_hot_copies else split.rows
    window = Window.partitionBy(*keys, BLOCK).orderBy(*_PACKET_ORDER)
    is_duplicate = reduce(
        and_,
        [
            F.lag(name).over(window).eqNullSafe(F.col(name))
            for name in (*CAPTURE_KEYS, "frame_no")
        ],
    )
    return (
        blocked_df.withColumn("_copy", is_duplicate).filter("NOT _copy").drop("_copy")
    )


def summarize_blocks(
    packets: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    idle_timeout_us: int | None = None,
) -> DataFrame:
    """Build one summary per group or, with ``idle_timeout_us``, per run of packets with no gap above the timeout."""
    window = Window.partitionBy(*keys).orderBy(*order)
    with_gaps = packets.withColumns(
        {
            "gap": F.col("ts_us") - F.lag("ts_us").over(window),
            "place": F.row_number().over(window),
        }
    )
    group_keys = list(keys)
    if idle_timeout_us is not None:
        timed_out = F.col("gap") > idle_timeout_us
        run_no = F.count_if(timed_out).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_gaps = with_gaps.withColumns(
            {"run_no": run_no, "gap": F.when(~timed_out, F.col("gap"))}
        )
        group_keys.append("run_no")
    agg_exprs = [
        "min_by(ts_us, place) AS start_us",
        "max_by(ts_us, place) AS end_us",
        "min_by(dst_port, place) AS first_port",
        "min_by(ip_protocol, place) AS first_protocol",
        "count(frame_bytes) AS packets",
        "sum(frame_bytes) AS bytes",
        *[
            f"count_if(contains(tcp_flags, '{letter}')) AS {flag}"
            for flag, letter in COUNTED_FLAGS.items()
        ],
    ]
    for name, column in (("length", "frame_bytes"), ("gap", "gap")):
        agg_exprs += [
            f"min({column}) AS {name}_min",
            f"max({column}) AS {name}_max",
            f"coalesce(var_pop({column}) * count({column}), 0D) AS {name}_m2",
        ]
    return with_gaps.groupBy(*group_keys).agg(*map(F.expr, agg_exprs)).drop("run_no")


def merge_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    idle_timeout_us: int | None = None,
) -> DataFrame:
    """Merge each group's consecutive summaries into one or, with ``idle_timeout_us``, into one per session."""
    window = Window.partitionBy(*keys).orderBy(*order)
    with_gaps = summaries.withColumns(
        {
            "seam": F.col("start_us") - F.lag("end_us").over(window),
            "place": F.row_number().over(window),
        }
    )
    group_keys = list(keys)
    if idle_timeout_us is not None:
        timed_out = F.col("seam") > idle_timeout_us
        session_no = F.count_if(timed_out).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_gaps = with_gaps.withColumns(
            {"session_no": session_no, "seam": F.when(~timed_out, F.col("seam"))}
        )
        group_keys.append("session_no")

    def sum_over_flow(expression: str) -> Column:
        return F.sum(F.expr(expression)).over(Window.partitionBy(*group_keys))

    with_means = with_gaps.withColumns(
        {
            "length_mean": F.try_divide(
                sum_over_flow("bytes"), sum_over_flow("packets")
            ),
            "gap_mean": F.try_divide(
                sum_over_flow("end_us - start_us + coalesce(seam, 0)"),
                sum_over_flow("packets") - 1,
            ),
        }
    )
    gap_m2_correction = (
        "(packets - 1) * pow(try_divide(end_us - start_us, packets - 1) - gap_mean, 2)"
    )
    agg_exprs = [
        *[
            f"min_by({name}, place) AS {name}"
            for name in ("start_us", "first_port", "first_protocol")
        ],
        "max_by(end_us, place) AS end_us",
        *[f"sum({name}) AS {name}" for name in ("packets", "bytes", *COUNTED_FLAGS)],
        "min(length_min) AS length_min",
        "max(length_max) AS length_max",
        "sum(length_m2 + packets * pow(try_divide(bytes, packets) - length_mean, 2)) AS length_m2",
        "min(least(gap_min, seam)) AS gap_min",
        "max(greatest(gap_max, seam)) AS gap_max",
        f"sum(gap_m2 + coalesce({gap_m2_correction}, 0D) + coalesce(pow(seam - gap_mean, 2), 0D)) AS gap_m2",
    ]
    return (
        with_means.groupBy(*group_keys).agg(*map(F.expr, agg_exprs)).drop("session_no")
    )


def summarize(
    valid_packets: DataFrame, keys: Sequence[str], idle_timeout_us: int | None = None
) -> DataFrame:
    """Deduplicate packets and aggregate them in time order into one summary per group, or per session of a group."""
    deduplicated = _deduplicate_packets(
        _split_into_time_blocks(valid_packets, *keys, *_SUMMARY_INPUTS), keys
    )
    block_summaries = summarize_blocks(
        deduplicated, [*keys, BLOCK], _PACKET_ORDER, idle_timeout_us
    )
    return merge_summaries(block_summaries, keys, [BLOCK, "start_us"], idle_timeout_us)


def _length_stats(prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_max": "length_max",
        f"{prefix}_min": "length_min",
        f"{prefix}_mean": "try_divide(bytes, packets)",
        f"{prefix}_std": "sqrt(try_divide(length_m2, packets))",
    }


def _inter_arrival_stats(prefix: str, lone_us: int) -> dict[str, str]:
    return {
        f"{prefix}_total": f"IF(packets = 1, {lone_us}, end_us - start_us)",
        f"{prefix}_mean": f"coalesce(try_divide(end_us - start_us, packets - 1), {lone_us})",
        f"{prefix}_std": "coalesce(sqrt(try_divide(gap_m2, packets - 1)), 0)",
        f"{prefix}_max": f"coalesce(gap_max, {lone_us})",
        f"{prefix}_min": f"coalesce(gap_min, {lone_us})",
    }


def with_features(
    summaries: DataFrame, lone_us: int = SINGLE_PACKET_DURATION_US
) -> DataFrame:
    """Add the 64 base ``features`` to each summary, treating all packets as forward.

    A single-packet flow uses ``lone_us`` as its duration and its only inter-arrival time.
    """
    exprs = {
        **_length_stats("fwd_packet_length"),
        **_length_stats("packet_length"),
        **_inter_arrival_stats("fwd_iat", lone_us),
        **_inter_arrival_stats("flow_iat", lone_us),
        **{f"{flag}_flag_count": flag for flag in COUNTED_FLAGS},
    }
    duration_seconds = f"{exprs['fwd_iat_total']} / 1e6D + 1e-5D"
    exprs |= {
        "destination_port": f"coalesce(first_port, {DEFAULT_PORT})",
        "protocol": f"coalesce(first_protocol, {TCP})",
        "flow_duration": exprs["fwd_iat_total"],
        "total_fwd_packets": "packets",
        "total_length_of_fwd_packets": "bytes",
        "flow_bytes_s": ieee_divide_sql("bytes", duration_seconds),
        "flow_packets_s": ieee_divide_sql("packets", duration_seconds),
        "fwd_psh_flags": "psh",
        "fwd_urg_flags": "urg",
        "fwd_header_length": f"{HEADER_BYTES} * packets",
        "fwd_packets_s": ieee_divide_sql("packets", duration_seconds),
        "min_packet_length": "length_min",
        "max_packet_length": "length_max",
        "packet_length_variance": "try_divide(length_m2, packets)",
        "average_packet_size": exprs["packet_length_mean"],
        "init_win_bytes_forward": WINDOW_BYTES,
        "act_data_pkt_fwd": "packets",
        "min_seg_size_forward": HEADER_BYTES,
    }
    return summaries.withColumn(
        "features",
        array_from_exprs(f"double({exprs.get(name, 0)})" for name in BASE_COLUMNS),
    )


def capture_flows(packets: DataFrame) -> DataFrame:
    """Return ``capture_id`` and the base ``features`` of every capture, combining both directions into one flow."""
    return with_features(summarize(filter_valid_packets(packets), CAPTURE_KEYS)).select(
        *CAPTURE_KEYS, "features"
    )


def with_session_times(summaries: DataFrame) -> DataFrame:
    return summaries.withColumns(
        {"session_start": from_micros("start_us"), "session_end": from_micros("end_us")}
    )


def session_flows(
    packets: DataFrame, idle_timeout_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Sessionize packets into unidirectional flows by 5-tuple; a gap above ``idle_timeout_seconds`` ends a session."""
    sessions = summarize(
        filter_valid_packets(packets), CONNECTION_KEYS, idle_timeout_seconds * 1_000_000
    )
    return with_features(with_session_times(sessions)).select(
        *SESSION_COLUMNS, "features"
    )


def with_inter_arrival_times(packets: DataFrame) -> DataFrame:
    """Return each packet's ``packet_no`` within its capture and ``gap_us``, the time since the previous packet."""
    block_keys = [*CAPTURE_KEYS, BLOCK]
    deduplicated = _deduplicate_packets(
        _split_into_time_blocks(filter_valid_packets(packets)), CAPTURE_KEYS
    )
    capture_window = Window.partitionBy(*CAPTURE_KEYS).orderBy(BLOCK)
    offsets = (
        deduplicated.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.max("ts_us").alias("last_us"))
        .select(
            *block_keys,
            (F.sum("n").over(capture_window) - F.col("n")).alias("earlier"),
            F.lag("last_us").over(capture_window).alias("earlier_us"),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*_PACKET_ORDER)
    return deduplicated.join(offsets, block_keys).select(
        *CAPTURE_KEYS,
        "frame_no",
        (F.col("earlier") + F.row_number().over(block_window)).alias("packet_no"),
        (
            F.col("ts_us") - F.coalesce(F.lag("ts_us").over(block_window), "earlier_us")
        ).alias("gap_us"),
    )


def bidirectional_flows(packets: DataFrame) -> DataFrame:
    """Compute volume, packet length and inter-arrival statistics per direction.

    Forward is the direction of a capture's first packet.
    """
    block_keys = [*CAPTURE_KEYS, BLOCK]
    split = _split_into_time_blocks(
        filter_valid_packets(packets), "src_ip", "src_port", *_SUMMARY_INPUTS
    )
    # Replicate the initiator to each of the capture's blocks, so the join is no more skewed than the blocks.
    first_packets = split.rows.groupBy(*block_keys).agg(
        F.min(F.struct(*TIME_ORDER, "src_ip", "src_port")).alias("opener")
    )
    initiators = first_packets.withColumn(
        "opener", F.min("opener").over(Window.partitionBy(*CAPTURE_KEYS))
    )
    is_forward = F.expr("src_ip <=> opener.src_ip AND src_port <=> opener.src_port")
    with_direction = (
        _deduplicate_packets(split, CAPTURE_KEYS)
        .join(initiators, block_keys)
        .withColumn("forward", is_forward)
    )
    block_summaries = summarize_blocks(
        with_direction, [*block_keys, "forward"], TIME_ORDER
    ).repartition(*CAPTURE_KEYS)
    direction_summaries = merge_summaries(
        block_summaries, [*CAPTURE_KEYS, "forward"], [BLOCK]
    )

    stat_pairs = [
        ({"total_fwd_packets": "packets"}, {"total_backward_packets": "packets"}),
        (
            {"total_length_of_fwd_packets": "bytes"},
            {"total_length_of_bwd_packets": "bytes"},
        ),
        (_length_stats("fwd_packet_length"), _length_stats("bwd_packet_length")),
        (_inter_arrival_stats("fwd_iat", 0), _inter_arrival_stats("bwd_iat", 0)),
    ]
    agg_exprs = [
        f"double(coalesce(max({stat_expr}) FILTER (WHERE {direction_filter}), 0)) AS {name}"
        for stat_pair in stat_pairs
        for direction_filter, stats in zip(("forward", "NOT forward"), stat_pair)
        for name, stat_expr in stats.items()
    ]
    duration_expr = "double(max(end_us) - min(start_us)) AS flow_duration"
    return direction_summaries.groupBy(*CAPTURE_KEYS).agg(
        *map(F.expr, [duration_expr, *agg_exprs])
    )
