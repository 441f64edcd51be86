"""DuckDB SQL equivalents of ``plans.traffic``, using plain window functions over entire flows."""

from flowwarden.schema import BASE_COLUMNS

USABLE = "usable AS (SELECT DISTINCT * FROM packets WHERE ts IS NOT NULL AND frame_bytes IS NOT NULL)"

_STATISTICS = {
    "total": "sum",
    "mean": "avg",
    "std": "stddev_pop",
    "max": "max",
    "min": "min",
    "variance": "var_pop",
}


def unidirectional_flows_sql(
    table: str,
    group_keys: str,
    order: str = "ts, frame_no",
    single_packet_gap_us: int = 100,
) -> str:
    """Aggregate packets by ``group_keys`` into ``session_start``, ``session_end`` and the base ``features``."""
    feature_exprs = {
        "destination_port": f"coalesce(first(dst_port ORDER BY {order}), 80)",
        "protocol": f"coalesce(first(protocol ORDER BY {order}), 6)",
        "flow_duration": "sum(gap)",
        "total_length_of_fwd_packets": "sum(frame_bytes)",
        "min_packet_length": "min(frame_bytes)",
        "max_packet_length": "max(frame_bytes)",
        "average_packet_size": "avg(frame_bytes)",
        "flow_bytes_s": "sum(frame_bytes) / (sum(gap) / 1e6 + 1e-5)",
        "fwd_header_length": "32 * count(*)",
        "min_seg_size_forward": "32",
        "init_win_bytes_forward": "65535",
        **dict.fromkeys(["total_fwd_packets", "act_data_pkt_fwd"], "count(*)"),
        **dict.fromkeys(
            ["flow_packets_s", "fwd_packets_s"], "count(*) / (sum(gap) / 1e6 + 1e-5)"
        ),
    }
    for stat, agg_func in _STATISTICS.items():
        feature_exprs[f"flow_iat_{stat}"] = feature_exprs[f"fwd_iat_{stat}"] = (
            f"{agg_func}(gap)"
        )
        feature_exprs[f"packet_length_{stat}"] = feature_exprs[
            f"fwd_packet_length_{stat}"
        ] = f"{agg_func}(frame_bytes)"
    for flag in ("fin", "syn", "rst", "psh", "ack", "urg"):
        flag_count_expr = f"count(*) FILTER (contains(tcp_flags, '{flag[0].upper()}'))"
        feature_exprs[f"{flag}_flag_count"] = feature_exprs[f"fwd_{flag}_flags"] = (
            flag_count_expr
        )
    return f"""(
        SELECT {group_keys}, min(ts) AS session_start, max(ts) AS session_end,
               [{", ".join(f"({feature_exprs.get(name, 0)})::DOUBLE" for name in BASE_COLUMNS)}] AS features
        FROM (SELECT *, if(count(*) OVER (PARTITION BY {group_keys}) = 1, {single_packet_gap_us},
                           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY {group_keys} ORDER BY {order}))) AS gap
              FROM {table})
        GROUP BY {group_keys})"""


PACKET_INTER_ARRIVAL = f"""WITH {USABLE}
SELECT capture_id, frame_no, row_number() OVER along AS packet_no, epoch_us(ts) - epoch_us(lag(ts) OVER along) AS gap_us
FROM usable WINDOW along AS (PARTITION BY capture_id ORDER BY ts, frame_no)"""

CAPTURE_FLOW_FEATURES = f"WITH {USABLE} SELECT capture_id, features FROM {unidirectional_flows_sql('usable', 'capture_id')}"

_CONNECTION = "src_ip, src_port, dst_ip, dst_port, protocol"

SESSION_FLOW_FEATURES = f"""WITH {USABLE},
paused AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY {_CONNECTION} ORDER BY ts)) > 60e6 AS pause
    FROM usable),
numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY {_CONNECTION} ORDER BY ts) AS session_no FROM paused)
SELECT src_ip, src_port, dst_ip, dst_port, protocol AS ip_protocol, session_start, session_end, features
FROM {unidirectional_flows_sql("numbered", f"{_CONNECTION}, session_no")}"""

_SIDES = {"fwd": "forward", "bwd": "NOT forward"}
_PER_DIRECTION = [
    f"coalesce({_STATISTICS[stat]}({column}) FILTER ({predicate}), 0)::DOUBLE AS {direction}_{measure}_{stat}"
    for measure, column, stats in [
        ("packet_length", "frame_bytes", ["max", "min", "mean", "std"]),
        ("iat", "gap", ["total", "mean", "std", "max", "min"]),
    ]
    for direction, predicate in _SIDES.items()
    for stat in stats
]

TWO_WAY_FLOW_FEATURES = f"""WITH {USABLE},
directed AS (
    SELECT *, src_ip IS NOT DISTINCT FROM first_value(src_ip) OVER along
          AND src_port IS NOT DISTINCT FROM first_value(src_port) OVER along AS forward
    FROM usable WINDOW along AS (PARTITION BY capture_id ORDER BY ts, frame_no)),
gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY capture_id, forward ORDER BY ts, frame_no)) AS gap
    FROM directed)
SELECT capture_id, (epoch_us(max(ts)) - epoch_us(min(ts)))::DOUBLE AS flow_duration,
       (count(*) FILTER (forward))::DOUBLE AS total_fwd_packets,
       (count(*) FILTER (NOT forward))::DOUBLE AS total_backward_packets,
       coalesce(sum(frame_bytes) FILTER (forward), 0)::DOUBLE AS total_length_of_fwd_packets,
       coalesce(sum(frame_bytes) FILTER (NOT forward), 0)::DOUBLE AS total_length_of_bwd_packets,
       {", ".join(_PER_DIRECTION)}
FROM gaps GROUP BY capture_id"""
