"""DuckDB reference queries for ``plans.events`` and the dashboard's streaming jobs."""

from flowwarden.plans.shared_sql import json_members_sql

_ATTACKS = "coalesce(sum(is_attack), 0)::BIGINT AS attacks"
_MEAN_THREAT = "avg(threat_probability) FILTER (isfinite(threat_probability)) AS mean_threat_probability"
_CARD = f"""count(*) AS total_requests, {_ATTACKS}, total_requests - attacks AS benign,
    if(total_requests = 0, 0, 100e0 * attacks / total_requests) AS attack_rate_pct, {_MEAN_THREAT},
    count(*) FILTER (synced) AS synced_count"""
_DUE = "is_attack = 1 AND NOT synced"
_METRICS = json_members_sql("security_events", "event_id", "flow_metrics")
_SHOWN = "event_id, event_ts, client_ip, event_type, status_code, threat_probability, is_attack"


def _latest(count: int) -> str:
    return f"(SELECT * FROM security_events ORDER BY event_id DESC LIMIT {count})"


SOC_SUMMARY = f"SELECT {_CARD} FROM {_latest(200)}"

SOC_DAILY_SUMMARY = f"""
SELECT event_ts::DATE AS event_date, {_CARD}, count(*) FILTER ({_DUE}) AS pending_attacks
FROM security_events GROUP BY event_date"""

SOC_TYPE_BREAKDOWN = f"""
SELECT event_type, count(*) AS event_count, (row_number() OVER (ORDER BY count(*) DESC, event_type))::INT AS place
FROM {_latest(200)} WHERE event_type IS NOT NULL GROUP BY event_type"""

SOC_THREAT_FEED = f"""
SELECT {_SHOWN}, synced FROM {_latest(2000)}
WHERE event_type IN ('SYN_PORT_SCAN', 'DOS_EXPLOIT_FLOOD', 'MALICIOUS_FLOW')"""

HOURLY_COUNTERS = f"""
SELECT date_trunc('hour', event_ts) AS window_start, event_type, count(*) AS event_count, {_ATTACKS}, {_MEAN_THREAT}
FROM security_events WHERE event_ts IS NOT NULL AND event_type IS NOT NULL GROUP BY window_start, event_type"""

INSPECT_EVENT = f"""
WITH found AS (SELECT * FROM security_events WHERE is_attack = 1 ORDER BY event_id DESC LIMIT 1),
sections AS (
    SELECT event_id, unnest(['headers', 'flow_metrics']) AS section, unnest([headers, flow_metrics]) AS details
    FROM found)
SELECT event_id, section, name AS field_name, text AS text_value, number AS number_value
FROM {json_members_sql("sections", "event_id, section", "details")}"""

FLATTEN_FLOW_METRICS = f"SELECT event_id, 'flow_' || name AS metric_name, number AS metric_value FROM {_METRICS}"

_METRIC_COLUMNS = [
    f"max(number) FILTER (name = '{key}') AS flow_{key.lower()}"
    for key in (
        "Destination_Port",
        "Flow_Duration_us",
        "Total_Packets",
        "Flow_Bytes_s",
        "Flow_Duration",
        "Total_Fwd_Packets",
    )
]

EXPORT_ALL_EVENTS = f"""
SELECT event_id, event_ts, nullif(client_ip, '') AS client_ip, nullif(event_type, '') AS event_type, status_code,
       threat_probability, is_attack, nullif(user_agent, '') AS user_agent, nullif(headers, '') AS headers,
       flat.* EXCLUDE (event_id)
FROM security_events
LEFT JOIN (SELECT event_id, {", ".join(_METRIC_COLUMNS)} FROM {_METRICS} GROUP BY event_id) flat USING (event_id)"""

EXPORT_ATTACK_EVENTS = f"{EXPORT_ALL_EVENTS} WHERE {_DUE}"

MARK_EVENTS_SYNCED = f"""
SELECT event_id, CASE WHEN {_DUE} THEN true ELSE synced END AS synced,
       CASE WHEN {_DUE} AND event_ts < TIMESTAMP '2025-03-26' THEN 1 WHEN {_DUE} THEN 2 END AS export_run
FROM security_events"""
