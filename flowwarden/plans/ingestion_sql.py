"""DuckDB SQL equivalents of the ``plans.ingestion`` jobs, run on the archived lines without restoring files."""

from flowwarden.plans.shared_sql import number, string_list_sql
from flowwarden.schema import (
    APPROVED_LABELS,
    BASE_FEATURES,
    CONSTANT_COLUMNS,
    DUPLICATE_COLUMNS,
    MANDATORY_COLUMNS,
    METADATA_COLUMNS,
    TEXT_COLUMNS,
)

_CHOSEN = """listed AS (
    SELECT folder, file_name, count(*) AS line_count, min(line_no) AS header_no,
           NOT bool_or(ends_with(file_name, '.pcap_ISCX.csv')) OVER (PARTITION BY folder) AS fallback
    FROM capture_lines GROUP BY folder, file_name),
chosen AS (SELECT * FROM listed WHERE ends_with(file_name, if(fallback, '.csv', '.pcap_ISCX.csv')))"""

# DuckDB only decodes valid UTF-8, so first replace the one invalid byte that flow meters write (0x96).
_FIELDS = rf"""{_CHOSEN},
lines AS (
    SELECT folder, file_name, line_no, line_no = header_no AS is_header,
           regexp_replace(decode(replace(content::VARCHAR, ' \x96', ' \xEF\xBF\xBD')::BLOB),
                          '^\x{{FEFF}}|\r$', '', 'g') AS line
    FROM capture_lines JOIN chosen USING (folder, file_name)),
split AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
    FROM lines WHERE is_header OR line <> ''),
fields AS (
    SELECT folder, file_name, line_no, is_header, generate_subscripts(parts, 1)::INT AS column_no,
           unnest([if(starts_with(p, '"'), replace(p[2:-2], '""', '"'), p) FOR p IN parts]) AS field
    FROM split),
tidy AS (SELECT *, translate(trim(field), ' /', '__') AS name FROM fields WHERE is_header),
header AS (
    SELECT folder, file_name, column_no, field AS raw_name,
           name || coalesce('_duplicated_' || nullif(row_number() OVER repeats - 2, -1), '') AS column_name
    FROM tidy WINDOW repeats AS (PARTITION BY folder, file_name, name ORDER BY column_no))"""

_CELLS = f"""{_FIELDS},
cells AS (
    SELECT folder, file_name, line_no, column_name,
           CASE WHEN column_name IN {TEXT_COLUMNS}
                 AND field NOT IN ('', 'NA', 'null', 'NaN', 'Infinity', '-Infinity', 'inf', '-inf')
                THEN field END AS text,
           CASE WHEN column_name NOT IN {TEXT_COLUMNS} THEN {number("field")} END AS number
    FROM fields JOIN header USING (folder, file_name, column_no) WHERE NOT is_header)"""

DISCOVER_CAPTURE_FILES = f"""WITH {_CHOSEN}
SELECT folder, file_name, fallback, (row_number() OVER (PARTITION BY folder ORDER BY file_name))::INT AS file_no,
       line_count
FROM chosen"""

NORMALIZE_CAPTURE_HEADERS = f"WITH {_FIELDS} SELECT * FROM header"

CHECK_REQUIRED_COLUMNS = f"""WITH {_FIELDS},
files AS (SELECT folder, file_name, list(column_name) AS names FROM header GROUP BY ALL),
checked AS (SELECT *, [m FOR m IN {string_list_sql(MANDATORY_COLUMNS)} IF NOT list_contains(names, m)] AS absent FROM files)
SELECT folder, file_name, len(names)::INT AS column_count,
       coalesce(array_to_string(absent, ','), '') AS missing_columns,
       CASE WHEN list_contains(absent, 'Label') THEN 'missing_label'
            WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
FROM checked"""


def _pivot_column_sql(name: str) -> str:
    return f"max({'text' if name in TEXT_COLUMNS else 'number'}) FILTER (column_name = '{name}')"


INGEST_CAPTURE_FILES = f"""WITH {_CELLS}
SELECT folder, file_name, {_pivot_column_sql("Flow_ID")} AS flow_id, {_pivot_column_sql("Source_IP")} AS source_ip,
       {_pivot_column_sql("Source_Port")} AS source_port, {_pivot_column_sql("Destination_IP")} AS destination_ip,
       {_pivot_column_sql("Timestamp")} AS timestamp_text,
       [{", ".join(map(_pivot_column_sql, BASE_FEATURES))}] AS features,
       [{", ".join(map(_pivot_column_sql, CONSTANT_COLUMNS))}] AS constant_values,
       [{", ".join(map(_pivot_column_sql, DUPLICATE_COLUMNS))}] AS copy_values,
       {_pivot_column_sql("Vlan_Tag")} AS vlan_tag, {_pivot_column_sql("Label")} AS label
FROM cells GROUP BY folder, file_name, line_no"""

_DROPPED = METADATA_COLUMNS + CONSTANT_COLUMNS + DUPLICATE_COLUMNS

PREPARE_FLOW_DATASET = f"""WITH {_CELLS},
layout AS (
    SELECT folder, list(DISTINCT column_name) AS names,
           count(DISTINCT column_name) FILTER (column_name NOT IN {_DROPPED}) AS kept
    FROM header GROUP BY folder),
records AS (
    SELECT folder, {_pivot_column_sql("Label")} AS label, {_pivot_column_sql("Flow_Duration")} AS duration,
           count(text) + count(number) AS filled, list(number ORDER BY column_name) AS measures
    FROM cells WHERE column_name NOT IN {_DROPPED} GROUP BY folder, file_name, line_no),
counts AS (
    SELECT folder,
           bool_or(NOT list_contains({string_list_sql(APPROVED_LABELS)}, replace(label, chr(65533), chr(150)))) AS strange,
           count(DISTINCT (label, measures)) FILTER (filled = kept AND duration >= 0) AS total,
           count(DISTINCT (label, measures)) FILTER (filled = kept AND duration >= 0 AND upper(label) = 'BENIGN')
               AS harmless
    FROM records JOIN layout USING (folder) GROUP BY folder)
SELECT folder,
       CASE WHEN names IS NULL THEN 'no_files'
            WHEN NOT list_contains(names, 'Label') THEN 'missing_label'
            WHEN NOT list_has_all(names, {string_list_sql(MANDATORY_COLUMNS)}) THEN 'missing_columns'
            WHEN strange THEN 'unknown_label' ELSE 'success' END AS status,
       CASE WHEN status = 'success' THEN coalesce(total, 0) END AS total_records,
       CASE WHEN status = 'success' THEN kept::INT + 1 END AS total_columns,
       CASE WHEN status = 'success' THEN coalesce(total - harmless, 0) END AS attacks,
       CASE WHEN status = 'success' THEN coalesce(harmless, 0) END AS benign
FROM (SELECT DISTINCT folder FROM capture_lines) LEFT JOIN layout USING (folder) LEFT JOIN counts USING (folder)"""
