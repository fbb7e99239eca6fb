"""DuckDB SQL equivalents of the queries in ``ingest``."""

from clickcast.plans import shared_sql as sql
from clickcast.schema import FIELDS, REQUIRED_FIELDS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_PARSED_LINES_CTES = f"""
split AS MATERIALIZED (
    SELECT *, ',' || if(line_no = 1, regexp_replace(line_text, '^\\x{{FEFF}}', ''), line_text) AS t,
        CASE WHEN regexp_full_match(t, '(,({_CSV_FIELD_PATTERN}))+') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(t, ',({_CSV_FIELD_PATTERN})', 1)] END AS fields
    FROM csv_lines),
files AS (
    SELECT file_name, any_value(line_text) FILTER (line_no = 1) AS header,
        coalesce(any_value([lower(f) FOR f IN fields]) FILTER (line_no = 1), []) AS names
    FROM split GROUP BY file_name),
lines AS (
    SELECT *, [n FOR n IN {list(REQUIRED_FIELDS)} IF NOT list_contains(names, n)] AS missing,
        CASE WHEN line_no = 1 THEN 'header' WHEN line_text IN ('', header) THEN 'skipped'
            WHEN len(fields) = len(names) THEN 'sound' ELSE 'malformed' END AS status
    FROM split JOIN files USING (file_name))"""

CHECK_CSV_FILES = f"""
WITH {_PARSED_LINES_CTES}
SELECT file_name, len(missing) = 0 AS accepted,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    list_contains(names, 'id') AS has_id, list_contains(names, 'click') AS has_click,
    count(*) FILTER (status = 'sound') AS sound_lines,
    count(*) FILTER (status = 'malformed') AS malformed_lines,
    count(*) FILTER (status = 'skipped') AS skipped_lines
FROM lines GROUP BY ALL"""

INFER_CSV_TYPES = f"""
WITH {_PARSED_LINES_CTES},
cells AS (
    SELECT *, CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(trim(value) AS HUGEINT) END AS whole
    FROM (
        SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS value
        FROM lines WHERE status = 'sound')
    WHERE value <> '')
SELECT file_name, position::INT AS position, column_name,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN count(TRY_CAST(whole AS INT)) = count(value) THEN 'int'
        WHEN count(TRY_CAST(whole AS BIGINT)) = count(value) THEN 'bigint'
        WHEN count(TRY_CAST(whole AS DECIMAL(38, 0))) = count(value) THEN 'decimal'
        WHEN count({sql.number("value")}) = count(value) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(value) AS n_values
FROM (
    SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name
    FROM files)
LEFT JOIN cells USING (file_name, position) GROUP BY file_name, position, column_name"""

_FIELDS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(names, '{f}')], '') AS {f}" for f in FIELDS
)

STAGE_CSV_FILES = f"""
WITH {_PARSED_LINES_CTES}
SELECT *, {sql.HOUR_START}::DATE AS day
FROM (SELECT file_name, line_no, {_FIELDS_BY_HEADER} FROM lines WHERE status = 'sound' AND missing = [])"""

UPSERT_IMPRESSIONS = f"""
SELECT * FROM impressions
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in FIELDS)}) = 1"""
