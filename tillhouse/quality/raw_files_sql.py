"""DuckDB reference queries that tests use to verify the raw file checks."""

from tillhouse.sources.delimited_sql import (
    FILE_HEADERS,
    FILE_RECORDS,
    parse_value,
    parse_date,
    unquote,
)
from tillhouse.sources.feeds import FEEDS

FILE_DELIMITERS = f"""
SELECT file_path, coalesce(commas, 0)::INTEGER AS commas, coalesce(semicolons, 0)::INTEGER AS semicolons,
       delimiter, header IS NULL AS is_empty
FROM (SELECT DISTINCT file_path FROM raw_lines) LEFT JOIN ({FILE_HEADERS}) USING (file_path)
"""

CLEAN_HEADERS = f"""
SELECT *, CASE WHEN clean_name = '' THEN 'empty'
               WHEN position > min(position) OVER (PARTITION BY file_path, clean_name) THEN 'clash'
               ELSE 'ok' END AS status
FROM (SELECT file_path, generate_subscripts(raw_names, 1)::INTEGER AS position,
             unnest(raw_names) AS raw_name, unnest(clean_names) AS clean_name
      FROM ({FILE_HEADERS}) WHERE ends_with(file_path, '.csv'))
"""

INFERRED_TYPES = rf"""
WITH fields AS (
    SELECT file_path, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM ({FILE_RECORDS})),
texts AS (SELECT file_path AS path, place, {unquote("field")} AS v FROM fields)
SELECT file_path, position, clean_name, count(v) AS value_count,
       CASE count(v)
           WHEN 0 THEN 'string'
           WHEN count({parse_value("v", "[+-]?[0-9]+", "INTEGER")}) THEN 'int'
           WHEN count({parse_value("v", "[+-]?[0-9]+", "BIGINT")}) THEN 'bigint'
           WHEN count_if(regexp_full_match(trim(v, ' '), '[+-]?[0-9]+(\.[0-9]+)?|NaN')) THEN 'double'
           WHEN count({parse_date("v")}) THEN 'date'
           WHEN count_if(lower(trim(v, ' ')) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string' END AS inferred_type
FROM ({CLEAN_HEADERS}) LEFT JOIN texts ON path = file_path AND place = position AND v <> ''
GROUP BY file_path, position, clean_name
"""

FIELD_COUNT_MISMATCHES = f"""
SELECT file_path, line_no, line_text,
       len(clean_names)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields,
       CASE WHEN starts_with(fields[-1], '"') AND NOT contains(replace(fields[-1][2:], '""', ''), '"') THEN 'open_quote'
            WHEN found_fields < expected_fields THEN 'too_few'
            WHEN found_fields > expected_fields THEN 'too_many' END AS problem,
       line_no = last_line_no AS is_last_record
FROM ({FILE_RECORDS}) WHERE table_name IS NOT NULL AND problem IS NOT NULL
"""

_DECLARED_COLUMNS = ", ".join(
    f"('{feed.name}', '{column}')" for feed in FEEDS for column in feed.columns
)

SCHEMA_DRIFT = f"""
WITH files AS (SELECT * FROM ({FILE_HEADERS}) WHERE table_name IS NOT NULL),
mentions AS (
    SELECT file_path, unnest(clean_names) AS column_name, 1 AS found, 0 AS declared FROM files
    UNION ALL
    SELECT file_path, name, 0, 1 FROM files JOIN (VALUES {_DECLARED_COLUMNS}) d(table_name, name) USING (table_name))
SELECT file_path, column_name, table_name,
       CASE WHEN sum(declared) = 0 THEN 'unexpected' WHEN sum(found) = 0 THEN 'missing'
            WHEN sum(found) > 1 THEN 'repeated' END AS problem,
       record_count AS affected_records
FROM mentions JOIN files USING (file_path)
GROUP BY file_path, column_name, table_name, record_count HAVING problem IS NOT NULL
"""

DUPLICATE_FILES = f"""
WITH records AS MATERIALIZED (SELECT file_path, table_name, record_count, line_text FROM ({FILE_RECORDS})),
landings AS (SELECT file_path, max(landed_ts) AS landed_ts FROM raw_lines GROUP BY file_path),
origins AS (
    SELECT table_name, line_text, first(file_path ORDER BY landed_ts, file_path) AS copy_of
    FROM records JOIN landings USING (file_path) GROUP BY table_name, line_text)
SELECT file_path, table_name, copy_of, record_count, count(*) AS copied_records
FROM records JOIN origins USING (table_name, line_text)
WHERE copy_of <> file_path GROUP BY ALL HAVING count(*) > record_count / 2
"""
