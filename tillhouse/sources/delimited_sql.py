"""DuckDB SQL that reads delimited records out of the table `raw_lines`, for tests to compare the jobs with."""

from tillhouse.sources.feeds import FEEDS, Feed


def _split_fields(line: str) -> str:
    pattern = """delimiter || '("(?:[^"]|"")*"?[^' || delimiter || ']*|[^' || delimiter || ']*)'"""
    return f"regexp_extract_all(delimiter || {line}, {pattern}, 1)"


def unquote(field: str) -> str:
    """SQL for a field without its quotes."""
    inner = rf"""regexp_replace({field}, '^"((?:[^"]|"")*)"?', '\1')"""
    return f"""CASE WHEN starts_with({field}, '"') THEN replace({inner}, '""', '"') ELSE {field} END"""


def parse_value(text: str, pattern: str, kind: str) -> str:
    """SQL for text as a value of type `kind` if, trimmed, it matches the pattern."""
    trimmed = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {kind}) END"


def parse_date(text: str) -> str:
    """SQL for text as a real yyyy-MM-dd day."""
    day = parse_value(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
    return f"CASE WHEN NOT starts_with(trim({text}, ' '), '0000') THEN {day} END"


_FEED_NAMES = "|".join(feed.name for feed in FEEDS)
FEED_NAME_FROM_PATH = (
    rf"nullif(regexp_extract(file_path, '^({_FEED_NAMES})/[^/]*\.csv$', 1), '')"
)

FILE_HEADERS = rf"""
WITH first_lines AS (
    SELECT file_path, min(line_no) AS header_line_no, max(line_no) AS last_line_no, count(*) - 1 AS record_count,
           regexp_replace(arg_min(line_text, line_no), '^\x{{FEFF}}', '') AS header
    FROM raw_lines WHERE trim(line_text, ' ') <> '' GROUP BY file_path),
counted AS (
    SELECT *, len(string_split(header, ',')) - 1 AS commas, len(string_split(header, ';')) - 1 AS semicolons,
           CASE WHEN semicolons > commas THEN ';' ELSE ',' END AS delimiter
    FROM first_lines),
split AS (SELECT *, [{unquote("f")} FOR f IN {_split_fields("header")}] AS raw_names FROM counted)
SELECT *, [trim(regexp_replace(lower(n), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_') FOR n IN raw_names] AS clean_names,
       {FEED_NAME_FROM_PATH} AS table_name
FROM split
"""

FILE_RECORDS = f"""
SELECT *, {_split_fields("line_text")} AS fields
FROM raw_lines JOIN ({FILE_HEADERS}) USING (file_path)
WHERE line_no > header_line_no AND trim(line_text, ' ') <> ''
"""


def build_feed_query(feed: Feed) -> str:
    """SQL for the business columns and source file of all of a feed's records."""

    def value(column: str, kind: str) -> str:
        text = "nullif({}, '')".format(
            unquote(f"fields[list_position(clean_names, '{column}')]")
        )
        pattern = r"[+-]?[0-9]+(\.[0-9]+)?" if kind == "double" else "[+-]?[0-9]+"
        return text if kind == "string" else parse_value(text, pattern, kind)

    values = ", ".join(
        f"{value(column, kind)} AS {column}" for column, kind in feed.columns.items()
    )
    return f"SELECT {values}, file_path AS _source_file FROM ({FILE_RECORDS}) WHERE table_name = '{feed.name}'"
