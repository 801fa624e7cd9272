"""Test helpers for writing small tables and raw files and for comparing results."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import Lakehouse
from tillhouse.session import configured
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.raw_zone import LINE_TABLE_COLUMNS

TABLE_SCHEMAS = {
    "raw_lines": LINE_TABLE_COLUMNS,
    **{feed.name: feed.table_columns for feed in FEEDS},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema))), schema
    )


def write_table(
    data_dir: Path, table_name: str, rows: Sequence[tuple], parts: int = 1
) -> None:
    """Append rows to a table in `data_dir`, distributing them round-robin across `parts` new Parquet files."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    table_path = data_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    first_part = len(list(table_path.iterdir()))
    for part in range(parts):
        pq.write_table(
            _to_arrow_table(rows[part::parts], schema),
            table_path / f"part-{first_part + part}.parquet",
        )


def write_files(base_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write each file's lines under `base_dir` and return the directory path."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for path, lines in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(base_dir)


def list_data_files(lake: Lakehouse, *tables: str) -> set[str]:
    """Return the tables' data files. Every write uses new file names, so an unchanged path was not rewritten."""
    return {file for table in tables for file in lake.read(table).inputFiles()}


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return how many rows its Parquet scans decoded."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def prefetch_test_results(
    request: pytest.FixtureRequest, param_name: str, compute_result: Callable
) -> Iterator[dict]:
    """Run `compute_result` concurrently on the `param_name` value of each selected test that uses the fixture.

    Use with `yield from` in a fixture. Yields a dict mapping each parameter value to the future of its result.
    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            value: pool.submit(compute_result, value)
            for value in (test.callspec.params[param_name] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{table_name}.parquet"
            if table_path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{table_path / '*.parquet' if table_path.is_dir() else table_path}'"
                )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and floating-point columns last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, context: str = ""
) -> None:
    """Assert that column names and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names, context
    assert (
        actual.num_rows == expected.num_rows
    ), f"{context}: {actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{context}: got {actual_row}, expected {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
