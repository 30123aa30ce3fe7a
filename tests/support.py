"""Shared test helpers for building input tables, querying DuckDB and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.plans.catalog import sql_for
from newsloom.sources.tables import SCHEMAS

START = datetime(2025, 3, 3)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(**elapsed: float) -> datetime:
    """Return `START` plus a duration given as `timedelta` keyword arguments."""
    return START + timedelta(**elapsed)


def make_message(offset: int, sent_at: datetime = START, **fields: object) -> tuple:
    """Build a topic message row with `fields` as its JSON-encoded value."""
    return offset, sent_at, json.dumps(fields).encode()


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows` and a DDL `schema` string."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def evaluate_expression(
    spark: SparkSession, expression: Column, column_ddl: str, values: Iterable
) -> list:
    """Evaluate `expression` over a single column of `values` defined by `column_ddl`."""
    df = create_df(spark, column_ddl, [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def add_rows(input_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append `rows` to a table in `input_dir` as a new Parquet file."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `input_dir`, leaving unspecified tables empty."""
    for table in SCHEMAS:
        add_rows(input_dir, table, tables.get(table, []))
    return str(input_dir)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `input_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(input_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def fetch_sql_rows(input_dir: str, name: str) -> list[tuple]:
    """Run the reference SQL for `name` in DuckDB and return its rows."""
    return connect_duckdb(input_dir).execute(sql_for(name)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of `df` as tuples, sorted for comparison."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str, name: str) -> None:
    """Assert that the column names, types and rows of `df` match the reference SQL for `name`."""
    cursor = connect_duckdb(input_dir).execute(sql_for(name))
    duckdb_dtypes = [(column, str(dtype)) for column, dtype, *_ in cursor.description]
    expected_dtypes = [
        (column, _SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype in duckdb_dtypes
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), cursor.fetchall())


def assert_no_cross_join_or_row_udf(df: DataFrame) -> None:
    """Assert that the physical plan of `df` avoids join and UDF operators that scale poorly."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def cosine_similarity(left: Counter, right: Counter) -> float:
    """Return the cosine similarity of two term-count vectors, or 0 if either is empty."""
    dot = sum(count * right[term] for term, count in left.items())
    squared_norm_product = math.prod(
        sum(count**2 for count in vector.values()) for vector in (left, right)
    )
    return math.sqrt(dot**2 / squared_norm_product) if dot else 0.0


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run(name)` to a thread pool for each selected test that uses the calling fixture.

    Yield the futures keyed by each test's `name` parameter. Concurrency helps because queries
    on a few hundred rows spend most of their time in planning, which uses only one core.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(run, name)
            for name in (test.callspec.params["name"] for test in dependent_tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def _sort_key(row: Sequence) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
