"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.sources.dataset import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each input table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(query, data_dir))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps as naive UTC."""
    return _to_tuples(_strip_timezones(df.toArrow()))


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that `df` has the query's column names, types and rows. Doubles are compared with a tolerance."""
    actual = _strip_timezones(df.toArrow())
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), ordered=ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], *, ordered: bool = False
) -> None:
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()
