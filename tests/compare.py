"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def query_rows(data_dir: str, query: str) -> list[dict]:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pylist()


def read_stored_rows(base_dir: str, *path_parts: str) -> list[dict]:
    """Read the rows of a Parquet table in file order, without Spark."""
    path = Path(base_dir, *path_parts)
    part_files = sorted(path.rglob("*.parquet")) if path.is_dir() else [path]
    return [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = (
        tuple(row[name] for name in columns or df.columns) for row in collect_dicts(df)
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance because summation order can vary."""
    actual_counts, expected_counts = (
        Counter(
            map(_to_hashable, rows if isinstance(rows, list) else collect_dicts(rows))
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(counts.elements(), key=_non_float_sort_key)
        for counts in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    unmatched = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(extra, missing)
        if not _is_close(actual_row, expected_row)
    ]
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    assert (
        not unmatched
    ), f"{len(unmatched)} rows differ (actual, expected): {unmatched[:2]}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, column order, types and rows as ``query`` run on ``data_dir``."""
    with connect(data_dir) as connection:
        expected: pa.Table = connection.sql(query).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_rows(df, expected.to_pylist())


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _non_float_sort_key(row: tuple) -> str:
    return repr([item for item in row if not isinstance(item[1], float)])


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
    return one == other
