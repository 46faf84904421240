"""Compare a DataFrame with the result of DuckDB SQL over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clicksieve.sources.inputs import INPUTS


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for doubles."""
    actual = zip(*(column.to_pylist() for column in df.toArrow().columns))
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row}, expected {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, since doubles may differ in their final digits."""
    return [str(value) for value in row if not isinstance(value, float)], str(row)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
