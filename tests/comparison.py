"""Test helpers for comparing job results with reference SQL and for reading job output files."""

from __future__ import annotations

import gzip
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from svframes.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in an in-process DuckDB session with a view for each table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_differing_rows(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if actual.equals(expected):
        return np.empty(0, dtype=int)
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        return np.flatnonzero(
            ~is_close | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
        )
    return np.flatnonzero(
        [left != right for left, right in zip(actual.to_pylist(), expected.to_pylist())]
    )


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow()
    assert (
        actual.column_names == expected.column_names
    ), f"columns are {actual.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"types are {actual.schema.types}, not {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        diff_idx = _find_differing_rows(actual[name], expected[name])[:1]
        assert not len(
            diff_idx
        ), f"{name}: {actual.take(diff_idx).to_pylist()} is not {expected.take(diff_idx).to_pylist()}"


def assert_same_rows(result: DataFrame, expected: DataFrame) -> None:
    assert_same_table(result, expected.toArrow())


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result, run_sql(data_dir, sql))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_part_files(folder: Path) -> list[Path]:
    """Recursively list the part files under an output folder, sorted by path."""
    return sorted(folder.rglob("part-*"))


def lines_of(part: Path) -> list[str]:
    content = (
        gzip.decompress(part.read_bytes())
        if part.suffix == ".gz"
        else part.read_bytes()
    )
    return content.decode("utf-8").split("\n")[:-1]


def read_delimited_parts(
    folder: Path, separator: str = "\t"
) -> tuple[list[str], list[list[str]]]:
    """Return the header and data rows of a delimited output, asserting that all part files share the header."""
    parts = [
        [line.split(separator) for line in lines_of(part)]
        for part in list_part_files(folder)
    ]
    assert parts and all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], [row for part in parts for row in part[1:]]
