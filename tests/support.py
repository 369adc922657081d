"""Test helpers for running SQL on source tables and comparing results regardless of row order."""

from __future__ import annotations

import csv
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField

from stallwise.definitions import build_definition_sql
from stallwise.sources.schemas import SCHEMAS


def _widen_decimal_sql(field: StructField) -> str:
    """Return the select expression for a field, widening decimal precision from 18 to 19.

    DuckDB multiplies decimals of up to 18 digits in 64 bits, which overflows for large amounts.
    """
    if isinstance(field.dataType, DecimalType) and field.dataType.precision == 18:
        return f"{field.name}::DECIMAL(19, {field.dataType.scale}) AS {field.name}"
    return field.name


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            columns = (
                ", ".join(map(_widen_decimal_sql, SCHEMAS.get(path.stem, []))) or "*"
            )
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT {columns} FROM '{file_pattern}'"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(sql: str, data_dir: str, *definition_names: str) -> list[tuple]:
    """Run a query with the named SQL definitions available as CTEs and return its rows."""
    ctes = ", ".join(
        f"{name} AS ({build_definition_sql(name)})" for name in definition_names
    )
    return run_sql(
        f"WITH {ctes} SELECT * FROM ({sql})" if definition_names else sql, data_dir
    )[1]


def _group_by_exact_values(rows: Iterable[Sequence]) -> dict[tuple, list[list[float]]]:
    grouped = defaultdict(list)
    for row in rows:
        key = tuple(float if isinstance(value, float) else value for value in row)
        grouped[key].append([value for value in row if isinstance(value, float)])
    for float_rows in grouped.values():
        float_rows.sort(key=lambda values: [round(value, 6) for value in values])
    return grouped


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual_groups = _group_by_exact_values(actual)
    expected_groups = _group_by_exact_values(expected)
    extra = [
        key
        for key in list(actual_groups)
        if len(actual_groups[key]) > len(expected_groups[key])
    ]
    missing = [
        key
        for key in list(expected_groups)
        if len(expected_groups[key]) > len(actual_groups[key])
    ]
    assert not extra and not missing, f"surplus: {extra[:3]}, missing: {missing[:3]}"
    for key in actual_groups:
        for left, right in zip(actual_groups[key], expected_groups[key]):
            is_close = [
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                for a, b in zip(left, right)
            ]
            assert all(is_close), f"in {key}: {left} is not {right}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for one column), sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def read_parquet_rows(directory: Path | str) -> list[dict]:
    """Read the rows of a Parquet directory in storage order, without Spark."""
    part_files = sorted(Path(directory).glob("*.parquet"))
    assert part_files, f"{directory} holds no table"
    return [
        row for path in part_files for row in pq.ParquetFile(path).read().to_pylist()
    ]


def read_csv_rows(directory: Path, file_pattern: str = "*.csv") -> list[dict]:
    """Read the rows of a CSV directory in storage order, without Spark."""
    texts = [
        path.read_bytes().decode() for path in sorted(directory.glob(file_pattern))
    ]
    return [row for text in texts for row in csv.DictReader(StringIO(text, newline=""))]


def list_data_files(directory: Path | str) -> set[str]:
    """List the part files under a directory, recursively. Every write generates new file names."""
    return {str(path) for path in Path(directory).rglob("part-*")}


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_matches_definition(
    result_df: DataFrame, definition_name: str, data_dir: str
) -> int:
    """Assert that a DataFrame matches its SQL definition and return the row count."""
    expected_columns, expected_rows = run_sql(
        build_definition_sql(definition_name), data_dir
    )
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)
