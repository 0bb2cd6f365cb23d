"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the datasets in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    return _to_arrow_table(data).to_pylist()


def sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples of the given columns (all columns by default)."""
    table = _to_arrow_table(data.select(list(columns)) if columns else data)
    values = (column.to_pylist() for column in table.columns)
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        sorted_tuples(actual), sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that compares doubles last, so rounding cannot reorder distinct rows."""
    exact = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    doubles = [
        (math.inf if math.isnan(v) else v,) if isinstance(v, float) else () for v in row
    ]
    return exact + doubles


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
