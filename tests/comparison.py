"""Helpers for running SQL definitions in DuckDB and comparing their results with Spark's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sql_definitions import build_definition_sql


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_definition(
    data_dir: str | Path, name: str, query: str = "SELECT * FROM defined"
) -> list[dict]:
    """Run a query against a SQL definition, exposed as the CTE ``defined``, and return the rows."""
    return run_sql(
        data_dir, f"WITH defined AS ({build_definition_sql(name)}) {query}"
    ).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _normalize_types(table: pa.Table) -> list[pa.DataType]:
    """Return the column types, ignoring the nullability of list elements."""
    return [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert _normalize_types(actual) == _normalize_types(expected)
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
