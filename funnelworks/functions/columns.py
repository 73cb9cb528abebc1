"""General helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` branch, or ``default`` if none matches."""
    first_branch, *other_branches = branches
    case_expr = when(*first_branch)
    for condition, value in other_branches:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def sums(column_names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name and coalescing a null sum to 0."""
    return [expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in column_names]
