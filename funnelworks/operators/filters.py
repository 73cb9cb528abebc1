"""Row filters with explicit null handling."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from funnelworks.functions.dates import UTC, day_start
from funnelworks.functions.labels import matches_any


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_not_deleted(
    df: DataFrame, *required_cols: str, deleted_col: str = "is_deleted"
) -> DataFrame:
    """Keep rows whose soft-delete flag is explicitly false and whose ``required_cols`` are all non-null."""
    active_df = df.where(f"`{deleted_col}` = false")
    return filter_not_null(active_df, *required_cols) if required_cols else active_df


def _filter_null_aware(
    df: DataFrame, column: str, condition: Column, keep_null: bool
) -> DataFrame:
    value = col(column)
    return df.where(
        value.isNull() | condition if keep_null else value.isNotNull() & condition
    )


def exclude_values(
    df: DataFrame, column: str, values: Sequence[object], keep_null: bool
) -> DataFrame:
    """Drop the rows whose ``column`` is one of ``values``."""
    return _filter_null_aware(df, column, ~col(column).isin(list(values)), keep_null)


def filter_patterns(
    df: DataFrame,
    column: str,
    patterns: Sequence[str],
    negate: bool = False,
    keep_null: bool = False,
) -> DataFrame:
    """Keep rows that match any of the case-insensitive LIKE patterns, or none of them if ``negate`` is set."""
    matched = matches_any(column, patterns)
    return _filter_null_aware(df, column, ~matched if negate else matched, keep_null)


def filter_as_of(
    df: DataFrame, column: str, as_of: date, since: date | None = None, zone: str = UTC
) -> DataFrame:
    """Keep rows dated from ``since`` (if given) through ``as_of``, inclusive. Timestamps use their date in ``zone``."""
    df = df.where(col(column) < day_start(as_of + timedelta(days=1), zone))
    return df if since is None else df.where(col(column) >= day_start(since, zone))


def split_by_date(
    df: DataFrame, column: str, cutover: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows dated before ``cutover`` and all other rows, including those with a null date."""
    before_cutover = col(column) < lit(cutover)
    return df.where(before_cutover), df.where(~before_cutover | isnull(column))
