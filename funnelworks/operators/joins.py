"""Dimension lookups and temporal joins.

These joins use no broadcast hints. Spark broadcasts a side when its measured size is small and shuffles
otherwise, so a dimension can grow without breaking a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    desc_nulls_first,
    explode,
    expr,
    isnull,
    last,
    last_day,
    lit,
    lower,
    month,
    sequence,
    struct,
    when,
    year,
)

from funnelworks.functions.dates import UTC, local_date, shift_date
from funnelworks.operators.filters import filter_not_null, filter_not_deleted
from funnelworks.operators.ranking import earliest_per_key, latest_per_key
from funnelworks.sources.workspace import materialize


def force_reshuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Force a new shuffle for the next operation on ``keys``, without changing the data.

    Spark skips the shuffle when data is already partitioned by a key, which leaves a hot key in one task.
    Wrapping the key in a no-op expression hides that partitioning and costs nothing if there is none.
    """
    return df.withColumns(
        {key: expr(f"if(`{key}` IS NULL, NULL, `{key}`)") for key in keys}
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with one row per key, keeping the join eligible for skew handling.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of the join read directly
    from a shuffle and no downstream step relies on their partitioning. The join therefore must not share
    its shuffle with an upstream aggregation of the dimension or a downstream aggregation of the result.
    """
    joined = df.join(force_reshuffle(dimension, keys), list(keys), how)
    return force_reshuffle(joined, keys)


def join_active_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply ``join_dimension``, excluding soft-deleted dimension rows."""
    return join_dimension(
        df, filter_not_deleted(dimension).drop("is_deleted"), keys, how
    )


def filter_by_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    condition: Column | str = "true",
) -> DataFrame:
    """Keep rows whose key matches a dimension row that satisfies ``condition`` (a left semi join)."""
    return join_dimension(
        df, dimension.where(condition).select(*keys).distinct(), keys, "left_semi"
    )


def map_category(
    df: DataFrame, mapping: DataFrame, key: str, category_col: str, default: str
) -> DataFrame:
    """Add ``category`` by looking up ``category_col`` on a case-insensitive ``key``, falling back to ``default``.

    Mappings are maintained manually, so a duplicate key resolves to its smallest category to avoid join fan-out.
    """
    lookup = mapping.groupBy(lower(key).alias("_key")).agg(
        F.min(category_col).alias("category")
    )
    mapped = join_dimension(df.withColumn("_key", lower(key)), lookup, ["_key"])
    return mapped.withColumn("category", coalesce("category", lit(default))).drop(
        "_key"
    )


def asof_join_daily(
    left_df: DataFrame,
    events: DataFrame,
    key: str,
    order: Sequence[str],
    zone: str = UTC,
    forward: bool = False,
) -> DataFrame:
    """Perform an ``asof_join`` for a left side with only a few rows per key and ``date``.

    Events are deduplicated to one per key and day, then unioned with the left side. This bounds the rows
    per key by the date range and avoids pairing each row with every candidate event.
    """
    event_cols = [name for name in events.columns if name != key]
    dated = filter_not_null(events, key, order[0]).withColumn(
        "date", local_date(order[0], zone)
    )
    daily = (earliest_per_key if forward else latest_per_key)(
        dated, [key, "date"], order
    )
    timeline = left_df.unionByName(
        daily.select(key, "date", struct(*event_cols).alias("_event")),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(desc_nulls_first("date") if forward else "date", isnull("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "_match", last("_event", ignorenulls=True).over(running_window)
    )
    return filled.where("_event IS NULL").select(*left_df.columns, "_match.*")


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    order: Sequence[str],
    zone: str = UTC,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event for its key dated on or before the row's ``date``.

    With ``forward``, use the earliest event on or after that date. ``order`` ranks events and must start with their
    timestamp. Matching is by date, so any same-day event qualifies. Unmatched rows are kept, with null event columns.
    ``df`` is materialized first because it is read twice: for its distinct dates and for the final join.
    """
    df = materialize(df, "asof")
    matches = asof_join_daily(
        df.select(key, "date").distinct(), events, key, order, zone, forward
    )
    return join_dimension(df, matches, [key, "date"])


def shift_by_months(
    series: DataFrame, keys: Sequence[str], value_col: str, months: int = 1
) -> DataFrame:
    """Shift a daily series ``months`` later as ``prior_<value_col>``; month-end values fill out longer months."""
    shifted_date = shift_date("date", "month", months)
    target_dates = F.filter(
        sequence(shifted_date, date_add(shifted_date, 3)),
        lambda day: shift_date(day, "month", -months) == col("date"),
    )
    return series.select(
        explode(target_dates).alias("date"),
        *keys,
        col(value_col).alias(f"prior_{value_col}"),
    )


def with_prior_period(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    months: int = 1,
) -> DataFrame:
    """Add ``prior_<value_col>``: the series value on the same day ``months`` earlier, clamped to month end."""
    joined = join_dimension(
        df, shift_by_months(series, keys, value_col, months), [*keys, "date"]
    )
    return joined.select(*df.columns, f"prior_{value_col}")


def with_opening_balance(
    balances: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``opening_<value_col>``: the daily balance on the last day of the previous month, or null if missing."""
    prior_month_window = (
        Window.partitionBy(*keys)
        .orderBy(12 * year("date") + month("date"))
        .rangeBetween(-1, -1)
    )
    closing_balance = F.max(when(col("date") == last_day("date"), col(value_col)))
    return balances.withColumn(
        f"opening_{value_col}", closing_balance.over(prior_month_window)
    )


def filter_by_cutoff(
    events: DataFrame,
    cutoffs: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    zone: str = UTC,
) -> DataFrame:
    """Keep events whose ``ts`` is dated on or before their key's ``cutoff``. A null cutoff keeps them all."""
    joined = join_dimension(events, cutoffs, keys, how)
    return joined.where(
        isnull("cutoff") | (local_date("ts", zone) <= col("cutoff"))
    ).drop("cutoff")
