"""Aggregations of daily series at multiple time grains.

Inputs have a ``date`` column and outputs have one row per date, key and ``grain``. Facts are aggregated
by day before any window function runs, so the date range bounds the size of every window partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    stack,
    when,
    zeroifnull,
)

from funnelworks.functions.columns import sums
from funnelworks.functions.dates import GRAINS, TOTAL, period_start
from funnelworks.functions.numbers import safe_ratio
from funnelworks.operators.filters import filter_as_of
from funnelworks.operators.reshape import union_all
from funnelworks.operators.spines import date_spine


def explode_by_grain(df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Repeat each row per ``grain``, with the ``period_start`` of its date."""
    stack_args = [
        arg for grain in grains for arg in (lit(grain), period_start("date", grain))
    ]
    return df.select(
        "*", stack(lit(len(grains)), *stack_args).alias("grain", "period_start")
    )


def _full_period_window(keys: Sequence[str]) -> WindowSpec:
    # Rows with equal sort keys share a range frame, so it spans the whole period for calendar grains and
    # is cumulative for 'total'. This lets a single sort cover every grain.
    sort_key = when(col("grain") == TOTAL, col("date"))
    return Window.partitionBy(*keys, "grain", "period_start").orderBy(sort_key)


def _period_to_date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "grain", "period_start").orderBy("date")


def _sum_over(
    df: DataFrame, window: WindowSpec, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    totals = [zeroifnull(F.sum(name).over(window)).alias(name) for name in measures]
    return df.select("date", *keys, "grain", *totals)


def period_totals(
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Sum each measure over the full period containing the date. The 'total' grain is a running sum."""
    return _sum_over(
        explode_by_grain(daily, grains), _full_period_window(keys), keys, measures
    )


def period_to_date(
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Sum each measure from the start of the period through the date."""
    return _sum_over(
        explode_by_grain(daily, grains), _period_to_date_window(keys), keys, measures
    )


def running_totals(
    daily: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its running total, leaving other columns unchanged."""
    running_window = Window.partitionBy(*keys).orderBy("date")
    return daily.withColumns(
        {name: zeroifnull(F.sum(name).over(running_window)) for name in measures}
    )


def period_averages(
    facts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Return the rounded mean of the integer ``value_col`` over each period's facts, not over daily means."""
    daily = facts.groupBy("date", *keys).agg(
        F.sum(value_col).alias("_sum"), count(value_col).alias("_count")
    )
    totals = period_totals(daily, keys, ["_sum", "_count"], grains)
    return totals.select(
        "date", *keys, "grain", safe_ratio("_sum", "_count").alias(value_col)
    )


def member_activity_dates(
    facts: DataFrame, keys: Sequence[str], member_col: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key, member and ``date``, with the ``previous_date`` on which that member was active.

    Distinct counts are not additive across days, but first occurrences are: a member is new to a period exactly
    when its previous date is null or precedes the period. ``members`` is 1, or 0 for a null member.
    """
    is_member = expr(f"int(`{member_col}` IS NOT NULL) AS members")
    daily = facts.groupBy(member_col, *keys, "date").agg(is_member, *sums(measures))
    return daily.withColumn(
        "previous_date",
        lag("date").over(Window.partitionBy(member_col, *keys).orderBy("date")),
    )


def period_distinct_counts(
    facts: DataFrame,
    keys: Sequence[str],
    member_col: str,
    grains: Sequence[str] = GRAINS,
    to_date: Sequence[str] = (),
) -> DataFrame:
    """Return the exact distinct count of ``members`` over each full period. The 'total' grain is cumulative.

    The ``to_date`` measures are summed from the period's start through the date in the same pass.
    """
    activity_counts = (
        member_activity_dates(facts, keys, member_col, to_date)
        .groupBy(*keys, "date", "previous_date")
        .agg(*sums(["members", *to_date]))
    )
    new_members = expr("sum(if(previous_date >= period_start, 0, members)) AS members")
    daily = (
        explode_by_grain(activity_counts, grains)
        .groupBy(*keys, "grain", "period_start", "date")
        .agg(new_members, *sums(to_date))
    )
    members = F.sum("members").over(_full_period_window(keys)).alias("members")
    to_date_totals = [
        F.sum(name).over(_period_to_date_window(keys)).alias(name) for name in to_date
    ]
    return daily.select("date", *keys, "grain", members, *to_date_totals)


def running_distinct_counts(
    facts: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return the exact cumulative distinct count of ``members`` for each date that has facts."""
    return period_distinct_counts(facts, keys, member_col, [TOTAL]).drop("grain")


def point_in_time_totals(
    changes: DataFrame,
    dimensions: DataFrame,
    measures: Sequence[str],
    start_date: date,
    end_date: date,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Return period-to-date totals as known on each date from ``start_date`` through ``end_date``.

    A change applies to its effective ``date`` but is visible only from ``known_on``, which is that day or
    later. For example, a cancellation restates its enrollment date. A change affects a grain only while
    the period containing its effective date is still open. All report dates are computed in one pass.
    """
    keys = dimensions.columns
    visible_from = greatest("known_on", lit(start_date)).alias("date")
    daily = (
        filter_as_of(changes, "known_on", end_date)
        .groupBy(*keys, col("date").alias("_restated"), visible_from)
        .agg(*sums(measures))
    )
    spine = date_spine(dimensions, start_date, end_date).selectExpr(
        "*", "date AS _restated", "true AS _on_spine"
    )
    # The date range now bounds the rows per key, so all later steps, including the caller's, can share one shuffle.
    dense = (
        explode_by_grain(union_all(daily, spine).repartition(*keys), grains)
        .where("_restated >= period_start")
        .groupBy(*keys, "grain", "period_start", "date")
        .agg(*sums(measures), F.max("_on_spine").alias("_on_spine"))
        .where("_on_spine")
    )
    return _sum_over(dense, _period_to_date_window(keys), keys, measures)
