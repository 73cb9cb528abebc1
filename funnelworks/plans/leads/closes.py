"""Restatements of monthly lead counts at each subsequent month-end close.

A lead is counted in the month of its entity's last touch. A late-arriving touch can therefore add a lead to a closed
month, a newer touch removes it, and a soft delete reassigns it to an earlier touch. All closes are computed in a single
scan of the feed, and an entity has rows only for the closes at which its last touch can change. Touches are aggregated
to those rows before windowing, so the work for even the most skewed account is bounded by the number of closes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from funnelworks.functions.columns import sums
from funnelworks.functions.dates import UTC, local_date, month_of
from funnelworks.operators.filters import filter_as_of, filter_not_null
from funnelworks.operators.ranking import explode_by_party
from funnelworks.plans.leads.categories import categorize
from funnelworks.plans.leads.touches import TOUCH_ORDER, with_channel_label
from funnelworks.reporting_calendar import Calendar
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import DatePartitionedTable

MOVEMENT_TYPES = ("added", "superseded", "retracted")
CLOSE_SCHEMA = """
    close_month date, lead_month date, category string,
    lead_count bigint, added bigint, superseded bigint, retracted bigint
"""


class CloseTable(DatePartitionedTable):
    column = "close_month"


def close_table(spark: SparkSession, output_dir: str) -> CloseTable:
    return CloseTable(spark, join_path(output_dir, "lead_closes"), CLOSE_SCHEMA)


def _touch_validity_intervals(
    feed: DataFrame, as_of: date, first: date, last: date, zone: str
) -> DataFrame:
    """Return each touch's validity interval ``[since, gone)`` in close months; ``gone`` is null if still valid."""
    arrival = struct("loaded_at", "ts", "lead_id", "account_id", "channel")
    lifecycles = (
        filter_not_null(feed, "is_deleted", "loaded_at")
        .groupBy("touch_id")
        .agg(
            F.min(when(~col("is_deleted"), arrival)).alias("arrival"),
            F.min(
                when(col("is_deleted"), month_of(local_date("loaded_at", zone)))
            ).alias("gone"),
        )
    )
    touches = filter_as_of(
        lifecycles.select("touch_id", "arrival.*", "gone"), "ts", as_of, zone=zone
    ).withColumns(
        {
            "since": greatest(month_of(local_date("loaded_at", zone)), lit(first)),
            "gone": when(col("gone") <= last, col("gone")),
        }
    )
    return touches.where(col("since") <= last).where("gone IS NULL OR since < gone")


def _lead_movements(touch_intervals: DataFrame) -> DataFrame:
    """Return a row with the ``move`` type for each ``close`` where a ``touch`` starts or stops counting as a lead."""
    touch = struct(*TOUCH_ORDER, "is_owner", "channel", "gone")
    closes = expr("explode(sequence(since, coalesce(gone, since), INTERVAL 1 MONTH))")
    candidates = (
        explode_by_party(with_channel_label(touch_intervals))
        .withColumn("close", closes)
        .groupBy("entity_id", "kind", "close")
        .agg(
            F.max(when(isnull("gone"), touch)).alias("lasting"),
            F.max(when(col("close") < col("gone"), touch)).alias("passing"),
        )
    )
    entity_window = Window.partitionBy("entity_id", "kind").orderBy("close")
    latest_touches = candidates.withColumn(
        "latest", greatest(F.max("lasting").over(entity_window), "passing")
    )
    changes = latest_touches.withColumn(
        "former", lag("latest").over(entity_window)
    ).where("NOT (latest <=> former)")
    loss_type = "if(former.gone <= close, 'retracted', 'superseded')"
    movements = changes.selectExpr(
        "close", f"stack(2, latest, 'added', former, {loss_type}) AS (touch, move)"
    )
    return movements.where("touch.is_owner")


def lead_restatements(
    feed: DataFrame,
    channels: DataFrame,
    calendar: Calendar,
    first_close: date | None = None,
    last_close: date | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Compute lead counts and movements since the previous close, per close, touch month and category.

    In ``feed``, a touch arrives with its first non-deleted row. A tombstone (a deleted row with the same id, which
    needs no touch attributes) retracts it permanently. The touch is valid from its arrival month (inclusive) to its
    retraction month (exclusive). The leads at a close are the latest valid touches up to the report date. A lost lead
    is classified as ``retracted`` or otherwise ``superseded``. Duplicate deliveries have no effect.

    A close is identified by any date in its month; the range defaults to the calendar's months. All leads count as
    added in the calendar's first month, so a later close has the same result regardless of the range computed.
    """
    first = (first_close or calendar.start).replace(day=1)
    last = (last_close or calendar.report_date).replace(day=1)
    if last < first:
        raise ValueError(f"the last close, {last}, is before the first, {first}")
    baseline_close = (
        (first - timedelta(days=1)).replace(day=1)
        if first > calendar.first_month
        else first
    )
    movements = _lead_movements(
        _touch_validity_intervals(
            feed, calendar.report_date, baseline_close, last, zone
        )
    )
    lead_month = month_of(local_date("touch.ts", zone)).alias("lead_month")
    movement_counts = movements.groupBy("close", lead_month, "touch.channel").agg(
        *[
            count_if(col("move") == movement).alias(movement)
            for movement in MOVEMENT_TYPES
        ]
    )
    later_closes = sequence("close", lit(last), expr("INTERVAL 1 MONTH"))
    carried_forward = categorize(movement_counts, channels).withColumn(
        "close_month", explode(later_closes)
    )
    current_movements = {
        movement: expr(f"if(close_month = close, {movement}, 0)")
        for movement in MOVEMENT_TYPES
    }
    return (
        carried_forward.withColumns(
            {"lead_count": expr("added - superseded - retracted"), **current_movements}
        )
        .where(col("close_month") >= first)
        .groupBy("close_month", "lead_month", "category")
        .agg(*sums(["lead_count", *MOVEMENT_TYPES]))
        .where("lead_count + superseded + retracted > 0")
    )


def write_closes(restatements: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite only the ``close_month`` partitions present in ``restatements``, and return the stored rows."""
    return close_table(restatements.sparkSession, output_dir).replace_dates(
        restatements, ["lead_month", "category"]
    )
