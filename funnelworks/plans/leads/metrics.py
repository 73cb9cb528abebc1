"""Lead, spend and enrollment metrics per category, for each day and the periods containing it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from funnelworks.functions.dates import GRAINS, GRAINS_AND_TOTAL, UTC
from funnelworks.functions.numbers import round_metric, safe_ratio
from funnelworks.operators.filters import filter_as_of
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.periods import period_totals
from funnelworks.operators.reshape import union_all
from funnelworks.operators.spines import date_spine, densify
from funnelworks.plans.leads.categories import (
    lead_categories,
    mapped_categories,
    touched_channels,
)
from funnelworks.plans.leads.touches import last_touch
from funnelworks.reporting_calendar import Calendar
from funnelworks.sources.workspace import materialize

LEAD_MEASURES = ("lead_count", "lead_spend", "enrollments")


def category_spend(
    ad_spend: DataFrame, touched: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Return unrounded ``lead_spend`` per day and channel, with its category, for the ``touched_channels``."""
    daily_spend = (
        filter_as_of(ad_spend, "spend_date", as_of, since)
        .groupBy(col("spend_date").alias("date"), lower("channel").alias("channel"))
        .agg(F.sum("spend").alias("lead_spend"))
    )
    return join_dimension(
        daily_spend, touched.where("is_named").drop("is_named"), ["channel"], "inner"
    )


def with_efficiency_metrics(totals: DataFrame) -> DataFrame:
    """Round each period's spend, then add cost per lead and ``ffc`` (enrollments per 100 leads)."""
    per_mille = safe_ratio("1000 * enrollments", "lead_count")
    return totals.withColumn("lead_spend", round_metric("lead_spend")).withColumns(
        {
            "lead_cpl": safe_ratio("lead_spend", "lead_count"),
            "ffc": (per_mille.cast("decimal(19,0)") / 10).cast("decimal(9,1)"),
        }
    )


def _lead_facts(
    touches: DataFrame, channels: DataFrame, calendar: Calendar, zone: str
) -> DataFrame:
    leads = last_touch(touches, channels, calendar.report_date, calendar.start, zone)
    return leads.selectExpr("date", "category", "1 AS lead_count")


def _aggregate_by_period(
    facts: DataFrame,
    categories: DataFrame,
    measures: tuple[str, ...],
    calendar: Calendar,
    grains: tuple[str, ...] = GRAINS,
) -> DataFrame:
    daily_totals = densify(
        date_spine(categories, calendar.start, calendar.report_date), facts, measures
    )
    return period_totals(daily_totals, ["category"], measures, grains)


def lead_counts(
    touches: DataFrame, channels: DataFrame, calendar: Calendar, zone: str = UTC
) -> DataFrame:
    """Count leads per category and period. Each entity counts once, on the date of its last touch."""
    leads = _lead_facts(touches, channels, calendar, zone)
    return _aggregate_by_period(
        leads,
        lead_categories(touched_channels(touches, channels)),
        ("lead_count",),
        calendar,
    )


def lead_spend(
    ad_spend: DataFrame, touches: DataFrame, channels: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum spend per category and period, rounding only after aggregation."""
    touched = materialize(touched_channels(touches, channels), "channels")
    spend = category_spend(ad_spend, touched, calendar.start, calendar.report_date)
    totals = _aggregate_by_period(
        spend, lead_categories(touched), ("lead_spend",), calendar
    )
    return totals.withColumn("lead_spend", round_metric("lead_spend"))


def attributed_enrollments(
    attributed: DataFrame, channels: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count enrollments per last-touch category, by period and cumulatively."""
    enrollments = attributed.withColumn("enrollments", lit(1))
    return _aggregate_by_period(
        enrollments,
        mapped_categories(channels),
        ("enrollments",),
        calendar,
        GRAINS_AND_TOTAL,
    )


def lead_efficiency(
    attributed: DataFrame,
    ad_spend: DataFrame,
    touches: DataFrame,
    channels: DataFrame,
    calendar: Calendar,
    zone: str = UTC,
) -> DataFrame:
    """Compute cost per lead and lead-to-enrollment conversion rate per category and period."""
    touched = materialize(touched_channels(touches, channels), "channels")
    facts = union_all(
        _lead_facts(touches, channels, calendar, zone),
        category_spend(ad_spend, touched, calendar.start, calendar.report_date),
        attributed.selectExpr("date", "category", "1 AS enrollments"),
    )
    totals = _aggregate_by_period(
        facts, lead_categories(touched), LEAD_MEASURES, calendar
    )
    return with_efficiency_metrics(totals).drop(*LEAD_MEASURES)
