"""Build and write the KPI report for a single report date or a date range.

Each report contains period-to-date metrics as of its date. Facts are modeled as dated deltas, so a range of
reports needs no more input scans than a single report.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, when

from funnelworks.functions.dates import GRAINS, GRAINS_AND_TOTAL, TOTAL, month_of
from funnelworks.operators.filters import filter_as_of
from funnelworks.operators.periods import point_in_time_totals
from funnelworks.operators.reshape import stack_metrics, union_all
from funnelworks.plans.leads.categories import lead_categories, touched_channels
from funnelworks.plans.leads.metrics import (
    LEAD_MEASURES,
    category_spend,
    with_efficiency_metrics,
)
from funnelworks.plans.leads.touches import enrollment_last_touch, lead_changes
from funnelworks.plans.payments import volume
from funnelworks.plans.subscriptions import metrics as subscriptions
from funnelworks.plans.subscriptions.events import clean_enrollments, subscription_exits
from funnelworks.reporting_calendar import Calendar
from funnelworks.rules import RULES, Rules
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import DatePartitionedTable
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import materialize_concurrently

REPORT_NAME = "kpi_report"
LEAD_METRICS = ("lead_count", "lead_spend", "lead_cpl", "ffc")
TIER_METRICS = (
    *subscriptions.GROSS_METRICS,
    *subscriptions.NET_METRICS,
    *subscriptions.LIT_METRICS,
    *subscriptions.CHURN_METRICS,
    *subscriptions.ENDING_METRICS,
    *subscriptions.LOSS_RATES,
)


def _earliest_period_start(day: date) -> date:
    """Return the earliest start of any period containing ``day``. In January, the week may start before the year."""
    return min(day.replace(month=1, day=1), day - timedelta(days=day.weekday()))


def _metric_at_grain(metric: str, grain: str, key: str) -> Column:
    """Return a window expression that copies a metric's value at ``grain`` to all rows with the same key and date."""
    return expr(f"max(if(grain = '{grain}', {metric}, NULL))").over(
        Window.partitionBy(key, "date")
    )


def _lead_section(
    tables: Tables,
    enrollments: DataFrame,
    touched: DataFrame,
    first: date,
    calendar: Calendar,
    zone: str,
) -> DataFrame:
    """Compute lead count, spend, cost per lead and conversion rate per category."""
    touches = tables.touches
    channels = tables.channels
    last = calendar.report_date
    since = max(calendar.start, _earliest_period_start(first))
    recent_enrollments = filter_as_of(enrollments, "enrollment_ts", last, since, zone)
    attributed = enrollment_last_touch(
        recent_enrollments, touches, tables.crm_parties, channels, zone
    )
    immutable_facts = union_all(
        category_spend(tables.ad_spend, touched, since, last),
        attributed.selectExpr("category", "date", "1 AS enrollments"),
    )
    changes = union_all(
        lead_changes(touches, channels, since, first, last, zone),
        immutable_facts.withColumn("known_on", col("date")),
    )
    totals = point_in_time_totals(
        changes, lead_categories(touched), LEAD_MEASURES, first, last
    )
    return stack_metrics(with_efficiency_metrics(totals), "category", LEAD_METRICS)


def _tier_section(
    tables: Tables,
    enrollments: DataFrame,
    exits: DataFrame,
    first: date,
    calendar: Calendar,
    rules: Rules,
) -> DataFrame:
    """Compute gross, lost and net subscriptions, balances and loss rates per tier."""
    last = calendar.report_date
    facts = subscriptions.subscription_facts(enrollments, exits, zone=rules.zone)
    facts_in_range = filter_as_of(facts, "date", last, calendar.start)
    tiers = subscriptions.paying_tiers(tables.plan_history, rules)
    totals = point_in_time_totals(
        facts_in_range, tiers, subscriptions.MEASURES, first, last, GRAINS_AND_TOTAL
    )
    # Balances and loss rates have one value per date, which the report repeats at every grain.
    balances = {
        name: _metric_at_grain(name, TOTAL, "tier")
        for name in subscriptions.ENDING_METRICS
    }
    month_to_date = {
        name: _metric_at_grain(name, "monthly", "tier")
        for name in ("starts", "lit", "churn")
    }
    metrics = subscriptions.with_all_metrics(totals).withColumns(
        balances | month_to_date
    )
    opening_accounts = when(
        month_of("date") > calendar.start,
        expr("saas_ending_accounts - (starts - lit - churn)"),
    )
    metrics_with_rates = subscriptions.with_loss_rates(
        metrics.withColumn("opening_accounts", opening_accounts)
    )
    return stack_metrics(metrics_with_rates, "tier", TIER_METRICS)


def _payment_section(tables: Tables, first: date, calendar: Calendar) -> DataFrame:
    """Compute payer count and volume for each payment method with positive volume on the report date."""
    last = calendar.report_date
    payments = filter_as_of(
        volume.method_payments(tables.payments),
        "date",
        last,
        _earliest_period_start(first),
    )
    changes = volume.payment_changes(payments)
    totals = point_in_time_totals(
        changes,
        volume.payment_method_dimension(payments),
        ["members", "amount"],
        first,
        last,
    )
    active_totals = totals.withColumn(
        "today", _metric_at_grain("amount", "daily", "method")
    ).where("today > 0")
    return stack_metrics(
        volume.with_payment_metrics(active_totals), "method", volume.PAYMENT_METRICS
    )


def kpi_section_builders(
    tables: Tables, calendar: Calendar, first: date | None = None, rules: Rules = RULES
) -> list[Callable[[], DataFrame]]:
    """Materialize the small shared inputs and return builders for the report's three independent sections."""
    first = first or calendar.report_date
    last = calendar.report_date
    if not calendar.start <= first <= last:
        raise ValueError(
            f"the first report date must lie between {calendar.start} and {last}"
        )
    input_builders = [
        partial(clean_enrollments, tables.plan_history, tables.orgs, last, rules),
        partial(subscription_exits, tables.plan_history, tables.orgs, last, rules),
        partial(touched_channels, tables.touches, tables.channels),
    ]
    enrollments, exits, touched = materialize_concurrently(
        tables.spark, input_builders, "kpi"
    )
    return [
        partial(
            _lead_section, tables, enrollments, touched, first, calendar, rules.zone
        ),
        partial(_tier_section, tables, enrollments, exits, first, calendar, rules),
        partial(_payment_section, tables, first, calendar),
    ]


def kpi_report(
    tables: Tables, calendar: Calendar, first: date | None = None, rules: Rules = RULES
) -> DataFrame:
    """Build the report for the calendar's report date, or for every date from ``first`` through that date."""
    return union_all(
        *materialize_concurrently(
            tables.spark, kpi_section_builders(tables, calendar, first, rules), "kpi"
        )
    )


def compare_kpi_reports(standard: DataFrame, proposed: DataFrame) -> DataFrame:
    """Compare two reports for the same date by type, category and grain. Values missing from either are null."""
    keys = ["type", "category"]
    left = standard.unpivot(keys, list(GRAINS), "grain", "standard_value")
    right = proposed.unpivot(keys, list(GRAINS), "grain", "proposed_value")
    joined = left.join(right, [*keys, "grain"], "full")
    return joined.withColumn("difference", expr("proposed_value - standard_value"))


def write_kpi_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite only the date partitions present in ``report``, and return the stored rows.

    All partitions in a run are committed atomically, so an interrupted run can safely be retried.
    """
    table = DatePartitionedTable(
        report.sparkSession, join_path(output_dir, REPORT_NAME)
    )
    return table.replace_dates(report, order=["type", "category"])
