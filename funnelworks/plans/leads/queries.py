"""Lead reports over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.dates import UTC
from funnelworks.plans.leads import closes, metrics, touches
from funnelworks.plans.subscriptions.events import clean_enrollments
from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.rules import RULES, Rules
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir


def _attributed_enrollments(
    tables: Tables, calendar: Calendar, rules: Rules
) -> DataFrame:
    enrollments = clean_enrollments(
        tables.plan_history, tables.orgs, calendar.report_date, rules
    )
    return touches.enrollment_last_touch(
        enrollments, tables.touches, tables.crm_parties, tables.channels, rules.zone
    )


def resolve_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each non-deleted touch to its lead or account, organization, vertical and sales pod."""
    tables = Tables(spark, data_dir)
    return touches.resolve_entity(tables.touches, tables.crm_parties)


def last_touch(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the last touch for each lead or account. A converted lead counts once, under its account."""
    tables = Tables(spark, data_dir)
    return touches.last_touch(
        tables.touches, tables.channels, calendar.report_date, zone=rules.zone
    )


def lead_counts(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Count last-touch leads per category for each day, week, month, quarter and year."""
    tables = Tables(spark, data_dir)
    return metrics.lead_counts(tables.touches, tables.channels, calendar, rules.zone)


def lead_closes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
    first_close: date | None = None,
    last_close: date | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Write lead counts at each month-end close, restated for late-arriving touches, newer touches and soft deletes."""
    tables = Tables(spark, data_dir)
    restatements = closes.lead_restatements(
        tables.touches, tables.channels, calendar, first_close, last_close, zone
    )
    return closes.write_closes(
        restatements, output_dir or create_work_dir(spark, "closes")
    )


def lead_spend(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Sum marketing spend per category for each day, week, month, quarter and year."""
    tables = Tables(spark, data_dir)
    return metrics.lead_spend(
        tables.ad_spend, tables.touches, tables.channels, calendar
    )


def enrollment_last_touch(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Return each subscription start with its attributed touch and category."""
    return _attributed_enrollments(Tables(spark, data_dir), calendar, rules)


def attributed_enrollments(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Count subscription starts attributed to each category, by period and cumulatively."""
    tables = Tables(spark, data_dir)
    return metrics.attributed_enrollments(
        _attributed_enrollments(tables, calendar, rules), tables.channels, calendar
    )


def lead_efficiency(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute cost per lead and lead-to-enrollment conversion rate per category and period."""
    tables = Tables(spark, data_dir)
    attributed = _attributed_enrollments(tables, calendar, rules)
    return metrics.lead_efficiency(
        attributed,
        tables.ad_spend,
        tables.touches,
        tables.channels,
        calendar,
        rules.zone,
    )


def time_to_enroll(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute mean, median and 90th-percentile days from first touch to enrollment, per first-touch channel."""
    tables = Tables(spark, data_dir)
    return touches.time_to_enroll(
        tables.touches, tables.crm_parties, tables.orgs, rules.zone
    )
