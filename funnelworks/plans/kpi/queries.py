"""KPI reports over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.kpi.report import (
    compare_kpi_reports,
    kpi_report,
    write_kpi_report,
)
from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.rules import RULES, Rules
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir

# Default rules that kpi_rule_impact compares against the standard rules.
PROPOSED_RULES = Rules(
    zone="America/Los_Angeles",
    internal_tags=("internal", "beta"),
    test_emails=("%testaccount%",),
    unreported_tiers=("free", "trial"),
    exit_entry_points=("cancellation", "failed_charge"),
)


def kpi_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Write the KPI report for one date: 24 metrics for the day and the week, month, quarter and year to date."""
    report = kpi_report(Tables(spark, data_dir), calendar, rules=rules)
    return write_kpi_report(report, output_dir or create_work_dir(spark, "kpi"))


def kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
    first_date: date | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Backfill point-in-time KPI reports, by default from January 1 through the report date."""
    first = first_date or max(
        calendar.start, calendar.report_date.replace(month=1, day=1)
    )
    reports = kpi_report(Tables(spark, data_dir), calendar, first, rules)
    return write_kpi_report(reports, output_dir or create_work_dir(spark, "kpi"))


def kpi_rule_impact(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = PROPOSED_RULES,
) -> DataFrame:
    """Compare each KPI value under the standard rules and under custom business rules."""
    tables = Tables(spark, data_dir)
    return compare_kpi_reports(
        kpi_report(tables, calendar), kpi_report(tables, calendar, rules=rules)
    )
