"""Subscription reports built from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.dates import GRAINS, GRAINS_AND_TOTAL, TOTAL
from funnelworks.plans.attribution.milestones import latest_enrollment
from funnelworks.plans.subscriptions import events, metrics, retention, revenue
from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.rules import RULES, Rules
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir


def _load_enrollments(tables: Tables, calendar: Calendar, rules: Rules) -> DataFrame:
    return events.clean_enrollments(
        tables.plan_history, tables.orgs, calendar.report_date, rules
    )


def _load_exits(tables: Tables, calendar: Calendar, rules: Rules) -> DataFrame:
    return events.subscription_exits(
        tables.plan_history, tables.orgs, calendar.report_date, rules
    )


def _load_enrollments_and_exits(
    tables: Tables, calendar: Calendar, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    return _load_enrollments(tables, calendar, rules), _load_exits(
        tables, calendar, rules
    )


def _tier_report(
    tables: Tables,
    calendar: Calendar,
    rules: Rules,
    metric_cols: Sequence[str],
    grains: Sequence[str],
    date_basis: str = "enrollment",
) -> DataFrame:
    facts = metrics.subscription_facts(
        *_load_enrollments_and_exits(tables, calendar, rules), date_basis, rules.zone
    )
    totals = metrics.tier_totals(
        facts, metrics.paying_tiers(tables.plan_history, rules), calendar, grains
    )
    return metrics.with_all_metrics(totals).select(
        "date", "tier", "grain", *metric_cols
    )


def exclude_accounts(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Flag history rows of internal, test or suspended accounts with an exclusion reason."""
    tables = Tables(spark, data_dir)
    flagged = events.exclude_accounts(tables.plan_history, tables.orgs, rules)
    return flagged.select("history_id", "org_id", "kept", "reason")


def clean_enrollments(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Return customer enrollments with tier and price, deduplicated by organization and day."""
    return _load_enrollments(Tables(spark, data_dir), calendar, rules)


def subscription_exits(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Return customer cancellations with the previous tier and price."""
    return _load_exits(Tables(spark, data_dir), calendar, rules)


def match_exits(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Match each enrollment to its cancellations, if any."""
    return events.match_exits(
        *_load_enrollments_and_exits(Tables(spark, data_dir), calendar, rules)
    )


def gross_metrics(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report gross enrollments, ASP and new MRR for each tier, per period and cumulatively."""
    tables = Tables(spark, data_dir)
    facts = metrics.start_facts(_load_enrollments(tables, calendar, rules), rules.zone)
    totals = metrics.tier_totals(
        facts, metrics.paying_tiers(tables.plan_history, rules), calendar
    )
    return metrics.with_gross_metrics(totals).select(
        "date", "tier", "grain", *metrics.GROSS_METRICS
    )


def lit_metrics(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report early exit count, ASP and MRR per tier and enrollment period."""
    return _tier_report(
        Tables(spark, data_dir), calendar, rules, metrics.LIT_METRICS, GRAINS_AND_TOTAL
    )


def churn_metrics(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report churn count, ASP at exit and churned MRR per tier and enrollment period."""
    return _tier_report(
        Tables(spark, data_dir),
        calendar,
        rules,
        metrics.CHURN_METRICS,
        GRAINS_AND_TOTAL,
    )


def churn_by_exit_date(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report churn per tier in the period it was recorded, so closed periods are never restated."""
    return _tier_report(
        Tables(spark, data_dir),
        calendar,
        rules,
        metrics.CHURN_METRICS,
        GRAINS_AND_TOTAL,
        "exit",
    )


def net_metrics(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report enrollments and MRR net of early exits, per tier and period."""
    return _tier_report(
        Tables(spark, data_dir), calendar, rules, metrics.NET_METRICS, GRAINS
    )


def ending_accounts(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report the daily ending balance of paying accounts and their MRR per tier."""
    return _tier_report(
        Tables(spark, data_dir), calendar, rules, metrics.ENDING_METRICS, [TOTAL]
    ).drop("grain")


def account_growth(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report month-to-date growth in paying accounts per tier and day."""
    return metrics.account_growth(ending_accounts(spark, data_dir, calendar, rules))


def loss_rates(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report monthly loss rates per tier: churn over opening accounts, and early exits over enrollments."""
    tables = Tables(spark, data_dir)
    facts = metrics.subscription_facts(
        *_load_enrollments_and_exits(tables, calendar, rules), zone=rules.zone
    )
    return metrics.loss_rates(
        facts, metrics.paying_tiers(tables.plan_history, rules), calendar
    )


def losses_by_exit_month(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report cancellations and lost MRR per tier and exit month."""
    enrollments, exits = _load_enrollments_and_exits(
        Tables(spark, data_dir), calendar, rules
    )
    return retention.losses_by_exit_month(enrollments, exits, rules.zone)


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Report month-by-month retention per monthly enrollment cohort and tier."""
    enrollments, exits = _load_enrollments_and_exits(
        Tables(spark, data_dir), calendar, rules
    )
    return retention.cohort_retention(enrollments, exits, calendar, rules.zone)


def enrollment_reconciliation(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Reconcile each organization's enrollment date between the CRM and billing."""
    tables = Tables(spark, data_dir)
    deals = latest_enrollment(tables.opportunities, rules)
    enrollments = _load_enrollments(tables, calendar, rules)
    return retention.enrollment_reconciliation(
        deals, tables.crm_parties, enrollments, calendar.report_date, rules.zone
    )


def mrr_movements(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report the monthly MRR bridge: opening, new, returning, expansion, contraction, lost and closing."""
    return revenue.mrr_movements(Tables(spark, data_dir).plan_history, calendar)


def plan_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot of each organization's plan validity intervals (SCD Type 2)."""
    intervals = revenue.plan_intervals(Tables(spark, data_dir).plan_history)
    return publish_snapshot(
        intervals, output_dir or create_work_dir(spark, "plans"), "plan_intervals"
    )


def tier_lifetime_value(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate the discounted lifetime value of an organization on each tier."""
    return revenue.tier_lifetime_value(Tables(spark, data_dir).plan_history, calendar)
