"""Payment reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.payments import sketches, volume
from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.method_payments(Tables(spark, data_dir).payments)


def payment_metrics(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute paying organizations, volume and volume per organization for each method, by period and cumulatively."""
    return volume.payment_metrics(_load_payments(spark, data_dir), calendar.report_date)


def rolling_active_payers(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count active, new and lapsed organizations per day and method over a trailing 30-day window."""
    return volume.rolling_active_payers(_load_payments(spark, data_dir), calendar)


def payments_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume by each organization's subscription tier at the time of payment."""
    return volume.payments_by_tier(
        _load_payments(spark, data_dir), Tables(spark, data_dir).plan_history
    )


def top_payers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top organizations by payment volume for each quarter and vertical."""
    return volume.top_payers(
        _load_payments(spark, data_dir), Tables(spark, data_dir).orgs, count
    )


def approx_payment_attach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches of payers, and use them to estimate distinct payers per period."""
    daily_sketches = sketches.daily_payer_sketches(_load_payments(spark, data_dir))
    snapshot = publish_snapshot(
        daily_sketches,
        output_dir or create_work_dir(spark, "payers"),
        "daily_payer_sketches",
    )
    return sketches.estimate_payers_per_period(snapshot)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amount per month and method."""
    return sketches.payment_quantiles(_load_payments(spark, data_dir))
