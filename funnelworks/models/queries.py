"""Entry points that run each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.models import (
    forecasts,
    media_mix,
    recommendations,
    regional_mix,
    scores,
    segments,
)
from funnelworks.plans.payments.volume import method_payments
from funnelworks.plans.subscriptions.events import clean_enrollments
from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.sources.tables import Tables


def lead_conversion_model(
    spark: SparkSession, data_dir: str, split: scores.TimeSplit = scores.LEAD_SPLIT
) -> DataFrame:
    """Return each new lead's probability of converting to an account within 60 days, with the actual outcome."""
    tables = Tables(spark, data_dir)
    return scores.score_lead_conversion(tables.touches, tables.crm_parties, split)


def early_exit_model(
    spark: SparkSession, data_dir: str, split: scores.TimeSplit = scores.EXIT_SPLIT
) -> DataFrame:
    """Return each new customer's probability of churning within 90 days, with the actual outcome."""
    tables = Tables(spark, data_dir)
    return scores.score_early_exit(tables.plan_history, tables.orgs, split)


def eltv_model(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = scores.ELTV_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict lifetime value for customers that have no estimate or enrolled on or after ``training_cutoff``."""
    return scores.lifetime_value(Tables(spark, data_dir).orgs, training_cutoff)


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organizations into four segments by payment method mix."""
    return segments.cluster_payers(Tables(spark, data_dir).payments)


def next_feature_model(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = recommendations.TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend the three add-ons that each organization is most likely to adopt next."""
    tables = Tables(spark, data_dir)
    return recommendations.recommend_next_features(
        tables.plan_history, tables.orgs, training_cutoff
    )


def gmv_forecast(
    spark: SparkSession,
    data_dir: str,
    first_date: date = forecasts.FORECAST_START_DATE,
    half_life_days: float = forecasts.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast two weeks of daily payment volume per method from all earlier payments, and include the actuals."""
    payments = method_payments(Tables(spark, data_dir).payments)
    return forecasts.forecast_volume(
        payments, first_date, half_life_days=half_life_days
    )


def media_mix_budget(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Fit each channel's response curve and propose next quarter's budget allocation."""
    tables = Tables(spark, data_dir)
    enrollments = clean_enrollments(
        tables.plan_history, tables.orgs, calendar.report_date
    )
    panel = media_mix.build_weekly_panel(
        tables.ad_spend, enrollments, tables.orgs, calendar
    )
    return media_mix.propose_budget(
        media_mix.fit_response_curves(panel), tables.channels, calendar
    )


def regional_media_mix(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Fit each channel's response curve from a geo experiment and propose a budget allocation."""
    tables = Tables(spark, data_dir)
    curves = regional_mix.fit_regional_curves(
        regional_mix.build_regional_panel(tables.region_spend, tables.region_results)
    )
    return media_mix.propose_budget(curves, tables.channels, calendar)
