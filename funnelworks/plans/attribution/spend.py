"""Channel spend and its return in touches and lifetime value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    regr_intercept,
    regr_slope,
)

from funnelworks.functions.columns import sums
from funnelworks.functions.dates import UTC, local_date, month_of
from funnelworks.functions.numbers import money
from funnelworks.operators import spines
from funnelworks.operators.filters import (
    filter_as_of,
    filter_not_null,
    filter_not_deleted,
)
from funnelworks.operators.joins import with_prior_period
from funnelworks.operators.periods import period_to_date
from funnelworks.operators.reshape import union_all
from funnelworks.reporting_calendar import Calendar
from funnelworks.sources.workspace import materialize


def _normalize_ad_spend(ad_spend: DataFrame) -> DataFrame:
    valid_spend = filter_not_null(ad_spend, "spend_date", "channel").withColumnRenamed(
        "spend_date", "date"
    )
    return valid_spend.withColumn("channel", lower("channel"))


def signups(orgs: DataFrame) -> DataFrame:
    """Return organizations with their signup ``date`` and lowercased ``channel``, dropping those missing either."""
    valid_orgs = filter_not_null(orgs, "signup_date", "signup_channel")
    return valid_orgs.withColumns(
        {"date": col("signup_date"), "channel": lower("signup_channel")}
    )


def channel_days(ad_spend: DataFrame) -> DataFrame:
    """Sum spend, clicks and impressions per day and channel. Identical rows are separate charges, not duplicates."""
    return (
        _normalize_ad_spend(ad_spend)
        .groupBy("date", "channel")
        .agg(
            money(F.sum("spend")).alias("spend"),
            F.sum("click_count").alias("click_count"),
            F.sum("impression_count").alias("impression_count"),
        )
    )


def daily_spend(ad_spend: DataFrame) -> DataFrame:
    """Return ``channel_days`` with the spend from the same day of the previous month."""
    daily_totals = channel_days(ad_spend)
    return with_prior_period(daily_totals, daily_totals, ["channel"], "spend")


def average_eltv(orgs: DataFrame) -> DataFrame:
    """Average the estimated lifetime value of prospects and of enrolled organizations per signup date and channel."""
    return (
        signups(orgs)
        .groupBy("date", "channel")
        .agg(
            expr(
                "avg(double(eltv_1)) FILTER (WHERE enrollment_date IS NULL) AS prospect_eltv"
            ),
            expr(
                "avg(double(eltv_2)) FILTER (WHERE enrollment_date IS NOT NULL) AS account_eltv"
            ),
        )
    )


def _touches_and_spend(touches: DataFrame, ad_spend: DataFrame, zone: str) -> DataFrame:
    """Union distinct non-deleted touches with spend rows into one fact table by ``date`` and ``channel``."""
    valid_touches = filter_not_deleted(touches, "ts", "channel").withColumn(
        "date", local_date("ts", zone)
    )
    deduped = valid_touches.select("touch_id", "date", "channel").distinct()
    touch_facts = deduped.selectExpr(
        "date", "lower(channel) AS channel", "1 AS touch_count"
    )
    return union_all(
        touch_facts, _normalize_ad_spend(ad_spend).select("date", "channel", "spend")
    )


def channel_grid(touches: DataFrame, ad_spend: DataFrame, zone: str = UTC) -> DataFrame:
    """Return touch counts and spend for every date with a touch, crossed with every channel in either table."""
    non_deleted_id = expr("if(is_deleted = false, touch_id, NULL) AS live_id")
    deduped = touches.select(
        non_deleted_id,
        local_date("ts", zone).alias("date"),
        lower("channel").alias("channel"),
    ).distinct()
    spend = ad_spend.selectExpr(
        "spend_date AS date", "lower(channel) AS channel", "spend"
    )
    agg_exprs = [
        count("live_id").alias("touch_count"),
        F.sum("spend").alias("spend"),
        F.max("touched").alias("touched"),
    ]
    daily_totals = (
        union_all(deduped.withColumn("touched", lit(True)), spend)
        .groupBy("date", "channel")
        .agg(*agg_exprs)
    )
    daily_totals = materialize(daily_totals, "channel-days")
    spine = spines.observed_spine(
        filter_not_null(daily_totals, "channel").select("channel").distinct(),
        daily_totals.where("touched"),
    )
    return spines.densify(spine, daily_totals, ["touch_count", "spend"]).withColumn(
        "spend", money("spend")
    )


def spend_response(
    touches: DataFrame, ad_spend: DataFrame, calendar: Calendar, zone: str = UTC
) -> DataFrame:
    """Fit a least-squares regression of daily touches on daily spend for each channel whose spend varies."""
    start_date = calendar.start
    end_date = calendar.report_date
    spine = spines.date_spine(
        _normalize_ad_spend(ad_spend).select("channel").distinct(), start_date, end_date
    )
    facts = _touches_and_spend(
        filter_as_of(touches, "ts", end_date, start_date, zone), ad_spend, zone
    )
    regressions = (
        spines.densify(spine, facts, ["touch_count", "spend"])
        .groupBy("channel")
        .agg(
            money(F.sum("spend")).alias("total_spend"),
            regr_slope("touch_count", "spend").alias("slope"),
            regr_intercept("touch_count", "spend").alias("intercept"),
            expr(
                "if(min(touch_count) < max(touch_count), regr_r2(touch_count, spend), NULL) AS r_squared"
            ),
            expr("min(spend) < max(spend) AS varies"),
        )
    )
    return regressions.where("varies").drop("varies")


def channel_return(ad_spend: DataFrame, orgs: DataFrame) -> DataFrame:
    """Compare monthly spend per channel with the enrollments and lifetime value of that month's signup cohort."""
    signup_facts = signups(orgs).selectExpr(
        "date",
        "channel",
        "1 AS signups",
        "int(enrollment_date IS NOT NULL) AS enrolled",
        "if(enrollment_date IS NOT NULL, eltv_2, NULL) AS lifetime_value",
    )
    monthly_totals = (
        union_all(_normalize_ad_spend(ad_spend), signup_facts)
        .groupBy(month_of("date").alias("month"), "channel")
        .agg(*sums(["spend", "signups", "enrolled", "lifetime_value"]))
    )
    return monthly_totals.withColumns(
        {
            "spend": money("spend"),
            "lifetime_value": money("lifetime_value"),
            "cost_per_enrollment": expr("try_divide(double(spend), enrolled)"),
            "value_to_cost": expr(
                "if(spend > 0, double(lifetime_value) / spend, NULL)"
            ),
        }
    )


def spend_pacing(ad_spend: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare month-to-date spend per channel and calendar day with the same point in the previous month."""
    spend = _normalize_ad_spend(ad_spend)
    spine = spines.date_spine(
        spend.select("channel").distinct(), calendar.start, calendar.report_date
    )
    running_totals = period_to_date(
        spines.densify(spine, spend, ["spend"]), ["channel"], ["spend"], ["monthly"]
    )
    mtd_spend = running_totals.select(
        "date", "channel", money("spend").alias("month_to_date")
    )
    pace = expr(
        "if(prior_month_to_date > 0, double(month_to_date) / prior_month_to_date, NULL)"
    )
    return with_prior_period(
        mtd_spend, mtd_spend, ["channel"], "month_to_date"
    ).withColumn("pace", pace)
