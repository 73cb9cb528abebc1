"""Subscription losses, cohort retention and enrollment reconciliation between billing and the CRM."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
)

from funnelworks.functions.columns import case_when
from funnelworks.functions.dates import UTC, local_date, month_of
from funnelworks.operators.filters import filter_as_of, filter_not_null
from funnelworks.plans.subscriptions.events import (
    ENROLLMENT_KEY,
    join_exits_to_enrollments,
    exits_by_enrollment,
)
from funnelworks.reporting_calendar import Calendar


def losses_by_exit_month(
    enrollments: DataFrame, exits: DataFrame, zone: str = UTC
) -> DataFrame:
    """Aggregate cancellations and lost MRR by exit month and enrollment tier."""
    matched_exits = filter_not_null(
        join_exits_to_enrollments(enrollments, exits), "exit_ts"
    )
    start_date = local_date("enrollment_ts", zone)
    exit_date = local_date("exit_ts", zone)
    return matched_exits.groupBy(month_of(exit_date).alias("month"), "tier").agg(
        count("*").alias("exits"),
        F.sum("lit").alias("lit_count"),
        F.sum("churn").alias("churn_count"),
        F.sum("previous_asp").alias("lost_mrr"),
        avg(datediff(exit_date, start_date)).alias("mean_days"),
    )


def cohort_retention(
    enrollments: DataFrame, exits: DataFrame, calendar: Calendar, zone: str = UTC
) -> DataFrame:
    """Compute the month-by-month retention rate per monthly enrollment cohort and tier.

    Enrollments are pre-aggregated by start and end month, so only the counts are exploded across months.
    """
    first_exits = (
        exits_by_enrollment(exits)
        .groupBy(*ENROLLMENT_KEY)
        .agg(F.min("exit_ts").alias("ended_at"))
    )
    start_month, end_month = (
        month_of(local_date(ts_col, zone)) for ts_col in ("enrollment_ts", "ended_at")
    )
    cohort_counts = (
        filter_as_of(
            enrollments, "enrollment_ts", calendar.report_date, calendar.start, zone
        )
        .join(first_exits, list(ENROLLMENT_KEY), "left")
        .groupBy(start_month.alias("cohort_month"), "tier", end_month.alias("ended"))
        .agg(count("*").alias("enrollments"))
    )
    months = sequence(
        "cohort_month", lit(calendar.last_month), expr("INTERVAL 1 MONTH")
    )
    return (
        cohort_counts.select("*", posexplode(months).alias("months_since", "month"))
        .groupBy("cohort_month", "tier", "months_since")
        .agg(
            F.sum("enrollments").alias("cohort_size"),
            expr("sum(if(ended <= month, 0, enrollments)) AS retained"),
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def enrollment_reconciliation(
    deals: DataFrame,
    parties: DataFrame,
    enrollments: DataFrame,
    as_of: date,
    zone: str = UTC,
) -> DataFrame:
    """Compare each organization's latest CRM and billing enrollment dates and classify the result in ``finding``."""
    accounts = filter_not_null(parties, "org_id").selectExpr(
        "party_id AS account_id", "org_id"
    )
    crm_enrollments = filter_as_of(deals, "enrollment_date", as_of).join(
        accounts, "account_id"
    )
    crm = crm_enrollments.groupBy("org_id").agg(
        F.max("enrollment_date").alias("crm_date")
    )
    billing = enrollments.groupBy("org_id").agg(
        F.max(local_date("enrollment_ts", zone)).alias("billing_date")
    )
    match_status = case_when(
        [
            (isnull("billing_date"), "crm_only"),
            (isnull("crm_date"), "billing_only"),
            (col("gap_days") == 0, "same_day"),
        ],
        "different_day",
    )
    joined = crm.join(billing, "org_id", "full").withColumn(
        "gap_days", datediff("crm_date", "billing_date")
    )
    return joined.withColumn("finding", match_status)
