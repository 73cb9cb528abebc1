"""Exact gross payment volume (``gmv``) and paying organization metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    lead,
)

from funnelworks.functions.dates import GRAINS_AND_TOTAL, month_of, period_start
from funnelworks.functions.labels import normalize_label
from funnelworks.functions.numbers import money, round_metric, safe_ratio
from funnelworks.operators.filters import filter_as_of, filter_not_null
from funnelworks.operators.joins import asof_join_daily
from funnelworks.operators.periods import (
    period_distinct_counts,
    member_activity_dates,
    running_totals,
)
from funnelworks.operators.ranking import top_n_per_key
from funnelworks.operators.spines import date_spine, densify, literal_dimension
from funnelworks.plans.subscriptions.events import HISTORY_ORDER, tier_label
from funnelworks.reporting_calendar import Calendar

# Maps each payment method label to its amount column.
METHOD_AMOUNT_COLUMNS = {
    "Credit Card": "card_amount",
    "Instapay": "instant_amount",
    "ACH": "ach_amount",
}
# Amounts at or below this limit are test charges or refunds (negative) and do not count as payments.
TEST_CHARGE_LIMIT = 1
PAYMENT_METRICS = ("fin_tech_attached", "fin_tech_gmv", "fin_tech_gmv_per_org")
UNKNOWN = "unknown"


def valid_payment_amount(amount_col: str) -> Column:
    """Return the amount if it exceeds the test charge limit, otherwise 0."""
    return expr(f"if({amount_col} > {TEST_CHARGE_LIMIT}, {amount_col}, 0)")


def method_payments(settlements: DataFrame) -> DataFrame:
    """Unpivot settlements to one row per valid payment: ``date``, ``org_id``, ``method`` and ``amount``."""
    stack_args = ", ".join(
        f"'{method}', {column}" for method, column in METHOD_AMOUNT_COLUMNS.items()
    )
    unpivoted = filter_not_null(settlements, "payment_date").selectExpr(
        "payment_date AS date",
        "org_id",
        f"stack({len(METHOD_AMOUNT_COLUMNS)}, {stack_args}) AS (method, amount)",
    )
    return unpivoted.where(col("amount") > TEST_CHARGE_LIMIT)


def payment_method_dimension(payments: DataFrame) -> DataFrame:
    """Return one row per ``method``, including methods with no payments."""
    return literal_dimension(
        payments.sparkSession, "method", list(METHOD_AMOUNT_COLUMNS)
    )


def with_payment_metrics(totals: DataFrame) -> DataFrame:
    """Add the rounded report metrics, derived from a period's distinct ``members`` and exact ``amount``."""
    rounded = totals.withColumns(
        {"fin_tech_attached": col("members"), "fin_tech_gmv": round_metric("amount")}
    )
    return rounded.withColumn(
        "fin_tech_gmv_per_org", safe_ratio("fin_tech_gmv", "fin_tech_attached")
    )


def payment_metrics(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute full-period organization counts and period-to-date volume per method, grain and payment date."""
    payments = filter_as_of(payments, "date", as_of)
    totals = period_distinct_counts(
        payments, ["method"], "org_id", GRAINS_AND_TOTAL, to_date=["amount"]
    )
    return with_payment_metrics(totals).drop("members", "amount")


def payment_changes(payments: DataFrame) -> DataFrame:
    """Return volume and distinct payer counts as dated deltas that can be summed over any period.

    A payer is counted only on its latest payment date, so each later date retracts the previous date's count.
    """
    return member_activity_dates(payments, ["method"], "org_id", ["amount"]).selectExpr(
        "method",
        "date AS known_on",
        "stack(2, date, members, amount, previous_date, -members, NULL) AS (date, members, amount)",
    )


def rolling_active_payers(
    payments: DataFrame, calendar: Calendar, window_days: int = 30
) -> DataFrame:
    """Count active, new and lapsed organizations per method and day over a rolling ``window_days`` window.

    Only the start and end of each active interval are emitted; a running sum turns them into exact counts.
    """
    org_payments = filter_as_of(
        filter_not_null(payments, "org_id"), "date", calendar.report_date
    )
    payer_window = Window.partitionBy("org_id", "method").orderBy("date")
    payment_gaps = (
        org_payments.select("org_id", "method", "date")
        .distinct()
        .select(
            "method",
            "date",
            datediff("date", lag("date").over(payer_window)).alias("idle_before"),
            datediff(lead("date").over(payer_window), "date").alias("idle_after"),
        )
    )
    boundaries = payment_gaps.selectExpr(
        "method",
        f"""stack(2,
                date, if(idle_before <= {window_days}, 0, 1), int(idle_before IS NULL),
                date_add(date, {window_days}), if(idle_after <= {window_days}, 0, -1), 0
            ) AS (day, step, is_first)""",
    )
    start_date_sql = f"DATE '{calendar.start}'"
    deltas = boundaries.where("step != 0").selectExpr(
        f"greatest(day, {start_date_sql}) AS date",
        "method",
        "step AS active_orgs",
        f"if(day >= {start_date_sql}, is_first, 0) AS new_orgs",
        f"int(day >= {start_date_sql} AND step < 0) AS lapsed_orgs",
    )
    spine = date_spine(
        payment_method_dimension(payments), calendar.start, calendar.report_date
    )
    daily_deltas = densify(spine, deltas, ["active_orgs", "new_orgs", "lapsed_orgs"])
    return running_totals(daily_deltas, ["method"], ["active_orgs"])


def payments_by_tier(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate payments by month, method and the organization's tier as of the payment date."""
    daily_payments = payments.groupBy("org_id", "date", "method").agg(
        count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    tiers = history.select("org_id", *HISTORY_ORDER, tier_label())
    with_tier = asof_join_daily(daily_payments, tiers, "org_id", HISTORY_ORDER).fillna(
        UNKNOWN, "tier"
    )
    return with_tier.groupBy(month_of("date").alias("month"), "tier", "method").agg(
        F.sum("payments").alias("payment_count"),
        count_distinct("org_id").alias("organizations"),
        money(F.sum("amount")).alias("gmv"),
    )


def top_payers(payments: DataFrame, orgs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` organizations by volume per quarter and vertical, with their share of the total."""
    group_cols = ["quarter", "vertical"]
    org_totals = (
        filter_not_null(payments, "org_id")
        .groupBy("org_id", period_start("date", "quarterly").alias("quarter"))
        .agg(F.sum("amount").alias("gmv"))
        .join(orgs.select("org_id", "vertical"), "org_id", "left")
        .withColumn("vertical", normalize_label("vertical", UNKNOWN))
    )
    top_orgs = top_n_per_key(
        org_totals, group_cols, [desc("gmv"), asc("org_id")], top_n
    )
    group_totals = org_totals.groupBy(*group_cols).agg(
        F.sum("gmv").cast("double").alias("total")
    )
    return top_orgs.join(group_totals, group_cols).select(
        *group_cols,
        "position",
        "org_id",
        money("gmv").alias("gmv"),
        (col("gmv") / col("total")).alias("share"),
    )
