"""Plan validity intervals, monthly recurring revenue (MRR) movements and lifetime value."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    months_between,
    when,
    zeroifnull,
)

from funnelworks.functions.dates import month_of
from funnelworks.functions.numbers import money
from funnelworks.operators.chains import compute_expected_visits
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.periods import running_totals
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.sequences import SkewSlicer, group_consecutive_values
from funnelworks.operators.spines import date_spine, densify, single_row
from funnelworks.plans.subscriptions.events import HISTORY_ORDER, tier_label
from funnelworks.reporting_calendar import Calendar
from funnelworks.sources.workspace import materialize

MONTHLY_DISCOUNT_FACTOR = 0.99

# SQL expressions that classify an organization's monthly MRR change. Amounts are never negative.
_MRR_MOVEMENT_EXPRS = {
    "new_mrr": "if(before = 0 AND NOT paid_earlier, revenue, 0)",
    "returning_mrr": "if(before = 0 AND paid_earlier, revenue, 0)",
    "expansion_mrr": "if(before > 0, greatest(revenue - before, 0), 0)",
    "contraction_mrr": "if(revenue > 0, greatest(before - revenue, 0), 0)",
    "lost_mrr": "if(revenue = 0, before, 0)",
}


def monthly_revenue() -> Column:
    """Return a history row's plan fee plus its add-on fees, treating nulls as 0."""
    return zeroifnull("saas") + zeroifnull("featuresum")


def month_end_states(
    history: DataFrame, calendar: Calendar, *state_cols: Column | str
) -> DataFrame:
    """Return ``state_cols`` from the latest history row per organization and month (``date``).

    Rows before the calendar's first month collapse into the preceding month to form the opening state. The
    output is sparse: each state is valid until the next one, and months without history rows are omitted.
    """
    opening_month = (calendar.first_month - timedelta(days=1)).replace(day=1)
    month = greatest(month_of("ts"), lit(opening_month)).alias("date")
    changes = filter_not_null(history, "org_id", "ts").where(
        col("ts") < add_months(lit(calendar.last_month), 1)
    )
    states = changes.select("org_id", month, *HISTORY_ORDER, *state_cols)
    return latest_per_key(states, ["org_id", "date"], HISTORY_ORDER).drop(
        *HISTORY_ORDER
    )


def mrr_movements(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the monthly bridge from opening to closing MRR."""
    states = month_end_states(
        history, calendar, greatest(monthly_revenue(), lit(0)).alias("revenue")
    )
    org_window = Window.partitionBy("org_id").orderBy("date")
    max_prior_mrr = F.max("revenue").over(
        org_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged = states.withColumns(
        {
            "before": zeroifnull(lag("revenue").over(org_window)),
            "paid_earlier": zeroifnull(max_prior_mrr) > 0,
        }
    )
    first_month = lit(calendar.first_month)
    movements = lagged.select(
        greatest("date", first_month).alias("date"),
        *[
            when(col("date") >= first_month, F.expr(expr)).alias(name)
            for name, expr in _MRR_MOVEMENT_EXPRS.items()
        ],
        (col("revenue") - col("before")).alias("closing_mrr"),
    )
    spine = date_spine(
        single_row(history.sparkSession),
        calendar.first_month,
        calendar.last_month,
        "month",
    )
    bridge = running_totals(
        densify(spine, movements, [*_MRR_MOVEMENT_EXPRS, "closing_mrr"]),
        [],
        ["closing_mrr"],
    )
    opening_mrr = F.expr(
        "closing_mrr - new_mrr - returning_mrr - expansion_mrr + contraction_mrr + lost_mrr"
    )
    return bridge.select(
        col("date").alias("month"),
        money(opening_mrr).alias("opening_mrr"),
        *[money(name).alias(name) for name in (*_MRR_MOVEMENT_EXPRS, "closing_mrr")],
    )


def plan_intervals(history: DataFrame) -> DataFrame:
    """Collapse each organization's consecutive rows on the same plan into SCD Type 2 rows, numbered by ``version``."""
    changes = filter_not_null(history, "org_id", "ts")
    intervals = group_consecutive_values(
        changes, SkewSlicer(changes, "org_id", HISTORY_ORDER), "plan_id"
    )
    return intervals.selectExpr(
        "org_id",
        "int(run) AS version",
        "plan_id",
        "valid_from",
        "valid_to",
        "row_count AS history_rows",
    )


def tier_lifetime_value(
    history: DataFrame, calendar: Calendar, discount: float = MONTHLY_DISCOUNT_FACTOR
) -> DataFrame:
    """Estimate an organization's discounted lifetime value per tier from a Markov chain of observed transitions."""
    states = month_end_states(
        history, calendar, tier_label(), monthly_revenue().alias("revenue")
    )
    org_window = Window.partitionBy("org_id").orderBy("date")
    valid_to = coalesce(
        lead("date").over(org_window), add_months(lit(calendar.last_month), 1)
    )
    duration_months = months_between(
        valid_to, greatest("date", lit(calendar.first_month))
    ).cast("int")
    # A state spanning n month ends yields n - 1 self-transitions, plus one to the next state if there is one.
    transitions = (
        states.withColumns(
            {"months": duration_months, "next_tier": lead("tier").over(org_window)}
        )
        .where("months > 0")
        .selectExpr(
            "tier",
            "revenue",
            "stack(2, tier, months - 1, next_tier, 1) AS (target, states)",
        )
    )
    aggregated = transitions.groupBy("tier", "target").agg(
        F.sum("states").alias("moves"),
        F.expr("double(sum(states * revenue)) AS revenue"),
    )
    counts = materialize(aggregated, "tier-moves")
    tier_stats = counts.groupBy("tier").agg(
        F.sum("moves").alias("org_months"),
        F.expr("sum(revenue) / sum(moves) AS mean_mrr"),
    )
    visits = compute_expected_visits(
        filter_not_null(counts, "target").withColumnRenamed("tier", "source"), discount
    )
    future_revenue = (
        visits.join(tier_stats.withColumnRenamed("tier", "target"), "target")
        .groupBy(col("source").alias("tier"))
        .agg(F.expr("sum(visits * mean_mrr) AS future_mrr"))
    )
    return tier_stats.join(future_revenue, "tier", "left").selectExpr(
        "tier",
        "org_months",
        "mean_mrr",
        "mean_mrr + coalesce(future_mrr, 0) AS lifetime_value",
    )
