"""Gross, lost and net subscriptions with their prices and recurring revenue, per tier and period.

Every metric derives from a few additive measures, so one daily aggregation rolls up to all grains. Average
selling price (``asp``) is rounded before it is used to compute recurring revenue (``mrr``). Billing flags an
exit as ``lit`` (an early exit) or as ``churn``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, unix_date, zeroifnull

from funnelworks.functions.dates import (
    GRAINS_AND_TOTAL,
    TOTAL,
    UTC,
    local_date,
    month_of,
)
from funnelworks.functions.numbers import safe_ratio
from funnelworks.operators.filters import exclude_values
from funnelworks.operators.joins import with_opening_balance
from funnelworks.operators.periods import period_totals
from funnelworks.operators.reshape import union_all
from funnelworks.operators.spines import date_spine, densify
from funnelworks.plans.subscriptions.events import (
    ENROLLMENT_KEY,
    exits_by_enrollment,
    tier_label,
)
from funnelworks.reporting_calendar import Calendar
from funnelworks.rules import RULES, Rules

GROSS_METRICS = ("gross_saas_enrolled", "gross_saas_asp", "gross_saas_mrr")
LIT_METRICS = ("saas_lit_count", "saas_lit_asp", "saas_lit_mrr")
CHURN_METRICS = ("saas_churn_count", "saas_churn_asp", "saas_churn_mrr")
NET_METRICS = ("net_saas_enrolled", "net_saas_asp", "net_saas_mrr")
ENDING_METRICS = (
    "saas_ending_accounts",
    "saas_ending_accounts_asp",
    "saas_ending_accounts_mrr",
)
LOSS_RATES = ("saas_churn_percentage", "saas_lit_percentage")

START_MEASURES = ("starts", "price_sum", "priced")
EXIT_MEASURES = (
    "exits",
    "lit",
    "churn",
    "exit_price_sum",
    "exit_fee_sum",
    "repeat_price_sum",
    "repeat_priced",
)
MEASURES = START_MEASURES + EXIT_MEASURES


def paying_tiers(history: DataFrame, rules: Rules = RULES) -> DataFrame:
    return (
        exclude_values(history, "tier", rules.unreported_tiers, keep_null=True)
        .select(tier_label())
        .distinct()
    )


def start_facts(enrollments: DataFrame, zone: str = UTC) -> DataFrame:
    """Build one fact row per enrollment with its tier, date and additive measures."""
    return enrollments.withColumn("date", local_date("enrollment_ts", zone)).selectExpr(
        "tier",
        "date",
        "date AS known_on",
        "1 AS starts",
        "asp AS price_sum",
        "int(asp IS NOT NULL) AS priced",
    )


def subscription_facts(
    enrollments: DataFrame,
    exits: DataFrame,
    date_basis: str = "enrollment",
    zone: str = UTC,
) -> DataFrame:
    """Build additive enrollment and exit facts with tier, reporting ``date`` and recorded date ``known_on``.

    Exits are attributed to the enrollment's tier and dated by ``date_basis`` ('enrollment' or 'exit'). The
    lit ASP weights an enrollment once per exit, so every exit after the first repeats the enrollment's price.
    """
    date_by_basis = {
        "enrollment": local_date("enrollment_ts", zone),
        "exit": col("known_on"),
    }
    if date_basis not in date_by_basis:
        raise ValueError(
            f"unknown date basis {date_basis!r}; choose 'enrollment' or 'exit'"
        )
    known_on = greatest("known_on", date_by_basis["enrollment"]).alias("known_on")
    daily_exits = (
        exits_by_enrollment(exits, zone)
        .groupBy(*ENROLLMENT_KEY, known_on)
        .agg(
            count("*").alias("exits"),
            F.sum("lit").alias("lit"),
            F.sum("churn").alias("churn"),
            F.sum("previous_asp").alias("exit_price_sum"),
            F.sum("previous_saas").alias("exit_fee_sum"),
        )
    )
    is_first_exit_date = col("known_on") == F.min("known_on").over(
        Window.partitionBy(*ENROLLMENT_KEY)
    )
    exit_facts = (
        daily_exits.withColumn("repeats", col("exits") - is_first_exit_date.cast("int"))
        .join(enrollments, list(ENROLLMENT_KEY))
        .withColumn("date", date_by_basis[date_basis])
        .selectExpr(
            "*",
            "repeats * asp AS repeat_price_sum",
            "if(asp IS NULL, 0, repeats) AS repeat_priced",
        )
    )
    return union_all(
        start_facts(enrollments, zone),
        exit_facts.select("tier", "date", "known_on", *EXIT_MEASURES),
    )


def tier_totals(
    facts: DataFrame,
    tiers: DataFrame,
    calendar: Calendar,
    grains: Sequence[str] = GRAINS_AND_TOTAL,
) -> DataFrame:
    """Aggregate the fact measures per calendar day, tier and grain."""
    measures = [name for name in facts.columns if name in MEASURES]
    daily_totals = densify(
        date_spine(tiers, calendar.start, calendar.report_date), facts, measures
    )
    return period_totals(daily_totals, ["tier"], measures, grains)


def with_gross_metrics(totals: DataFrame) -> DataFrame:
    """Add each period's gross enrollment count, ASP and MRR."""
    asp = safe_ratio("price_sum", "priced")
    return totals.withColumns(
        dict(zip(GROSS_METRICS, (col("starts"), asp, col("starts") * asp)))
    )


def with_all_metrics(totals: DataFrame) -> DataFrame:
    """Add gross, lit, churn and net metrics, plus the ending balance, which is valid at grain 'total'.

    Net metrics subtract lit exits only. The cumulative churn ASP uses plan fees without add-ons.
    """
    asp_exprs = {
        "saas_lit_asp": safe_ratio(
            "price_sum + repeat_price_sum", "priced + repeat_priced"
        ),
        "saas_churn_asp": safe_ratio(
            f"if(grain = '{TOTAL}', exit_fee_sum, exit_price_sum)", "exits"
        ),
    }
    loss_metrics = (
        with_gross_metrics(totals)
        .withColumns(asp_exprs)
        .selectExpr(
            "*",
            "lit AS saas_lit_count",
            "lit * saas_lit_asp AS saas_lit_mrr",
            "churn AS saas_churn_count",
            "churn * saas_churn_asp AS saas_churn_mrr",
        )
    )
    net_metrics = loss_metrics.selectExpr(
        "*",
        "starts - lit AS net_saas_enrolled",
        "gross_saas_mrr - saas_lit_mrr AS net_saas_mrr",
        "starts - lit - churn AS saas_ending_accounts",
        "gross_saas_mrr - saas_lit_mrr - saas_churn_mrr AS saas_ending_accounts_mrr",
    )
    return net_metrics.withColumns(
        {
            "net_saas_asp": safe_ratio("net_saas_mrr", "net_saas_enrolled"),
            "saas_ending_accounts_asp": safe_ratio(
                "saas_ending_accounts_mrr", "saas_ending_accounts"
            ),
        }
    )


def account_growth(balances: DataFrame) -> DataFrame:
    """Return daily ending accounts per tier, with the month's opening balance and month-to-date growth."""
    accounts = balances.selectExpr("date", "tier", "saas_ending_accounts AS accounts")
    with_opening = with_opening_balance(accounts, ["tier"], "accounts")
    return with_opening.withColumn(
        "growth", col("accounts") - zeroifnull("opening_accounts")
    )


def with_loss_rates(monthly_totals: DataFrame) -> DataFrame:
    """Add monthly churn as a percentage of ``opening_accounts`` and lit exits as a percentage of ``starts``."""
    return monthly_totals.withColumns(
        {
            "saas_churn_percentage": safe_ratio(
                "100 * churn", "opening_accounts", guard="nonzero"
            ),
            "saas_lit_percentage": safe_ratio("100 * lit", "starts", guard="nonzero"),
        }
    )


def loss_rates(facts: DataFrame, tiers: DataFrame, calendar: Calendar) -> DataFrame:
    """Return monthly opening accounts and loss rates per tier and day. The first month has no opening balance."""
    count_cols = ("starts", "lit", "churn")
    daily_totals = densify(
        date_spine(tiers, calendar.start, calendar.report_date), facts, count_cols
    )
    month_window = Window.partitionBy("tier").orderBy(unix_date(month_of("date")))
    opening = expr("sum(starts - lit - churn)").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    monthly_sums = [
        F.sum(name).over(month_window.rangeBetween(0, 0)).alias(name)
        for name in count_cols
    ]
    monthly_totals = daily_totals.select(
        "date", "tier", opening.alias("opening_accounts"), *monthly_sums
    )
    return with_loss_rates(monthly_totals).drop(*count_cols)
