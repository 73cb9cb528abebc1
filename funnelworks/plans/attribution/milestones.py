"""Sales milestones recorded in the CRM: demos and closed enrollment deals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, lower

from funnelworks.functions.dates import GRAINS_AND_TOTAL, local_date
from funnelworks.functions.labels import normalize_label
from funnelworks.functions.numbers import round_metric
from funnelworks.operators.filters import filter_not_deleted
from funnelworks.operators.periods import period_averages
from funnelworks.operators.ranking import latest_per_entity, latest_per_key
from funnelworks.rules import RULES, Rules


def latest_demo(activities: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the latest non-deleted demo for each lead or account, with its booked and attended dates."""
    demos = filter_not_deleted(activities).where(
        (col("kind") == "demo") & col("record_type").isin(list(rules.demo_types))
    )
    candidates = demos.select(
        "activity_id", "lead_id", "account_id", "ts", "attended_ts"
    )
    return latest_per_entity(candidates, ["ts", "activity_id"]).select(
        "activity_id",
        "entity_id",
        local_date("ts", rules.zone).alias("booked_date"),
        local_date("attended_ts", rules.zone).alias("attended_date"),
    )


def has_subscription_product(rules: Rules = RULES) -> Column:
    """Check whether a deal has a non-deleted line item for a non-deleted subscription product."""

    def is_subscription_item(item: Column) -> Column:
        is_side_product = lower(item["family"]).isin(
            [family.lower() for family in rules.side_families]
        )
        return (
            ~item["is_deleted"]
            & ~item["product_deleted"]
            & item["family"].isNotNull()
            & ~is_side_product
        )

    return exists("line_items", is_subscription_item)


def latest_enrollment(opportunities: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the latest closed subscription deal for each account."""
    deals = (
        filter_not_deleted(opportunities, "account_id", "close_date")
        .where(col("is_closed") & col("record_type").isin(list(rules.enrollment_types)))
        .where(has_subscription_product(rules))
        .selectExpr(
            "account_id",
            "opportunity_id",
            "close_date AS enrollment_date",
            "amount",
            "pod",
            "loss_type",
        )
    )
    return latest_per_key(deals, ["account_id"], ["enrollment_date", "opportunity_id"])


def average_deal_size(deals: DataFrame) -> DataFrame:
    """Average each period's deal amounts, first rounded to whole units, per sales pod, deal date and grain."""
    deal_sizes = deals.select(
        col("enrollment_date").alias("date"),
        normalize_label("pod", "unknown").alias("pod"),
        round_metric("amount").alias("deal_size"),
    )
    return period_averages(deal_sizes, ["pod"], "deal_size", GRAINS_AND_TOTAL)
