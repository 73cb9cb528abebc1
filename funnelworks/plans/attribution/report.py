"""The multi-touch attribution report: one row per touch with its weights, milestones and channel metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, zeroifnull

from funnelworks.functions.columns import flag
from funnelworks.functions.dates import local_date
from funnelworks.functions.labels import concat_labels
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.joins import shift_by_months, join_dimension
from funnelworks.operators.reshape import collapse_fanout, union_all
from funnelworks.plans.attribution.journeys import (
    LOSS_TYPES,
    entity_funnel,
    journey_lengths,
    journey_steps,
    path_steps,
    touch_paths,
)
from funnelworks.plans.attribution.milestones import latest_demo, latest_enrollment
from funnelworks.plans.attribution.spend import average_eltv, channel_days
from funnelworks.plans.attribution.weights import dedup_touches, with_window_weights
from funnelworks.rules import RULES, Rules
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import materialize

# Maps each flag to its milestone date column. The flag is set for touches on or before that date.
MILESTONES = {
    "demo_booked": "booked_date",
    "demo_attended": "attended_date",
    "enrolled": "enrollment_date",
}
# These metrics have channel-day grain and repeat on every touch, so they must not be summed across touches.
DAILY_METRICS = ("spend", "prior_spend", "click_count", "impression_count")


def with_funnel_flags(touches: DataFrame) -> DataFrame:
    """Add a flag per milestone indicating whether the touch occurred on or before the milestone date."""
    return touches.withColumns(
        {
            name: flag(col("date") <= col(date_col))
            for name, date_col in MILESTONES.items()
        }
    )


def build_entity_funnel(tables: Tables, rules: Rules = RULES) -> DataFrame:
    """Return the journey length and milestones for each entity."""
    deals = materialize(latest_enrollment(tables.opportunities, rules), "deals")
    lengths = journey_lengths(
        journey_steps(tables.touches, deals, rules), tables.crm_parties
    )
    return entity_funnel(lengths, deals, latest_demo(tables.crm_activities, rules))


def _daily_channel_metrics(tables: Tables) -> DataFrame:
    """Combine all channel metrics into one row per day and channel, so touches need only one join."""
    spend = channel_days(tables.ad_spend)
    metrics = union_all(
        spend, shift_by_months(spend, ["channel"], "spend"), average_eltv(tables.orgs)
    )
    return collapse_fanout(
        metrics, ["date", "channel"], metrics.drop("date", "channel").columns
    )


def marketing_performance(
    tables: Tables, funnel: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return one row per deduplicated touch with a channel. Touches with no dimension match are kept with nulls."""
    weighted = filter_not_null(
        with_window_weights(dedup_touches(tables.touches, rules.burst_minutes)),
        "channel",
    )
    enriched = join_dimension(
        weighted.withColumn("date", local_date("ts", rules.zone)), funnel, ["entity_id"]
    )
    enriched = join_dimension(
        enriched, _daily_channel_metrics(tables), ["date", "channel"]
    )
    return with_funnel_flags(enriched).select(
        "touch_id",
        "date",
        "entity_id",
        "channel",
        "subchannel",
        concat_labels("channel", "subchannel").alias("for_filter"),
        "org_id",
        "vertical",
        "touch_count",
        "path_weight",
        "window_weight",
        *MILESTONES,
        *MILESTONES.values(),
        "amount",
        "pod",
        *LOSS_TYPES,
        *DAILY_METRICS,
        "prospect_eltv",
        "account_eltv",
    )


def write_marketing_performance(
    tables: Tables,
    output_dir: str,
    rules: Rules = RULES,
    as_lists: bool = False,
    as_steps: bool = False,
) -> DataFrame:
    """Publish new snapshots of the report and its journeys, and return the published report.

    Paths go in a separate table, ``entity_paths``, because repeating a path on each of its touches would take space
    quadratic in its length. The steps are materialized once for both outputs. The report needs only step counts and
    is written first, so it is published even if a journey is too long for one row. ``as_steps`` writes
    ``entity_steps`` instead of the paths, with one row per step and therefore no length limit.
    """
    deals = materialize(latest_enrollment(tables.opportunities, rules), "deals")
    steps = materialize(journey_steps(tables.touches, deals, rules), "journeys")
    lengths = journey_lengths(steps, tables.crm_parties)
    funnel = entity_funnel(lengths, deals, latest_demo(tables.crm_activities, rules))
    report = publish_snapshot(
        marketing_performance(tables, funnel, rules),
        output_dir,
        "marketing_performance",
    )
    if as_steps:
        publish_snapshot(
            path_steps(steps, tables.crm_parties, rules.zone),
            output_dir,
            "entity_steps",
        )
    else:
        publish_snapshot(
            touch_paths(steps, tables.crm_parties, rules.zone, as_lists),
            output_dir,
            "entity_paths",
        )
    return report


def _weighted_credit() -> list[Column]:
    return [
        F.sum("window_weight").alias("weighted_leads"),
        expr("sum(window_weight * demo_attended) AS weighted_demos"),
        expr("sum(window_weight * enrolled) AS weighted_enrollments"),
    ]


def channel_day_summary(report: DataFrame) -> DataFrame:
    """Aggregate the report by day and channel without double-counting the daily metrics."""
    agg_exprs = [
        count("*").alias("touch_rows"),
        count_distinct("entity_id").alias("entities"),
        *_weighted_credit(),
    ]
    return collapse_fanout(report, ["date", "channel"], DAILY_METRICS, agg_exprs)


def daily_credit(tables: Tables, rules: Rules, rule_set: str) -> DataFrame:
    """Compute touch counts and weighted credit per day and channel under ``rules``, labelled ``rule_set``."""
    report = marketing_performance(tables, build_entity_funnel(tables, rules), rules)
    return report.groupBy(lit(rule_set).alias("rule_set"), "date", "channel").agg(
        count("*").alias("touch_rows"),
        zeroifnull(F.sum("path_weight")).alias("path_leads"),
        *_weighted_credit(),
    )
