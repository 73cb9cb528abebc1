"""Entry points that build attribution reports from a directory of input tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.reshape import union_all
from funnelworks.plans.attribution import (
    credit,
    journeys,
    lineage,
    milestones,
    reach,
    report,
    spend,
    weights,
)
from funnelworks.plans.attribution.restatements import restated_since
from funnelworks.plans.subscriptions.events import clean_enrollments
from funnelworks.reporting_calendar import CALENDAR, LOAD_CUTOVER, Calendar
from funnelworks.rules import RULES, Rules
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import (
    materialize,
    materialize_concurrently,
    create_work_dir,
)

# Default alternative rule set for impact analysis.
PROPOSED_RULES = Rules(
    zone="America/Los_Angeles",
    burst_minutes=5,
    demo_types=("Sales Demo", "Training Demo"),
    enrollment_types=("Enrollment", "Renewal"),
    side_families=("hardware", "fees"),
)


def _account_steps(tables: Tables, rules: Rules) -> DataFrame:
    deals = milestones.latest_enrollment(tables.opportunities, rules)
    return journeys.account_steps(tables.touches, tables.crm_parties, deals, rules)


def _materialize_steps(tables: Tables, rules: Rules) -> DataFrame:
    deals = milestones.latest_enrollment(tables.opportunities, rules)
    return materialize(journeys.journey_steps(tables.touches, deals, rules), "journeys")


def marketing_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
    as_lists: bool = False,
    as_steps: bool = False,
) -> DataFrame:
    """Write the attribution report: one row per touch with its weights, milestones, spend and lifetime values."""
    output_dir = output_dir or create_work_dir(spark, "attribution")
    return report.write_marketing_performance(
        Tables(spark, data_dir), output_dir, rules, as_lists, as_steps
    )


def attribution_rule_impact(
    spark: SparkSession, data_dir: str, rules: Rules = PROPOSED_RULES
) -> DataFrame:
    """Compare each channel's daily credit under the standard and proposed rules."""
    tables = Tables(spark, data_dir)
    rule_sets = {"standard": RULES, "proposed": rules}
    builders = [
        partial(report.daily_credit, tables, rule_set, name)
        for name, rule_set in rule_sets.items()
    ]
    return union_all(*materialize_concurrently(spark, builders, "attribution"))


def attribution_lineage(
    spark: SparkSession, data_dir: str, rules: Rules = PROPOSED_RULES
) -> DataFrame:
    """Classify each touch, demo and deal under custom rules, with any exclusion reason and superseding record."""
    tables = Tables(spark, data_dir)
    return lineage.attribution_lineage(
        tables.touches, tables.crm_activities, tables.opportunities, rules
    )


def attribution_restatements(
    spark: SparkSession,
    data_dir: str,
    cutover: date = LOAD_CUTOVER,
    rules: Rules = RULES,
) -> DataFrame:
    """Break down by cause how each channel's credit for pre-cutover dates has changed since the cutover."""
    return restated_since(Tables(spark, data_dir), cutover, rules)


def collapse_fanout(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Aggregate the attribution report by day and channel without double-counting spend repeated across touches."""
    tables = Tables(spark, data_dir)
    return report.channel_day_summary(
        report.marketing_performance(
            tables, report.build_entity_funnel(tables, rules), rules
        )
    )


def dedup_bursts(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Deduplicate touches by lead or account, channel and time bucket (ten minutes by default)."""
    return weights.dedup_touches(Tables(spark, data_dir).touches, rules.burst_minutes)


def window_weights(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Weight each touch by the inverse of its entity's touch count within 30 days before and after."""
    return weights.with_window_weights(
        dedup_bursts(spark, data_dir, rules).select("touch_id", "entity_id", "ts")
    )


def latest_demo(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return the latest sales demo for each lead or account."""
    return milestones.latest_demo(Tables(spark, data_dir).crm_activities, rules)


def latest_enrollment(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the latest closed subscription deal for each account."""
    return milestones.latest_enrollment(Tables(spark, data_dir).opportunities, rules)


def touch_paths(
    spark: SparkSession, data_dir: str, rules: Rules = RULES, as_lists: bool = False
) -> DataFrame:
    """Return the full channel path for each lead and account."""
    tables = Tables(spark, data_dir)
    return journeys.touch_paths(
        _materialize_steps(tables, rules), tables.crm_parties, rules.zone, as_lists
    )


def path_steps(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return one numbered row per journey step, which supports journeys too long for a single row."""
    tables = Tables(spark, data_dir)
    return journeys.path_steps(
        _materialize_steps(tables, rules), tables.crm_parties, rules.zone
    )


def enrollment_journeys(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Return each enrollment with its organization's ordered touches since the previous enrollment."""
    tables = Tables(spark, data_dir)
    enrollments = clean_enrollments(
        tables.plan_history, tables.orgs, calendar.report_date, rules
    )
    touches = weights.dedup_touches(tables.touches, rules.burst_minutes)
    return journeys.enrollment_journeys(
        enrollments, touches, tables.crm_parties, rules.zone
    )


def entity_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each journey's length with its demo, enrollment and loss milestones."""
    return report.build_entity_funnel(Tables(spark, data_dir), rules)


def funnel_conversion(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute funnel conversion for touched accounts by vertical and journey length, with subtotals."""
    return journeys.funnel_conversion(entity_funnel(spark, data_dir, rules))


def channel_attribution(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution credit per channel."""
    return credit.channel_attribution(_account_steps(Tables(spark, data_dir), rules))


def top_conversion_paths(
    spark: SparkSession, data_dir: str, count: int = 50, rules: Rules = RULES
) -> DataFrame:
    """Return the channel paths that most often end in an enrollment."""
    return credit.top_conversion_paths(
        _account_steps(Tables(spark, data_dir), rules), count
    )


def channel_transitions(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count channel-to-channel transitions in account journeys, including start and end states."""
    return credit.channel_moves(_account_steps(Tables(spark, data_dir), rules))


def markov_attribution(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Credit each channel by its removal effect: the drop in enrollment probability without it."""
    return credit.markov_attribution(_account_steps(Tables(spark, data_dir), rules))


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, clicks and impressions per day and channel, with the spend from one month earlier."""
    return spend.daily_spend(Tables(spark, data_dir).ad_spend)


def average_eltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean estimated lifetime value of prospects and customers per signup date and channel."""
    return spend.average_eltv(Tables(spark, data_dir).orgs)


def observed_spine(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return touch counts and spend on a dense date-by-channel spine, so inactive channels are visible."""
    tables = Tables(spark, data_dir)
    return spend.channel_grid(tables.touches, tables.ad_spend, rules.zone)


def channel_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acquisition cost with lifetime value per month and channel."""
    tables = Tables(spark, data_dir)
    return spend.channel_return(tables.ad_spend, tables.orgs)


def spend_response(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Estimate the marginal touches per unit of daily spend for each channel."""
    tables = Tables(spark, data_dir)
    return spend.spend_response(tables.touches, tables.ad_spend, calendar, rules.zone)


def spend_pacing(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare each channel's month-to-date spend with the same point in the previous month."""
    return spend.spend_pacing(Tables(spark, data_dir).ad_spend, calendar)


def average_deal_size(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute the mean enrollment deal size for each sales pod, per period and to date."""
    return milestones.average_deal_size(latest_enrollment(spark, data_dir, rules))


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative count of distinct leads and accounts reached per channel and day."""
    return reach.channel_reach(Tables(spark, data_dir).touches)


def touch_hours(
    spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Count each channel's touches by local hour, for staffing and scheduling."""
    return reach.touch_hours(Tables(spark, data_dir).touches, zone)


def touch_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the organization's tier as of each touch date, to separate acquisition from customer marketing."""
    tables = Tables(spark, data_dir)
    return reach.touch_tiers(tables.touches, tables.crm_parties, tables.plan_history)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of leads and accounts shared by each pair of channels."""
    return reach.channel_overlap(Tables(spark, data_dir).touches)


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: leads and accounts whose monthly touch volume would distort attribution."""
    return reach.find_heavy_hitters(Tables(spark, data_dir).touches)
