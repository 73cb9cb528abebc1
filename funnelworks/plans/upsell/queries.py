"""Upsell report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.upsell import adoption, features, impact, report
from funnelworks.plans.upsell.features import FeatureCatalog
from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.rules import RULES, Rules
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir

# Default rule set for the impact analysis in upsell_rule_impact.
PROPOSED_RULES = Rules(
    features=(
        *(name for name in RULES.features if name != "old_mobile_billing"),
        "postcard_marketing",
        "route_planner",
    ),
    untracked_features=(),
    upsell_types=("Upsell", "Renewal"),
    project_types=("Upsell", "Onboarding"),
)


def upsell_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match: str = "exact",
    rules: Rules = RULES,
    details: bool = False,
    as_lists: bool = False,
) -> DataFrame:
    """Publish a snapshot of plan changes classified as upsell, downsell or loss, and as sales-led or self-serve."""
    tables = Tables(spark, data_dir)
    evidence = report.sales_evidence(tables.opportunities, tables.crm_activities, rules)
    catalog = FeatureCatalog.of(rules)
    report_df = report.upsell_report(
        tables.plan_history, tables.orgs, evidence, catalog, match, details, as_lists
    )
    return publish_snapshot(
        report_df, output_dir or create_work_dir(spark, "upsell"), "upsell_report"
    )


def upsell_rule_impact(
    spark: SparkSession, data_dir: str, rules: Rules = PROPOSED_RULES
) -> DataFrame:
    """Return the plan changes classified differently under a custom add-on catalog and sales record types."""
    tables = Tables(spark, data_dir)
    return impact.upsell_rule_impact(
        tables.plan_history, tables.opportunities, tables.crm_activities, rules
    )


def upsell_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return every upsell, downsell, loss and plan change with its plans, fees, add-ons and sales deal."""
    tables = Tables(spark, data_dir)
    evidence = report.sales_evidence(tables.opportunities, tables.crm_activities, rules)
    return report.upsell_ledger(tables.plan_history, evidence, FeatureCatalog.of(rules))


def feature_states(
    spark: SparkSession, data_dir: str, match: str = "exact", rules: Rules = RULES
) -> DataFrame:
    """Expand each history row's add-on list into one free, paid or absent flag per feature."""
    return features.feature_states(
        Tables(spark, data_dir).plan_history, FeatureCatalog.of(rules), match
    )


def feature_match_audit(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report add-on mismatches between legacy substring matching and JSON parsing."""
    return features.feature_match_audit(
        Tables(spark, data_dir).plan_history, FeatureCatalog.of(rules)
    )


def changed_features(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the paid add-ons that changed between consecutive history rows of each organization."""
    changes = features.changed_features(
        Tables(spark, data_dir).plan_history, FeatureCatalog.of(rules)
    )
    return changes.select("history_id", "org_id", *report.DELTA_COLUMNS)


def net_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organization's net headcount from its hires and departures."""
    return report.net_headcount(Tables(spark, data_dir).orgs)


def sales_evidence(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the latest upsell deal and completed upsell project for each organization."""
    tables = Tables(spark, data_dir)
    return report.sales_evidence(tables.opportunities, tables.crm_activities, rules)


def upsell_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Aggregate monthly recurring revenue gained and lost by change type."""
    evidence = sales_evidence(spark, data_dir, rules)
    return report.upsell_revenue(
        Tables(spark, data_dir).plan_history, evidence, FeatureCatalog.of(rules)
    )


def feature_adoption(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    rules: Rules = RULES,
) -> DataFrame:
    """Count the organizations with each add-on at every month end."""
    return adoption.feature_adoption(
        Tables(spark, data_dir).plan_history, calendar, FeatureCatalog.of(rules)
    )


def feature_bundles(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find sets of add-ons that organizations frequently have together."""
    return adoption.feature_bundles(
        Tables(spark, data_dir).plan_history, FeatureCatalog.of(rules)
    )
