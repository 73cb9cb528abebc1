"""Upsell report: classify each plan history row by change type and sales involvement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    split,
    when,
    zeroifnull,
)

from funnelworks.functions.columns import case_when
from funnelworks.functions.dates import month_of
from funnelworks.functions.numbers import money
from funnelworks.operators.filters import filter_not_null, filter_not_deleted
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.reshape import sort_report
from funnelworks.plans.subscriptions.events import HISTORY_ORDER
from funnelworks.plans.subscriptions.revenue import monthly_revenue
from funnelworks.plans.upsell.features import CATALOG, FeatureCatalog, changed_features
from funnelworks.rules import RULES, Rules
from funnelworks.sources.workspace import materialize

EXPIRED_PLAN = "Expired"
DELTA_COLUMNS = ("changed", "count_delta", "paid_delta", "free_delta")
_ORG_ATTRIBUTES = ("vertical", "tier", "org_type")
_FEE_COLUMNS = ("saas", "featuresum")
_PLAN_AND_FEE_COLUMNS = (
    "previous_plan_id",
    "plan_id",
    "previous_saas",
    "saas",
    "previous_featuresum",
    "featuresum",
    "mrr_change",
)
_IS_CHANGE = "feature_change != 'same' OR plan_change != 'same'"


def _count_distinct_employees(kind: str) -> Column:
    entries = F.filter(
        "staff_changes",
        lambda entry: (entry["kind"] == kind) & entry["employee_id"].isNotNull(),
    )
    return when(
        array_size("staff_changes") > 0,
        array_size(array_distinct(entries["employee_id"])),
    )


def with_headcount(orgs: DataFrame) -> DataFrame:
    """Add distinct ``joined`` and ``departed`` employee counts and their difference; null without staff changes."""
    with_counts = orgs.withColumns(
        {
            "joined": _count_distinct_employees("new").cast("long"),
            "departed": _count_distinct_employees("old").cast("long"),
        }
    )
    return with_counts.withColumn("employee_count", col("joined") - col("departed"))


def net_headcount(orgs: DataFrame) -> DataFrame:
    orgs_with_staff_changes = orgs.where(array_size("staff_changes") > 0)
    return with_headcount(orgs_with_staff_changes).select(
        "org_id", "joined", "departed", "employee_count"
    )


def sales_evidence(
    opportunities: DataFrame, activities: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return the latest upsell deal and latest completed upsell project for each organization."""
    record_type = col("record_type")
    deals = filter_not_deleted(
        opportunities.where(record_type.isin(list(rules.upsell_types))), "org_id"
    ).selectExpr(
        "org_id",
        "opportunity_id",
        "close_date AS upsell_close_date",
        "vertical AS upsell_vertical",
    )
    completed_upsells = (
        filter_not_deleted(
            activities.where(record_type.isin(list(rules.project_types))), "org_id"
        )
        .where("kind = 'project' AND status = 'Completed'")
        .selectExpr("org_id", "activity_id AS project_id", "status AS project_status")
    )
    latest_deal = latest_per_key(
        deals, ["org_id"], ["upsell_close_date", "opportunity_id"]
    )
    return latest_deal.join(
        latest_per_key(completed_upsells, ["org_id"], ["project_id"]), "org_id", "full"
    )


def classify_feature_change(paid_delta: Column) -> Column:
    """Classify a change in feature count as a loss, downsell, upsell, plan change or ``same``.

    A decrease is a loss if the plan is null or expired, or else a downsell if ``paid_delta`` is positive.
    An increase is an upsell if ``paid_delta`` is positive, or else a plan change if the plan changed.
    """
    has_paid_change = paid_delta > 0
    is_plan_inactive = isnull("plan_name") | (col("plan_name") == EXPIRED_PLAN)
    decrease_label = case_when(
        [(is_plan_inactive, "loss"), (has_paid_change, "downsell")], "same"
    )
    increase_label = case_when(
        [(has_paid_change, "upsell"), (col("planchange") > 0, "plan change")], "same"
    )
    return case_when(
        [
            (col("count_delta") < 0, decrease_label),
            (col("count_delta") > 0, increase_label),
        ],
        "same",
    )


def classify_plan_change() -> Column:
    """Classify a plan change as an upgrade, downgrade or ``same``. Higher plan IDs denote better plans."""
    new_plan = when(col("planchange") > 0, col("plan_id"))
    old_plan = col("previous_plan_id")
    return case_when(
        [
            (new_plan > old_plan, "plan upgrade"),
            (new_plan < old_plan, "plan downgrade"),
        ],
        "same",
    )


def with_purchase_flag(history: DataFrame) -> DataFrame:
    """Add ``has_purchase``. Computing it early avoids shuffling the raw JSON column."""
    return history.withColumn(
        "has_purchase", expr("planchange > 0 OR features != '[]'")
    )


def classify_attach(evidence_prefix: str = "") -> Column:
    """Attribute a purchase to sales if the organization ever had a deal with a close date or a project.

    ``evidence_prefix`` is the optional prefix of the sales evidence column names.
    """
    is_sales_led = isnotnull(f"{evidence_prefix}upsell_close_date") | isnotnull(
        f"{evidence_prefix}project_status"
    )
    attach_type = when(is_sales_led, "sales_attached").otherwise("self_attached")
    return when(col("has_purchase"), attach_type).otherwise("not_attached")


def _classify_changes(
    history: DataFrame,
    org_dim: DataFrame,
    catalog: FeatureCatalog,
    match: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    return join_dimension(
        changed_features(with_purchase_flag(history), catalog, match, carry),
        org_dim,
        ["org_id"],
    ).withColumns(
        {
            "feature_change": classify_feature_change(col("paid_delta")),
            "plan_change": classify_plan_change(),
            "attach_type": classify_attach(),
        }
    )


def _with_fee_changes(classified: DataFrame) -> DataFrame:
    """Add the previous row's fees and the change in total fees, treating nulls as 0 in the totals."""
    current, previous = (
        zeroifnull(f"{prefix}saas") + zeroifnull(f"{prefix}featuresum")
        for prefix in ("", "previous.")
    )
    previous_fees = {f"previous_{fee}": col(f"previous.{fee}") for fee in _FEE_COLUMNS}
    return classified.withColumns(
        {**previous_fees, "mrr_change": money(current - previous)}
    )


def _changed_features_array() -> Column:
    return array_remove(split("changed", ","), "")


def upsell_report(
    history: DataFrame,
    orgs: DataFrame,
    evidence: DataFrame,
    catalog: FeatureCatalog = CATALOG,
    match: str = "exact",
    details: bool = False,
    as_lists: bool = False,
) -> DataFrame:
    """Return every history row with flags, deltas, classifications and org attributes, sorted by org and time.

    ``details`` adds plan IDs, fees and the sales deal. ``as_lists`` returns the changed add-ons as an array.
    """
    org_profiles = with_headcount(orgs).select(
        "org_id", *_ORG_ATTRIBUTES, "employee_count"
    )
    by_plan = history.groupBy(col("plan_id").alias("previous_plan_id"))
    # The join key is skewed to a few plans. Materialize the lookup so Spark knows its size and can broadcast it if small.
    plan_names = materialize(
        by_plan.agg(F.min("plan_name").alias("previous_plan_name")), "plan-names"
    )
    org_dim = org_profiles.join(evidence, "org_id", "full")
    df = _classify_changes(
        history.drop("tier"), org_dim, catalog, match, _FEE_COLUMNS if details else ()
    )
    df = join_dimension(df, plan_names, ["previous_plan_id"])
    leading_cols = ["history_id", "org_id", "ts", "plan_name", "previous_plan_name"]
    trailing_cols = [
        *DELTA_COLUMNS,
        "feature_change",
        "plan_change",
        *_ORG_ATTRIBUTES,
        "employee_count",
    ]
    trailing_cols += ["upsell_close_date", "project_status", "attach_type"]
    if details:
        df = _with_fee_changes(df)
        trailing_cols = [
            *trailing_cols,
            *_PLAN_AND_FEE_COLUMNS,
            "opportunity_id",
            "upsell_vertical",
        ]
    if as_lists:
        df = df.withColumn("changed", _changed_features_array())
    # A sort reads its input twice (first to sample it), so materialize while the flags are still packed in two columns.
    materialized = materialize(
        df.select(*leading_cols, "held", "free", *trailing_cols), "upsell"
    )
    return sort_report(materialized, ["org_id", *HISTORY_ORDER]).select(
        *leading_cols, *catalog.flags(), *trailing_cols
    )


def upsell_ledger(
    history: DataFrame, evidence: DataFrame, catalog: FeatureCatalog = CATALOG
) -> DataFrame:
    """Return feature and plan changes with their plan IDs, previous and current fees, and sales deal."""
    changes = _with_fee_changes(
        _classify_changes(history, evidence, catalog, "exact", _FEE_COLUMNS).where(
            _IS_CHANGE
        )
    )
    return changes.select(
        "history_id",
        "org_id",
        "ts",
        "feature_change",
        "plan_change",
        "attach_type",
        *_PLAN_AND_FEE_COLUMNS,
        _changed_features_array().alias("changed"),
        "opportunity_id",
        "upsell_close_date",
        "upsell_vertical",
    )


def upsell_revenue(
    history: DataFrame, evidence: DataFrame, catalog: FeatureCatalog = CATALOG
) -> DataFrame:
    """Aggregate recurring revenue gained and lost by month, change type and attach type (sales-led or self-serve)."""
    with_revenue = filter_not_null(history, "org_id", "ts").withColumn(
        "revenue", monthly_revenue()
    )
    changes = _classify_changes(
        with_revenue, evidence, catalog, "exact", carry=["revenue"]
    )
    return (
        changes.where(_IS_CHANGE)
        .groupBy(
            month_of("ts").alias("month"),
            "feature_change",
            "plan_change",
            "attach_type",
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("org_id").alias("organizations"),
            money(F.sum(col("revenue") - zeroifnull("previous.revenue"))).alias(
                "mrr_change"
            ),
        )
    )
