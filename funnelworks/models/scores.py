"""Lead conversion, early churn and customer lifetime value models."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    log2,
    struct,
    to_date,
    when,
    zeroifnull,
)

from funnelworks.functions.columns import flag
from funnelworks.models.linear import label, predict_amount, predict_probability
from funnelworks.operators.filters import (
    filter_as_of,
    filter_not_null,
    filter_not_deleted,
    split_by_date,
)
from funnelworks.plans.leads.touches import TOUCH_ORDER
from funnelworks.plans.upsell.report import with_headcount
from funnelworks.sources.workspace import materialize

CONVERSION_DAYS = 60
EARLY_EXIT_DAYS = 90
_LEAD_CATEGORICAL_COLUMNS = ("vertical", "pod", "channel", "subchannel")
_ORG_CATEGORICAL_COLUMNS = ("vertical", "tier", "org_type", "signup_channel")


@dataclass(frozen=True)
class TimeSplit:
    """A training cutoff and a later scoring period, both applied to each example's start date.

    The gap between them prevents label leakage: training outcomes are fully observed before scoring starts.
    """

    learn_before: date
    score_from: date
    score_through: date


LEAD_SPLIT = TimeSplit(date(2024, 10, 1), date(2024, 12, 1), date(2025, 3, 31))
EXIT_SPLIT = TimeSplit(date(2024, 7, 1), date(2024, 10, 1), date(2025, 2, 28))
ELTV_TRAINING_CUTOFF = date(2025, 1, 1)


def _train_and_score(
    examples: DataFrame,
    split: TimeSplit,
    feature_columns: tuple[str, ...],
    target_column: str,
) -> DataFrame:
    examples = materialize(examples, "cases")
    train_df, _ = split_by_date(examples, "began", split.learn_before)
    scoring_df = filter_as_of(examples, "began", split.score_through, split.score_from)
    return predict_probability(
        train_df, scoring_df, feature_columns, target_column
    ).drop("began", *feature_columns)


def score_lead_conversion(
    touches: DataFrame, parties: DataFrame, split: TimeSplit = LEAD_SPLIT
) -> DataFrame:
    """Predict each new lead's probability of converting to an account within 60 days, using first-touch features."""
    first_touch = struct(*TOUCH_ORDER, "account_id", "channel", "subchannel")
    lead_summaries = (
        filter_not_deleted(touches, "ts", "lead_id")
        .groupBy("lead_id")
        .agg(
            F.min(first_touch).alias("first"),
            expr("min(ts) FILTER (WHERE account_id IS NOT NULL) AS won_at"),
        )
        .select("lead_id", "first.*", "won_at")
    )
    leads = parties.where("kind = 'lead'").withColumnRenamed("party_id", "lead_id")
    examples = (
        lead_summaries.where("account_id IS NULL")
        .join(leads, "lead_id")
        .select(
            "lead_id",
            flag(expr(f"won_at <= ts + INTERVAL {CONVERSION_DAYS} DAYS")).alias(
                "converted"
            ),
            col("ts").alias("began"),
            *map(label, _LEAD_CATEGORICAL_COLUMNS),
        )
    )
    return _train_and_score(examples, split, _LEAD_CATEGORICAL_COLUMNS, "converted")


def score_early_exit(
    history: DataFrame, orgs: DataFrame, split: TimeSplit = EXIT_SPLIT
) -> DataFrame:
    """Predict each new customer's risk of churning to a free plan within 90 days, using enrollment-time features."""
    customers = filter_not_null(orgs, "enrollment_date")
    churn_dates = (
        history.where("movetofree = 1")
        .select("org_id", to_date("ts").alias("day"))
        .distinct()
    )
    churned_orgs = (
        churn_dates.join(customers, "org_id")
        .where(datediff("day", "enrollment_date").between(0, EARLY_EXIT_DAYS))
        .select("org_id", lit(1).alias("exited"))
        .distinct()
    )
    # Bucket the days from signup to enrollment on a log2 scale. Same-day enrollment gets its own bucket.
    days_to_enroll = datediff("enrollment_date", "signup_date")
    feature_columns = (*_ORG_CATEGORICAL_COLUMNS, "deliberation")
    examples = (
        customers.join(churned_orgs, "org_id", "left")
        .withColumn(
            "deliberation",
            when(days_to_enroll >= 0, floor(log2(days_to_enroll + 1))).cast("string"),
        )
        .select(
            "org_id",
            zeroifnull("exited").alias("exited"),
            col("enrollment_date").alias("began"),
            *map(label, feature_columns),
        )
    )
    return _train_and_score(examples, split, feature_columns, "exited")


def lifetime_value(
    orgs: DataFrame, training_cutoff: date = ELTV_TRAINING_CUTOFF
) -> DataFrame:
    """Predict lifetime value for customers that have no estimate or enrolled on or after ``training_cutoff``."""
    customers = with_headcount(filter_not_null(orgs, "enrollment_date")).select(
        "org_id",
        col("eltv_2").alias("actual"),
        (isnotnull("eltv_2") & (col("enrollment_date") < training_cutoff)).alias(
            "is_example"
        ),
        *map(label, _ORG_CATEGORICAL_COLUMNS),
        log1p(zeroifnull("joined")).alias("staff"),
    )
    train_df = customers.where("is_example")
    scoring_df = customers.where("NOT is_example")
    return predict_amount(
        train_df, scoring_df, (*_ORG_CATEGORICAL_COLUMNS, "staff"), "actual"
    ).select("org_id", "actual", "predicted")
