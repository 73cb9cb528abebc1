"""Extract customer enrollment and cancellation events from the plan history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, coalesce, col, isnull, lit, zeroifnull

from funnelworks.functions.columns import case_when
from funnelworks.functions.dates import UTC, local_date
from funnelworks.functions.labels import escape_like_pattern, matches_any
from funnelworks.functions.numbers import round_metric
from funnelworks.operators.filters import filter_as_of, filter_patterns, filter_not_null
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.reshape import union_all
from funnelworks.operators.sequences import SkewSlicer, previous_values
from funnelworks.rules import RULES, Rules

HISTORY_ORDER = ("ts", "history_id")
ENROLLMENT_KEY = ("org_id", "enrollment_ts")
LEGACY_TIER = "legacy"
NO_PREVIOUS_TIER = "null"


def is_internal(rules: Rules = RULES) -> Column:
    """Return whether an organization has any of the internal tags."""
    return arrays_overlap("tags", lit(list(rules.internal_tags)).cast("array<string>"))


def _is_test_change(rules: Rules) -> Column:
    return isnull("entry_point") | matches_any("entry_point", rules.test_entry_points)


def tier_label() -> Column:
    """Return a history row's tier, defaulting to 'legacy' because it is null for plans that predate tiers."""
    return coalesce("tier", lit(LEGACY_TIER)).alias("tier")


def _with_org_exclusion_reason(
    df: DataFrame, orgs: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``org_verdict``: 'internal' or 'email' for the few non-customer organizations, otherwise null."""
    has_test_email = matches_any("email", rules.test_emails) | matches_any(
        "contact_email", rules.test_emails
    )
    reason = case_when([(is_internal(rules), "internal"), (has_test_email, "email")])
    return join_dimension(
        df,
        filter_not_null(
            orgs.select("org_id", reason.alias("org_verdict")), "org_verdict"
        ),
        ["org_id"],
    )


def _filter_customer_orgs(df: DataFrame, orgs: DataFrame, rules: Rules) -> DataFrame:
    """Drop excluded organizations. All their rows are removed, so this can run late to keep the join small."""
    return (
        _with_org_exclusion_reason(df, orgs, rules)
        .where("org_verdict IS NULL")
        .select(*df.columns)
    )


def _filter_valid_changes(history: DataFrame, rules: Rules) -> DataFrame:
    return (
        filter_not_null(history, "org_id")
        .where(~_is_test_change(rules))
        .where("billing_suspended IS NOT TRUE")
    )


def exclude_accounts(
    history: DataFrame, orgs: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add a ``kept`` flag and the first matching exclusion ``reason``, if any, to each history row."""
    reason = case_when(
        [
            (_is_test_change(rules), "entry_point"),
            (col("org_verdict") == "internal", "internal"),
            (col("billing_suspended"), "suspended"),
        ],
        col("org_verdict"),
    )
    with_reason = _with_org_exclusion_reason(history, orgs, rules).withColumn(
        "reason", reason
    )
    return with_reason.withColumn("kept", isnull("reason")).drop("org_verdict")


def clean_enrollments(
    history: DataFrame, orgs: DataFrame, as_of: date, rules: Rules = RULES
) -> DataFrame:
    """Return the latest enrollment per customer organization and day up to ``as_of``, with tier and price ``asp``."""
    valid_enrollments = _filter_valid_changes(history, rules).where("enrollment = 1")
    enrollments = filter_as_of(
        valid_enrollments, "enrollment_ts", as_of, zone=rules.zone
    ).select(
        "history_id",
        *ENROLLMENT_KEY,
        tier_label(),
        round_metric(col("saas") + col("featuresum")).alias("asp"),
        local_date("enrollment_ts", rules.zone).alias("day"),
    )
    deduplicated = latest_per_key(
        enrollments, ["org_id", "day"], ["enrollment_ts", "history_id"]
    )
    return _filter_customer_orgs(deduplicated.drop("day"), orgs, rules)


def subscription_exits(
    history: DataFrame, orgs: DataFrame, as_of: date, rules: Rules = RULES
) -> DataFrame:
    """Return customer cancellations up to ``as_of``, with the tier and rounded fees of the previous valid row."""
    changes = filter_as_of(
        _filter_valid_changes(history, rules), "ts", as_of, zone=rules.zone
    )
    lagged = previous_values(
        changes,
        SkewSlicer(changes, "org_id", HISTORY_ORDER),
        ["tier", "saas", "featuresum"],
    )
    exit_patterns = [escape_like_pattern(name) for name in rules.exit_entry_points]
    plan_fee = round_metric(zeroifnull("previous.saas"))
    feature_fees = round_metric(zeroifnull("previous.featuresum"))
    exits = filter_patterns(
        lagged.where("movetofree = 1"), "entry_point", exit_patterns
    ).select(
        "history_id",
        "org_id",
        "ts",
        "last_enrollment_ts",
        "last_exit_ts",
        tier_label(),
        coalesce("previous.tier", lit(NO_PREVIOUS_TIER)).alias("previous_tier"),
        plan_fee.alias("previous_saas"),
        feature_fees.alias("previous_featuresum"),
        (plan_fee + feature_fees).alias("previous_asp"),
        "lit",
        "churn",
    )
    return _filter_customer_orgs(exits, orgs, rules)


def exits_by_enrollment(exits: DataFrame, zone: str = UTC) -> DataFrame:
    """Key exits by ``ENROLLMENT_KEY`` and add ``known_on``, the date billing recorded each exit."""
    return filter_not_null(
        exits.withColumn("known_on", local_date("ts", zone)), "last_enrollment_ts"
    ).selectExpr(
        "org_id",
        "last_enrollment_ts AS enrollment_ts",
        "history_id AS exit_id",
        "last_exit_ts AS exit_ts",
        "known_on",
        "previous_saas",
        "previous_asp",
        "coalesce(lit, 0) AS lit",
        "coalesce(churn, 0) AS churn",
    )


def join_exits_to_enrollments(enrollments: DataFrame, exits: DataFrame) -> DataFrame:
    """Inner join exits to enrollments on organization and exact enrollment timestamp."""
    return join_dimension(
        exits_by_enrollment(exits), enrollments, ENROLLMENT_KEY, "inner"
    )


def match_exits(enrollments: DataFrame, exits: DataFrame) -> DataFrame:
    """Return one row per enrollment and matching exit, or a single row if the enrollment has no exit.

    An outer join cannot split a skewed enrollment's exits across tasks, so active enrollments are found
    with a separate anti join.
    """
    ended = join_exits_to_enrollments(enrollments, exits)
    ended_keys = exits_by_enrollment(exits).select(*ENROLLMENT_KEY).distinct()
    active = enrollments.join(ended_keys, list(ENROLLMENT_KEY), "left_anti")
    return union_all(ended, active).selectExpr(
        "history_id AS enrollment_id",
        "exit_id",
        *ENROLLMENT_KEY,
        "tier",
        "asp",
        "exit_ts",
        "previous_saas",
        "previous_asp",
        "int(exit_id IS NOT NULL) AS movetofree",
        "coalesce(lit, 0) AS lit",
        "coalesce(churn, 0) AS churn",
    )
