"""Ordered channel journeys and funnel milestones for each lead and account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    zeroifnull,
)

from funnelworks.functions.columns import case_when, flag
from funnelworks.functions.dates import UTC, local_date
from funnelworks.functions.labels import concat_labels, normalize_label
from funnelworks.operators.filters import filter_not_null, filter_not_deleted
from funnelworks.operators.joins import asof_join, filter_by_cutoff, join_dimension
from funnelworks.operators.ranking import (
    dedup_by_time_bucket,
    latest_per_key,
    explode_by_party,
)
from funnelworks.operators.sequences import SkewSlicer, ordered_path, running_count
from funnelworks.plans.leads.touches import TOUCH_ORDER
from funnelworks.rules import RULES, Rules
from funnelworks.sources.workspace import materialize

PATH_SEPARATOR = " > "
PATHS = ("path", "dated_path")
LOSS_TYPES = ("loss_1", "loss_2")
# Inclusive upper bound of each journey length bucket; longer journeys fall into '8+'.
JOURNEY_LENGTH_BUCKETS = {"1": 1, "2-3": 3, "4-7": 7}

_JOURNEY_KEY = ("entity_id", "kind")


def _first_touch_per_bucket(touches: DataFrame, bucket_minutes: int) -> DataFrame:
    candidates = explode_by_party(
        filter_not_deleted(touches, "ts", "channel")
    ).selectExpr(
        *_JOURNEY_KEY,
        *TOUCH_ORDER,
        "lower(channel) AS channel",
        "if(kind = 'account', lower(subchannel), NULL) AS subchannel",
    )
    steps = dedup_by_time_bucket(
        candidates,
        [*_JOURNEY_KEY, "channel", "subchannel"],
        TOUCH_ORDER,
        bucket_minutes,
        "earliest",
    )
    return steps.drop("bucket", "subchannel")


def journey_steps(
    touches: DataFrame, deals: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return one row per journey step for each lead and account.

    A step is the first touch per time bucket and channel (and subchannel, for accounts). A touch that references
    both a lead and an account appears in both journeys. An account's journey ends on its enrollment date.
    """
    cutoffs = deals.selectExpr(
        "account_id AS entity_id", "'account' AS kind", "enrollment_date AS cutoff"
    )
    return filter_by_cutoff(
        _first_touch_per_bucket(touches, rules.burst_minutes),
        cutoffs,
        _JOURNEY_KEY,
        zone=rules.zone,
    )


def account_steps(
    touches: DataFrame, parties: DataFrame, deals: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return the journey steps of accounts in ``parties``, with a ``won`` flag and the deal ``amount``."""
    accounts = (
        parties.where("kind = 'account'")
        .join(deals, col("party_id") == col("account_id"), "left")
        .selectExpr(
            "party_id AS entity_id",
            "enrollment_date AS cutoff",
            "account_id IS NOT NULL AS won",
            "amount",
        )
    )
    steps = _first_touch_per_bucket(
        filter_not_null(touches, "account_id"), rules.burst_minutes
    ).where("kind = 'account'")
    return filter_by_cutoff(
        steps.drop("kind"), accounts, ["entity_id"], "inner", rules.zone
    )


def _with_linear_weight(journeys: DataFrame, parties: DataFrame) -> DataFrame:
    """Inner-join journeys to ``parties`` and add the linear attribution weight, 1 / ``steps``."""
    matched = parties.selectExpr(
        "party_id AS entity_id", "kind", "org_id", "vertical"
    ).join(journeys, list(_JOURNEY_KEY))
    return matched.withColumnRenamed("steps", "touch_count").withColumn(
        "path_weight", 1 / col("touch_count")
    )


def _with_path_entries(steps: DataFrame, zone: str) -> DataFrame:
    return steps.withColumns(
        {
            "path": col("channel"),
            "dated_path": concat_labels("channel", local_date("ts", zone)),
        }
    )


def journey_lengths(steps: DataFrame, parties: DataFrame) -> DataFrame:
    """Return the step count and linear attribution weight of each journey whose entity is in ``parties``."""
    return _with_linear_weight(
        steps.groupBy(*_JOURNEY_KEY).agg(count("*").alias("steps")), parties
    )


def touch_paths(
    steps: DataFrame, parties: DataFrame, zone: str = UTC, as_lists: bool = False
) -> DataFrame:
    """Return ``journey_lengths`` plus each journey's full path, with and without dates, as strings or arrays.

    ``steps`` is scanned twice, so materialize it first.
    """
    slicer = SkewSlicer(steps, "entity_id", TOUCH_ORDER)
    separator = None if as_lists else PATH_SEPARATOR
    return _with_linear_weight(
        ordered_path(
            _with_path_entries(steps, zone), slicer, PATHS, separator, ["kind"]
        ),
        parties,
    )


def path_steps(steps: DataFrame, parties: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the ``touch_paths`` journeys as one row per ``step`` (1-based), which supports any journey length."""
    matched = join_dimension(
        steps,
        parties.selectExpr("party_id AS entity_id", "kind"),
        _JOURNEY_KEY,
        "left_semi",
    )
    numbered = running_count(
        matched, SkewSlicer(steps, "entity_id", TOUCH_ORDER), lit(True), "step"
    )
    return numbered.select(
        *_JOURNEY_KEY,
        "step",
        "touch_id",
        local_date("ts", zone).alias("date"),
        "channel",
    )


def enrollment_journeys(
    enrollments: DataFrame, touches: DataFrame, parties: DataFrame, zone: str = UTC
) -> DataFrame:
    """Return each enrollment with arrays of the preceding touches from all its organization's leads and accounts.

    ``touches`` must already be deduplicated. Each touch is attributed to the organization's first enrollment on or
    after the touch date, so a returning customer starts a new journey.
    """
    entity_orgs = filter_not_null(parties, "org_id").selectExpr(
        "party_id AS entity_id", "org_id"
    )
    org_touches = join_dimension(
        filter_not_null(touches, "channel"), entity_orgs, ["entity_id"], "inner"
    ).select("org_id", local_date("ts", zone).alias("date"), *TOUCH_ORDER, "channel")
    enrollment_events = materialize(
        enrollments.select("history_id", "org_id", "enrollment_ts"), "enrollments"
    )
    attributed = asof_join(
        org_touches,
        enrollment_events,
        "org_id",
        ["enrollment_ts", "history_id"],
        zone,
        forward=True,
    )
    steps = materialize(
        filter_not_null(attributed, "history_id").select(
            "history_id", *TOUCH_ORDER, "channel"
        ),
        "journeys",
    )
    paths = ordered_path(
        _with_path_entries(steps, zone),
        SkewSlicer(steps, "history_id", TOUCH_ORDER),
        PATHS,
        None,
    )
    return enrollment_events.join(paths, "history_id", "left").select(
        "history_id",
        "org_id",
        local_date("enrollment_ts", zone).alias("date"),
        *[coalesce(path_col, array()).alias(path_col) for path_col in PATHS],
        zeroifnull("steps").alias("touch_count"),
        (1 / col("steps")).alias("path_weight"),
    )


def entity_funnel(journeys: DataFrame, deals: DataFrame, demos: DataFrame) -> DataFrame:
    """Add demo, enrollment and loss milestones to each journey. Leads do not inherit their account's milestones."""
    deduped_demos = latest_per_key(demos, ["entity_id"], ["activity_id"])
    enrollments = deals.withColumnRenamed("account_id", "entity_id")
    joined = journeys.join(deduped_demos, "entity_id", "left").join(
        enrollments, "entity_id", "left"
    )
    return joined.select(
        *journeys.columns,
        "booked_date",
        "attended_date",
        "enrollment_date",
        "amount",
        "pod",
        *[
            flag(lower("loss_type") == loss_type).alias(loss_type)
            for loss_type in LOSS_TYPES
        ],
    )


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Count accounts at each milestone by vertical and journey length, with subtotals and a grand total."""
    length_bucket = case_when(
        [
            (col("touch_count") <= max_length, label)
            for label, max_length in JOURNEY_LENGTH_BUCKETS.items()
        ],
        "8+",
    )
    accounts = funnel.where("kind = 'account'").withColumns(
        {
            "vertical": normalize_label("vertical", "unknown"),
            "length_band": length_bucket,
        }
    )
    counts = accounts.rollup("vertical", "length_band").agg(
        count("*").alias("accounts"),
        count("booked_date").alias("booked"),
        count("attended_date").alias("attended"),
        count("enrollment_date").alias("enrolled"),
        F.sum(greatest(*LOSS_TYPES)).alias("lost"),
    )
    return counts.withColumn("enrollment_rate", col("enrolled") / col("accounts"))
