"""Record-level lineage: why each touch, demo and deal is included in or excluded from the attribution report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lower

from funnelworks.functions.columns import case_when
from funnelworks.functions.dates import local_date, time_bucket
from funnelworks.operators.ranking import latest_per_key, explode_by_party
from funnelworks.operators.reshape import union_all
from funnelworks.plans.attribution.milestones import has_subscription_product
from funnelworks.rules import RULES, Rules


def _classify_records(
    source: str,
    records: DataFrame,
    checks: Mapping[str, Column],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Label each record with its first failed check, or else as 'kept' (latest in its group) or 'superseded'.

    ``records`` needs ``record_id``, ``lead_id``, ``account_id``, ``is_deleted``, ``date`` and an ordering column
    ``at``. The latest records are found by aggregation and joined back, so a hot key never lands in a single task.
    """
    checks = {
        "deleted": ~col("is_deleted"),
        "no_entity": isnotnull(coalesce("account_id", "lead_id")),
        **checks,
    }
    failure_reason = case_when(
        [(~condition.eqNullSafe(True), reason) for reason, condition in checks.items()]
    )
    checked = records.withColumn("failure", failure_reason)
    group_keys = ["entity_id", "kind", *extra_keys]
    candidates = explode_by_party(checked.where("failure IS NULL")).selectExpr(
        *group_keys, "at", "record_id AS id"
    )
    latest = latest_per_key(candidates, group_keys, ["at", "id"]).toDF(
        *[f"latest_{name}" for name in candidates.columns]
    )
    entity_cols = {
        "entity_id": coalesce("account_id", "lead_id"),
        "kind": expr("nvl2(account_id, 'account', 'lead')"),
    }
    entity_records = (
        checked.withColumns(entity_cols)
        .select("record_id", "date", "failure", *group_keys)
        .distinct()
    )
    join_condition = expr(
        " AND ".join(f"{name} <=> latest_{name}" for name in group_keys)
    )
    return entity_records.join(latest, join_condition, "left").selectExpr(
        f"'{source}' AS source",
        "record_id",
        "entity_id",
        "date",
        "coalesce(failure, if(latest_id = record_id, 'kept', 'superseded')) AS verdict",
        "if(failure IS NULL, nullif(latest_id, record_id), NULL) AS superseded_by",
    )


def classify_touches(touches: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Classify each touch by whether it is the latest for its entity, channel and time bucket."""
    records = touches.withColumns(
        {
            "date": local_date("ts", rules.zone),
            "bucket": time_bucket("ts", rules.burst_minutes),
            "channel": lower("channel"),
        }
    ).withColumnsRenamed({"touch_id": "record_id", "ts": "at"})
    return _classify_records(
        "touch", records, {"undated": isnotnull("date")}, ["channel", "bucket"]
    )


def classify_demos(activities: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Classify each demo by whether it is the latest for its entity. Null timestamps are allowed and sort earliest."""
    demos = (
        activities.where("kind = 'demo'")
        .drop("kind")
        .withColumn("date", local_date("ts", rules.zone))
    )
    records = demos.withColumnsRenamed({"activity_id": "record_id", "ts": "at"})
    return _classify_records(
        "demo", records, {"other_type": col("record_type").isin(list(rules.demo_types))}
    )


def classify_deals(opportunities: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Classify each deal by whether it is the latest qualifying enrollment deal for its account."""
    records = opportunities.selectExpr(
        "*",
        "opportunity_id AS record_id",
        "string(NULL) AS lead_id",
        "close_date AS date",
        "close_date AS at",
    )
    checks = {
        "other_type": col("record_type").isin(list(rules.enrollment_types)),
        "undated": isnotnull("date"),
        "open": col("is_closed"),
        "no_product": has_subscription_product(rules),
    }
    return _classify_records("deal", records, checks)


def attribution_lineage(
    touches: DataFrame,
    activities: DataFrame,
    opportunities: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Return one row per ``source`` and ``record_id`` with its ``verdict``: 'kept' or the first exclusion reason.

    The reasons are, in order of precedence, 'deleted', 'no_entity', 'other_type', 'undated', 'open', 'no_product'
    and 'superseded'. For superseded records, ``superseded_by`` is the latest record in the same group. A lead's
    record can be superseded by one that also references an account and is itself superseded for that account.
    """
    classified_dfs = (
        classify_touches(touches, rules),
        classify_demos(activities, rules),
        classify_deals(opportunities, rules),
    )
    return union_all(*classified_dfs)
