"""Entity resolution and last-touch attribution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    datediff,
    expr,
    greatest,
    lead,
    lit,
    lower,
)

from funnelworks.functions.dates import UTC, local_date
from funnelworks.functions.labels import normalize_label
from funnelworks.operators.filters import (
    filter_as_of,
    filter_not_null,
    filter_not_deleted,
)
from funnelworks.operators.joins import (
    asof_join_daily,
    join_dimension,
    join_active_dimension,
)
from funnelworks.operators.ranking import (
    earliest_per_key,
    latest_per_entity,
    latest_per_key,
    explode_by_party,
)
from funnelworks.plans.leads.categories import NULL_CHANNEL_LABEL, categorize

TOUCH_ORDER = ("ts", "touch_id")


def with_entity(touches: DataFrame) -> DataFrame:
    """Add ``entity_id`` from the account id, falling back to the lead id, and drop touches that have neither."""
    return filter_not_null(
        touches.withColumn("entity_id", coalesce("account_id", "lead_id")), "entity_id"
    )


def with_channel_label(touches: DataFrame) -> DataFrame:
    """Lowercase the channel and replace nulls with a placeholder label so that they can be reported."""
    return touches.withColumn("channel", normalize_label("channel", NULL_CHANNEL_LABEL))


def resolve_entity(touches: DataFrame, parties: DataFrame) -> DataFrame:
    """Resolve each non-deleted touch to its entity and that entity's organization, vertical and sales pod.

    Vertical and pod fall back from the account to the lead; the organization does not.
    """
    touch_keys = (
        with_entity(filter_not_deleted(touches))
        .select("touch_id", "entity_id", "lead_id")
        .distinct()
    )
    entities = parties.selectExpr("party_id AS entity_id", "org_id", "vertical", "pod")
    leads = parties.selectExpr(
        "party_id AS lead_id", "vertical AS lead_vertical", "pod AS lead_pod"
    )
    return join_dimension(
        join_dimension(touch_keys, entities, ["entity_id"]), leads, ["lead_id"]
    ).select(
        "touch_id",
        "entity_id",
        "org_id",
        lower(coalesce("vertical", "lead_vertical")).alias("vertical"),
        lower(coalesce("pod", "lead_pod")).alias("pod"),
    )


def _lead_touches(
    touches: DataFrame, as_of: date, since: date | None, zone: str
) -> DataFrame:
    touches_in_range = filter_as_of(
        filter_not_deleted(touches), "ts", as_of, since, zone
    )
    return touches_in_range.select(*TOUCH_ORDER, "lead_id", "account_id", "channel")


def last_touch(
    touches: DataFrame,
    channels: DataFrame,
    as_of: date,
    since: date | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Return the last touch for each lead or account up to ``as_of``, if it is on or after ``since``."""
    latest = latest_per_entity(_lead_touches(touches, as_of, since, zone), TOUCH_ORDER)
    leads = with_channel_label(latest).select(
        "touch_id", "entity_id", local_date("ts", zone).alias("date"), "channel"
    )
    return categorize(leads, channels)


def lead_changes(
    touches: DataFrame,
    channels: DataFrame,
    since: date,
    first: date,
    last: date,
    zone: str = UTC,
) -> DataFrame:
    """Return ``lead_count`` deltas for each day from ``since``, as known on report dates ``first`` through ``last``.

    An entity counts as a lead on the date of its last touch, so a newer touch decrements the earlier date's count.
    The only candidates are each entity's latest touch up to ``first`` and its latest touch on each later day.
    """
    if first == last:
        leads = last_touch(touches, channels, last, since, zone)
        return leads.selectExpr(
            "category", "date", "date AS known_on", "1 AS lead_count"
        )
    candidates = explode_by_party(_lead_touches(touches, last, since, zone))
    visible_touches = candidates.withColumn(
        "visible_from", greatest(local_date("ts", zone), lit(first))
    )
    latest_touches = latest_per_key(
        visible_touches, ["entity_id", "kind", "visible_from"], TOUCH_ORDER
    )
    entity_window = Window.partitionBy("entity_id", "kind").orderBy("visible_from")
    leads = latest_touches.withColumn(
        "replaced_on", lead("visible_from").over(entity_window)
    ).where("is_owner")
    return categorize(
        with_channel_label(leads.withColumn("date", local_date("ts", zone))), channels
    ).selectExpr(
        "category",
        "date",
        "stack(2, visible_from, 1, replaced_on, -1) AS (known_on, lead_count)",
    )


def enrollment_last_touch(
    enrollments: DataFrame,
    touches: DataFrame,
    parties: DataFrame,
    channels: DataFrame,
    zone: str = UTC,
) -> DataFrame:
    """Attribute each enrollment to the last touch on its organization's non-deleted accounts as of that day."""
    accounts = filter_not_null(parties, "org_id").selectExpr(
        "party_id AS account_id", "org_id", "is_deleted"
    )
    account_touches = filter_not_deleted(touches, "account_id", "ts").select(
        "account_id", local_date("ts", zone).alias("day"), *TOUCH_ORDER, "channel"
    )
    latest_per_day = latest_per_key(account_touches, ["account_id", "day"], TOUCH_ORDER)
    org_touches = join_active_dimension(
        latest_per_day, accounts, ["account_id"], "inner"
    ).drop("account_id", "day")
    enrollment_dates = enrollments.select(
        "history_id", "org_id", local_date("enrollment_ts", zone).alias("date")
    )
    attributed = asof_join_daily(
        enrollment_dates, with_channel_label(org_touches), "org_id", TOUCH_ORDER, zone
    )
    return categorize(attributed.drop("ts"), channels)


def time_to_enroll(
    touches: DataFrame, parties: DataFrame, orgs: DataFrame, zone: str = UTC
) -> DataFrame:
    """Summarize the days from an organization's first touch to its enrollment, per first-touch channel.

    Quantiles are exact and computed from a histogram of whole days, which avoids collecting each channel's rows.
    """
    entity_touches = with_entity(filter_not_deleted(touches, "ts")).select(
        "entity_id", *TOUCH_ORDER, "channel"
    )
    entities = filter_not_null(parties, "org_id").selectExpr(
        "party_id AS entity_id", "org_id"
    )
    first_per_entity = earliest_per_key(
        entity_touches, ["entity_id"], TOUCH_ORDER
    ).join(entities, "entity_id")
    first_touches = earliest_per_key(
        first_per_entity.drop("entity_id"), ["org_id"], TOUCH_ORDER
    )
    histogram = (
        with_channel_label(first_touches)
        .join(orgs.select("org_id", "enrollment_date"), "org_id")
        .groupBy(
            "channel", datediff("enrollment_date", local_date("ts", zone)).alias("days")
        )
        .agg(count("*").alias("orgs"))
        .where("days >= 0")
    )
    channel_window = Window.partitionBy("channel")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("orgs").over(channel_window.orderBy("days")),
            "total": F.sum("orgs").over(channel_window),
        }
    )
    return cumulative.groupBy("channel").agg(
        F.sum("orgs").alias("organizations"),
        expr("sum(days * orgs) / sum(orgs) AS mean_days"),
        expr("min(days) FILTER (WHERE 2 * reached >= total) AS median_days"),
        expr("min(days) FILTER (WHERE 10 * reached >= 9 * total) AS p90_days"),
    )
