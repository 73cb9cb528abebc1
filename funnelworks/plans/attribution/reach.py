"""Channel reach and touch timing. Approximate metrics use mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hour,
    lower,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from funnelworks.functions.dates import (
    extract_date_parts,
    local_date,
    local_time,
    month_of,
)
from funnelworks.operators.filters import filter_not_null, filter_not_deleted
from funnelworks.operators.joins import asof_join, join_dimension
from funnelworks.operators.periods import running_distinct_counts
from funnelworks.plans.leads.touches import with_entity
from funnelworks.plans.subscriptions.events import HISTORY_ORDER, tier_label
from funnelworks.sources.workspace import materialize

# 2^15 retained hashes: 256 KB per channel, with a standard error of 0.55%.
REACH_SKETCH_LG_K = 15
SKETCH_MERGE_BUCKETS = 512


def channel_reach(touches: DataFrame) -> DataFrame:
    """Return the exact cumulative count of distinct leads and accounts for each channel and day with touches."""
    entity_touches = with_entity(
        filter_not_deleted(touches, "ts", "channel")
    ).selectExpr("entity_id", "to_date(ts) AS date", "lower(channel) AS channel")
    return running_distinct_counts(
        entity_touches, ["channel"], "entity_id"
    ).withColumnRenamed("members", "entities")


def touch_hours(touches: DataFrame, zone: str) -> DataFrame:
    """Count non-deleted touches and active days per channel, month and local hour in ``zone``."""
    deduped = (
        filter_not_deleted(touches, "ts", "channel")
        .select("touch_id", "ts", "channel")
        .distinct()
    )
    local_time_cols = (
        local_date("ts", zone).alias("day"),
        hour(local_time("ts", zone)).alias("hour"),
    )
    hourly_counts = deduped.groupBy(
        lower("channel").alias("channel"), *local_time_cols
    ).count()
    return hourly_counts.groupBy(
        "channel", *extract_date_parts("day", "year", "month"), "hour"
    ).agg(F.sum("count").alias("touch_count"), count("*").alias("active_days"))


def touch_tiers(
    touches: DataFrame, parties: DataFrame, history: DataFrame
) -> DataFrame:
    """Return non-deleted touches of known organizations with the tier as of that day (null before the first plan)."""
    entity_orgs = filter_not_null(parties, "org_id").selectExpr(
        "party_id AS entity_id", "org_id"
    )
    entity_touches = with_entity(filter_not_deleted(touches, "ts")).selectExpr(
        "touch_id", "entity_id", "to_date(ts) AS date", "lower(channel) AS channel"
    )
    org_touches = join_dimension(
        entity_touches.distinct(), entity_orgs, ["entity_id"], "inner"
    )
    tiers = history.select("org_id", *HISTORY_ORDER, tier_label())
    return asof_join(org_touches, tiers, "org_id", HISTORY_ORDER).select(
        "touch_id", "org_id", "date", "channel", "tier"
    )


def _merge_sketches(
    df: DataFrame, group_key: Column, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Aggregate to one ``sketch`` and ``row_count`` per group in two stages.

    With few groups, a single task would have to merge a sketch from every input partition, so the partitions
    are first pre-aggregated in buckets.
    """
    bucketed = df.withColumn("_lane", spark_partition_id() % SKETCH_MERGE_BUCKETS)
    partials = bucketed.groupBy(group_key, "_lane").agg(
        sketch_agg.alias("sketch"), count("*").alias("row_count")
    )
    return partials.groupBy(partials.columns[0]).agg(
        merge_agg.alias("sketch"), F.sum("row_count").alias("row_count")
    )


def channel_overlap(touches: DataFrame) -> DataFrame:
    """Estimate the distinct entities per channel and the overlap between each pair of channels.

    Touches are aggregated into one theta sketch per channel. Pairs are generated from the channel names
    alone and their sketches are then intersected, which avoids an entity-level self-join.
    """
    audiences = _merge_sketches(
        with_entity(filter_not_deleted(touches, "channel")),
        lower("channel").alias("channel"),
        theta_sketch_agg("entity_id", REACH_SKETCH_LG_K),
        theta_union_agg("sketch", REACH_SKETCH_LG_K),
    )
    sketches = materialize(audiences, "audiences")
    following_window = Window.orderBy("channel").rowsBetween(
        1, Window.unboundedFollowing
    )
    pairs = (
        sketches.select(
            col("channel").alias("channel_a"),
            collect_list("channel").over(following_window).alias("later"),
        )
        .select("channel_a", explode("later").alias("channel_b"))
        .repartition(touches.sparkSession.sparkContext.defaultParallelism, "channel_a")
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            sketches.selectExpr(f"channel AS channel_{side}", f"sketch AS {side}"),
            f"channel_{side}",
        )
    return pairs.select(
        "channel_a",
        "channel_b",
        theta_sketch_estimate("a").alias("reach_a"),
        theta_sketch_estimate("b").alias("reach_b"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("shared"),
    )


def find_heavy_hitters(
    touches: DataFrame, min_share: float = 0.0015, tolerance: float = 0.0005
) -> DataFrame:
    """Find entities with roughly ``min_share`` or more of a month's raw rows, using a frequent-items sketch.

    The count error is less than ``tolerance`` times the month's row count. Only sketches are shuffled.
    """
    # The sketch's error is at most 3.5 / max_items_tracked times its input row count.
    max_items_tracked = math.ceil(3.5 / tolerance)
    top_k = min(max_items_tracked, math.ceil(1 / (min_share - tolerance)))
    monthly_sketches = _merge_sketches(
        with_entity(filter_not_null(touches, "ts")),
        month_of("ts").alias("month"),
        expr(f"approx_top_k_accumulate(entity_id, {max_items_tracked})"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    estimates = monthly_sketches.selectExpr(
        "month",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (entity_id, touch_rows)",
        "row_count AS month_rows",
    )
    return estimates.where(col("touch_rows") >= min_share * col("month_rows"))
