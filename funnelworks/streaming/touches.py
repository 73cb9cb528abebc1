"""Live tables of marketing touches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from funnelworks.functions.dates import time_slot_index, local_date, time_bucket
from funnelworks.operators.filters import filter_not_deleted
from funnelworks.operators.joins import join_dimension
from funnelworks.plans.leads.categories import categorize
from funnelworks.plans.leads.touches import TOUCH_ORDER, with_channel_label, with_entity
from funnelworks.rules import RULES, Rules
from funnelworks.sources.stored import WITHDRAWN
from funnelworks.sources.workspace import materialized
from funnelworks.streaming.copies import deduplicate_stream
from funnelworks.streaming.live_table import KeyedLiveTable

SESSION_GAP_MINUTES = 30


def _deduplicate_touches(touches_df: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(touches_df.select("touch_id", *columns), "touch_id")


class TouchBursts(KeyedLiveTable):
    """The latest touch and the touch count per account, channel and tumbling window of ``burst_minutes``."""

    source = "touches"
    uses_rules = ("burst_minutes",)
    schema = """
        account_id string, channel string, bucket timestamp_ntz,
        touch_id bigint, ts timestamp_ntz, burst_size bigint
    """
    keys = ("account_id", "channel", "bucket")

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        valid_df = with_channel_label(filter_not_deleted(stream_df, "ts", "account_id"))
        return (
            _deduplicate_touches(valid_df, "ts", "account_id", "channel")
            .groupBy(
                "account_id",
                "channel",
                time_bucket("ts", self.rules.burst_minutes).alias("bucket"),
            )
            .agg(
                F.max(struct(*TOUCH_ORDER)).alias("latest"),
                count("*").alias("burst_size"),
            )
            .select(*self.keys, "latest.*", "burst_size")
        )


class FirstAndLastTouch(KeyedLiveTable):
    """The first and latest touch per lead or account. Duplicates cannot affect min or max, so no ids are tracked."""

    source = "touches"
    schema = """
        entity_id string, first_touch_id bigint, first_ts timestamp_ntz, first_channel string,
        last_touch_id bigint, last_ts timestamp_ntz, last_channel string
    """
    keys = ("entity_id",)

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        fields = (*TOUCH_ORDER, "channel")
        first_last_df = (
            with_channel_label(with_entity(filter_not_deleted(stream_df, "ts")))
            .groupBy("entity_id")
            .agg(
                F.min(struct(*fields)).alias("first"),
                F.max(struct(*fields)).alias("last"),
            )
        )
        return first_last_df.selectExpr(
            "entity_id",
            *[
                f"{prefix}.{field} AS {prefix}_{field}"
                for prefix in ("first", "last")
                for field in fields
            ],
        )


class CategoryTouches(KeyedLiveTable):
    """Touch counts per local date and category, using the static ``channels`` mapping."""

    source = "touches"
    static = ("channels",)
    uses_rules = ("zone",)
    schema = "date date, category string, touch_count bigint, account_touches bigint"
    keys = ("date", "category")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        channels: DataFrame,
        rules: Rules = RULES,
    ) -> None:
        super().__init__(spark, output_dir, rules)
        self.channels = channels

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        touches_df = _deduplicate_touches(
            filter_not_deleted(stream_df, "ts"), "ts", "account_id", "channel"
        )
        return (
            categorize(touches_df, self.channels)
            .groupBy(local_date("ts", self.rules.zone).alias("date"), "category")
            .agg(
                count("*").alias("touch_count"),
                count("account_id").alias("account_touches"),
            )
        )


def merge_sessions(
    stored_df: DataFrame, touches_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the sessions that new touches create or update, plus tombstones for the stored sessions they replace.

    Touches in the same gap-sized time bucket always share a session, so they are pre-aggregated into one interval.
    This bounds an entity's interval count by its time range, regardless of its touch count. The intervals are sorted
    once, and running totals let the last interval of each session emit the merged session.
    """
    new_df = (
        touches_df.groupBy(
            "entity_id", time_slot_index("ts", 60 * gap_minutes).alias("slot")
        )
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("touch_count"),
        )
        .drop("slot")
    )
    intervals_df = new_df.withColumn("is_new", lit(True)).unionByName(
        stored_df.withColumn("is_new", lit(False))
    )
    window = Window.partitionBy("entity_id").orderBy("session_start", "is_new")
    preceding, cumulative = (
        window.rowsBetween(Window.unboundedPreceding, bound)
        for bound in (-1, Window.currentRow)
    )
    windowed_df = intervals_df.withColumns(
        {
            "reach": F.max("session_end").over(preceding),
            "counted": zeroifnull(F.sum("touch_count").over(preceding)),
            "next_start": lead("session_start").over(window),
        }
    )
    start = col("session_start")
    end = greatest("reach", "session_end")
    gap = expr(f"INTERVAL {gap_minutes} MINUTES")
    starts_session = isnull("reach") | (start > col("reach") + gap)
    ends_session = isnull("next_start") | (col("next_start") > end + gap)
    sessionized_df = windowed_df.withColumns(
        {
            "merged_start": F.max(when(starts_session, start)).over(cumulative),
            "counted_before": F.max(when(starts_session, col("counted"))).over(
                cumulative
            ),
            "last_new_start": F.max(when(col("is_new"), start)).over(cumulative),
        }
    )
    merged = struct(
        col("merged_start").alias("session_start"),
        end.alias("session_end"),
        expr("counted + touch_count - counted_before").alias("touch_count"),
        lit(False).alias(WITHDRAWN),
        (ends_session & expr("last_new_start >= merged_start")).alias("is_change"),
    )
    tombstone = struct(
        "session_start",
        "session_end",
        "touch_count",
        lit(True).alias(WITHDRAWN),
        expr("NOT is_new AND last_new_start >= merged_start").alias("is_change"),
    )
    return (
        sessionized_df.select("entity_id", inline(array(merged, tombstone)))
        .where("is_change")
        .drop("is_change")
    )


class TouchSessions(KeyedLiveTable):
    """Touch sessions that end after 30 minutes of inactivity.

    Spark's built-in session windows emit a session only when a watermark closes it, which would drop late
    touches. Instead, each batch is merged into the stored sessions of the entities it contains.
    """

    source = "touches"
    schema = "entity_id string, session_start timestamp_ntz, session_end timestamp_ntz, touch_count bigint"
    keys = ("entity_id", "session_start")
    bucket_by = "entity_id"

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_touches(
            with_entity(filter_not_deleted(stream_df, "ts")), "entity_id", "ts"
        )

    def nearby_sessions(self, touches_df: DataFrame) -> DataFrame:
        """Return the stored sessions within one session gap of the time range of their entity's new touches.

        The scan is pruned to those entities' buckets and to the row groups that overlap the batch's time range.
        """
        gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
        bounds = [
            (F.min("ts") - gap).alias("since"),
            (F.max("ts") + gap).alias("until"),
        ]
        since, until = touches_df.agg(
            *[bound.cast("string") for bound in bounds]
        ).first()

        def overlaps(start: Column, end: Column) -> Column:
            return (col("session_end") >= start) & (col("session_start") <= end)

        overlaps_batch = overlaps(
            lit(since).cast("timestamp_ntz"), lit(until).cast("timestamp_ntz")
        )

        def filter_overlapping(stored_df: DataFrame) -> DataFrame:
            joined_df = join_dimension(
                stored_df.where(overlaps_batch),
                touches_df.groupBy("entity_id").agg(*bounds),
                ["entity_id"],
                "inner",
            )
            return joined_df.where(overlaps(col("since"), col("until"))).drop(
                "since", "until"
            )

        return self.table.read_narrowed(
            touches_df.select("entity_id"), filter_overlapping
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # If a plan references a cached batch twice, Spark misses the cache and deduplicates again from reloaded state.
        # The merge also runs outside the stream's SparkSession, which cannot size shuffles or files adaptively.
        with materialized(batch_df, "touches", self.spark) as incoming_df:
            self.table.write_batch(
                merge_sessions(self.nearby_sessions(incoming_df), incoming_df), batch_id
            )
