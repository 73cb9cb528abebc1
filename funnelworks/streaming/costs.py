"""Cost per touch by channel and day, updated incrementally from the touch and ad spend streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, try_divide

from funnelworks.functions.columns import sums
from funnelworks.functions.dates import local_date
from funnelworks.functions.numbers import money
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.ranking import explode_by_party
from funnelworks.operators.reshape import union_all
from funnelworks.plans.attribution.weights import bucket_touches
from funnelworks.plans.leads.touches import TOUCH_ORDER
from funnelworks.rules import RULES, Rules
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import WITHDRAWN, KeyedTable
from funnelworks.sources.workspace import cached
from funnelworks.streaming.live_table import KeyedLiveTable

# A burst is bucketed by its local start date, ``opened``. Its last touch may fall on the next day.
_BURST_KEY = ("opened", "entity_id", "kind", "channel", "bucket")
_BURST_SCHEMA = """
    opened date, entity_id string, kind string, channel string, bucket timestamp_ntz,
    ts timestamp_ntz, touch_id bigint, is_owner boolean
"""


def _compute_burst_changes(existing_bursts: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each burst's last touch ``before`` (null for a new burst) and ``after`` applying the new touches."""
    touch = struct(*TOUCH_ORDER, "is_owner")
    combined = union_all(existing_bursts.withColumn("before", touch), touches)
    return combined.groupBy(*_BURST_KEY).agg(
        F.max("before").alias("before"), F.max(touch).alias("after")
    )


def _compute_count_deltas(bursts: DataFrame, timezone: str) -> DataFrame:
    """Compute each entity's signed ``touch_rows`` and ``entities`` deltas per day and channel."""
    unpivoted = bursts.selectExpr(
        "entity_id",
        "channel",
        "stack(2, before, false, after, true) AS (touch, is_after)",
    )
    return (
        unpivoted.where("touch.is_owner")
        .groupBy(local_date("touch.ts", timezone).alias("date"), "channel", "entity_id")
        .agg(count_if("is_after").alias("has"), count_if(~col("is_after")).alias("had"))
        .where("has != had")
        .selectExpr(
            "date",
            "channel",
            "has - had AS touch_rows",
            "least(has, 1) - least(had, 1) AS entities",
        )
    )


class ChannelCosts(KeyedLiveTable):
    """Distinct touches, entities reached, spend and cost per touch, by local date and channel.

    A lead's burst counts only while its last touch has no account, so a late touch can retract a count, which
    streaming aggregations do not support. The last touch of every burst is therefore stored. Each batch reads the
    bursts for its entities and dates and applies the resulting deltas to the daily totals. Duplicate touches have
    no effect.
    """

    source = "touches"
    further_sources = ("ad_spend",)
    uses_rules = ("zone", "burst_minutes")
    schema = """
        date date, channel string, touch_rows bigint, entities bigint,
        spend decimal(18,2), cost_per_touch double, spend_lines bigint
    """
    keys = ("date", "channel")

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = RULES
    ) -> None:
        super().__init__(spark, output_dir, rules)
        self.bursts = KeyedTable(
            spark,
            join_path(output_dir, "bursts"),
            _BURST_SCHEMA,
            _BURST_KEY,
            bucket_by="opened",
        )

    def read(self) -> DataFrame:
        return super().read().drop("spend_lines")

    def _updates(self, df: DataFrame, ad_spend: DataFrame) -> DataFrame:
        candidates = explode_by_party(
            bucket_touches(filter_not_null(df, "channel"), self.rules.burst_minutes)
        )
        touches = candidates.drop("subchannel").withColumn(
            "opened", local_date("bucket", self.rules.zone)
        )
        spend_lines = filter_not_null(ad_spend, "spend_date", "channel").selectExpr(
            "spend_date AS date",
            "lower(channel) AS channel",
            "spend",
            "1 AS spend_lines",
        )
        return union_all(touches, spend_lines)

    def nearby_bursts(self, touches: DataFrame) -> DataFrame:
        """Read stored bursts that may share an entity, channel and date with the new touches, pruning other dates."""
        lookup_keys = touches.selectExpr(
            "entity_id",
            "channel",
            "explode(sequence(opened - 1, opened + 1)) AS opened",
        )
        min_date, max_date = lookup_keys.agg(F.min("opened"), F.max("opened")).first()
        return self.bursts.read(lookup_keys, col("opened").between(min_date, max_date))

    def _moved_figures(self, deltas: DataFrame) -> DataFrame:
        combined = union_all(self.table.read(), deltas.withColumn("changes", lit(1)))
        count_aggs = sums(["touch_rows", "entities", "spend_lines", "changes"])
        daily_totals = combined.groupBy(*self.keys).agg(
            *count_aggs, money(F.sum("spend")).alias("spend")
        )
        return daily_totals.where("changes > 0").withColumns(
            {
                "cost_per_touch": try_divide(col("spend").cast("double"), "touch_rows"),
                WITHDRAWN: expr("touch_rows + spend_lines = 0"),
            }
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        touches = filter_not_null(batch_df, "touch_id")
        spend_lines = filter_not_null(batch_df, "spend_lines")
        with cached(batch_df), cached(
            _compute_burst_changes(self.nearby_bursts(touches), touches)
        ) as bursts:
            # Write the totals first, so a retry never sees updated bursts with stale totals.
            deltas = union_all(
                _compute_count_deltas(bursts, self.rules.zone), spend_lines
            )
            self.table.write_batch(self._moved_figures(deltas), batch_id)
            self.bursts.write_batch(
                bursts.where("NOT (before <=> after)").select(*_BURST_KEY, "after.*"),
                batch_id,
            )
