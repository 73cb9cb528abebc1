"""Queries that build each live table by replaying stored input in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.rules import RULES, Rules
from funnelworks.sources.tables import scan_table
from funnelworks.sources.workspace import create_work_dir
from funnelworks.streaming.billing import ExitMatches, FeatureDeltas, PaymentTotals
from funnelworks.streaming.catalog import LiveCatalog
from funnelworks.streaming.costs import ChannelCosts
from funnelworks.streaming.live_table import LiveTable
from funnelworks.streaming.todos import TodoLists
from funnelworks.streaming.touches import (
    CategoryTouches,
    FirstAndLastTouch,
    TouchBursts,
    TouchSessions,
)

# Example business rules, used as the default for the channel costs query.
EXAMPLE_RULES = Rules(zone="America/Los_Angeles", burst_minutes=5)


def _replay_live_table(
    table_cls: type[LiveTable],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    **options: Rules
) -> DataFrame:
    static_dfs = [scan_table(spark, data_dir, name) for name in table_cls.static]
    return table_cls(
        spark, output_dir or create_work_dir(spark, "stream"), *static_dfs, **options
    ).replay(data_dir)


def stream_touch_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Collapse bursts of account touches as they arrive."""
    return _replay_live_table(TouchBursts, spark, data_dir, output_dir, rules=rules)


def stream_last_touch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the first and latest touch of every lead and account."""
    return _replay_live_table(FirstAndLastTouch, spark, data_dir, output_dir)


def stream_category_touches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Count daily touches per category, updating past days when touches arrive late."""
    return _replay_live_table(CategoryTouches, spark, data_dir, output_dir, rules=rules)


def stream_channel_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = EXAMPLE_RULES,
) -> DataFrame:
    """Maintain each channel's daily cost per touch, using the time zone and burst length in ``rules``."""
    return _replay_live_table(ChannelCosts, spark, data_dir, output_dir, rules=rules)


def stream_touch_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize touches. A late-arriving touch can extend or merge existing sessions."""
    return _replay_live_table(TouchSessions, spark, data_dir, output_dir)


def stream_payment_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily payment volume and paying organizations per payment method."""
    return _replay_live_table(PaymentTotals, spark, data_dir, output_dir)


def stream_feature_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track added and removed add-ons, restating them when a billing change arrives late."""
    return _replay_live_table(FeatureDeltas, spark, data_dir, output_dir)


def stream_exit_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match subscription starts to their exits as both arrive."""
    return _replay_live_table(ExitMatches, spark, data_dir, output_dir)


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert lookup responses into the movie catalog as they arrive."""
    return _replay_live_table(LiveCatalog, spark, data_dir, output_dir)


def stream_todo_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain task counts per to-do list from requests that may arrive out of order."""
    return _replay_live_table(TodoLists, spark, data_dir, output_dir)
