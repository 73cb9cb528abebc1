"""Map channels to channel groups, called categories in reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, isnotnull

from funnelworks.functions.labels import normalize_label
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.joins import map_category
from funnelworks.operators.reshape import union_distinct
from funnelworks.operators.spines import literal_dimension

DEFAULT_CATEGORY = "Organic Other"
NULL_CHANNEL_LABEL = "null"


def categorize(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's ``channel``."""
    return map_category(df, channels, "channel", "super_group", DEFAULT_CATEGORY)


def touched_channels(touches: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each distinct ``channel`` label in ``touches`` with its category; ``is_named`` is false for nulls.

    This scans all touches to produce a few rows, so materialize the result if it is used more than once.
    """
    label = normalize_label("channel", NULL_CHANNEL_LABEL).alias("channel")
    return categorize(
        touches.groupBy(label).agg(bool_or(isnotnull("channel")).alias("is_named")),
        channels,
    )


def _with_default_category(categories: DataFrame) -> DataFrame:
    default = literal_dimension(categories.sparkSession, "category", [DEFAULT_CATEGORY])
    return union_distinct(default, categories)


def lead_categories(touched: DataFrame) -> DataFrame:
    """Return the category dimension for lead reports: the ``touched_channels`` categories plus the default."""
    return _with_default_category(touched.select("category"))


def mapped_categories(channels: DataFrame) -> DataFrame:
    """Return the distinct categories in the channel mapping, plus the default."""
    return _with_default_category(
        filter_not_null(channels, "super_group").selectExpr("super_group AS category")
    )
