"""Touch deduplication and attribution weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from funnelworks.functions.dates import time_bucket
from funnelworks.operators.filters import filter_not_deleted
from funnelworks.operators.ranking import DEDUP_BUCKET_MINUTES, latest_per_entity
from funnelworks.operators.sequences import neighbour_counts
from funnelworks.plans.leads.touches import TOUCH_ORDER

WEIGHT_WINDOW_DAYS = 30


def bucket_touches(
    touches: DataFrame, bucket_minutes: int = DEDUP_BUCKET_MINUTES
) -> DataFrame:
    """Return non-deleted, timestamped touches with a lowercased channel and a fixed-width time ``bucket``."""
    return filter_not_deleted(touches, "ts").select(
        *TOUCH_ORDER,
        "lead_id",
        "account_id",
        time_bucket("ts", bucket_minutes).alias("bucket"),
        lower("channel").alias("channel"),
        "subchannel",
    )


def dedup_touches(
    touches: DataFrame, bucket_minutes: int = DEDUP_BUCKET_MINUTES
) -> DataFrame:
    """Keep the latest non-deleted touch per lead or account, channel and time ``bucket``."""
    return latest_per_entity(
        bucket_touches(touches, bucket_minutes),
        TOUCH_ORDER,
        within=["bucket", "channel"],
    ).selectExpr(
        "touch_id",
        "entity_id",
        "ts",
        "bucket",
        "channel",
        "lower(subchannel) AS subchannel",
    )


def with_window_weights(
    touches: DataFrame, days: int = WEIGHT_WINDOW_DAYS
) -> DataFrame:
    """Add ``window_weight``: 1 / the entity's touch count within ``days`` before and after, including this touch."""
    with_counts = neighbour_counts(touches, "entity_id", "ts", days)
    weighted = with_counts.withColumn(
        "window_weight", expr("1 / (rows_before + rows_after)")
    )
    return weighted.withColumnsRenamed(
        {"rows_before": f"prior_{days}", "rows_after": f"next_{days}"}
    )
