"""Incremental loading of raw touch batches into a clean table partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, to_date

from funnelworks.functions.columns import case_when
from funnelworks.functions.dates import month_of
from funnelworks.operators.filters import filter_not_null, filter_not_deleted
from funnelworks.sources.files import join_path
from funnelworks.sources.flat_files import append_new_rows

LATE_AFTER_HOURS = 24


def load_delivery(batch: DataFrame, output_dir: str) -> DataFrame:
    """Append a batch's non-deleted touches to the target table, and return the table.

    Late-arriving touches go to the partition for their event month. Non-deleted touches with no timestamp or no
    party id go to ``quarantine`` with the reason. Loads are idempotent: a redelivered or reloaded touch is stored once.
    """
    reason = case_when(
        [
            (isnull("ts"), "no_time"),
            (isnull(coalesce("account_id", "lead_id")), "no_party"),
        ]
    )
    checked = filter_not_deleted(batch).drop("is_deleted").withColumn("reason", reason)
    append_new_rows(
        filter_not_null(checked, "reason").distinct(),
        join_path(output_dir, "quarantine"),
        "touch_id",
    )
    valid_touches = (
        checked.where("reason IS NULL")
        .drop("reason")
        .distinct()
        .withColumn("month", month_of("ts"))
    )
    return append_new_rows(
        valid_touches,
        join_path(output_dir, "live_touches"),
        "touch_id",
        partition="month",
    )


def daily_load_summary(touches: DataFrame) -> DataFrame:
    """Return the touch count, late-arrival count and latest load time for each event date."""
    return touches.groupBy(to_date("ts").alias("date")).agg(
        count("*").alias("touch_count"),
        expr(
            f"count_if(loaded_at > ts + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_count"
        ),
        F.max("loaded_at").alias("last_loaded_at"),
    )
