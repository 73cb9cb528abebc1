"""Task counts per to-do list, updated incrementally as requests arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from funnelworks.operators.changes import delete_by_key
from funnelworks.operators.reshape import union_all
from funnelworks.plans.todos.tasks import summarize_lists, replay, replay_incremental
from funnelworks.sources.files import join_path
from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sources.stored import WITHDRAWN, BatchLog, KeyedTable
from funnelworks.sources.workspace import materialized
from funnelworks.streaming.copies import deduplicate_stream
from funnelworks.streaming.live_table import KeyedLiveTable, flag_late_arrivals

_TASK_KEY = ("list_id", "task_no")


def _compute_task_changes(stored_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return new and updated tasks, plus tombstones for deleted tasks."""
    combined_df = union_all(
        stored_df.withColumnRenamed("complete", "was_complete"), current_df
    )
    tasks_df = combined_df.groupBy(*_TASK_KEY).agg(
        *[F.max(name).alias(name) for name in ("complete", "was_complete")]
    )
    return tasks_df.where("NOT (complete <=> was_complete)").withColumn(
        WITHDRAWN, isnull("complete")
    )


class TodoLists(KeyedLiveTable):
    """Counts of open, completed, created and rejected tasks per list.

    In-order requests are applied to the list's current tasks. A late add renumbers every task after it, changing
    which tasks later requests refer to. To handle this, requests are logged and the list is replayed from its log.
    """

    source = "todo_requests"
    schema = """
        list_id bigint, open_tasks bigint, complete_tasks bigint,
        created_tasks bigint, rejected_adds bigint, last_request_id bigint
    """
    keys = ("list_id",)
    bucket_by = "list_id"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.log = BatchLog(
            spark,
            join_path(output_dir, "log"),
            SCHEMAS[self.source],
            bucket_by="list_id",
        )
        task_schema = "list_id bigint, task_no bigint, complete boolean"
        self.tasks = KeyedTable(
            spark,
            join_path(output_dir, "tasks"),
            task_schema,
            _TASK_KEY,
            bucket_by="list_id",
        )

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, "request_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not self.tasks.versions():
            self.tasks.write_batch(replay(self.log.read()), batch_id - 1)
        with materialized(batch_df, "requests") as incoming_df:
            self.log.write_batch(incoming_df, batch_id)
            lists_df = incoming_df.selectExpr(
                "list_id", "request_id AS last_request_id"
            )
            summaries_df, stored_df = (
                table.read(matching=lists_df.select("list_id"))
                for table in (self.table, self.tasks)
            )
            with materialized(
                flag_late_arrivals(
                    summaries_df, lists_df, "list_id", ["last_request_id"]
                ),
                "lists",
            ) as flagged_df:
                late_df = flagged_df.where("is_late").select("list_id")
                in_order_df = flagged_df.where("NOT is_late")
                requests_df = union_all(
                    delete_by_key(incoming_df, late_df), self.log.read(matching=late_df)
                )
                with materialized(
                    replay_incremental(
                        requests_df, in_order_df, delete_by_key(stored_df, late_df)
                    ),
                    "tasks",
                ) as current_df:
                    # Write the summaries first, so a retry flags their lists as late and replays them from the log.
                    self.table.write_batch(
                        summarize_lists(requests_df, in_order_df, current_df), batch_id
                    )
                    self.tasks.write_batch(
                        _compute_task_changes(stored_df, current_df), batch_id
                    )
