"""To-do list jobs that read from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.filters import split_by_date
from funnelworks.operators.reshape import sort_report
from funnelworks.plans.todos import tasks
from funnelworks.reporting_calendar import LOAD_CUTOVER
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir


def todo_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every to-do list from the request log and publish a snapshot."""
    remaining = sort_report(
        tasks.replay(Tables(spark, data_dir).todo_requests), ["list_id", "task_no"]
    )
    return publish_snapshot(
        remaining, output_dir or create_work_dir(spark, "todos"), "todo_lists"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each key, required-text or length constraint violation in the add requests."""
    return tasks.find_invalid_add_requests(Tables(spark, data_dir).todo_requests)


def append_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = LOAD_CUTOVER,
) -> DataFrame:
    """Append valid new tasks with consecutive ids in two batches: those before the cutover, then the rest."""
    table_dir = join_path(output_dir or create_work_dir(spark, "todos"), "tasks")
    initial_batch, incremental_batch = split_by_date(
        Tables(spark, data_dir).todo_requests, "ts", cutover
    )
    tasks.insert_tasks(initial_batch, table_dir)
    return tasks.insert_tasks(incremental_batch, table_dir)
