"""Request log replay using aggregations instead of sequential processing.

Task numbers are never reused and a completed task is never reopened. A task's final state therefore depends on
a few aggregates that can be computed in parallel regardless of list size: whether it was ever deleted, when it
was first completed, and when its list was last cleared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from funnelworks.functions.columns import flag, sums
from funnelworks.operators.changes import (
    delete_by_key,
    delete_where,
    prepare_rows_to_append,
)
from funnelworks.operators.constraints import (
    find_constraint_violations,
    passes_rules,
    required_text_rules,
)
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.reshape import union_all
from funnelworks.operators.sequences import SkewSlicer, running_count
from funnelworks.sources.stored import BatchLog
from funnelworks.sources.workspace import materialize

MAX_TASK_LENGTH = 40
TASK_TABLE_SCHEMA = (
    "id bigint, request_id bigint, list_id bigint, task_text string, complete boolean"
)


def _task_validation_rules() -> dict[str, Column]:
    return required_text_rules("task_text", MAX_TASK_LENGTH)


def _is_valid_add() -> Column:
    return (col("verb") == "add") & passes_rules(_task_validation_rules())


def find_invalid_add_requests(requests: DataFrame) -> DataFrame:
    """Find add requests that are duplicated or whose text fails validation."""
    return find_constraint_violations(
        requests.where("verb = 'add'"),
        ["request_id"],
        _task_validation_rules(),
        context=["list_id"],
    )


def _with_created_count(requests: DataFrame) -> DataFrame:
    """Return deduplicated single-task requests with ``created``, the running count of valid adds per list."""
    task_requests = requests.where(
        _is_valid_add() | col("verb").isin("complete", "delete")
    )
    deduplicated = task_requests.select(
        "request_id", "list_id", "verb", "task_no", "task_text"
    ).distinct()
    return running_count(
        deduplicated,
        SkewSlicer(requests, "list_id", ["request_id"]),
        col("verb") == "add",
        "created",
    )


def _get_remaining_tasks(numbered: DataFrame, requests: DataFrame) -> DataFrame:
    tasks = (
        numbered.withColumn("task_no", expr("if(verb = 'add', created, task_no)"))
        .where("task_no BETWEEN 1 AND created")
        .groupBy("list_id", "task_no")
        .agg(
            expr("max(task_text) FILTER (WHERE verb = 'add') AS task_text"),
            expr("min(request_id) FILTER (WHERE verb = 'add') AS added_at"),
            expr("min(request_id) FILTER (WHERE verb = 'complete') AS completed_at"),
            expr("bool_or(verb = 'delete') AS deleted"),
        )
    )
    bulk_deletes = (
        requests.where("verb IN ('delete_all', 'delete_completed')")
        .groupBy("list_id")
        .agg(
            expr("max(request_id) FILTER (WHERE verb = 'delete_all') AS emptied_at"),
            expr(
                "max(request_id) FILTER (WHERE verb = 'delete_completed') AS tidied_at"
            ),
        )
    )
    delete_condition = "added_at IS NULL OR deleted OR added_at < emptied_at OR completed_at < tidied_at"
    return delete_where(
        join_dimension(tasks, bulk_deletes, ["list_id"]), delete_condition
    ).selectExpr(
        "list_id", "task_no", "task_text", "completed_at IS NOT NULL AS complete"
    )


def replay(requests: DataFrame) -> DataFrame:
    """Return the tasks that remain after applying each list's requests in ``request_id`` order."""
    return _get_remaining_tasks(_with_created_count(requests), requests)


def replay_incremental(
    requests: DataFrame, summaries: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Replay new requests on top of existing ``summaries`` and ``tasks``, omitting task text.

    The new requests must come after all requests that produced the existing state.
    """
    numbered = join_dimension(
        _with_created_count(requests),
        summaries.select("list_id", "created_tasks"),
        ["list_id"],
    )
    renumbered = numbered.withColumn(
        "created", col("created") + zeroifnull("created_tasks")
    )
    seed_requests = tasks.selectExpr(
        "list_id",
        "task_no",
        "task_no AS created",
        f"{-(1 << 63)}L AS request_id",
        "explode(if(complete, array('add', 'complete'), array('add'))) AS verb",
    )
    return _get_remaining_tasks(union_all(renumbered, seed_requests), requests).drop(
        "task_text"
    )


def summarize_lists(
    requests: DataFrame, previous_summaries: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Compute task counts and the last request id per list, building on its previous summary if any.

    ``requests`` must already be deduplicated.
    """
    activity = requests.select(
        "list_id",
        flag(_is_valid_add()).alias("created_tasks"),
        flag((col("verb") == "add") & ~_is_valid_add()).alias("rejected_adds"),
        col("request_id").alias("last_request_id"),
    )
    tasks = remaining.selectExpr(
        "list_id", "int(NOT complete) AS open_tasks", "int(complete) AS complete_tasks"
    )
    counts = sums(["open_tasks", "complete_tasks", "created_tasks", "rejected_adds"])
    combined = union_all(activity, previous_summaries.select(*activity.columns), tasks)
    return combined.groupBy("list_id").agg(
        *counts, F.max("last_request_id").alias("last_request_id")
    )


def insert_tasks(requests: DataFrame, table_dir: str) -> DataFrame:
    """Append valid add requests to the task table with new consecutive ids, and return the table.

    Requests already in the table are skipped, so reloading a batch is idempotent.
    """
    table = BatchLog(requests.sparkSession, table_dir, TASK_TABLE_SCHEMA)
    existing_tasks = table.read()
    valid_adds = (
        requests.where(_is_valid_add())
        .select("request_id", "list_id", "task_text")
        .distinct()
    )
    new_tasks = materialize(
        delete_by_key(valid_adds, existing_tasks.select("request_id")), "new-tasks"
    )
    return table.append(
        prepare_rows_to_append(
            existing_tasks, new_tasks, "request_id", defaults={"complete": False}
        )
    )
