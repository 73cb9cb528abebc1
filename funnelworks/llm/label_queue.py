"""An external-memory priority queue of messages to graph nodes, for time-forward processing.

Nodes are labelled (``step``, ``tree``, ``index``) so that every message goes to a later step (Chiang et al., SODA
1995). The queue is persisted to shared storage and partitioned by step, so each message is written once no matter
how long it stays queued, and survives executor loss. Nodes in the same step never message each other, so they are
processed in parallel.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, GroupedData

from funnelworks.llm.corpus import shuffle_cleanup, task_count
from funnelworks.operators.reshape import union_all
from funnelworks.sources.files import join_path, glob_paths
from funnelworks.sources.workspace import create_work_dir

LABEL_COLUMNS = ("step", "tree", "index")


def repartition_and_sort(
    df: DataFrame, sort_columns: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Range-partition and sort a materialized DataFrame, deriving the partition count from its row count."""
    num_partitions = task_count(df.sparkSession, df.count(), rows_per_task)
    return df.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


class LabelQueue:
    """A priority queue of messages: rows with the target node's ``LABEL_COLUMNS`` and any payload columns.

    Iteration pops the earliest step (the latest if ``reverse`` is set) until the queue is empty. Messages for
    upcoming steps may be pushed during iteration.
    """

    def __init__(self, messages_per_task: int, reverse: bool = False) -> None:
        self._messages_per_task = messages_per_task
        self._next = max if reverse else min
        self._waiting: dict[int, list[DataFrame]] = defaultdict(list)

    def push(self, messages: DataFrame) -> DataFrame:
        """Enqueue the messages by writing them partitioned by step, and return the stored DataFrame."""
        spark = messages.sparkSession
        path = join_path(create_work_dir(spark, "queue"), "messages")
        with shuffle_cleanup(spark):
            messages.write.partitionBy("step").parquet(path)
        stored_messages = spark.read.schema(messages.schema).parquet(path)
        for partition_dir in glob_paths(spark, path, "step=*"):
            step = int(partition_dir.rpartition("=")[2])
            self._waiting[step].append(stored_messages.where(f"step = {step}"))
        return stored_messages

    def __iter__(self) -> Iterator[tuple[int, GroupedData]]:
        """Yield each step with its messages, range-partitioned and sorted by label and grouped by target node."""
        while self._waiting:
            step = self._next(self._waiting)
            step_messages = union_all(*self._waiting.pop(step))
            yield step, repartition_and_sort(
                step_messages, LABEL_COLUMNS, self._messages_per_task
            ).groupBy(*LABEL_COLUMNS)
