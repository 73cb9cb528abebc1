"""Split documents into contiguous shards of equal byte size using global prefix sums."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from funnelworks.llm.arrays import lengths_to_offsets
from funnelworks.llm.corpus import (
    TASK_BYTES,
    estimate_corpus_bytes,
    repartition_by_keys,
    store,
    task_count,
    text_or_empty,
)


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for a separator, so empty documents have a nonzero size."""
    return octet_length(text_or_empty()).cast("long") + 1


def compute_partition_offsets(df: DataFrame, **metrics: Column) -> DataFrame:
    """Return one row per ``part`` with each metric's exclusive prefix sum (``<name>_before``) and ``<name>_total``."""
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    full_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy("part")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
        .select(
            "part",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_before"
                )
                for name in metrics
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in metrics],
        )
    )


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the number of bytes and rows preceding each row within its partition."""
    byte_offset = row_offset = 0
    for sizes in batches:
        prefix_sums = byte_offset + lengths_to_offsets(sizes.to_numpy())
        yield pa.StructArray.from_arrays(
            [prefix_sums[:-1], row_offset + np.arange(len(sizes))], ["bytes", "rows"]
        )
        byte_offset = prefix_sums[-1]
        row_offset = row_offset + len(sizes)


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the zero-based row index within the shard), replacing columns with those names.

    Rows are sorted by ``doc_id`` (nulls first, ties broken by size) and their cumulative size is split into equal
    ranges. Each row is assigned by its midpoint, so a shard deviates from its target size by less than the largest
    row, and can be empty only next to a row larger than a shard. ``size`` defaults to ``text_size``; nulls and
    values below 1 count as 1. The sort uses one partition per ``task_bytes``, and only the per-partition totals
    are shuffled to a single partition.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = greatest((text_size() if size is None else size).cast("long"), lit(1))
    prefix_sums_udf = arrow_udf(
        _exclusive_prefix_sums, "bytes long, rows long"
    ).asNondeterministic()
    sized_df = docs.select("doc_id", size.alias("size"), struct("*").alias("row"))
    num_partitions = task_count(
        docs.sparkSession, estimate_corpus_bytes(docs), task_bytes
    )
    sorted_df = store(
        repartition_by_keys(sized_df, num_partitions, "doc_id", "size", by_range=True)
        .sortWithinPartitions("doc_id", "size")
        .select(
            "row",
            "size",
            spark_partition_id().alias("part"),
            prefix_sums_udf("size").alias("local"),
        ),
        "ordered-documents",
    )
    offsets_df = compute_partition_offsets(sorted_df, bytes=col("size"), rows=lit(1))
    twice_midpoint_sql = "CAST(2 * (bytes_before + local.bytes) + size AS decimal(20))"
    sharded_df = sorted_df.join(broadcast(offsets_df), "part").selectExpr(
        "row",
        f"CAST({twice_midpoint_sql} * {shards} DIV (2 * bytes_total) AS int) AS shard",
        "rows_before + local.rows AS rank",
    )
    starts_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.join(broadcast(starts_df), "shard").select(
        *cols, "shard", expr("rank - first_rank AS slot")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
