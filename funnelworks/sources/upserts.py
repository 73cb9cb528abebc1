"""Incremental upserts whose cost scales with batch size rather than table size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from funnelworks.operators.changes import upsert
from funnelworks.operators.constraints import enforce_constraints
from funnelworks.sources.files import directory_size_bytes
from funnelworks.sources.stored import KeyedTable
from funnelworks.sources.workspace import materialize

ROWS_PER_BUCKET = 2_000_000


class UpsertTable(KeyedTable):
    """A hash-bucketed table with one row per ``key``. The bucket count scales with each write's row count.

    A merge reads only the buckets of its keys and writes only changed rows. Batch sizes vary by orders of
    magnitude, so a segment is compacted only once the later segments together are at least as large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        super().__init__(spark, path, schema, [key], bucket_by=key)
        self.rows_per_bucket = rows_per_bucket

    def _bucket_count(self, rows: DataFrame, batch_range: range) -> int:
        return max(self._BUCKETS_PER_BATCH, -(-rows.count() // self.rows_per_bucket))

    def _first_to_merge(self, end: int) -> int:
        segments = self._current()
        if len(segments) < self.compact_every:
            return end - 1
        sizes = [directory_size_bytes(self.spark, path) for path in segments.values()]
        candidates = (
            batch_range
            for i, batch_range in enumerate(segments)
            if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next((batch_range.start for batch_range in candidates), end - 1)

    def merge(
        self,
        batch_df: DataFrame,
        order: Sequence[str],
        keep_newer: bool = False,
        rules: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Upsert a batch and return the rows for its keys, with their ``effect`` and ``previous`` row.

        Nothing is committed if a row violates one of the ``rules`` or the merge is interrupted. The merge is
        idempotent: replaying the same batch writes no rows.
        """
        existing = self.read(matching=batch_df.select(*self.keys))
        merged = materialize(
            upsert(
                existing, batch_df, self.keys, order, keep_newer, with_previous=True
            ),
            "upsert",
        )
        enforce_constraints(merged, self.keys, rules or {})
        self.append(
            merged.where(~col("previous").eqNullSafe(struct(*existing.columns)))
        )
        return merged
