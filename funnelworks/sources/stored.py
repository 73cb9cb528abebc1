"""Result tables stored as versioned Parquet writes.

Plain Parquet cannot be updated in place, and overwriting a directory deletes it before the new rows exist.
Each write therefore goes to a new subdirectory and is committed once Spark writes its success marker there.
Interrupted writes are invisible to readers. Nothing is deleted: ``superseded`` lists what retention may remove.
Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from funnelworks.operators.joins import filter_by_dimension
from funnelworks.operators.ranking import latest_per_key
from funnelworks.sources.files import join_path, glob_paths

WITHDRAWN = "withdrawn"
_SUCCESS_MARKER = "_SUCCESS"


class _VersionedStore:
    """A folder of immutable writes. With a schema, it reads as empty before the first one."""

    # Each table type has its own subdirectory prefix, so one type cannot be misread as another.
    prefix: ClassVar[str]

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its directory, oldest first."""
        markers = glob_paths(self.spark, self.path, f"{self.prefix}*/{_SUCCESS_MARKER}")
        matches = [
            re.fullmatch(rf"(.*(\d{{10}})-\w{{8}})/{_SUCCESS_MARKER}", marker)
            for marker in markers
        ]
        return {int(match[2]): match[1] for match in matches if match}

    def _next_number(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _write(self, writer: DataFrameWriter, version: int, suffix: str = "") -> str:
        path = join_path(
            self.path, f"{self.prefix}{version:010d}-{uuid4().hex[:8]}{suffix}"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        return path

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None, **options: str
    ) -> DataFrame:
        schema = schema or self.schema
        if paths:
            return self.spark.read.load(list(paths), "parquet", schema, **options)
        if schema is None:
            raise FileNotFoundError(
                f"{self.path} holds no finished write of a {type(self).__name__}"
            )
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).select(*null_columns).where("false")


class SnapshotTable(_VersionedStore):
    """A table that is fully replaced by each write."""

    prefix = "version-"

    def read(self) -> DataFrame:
        return self._scan(list(self.versions().values())[-1:])

    def replace(self, rows: DataFrame, **write_options: object) -> DataFrame:
        """Write a new snapshot and read it back. ``rows`` may be derived from the current version."""
        return self._scan(
            [self._write(rows.write.options(**write_options), self._next_number())],
            rows.schema,
        )

    def superseded(self) -> list[str]:
        return list(self.versions().values())[:-1]


class DatePartitionedTable(_VersionedStore):
    """A table partitioned by its leading date ``column``. A write replaces only the partitions it contains."""

    prefix = "run="
    column = "date"

    def _date_folders(self) -> list[tuple[str, str]]:
        """Return (date, path) for every committed partition, oldest write first."""
        committed_paths = set(self.versions().values())
        paths = glob_paths(self.spark, self.path, f"{self.prefix}*/{self.column}=*")
        matches = [re.fullmatch(f"(.*)/{self.column}=([^/]*)", path) for path in paths]
        return [
            (match[2], match[0]) for match in matches if match[1] in committed_paths
        ]

    def _scan_dates(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        rows = self._scan(paths, schema, basePath=self.path)
        return rows.select(self.column, *rows.drop("run", self.column).columns)

    def dates(self) -> dict[str, str]:
        """Map each stored date, as an ISO string, to its current partition directory."""
        return dict(self._date_folders())

    def read(self) -> DataFrame:
        return self._scan_dates(list(self.dates().values()))

    def replace_dates(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Write one sorted file per date and read the written rows back. Assumes few rows per date."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        writer = (
            rows.repartition(num_partitions, self.column)
            .sortWithinPartitions(self.column, *order)
            .write
        )
        return self._scan_dates(
            [self._write(writer.partitionBy(self.column), self._next_number())],
            rows.schema,
        )

    def superseded(self) -> list[str]:
        current_paths = set(self.dates().values())
        return [path for _, path in self._date_folders() if path not in current_paths]


class BatchLog(_VersionedStore):
    """An append-only table of numbered batches. A retry of the last batch is skipped if it is already committed.

    Every ``compact_every`` batches are compacted into one segment, that many segments into a larger one, and so
    on. Reads thus open few directories, and write amplification is logarithmic. With ``bucket_by``, each segment
    is hash-bucketed on that column, with more buckets for larger segments, and a lookup on that column reads
    only the matching buckets.
    """

    prefix = "batch-"
    _HASH_SLOTS = 4096
    _BUCKETS_PER_BATCH = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        compact_every: int = 8,
        bucket_by: str | None = None,
    ) -> None:
        if compact_every < 2:
            raise ValueError("a merge takes at least two batches")
        super().__init__(spark, path, schema)
        self.compact_every = compact_every
        self.bucket_by = bucket_by

    def _segments(self) -> dict[range, str]:
        """Map the batch range of every committed segment, compacted or not, to its directory."""
        markers = glob_paths(self.spark, self.path, f"{self.prefix}*/{_SUCCESS_MARKER}")
        matches = [
            re.fullmatch(
                rf"(.*(\d{{10}})-\w{{8}}(?:-base(\d*))?)/{_SUCCESS_MARKER}", marker
            )
            for marker in markers
        ]
        parts = [match.groups(default=match[2]) for match in matches if match]
        return {
            range(int(first or 0), int(last) + 1): path for path, last, first in parts
        }

    def _current(self) -> dict[range, str]:
        """Return the most compacted segments that together cover each batch exactly once, oldest first."""
        segments, covered_until = {}, 0
        for batch_range, path in sorted(
            self._segments().items(), key=lambda item: (item[0].start, -item[0].stop)
        ):
            if batch_range.start >= covered_until:
                segments[batch_range], covered_until = path, batch_range.stop
        return segments

    def _next_number(self) -> int:
        return max((batch_range.stop for batch_range in self._segments()), default=0)

    def _slot(self) -> Column:
        key = col(self.bucket_by).cast(self.schema[self.bucket_by].dataType)
        return pmod(xxhash64(key), lit(self._HASH_SLOTS))

    def _bucket_count(self, rows: DataFrame, batch_range: range) -> int:
        return self._BUCKETS_PER_BATCH * len(batch_range)

    def _write_segment(self, rows: DataFrame, batch_range: range) -> None:
        """Write a segment. Bucket directories are named after their hash slot range, e.g. ``slots=256-511``."""
        writer = rows.write
        if self.bucket_by:
            width = max(self._HASH_SLOTS // self._bucket_count(rows, batch_range), 1)
            start = self._slot() - self._slot() % width
            bucketed = rows.withColumn(
                "slots",
                concat_ws(
                    "-", start.cast("string"), (start + width - 1).cast("string")
                ),
            )
            writer = bucketed.hint("rebalance", "slots").write.partitionBy("slots")
        self._write(
            writer,
            batch_range[-1],
            f"-base{batch_range.start}" if len(batch_range) > 1 else "",
        )

    def _buckets(self, segment_paths: Sequence[str], matching: DataFrame) -> list[str]:
        """Prune the segments to the paths that may contain the keys in ``matching``."""
        target_slots = {
            row[0] for row in matching.select(self._slot()).distinct().collect()
        }

        def may_contain_keys(path: str) -> bool:
            match = re.search(r"/slots=(\d+)-(\d+)$", path)
            return not match or not target_slots.isdisjoint(
                range(int(match[1]), int(match[2]) + 1)
            )

        return [
            path
            for root in segment_paths
            for path in glob_paths(self.spark, root, "[^_.]*")
            if may_contain_keys(path)
        ]

    def _scan_buckets(
        self, matching: DataFrame | None, first_batch: int = 0
    ) -> DataFrame:
        paths = [
            path
            for batch_range, path in self._current().items()
            if batch_range.start >= first_batch
        ]
        if paths and matching is not None and self.bucket_by in matching.columns:
            paths = self._buckets(paths, matching)
        return self._scan(paths, recursiveFileLookup="true")

    def _rows(
        self, matching: DataFrame | None = None, first_batch: int = 0
    ) -> DataFrame:
        rows = self._scan_buckets(matching, first_batch)
        if matching is None:
            return rows
        return filter_by_dimension(rows, matching, matching.columns).select(
            *rows.columns
        )

    def _merged_rows(self, first_batch: int) -> DataFrame:
        return self._rows(first_batch=first_batch)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those whose key values appear in ``matching``."""
        return self._rows(matching)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        last_committed_id = self._next_number() - 1
        if batch_id < last_committed_id:
            raise ValueError(
                f"{self.path} is ahead of batch {batch_id}; was its stream's checkpoint lost?"
            )
        if batch_id == last_committed_id:
            # A streaming query commits its state only for fully consumed batches.
            rows.write.format("noop").mode("append").save()
            return
        end = batch_id + 1
        self._write_segment(
            rows.select(*(self.schema or rows.schema).names), range(batch_id, end)
        )
        if (first_batch := self._first_to_merge(end)) < batch_id:
            self._write_segment(self._merged_rows(first_batch), range(first_batch, end))

    def _first_to_merge(self, end: int) -> int:
        span = 1
        while end % (span * self.compact_every) == 0:
            span *= self.compact_every
        return min(
            batch_range.start
            for batch_range in self._current()
            if batch_range.stop > end - span
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Write the rows as the next batch and return the full table."""
        self.write_batch(rows, self._next_number())
        return self.read()

    def superseded(self) -> list[str]:
        current_paths = set(self._current().values())
        return [path for path in self._segments().values() if path not in current_paths]


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key. Each batch writes only the keys it changes.

    The latest version of a key is the row with the greatest ``order``, with ties broken by the newest batch.
    If its optional ``withdrawn`` column is true, that row is a tombstone and deletes the key.
    """

    prefix = "changes-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_every: int = 8,
        bucket_by: str | None = None,
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{schema}, batch_id bigint, {WITHDRAWN} boolean",
            compact_every,
            bucket_by,
        )
        self.keys = keys
        self.order = order

    def _winners(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, [*self.order, "batch_id"])

    def _merged_rows(self, first_batch: int) -> DataFrame:
        """Return the latest row per key, keeping tombstones while an older segment may hold the deleted row."""
        latest = self._winners(self._rows(first_batch=first_batch))
        return latest if first_batch else latest.where(~col(WITHDRAWN))

    def _live(self, versions: DataFrame) -> DataFrame:
        return (
            self._winners(versions).where(~col(WITHDRAWN)).drop("batch_id", WITHDRAWN)
        )

    def read(
        self, matching: DataFrame | None = None, condition: Column | str = "true"
    ) -> DataFrame:
        """Return current rows. ``condition`` is pushed down, so it must remain true for later versions of a row."""
        return self._live(self._rows(matching).where(condition))

    def read_narrowed(
        self, keys: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current rows that ``filter_fn`` selects from the buckets of ``keys``, for custom join lookups.

        The filter runs on all versions before deduplication, so if it keeps a version it must keep later ones too.
        """
        return self._live(filter_fn(self._scan_buckets(keys)))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if WITHDRAWN not in rows.columns:
            rows = rows.withColumn(WITHDRAWN, lit(False))
        super().write_batch(
            rows.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )


def publish_snapshot(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Replace the snapshot table ``name`` in ``output_dir`` and read it back."""
    return SnapshotTable(rows.sparkSession, join_path(output_dir, name)).replace(rows)
