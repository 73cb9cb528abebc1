"""Persistent cache of input file columns and types, used to avoid rereading Parquet footers.

A column missing from a Parquet file is read as null, so every file must be validated once. Entries are keyed by
path, size and modification time, so a rewritten file counts as new. The cache is append-only, supports concurrent
jobs, and can be deleted between runs: footers without an entry are read again.
"""

import hashlib
from collections.abc import Sequence
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_union,
    bit_xor,
    concat,
    count,
    lit,
    xxhash64,
)

from funnelworks.sources import footers
from funnelworks.sources.files import (
    join_path,
    exists,
    file_status,
    make_directory,
    glob_paths,
)
from funnelworks.sources.workspace import get_shared_dir

CACHE_DIR_CONFIG_KEY = "spark.funnelworks.checkedFiles.dir"
FILES_PER_PART = 20_000
MAX_PARTS = 16

_FILE_KEY_COLUMNS = ["file", "size", "modified"]
_LISTING_COLUMNS = ("path", "modificationTime", "length", "content")


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


class FileValidationCache:
    """Cached footer metadata for the Parquet files at ``path``, which may be a file, a directory or a glob.

    The cache is stored under ``spark.funnelworks.checkedFiles.dir`` if set, or else next to the work
    directories. Spark joins it to the file listing, so neither is collected to the driver.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        cache_root = spark.conf.get(CACHE_DIR_CONFIG_KEY, None) or join_path(
            get_shared_dir(spark), "funnelworks-checked-files"
        )
        self._record = join_path(cache_root, _digest(path))

    def _parts(self) -> list[str]:
        """Return the committed cache parts, starting from the latest compacted one."""
        parts = [
            marker.rpartition("/")[0]
            for marker in glob_paths(self.spark, self._record, "part-*/_SUCCESS")
        ]
        return parts[
            max(
                (index for index, part in enumerate(parts) if part.endswith("-all")),
                default=0,
            ) :
        ]

    def _add_part(self, files: DataFrame, kind: str = "new") -> DataFrame:
        part_number = (
            max((int(part.split("-")[-3]) for part in self._parts()), default=-1) + 1
        )
        part_path = join_path(
            self._record, f"part-{part_number:010d}-{uuid4().hex[:8]}-{kind}"
        )
        files.hint("rebalance").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(part_path)
        return self.spark.read.schema(footers.FOOTER_SCHEMA).parquet(part_path)

    def _list(self) -> tuple[DataFrame, list[str]]:
        """Return the file listing and the partition column names without opening any file."""
        files = self.spark.read.format("binaryFile").load(self.path)
        listing = files.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_size AS size",
            "unix_millis(_metadata.file_modification_time) AS modified",
        )
        partition_cols = [
            name.lower() for name in files.columns if name not in _LISTING_COLUMNS
        ]
        return (
            listing.coalesce(self.spark.sparkContext.defaultParallelism),
            partition_cols,
        )

    def _look_up(self, listing: DataFrame) -> DataFrame:
        """Join cached metadata to the listing; ``columns`` is null on a cache miss."""
        if not (parts := self._parts()):
            null_array = lit(None).cast("array<string>")
            return listing.withColumns(
                {
                    "columns": null_array,
                    "types": null_array,
                    "row_count": lit(None).cast("long"),
                }
            )
        cached = (
            self.spark.read.schema(footers.FOOTER_SCHEMA)
            .parquet(*parts)
            .where("types IS NOT NULL")
        )
        return listing.join(cached.distinct(), _FILE_KEY_COLUMNS, "left")

    def _complete(self, listing: DataFrame) -> DataFrame:
        """Cache the missing footers, then repeat ``_look_up``. An interrupted run keeps its committed parts."""
        uncached = (
            self._look_up(listing).where("columns IS NULL").select(*_FILE_KEY_COLUMNS)
        )
        new_entries = self._add_part(
            footers.read_footers_on_executors(
                uncached.repartition(self.spark.sparkContext.defaultParallelism)
            )
        )
        unread_files = (
            new_entries.where("columns IS NULL")
            .select(*_FILE_KEY_COLUMNS)
            .toLocalIterator()
        )
        while files := [row.asDict() for row in islice(unread_files, FILES_PER_PART)]:
            footer_batch = footers.read_footers_on_driver(
                self.spark, pa.RecordBatch.from_pylist(files)
            )
            self._add_part(self.spark.createDataFrame(pa.table(footer_batch)))
        if len(self._parts()) > MAX_PARTS:
            self._add_part(self._look_up(listing), "all")
        return self._look_up(listing)

    def fingerprint(self) -> str:
        """Return a digest that changes when a file is added, removed or rewritten, without opening any file."""
        listing, _ = self._list()
        return _digest(
            *listing.agg(count("*"), bit_xor(xxhash64(*_FILE_KEY_COLUMNS))).first()
        )

    def inventory(self) -> DataFrame:
        """Return each current ``file`` with its ``size``, ``modified`` time, ``columns``, ``types`` and ``row_count``."""
        listing, partition_cols = self._list()
        files = self._look_up(listing)
        if not files.where("columns IS NULL").isEmpty():
            files = self._complete(listing)
        return files.withColumn("columns", array_union("columns", lit(partition_cols)))

    def first_lacking(self, required: Sequence[str]) -> tuple[str, list[str]] | None:
        """Return ``(file, missing columns)`` for a file that lacks ``required`` columns, or None if no file does.

        A column specified in the ``footers.typed_columns`` format must also match on type.
        """
        if status := file_status(self.spark, self.path):
            return self._check_lone_file(*status, required)
        listing, partition_cols = self._list()
        data_cols = [
            column
            for column in required
            if column.partition(":")[0] not in partition_cols
        ]
        missing = array_except(lit(data_cols), concat("columns", "types"))

        def find_invalid_or_uncached(
            files: DataFrame,
        ) -> tuple[str, list[str] | None] | None:
            candidates = files.select("file", missing.alias("missing")).where(
                "missing IS NULL OR size(missing) > 0"
            )
            return candidates.orderBy("missing", "file").first()

        candidate = find_invalid_or_uncached(self._look_up(listing))
        # A concurrent job's compaction can hide a newly added part, so a footer may need to be read again.
        while candidate and candidate[1] is None:
            candidate = find_invalid_or_uncached(self._complete(listing))
        return candidate and tuple(candidate)

    def _check_lone_file(
        self, file: str, size: int, modified: int, required: Sequence[str]
    ) -> tuple[str, list[str]] | None:
        """Validate a single-file table. Success is cached as a marker, so no join or Spark job is needed."""
        marker = join_path(
            self._record, f"passed-{_digest(file, size, modified, sorted(required))}"
        )
        if exists(self.spark, marker):
            return None
        footer = footers.read_footer(self.spark, file, size)
        if missing := [
            column for column in required if column not in footer.columns + footer.types
        ]:
            return file, missing
        make_directory(self.spark, marker)
        return None
