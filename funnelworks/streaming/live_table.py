"""Base classes for live tables: checkpointing, stream execution and replay of historical data."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cache
from typing import ClassVar
from urllib.parse import unquote, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from funnelworks.operators.joins import join_dimension
from funnelworks.rules import RULES, Rules
from funnelworks.session import stream_settings
from funnelworks.sources.files import join_path, make_directory, glob_paths
from funnelworks.sources.stored import BatchLog, KeyedTable, SnapshotTable
from funnelworks.sources.tables import LandingFolder, scan_table

_ORIGIN_EXPR = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS origin"
# A batch has only a few chunk files and a task reads whole row groups, so small row groups keep all cores reading.
_CHUNK_WRITE_OPTIONS = {"parquet.block.size": 4 << 20}


class InputChangedError(ValueError):
    """Raised when a live table is resumed with a different input or different rules."""


def flag_late_arrivals(
    latest_df: DataFrame, batch_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest stored row per batch key, flagged ``is_late`` if any new row sorts at or before it."""
    sort_key = struct(*order_by)
    joined_df = latest_df.join(
        batch_df.groupBy(key).agg(F.min(sort_key).alias("_earliest")), key
    )
    return joined_df.withColumn("is_late", col("_earliest") <= sort_key).drop(
        "_earliest"
    )


class LiveTable(ABC):
    """A result table, stored as ``table`` under ``output_dir`` and updated from a stream of the ``source`` table.

    The checkpoint is stored next to the result, so a new instance on the same directory resumes the previous run.
    ``static`` lists any input tables that a subclass takes as extra constructor arguments, and ``further_sources``
    lists its additional streaming inputs. ``uses_rules`` lists the rules that affect its output.
    """

    source: ClassVar[str]
    further_sources: ClassVar[tuple[str, ...]] = ()
    uses_rules: ClassVar[tuple[str, ...]] = ()
    schema: ClassVar[str]
    static: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = RULES
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.sources = (self.source, *self.further_sources)
        self.output_dir = output_dir
        self.table = self._open_table(join_path(output_dir, "table"))

    def _open_table(self, path: str) -> BatchLog:
        return BatchLog(self.spark, path, self.schema)

    @abstractmethod
    def _updates(self, stream_df: DataFrame, *other_streams: DataFrame) -> DataFrame:
        """Build the streaming transformation. Its output is written as is unless ``_store`` is overridden."""

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def _rules_marker(self, rules: Rules) -> str:
        return "rules-" + urlencode(
            {name: getattr(rules, name) for name in self.uses_rules}
        )

    def _hold_to_rules(self) -> None:
        """Record the rules on first start and reject later changes. Existing data with no marker implies defaults."""
        expected_marker = self._rules_marker(self.rules)
        markers = [
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, self.output_dir, "rules-*")
        ]
        if not markers and self.table.versions():
            markers = [self._rules_marker(RULES)]
        if markers not in ([], [expected_marker]):
            raise InputChangedError(
                f"{self.output_dir} was built under other {unquote(markers[0])}; use a new folder"
            )
        make_directory(self.spark, join_path(self.output_dir, expected_marker))

    def start(
        self,
        *streams: DataFrame,
        before_batch: Callable[[], None] | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start the query on any streams that have the sources' columns; ``trigger`` is passed through to Spark."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if before_batch:
                before_batch()
            self._store(batch_df, batch_id)

        if self.uses_rules:
            self._hold_to_rules()
        writer = (
            self._updates(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.output_dir, "checkpoint")
        )
        with stream_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def follow(
        self,
        landing: str | Sequence[str],
        files_per_batch: int | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Stream Parquet files in place from one landing folder per source. A file missing a column fails the query."""
        paths = [landing] if isinstance(landing, str) else landing
        if len(paths) != len(self.sources):
            raise ValueError(
                f"name one landing folder for each of {', '.join(self.sources)}"
            )
        if glob_paths(self.spark, self.output_dir, "pieces"):
            raise InputChangedError(
                f"{self.output_dir} is fed by replays; following files would count rows twice"
            )
        folders = [
            LandingFolder(self.spark, path, source)
            for path, source in zip(paths, self.sources)
        ]

        def check_new_files() -> None:
            for folder in folders:
                folder.check_new_files()

        check_new_files()
        # An availableNow run has fixed its file list by the first batch, so later batches can skip the check.
        before_batch = (
            cache(check_new_files) if trigger.get("availableNow") else check_new_files
        )
        return self.start(
            *[folder.stream(files_per_batch) for folder in folders],
            before_batch=before_batch,
            **trigger,
        )

    def catch_up(
        self, landing: str | Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have landed since the last run, then stop and return the result."""
        self.follow(landing, files_per_batch, availableNow=True).awaitTermination()
        return self.read()

    def _history_as_stream(
        self, data_dir: str, source: str, num_batches: int
    ) -> DataFrame:
        history_df = scan_table(self.spark, data_dir, source).selectExpr(
            "*", _ORIGIN_EXPR
        )
        chunk_dir = join_path(
            self.output_dir, "pieces" if source == self.source else f"pieces-{source}"
        )
        chunks = SnapshotTable(self.spark, chunk_dir)
        if prior_versions := chunks.versions():
            ingested_df = (
                self.spark.read.parquet(*prior_versions.values())
                .select("origin")
                .distinct()
            )
            if changed := ingested_df.subtract(
                history_df.select("origin").distinct()
            ).first():
                raise InputChangedError(
                    f"{changed.origin.file_path} has changed or gone since it was replayed"
                )
            history_df = join_dimension(
                history_df, ingested_df, ["origin"], "left_anti"
            ).select(*history_df.columns)
        elif glob_paths(self.spark, self.output_dir, "checkpoint"):
            raise InputChangedError(
                f"{self.output_dir} follows another stream; a replay would count rows twice"
            )
        num_rows = history_df.count()
        files_per_batch = None
        if num_rows or not prior_versions:
            chunked_df = chunks.replace(
                history_df,
                maxRecordsPerFile=math.ceil(num_rows / num_batches),
                **_CHUNK_WRITE_OPTIONS,
            )
            files_per_batch = max(1, round(len(chunked_df.inputFiles()) / num_batches))
        version_names = ",".join(
            version.rpartition("/")[2] for version in chunks.versions().values()
        )
        return LandingFolder(
            self.spark, join_path(chunk_dir, f"{{{version_names}}}"), source
        ).stream(files_per_batch)

    def replay(self, data_dir: str, num_batches: int = 3) -> DataFrame:
        """Replay the source tables in ``data_dir`` in about ``num_batches`` micro-batches and return the result.

        A micro-batch consists of whole files, so rows are first copied into chunk files, tagged with their source
        file. A later replay ingests newly added files, and fails if an ingested file was modified or deleted.
        """
        streams = [
            self._history_as_stream(data_dir, source, num_batches)
            for source in self.sources
        ]
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()


class KeyedLiveTable(LiveTable):
    """A live table with one row per key, where each batch upserts only the rows that changed.

    Subclasses that look up their own rows set ``bucket_by`` to the lookup key column.
    """

    keys: ClassVar[tuple[str, ...]]
    order: ClassVar[tuple[str, ...]] = ()
    bucket_by: ClassVar[str | None] = None
    output_mode = "update"

    def _open_table(self, path: str) -> KeyedTable:
        return KeyedTable(
            self.spark,
            path,
            self.schema,
            self.keys,
            self.order,
            bucket_by=self.bucket_by,
        )
