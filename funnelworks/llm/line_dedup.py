"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes."""

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)

from funnelworks.llm.arrays import find_segment_indices, iter_row_chunks, run_start_mask
from funnelworks.llm.corpus import (
    KEY_TYPE,
    TASK_BYTES,
    estimate_corpus_bytes,
    select_keyed_texts,
    repartition_by_keys,
    store,
    task_count,
)
from funnelworks.llm.cuckoo import CuckooFilter
from funnelworks.operators.joins import join_dimension, filter_by_dimension
from funnelworks.sources.files import join_path

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, documents long, keeper long",
    "filters": "shard long, filter binary",
}
# Maximum number of incremental layers before the tables are compacted by a full rewrite.
MAX_LAYERS = 8


@dataclass(frozen=True)
class LineSettings:
    """Thresholds and sharding settings for line deduplication.

    A line is *repeated* if, once normalized, it has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents.

    A single task holds all of a shard's repeated keys, so the index doubles ``shards`` whenever they average more
    than ``keys_per_shard``. Each shard's lookups are salted across at least ``lanes`` tasks, or more in proportion
    to its share of all lines. This mitigates skew from a line that occurs in most documents.
    """

    min_length: int = 40
    min_documents: int = 5
    shards: int = 1
    lanes: int = 1
    keys_per_shard: int = 200_000

    def shard(self) -> Column:
        return pmod(xxhash64("key"), lit(self.shards)).alias("shard")

    def is_repeated(self, documents: str = "documents") -> Column:
        return col(documents) >= self.min_documents

    def grown_for(self, num_repeated_keys: int) -> "LineSettings":
        load_factor = max(num_repeated_keys - 1, 0) // (
            self.shards * self.keys_per_shard
        )
        return replace(self, shards=self.shards << load_factor.bit_length())


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the line number and key of each line that is long enough. Keys hash the stripped, lowercased line."""
    for chunk in iter_row_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        stripped = pc.ascii_trim_whitespace(lines.flatten())
        offsets = lines.offsets.to_numpy()
        line_indices = np.flatnonzero(pc.utf8_length(stripped).to_numpy() >= min_length)
        contents = (
            stripped.take(line_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        keys = pa.array(
            [hashlib.blake2b(content, digest_size=16).digest() for content in contents],
            pa.binary(),
        )
        doc_indices = find_segment_indices(offsets, line_indices)
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(doc_indices),
                "line": np.int32(line_indices - offsets[doc_indices]),
                "key": keys,
            }
        )


def _build_filter(keys: pa.Table) -> pa.Table:
    cuckoo = CuckooFilter.of(keys.sort_by("key")["key"].to_numpy())
    return pa.table({"shard": keys["shard"][:1], "filter": [cuckoo.to_bytes()]})


def _update_filter(stored: pa.Table, crossing: pa.Table) -> pa.Table:
    """Update a shard's filter with the keys that crossed the repetition threshold in either direction.

    Returns no rows if the filter becomes empty, and a null filter if it overflows.
    """
    if not len(stored):
        return _build_filter(crossing)
    crossing = crossing.sort_by("key")
    digests = crossing["key"].to_numpy()
    is_insert = crossing["enters"].to_numpy()
    cuckoo = CuckooFilter(stored["filter"][0].as_py())
    cuckoo.delete(digests[~is_insert])
    all_inserted = cuckoo.insert(digests[is_insert])
    serialized = pa.array([cuckoo.to_bytes() if all_inserted else None], pa.binary())
    updated = pa.table({"shard": stored["shard"], "filter": serialized})
    return updated[:0] if all_inserted and not len(cuckoo) else updated


def _build_shard_filters(keys: DataFrame, shards: int) -> DataFrame:
    """Build a filter for each shard in ``keys``, which must contain all the repeated keys of those shards."""
    by_shard = repartition_by_keys(keys, shards, "shard").groupBy("shard")
    return store(
        by_shard.applyInArrow(_build_filter, _TABLE_SCHEMAS["filters"]), "line-filters"
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter. Input must be sorted by shard, each filter before its lines."""
    loaded_shard, cuckoo = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_filter = batch["filter"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(shards) | run_start_mask(is_filter)),
                len(batch),
            ]
        ):
            if is_filter[start]:
                loaded_shard = shards[start]
                cuckoo = CuckooFilter(batch["filter"][start].as_py())
            elif shards[start] == loaded_shard:
                lines = batch[start:end].select(["doc", "line", "key"])
                yield lines.filter(
                    cuckoo.contains(lines["key"].to_numpy(zero_copy_only=False))
                )


@dataclass(frozen=True)
class LineIndex:
    """An incrementally maintained index of the repeated lines in a set of documents.

    ``references`` has one row per key and document that contains it. ``counts`` has each key's exact document count
    and its ``keeper``, the largest of those document ids. ``filters`` has one cuckoo filter of repeated keys per
    shard. The exact counts determine when a key is inserted or deleted, which makes filter deletions safe.

    Documents are identified by id: rows with the same id, including null, are one document, and inserts are
    idempotent. An index is immutable, and its tables are persisted to shared storage. An update writes only its own
    references, the counts of their keys and the filters that gain or lose a key, as an incremental layer over the
    previous tables. ``layers`` is the number of such layers.
    """

    settings: LineSettings
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    layers: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, settings: LineSettings = LineSettings()
    ) -> "LineIndex":
        # limit(0) lets the optimizer detect that the tables are empty and eliminate joins with them.
        return cls(
            settings,
            **{
                name: spark.createDataFrame([], schema).limit(0)
                for name, schema in _TABLE_SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = LineSettings(
            **spark.read.parquet(join_path(path, "settings")).first().asDict()
        )
        tables = {
            name: spark.read.schema(schema).parquet(join_path(path, name))
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(settings, **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last so that a partial index cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(join_path(path, name))
        self.counts.sparkSession.createDataFrame([asdict(self.settings)]).write.parquet(
            join_path(path, "settings")
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with these documents' lines added, without rereading previously indexed text."""
        incoming_refs = (
            self._lines(docs).selectExpr("key", "doc.id AS doc_id").distinct()
        )
        existing_refs = self.references.selectExpr(
            "key AS known_key", "doc_id AS known_id"
        )
        join_condition = expr("key = known_key AND doc_id <=> known_id")
        new_refs = store(
            incoming_refs.join(existing_refs, join_condition, "left_anti"),
            "line-references",
        )
        deltas = new_refs.selectExpr("key", "1L AS documents", "doc_id AS keeper")
        return self._recount(self.references.unionByName(new_refs), self.counts, deltas)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Return a new index as if these ``doc_id`` values had never been inserted. Unknown ids are ignored."""
        deleted_ids = store(
            docs.select(col("doc_id").cast("long").alias("gone_id")).distinct(),
            "removed-documents",
        )
        deleted_refs = store(
            self.references.join(deleted_ids, expr("doc_id <=> gone_id"), "left_semi"),
            "removed-references",
        )
        remaining_refs = self.references.join(
            deleted_ids, expr("doc_id <=> gone_id"), "left_anti"
        )

        # For each key that loses a reference, recompute the keeper from the documents that still contain it.
        affected_refs = filter_by_dimension(remaining_refs, deleted_refs, ["key"])
        deltas = deleted_refs.selectExpr(
            "key", "-1L AS documents", "CAST(NULL AS long) AS keeper"
        ).unionByName(
            affected_refs.selectExpr("key", "0L AS documents", "doc_id AS keeper")
        )
        return self._recount(
            remaining_refs,
            self.counts.withColumn("keeper", lit(None).cast("long")),
            deltas,
        )

    def remove_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``text``, removing repeated lines from all but their ``keeper`` document.

        ``n_lines`` is the original line count, and ``n_dropped`` the number removed. A null or empty text counts as
        one empty line, and a text with all its lines removed becomes empty. The filters rule out most lines, and hits
        are verified against the exact counts, so a false positive costs time but never drops a line.
        """
        num_tasks = task_count(
            docs.sparkSession, estimate_corpus_bytes(docs), TASK_BYTES
        )
        salt_counts = self.lanes(num_tasks)
        lines = join_dimension(
            self._lines(docs).select("*", self.settings.shard()),
            salt_counts,
            ["shard"],
            "inner",
        )
        lookups = lines.selectExpr(
            "shard", "pmod(hash(doc), lanes) AS lane", "doc", "line", "key"
        )
        salts = explode(expr("sequence(0, lanes - 1)")).alias("lane")
        filters = self.filters.join(salt_counts, "shard").select(
            "shard", salts, "filter"
        )
        candidates = (
            repartition_by_keys(
                filters.unionByName(lookups, allowMissingColumns=True),
                num_tasks,
                "shard",
                "lane",
            )
            .sortWithinPartitions("shard", col("filter").isNull())
            .mapInArrow(_probe_filters, f"doc {KEY_TYPE}, line int, key binary")
        )
        repeated = self.counts.where(self.settings.is_repeated())
        dropped_lines = (
            join_dimension(candidates, repeated, ["key"], "inner")
            .where("NOT doc.id <=> keeper")
            .groupBy("doc")
            .agg(collect_set("line").alias("dropped"))
        )
        retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
        return (
            select_keyed_texts(docs)
            .join(dropped_lines, "doc", "left")
            .withColumn("lines", split("text", "\n"))
            .select(
                col("doc.id").alias("doc_id"),
                expr(
                    f"if(dropped IS NULL, text, array_join({retained_lines_sql}, '\\n'))"
                ).alias("text"),
                size("lines").cast("long").alias("n_lines"),
                coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
            )
        )

    def lanes(self, tasks: int) -> DataFrame:
        """Return the number of salt buckets (``lanes``) for each ``shard`` with a filter, splitting ``tasks`` by load.

        Each bucket needs its own copy of the shard's filter.
        """
        shard_loads = self.counts.groupBy(self.settings.shard()).agg(
            F.sum("documents").alias("load")
        )
        proportional_tasks = ceil(
            col("load") / self.counts.agg(F.sum("documents")).scalar() * tasks
        ).cast("int")
        salt_counts = shard_loads.select(
            "shard",
            greatest(proportional_tasks, lit(self.settings.lanes)).alias("lanes"),
        )
        return store(salt_counts.join(self.filters, "shard", "left_semi"), "line-lanes")

    def _lines(self, docs: DataFrame) -> DataFrame:
        hash_batches = partial(_hash_lines, self.settings.min_length)
        return select_keyed_texts(docs).mapInArrow(
            hash_batches, f"doc {KEY_TYPE}, line int, key binary"
        )

    def _recount(
        self, references: DataFrame, counts: DataFrame, deltas: DataFrame
    ) -> "LineIndex":
        """Apply signed deltas to the per-key counts, and update the filters for keys that cross the threshold."""
        changed = store(
            filter_by_dimension(counts, deltas, ["key"])
            .withColumn("before", col("documents"))
            .unionByName(deltas.withColumn("before", lit(0)))
            .groupBy("key")
            .agg(
                *map(
                    expr,
                    [
                        "sum(documents) AS documents",
                        "max(keeper) AS keeper",
                        "sum(before) AS before",
                    ],
                )
            ),
            "line-counts",
        )
        unchanged = self.counts.join(changed, "key", "left_anti")
        counts = unchanged.unionByName(changed.where("documents > 0").drop("before"))
        repeated = counts.where(self.settings.is_repeated())
        settings = self.settings.grown_for(repeated.count())
        keys = repeated.select(settings.shard(), "key")
        filters = (
            self._patched(changed, keys)
            if settings == self.settings
            else _build_shard_filters(keys, settings.shards)
        )
        if self.layers < MAX_LAYERS:
            return LineIndex(settings, references, counts, filters, self.layers + 1)
        return LineIndex(
            settings,
            *[store(table, "line-index") for table in (references, counts, filters)],
        )

    def _patched(self, changed: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the filters updated for ``changed`` counts, rebuilding any that overflow from the repeated ``keys``."""
        was_repeated = self.settings.is_repeated("before")
        is_repeated = self.settings.is_repeated()
        key_changes = changed.where(was_repeated != is_repeated).select(
            self.settings.shard(), "key", is_repeated.alias("enters")
        )
        affected_shards = key_changes.select("shard").distinct()
        existing_filters = self.filters.join(
            affected_shards, "shard", "left_semi"
        ).groupBy("shard")
        cogrouped = existing_filters.cogroup(
            repartition_by_keys(key_changes, self.settings.shards, "shard").groupBy(
                "shard"
            )
        )
        updated_filters = store(
            cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"]),
            "line-filters",
        )
        filters = self.filters.join(affected_shards, "shard", "left_anti").unionByName(
            updated_filters.dropna()
        )
        overflowed = updated_filters.where(isnull("filter"))
        if overflowed.isEmpty():
            return filters
        return filters.unionByName(
            _build_shard_filters(
                keys.join(overflowed, "shard", "left_semi"), self.settings.shards
            )
        )


def dedup_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Index a corpus and remove the lines repeated within it; see ``LineIndex.remove_repeated_lines``."""
    return (
        LineIndex.empty(docs.sparkSession, settings)
        .insert(docs)
        .remove_repeated_lines(docs)
    )
