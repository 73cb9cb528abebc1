"""Detect benchmark contamination in a corpus with a prefix-filtered set join (after Xiao et al., WWW 2008).

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document that
contains the window contains all of its shingles, so the prefix filter needs only the rarest one. Occurrences of
that shingle are joined to the windows, filtered by length and position, and verified word by word.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)

from funnelworks.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    find_segment_indices,
    iter_row_chunks,
    spans,
)
from funnelworks.llm.corpus import (
    KEY_TYPE,
    drop_documents,
    select_keyed_texts,
    lower_ascii,
    store,
    text_or_empty,
)
from funnelworks.llm.words import Words, alphanumeric, hash_windows, find_shingle_starts
from funnelworks.operators.joins import join_dimension

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_SIEVE_CELLS = 1 << 22
# Bit offsets of the 6-bit fields in a token that select its bits within a Bloom filter block.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


class _BloomFilter:
    """A blocked Bloom filter of at most 32 MB that drops non-matching shingles before the shuffle.

    It is the only benchmark data sent to executors. A very large benchmark lets more false positives reach the exact join.
    """

    def __init__(self, shingles: DataFrame) -> None:
        self._cells = np.zeros(
            min(2 << shingles.count().bit_length(), _MAX_SIEVE_CELLS), np.int64
        )
        bitmask_expr = " | ".join(
            f"shiftleft(1L, CAST(shiftright(token, {shift}) & 63 AS int))"
            for shift in _BLOOM_HASH_SHIFTS
        )
        block_masks = (
            shingles.groupBy(expr(f"token & {len(self._cells) - 1}"))
            .agg(expr(f"bit_or({bitmask_expr})"))
            .toArrow()
        )
        self._cells[block_masks[0].to_numpy()] = block_masks[1].to_numpy()

    def passing(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of the tokens that may be in the set."""
        blocks = self._cells.take(tokens & (len(self._cells) - 1))
        may_match = np.ones(len(tokens), np.int64)
        for shift in _BLOOM_HASH_SHIFTS:
            may_match &= blocks >> ((tokens >> shift) & 63)
        return np.flatnonzero(may_match)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each ``item_id``, each as ``size`` words joined by spaces."""
    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(_WORD_PATTERN), 0)
    windows_expr = "transform(sequence(1, size(words) - size + 1), first -> array_join(slice(words, first, size), ' '))"
    return (
        benchmark.select("item_id", words.alias("words"))
        .withColumn("size", least(size("words"), lit(window_words)))
        .where("size > 0")
        .select("item_id", "size", explode(expr(windows_expr)).alias("window"))
        .distinct()
    )


def _extract_window_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``token`` and word ``offset`` of every shingle, given each window's ``text`` and shingle ``width``."""
    for chunk in iter_row_chunks(batches):
        widths = chunk["width"].to_numpy()
        for width in np.unique(widths).tolist():
            rows = chunk.filter(widths == width)
            words = Words.of(rows["text"], alphanumeric)
            starts, _ = find_shingle_starts(words.bounds, width)
            window_indices = find_segment_indices(words.bounds, starts)
            tokens = hash_windows(words.hashes(), width)[starts].view(np.int64)
            shingle_cols = {
                "offset": starts - words.bounds[window_indices],
                "token": tokens,
            }
            yield pa.record_batch(
                {
                    "window": rows["text"].take(window_indices),
                    "size": rows["size"].take(window_indices),
                    **shingle_cols,
                }
            )


def _filter_shingles(
    words: Words, widths: Sequence[int], sieve: _BloomFilter
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width, yield the document index, start offset and token of the shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        tokens = hash_windows(hashes, width).view(np.int64)
        starts = sieve.passing(tokens)
        doc_indices = find_segment_indices(words.bounds, starts)
        in_bounds = starts + width <= words.bounds[doc_indices + 1]
        yield doc_indices[in_bounds], starts[in_bounds], tokens[starts[in_bounds]]


def _count_tokens(
    widths: Sequence[int], sieve: _BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in iter_row_chunks(batches):
        for _, _, tokens in _filter_shingles(
            Words.of(rows["text"], alphanumeric), widths, sieve
        ):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )


def _extract_prefix_candidates(
    longest: Mapping[int, int], sieve: _BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one null-token row per document, and one row per candidate prefix token with its context words.

    The context is limited to what the ``longest`` window for the token's shingle width could cover.
    """
    for rows in iter_row_chunks(batches):
        words = Words.of(rows["text"], alphanumeric)
        documents = pa.record_batch(
            {"doc": rows["doc"], "n_words": np.diff(words.bounds)}
        )
        column_names = [
            *documents.column_names,
            "token",
            "position",
            "context_start",
            "context",
        ]
        nulls = pa.nulls(len(rows), pa.int64())
        yield pa.record_batch(
            [
                *documents.columns,
                *[nulls] * 3,
                pa.nulls(len(rows), pa.list_(pa.string())),
            ],
            column_names,
        )
        for (width, window_size), (doc_indices, starts, tokens) in zip(
            longest.items(), _filter_shingles(words, list(longest), sieve)
        ):
            doc_starts = words.bounds[doc_indices]
            context_starts = np.maximum(starts + width - window_size, doc_starts)
            context_lengths = (
                np.minimum(starts + window_size, words.bounds[doc_indices + 1])
                - context_starts
            )
            context = to_list_array(
                words.take(spans(context_starts, context_lengths)),
                lengths_to_offsets(context_lengths),
            )
            candidate_cols = [
                tokens,
                starts - doc_starts,
                context_starts - doc_starts,
                context,
            ]
            yield pa.record_batch(
                [*documents.take(doc_indices).columns, *candidate_cols], column_names
            )


def _select_rarest_shingles(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's least frequent shingle in the corpus, dropping the window if that shingle never occurs."""
    counts = texts.select("text").mapInArrow(
        partial(_count_tokens, widths, _BloomFilter(shingles)), "token long, count long"
    )
    shingle_counts = join_dimension(
        shingles, counts.groupBy("token").agg(F.sum("count").alias("count")), ["token"]
    )
    rarest = F.min(struct(coalesce("count", lit(0)).alias("count"), "token", "offset"))
    prefixes = (
        shingle_counts.groupBy("window", "size")
        .agg(rarest.alias("rarest"))
        .where("rarest.count > 0")
    )
    return prefixes.select("window", "size", "rarest.token", "rarest.offset")


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into word ``spans`` per ``doc``, with their total length ``n_hit``."""
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", when(col("start") <= previous_max_end, 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            expr("array_sort(collect_list(struct(start, end))) AS spans"),
            expr("sum(end - start) AS n_hit"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words from a benchmark with ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A shorter item forms
    a single window, and an item with null text or no words has none. Returns each row's ``doc`` key, ``doc_id`` and
    ``n_words``, the matched word ``spans`` (zero-based, end-exclusive), the matched word count ``n_hit``, the sorted
    ``item_ids`` and ``contaminated``. Items with a null id still match but are omitted from ``item_ids``. The corpus
    is scanned twice and never shuffled, and the benchmark may be of any size.
    """
    texts = select_keyed_texts(docs)
    item_windows = store(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    windows = item_windows.selectExpr(
        "window AS text", "size", f"least(size, {shingle_words}) AS width"
    ).distinct()
    max_size_by_width = dict(sorted(windows.groupBy("width").max("size").collect()))
    shingles = windows.mapInArrow(
        _extract_window_shingles, "window string, size int, offset long, token long"
    )
    shingles = store(shingles, "window-shingles")
    prefixes = store(
        _select_rarest_shingles(texts, shingles, list(max_size_by_width)),
        "window-prefixes",
    )

    schema = f"doc {KEY_TYPE}, n_words long, token long, position long, context_start long, context array<string>"
    probes = store(
        texts.mapInArrow(
            partial(
                _extract_prefix_candidates, max_size_by_width, _BloomFilter(prefixes)
            ),
            schema,
        ),
        "probes",
    )
    occurrences = store(
        join_dimension(probes.where("token IS NOT NULL"), prefixes, ["token"], "inner")
        .withColumn("start", expr("position - offset"))
        .where(
            "CASE WHEN size <= n_words AND start BETWEEN context_start AND n_words - size "
            "THEN array_join(slice(context, start - context_start + 1, size), ' ') = window END"
        )
        .selectExpr("doc", "window", "start", "start + size AS end"),
        "occurrences",
    )
    matched_items = join_dimension(
        occurrences.select("doc", "window").distinct(),
        item_windows,
        ["window"],
        "inner",
    )
    matched_items = matched_items.groupBy("doc").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    return (
        probes.where("token IS NULL")
        .join(_merge_spans(occurrences).join(matched_items, "doc"), "doc", "left")
        .selectExpr(
            "doc",
            "doc.id AS doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "spans IS NOT NULL AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that contain any benchmark window, preserving all columns."""
    return drop_documents(
        docs, find_contamination(docs, benchmark, window_words).where("contaminated")
    )
