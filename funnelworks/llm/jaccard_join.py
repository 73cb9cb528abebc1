"""Exact Jaccard similarity of word shingles using a grouped prefix join (Bouros, Ge and Mamoulis, VLDB 2012).

With shingles ordered by ascending frequency, two similar documents must share one of their first few shingles, the
*prefix*. Documents with the same size and prefix form a *group*. Pairs of groups are filtered by length, position
and short shingle bitmaps (Sandes, Teodoro and Melo, Information Systems 2020), and only the members of the
remaining pairs are compared. Duplicates, which have the same shingle *set*, are processed once.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    least,
    posexplode,
    struct,
    xxhash64,
)

from funnelworks.llm.arrays import lengths_to_offsets, segment_sums, run_start_mask
from funnelworks.llm.block_counts import (
    BLOCK_BYTES,
    CountedBlocks,
    estimate_block_count,
    get_corpus_counts,
)
from funnelworks.llm.corpus import KEY_TYPE, keep_documents, select_keyed_texts, store
from funnelworks.llm.words import (
    hash_windows,
    find_shingle_starts,
    hash_whitespace_words,
)
from funnelworks.operators.graphs import connected_components
from funnelworks.operators.joins import join_dimension

SHINGLE_WORDS = 5
THRESHOLD = 0.75

_BITMAP_WORDS = 8
_POSTINGS_PER_BUCKET = 512


def shingle_sets(
    texts: Iterable[pa.Array], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes and their offsets. A short text is padded to one shingle."""
    word_hashes, offsets = hash_whitespace_words(texts)
    word_counts = np.diff(offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
    starts, offsets = find_shingle_starts(
        lengths_to_offsets(word_counts + pad_lengths), width
    )
    shingles = hash_windows(word_hashes, width)[starts]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1][word_counts > 0]] = True
    return shingles[is_run_start], lengths_to_offsets(is_run_start)[offsets]


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap where each shingle flips one bit, so Hamming distance is at most the symmetric difference size."""
    num_bits = 64 * _BITMAP_WORDS
    return np.packbits(
        np.bincount(shingles.view(np.int64) % num_bits, minlength=num_bits) % 2
    ).view(np.int64)


def _profiles(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each ``doc`` with its ``size`` and, if another document shares a prefix shingle, the join inputs.

    These are a digest of its ``set``, plus its ``shingles``, ``bitmap`` and ``prefix`` excluding shingles unique to
    the document. Unique shingles sort first and never match, so only their count (``own``) is needed.
    """
    num_blocks = estimate_block_count(texts, block_bytes)
    # Shingles are counted by the leading bits of their hashes. A rare collision inflates a count equally for
    # every document, which changes the order but not the result.
    hash_mask = ~np.uint64((1 << max(32 - num_blocks.bit_length(), 0)) - 1)

    def count_shingles(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            np.unique(
                shingle_sets(block["text"].chunks, width)[0] & hash_mask,
                return_counts=True,
            )
        ]

    def build_profiles(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(block["text"].chunks, width)
        doc_frequencies = get_corpus_counts(corpus_counts, 0)[
            np.unique(shingles & hash_mask, return_inverse=True)[1]
        ]
        sizes = np.diff(offsets)
        unique_counts = segment_sums((doc_frequencies == 1).astype(np.int64), offsets)
        prefix_lengths = (
            sizes + (-sizes * threshold.numerator // threshold.denominator) + 1
        )
        is_candidate = (sizes > 0) & (unique_counts < prefix_lengths)
        digests, prefixes, packed_shingles, bitmaps = (
            [None] * len(block) for _ in range(4)
        )
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[row], offsets[row + 1])
            frequency_order = np.argsort(doc_frequencies[doc_slice], kind="stable")
            prefixes[row] = shingles[doc_slice][
                frequency_order[unique_counts[row] : prefix_lengths[row]]
            ].view(np.int64)
            digests[row] = hashlib.blake2b(shingles[doc_slice], digest_size=16).digest()
            shared_shingles = shingles[doc_slice][doc_frequencies[doc_slice] > 1]
            packed_shingles[row], bitmaps[row] = (
                shared_shingles.tobytes(),
                _build_bitmap(shared_shingles),
            )
        return pa.table(
            {
                "doc": block["doc"].cast(
                    pa.struct({"id": pa.int64(), "version": pa.int64()})
                ),
                "size": sizes,
                "own": unique_counts,
                "set": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(packed_shingles, pa.binary()),
                "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
            }
        )

    schema = f"doc {KEY_TYPE}, size long, own long, set binary, prefix array<long>, shingles binary, bitmap array<long>"
    return CountedBlocks(texts, num_blocks, count_shingles).apply(
        build_profiles, schema
    )


def _add_side_suffix(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Suffix every column except the join keys with ``side``, to form one side of a self-join."""
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in df.columns if name not in join_keys}
    )


def _aggregate_bitmaps(labelled_sets: DataFrame) -> DataFrame:
    """Compute the bitwise AND (``all``) and OR (``any``) of each bitmap word per group and label."""
    word_indices = range(_BITMAP_WORDS)
    and_aggs = [bit_and(col("bitmap")[i]).alias(f"all{i}") for i in word_indices]
    or_aggs = [bit_or(col("bitmap")[i]).alias(f"any{i}") for i in word_indices]
    return labelled_sets.groupBy("group", "label").agg(
        F.min("own").alias("own"), *and_aggs, *or_aggs
    )


class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text with fewer words forms one shingle;
    a null text or one with no words has none and never matches. Shingles are compared as 64-bit hashes. The filters
    have no false negatives, so results are exact. A task needs memory of about 20 times ``block_bytes`` or the longest
    text, whichever is larger. Rows with the same id and text share a block, so deduplicate first if there are millions.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._width = shingle_words
        self._profiles = store(
            _profiles(
                select_keyed_texts(docs), shingle_words, self._threshold, block_bytes
            ),
            "profiles",
        )
        # A hash collision between two groups only produces extra candidates.
        self._candidates = self._profiles.where("set IS NOT NULL").withColumn(
            "group", xxhash64("size", "prefix")
        )
        sets = self._candidates.groupBy("set", "group", "size", "own", "bitmap").agg(
            F.min("doc").alias("doc")
        )
        self._sets = store(sets, "shingle-sets")
        self._shingles = store(
            self._candidates.select("set", "shingles").distinct(), "set-shingles"
        )
        groups = self._candidates.select("group", "size", "own", "prefix").distinct()
        self._postings = (
            store(groups, "prefix-groups")
            .select(
                "group", "size", "own", posexplode("prefix").alias("index", "token")
            )
            .selectExpr("token", "group", "size", "own", "own + index AS position")
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the smallest id with the same shingle set."""
        representatives = self._sets.selectExpr("set", "doc AS first")
        return self._per_row(representatives).selectExpr(
            "doc.id AS doc_id", "first.id AS representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct sets, as representatives ``left_id`` and ``right_id`` with ``jaccard``."""
        labelled_sets = self._sets.withColumn("label", col("set"))
        return self._verified(self._candidate_pairs(labelled_sets)).selectExpr(
            "least(doc_a, doc_b).id AS left_id",
            "greatest(doc_a, doc_b).id AS right_id",
            "overlap / (size_a + size_b - overlap) AS jaccard",
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc`` key, ``doc_id``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the connected component, and ``is_first`` marks the document with that
        id. A large near-duplicate cluster has quadratically many edges, but few are needed to connect it. Each set is
        therefore compared with one hub set first, and the join skips pairs already connected through the same hub.
        """
        labelled_sets = store(self._label_by_hub(), "labelled-sets")
        label_edges = self._verified(self._candidate_pairs(labelled_sets)).selectExpr(
            "label_a AS a", "label_b AS b"
        )
        label_components = connected_components(
            store(label_edges, "bridges")
        ).selectExpr("node AS label", "component")
        clusters = join_dimension(
            labelled_sets, label_components, ["label"]
        ).selectExpr("set", "doc", "coalesce(component, label) AS class")
        clusters = store(clusters, "set-classes")
        representatives = join_dimension(
            clusters,
            clusters.groupBy("class").agg(F.min("doc").alias("first")),
            ["class"],
        )
        return self._per_row(representatives.select("set", "first")).selectExpr(
            "doc",
            "doc.id AS doc_id",
            "size AS n_shingles",
            "first.id AS component_id",
            "doc = first AS is_first",
        )

    def _per_row(self, representatives: DataFrame) -> DataFrame:
        """Return each row's ``doc`` and ``size`` with its set's representative (``first``), defaulting to itself."""
        rows = self._profiles.select("doc", "size", "set")
        singletons = rows.where("set IS NULL").withColumn("first", col("doc"))
        return join_dimension(
            rows.where("set IS NOT NULL"), representatives, ["set"]
        ).unionByName(singletons)

    def _label_by_hub(self) -> DataFrame:
        """Label each set with its hub if the two match, otherwise with itself. Sets sharing a ``label`` are connected.

        A group's hub is chosen from the groups it shares a prefix token with, including itself. The hub is a member
        of the group with the lowest fraction of unique shingles, which in a near-duplicate cluster is the original.
        """
        hub_sort_key = struct(
            (col("own") / col("size")).alias("own_share"), "size", "group"
        )
        token_hubs = self._postings.groupBy("token").agg(
            F.min(hub_sort_key).alias("hub")
        )
        hubs = join_dimension(
            self._postings.select("token", "group"), token_hubs, ["token"], "inner"
        )
        hubs = hubs.groupBy(col("group").alias("group_a")).agg(
            F.min("hub")["group"].alias("group_b")
        )
        member = struct("set", "doc", "size", "own", "bitmap")
        group_representatives = self._sets.groupBy("group").agg(
            F.min(member).alias("leader")
        )
        pairs = join_dimension(
            _add_side_suffix(self._sets, "a"), hubs, ["group_a"], "inner"
        )
        pairs = join_dimension(
            pairs,
            _add_side_suffix(group_representatives.select("group", "leader.*"), "b"),
            ["group_b"],
            "inner",
        )
        pairs = pairs.where("set_a != set_b").where(
            self._may_reach("own_a", "own_b") & self._may_agree()
        )
        hub_matches = self._verified(pairs)
        labelled_sets = self._sets.join(
            hub_matches.selectExpr("set_a AS set", "set_b AS label"), "set", "left"
        )
        return labelled_sets.withColumn("label", coalesce("label", "set"))

    def _candidate_pairs(self, labelled_sets: DataFrame) -> DataFrame:
        """Return all pairs of sets with different labels that pass the prefix, length, position and bitmap filters.

        The smaller set of a pair, side a, can use a shorter prefix. Each token's most frequent label is never
        joined with itself, which avoids quadratic work for a cluster that is already connected. The postings of a
        frequent token are salted into buckets (``lane``), so a cluster of near misses is filtered across many tasks.
        """
        group_labels = labelled_sets.select("group", "label").distinct()
        postings = join_dimension(
            self._postings.drop("own"), group_labels, ["group"], "inner"
        )
        multi_label_tokens = (
            postings.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "label")).alias("main"),
                F.sum("count").alias("postings"),
            )
            .selectExpr(
                "token",
                "main.label AS main_label",
                "main.count AS mains",
                "postings - main.count AS others",
            )
            .where("others > 0")
        )
        postings = join_dimension(
            postings, multi_label_tokens, ["token"], "inner"
        ).withColumn("is_main", expr("label = main_label"))
        postings = join_dimension(
            postings.drop("main_label"),
            _aggregate_bitmaps(labelled_sets),
            ["group", "label"],
            "inner",
        )
        postings = store(postings, "contested-postings")
        num_buckets_expr = f"ceil(if(is_main, mains, others) / {_POSTINGS_PER_BUCKET})"
        join_keys = ("token", "is_main", "lane")
        smaller = (
            postings.where(self._is_enough(expr("size - position"), expr("2 * size")))
            .withColumn(
                "is_main",
                explode(expr("if(is_main, array(false), array(false, true))")),
            )
            .withColumn("lane", expr(f"explode(sequence(0, {num_buckets_expr} - 1))"))
        )
        larger = postings.withColumn(
            "lane", expr(f"pmod(xxhash64(group, label), {num_buckets_expr})")
        )
        guaranteed_diff_template = "all{0}_a & ~any{0}_b | all{0}_b & ~any{0}_a"
        group_pairs = (
            join_dimension(
                _add_side_suffix(smaller, "a", *join_keys),
                _add_side_suffix(larger, "b", *join_keys),
                join_keys,
                "inner",
            )
            .where(
                self._may_reach("position_a", "position_b")
                & self._may_agree(guaranteed_diff_template)
            )
            .where(
                "label_a != label_b AND (size_a, group_a, label_a) < (size_b, group_b, label_b)"
            )
            .select("group_a", "label_a", "group_b", "label_b")
            .distinct()
        )
        pairs = join_dimension(
            group_pairs,
            _add_side_suffix(labelled_sets, "a"),
            ["group_a", "label_a"],
            "inner",
        )
        return join_dimension(
            pairs, _add_side_suffix(labelled_sets, "b"), ["group_b", "label_b"], "inner"
        ).where(self._may_agree())

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )

    def _may_reach(self, offset_col_a: str, offset_col_b: str) -> Column:
        """Build the position and length filter, assuming no shingles before the given offsets are shared."""
        max_overlap = least(
            col("size_a") - col(offset_col_a), col("size_b") - col(offset_col_b)
        )
        return self._is_enough(max_overlap, expr("size_a + size_b"))

    def _may_agree(
        self, diff_template: str = "bitmap_a[{0}] ^ bitmap_b[{0}]"
    ) -> Column:
        """Build the bitmap filter, bounding the overlap by the unique shingle counts and the bitmap Hamming distance."""
        hamming_expr = " + ".join(
            f"bit_count({diff_template.format(i)})" for i in range(_BITMAP_WORDS)
        )
        max_overlap = expr(
            f"(size_a - own_a + size_b - own_b - ({hamming_expr})) DIV 2"
        )
        return self._is_enough(max_overlap, expr("size_a + size_b"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs of ``set_a`` and ``set_b`` that meet the threshold, with their exact ``overlap``."""

        def count_overlap(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                sets = (
                    (np.frombuffer(packed.as_buffer(), np.uint64) for packed in side)
                    for side in batch
                )
                yield pa.array(
                    [
                        len(np.intersect1d(a, b, assume_unique=True))
                        for a, b in zip(*sets)
                    ],
                    pa.int64(),
                )

        for side in ("a", "b"):
            pairs = join_dimension(
                pairs, _add_side_suffix(self._shingles, side), [f"set_{side}"], "inner"
            )
        # Mark the UDF as nondeterministic so the optimizer does not evaluate it a second time in the filter.
        overlap = arrow_udf(count_overlap, "long").asNondeterministic()(
            "shingles_a", "shingles_b"
        )
        pairs_with_overlap = pairs.withColumn("overlap", overlap).drop(
            "shingles_a", "shingles_b"
        )
        return pairs_with_overlap.where(
            self._is_enough(col("overlap"), expr("size_a + size_b"))
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near duplicates, preserving all columns."""
    return keep_documents(
        docs, JaccardJoin(docs, threshold, shingle_words).components().where("is_first")
    )
