"""License notice detection using an exact set containment join between text blocks and templates.

Tokens are ordered by ascending corpus frequency. A block with enough overlap with a template must contain one of
the template's first few tokens, its *prefix*. Blocks are joined on prefix tokens and pruned by length and position
filters (Xiao, Wang, Lin and Yu, WWW 2008), and the remaining candidates are verified. Only the templates are
broadcast, and no text is shuffled.
"""

import json
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_set,
    count,
    exists,
    explode,
    from_json,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)

from funnelworks.llm.arrays import (
    search_sorted,
    to_list_array,
    find_segment_indices,
    iter_row_chunks,
    run_start_mask,
)
from funnelworks.llm.corpus import KEY_TYPE, drop_documents, select_keyed_texts, store
from funnelworks.llm.license_notices import PHRASES, TEMPLATES, Notice
from funnelworks.llm.words import Words, alphanumeric
from funnelworks.operators.joins import join_dimension

THRESHOLD = 0.8

_PROFILE_SCHEMA = f"""
    doc {KEY_TYPE}, n_words long, mentions array<struct<start: long, label: string>>,
    blocks array<struct<start: long, length: long, tokens: array<int>>>
"""


def _flatten_words(words: Words) -> pa.Array:
    return words.take(np.arange(words.bounds[-1]))


def _find_block_offsets(words: Words) -> np.ndarray:
    """Return block boundaries as word offsets, splitting at each text and at two line feeds with no word between."""
    words_before = np.searchsorted(
        words.edges[::2], np.flatnonzero(words.data == ord("\n"))
    )
    return np.union1d(words.bounds, words_before[~run_start_mask(words_before)])


def _group_matches_by_text(
    offsets: np.ndarray, starts: np.ndarray, **fields
) -> pa.Array:
    """Group matches, sorted by word index, into one list per text, with ``start`` relative to the text's first word."""
    matches = pa.record_batch(
        {"start": starts - offsets[find_segment_indices(offsets, starts)], **fields}
    )
    return to_list_array(matches.to_struct_array(), np.searchsorted(starts, offsets))


class _NoticeVocabulary:
    """Integer ids for the words and tokens in the notices. Out-of-vocabulary words cannot match, so they need no id."""

    def __init__(self, templates: Sequence[Notice], phrases: Sequence[Notice]) -> None:
        words = Words.of(
            pa.array([notice.text for notice in (*templates, *phrases)], pa.string()),
            alphanumeric,
        )
        word_counts = np.diff(words.bounds)
        if (
            not templates
            or word_counts[: len(templates)].min() < 2
            or word_counts.min() < 1
        ):
            raise ValueError(
                "a scan needs a template; each template has two words at least, and each phrase one"
            )
        encoded_words = _flatten_words(words).dictionary_encode()
        encoded_notices = np.split(
            encoded_words.indices.to_numpy().astype(np.int64), words.bounds[1:-1]
        )
        bigram_sets = [
            np.unique(word_ids[:-1] << 32 | word_ids[1:])
            for word_ids in encoded_notices[: len(templates)]
        ]
        self._vocabulary = encoded_words.dictionary
        self._phrases = encoded_notices[len(templates) :]
        self._phrase_labels = pa.array(
            [phrase.label for phrase in phrases], pa.string()
        )
        self.pairs = np.unique(np.concatenate(bigram_sets))
        self.template_tokens = [
            np.searchsorted(self.pairs, bigrams) for bigrams in bigram_sets
        ]

    def _mentions(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        matches = [np.zeros(0, np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                starts + len(phrase)
                <= offsets[find_segment_indices(offsets, starts) + 1]
            ]
            for shift in range(1, len(phrase)):
                starts = starts[word_ids[starts + shift] == phrase[shift]]
            matches.append(starts << 32 | phrase_id)
        starts, phrase_ids = np.divmod(np.sort(np.concatenate(matches)), 1 << 32)
        return _group_matches_by_text(
            offsets, starts, label=self._phrase_labels.take(phrase_ids)
        )

    def _blocks(self, word_ids: np.ndarray, words: Words) -> pa.Array:
        offsets = _find_block_offsets(words)
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        tokens, is_token = search_sorted(
            self.pairs, word_ids[positions] << 32 | word_ids[positions + 1]
        )
        positions = positions[is_token]
        tokens = tokens[is_token]
        blocks = find_segment_indices(offsets, positions)
        blocks, tokens = np.divmod(
            np.unique((blocks << 32 | tokens)[positions + 1 < offsets[blocks + 1]]),
            1 << 32,
        )
        blocks, run_starts = np.unique(blocks, return_index=True)
        token_sets = to_list_array(
            tokens.astype(np.int32), np.append(run_starts, len(tokens))
        )
        return _group_matches_by_text(
            words.bounds,
            offsets[blocks],
            length=np.diff(offsets)[blocks],
            tokens=token_sets,
        )

    def profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's phrase matches and the tokens that each of its blocks shares with any template."""
        for chunk in iter_row_chunks(batches):
            words = Words.of(chunk["text"], alphanumeric)
            word_ids = (
                pc.index_in(_flatten_words(words), self._vocabulary)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            matches = {
                "mentions": self._mentions(word_ids, words.bounds),
                "blocks": self._blocks(word_ids, words),
            }
            yield pa.record_batch(
                {"doc": chunk["doc"], "n_words": np.diff(words.bounds), **matches}
            )


def _rank_tokens_by_rarity(blocks: DataFrame, num_tokens: int) -> np.ndarray:
    """Rank tokens by the number of blocks in the corpus that contain them, rarest first."""
    frequencies = (
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    counts = np.zeros(num_tokens, np.int64)
    counts[frequencies["token"].to_numpy()] = frequencies["count"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.int32)


def _explode_prefix_tokens(
    tokens_col: str, min_overlap: Column | int, position_col: str
) -> Column:
    """Explode the prefix of a sorted token array, which intersects every subset of ``min_overlap`` of its tokens."""
    return posexplode(F.slice(tokens_col, 1, size(tokens_col) - min_overlap + 1)).alias(
        position_col, "token"
    )


class LicenseScanner:
    """Finds all blocks that contain at least a ``threshold`` fraction of a template's tokens, and all exact phrases.

    Words are split on non-alphanumeric ASCII characters, ASCII-lowercased and compared byte by byte. A token is a
    word bigram, and a block is a paragraph, delimited by lines with no words. A notice therefore still matches when
    it is wrapped, commented out or slightly reworded, and a longer license is best given as one template per
    paragraph. Phrases can also match across block boundaries.

    A text that is null or has no words yields no blocks or phrases. Each task reads a megabyte of text at a time, or
    one longer text, and needs about 10 times that in memory. The data retained per block is bounded by the templates.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[Notice] = TEMPLATES,
        phrases: Sequence[Notice] = PHRASES,
        threshold: float = THRESHOLD,
    ) -> None:
        min_containment = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < min_containment <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        vocabulary = _NoticeVocabulary(templates, phrases)
        self._profiles = store(
            select_keyed_texts(docs).mapInArrow(vocabulary.profile, _PROFILE_SCHEMA),
            "license-profiles",
        )
        blocks = self._profiles.select("doc", inline("blocks"))
        ranks = _rank_tokens_by_rarity(blocks, len(vocabulary.pairs))
        template_ranks = [
            np.sort(ranks[tokens]) for tokens in vocabulary.template_tokens
        ]
        min_overlaps = np.array(
            [math.ceil(min_containment * len(tokens)) for tokens in template_ranks],
            np.int32,
        )
        labels = [template.label for template in templates]
        table = pa.table(
            {
                "template": range(len(templates)),
                "label": labels,
                "wanted": template_ranks,
                "needed": min_overlaps,
            }
        )
        self._templates = docs.sparkSession.createDataFrame(table)
        self._least_needed = int(min_overlaps.min())
        rank_lookup = from_json(lit(json.dumps(ranks.tolist())), "array<int>")
        sorted_ranks = sort_array(transform("tokens", lambda token: rank_lookup[token]))
        self._blocks = blocks.where(size("tokens") >= self._least_needed).withColumn(
            "tokens", sorted_ranks
        )

    def candidates(self) -> DataFrame:
        """Return the (block, ``template``) pairs that pass the prefix, length and position filters."""
        prefix_index = self._templates.select(
            "template",
            "needed",
            size("wanted").alias("size"),
            _explode_prefix_tokens("wanted", col("needed"), "in_template"),
        )
        probes = self._blocks.select(
            "*", _explode_prefix_tokens("tokens", self._least_needed, "in_block")
        )
        max_remaining_overlap = (
            least(col("size") - col("in_template"), size("tokens") - col("in_block"))
            - 1
        )
        # Duplicate rows inflate the prefix overlap count, which only lets more pairs through to verification.
        return (
            probes.join(broadcast(prefix_index), "token")
            .where(size("tokens") >= col("needed"))
            .groupBy(*self._blocks.columns, "template", "needed")
            .agg((count("*") + F.min(max_remaining_overlap)).alias("most_shared"))
            .where("most_shared >= needed")
            .drop("most_shared", "needed")
        )

    def matches(self) -> DataFrame:
        """Return the (block, template) pairs that meet the threshold. Duplicate input rows are reported once.

        Each match has the ``doc`` key and ``doc_id``, the block's ``start`` and ``length`` in words, the zero-based
        ``template`` index, its ``label``, and ``containment``, the fraction of its tokens found in the block.
        """
        pairs = self.candidates().join(broadcast(self._templates), "template")
        verified = pairs.withColumn(
            "shared", size(array_intersect("tokens", "wanted"))
        ).where("shared >= needed")
        return verified.selectExpr(
            "doc",
            "doc.id AS doc_id",
            "start",
            "length",
            "template",
            "label",
            "shared / size(wanted) AS containment",
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc`` key, ``doc_id``, ``n_words``, ``mentions``, ``labels`` and ``score``.

        ``mentions`` lists the ``start`` word and ``label`` of every phrase match, in order. ``labels`` holds the
        sorted, distinct labels of matched phrases and templates. ``score`` is the highest containment, where a
        phrase match counts as 1, or 0 if nothing matched.
        """
        matches_by_doc = self.matches().groupBy("doc")
        summary = matches_by_doc.agg(
            collect_set("label").alias("matched"), F.max("containment").alias("best")
        )
        return join_dimension(
            self._profiles.drop("blocks"), summary, ["doc"]
        ).selectExpr(
            "doc",
            "doc.id AS doc_id",
            "n_words",
            "mentions",
            "sort_array(array_union(mentions.label, coalesce(matched, array()))) AS labels",
            "if(size(mentions) > 0, 1D, coalesce(best, 0D)) AS score",
        )


def drop_licensed(
    docs: DataFrame, labels: Sequence[str], scanner: LicenseScanner | None = None
) -> DataFrame:
    """Drop the rows that a ``scanner`` over ``docs`` tags with any of ``labels``, preserving all columns."""
    report = (scanner or LicenseScanner(docs)).report()
    return drop_documents(
        docs, report.where(exists("labels", lambda label: label.isin(list(labels))))
    )
