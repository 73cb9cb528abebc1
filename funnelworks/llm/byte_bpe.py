"""Byte-level BPE encoding and decoding of text columns, using a segment tree to select the next merge."""

import base64
import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from funnelworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    search_sorted,
    to_list_array,
    get_bytes_and_offsets,
    spans,
)
from funnelworks.llm.corpus import text_or_empty
from funnelworks.llm.segments import (
    SPLIT_PATTERN,
    SegmentEncoder,
    format_character_ranges,
    encode_by_kind,
)

_NO_MERGE_RANK = (1 << 31) - 1
_LEAVES_PER_BATCH = 1 << 16


def _build_split_pattern() -> str:
    """Expand the character classes in ``SPLIT_PATTERN`` into explicit ranges matching tiktoken's Unicode version."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_char_class(char_class: str) -> str:
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=single_byte_ranks,
            special_tokens={},
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        return format_character_ranges(
            np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        )

    class_ranges = {
        char_class: expand_char_class(char_class)
        for char_class in (r"\s", r"\p{L}", r"\p{N}")
    }
    replacements = {
        char_class: f"[{ranges}]" for char_class, ranges in class_ranges.items()
    }
    replacements = {
        "".join(class_ranges): "".join(class_ranges.values()),
        r"\S": "[^" + class_ranges[r"\s"] + "]",
        **replacements,
    }
    return re.sub(
        "|".join(map(re.escape, replacements)),
        lambda match: replacements[match[0]],
        SPLIT_PATTERN,
    )


class RankSegmentTrees:
    """One min segment tree per row of ``ranks``. The row width must be a power of two.

    Each node stores the minimum of rank * width + position over its leaves, so the root gives the leftmost lowest rank.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        self._width = ranks.shape[1]
        nodes = np.zeros((len(ranks), 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks * self._width + np.arange(self._width)
        for depth in reversed(range(self._width.bit_length() - 1)):
            children = nodes[:, 2 << depth : 4 << depth]
            nodes[:, 1 << depth : 2 << depth] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()
        self._heights = np.arange(self._width.bit_length())[:, None]

    def minimum(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest rank and its leftmost position in each selected tree."""
        return np.divmod(self._nodes[tree_indices * (2 * self._width) + 1], self._width)

    def update(self, tree_indices: np.ndarray, positions: np.ndarray, ranks) -> None:
        """Set one leaf per tree and recompute its ancestors as a running minimum over the siblings along its path."""
        path = tree_indices * (2 * self._width) + (
            (positions + self._width) >> self._heights
        )
        values = np.empty_like(path)
        values[0] = ranks * self._width + positions
        values[1:] = self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(values)


class BytePairCodec:
    """Byte-level BPE codec whose token ids are merge ranks. The vocabulary must include all 256 single bytes.

    The vocabulary is serialised with the tasks; its size does not depend on the data.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._pattern = _build_split_pattern()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = {
            ranks[token[:split_index]] << 32 | ranks[token[split_index:]]: rank
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        }
        self._pairs, self._merged = np.array(
            sorted({-1: _NO_MERGE_RANK, **merges}.items()), np.int64
        ).T.copy()
        # A pre-token found in the vocabulary is encoded as that token, even if no merge sequence produces it.
        self._unmergeable = pa.array([], pa.binary())
        tokens = pa.array(ranks, pa.binary())
        self._unmergeable = tokens.filter(
            pc.greater(pc.binary_length(self._encode_matches(tokens)), 4)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, rank_file))
                }
            )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode a full text as token ids, without special tokens. Null yields no ids; invalid UTF-8 becomes U+FFFD."""

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = self.segment_encoder()
            return (
                to_list_array(ids, offsets)
                for texts in batches
                for ids, offsets in encoder.encode(texts)
            )

        return arrow_udf(encode_texts, "array<int>")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes, and an out-of-vocabulary id fails the job."""

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = self.decoder()
            for batch in batches:
                for row_slice in iter_chunk_slices(batch.offsets.to_numpy()):
                    yield decode(
                        batch[row_slice].flatten(),
                        lengths_to_offsets(
                            batch[row_slice].value_lengths().fill_null(0).to_numpy()
                        ),
                    )

        return arrow_udf(decode_ids, "binary")(ids)

    def decoder(self) -> Callable[[np.ndarray | pa.Array, np.ndarray], pa.Array]:
        """Build the per-task function used by ``decode``, which maps ids and offsets to the bytes of each text."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        vocabulary = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

        def decode(ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
            tokens = vocabulary.take(ids)
            if tokens.null_count:
                raise IndexError("an id is null or missing from the vocabulary")
            data, byte_offsets = get_bytes_and_offsets(tokens)
            return to_binary_array(data, byte_offsets[offsets])

        return decode

    def segment_encoder(self) -> SegmentEncoder:
        """Build the per-task encoder that ``encode`` applies to arrays of texts."""
        pretokenize = re.compile(self._pattern).findall

        def encode_texts(texts: pa.Array) -> pa.Array:
            pretokens = pa.array(
                map(pretokenize, texts.to_pylist()), pa.list_(pa.string())
            )
            id_bytes, offsets = get_bytes_and_offsets(
                self._encode_matches(pretokens.flatten())
            )
            return to_binary_array(id_bytes, offsets[pretokens.offsets.to_numpy()])

        return SegmentEncoder(self._encode_matches, encode_texts)

    def _encode_matches(self, pretokens: pa.Array) -> pa.Array:
        """Encode pre-tokens as packed token ids, batching those that need the same tree height."""

        def encode_group(height: int, group: pa.Array) -> pa.Array:
            if not height:
                return pa.array(
                    [
                        np.int32(self._ranks[pretoken.encode()]).tobytes()
                        for pretoken in group.to_pylist()
                    ]
                )
            batch_size = max(_LEAVES_PER_BATCH >> height, 1)
            batches = (
                group[start : start + batch_size]
                for start in range(0, len(group), batch_size)
            )
            return pa.concat_arrays(
                [self._merge(batch, 1 << height) for batch in batches]
            )

        heights = np.frexp(np.diff(get_bytes_and_offsets(pretokens)[1]) + 1)[1]
        return encode_by_kind(
            pretokens,
            np.where(pc.is_in(pretokens, self._unmergeable), 0, heights),
            encode_group,
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices, found = search_sorted(self._pairs, left << 32 | right)
        return np.where(found, self._merged[indices], _NO_MERGE_RANK)

    def _merge(self, pretokens: pa.Array, width: int) -> pa.Array:
        """Apply BPE merges and return packed token ids, in O(n log n) for a pre-token of n bytes.

        Each pre-token occupies a row of ``width`` slots, padded with -1 in the first slot and after its end. Tokens
        form a doubly linked list, each stored in the slot of its first byte. A token's leaf holds the rank of merging
        it with the next token. A merge updates three leaves: those of the left, right and previous tokens.
        """
        data, offsets = get_bytes_and_offsets(pretokens)
        active_rows = np.arange(len(pretokens))
        byte_slots = spans(active_rows * width + 1, np.diff(offsets))
        tokens = np.full(len(pretokens) * width, -1)
        ranks = np.full(len(pretokens) * width, _NO_MERGE_RANK)
        tokens[byte_slots] = self._byte_ids[data]
        ranks[byte_slots] = self._pair_ranks(tokens[byte_slots], tokens[byte_slots + 1])
        prev_links = np.arange(len(tokens)) - 1
        next_links = np.arange(len(tokens)) + 1
        trees = RankSegmentTrees(ranks.reshape(-1, width))
        while True:
            min_ranks, positions = trees.minimum(active_rows)
            can_merge = min_ranks != _NO_MERGE_RANK
            active_rows = active_rows[can_merge]
            min_ranks = min_ranks[can_merge]
            positions = positions[can_merge]
            if not len(active_rows):
                is_token = tokens >= 0
                return to_binary_array(
                    tokens[is_token].astype(np.int32),
                    lengths_to_offsets(is_token.reshape(-1, width).sum(axis=1)),
                )
            row_starts = active_rows * width
            left_slots = row_starts + positions
            prev_slots = prev_links[left_slots]
            right_slots = next_links[left_slots]
            next_slots = next_links[right_slots]
            (
                tokens[left_slots],
                tokens[right_slots],
                next_links[left_slots],
                prev_links[next_slots],
            ) = (min_ranks, -1, next_slots, left_slots)
            trees.update(active_rows, right_slots - row_starts, _NO_MERGE_RANK)
            trees.update(
                active_rows, positions, self._pair_ranks(min_ranks, tokens[next_slots])
            )
            trees.update(
                active_rows,
                prev_slots - row_starts,
                self._pair_ranks(tokens[prev_slots], min_ranks),
            )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the ``decoded`` bytes for each row, without a shuffle.

    A null or empty text has no tokens. Texts and individual words can be any length, but merges within a word are
    sequential, so a single 100 KB word takes seconds. Encoding and decoding share one Python worker per task, whereas
    chaining ``encode`` and ``decode`` would use two.
    """

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.segment_encoder()
        decode = codec.decoder()
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids, offsets in encoder.encode(batch["text"]):
                chunk_doc_ids = doc_ids[: len(offsets) - 1]
                doc_ids = doc_ids[len(offsets) - 1 :]
                columns = [
                    chunk_doc_ids,
                    to_list_array(ids, offsets),
                    np.diff(offsets),
                    decode(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "token_ids", "n_tokens", "decoded"]
                )

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        round_trip, "doc_id long, token_ids array<int>, n_tokens long, decoded binary"
    )
