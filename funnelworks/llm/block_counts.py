"""Join corpus-wide key counts to documents without broadcasting or exploding to one row per word.

The corpus is partitioned into blocks of a few megabytes. Each block sends its distinct keys and their local counts
to hash buckets, compressed into one row per bucket. Each bucket sums the counts and responds to each block with only
the totals it requested (following Brants et al., EMNLP 2007). A key is sent once per block regardless of its
frequency, and there are as many buckets as blocks, so neither block size nor bucket size grows with the corpus.

With millions of blocks, each row would hold a single key, and the bucket of a hot key such as "the" would receive a
row from every block. The exchange therefore uses a butterfly network with bounded fan-out: each group of senders
(the ``team`` column) shares a set of buckets, which forward their partial sums to finer buckets, level by level,
until one group remains. Responses follow the same path in reverse.
"""

from collections.abc import Callable, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, struct, xxhash64

from funnelworks.llm.arrays import lengths_to_offsets, run_start_mask
from funnelworks.llm.corpus import repartition_by_keys, task_count

BLOCK_BYTES = 8 << 20
# At the default block size, one level handles 32 GB of text and two levels handle 128 TB.
MAX_FAN_OUT = 4096
BLOCKS_PER_TASK = 16

_BUCKET_KEY_COLUMNS = ("kind", "bucket", "team")
_REQUEST_SCHEMA = (
    "sender long, kind long, bucket long, team long, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "sender long, kind long, bucket long, counts binary"
# Number of effectively random low bytes in the deltas between a million sorted hashes.
_RANDOM_BYTE_PLANES = 5

# Returns a block's distinct 64-bit hashes in ascending order and their counts, for each kind of key.
KeyCounter = Callable[[pa.Table], Sequence[tuple[np.ndarray, np.ndarray]]]


def _compress_values(values: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Compress each segment by byte plane, so the high bytes of small values take almost no space."""
    planes = values.view(np.uint8).reshape(-1, 8)
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [
            compressor.compress(planes[start:end].T.tobytes())
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )


def _decompress_values(compressed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    segments = [
        np.frombuffer(decompressor.decompress(segment), np.uint8).reshape(8, -1)
        for segment in compressed.to_pylist()
    ]
    planes = np.concatenate([np.zeros((8, 0), np.uint8), *segments], axis=1)
    return planes.T.ravel().view(np.int64), lengths_to_offsets(
        [segment.shape[1] for segment in segments]
    )


def _compress_keys(keys: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Delta-encode each segment of sorted hashes, then compress it by byte plane as in ``_compress_values``.

    A zstd block is flushed after the random low planes so they do not skew the statistics of the high planes.
    """
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    planes = deltas.view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1)

    def compress(segment: np.ndarray) -> bytes:
        stream = compressor.compressobj(segment.size)
        compressed_low = stream.compress(
            segment[:_RANDOM_BYTE_PLANES].tobytes()
        ) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        return (
            compressed_low
            + stream.compress(segment[_RANDOM_BYTE_PLANES:].tobytes())
            + stream.flush()
        )

    return pa.array(
        [compress(planes[:, start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _decompress_keys(compressed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = _decompress_values(compressed)
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas.view(np.uint64)))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _build_requests(
    sender: int,
    kind: int,
    keys: np.ndarray,
    counts: np.ndarray,
    fan_out: int,
    level: int,
) -> pa.Table:
    """Split a sender's sorted keys and their counts into one request row per destination bucket at ``level``."""
    buckets = (((keys >> 32) * np.uint64(fan_out**level)) >> 32).view(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = [*bucket_starts.tolist(), len(keys)]
    return pa.table(
        {
            "sender": np.full(len(bucket_starts), sender),
            "kind": np.full(len(bucket_starts), kind),
            "bucket": buckets[bucket_starts],
            "team": np.full(len(bucket_starts), sender // fan_out),
            "keys": _compress_keys(keys, offsets),
            "counts": _compress_values(counts.astype(np.int64), offsets),
        }
    )


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], pa.Table]]:
    """Return a bucket's sorted keys, their summed counts and a function that builds responses from per-key totals."""
    keys, offsets = _decompress_keys(requests["keys"])
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, inverse_indices, _decompress_values(requests["counts"])[0])

    def encode_responses(totals: np.ndarray) -> pa.Table:
        return requests.select(["sender", "kind", "bucket"]).append_column(
            "counts", _compress_values(totals[inverse_indices], offsets)
        )

    return unique_keys, sums, encode_responses


def _build_responses(requests: pa.Table) -> pa.Table:
    _, totals, encode_responses = _aggregate_requests(requests)
    return encode_responses(totals)


def _forward_requests(buckets: GroupedData, fan_out: int, level: int) -> DataFrame:
    """Forward each bucket's partial sums to the next ``level``, using its ``team`` as the sender id."""

    def build_next_level_requests(requests: pa.Table) -> pa.Table:
        keys, sums, _ = _aggregate_requests(requests)
        return _build_requests(
            requests["team"][0].as_py(),
            requests["kind"][0].as_py(),
            keys,
            sums,
            fan_out,
            level,
        )

    return buckets.applyInArrow(build_next_level_requests, _REQUEST_SCHEMA)


def _propagate_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    *_, encode_responses = _aggregate_requests(requests)
    return encode_responses(get_corpus_counts(answers, requests["kind"][0].as_py()))


def _group_by_bucket(requests: DataFrame, num_partitions: int) -> GroupedData:
    """Group requests by bucket using a single shuffle that every pass reuses."""
    return repartition_by_keys(requests, num_partitions, *_BUCKET_KEY_COLUMNS).groupBy(
        *_BUCKET_KEY_COLUMNS
    )


def plan_exchange(blocks: int, max_fan_out: int = MAX_FAN_OUT) -> tuple[int, int]:
    """Return the minimum number of levels that connects all blocks, and the smallest fan-out for that depth."""
    if max_fan_out < 2:
        raise ValueError("max_fan_out must be at least 2")
    levels = next(levels for levels in count(1) if max_fan_out**levels >= blocks)
    return levels, next(fan_out for fan_out in count(1) if fan_out**levels >= blocks)


def get_corpus_counts(answers: pa.Table, kind: int) -> np.ndarray:
    """Extract the corpus-wide counts for one kind of key from a block's responses, in ``KeyCounter`` order."""
    matching_responses = answers.filter(answers["kind"].to_numpy() == kind)
    return _decompress_values(matching_responses.sort_by("bucket")["counts"])[0]


def estimate_block_count(texts_df: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed to average ``block_bytes`` of ``text`` each, with at least one per core."""
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text").cast("long") + 16)).first()[0] or 0
    )
    return task_count(texts_df.sparkSession, total_bytes, block_bytes)


class CountedBlocks:
    """Rows of ``doc`` and ``text`` hash-partitioned into ``blocks`` blocks, with keys counted by ``key_counter``.

    No block or bucket sends or receives more than ``max_fan_out`` rows per kind; this limit does not affect the counts.
    Every shuffle uses one partition per ``BLOCKS_PER_TASK`` blocks, even if the session is configured with fewer.
    """

    def __init__(
        self,
        texts_df: DataFrame,
        blocks: int,
        key_counter: KeyCounter,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> None:
        levels, fan_out = plan_exchange(blocks, max_fan_out)

        def build_block_requests(block: pa.Table) -> pa.Table:
            sender = block["block"][0].as_py()
            counts_by_kind = enumerate(key_counter(block))
            return pa.concat_tables(
                _build_requests(sender, kind, *keys_and_counts, fan_out, 1)
                for kind, keys_and_counts in counts_by_kind
            )

        num_partitions = task_count(texts_df.sparkSession, blocks, BLOCKS_PER_TASK)
        # Both passes over the blocks reuse this shuffle.
        self._blocks = repartition_by_keys(
            texts_df.withColumn("block", pmod(xxhash64("doc"), lit(blocks))),
            num_partitions,
            "block",
        )
        self._fan_out = fan_out
        self._levels = [
            _group_by_bucket(
                self._blocks.groupBy("block").applyInArrow(
                    build_block_requests, _REQUEST_SCHEMA
                ),
                num_partitions,
            )
        ]
        for level in range(2, levels + 1):
            self._levels.append(
                _group_by_bucket(
                    _forward_requests(self._levels[-1], fan_out, level), num_partitions
                )
            )

    def totals(self, kind: int) -> Column:
        """Return a scalar subquery with the total ``occurrences`` and number of ``counted_keys`` for one kind."""

        def summarise_bucket(requests: pa.Table) -> pa.Table:
            _, totals, _ = _aggregate_requests(
                requests.filter(requests["kind"].to_numpy() == kind)
            )
            return pa.table(
                {
                    "occurrences": [totals.sum()],
                    "counted_keys": [np.count_nonzero(totals)],
                }
            )

        bucket_totals_df = self._levels[-1].applyInArrow(
            summarise_bucket, "occurrences long, counted_keys long"
        )
        return bucket_totals_df.select(
            struct(*[F.sum(name).alias(name) for name in bucket_totals_df.columns])
        ).scalar()

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        **scalars: Column,
    ) -> DataFrame:
        """Call ``func(block, responses)`` on every block, with ``scalars`` added as columns of the responses."""
        responses = self._levels[-1].applyInArrow(_build_responses, _RESPONSE_SCHEMA)
        for buckets in reversed(self._levels[:-1]):
            routed_df = responses.withColumn(
                "origin", expr(f"bucket DIV {self._fan_out}")
            )
            responses = buckets.cogroup(
                routed_df.groupBy("kind", "origin", "sender")
            ).applyInArrow(_propagate_responses, _RESPONSE_SCHEMA)
        responses = responses.withColumns(scalars).groupBy("sender")
        return (
            self._blocks.groupBy("block").cogroup(responses).applyInArrow(func, schema)
        )
