"""Read and write a tokenized corpus as compressed files in document order.

The files are Parquet, so they work on any storage that Spark can commit to. Each row is a *frame* of whole
documents: their ids and lengths, and their token ids as range-coded blocks, each with a CRC-32 of the decoded ids.
``part`` and ``part_offset`` locate a frame in the token stream. A manifest, written last, is used to validate all
frame metadata but does not cover the block payloads.
"""

import json
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from funnelworks.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from funnelworks.llm.corpus import session_settings, task_count, text_or_empty
from funnelworks.llm.range_coder import (
    BLOCK_IDS,
    Workspace,
    decode_blocks,
    encode_blocks,
)
from funnelworks.llm.segments import RUN_BYTES, SegmentEncoder
from funnelworks.llm.sharding import compute_partition_offsets, text_size
from funnelworks.sources.files import join_path, glob_paths

PART_BYTES = 72 << 20
MANIFEST = "_manifest"
FRAME_SCHEMA = """
    part long, part_offset long, n_ids long, vocabulary long, doc_ids array<long>, lengths array<long>,
    checksums array<long>, blocks array<binary>
"""

# Blocks are coded in vectorized batches. Each needs about 60 KB to write (excluding the tokenizer) and 40 KB to read.
_BLOCKS_PER_WRITE = 2048
_BLOCKS_PER_READ = 4096
# Frames are large and already compressed, so check the row group size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Byte-level BPE maps visible Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
# This byte never occurs in UTF-8, and so in no BPE merge, making it a safe word delimiter within a tokenizer call.
_SEPARATOR = "\xff"
_WORDS_PER_CALL = 32


class CorruptBlockError(ValueError):
    """Raised when a decoded block does not match its checksum."""


class CorruptFolderError(ValueError):
    """Raised when a token directory is incomplete or its files do not match the manifest."""


def _read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition and validate that it encodes text segments independently."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    has_added_words = any(not token["special"] for token in config["added_tokens"])
    is_separator_safe = [
        token for token in config["model"]["vocab"] if _SEPARATOR in token
    ] == [_SEPARATOR]
    if (
        config["normalizer"]
        or has_added_words
        or not is_separator_safe
        or expected.items() - pre_tokenizer.items()
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return packed token ids for pre-split words, bypassing the pre-tokenizer and batching many words per call."""
    model = Tokenizer(tokenizer.model)
    data, offsets = get_bytes_and_offsets(words)
    text = (
        _BYTE_CHARACTERS[np.insert(data, offsets[1:], ord(_SEPARATOR))]
        .tobytes()
        .decode("utf-16-le")
    )
    splits = [*(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL], len(text)]
    encodings = (
        model.encode_batch_fast([text[a:b]], add_special_tokens=False)[0]
        for a, b in pairwise(splits)
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    separator_idx = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
    return to_binary_array(
        np.delete(ids, separator_idx),
        np.append(0, separator_idx - np.arange(len(separator_idx))),
    )


def _tokenize_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [array("i", encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )


def _batch_frames(frames: Iterable[dict], target_blocks: int) -> Iterator[list[dict]]:
    """Group consecutive frames into batches of about ``target_blocks`` blocks."""
    batch, num_blocks = [], 0
    for frame in frames:
        batch.append(frame)
        num_blocks += len(frame["blocks"])
        if num_blocks >= target_blocks:
            yield batch
            batch, num_blocks = [], 0
    if batch:
        yield batch


def _build_raw_frames(
    tokenizer: Tokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Tokenize one partition into frames whose blocks are uncompressed arrays of token ids."""
    encoder = SegmentEncoder(
        partial(_tokenize_words, tokenizer), partial(_tokenize_texts, tokenizer)
    )
    vocab_size = max(tokenizer.get_vocab_size(), end_id + 1)
    part_offset = 0
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for ids, offsets in encoder.encode(batch["text"]):
            ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
            blocks = [
                ids[start : start + BLOCK_IDS]
                for start in range(0, len(ids), BLOCK_IDS)
            ]
            yield {
                "part": TaskContext.get().partitionId(),
                "part_offset": part_offset,
                "n_ids": len(ids),
                "vocabulary": vocab_size,
                "doc_ids": list(islice(doc_ids, len(offsets) - 1)),
                "lengths": np.diff(offsets) + 1,
                "checksums": [zlib.crc32(block) for block in blocks],
                "blocks": blocks,
            }
            part_offset += len(ids)


def _encode_frames(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    workspace = Workspace()
    for frames in _batch_frames(
        _build_raw_frames(tokenizer, end_id, batches), _BLOCKS_PER_WRITE
    ):
        blocks = [block for frame in frames for block in frame["blocks"]]
        payloads = iter(encode_blocks(blocks, frames[0]["vocabulary"], workspace))
        for frame in frames:
            frame["blocks"] = list(islice(payloads, len(frame["blocks"])))
            columns = {name: [value] for name, value in frame.items()}
            yield pa.record_batch(
                columns
                | {"doc_ids": pa.array(columns["doc_ids"], pa.list_(pa.int64()))}
            )


def _decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoded_frames = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    workspace = Workspace()
    for frames in _batch_frames(encoded_frames, _BLOCKS_PER_READ):
        payloads = [block for frame in frames for block in frame["blocks"]]
        decoded = decode_blocks(payloads, frames[0]["vocabulary"], workspace)
        cursor = 0
        for frame in frames:
            ids = (
                decoded[cursor : cursor + len(frame["blocks"])]
                .astype("<u4", order="C")
                .ravel()[: frame["n_ids"]]
            )
            cursor += len(frame["blocks"])
            for block_idx, checksum in enumerate(frame["checksums"]):
                if (
                    zlib.crc32(ids[block_idx * BLOCK_IDS : (block_idx + 1) * BLOCK_IDS])
                    != checksum
                ):
                    raise CorruptBlockError(
                        f"the block at token {frame['start'] + block_idx * BLOCK_IDS} is damaged"
                    )
            offsets = lengths_to_offsets(frame["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": frame["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )


def _compute_part_totals(frames_df: DataFrame) -> DataFrame:
    """Compute each partition's frame count, token count and checksum of all columns except ``blocks``."""
    metadata = to_json(struct(*frames_df.drop("blocks").columns))
    totals = (
        count("*").alias("frames"),
        F.sum("n_ids").alias("n_ids"),
        F.sum(crc32(metadata)).alias("checksum"),
    )
    return frames_df.groupBy("part").agg(*totals)


def _load_validated_manifest(frames_df: DataFrame, path: str) -> DataFrame:
    spark = frames_df.sparkSession
    actual_df = _compute_part_totals(frames_df)
    if not (files := glob_paths(spark, path, f"{MANIFEST}/*.parquet")):
        raise CorruptFolderError(f"{path} has no manifest, so its write did not finish")
    manifest_df = spark.read.schema(actual_df.schema).parquet(*files)
    if (
        mismatch := actual_df.union(manifest_df)
        .groupBy(*actual_df.columns)
        .count()
        .where("count != 2")
        .first()
    ):
        raise CorruptFolderError(
            f"a file of part {mismatch.part} in {path} is missing, repeated or altered"
        )
    return manifest_df


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int = 0,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize each document in full, append ``end_id`` and write the ids to a new directory in ``doc_id`` order.

    ``tokenizer_file`` must define a byte-level BPE for the ``tokenizers`` library. Special token strings in the
    input are treated as ordinary text, and invalid UTF-8 is replaced with U+FFFD. Null or empty text produces only
    ``end_id``. Null document ids sort first, and rows with duplicate ids are all written, ordered by text hash.
    Empty input produces a directory with no frames.

    Runs one task per ``part_bytes`` of text, and at least one per core. A task rolls over to a new file after that
    much text, counted in 1 MB frames that can each overrun by at most their last document. Longer documents are
    not split, and tokenizing one takes about 30 times its size in memory.
    """
    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    spark = docs.sparkSession
    num_partitions = task_count(
        spark, texts_df.agg(zeroifnull(F.sum(text_size()))).first()[0], part_bytes
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    frames_df = sorted_df.mapInArrow(
        partial(_encode_frames, _read_tokenizer(tokenizer_file), end_id), FRAME_SCHEMA
    )
    with session_settings(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": min(RUN_BYTES, part_bytes)},
    ):
        frames_df.write.options(
            **_PARQUET_OPTIONS, maxRecordsPerFile=max(part_bytes // CHUNK_BYTES, 1)
        ).parquet(path)
    # Write the manifest (one row per partition) as a single file so that it is committed atomically.
    _compute_part_totals(spark.read.schema(FRAME_SCHEMA).parquet(path)).repartition(
        1
    ).write.parquet(join_path(path, MANIFEST))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    Raises ``CorruptFolderError`` eagerly if the files do not match the manifest. A block checksum mismatch fails
    the job with ``CorruptBlockError``.
    """
    frames_df = spark.read.schema(FRAME_SCHEMA).parquet(path)
    offsets_df = compute_partition_offsets(
        _load_validated_manifest(frames_df, path), ids=col("n_ids")
    )
    joined_df = frames_df.join(broadcast(offsets_df), "part").withColumn(
        "start", expr("ids_before + part_offset")
    )
    return joined_df.mapInArrow(
        _decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )
