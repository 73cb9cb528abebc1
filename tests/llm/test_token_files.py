"""Lossless round-trip tests for the range coder and token files."""

import random
import shutil
import zlib
from bisect import bisect_left, bisect_right
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, reverse
from tokenizers import Tokenizer

from funnelworks.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from funnelworks.llm.range_coder import (
    BLOCK_IDS,
    MAX_VOCABULARY,
    Workspace,
    decode_blocks,
    encode_blocks,
)
from funnelworks.llm.token_files import (
    MANIFEST,
    CorruptFolderError,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.llm.test_byte_bpe import EDGE_CASE_CHARS


def make_sample_blocks(vocab_size):
    rng = np.random.default_rng(0)
    token_pool = rng.integers(0, vocab_size, 16)
    order2_indices = [0, 1]
    while len(order2_indices) < BLOCK_IDS:
        order2_indices.append((order2_indices[-1] + 11 * order2_indices[-2]) % 13)
    return {
        "noise": rng.integers(0, vocab_size, BLOCK_IDS),
        "order 0": rng.choice(token_pool, BLOCK_IDS),
        "order 1": (rng.choice(token_pool, (BLOCK_IDS // 2, 1)) + [0, 1]).ravel()
        % vocab_size,
        "order 2": token_pool[order2_indices],
        "highest id": np.full(BLOCK_IDS, vocab_size - 1),
        "surprise": np.append(np.zeros(BLOCK_IDS - 1, int), vocab_size - 1),
        "short": token_pool[:3],
    }


@pytest.mark.parametrize("vocabulary", [1, 50_257, MAX_VOCABULARY])
def test_blocks_round_trip_regardless_of_batching(vocabulary):
    blocks = list(make_sample_blocks(vocabulary).values())
    payloads = encode_blocks(blocks, vocabulary, workspace := Workspace())
    assert encode_blocks(blocks[2:3], vocabulary, workspace) == payloads[2:3]
    for block, decoded in zip(
        blocks[::-1], decode_blocks(payloads[::-1], vocabulary, workspace), strict=True
    ):
        assert np.array_equal(decoded[: len(block)], block)


def reference_encode(ids, vocab_size):
    """Range-encode one token ID at a time, keeping the interval's lower bound as an arbitrary-precision integer."""
    radix = 1 << 32
    low = 0
    width = (1 << 64) - 1
    num_words = 2
    contexts, weights = [0, 0], [vocab_size // 8] * 2
    for position, token in enumerate(ids):
        if position in (0, 64, 256, 512, 1024, 2048):
            sorted_prefix = sorted(ids[:position])
            predictions = [{}, {}]
            base_total = vocab_size + 64 * position
        left = bisect_left(sorted_prefix, token)
        right = bisect_right(sorted_prefix, token)
        base_start, size = (
            (vocab_size + 64 * left, 64 * (right - left))
            if left < right
            else (token, 1)
        )
        start, total = base_start, base_total
        for order, context in enumerate(contexts):
            slot, fingerprint = context >> 22, context % 2048
            stored_fingerprint, predicted = predictions[order].get(slot, (None, None))
            predictions[order][slot] = fingerprint, base_start
            if stored_fingerprint == fingerprint:
                total += weights[order]
                start += weights[order] * (predicted < base_start)
                size += weights[order] * (predicted == base_start)
                weights[order] += (
                    base_total // 64
                    if predicted == base_start
                    else -(weights[order] // 64)
                )
        contexts = [
            token * 0x9E3779B1 % radix,
            (contexts[0] + token) * 0x85EBCA6B % radix,
        ]
        low = low + width // total * start
        width = width // total * size
        if width < radix:
            low = low * radix
            width = width * radix
            num_words = num_words + 1
    return np.frombuffer(low.to_bytes(4 * num_words), ">u4").astype("<u4").tobytes()


def test_encoded_bytes_match_reference_encoder():
    blocks = [
        np.pad(block, (0, BLOCK_IDS - len(block)))
        for block in make_sample_blocks(50_257).values()
    ]
    assert encode_blocks(blocks, 50_257) == [
        reference_encode(block.tolist(), 50_257) for block in blocks
    ]


def test_each_model_order_improves_compression():
    blocks = make_sample_blocks(50_257)
    payloads = encode_blocks([*blocks.values()], 50_257)
    bits_per_token = {
        name: 8 * len(payload) / BLOCK_IDS for name, payload in zip(blocks, payloads)
    }
    assert bits_per_token["order 0"] < 5.5
    assert bits_per_token["order 1"] < 5
    assert bits_per_token["order 2"] < 2.5


def test_encoding_is_stable_for_backward_compatibility():
    blocks = [
        np.arange(BLOCK_IDS) ** 2 % period % 50_257 for period in (97, 1009, 1_000_003)
    ]
    assert [zlib.crc32(payload) for payload in encode_blocks(blocks, 50_257)] == [
        2655553174,
        980005325,
        1191992042,
    ]


@pytest.mark.parametrize("vocabulary", [1, 256, 65_536, MAX_VOCABULARY])
def test_arbitrary_bytes_decode_to_in_vocabulary_ids(vocabulary):
    # These payloads are synthetic, not encoder output.
    decoded = decode_blocks(
        [b"", b"\xff" * 9001, random.Random(0).randbytes(5000)], vocabulary
    )
    assert 0 <= decoded.min() <= decoded.max() < vocabulary


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        encode_blocks([np.array([5])], 5)


def test_files_contain_tokenizer_ids_in_document_order(
    spark, many_partitions, tmp_path
):
    rng = random.Random(3)
    rows = [
        (
            n * 37 % 300,
            generate_text(n, n) + "".join(rng.choices(EDGE_CASE_CHARS, k=40)),
        )
        for n in range(300)
    ] + make_edge_case_rows()
    write_token_files(
        documents(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILE),
        str(tmp_path / "tokens"),
    )
    stored = (
        read_token_files(spark, str(tmp_path / "tokens"))
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    ids = [np.frombuffer(packed, "<u4").tolist() for packed in stored["ids"]]
    assert sorted(zip(stored["doc_id"], ids), key=str) == sorted(expected, key=str)
    assert stored["doc_id"] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert stored["n_tokens"] == [len(document) for document in ids]
    assert stored["start"] == list(accumulate(stored["n_tokens"][:-1], initial=0))


def test_detects_corrupt_block(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, generate_text(1, 4000))]),
        resolve_tokenizer_path(TOKENIZER_FILE),
        str(tmp_path / "good"),
    )
    # Simulate corruption by overwriting two bytes of every block.
    corrupt_blocks = expr(
        "transform(blocks, block -> overlay(block PLACING X'55AA' FROM 40))"
    )
    spark.read.parquet(str(tmp_path / "good")).withColumn(
        "blocks", corrupt_blocks
    ).write.parquet(str(tmp_path / "bad"))
    shutil.copytree(tmp_path / "good" / MANIFEST, tmp_path / "bad" / MANIFEST)
    with pytest.raises(PythonException, match="block at token 0 is damaged"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


@pytest.fixture(scope="module")
def small_files(spark, tmp_path_factory):
    """Write about 0.5 MB of text, skewed toward the last few documents, as token files with a 40 KB part size."""
    folder = tmp_path_factory.mktemp("small-files") / "tokens"
    rows = [(n, generate_text(n, 1500 if n >= 360 else 30)) for n in range(400)]
    write_token_files(
        documents(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILE),
        str(folder),
        part_bytes=40_000,
    )
    return folder


def test_part_bytes_limits_file_size_with_skewed_text_lengths(spark, small_files):
    sizes = [file.stat().st_size for file in small_files.glob("*.parquet")]
    assert len(sizes) > 12 and max(sizes) < 40_000
    assert sorted(
        row.doc_id for row in read_token_files(spark, str(small_files)).collect()
    ) == list(range(400))


# All of these corruption cases are synthetic.
@pytest.mark.parametrize(
    "damage", ["missing file", "repeated file", "no manifest", "lengths", "doc_ids"]
)
def test_rejects_corrupt_folder(spark, small_files, tmp_path, damage):
    part_file = min(small_files.glob("*.parquet"))
    corrupt_dir = tmp_path / "copy"
    if damage in ("lengths", "doc_ids"):
        spark.read.parquet(str(small_files)).withColumn(
            damage, reverse(damage)
        ).write.parquet(str(corrupt_dir))
        shutil.copytree(small_files / MANIFEST, corrupt_dir / MANIFEST)
    elif damage == "repeated file":
        shutil.copy(
            part_file, shutil.copytree(small_files, corrupt_dir) / "again.parquet"
        )
    else:
        excluded_name = MANIFEST if damage == "no manifest" else part_file.name
        shutil.copytree(
            small_files, corrupt_dir, ignore=shutil.ignore_patterns(excluded_name)
        )
    with pytest.raises(CorruptFolderError):
        read_token_files(spark, str(corrupt_dir))


def test_handles_empty_table_and_rejects_non_byte_level_tokenizer(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        resolve_tokenizer_path(TOKENIZER_FILE),
        str(tmp_path / "tokens"),
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            documents(spark, []),
            resolve_tokenizer_path("word_bpe_49k.json"),
            str(tmp_path / "other"),
        )
