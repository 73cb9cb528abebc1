"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (``name``). Adjacent
ids are paired and assigned new ids in the same way, level by level, until each text has a single id. Ids come from
byte comparison rather than hash equality, so two texts end with the same level and id if and only if they are equal.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from funnelworks.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_row_chunks,
    spans,
)
from funnelworks.llm.corpus import (
    KEY_TYPE,
    ROW_BYTES,
    TASK_BYTES,
    estimate_corpus_bytes,
    keep_documents,
    select_keyed_texts,
    repartition_by_keys,
    store,
    task_count,
)
from funnelworks.operators.joins import join_dimension

BLOCK_BYTES = 4096

_SYMBOL_IDS_PER_PARTITION = 1 << 40


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of each lowercased text. ``length`` is the block count; an empty text has one block."""
    for rows in iter_row_chunks(batches):
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(rows["text"]))
        block_counts = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
        doc_indices = np.repeat(np.arange(len(rows)), block_counts)
        positions = spans(np.zeros_like(block_counts), block_counts)
        digests = pa.array(
            [
                hashlib.sha256(data[start:end]).digest()
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "doc": rows["doc"].take(doc_indices),
                "position": positions,
                "length": block_counts[doc_indices],
                "sha256": digests.take(pa.array(doc_indices, mask=positions > 0)),
                "symbol": to_binary_array(
                    data,
                    np.append(
                        offsets[doc_indices] + positions * block_bytes, len(data)
                    ),
                ),
            }
        )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal symbols in a sorted partition.

    Symbols with the partition's first or last hash (``lot``) may also occur in adjacent partitions. Each of these
    boundary symbols is emitted in an extra row, in the ``edge`` column.
    """
    last_id = TaskContext.get().partitionId() * _SYMBOL_IDS_PER_PARTITION
    last_symbol, first_hash, boundary_rows = None, None, []
    for batch in filter(len, batches):
        symbols, hashes = batch["symbol"], batch["lot"].to_numpy()
        differs = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(symbols[0].as_py() != last_symbol, differs)
        run_ids = last_id + np.cumsum(is_run_start)
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_indices = np.flatnonzero(
            is_run_start & ((hashes == first_hash) | (hashes == hashes[-1]))
        )
        boundary_rows = [
            row for row in boundary_rows if row["lot"] in (first_hash, hashes[-1])
        ]
        boundary_rows += [
            {"lot": hashes[i], "name": run_ids[i], "edge": symbols[i].as_py()}
            for i in boundary_indices
        ]
        last_id = run_ids[-1]
        last_symbol = symbols[-1].as_py()
        output_batch = pa.record_batch(
            {
                "place": batch["place"],
                "name": run_ids,
                "edge": pa.nulls(len(batch), pa.binary()),
            }
        )
        yield output_batch
    if boundary_rows:
        yield pa.RecordBatch.from_pylist(boundary_rows, output_batch.schema)


def assign_symbol_ids(symbols: DataFrame, tasks: int = 1) -> DataFrame:
    """Replace the binary ``symbol`` at each ``doc`` and ``position`` with an id (``name``) unique to that value.

    Rows are sorted by hash and then by bytes. They are range-partitioned by hash, document and position, which keeps
    the sampled rows narrow and spreads a skewed symbol over as many partitions as it needs. Each partition assigns
    its own ids, which are then reconciled using the boundary rows, about two per partition.
    """
    passthrough_cols = [name for name in symbols.columns if name != "symbol"]
    sorted_symbols = (
        repartition_by_keys(
            symbols.withColumn("lot", xxhash64("symbol")),
            tasks,
            "lot",
            "doc",
            "position",
            by_range=True,
        )
        .sortWithinPartitions("lot", "symbol")
        .select("lot", "symbol", struct(*passthrough_cols).alias("place"))
    )
    schema = f"place {sorted_symbols.schema['place'].dataType.simpleString()}, name long, edge binary"
    run_ids = store(sorted_symbols.mapInArrow(_assign_run_ids, schema), "names")
    canonical_id = F.min("name").over(Window.partitionBy("edge"))
    id_mapping = run_ids.where("edge IS NOT NULL").select(
        "name", canonical_id.alias("first_name")
    )
    return (
        run_ids.where("edge IS NULL")
        .join(broadcast(id_mapping), "name", "left")
        .select("place.*", coalesce("first_name", "name").alias("name"))
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Build the next level's symbols by pairing adjacent ids, padding an unpaired last id with -1."""
    left, right = (f"max(if(position % 2 = {parity}, name, -1))" for parity in (0, 1))
    return (
        names.where("length > 1")
        .groupBy("doc", "length", expr("position DIV 2").alias("pair"))
        .agg(expr(f"CAST(concat({left}, ':', {right}) AS binary)").alias("symbol"))
        .selectExpr("doc", "pair AS position", "(length + 1) DIV 2 AS length", "symbol")
    )


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Group the texts that are equal after ASCII lowercasing.

    Returns each row's ``doc`` key and ``doc_id``, the largest id in its group as ``keep_id``, ``group_size``,
    ``kept`` and the ``text_sha256`` of the lowercased text. Null and empty texts form one group. Exactly one
    row per group is kept, even if that row is duplicated or all ids are null. The texts are shuffled once, and a
    text of n blocks goes through log2(n) further levels, each half the size of the previous one. Each level is
    sorted using one partition per ``task_bytes``.
    """
    schema = f"doc {KEY_TYPE}, position long, length long, sha256 binary, symbol binary"
    texts = select_keyed_texts(docs)
    get_task_count = partial(task_count, docs.sparkSession, per_task=task_bytes)
    levels = [
        assign_symbol_ids(
            texts.mapInArrow(partial(_split_into_blocks, block_bytes), schema),
            get_task_count(estimate_corpus_bytes(texts)),
        )
    ]
    max_blocks, num_pending_blocks = (
        levels[0].selectExpr("coalesce(max(length), 1)", "count_if(length > 1)").first()
    )
    for level in range((max_blocks - 1).bit_length()):
        levels.append(
            assign_symbol_ids(
                _pair_adjacent_ids(levels[-1]),
                get_task_count(ROW_BYTES * num_pending_blocks >> level),
            )
        )

    final_ids_by_level = [
        symbol_ids.where("length = 1").select("doc", lit(level).alias("level"), "name")
        for level, symbol_ids in enumerate(levels)
    ]
    content_ids = (
        reduce(DataFrame.unionByName, final_ids_by_level).repartition("doc").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    rows = (
        levels[0]
        .where("position = 0")
        .select("doc", "sha256", row_number.alias("copy"))
        .join(content_ids, "doc")
    )
    rows = store(rows, "identities")
    groups = rows.groupBy("level", "name").agg(
        F.max("doc").alias("keeper"), count("*").alias("group_size")
    )
    return join_dimension(rows, groups, ["level", "name"], "inner").selectExpr(
        "doc",
        "doc.id AS doc_id",
        "keeper.id AS keep_id",
        "group_size",
        "doc = keeper AND copy = 1 AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, preserving all columns."""
    return keep_documents(docs, find_exact_duplicates(docs, block_bytes).where("kept"))
