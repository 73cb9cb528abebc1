"""Compute a Merkle root for a corpus and an inclusion proof for each document.

Each source's documents are the leaves of a Merkle tree, and the roots of those trees (*subroots*) are the leaves of
a top tree. Both are computed by time-forward processing: one priority queue propagates each node's digest to its
parent, and a second, processed in reverse, sends each node the part of the proof above it (its *suffix*). A node
receives messages from at most ``fan_out`` others, so large sources cause no skew. Texts are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from funnelworks.llm.corpus import store
from funnelworks.llm.label_queue import LABEL_COLUMNS, LabelQueue, repartition_and_sort
from funnelworks.llm.sharding import compute_partition_offsets
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.reshape import union_all
from funnelworks.sources.files import join_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# Both limits give about 150 MB per task: a digest message is about 150 bytes, a suffix message several thousand.
_DIGESTS_PER_TASK = 1 << 20
_SUFFIXES_PER_TASK = 1 << 15
_ENTRY_SCHEMA = (
    "doc_id long, source string, leaf string, step int, tree long, index long, slot int"
)
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_RUN_SCHEMA = f"step int, tree long, index long, digests array<string>, subroot string, suffix {_PROOF_TYPE}"
# Proof for the node at ``slot`` in a run of siblings. The root's single-node run has no suffix and adds no level.
_PROOF_EXPR = """
    coalesce(array_prepend(suffix, named_struct(
        'before', array_join(slice(digests, 1, slot), ''),
        'after', array_join(slice(digests, slot + 2, size(digests)), ''))), array())
"""


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of the concatenated fields, each encoded as ``<byte length>:<value>`` or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in length_prefixed]), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, level: sha2(concat(level.before, digest, level.after), 256),
    )


@dataclass(frozen=True)
class _ForestLayout:
    """Layout of the top tree and its ``trees`` source trees, the largest of which has ``widest`` leaves.

    Leaves are at step 0 and each parent is one step above its children. The top tree starts above the tallest
    source tree, so the subroots of shorter trees stay queued until that step.
    """

    fan_out: int
    trees: int
    widest: int

    def _height(self, num_leaves: int) -> int:
        return next(height for height in count() if self.fan_out**height >= num_leaves)

    @property
    def subroot_step(self) -> int:
        return self._height(self.widest)

    @property
    def root_step(self) -> int:
        return self.subroot_step + self._height(self.trees)

    def to_parents(self, nodes: DataFrame) -> DataFrame:
        """Convert nodes, each with its level's ``width``, to messages from ``sender`` to a ``slot`` in the parent."""
        top_position = f"struct({self.subroot_step} AS step, 0L AS tree, tree AS index, {self.trees}L AS width)"
        position = f"if(width = 1 AND step <= {self.subroot_step}, {top_position}, struct(step, tree, index, width))"
        positioned = nodes.withColumns(
            {"sender": struct(*LABEL_COLUMNS), "place": F.expr(position)}
        )
        parent_exprs = {
            "step": "place.step + 1",
            "tree": "place.tree",
            "index": f"place.index DIV {self.fan_out}",
            "slot": f"int(place.index % {self.fan_out})",
            "width": f"(place.width + {self.fan_out - 1}) DIV {self.fan_out}",
        }
        return positioned.withColumns(
            {name: F.expr(expr) for name, expr in parent_exprs.items()}
        ).drop("place")


def _with_global_rank(stored_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a zero-based global ``rank`` to each row. Only the per-partition row counts are gathered centrally."""
    # The low 33 bits of monotonically_increasing_id hold the row number within the partition.
    position_cols = {
        "part": spark_partition_id(),
        "local": monotonically_increasing_id() % (1 << 33),
    }
    ordered = store(
        repartition_and_sort(stored_df, sort_cols, _DIGESTS_PER_TASK).withColumns(
            position_cols
        ),
        "ranked",
    )
    offsets = compute_partition_offsets(ordered, rows=lit(1))
    return ordered.join(broadcast(offsets), "part").selectExpr(
        *stored_df.columns, "rows_before + local AS rank"
    )


def _build_labelled_leaves(
    docs: DataFrame, fields: Sequence[str], fan_out: int
) -> tuple[DataFrame, _ForestLayout]:
    key_cols = [
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
    ]
    digests = store(
        docs.select(*key_cols, leaf_digest(fields).alias("digest")), "leaves"
    )
    # Wrap the source in a struct to make the join key null-safe.
    leaves = _with_global_rank(digests, "source", "doc_id", "digest").withColumn(
        "origin", struct("source")
    )
    sources = store(
        leaves.groupBy("origin").agg(
            F.min("rank").alias("first"), F.count("*").alias("width")
        ),
        "sources",
    )
    trees = store(
        _with_global_rank(sources, "first").withColumnRenamed("rank", "tree"), "trees"
    )
    labelled = join_dimension(leaves, trees, ["origin"], "inner").selectExpr(
        "doc_id",
        "source",
        "digest",
        "0 AS step",
        "tree",
        "rank - first AS index",
        "width",
    )
    return labelled, _ForestLayout(
        fan_out, *sources.agg(F.count("*"), zeroifnull(F.max("width"))).first()
    )


def _propagate_digests_up(
    layout: _ForestLayout, up_queue: LabelQueue, down_queue: LabelQueue
) -> str | None:
    """Propagate digests to parents and return the root, queueing each node's children for the downward pass."""
    for step, messages in up_queue:
        children = sort_array(collect_list(struct("slot", "digest", "sender")))
        nodes = messages.agg(
            F.max("width").alias("width"), children.alias("children")
        ).selectExpr(
            *LABEL_COLUMNS,
            "width",
            "children.digest AS digests",
            "children.sender AS senders",
        )
        nodes = down_queue.push(
            nodes.selectExpr(
                "*", "string(NULL) AS subroot", f"CAST(NULL AS {_PROOF_TYPE}) AS suffix"
            )
        )
        if step > layout.root_step:
            return nodes.first().digests[0]
        digest = sha2(array_join("digests", ""), 256).alias("digest")
        up_queue.push(layout.to_parents(nodes.select(*LABEL_COLUMNS, "width", digest)))
    return None


def _propagate_proofs_down(
    layout: _ForestLayout, down_queue: LabelQueue
) -> list[DataFrame]:
    """Propagate proof suffixes to children and return the leaf suffixes, one per run since siblings share a suffix."""
    runs = []
    for step, messages in down_queue:
        payload_cols = ("digests", "senders", "subroot", "suffix")
        nodes = messages.agg(
            *[any_value(name, True).alias(name) for name in payload_cols]
        )
        if step in (1, layout.subroot_step + 1):
            runs.append(
                store(
                    nodes.where("array_contains(senders.step, 0)").drop("senders"),
                    "runs",
                )
            )
        if step > 1:
            children = nodes.select(
                "digests",
                "subroot",
                "suffix",
                posexplode("senders").alias("slot", "sender"),
            )
            subroot = f"if(sender.step <= {layout.subroot_step}, coalesce(subroot, digests[slot]), NULL) AS subroot"
            down_queue.push(
                children.where("sender.step > 0").selectExpr(
                    "sender.*", subroot, f"{_PROOF_EXPR} AS suffix"
                )
            )
    return runs


@dataclass(frozen=True)
class Manifest:
    """A corpus's Merkle ``root`` over ``fields``, one entry per document, and leaf runs with their proof suffixes."""

    root: str | None
    fields: tuple[str, ...]
    entries: DataFrame
    runs: DataFrame

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        joined = entries.join(self.runs, list(LABEL_COLUMNS))
        subroot = coalesce("subroot", "leaf")
        root = lit(self.root).cast("string")
        with_proofs = joined.withColumns(
            {"subroot": subroot, "root": root, "proof": F.expr(_PROOF_EXPR)}
        )
        return with_proofs.drop(*LABEL_COLUMNS, "slot", "digests", "suffix")

    def proofs(self) -> DataFrame:
        """Return each entry's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one element per level, starting at the leaf. Each holds the concatenated sibling digests
        ``before`` and ``after`` the node.
        """
        return self._with_proofs(self.entries)

    def sources(self) -> DataFrame:
        """Return the ``documents`` count and ``subroot`` per ``source``. A subroot is independent of other sources."""
        first_leaf = F.min(struct(*LABEL_COLUMNS, "slot", "leaf")).alias("first")
        per_source = self.entries.groupBy("source").agg(
            F.count("*").alias("documents"), first_leaf
        )
        with_proofs = self._with_proofs(
            per_source.select("source", "documents", "first.*")
        )
        return with_proofs.select("source", "documents", "subroot")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each ``doc_id`` whose rows differ between two releases, using only their manifests.

        ``gained`` and ``lost`` count the rows added and removed for the id. ``change`` is 'added' for a new id,
        'removed' for a deleted id, and 'altered' otherwise. Duplicate rows are counted individually, and null ids
        are grouped as one id.
        """
        if self.fields != previous.fields:
            raise ValueError(
                "the manifests cover different fields, so no leaf of one can be found in the other"
            )
        combined = union_all(
            self.entries.selectExpr("doc_id", "leaf", "true AS is_new"),
            previous.entries.selectExpr("doc_id", "leaf", "false AS is_new"),
        )
        counts = F.expr("count_if(is_new) AS now"), F.expr(
            "count_if(NOT is_new) AS before"
        )
        per_leaf = combined.groupBy("doc_id", "leaf").agg(*counts)
        per_id = per_leaf.groupBy("doc_id").agg(
            F.expr(
                "CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed' ELSE 'altered' END change"
            ),
            F.expr("sum(greatest(now - before, 0)) AS gained"),
            F.expr("sum(greatest(before - now, 0)) AS lost"),
        )
        return per_id.where("gained + lost > 0")

    def _unlisted(self, leaves: DataFrame) -> DataFrame:
        return join_dimension(
            leaves, self.entries.select("leaf").distinct(), ["leaf"], "left_anti"
        )

    def _leaves(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            leaf_digest(self.fields).alias("leaf"),
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``leaf`` and ``doc_id`` of each row missing from the manifest because it is new or modified."""
        return self._unlisted(self._leaves(docs))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each entry against ``docs``, returning ``proofs`` plus ``folded_root`` and a ``verified`` flag.

        ``folded_root`` is the root recomputed from the entry's matching row: an unchanged row if one exists,
        otherwise the unlisted row with the same id and the smallest leaf digest. It is null if neither exists.
        A single row verifies all of its duplicate entries.
        """
        leaves = store(self._leaves(docs).distinct(), "audited-leaves")
        id_key = struct("doc_id").alias("id")
        altered = store(
            self._unlisted(leaves).groupBy(id_key).agg(F.min("leaf").alias("altered")),
            "altered-leaves",
        )
        entries = join_dimension(
            self.entries, leaves.selectExpr("leaf", "leaf AS intact"), ["leaf"]
        )
        entries = join_dimension(
            entries.select(*self.entries.columns, "intact", id_key), altered, ["id"]
        )
        audited = self._with_proofs(entries).withColumn(
            "folded_root", compute_root_from_proof(coalesce("intact", "altered"))
        )
        return audited.withColumn("verified", F.expr("folded_root <=> root")).drop(
            "id", "intact", "altered"
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so a partial write cannot be loaded."""
        self.entries.write.parquet(join_path(path, "entries"))
        self.runs.write.parquet(join_path(path, "runs"))
        metadata = pa.table(
            {"root": pa.array([self.root], pa.string()), "fields": [self.fields]}
        )
        self.entries.sparkSession.createDataFrame(metadata).write.parquet(
            join_path(path, "root")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        root, fields = spark.read.parquet(join_path(path, "root")).first()
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(join_path(path, "entries"))
        return cls(
            root,
            tuple(fields),
            entries,
            spark.read.schema(_RUN_SCHEMA).parquet(join_path(path, "runs")),
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Build a Merkle manifest from rows with a ``doc_id``, a ``source`` and the ``fields`` to hash.

    Leaves are sorted by id within each source, and subroots bytewise by source, nulls first. Each group of up to
    ``fan_out`` consecutive nodes is reduced to the SHA-256 of their concatenated hex digests until one node remains,
    so a single leaf is its own subroot and a single subroot is the root. Ties on id are broken by leaf digest, and
    each duplicate row gets its own leaf. Null is distinct from every value, including the empty string. An empty
    table has no root. Each text is hashed in the task that reads it, using about three times its size in memory.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    leaves, layout = _build_labelled_leaves(docs, fields, fan_out)
    up_queue = LabelQueue(_DIGESTS_PER_TASK)
    down_queue = LabelQueue(_SUFFIXES_PER_TASK, reverse=True)
    entries = up_queue.push(layout.to_parents(leaves)).selectExpr(
        "doc_id", "source", "digest AS leaf", *LABEL_COLUMNS, "slot"
    )
    root = _propagate_digests_up(layout, up_queue, down_queue)
    runs = _propagate_proofs_down(layout, down_queue) or [
        docs.sparkSession.createDataFrame([], _RUN_SCHEMA)
    ]
    return Manifest(root, tuple(fields), entries, union_all(*runs))
