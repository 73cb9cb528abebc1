"""Helpers for keying and filtering documents and materializing intermediate results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from funnelworks.sources.workspace import materialize

KEY_TYPE = "struct<id: bigint, version: bigint>"
TASK_BYTES = 128 << 20
# Approximate size of a shuffled row, excluding its text.
ROW_BYTES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_key() -> Column:
    """Build a join key from a row's id and a hash of its text.

    Unlike a row number, the key is stable across task retries. Unlike the id alone, it matches in joins when the
    id is null and distinguishes different texts with the same id. The hash is null for null or empty text. This
    gives the key exactly the type it has in a stored table, so joining the two needs no cast or extra shuffle.
    """
    version = when(col("text") != "", xxhash64("text"))
    return struct(col("doc_id").cast("long").alias("id"), version.alias("version"))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key as ``doc``, the ``text`` (empty if null) and any extra columns."""
    return docs.select(
        document_key().alias("doc"), text_or_empty().alias("text"), *extra_cols
    )


def _select_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def keep_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in the report's ``doc`` column, deduplicated by key.

    Spark partially deduplicates before the shuffle. An inner join then avoids the second shuffle a semi join needs.
    """
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    deduplicated = (
        _select_keyed_rows(docs).withColumn("copy", row_number).where("copy = 1")
    )
    return deduplicated.join(report.select("doc").distinct(), "doc").select("row.*")


def drop_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the report's ``doc`` column."""
    return (
        _select_keyed_rows(docs)
        .join(report.select("doc"), "doc", "left_anti")
        .select("row.*")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for jobs run inside the block, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as jobs inside the block finish, since the files can be as large as the corpus."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and delete its shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


def task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the number of tasks for ``amount`` rows or bytes at ``per_task`` each, with at least one per core."""
    return max(-(-amount // per_task), spark.sparkContext.defaultParallelism)


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the shuffle size of the rows in bytes, including the ``text`` column if present."""
    text_bytes = octet_length(text_or_empty()) if "text" in docs.columns else lit(0)
    return docs.agg(F.sum(text_bytes.cast("long") + ROW_BYTES)).first()[0] or 0


def repartition_by_keys(
    rows: DataFrame, min_partitions: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys``, using ``min_partitions`` if the session's shuffle partition count is lower.

    Otherwise the count is left unspecified, so adaptive query execution can still coalesce small partitions.
    """
    repartition = rows.repartitionByRange if by_range else rows.repartition
    has_enough_partitions = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        >= min_partitions
    )
    return (
        repartition(*keys)
        if has_enough_partitions
        else repartition(min_partitions, *keys)
    )
