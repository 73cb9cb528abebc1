"""Text, CSV and JSON file I/O, and idempotent appends to plain Parquet tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from funnelworks.sources.files import join_path, glob_paths

# RFC 4180 quoting; values are never trimmed or otherwise altered.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``key`` per non-empty line of text. Lines end with LF, CR or CRLF and are not trimmed."""
    return spark.read.text(path).where("value != ''").withColumnRenamed("value", "key")


def stage_csv(df: DataFrame, staging_dir: str) -> str:
    """Export ``df`` as CSV to a new directory under ``staging_dir`` and return its path."""
    export_dir = join_path(staging_dir, f"export-{uuid4().hex}")
    df.write.options(**_CSV_DIALECT).csv(export_dir)
    return export_dir


def read_csv(
    spark: SparkSession, directory: str, schema: StructType | str
) -> DataFrame:
    """Read staged CSV files exactly as written, failing fast on rows that do not match the schema."""
    # With a null marker that occurs in no file, an unquoted empty field is null and a quoted one is an empty string.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )
    return reader.option("enforceSchema", False).schema(schema).csv(directory)


def write_outbox(payloads: DataFrame, column: str, outbox_dir: str) -> str:
    """Write payloads not already in the outbox to a new subdirectory as JSON Lines and return its path.

    The write is idempotent: a rerun adds no duplicates, and retrying an interrupted job adds only missing payloads.
    """
    new_payloads = payloads.select(col(column).alias("value"))
    if existing_dirs := glob_paths(payloads.sparkSession, outbox_dir, "messages-*"):
        new_payloads = new_payloads.join(
            payloads.sparkSession.read.text(existing_dirs), "value", "left_anti"
        )
    batch_dir = join_path(outbox_dir, f"messages-{uuid4().hex}")
    new_payloads.write.text(batch_dir)
    return batch_dir


def append_new_rows(
    df: DataFrame, table_dir: str, key: str, partition: str | None = None
) -> DataFrame:
    """Append the rows whose key is not yet in a Parquet table, and return the table.

    The append is idempotent, and retrying an interrupted load adds only the missing rows. If given, ``partition``
    must be determined by the key, and only existing partitions within the input's range are scanned.
    """
    spark = df.sparkSession
    partition_cols = [partition] if partition else []
    new_rows = df
    if glob_paths(spark, table_dir, "[^_.]*"):
        existing = spark.read.schema(df.schema).parquet(table_dir)
        if partition:
            min_partition, max_partition = df.agg(
                F.min(partition), F.max(partition)
            ).first()
            existing = existing.where(
                col(partition).between(min_partition, max_partition) | isnull(partition)
            )
        new_rows = df.join(existing.select(key), key, "left_anti").select(*df.columns)
    if partition:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        new_rows = new_rows.hint("rebalance", partition)
    new_rows.write.mode("append").partitionBy(*partition_cols).parquet(table_dir)
    return spark.read.schema(df.schema).parquet(table_dir).select(*df.columns)
