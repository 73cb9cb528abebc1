"""Catalog ingestion and upsert jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from funnelworks.functions.labels import request_key
from funnelworks.operators.constraints import not_null_rules
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.joins import filter_by_dimension
from funnelworks.plans.catalog.responses import (
    CATALOG_SCHEMA,
    decode_responses,
    movies,
    parse_responses,
    rejects,
)
from funnelworks.sources.files import join_path
from funnelworks.sources.flat_files import append_new_rows, read_csv, read_key_list
from funnelworks.sources.stored import SnapshotTable
from funnelworks.sources.upserts import UpsertTable
from funnelworks.sources.workspace import materialize, create_work_dir


def catalog_table(spark: SparkSession, catalog_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, join_path(catalog_dir, "catalog"), CATALOG_SCHEMA, "movie_name"
    )


def merge_movies(
    batch: DataFrame, catalog_dir: str, keep_newer: bool = False
) -> DataFrame:
    """Upsert a batch into the catalog by title, and return its titles with their ``effect`` and ``previous`` row.

    Only changed rows are written, and only if the unique-title and not-null checks pass. With ``keep_newer``,
    a response with a lower ``seq`` does not overwrite the stored row. A catalog stored as a snapshot is migrated
    on the first merge.
    """
    table = catalog_table(batch.sparkSession, catalog_dir)
    snapshot = SnapshotTable(batch.sparkSession, table.path, CATALOG_SCHEMA)
    if not table.versions() and snapshot.versions():
        table.append(snapshot.read())
    return table.merge(
        batch, ["seq"], keep_newer, not_null_rules(snapshot.schema.names)
    )


def read_catalog_with_effects(merged: DataFrame, catalog_dir: str) -> DataFrame:
    """Read the full catalog with each title's ``effect`` from the merge result, defaulting to 'kept'."""
    catalog = catalog_table(merged.sparkSession, catalog_dir).read()
    return catalog.join(
        merged.select("movie_name", "effect"), "movie_name", "left"
    ).fillna("kept", "effect")


def changed_movies(merged: DataFrame) -> DataFrame:
    """Return titles whose release date or rating was set or changed by a merge, with old and new values."""
    value_cols = ("release_date", "movie_rating")
    has_changed = " OR ".join(
        f"NOT (previous.{name} <=> {name})" for name in value_cols
    )
    diff_exprs = [
        expr
        for name in value_cols
        for expr in (f"previous.{name} AS previous_{name}", name)
    ]
    return merged.where(has_changed).selectExpr(
        "movie_name", "effect", *diff_exprs, "seq"
    )


def merge_lookups(feed: DataFrame, catalog_dir: str) -> DataFrame:
    """Run ``merge_movies`` on all valid responses in the feed, without filtering by the title lists."""
    return merge_movies(
        materialize(movies(decode_responses(feed)), "movies"), catalog_dir
    )


def unpack_key_files(feed: DataFrame) -> str:
    """Write the feed's title lists as text files in a working directory, and return its path."""
    lists_dir = join_path(create_work_dir(feed.sparkSession, "titles"), "lists")
    title_lists = filter_not_null(feed.where("kind = 'keys'"), "body")
    # Prepend a blank line so that a leading byte-order mark in the body is not read as the file's BOM.
    title_lists.select(concat(lit("\n"), "body")).write.text(lists_dir)
    return lists_dir


def ingest_catalog(key_files: str, feed: DataFrame, catalog_dir: str) -> DataFrame:
    """Load the responses for the titles listed in ``key_files``, and return the stored catalog.

    Rows are keyed by the response title, which may differ from the requested title. The row with the highest
    ``seq`` is kept regardless of load order. Invalid responses are appended once each to the ``rejects`` table.
    """
    spark = feed.sparkSession
    requested_keys = read_key_list(spark, key_files).select(
        request_key("key").alias("request_key")
    )
    responses = materialize(
        filter_by_dimension(parse_responses(feed), requested_keys, ["request_key"]),
        "responses",
    )
    append_new_rows(rejects(responses), join_path(catalog_dir, "rejects"), "seq")
    merge_movies(movies(responses), catalog_dir, keep_newer=True)
    return catalog_table(spark, catalog_dir).read()


def load_staged_movies(
    spark: SparkSession, staging_dir: str, table_dir: str
) -> DataFrame:
    """Append staged CSV rows to a table and return it, skipping rows whose ``seq`` is already loaded."""
    return append_new_rows(
        read_csv(spark, staging_dir, CATALOG_SCHEMA), table_dir, "seq"
    )
