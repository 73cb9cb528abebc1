"""Catalog jobs over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.filters import split_by_date
from funnelworks.plans.catalog import loading, responses
from funnelworks.reporting_calendar import LOAD_CUTOVER
from funnelworks.sources.files import join_path
from funnelworks.sources.flat_files import read_key_list, stage_csv
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir


def _merge_in_two_batches(
    spark: SparkSession, data_dir: str, output_dir: str, cutover: date
) -> DataFrame:
    initial_batch, incremental_batch = split_by_date(
        Tables(spark, data_dir).catalog_feed, "landed_at", cutover
    )
    loading.merge_lookups(initial_batch, output_dir)
    return loading.merge_lookups(incremental_batch, output_dir)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lookup response into a typed movie record or a failure reason."""
    return responses.parse_responses(Tables(spark, data_dir).catalog_feed)


def ingest_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_files: str | None = None,
) -> DataFrame:
    """Upsert responses for the listed titles into the catalog, using the feed's title lists by default."""
    feed = Tables(spark, data_dir).catalog_feed
    key_files = key_files or loading.unpack_key_files(feed)
    return loading.ingest_catalog(
        key_files, feed, output_dir or create_work_dir(spark, "catalog")
    )


def pending_lookups(
    spark: SparkSession, data_dir: str, key_files: str | None = None
) -> DataFrame:
    """Return the listed titles that still need a lookup because they have no valid response."""
    feed = Tables(spark, data_dir).catalog_feed
    titles = read_key_list(spark, key_files or loading.unpack_key_files(feed))
    return responses.pending_lookups(titles, responses.parse_responses(feed))


def upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = LOAD_CUTOVER,
) -> DataFrame:
    """Load lookups that landed before the cutover, upsert the rest, and return each title with its merge effect."""
    output_dir = output_dir or create_work_dir(spark, "catalog")
    merged = _merge_in_two_batches(spark, data_dir, output_dir, cutover)
    return loading.read_catalog_with_effects(merged, output_dir).drop("seq")


def catalog_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = LOAD_CUTOVER,
) -> DataFrame:
    """Load the catalog as ``upsert_catalog`` does, and return only the second batch's date and rating changes."""
    output_dir = output_dir or create_work_dir(spark, "catalog")
    return loading.changed_movies(
        _merge_in_two_batches(spark, data_dir, output_dir, cutover)
    )


def stage_and_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the valid responses as CSV files and bulk-load them into a table."""
    output_dir = output_dir or create_work_dir(spark, "bulk-load")
    staging_dir = stage_csv(
        responses.movies(parse_responses(spark, data_dir)),
        join_path(output_dir, "staging"),
    )
    loaded = loading.load_staged_movies(
        spark, staging_dir, join_path(output_dir, "loaded_movies")
    )
    return loaded.select("seq", *responses.MOVIE_COLUMNS)
