"""Test upserts into a stored table for correctness and low read and write amplification."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from funnelworks import read_result
from funnelworks.plans.catalog import loading
from funnelworks.sources import upserts
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.upserts import UpsertTable
from tests.inputs import values

SCHEMA = "key long, seq long"


def movies(ids_df, rating="5D"):
    name_expr = "sha2(string(id), 256) AS movie_name"
    release_date_expr = "DATE '2020-01-01' AS release_date"
    return ids_df.selectExpr(
        name_expr, release_date_expr, f"{rating} AS movie_rating", "id AS seq"
    )


def sum_file_sizes(files):
    return sum(Path(urlparse(str(file)).path).stat().st_size for file in files)


def test_single_row_upsert_reads_and_writes_small_fraction_of_catalog(
    spark, tmp_path, monkeypatch
):
    loading.merge_movies(movies(spark.range(20_000)), str(tmp_path))
    initial_bytes = sum_file_sizes(tmp_path.rglob("*.parquet"))
    files_read = []
    original_upsert = upserts.upsert

    def upsert_spy(target_df, *args, **kwargs):
        files_read.extend(target_df.inputFiles())
        return original_upsert(target_df, *args, **kwargs)

    monkeypatch.setattr(upserts, "upsert", upsert_spy)
    merged = loading.merge_movies(movies(spark.range(7, 8), "9D"), str(tmp_path))
    assert values(merged, "effect", "previous.movie_rating", "movie_rating") == [
        ("replaced", 5.0, 9.0)
    ]
    assert 0 < sum_file_sizes(files_read) < 0.1 * initial_bytes
    bytes_written = sum_file_sizes(tmp_path.rglob("*.parquet")) - initial_bytes
    assert 0 < bytes_written < 0.01 * initial_bytes

    loading.merge_movies(movies(spark.range(7, 8), "9D"), str(tmp_path))
    assert sum_file_sizes(tmp_path.rglob("*.parquet")) == initial_bytes + bytes_written
    ratings = (
        read_result(spark, str(tmp_path), "catalog").groupBy("movie_rating").count()
    )
    assert values(ratings) == [(5.0, 19_999), (9.0, 1)]


def test_incremental_merges_match_reference_dict_without_rewriting_bulk_load(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "key", rows_per_bucket=1000)
    rng = random.Random(1)
    table.compact_every = 3
    table.merge(spark.range(32_000).selectExpr("id AS key", "50L AS seq"), ["seq"])
    bulk_load_files = set(table.read().inputFiles())
    assert len({Path(file).parent for file in bulk_load_files}) == 32

    expected = dict.fromkeys(range(32_000), 50)
    for _ in range(4):
        rows = [(rng.randint(-4, 4), rng.randint(0, 99)) for _ in range(6)]
        table.merge(
            spark.createDataFrame(rows, SCHEMA).coalesce(1), ["seq"], keep_newer=True
        )
        for key, seq in rows:
            expected[key] = max(expected.get(key, seq), seq)
    assert dict(values(table.read())) == expected
    assert table.superseded() and bulk_load_files <= set(table.read().inputFiles())


def test_write_failure_during_merge_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "key")
    table.merge(spark.sql("SELECT 1L AS key, 1L AS seq"), ["seq"])
    failing_table = UpsertTable(spark, str(tmp_path), SCHEMA, "key")
    updates = spark.sql("SELECT 1L AS key, 2L AS seq")
    failing_table.append = lambda df: table.append(
        df.where("raise_error('stopped') IS NULL")
    )
    with pytest.raises(PySparkException, match="stopped"):
        failing_table.merge(updates, ["seq"])
    assert values(table.read()) == [(1, 1)]
    table.merge(updates, ["seq"])
    assert values(table.read()) == [(1, 2)]


def test_merge_migrates_existing_catalog_snapshot(spark, tmp_path):
    publish_snapshot(movies(spark.range(2)), str(tmp_path), "catalog")
    merged = loading.merge_movies(movies(spark.range(1, 3)), str(tmp_path))
    effects = loading.read_catalog_with_effects(merged, str(tmp_path))
    assert values(effects, "seq", "effect") == [
        (0, "kept"),
        (1, "replaced"),
        (2, "inserted"),
    ]
    assert values(loading.changed_movies(merged), "seq") == [2]
