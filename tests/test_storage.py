"""Test input readers, versioned result tables, flat files and working directories."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from funnelworks import Tables
from funnelworks.session import STREAM_SETTINGS, stream_settings
from funnelworks.sources import flat_files, workspace
from funnelworks.sources.stored import (
    BatchLog,
    DatePartitionedTable,
    KeyedTable,
    SnapshotTable,
)
from funnelworks.sources.tables import MissingColumnError, scan_table
from tests.inputs import at, day, values


def inject_failure(df):
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.where("raise_error('stopped') IS NULL")


@pytest.mark.parametrize("odd_one", range(3))
def test_scan_fails_if_any_file_is_missing_a_column(spark, tmp_path, odd_one):
    (folder := tmp_path / "odd name" / "channels.parquet").mkdir(parents=True)
    full_table = pa.table(
        {"channel": ["email"], "super_group": pa.array([None], pa.string())}
    )
    for i in range(3):
        pq.write_table(
            full_table.drop("super_group") if i == odd_one else full_table,
            folder / f"{i}.parquet",
        )
    with pytest.raises(
        MissingColumnError, match=f"{odd_one}.parquet lacks .* super_group"
    ):
        scan_table(spark, str(folder.parent), "channels")


def test_partitioned_input_with_extra_columns_uses_declared_schema(spark, tmp_path):
    df = spark.sql("SELECT 1 AS extra, 'Lifecycle' AS super_group, 'email' AS channel")
    df.write.partitionBy("channel").parquet(str(tmp_path / "channels.parquet"))
    assert values(scan_table(spark, tmp_path.as_uri(), "channels")) == [
        ("email", "Lifecycle")
    ]


def test_dataframe_overrides_stored_table_and_is_cast_to_declared_schema(
    spark, sample_dir
):
    override_df = spark.sql("""
        SELECT 'False' AS IS_DELETED, '7' AS touch_id, TIMESTAMP '2024-11-03 09:30:00Z' AS ts, 'L' AS lead_id,
               NULL AS account_id, 'Email' AS channel, NULL AS subchannel, '2024-11-04' AS loaded_at, 1 AS extra
    """)
    tables = Tables(spark, sample_dir, touches=override_df)
    assert values(tables.touches) == [
        (7, at("2024-11-03 09:30"), "L", None, "Email", None, False, at("2024-11-04"))
    ]
    assert not tables.orgs.isEmpty()
    with pytest.raises(MissingColumnError, match="lead_id"):
        Tables(spark, sample_dir, touches=override_df.drop("lead_id"))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "a name-with spaces"), "id bigint")
    assert values(table.read()) == []
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(inject_failure(spark.range(9)))
    assert values(table.read()) == [0, 1]
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert values(table.read()) == [10, 11]
    assert [values(spark.read.parquet(folder)) for folder in table.superseded()] == [
        [0, 1]
    ]


def test_path_with_glob_characters_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        SnapshotTable(spark, str(tmp_path / "odd [name] {1}*"), "id bigint").read()


def test_overwriting_date_partition_preserves_other_partitions(spark, tmp_path):
    schema = "date date, n int"
    first = day("2024-01-01")
    second = day("2024-01-02")
    table = DatePartitionedTable(spark, str(tmp_path), schema)
    table.replace_dates(
        spark.createDataFrame([(first, 1), (second, 2), (second, 3)], schema),
        order=["n"],
    )
    table.replace_dates(spark.createDataFrame([(second, 9)], schema), order=["n"])
    assert values(table.read()) == [(first, 1), (second, 9)]
    assert [Path(folder).name for folder in table.superseded()] == ["date=2024-01-02"]


def test_batch_retries_are_idempotent_across_compaction(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", compact_every=2)
    for batch_id in (0, 0, 1, 2, 2, 3):
        log.write_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(log.read()) == [0, 1, 2, 3]
    assert len(log.superseded()) == 5
    with pytest.raises(ValueError, match="checkpoint"):
        log.write_batch(spark.range(1), batch_id=0)


@pytest.mark.parametrize("compact_every", [2, 3, 50])
def test_keyed_rows_are_updated_deleted_and_reinserted(spark, tmp_path, compact_every):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n int", ["key"], compact_every=compact_every
    )
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 5, False)],
        [("a", 0, True), ("b", 0, True)],
        [("b", 0, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.write_batch(
            spark.createDataFrame(rows, "key string, n int, withdrawn boolean"),
            batch_id,
        )
    assert values(table.read()) == [("b", 0), ("c", 5)]
    assert values(table.read(matching=spark.sql("SELECT 'c' AS key"))) == [("c", 5)]


def test_compaction_rewrites_only_recent_batches_and_preserves_tombstones(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "key long", ["key"], compact_every=2, bucket_by="key"
    )
    for batch_id in range(6):
        table.write_batch(
            spark.sql(f"SELECT {batch_id % 5}L AS key, {batch_id == 5} AS withdrawn"),
            batch_id,
        )
    segments = {
        re.search(r"changes-0*(\d+)-\w+-base(\d+)", file).groups()
        for file in table.read().inputFiles()
    }
    assert segments == {("3", "0"), ("5", "4")}
    assert values(table.read()) == [1, 2, 3, 4]
    assert values(
        table.read(matching=spark.sql("SELECT explode(array(0, 1, 4, 9)) AS key"))
    ) == [1, 4]


def test_read_key_list_handles_mixed_line_endings_without_trimming(spark, tmp_path):
    (tmp_path / "titles.txt").write_bytes(b"One\r\n Two \r\rThree\n\nFour")
    assert values(flat_files.read_key_list(spark, str(tmp_path))) == [
        " Two ",
        "Four",
        "One",
        "Three",
    ]


@given(
    st.lists(
        st.none() | st.text(alphabet="a,\"'\\#\r\n\t \0\ufeffé🎬", max_size=6),
        min_size=150,
        max_size=200,
    )
)
@example(
    [
        "",
        None,
        " ",
        "#x",
        '""',
        '"',
        "\\",
        '\\"',
        "a\r",
        "\r\n",
        "\n",
        "id",
        "null",
        "\\N",
        "x" * 100_000,
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    table = pa.table({"first": pa.array(texts, pa.string()), "id": range(len(texts))})
    df = spark.createDataFrame(table).selectExpr("*", "first AS last")
    staged_path = flat_files.stage_csv(df, str(tmp_path_factory.mktemp("staging")))
    loaded_df = flat_files.read_csv(spark, staged_path, df.schema)
    assert values(loaded_df, "id", "first", "last") == [
        (row_id, text, text) for row_id, text in enumerate(texts)
    ]


def test_append_new_rows_skips_existing_keys(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "int(id div 2) AS month")
    flat_files.append_new_rows(
        df.where("id < 3"), str(tmp_path), "id", partition="month"
    )
    for _ in range(2):
        assert values(
            flat_files.append_new_rows(df.where("id > 1"), str(tmp_path), "id", "month")
        ) == values(df)


def test_caller_session_config_is_preserved(spark, sample_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    original_conf = session.conf.getAll
    scan_table(session, sample_dir, "channels")
    with stream_settings(session):
        assert STREAM_SETTINGS.items() <= session.conf.getAll.items()
        assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    assert session.conf.getAll == original_conf


def test_work_dirs_are_created_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir = workspace.create_work_dir(spark, "test")
    second_dir = workspace.create_work_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(checkpoint_dir)


def test_work_scope_cleans_up_only_dirs_created_within_it(spark):
    outer_dir = workspace.create_work_dir(spark, "test")
    with workspace.work_scope(spark):
        scoped_dir = workspace.create_work_dir(spark, "test")
    assert [
        Path(urlparse(folder).path).exists() for folder in (outer_dir, scoped_dir)
    ] == [True, False]


def test_create_work_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.create_work_dir(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )
