"""Tests that the file validation cache skips unchanged input files and still detects invalid ones."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelworks.plans.upkeep.coverage import column_coverage
from funnelworks.sources import checked_files, footers
from funnelworks.sources.checked_files import CACHE_DIR_CONFIG_KEY, FileValidationCache
from funnelworks.sources.tables import MissingColumnError, scan_table
from tests.inputs import deal, values, write_rows

VALID_TABLE = pa.table(
    {"Channel": ["email", None], "super_group": ["Lifecycle", "Paid"]}
)
MISSING_COLUMN_TABLE = VALID_TABLE.drop("super_group")


@pytest.fixture
def folder(tmp_path, configure):
    configure({CACHE_DIR_CONFIG_KEY: str(tmp_path / "record")})
    (path := tmp_path / "100% odd name" / "channels.parquet").mkdir(parents=True)
    return path


@pytest.fixture
def read_here(monkeypatch):
    """Record the names of files whose footers are read on the driver."""
    file_names = []
    original_read_footer = footers.read_footer

    def read_footer_spy(spark, file, size):
        file_names.append(Path(file).name)
        return original_read_footer(spark, file, size)

    monkeypatch.setattr(footers, "read_footer", read_footer_spy)
    return file_names


def corrupt_preserving_metadata(file):
    """Simulate corruption by zeroing the file so Parquet reads fail, preserving its size and timestamps."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def scan_channels(spark, folder):
    return scan_table(spark, str(folder.parent), "channels")


def test_rescan_skips_cached_footers_and_rejects_new_file_with_missing_column(
    spark, folder, read_here
):
    for name in "ab":
        pq.write_table(VALID_TABLE, folder / name)
        scan_channels(spark, folder)
        corrupt_preserving_metadata(folder / name)
    scan_channels(spark, folder)
    pq.write_table(MISSING_COLUMN_TABLE, folder / "c")
    for _ in range(2):
        with pytest.raises(MissingColumnError, match="/c lacks .* super_group"):
            scan_channels(spark, folder)
    pq.write_table(VALID_TABLE, folder / "c")
    scan_channels(spark, folder)
    pq.write_table(MISSING_COLUMN_TABLE, folder / "a")
    with pytest.raises(MissingColumnError, match="/a lacks"):
        scan_channels(spark, folder)
    assert read_here == []


def test_single_file_table_is_cached_until_mtime_changes(spark, folder, read_here):
    pq.write_table(VALID_TABLE, file := folder / "channels.parquet")
    scan_channels(spark, file)
    corrupt_preserving_metadata(file)
    scan_channels(spark, file)
    assert len(read_here) == 1
    os.utime(file, (0, 0))
    with pytest.raises(ValueError, match="not a whole Parquet file"):
        scan_channels(spark, file)


def test_footers_on_hadoop_only_filesystem_are_read_in_batches_and_cached(
    spark, tmp_path, monkeypatch, read_here
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.checked.link./in", tmp_path.as_uri()
    )
    monkeypatch.setattr(checked_files, "FILES_PER_PART", 2)
    (folder := tmp_path / "channels.parquet").mkdir()
    for name in "abc":
        pq.write_table(VALID_TABLE, folder / name)
    assert scan_table(spark, "viewfs://checked/in", "channels").count() == 6
    pq.write_table(MISSING_COLUMN_TABLE, folder / "d")
    with pytest.raises(MissingColumnError, match="/d lacks"):
        scan_table(spark, "viewfs://checked/in", "channels")
    assert sorted(read_here) == list("abcd")


def test_cache_compaction_preserves_all_entries(spark, folder, monkeypatch):
    monkeypatch.setattr(checked_files, "MAX_PARTS", 2)
    for name in "abc":
        pq.write_table(VALID_TABLE, folder / name)
        inventory = FileValidationCache(spark, str(folder)).inventory()
        corrupt_preserving_metadata(folder / name)
    assert (
        values(inventory, "columns", "row_count")
        == [(["channel", "super_group"], 2)] * 3
    )
    assert (
        len(
            {Path(file).parent for file in inventory.inputFiles() if "/record/" in file}
        )
        == 1
    )


def test_scan_rejects_missing_field_in_array_of_structs(spark, tmp_path):
    write_rows(
        file := tmp_path / "opportunities.parquet",
        "opportunities",
        [deal(1, "A", "2024-01-01")],
    )
    pq.write_table(
        pq.read_table(file)
        .drop("line_items")
        .append_column("line_items", [[[{"family": "x"}]]]),
        file,
    )
    with pytest.raises(
        MissingColumnError, match="line_items.product_code, line_items.is_deleted"
    ):
        scan_table(spark, str(tmp_path), "opportunities")


def test_coverage_distinguishes_stored_nulls_from_missing_columns(spark, folder):
    for name, table in {
        "a": VALID_TABLE,
        "b": MISSING_COLUMN_TABLE,
        "c": MISSING_COLUMN_TABLE[:1],
    }.items():
        pq.write_table(table, folder / name)
    assert values(column_coverage(spark, str(folder.parent), ["channels"])) == [
        ("channels", "channel", 5, 2, 0, 0, 0, 0),
        ("channels", "super_group", 5, 3, 2, 3, 0, 0),
    ]
