"""Tests for schema drift: Parquet files whose column types differ from the declared schema."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from funnelworks.plans.upkeep.coverage import column_coverage
from funnelworks.sources import drift
from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sources.tables import MissingColumnError, conform, scan_table
from tests.inputs import at, day, deal, touch, values, write_rows

SPEND_ROW = {
    "spend_date": day("2024-03-10"),
    "channel": "Email",
    "spend": Decimal("1.10"),
    "click_count": 1,
}


def write_with_type_overrides(file, table_name, row, **overrides):
    """Write a single-row Parquet file, replacing the given columns with arrays of other types."""
    write_rows(file, table_name, [row])
    table = pq.ParquetFile(file).read()
    for column, array in overrides.items():
        table = table.drop(column.lower()).append_column(column, pa.array(array))
    pq.write_table(table, file)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def spend_dir(tmp_path):
    table_dir = tmp_path / "100% odd name" / "ad_spend.parquet"
    write_with_type_overrides(
        table_dir / "declared",
        "ad_spend",
        SPEND_ROW,
        channel=pa.array(["Email"]).dictionary_encode(),
    )
    write_with_type_overrides(
        table_dir / "floats [1]",
        "ad_spend",
        SPEND_ROW,
        spend=[2.2],
        click_count=pa.array([2], pa.int32()),
    )
    write_with_type_overrides(
        table_dir / "floats [2]",
        "ad_spend",
        SPEND_ROW,
        spend=[3.3],
        click_count=pa.array([3], pa.int32()),
    )
    write_with_type_overrides(
        table_dir / "text",
        "ad_spend",
        SPEND_ROW,
        SPEND=["4.40"],
        click_count=["4"],
        spend_date=["2024-03-11"],
    )
    write_with_type_overrides(
        table_dir / "undated",
        "ad_spend",
        SPEND_ROW | {"click_count": 5},
        spend_date=[None],
    )
    return table_dir.parent


def test_scan_casts_drifted_schemas_without_dropping_or_duplicating_rows(
    spark, spend_dir, empty_dir
):
    df = scan_table(spark, str(spend_dir), "ad_spend")
    assert df.dtypes == scan_table(spark, empty_dir, "ad_spend").dtypes
    assert values(df, "click_count", "spend", "spend_date") == [
        (1, Decimal("1.10"), day("2024-03-10")),
        (2, Decimal("2.20"), day("2024-03-10")),
        (3, Decimal("3.30"), day("2024-03-10")),
        (4, Decimal("4.40"), day("2024-03-11")),
        (5, Decimal("1.10"), None),
    ]
    plan = get_executed_plan(df.where("channel = 'Email'").select("channel"))
    assert (
        plan.count("EqualTo(channel,Email)")
        == plan.count("ReadSchema: struct<channel:string>")
        == 4
    )
    assert "Exchange" not in plan


def test_column_coverage_counts_rows_with_type_drift(spark, spend_dir):
    coverage_df = column_coverage(spark, str(spend_dir), ["ad_spend"]).where(
        "retyped_files > 0"
    )
    actual = values(
        coverage_df, "column_name", "row_count", "null_rows", "retyped_rows"
    )
    assert actual == [
        ("click_count", 5, 0, 3),
        ("spend", 5, 0, 3),
        ("spend_date", 5, 1, 2),
    ]


def test_scan_raises_on_invalid_cast_too_many_layouts_or_missing_column(
    spark, spend_dir, monkeypatch
):
    write_with_type_overrides(
        file := spend_dir / "ad_spend.parquet" / "bad",
        "ad_spend",
        SPEND_ROW,
        spend=["n/a"],
    )
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        scan_table(spark, str(spend_dir), "ad_spend").collect()
    monkeypatch.setattr(drift, "MAX_LAYOUTS", 3)
    with pytest.raises(ValueError, match="more than 3 layouts"):
        scan_table(spark, str(spend_dir), "ad_spend")
    pq.write_table(pq.ParquetFile(file).read().drop("channel"), file)
    with pytest.raises(MissingColumnError, match="channel$"):
        scan_table(spark, str(spend_dir), "ad_spend")


def test_scan_normalizes_timestamps_to_utc_and_preserves_partition_columns(
    spark, tmp_path
):
    # This timestamp falls in a daylight saving gap in the session time zone.
    timestamp = at("2024-03-10 02:30")
    timestamp_variants = [
        pa.array([timestamp], pa.timestamp("us")),
        pa.array([timestamp], pa.timestamp("ms", "Asia/Tokyo")),
        ["2024-03-10 02:30:00"],
        ["2024-03-10T02:30:00.000Z"],
        ["2024-03-09T21:30:00-05:00"],
    ]
    for index, ts in enumerate(timestamp_variants):
        file = tmp_path / "touches.parquet" / f"channel=c{index}" / "part"
        write_with_type_overrides(
            file, "touches", touch(index, None), ts=ts, is_deleted=["False"]
        )
        pq.write_table(pq.ParquetFile(file).read().drop("channel"), file)
    df = scan_table(spark, str(tmp_path), "touches")
    assert values(df, "channel", "ts", "is_deleted") == [
        (f"c{index}", timestamp, False) for index in range(5)
    ]


def test_struct_fields_in_arrays_are_matched_by_name(spark, tmp_path):
    line_item = {
        "product_deleted": "true",
        "is_deleted": False,
        "note": 7,
        "Family": "Plans",
        "product_code": 12,
    }
    file = tmp_path / "opportunities.parquet"
    write_with_type_overrides(
        file,
        "opportunities",
        deal(1, "A", "2024-01-01"),
        line_items=[[line_item, None]],
    )
    scanned_df = scan_table(spark, str(tmp_path), "opportunities")
    for df in (scanned_df, conform(spark.read.parquet(str(file)), "opportunities")):
        assert df.first().line_items == [("12", "Plans", False, True), None]


def test_tables_without_drift_use_a_single_file_scan(spark, sample_dir):
    for table_name in SCHEMAS:
        plan = get_executed_plan(scan_table(spark, sample_dir, table_name))
        assert plan.count("FileScan") == 1 and "file_path" not in plan, table_name
