"""Tests for job outputs across reruns and interrupted runs, mostly driven through the CLI."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from funnelworks import Tables, read_result
from funnelworks.cli import build_parser, main
from funnelworks.operators.constraints import ConstraintViolation
from funnelworks.plans.attribution import journeys
from funnelworks.plans.catalog import loading
from funnelworks.plans.catalog.responses import CATALOG_SCHEMA
from funnelworks.plans.upkeep.queries import load_live_touches
from funnelworks.sources.stored import DatePartitionedTable, SnapshotTable
from tests.comparison import query_definition
from tests.inputs import at, day, values


@pytest.fixture
def run(spark, messy_dir, tmp_path):
    """Return a function that runs a CLI command with ``tmp_path`` as its output directory."""

    def run_command(name, *options, data_dir=messy_dir):
        main([name, "--input", data_dir, "--output", str(tmp_path), *options])

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_result(spark, str(tmp_path), name)


def read_in_file_order(directory: str, *columns: str) -> list[tuple]:
    files = sorted(Path(urlparse(directory).path).glob("*.parquet"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read(columns).to_pylist()
    ]


def query_definition_values(data_dir, name):
    return [
        tuple(row.values())
        for row in query_definition(data_dir, name, "FROM defined ORDER BY ALL")
    ]


def test_report_date_defaults_to_yesterday():
    args = build_parser().parse_args(["kpi_snapshot", "--input", "anywhere"])
    assert args.report_date == datetime.now(UTC).date() - timedelta(days=1)


def test_cli_prints_or_writes_result(run, stored, messy_dir, capsys):
    main(["first_element", "--input", messy_dir, "--tag", "pre"])
    assert "<pre>a < b</pre>" in capsys.readouterr().out
    run("sample_terms", "--size", "3")
    assert values(stored("sample_terms"), "draw_rank") == [1, 2, 3]


def test_interrupted_backfill_and_rerun_do_not_duplicate_partitions(
    spark, run, stored, tmp_path, messy_dir
):
    # Simulate partial output from a run that stopped before writing its success marker.
    uncommitted_dir = (
        tmp_path / "kpi_report" / "run=0000000000-0badf00d" / "date=2025-05-12"
    )
    spark.sql("SELECT 'partial' AS type").write.parquet(str(uncommitted_dir))
    run("kpi_backfill", "--first-date", "2025-05-13", "--report-date", "2025-05-15")
    table = DatePartitionedTable(spark, str(tmp_path / "kpi_report"))
    before = table.dates()
    run("kpi_snapshot", "--report-date", "2025-05-14")

    after = table.dates()
    assert [date for date in after if after[date] != before[date]] == ["2025-05-14"]
    expected = [
        row
        for row in query_definition_values(messy_dir, "kpi_backfill")
        if row[0] >= day("2025-05-13")
    ]
    assert values(stored("kpi_report")) == expected
    labels = read_in_file_order(after["2025-05-14"], "type", "category")
    assert labels == sorted(labels)


def test_rerun_overwrites_attribution_report_and_entity_paths(
    run, stored, messy_dir, empty_dir
):
    run("marketing_performance")
    paths = query_definition(
        messy_dir,
        "touch_paths",
        "SELECT entity_id, path, dated_path FROM defined ORDER BY 1",
    )
    assert values(stored("entity_paths"), *paths[0]) == [
        tuple(row.values()) for row in paths
    ]
    run("marketing_performance", data_dir=empty_dir)
    assert stored("marketing_performance").isEmpty()
    assert stored("entity_paths").isEmpty()


def test_attribution_report_is_written_when_paths_exceed_row_size_limit(
    run, stored, messy_dir, monkeypatch
):
    original_ordered_path = journeys.ordered_path
    failing_predicate = "raise_error('a path is too long') IS NULL"
    monkeypatch.setattr(
        journeys,
        "ordered_path",
        lambda *args: original_ordered_path(*args).where(failing_predicate),
    )
    with pytest.raises(PySparkException, match="too long"):
        run("marketing_performance")
    counts = query_definition(
        messy_dir,
        "marketing_performance",
        "SELECT touch_id, touch_count FROM defined ORDER BY 1",
    )
    assert values(stored("marketing_performance"), *counts[0]) == [
        tuple(row.values()) for row in counts
    ]
    run("marketing_performance", "--as-steps")
    assert values(stored("entity_steps")) == query_definition_values(
        messy_dir, "path_steps"
    )


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        ("upsell_report", "upsell_report", ("org_id", "ts")),
        ("todo_replay", "todo_lists", ("list_id", "task_no")),
    ],
)
def test_reports_are_globally_sorted_across_files(
    spark, run, tmp_path, configure, job, table, order
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    run(job)
    rows = read_in_file_order(
        SnapshotTable(spark, str(tmp_path / table)).versions()[0], *order
    )
    assert rows == sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )


def response(seq, key, title, rating="7.9", found="True"):
    body = json.dumps(
        {
            "Response": found,
            "Title": title,
            "Released": "02 May 2008",
            "imdbRating": rating,
        }
    )
    return {
        "seq": seq,
        "landed_at": at("2024-01-01"),
        "kind": "response",
        "request_key": key,
        "body": body,
    }


def test_ingest_upserts_listed_titles_and_quarantines_invalid_responses(
    run, stored, make_tables, tmp_path
):
    titles_file = tmp_path / "titles.txt"
    titles_file.write_text("the first\nsecond\nthird\n")
    feed = [
        response(1, "the+first", "First"),
        response(2, "the+first", "First", rating="8.0"),
        response(3, "the+first", "First", rating="N/A"),
        response(4, "second", "Second", found="False"),
        response(5, "unlisted", "Unlisted"),
    ]
    first_load = make_tables(catalog_feed=feed)
    later_load = make_tables(catalog_feed=[response(6, "third", "Third")])
    for _ in range(2):
        run("ingest_catalog", "--key-files", str(titles_file), data_dir=first_load)
        assert values(stored("catalog")) == [("First", day("2008-05-02"), 8.0, 2)]
        assert values(stored("rejects")) == [(3, "the+first", "bad_rating")]
    run("ingest_catalog", "--key-files", str(titles_file), data_dir=later_load)
    assert values(stored("catalog"), "movie_name") == ["First", "Third"]
    assert values(stored("rejects"), "seq") == [3]


def test_late_arriving_data_does_not_overwrite_newer_catalog_row(
    run, stored, make_tables, tmp_path
):
    (titles_file := tmp_path / "titles.txt").write_text("first\n")
    for seq, rating, expected in [(9, "9.0", 9), (2, "2.0", 9), (10, "10.0", 10)]:
        input_dir = make_tables(catalog_feed=[response(seq, "first", "First", rating)])
        run("ingest_catalog", "--key-files", str(titles_file), data_dir=input_dir)
        assert values(stored("catalog")) == [
            ("First", day("2008-05-02"), expected, expected)
        ]


def test_constraint_violation_leaves_catalog_unchanged(spark, tmp_path):
    valid_rows = [("A", day("2020-01-01"), 5.0, 1)]
    invalid_rows = [("A", None, 6.0, 2)]
    loading.merge_movies(
        spark.createDataFrame(valid_rows, CATALOG_SCHEMA), str(tmp_path)
    )
    with pytest.raises(ConstraintViolation, match="null_release_date"):
        loading.merge_movies(
            spark.createDataFrame(invalid_rows, CATALOG_SCHEMA), str(tmp_path)
        )
    assert values(loading.catalog_table(spark, str(tmp_path)).read()) == valid_rows


def test_loading_staged_files_is_idempotent(spark, run, tmp_path, messy_dir):
    run("stage_and_load_csv")
    [staging_dir] = (tmp_path / "staging").iterdir()
    loaded_df = loading.load_staged_movies(
        spark, str(staging_dir), str(tmp_path / "loaded_movies")
    )
    assert loaded_df.count() == len(query_definition(messy_dir, "stage_and_load_csv"))


def test_appending_task_batches_is_idempotent(run, stored, messy_dir):
    run("append_rows")
    run("append_rows", "--cutover", "2024-01-01")
    assert values(stored("tasks")) == query_definition_values(messy_dir, "append_rows")


def test_touch_loads_are_idempotent_regardless_of_cutover(
    spark, stored, messy_dir, tmp_path
):
    for cutover in ("2024-03-31", "2025-05-01"):
        summary_df = load_live_touches(spark, messy_dir, str(tmp_path), day(cutover))
        assert values(summary_df) == query_definition_values(
            messy_dir, "load_live_touches"
        )
    assert (tmp_path / "live_touches" / "month=2024-02-01").is_dir()
    invalid_sql = """
        SELECT touch_id, if(ts IS NULL, 'no_time', 'no_party') AS reason FROM defined
        WHERE ts IS NULL OR entity_id IS NULL ORDER BY 1
    """
    quarantined = values(stored("quarantine"), "touch_id", "reason")
    assert quarantined == [
        tuple(row.values())
        for row in query_definition(messy_dir, "live_touches", invalid_sql)
    ]


def test_deleting_all_rows_preserves_schema_and_input_file(
    spark, run, stored, messy_dir
):
    original = Path(messy_dir, "touches.parquet").read_bytes()
    run("delete_where", "--condition", "true")
    assert stored("touches").isEmpty()
    assert stored("touches").schema == Tables(spark, messy_dir).touches.schema
    assert Path(messy_dir, "touches.parquet").read_bytes() == original


def test_outbox_has_one_json_line_per_message_after_rerun(run, tmp_path, messy_dir):
    run("multilingual_digest")
    run("multilingual_digest")
    lines = [
        line
        for file in tmp_path.glob("outbox/*/part-*")
        for line in file.read_bytes().splitlines()
    ]
    messages = [
        row["message"] for row in query_definition(messy_dir, "multilingual_digest")
    ]
    assert sorted(json.loads(line)["text"] for line in lines) == sorted(messages)
