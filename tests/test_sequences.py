"""Property-based tests comparing the skew-aware sequence operators with brute-force Python implementations."""

from datetime import timedelta
from itertools import groupby

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from funnelworks.operators import sequences
from funnelworks.operators.sequences import SkewSlicer
from tests.inputs import at, values

ORDER_COLUMNS = ("ts", "id")

# Generate tied and nearly tied timestamps, on and around the boundaries of 30-day windows.
times = st.builds(
    lambda days, hours, micros: at("2024-01-01")
    + timedelta(days=days, hours=hours, microseconds=micros),
    st.sampled_from([0, 1, 30, 60, 90, 120, 150]),
    st.sampled_from([0, 1, 6]),
    st.sampled_from([-1, 0, 1]),
)


def events(keys, timestamps):
    """Return a strategy for lists of (key, ts, id, value) tuples with unique, widely spaced IDs."""
    entries = st.lists(
        st.tuples(keys, timestamps, st.sampled_from(["x", "y", None])),
        min_size=40,
        max_size=150,
    )
    return entries.map(
        lambda rows: [
            (key, ts, 300_000 * (i - 9), value)
            for i, (key, ts, value) in enumerate(rows)
        ]
    )


dated_events = events(st.sampled_from("aaaaaaaabbbcdef"), times)


def make_events_df(spark, rows):
    table = pa.table(dict(zip(["key", "ts", "id", "value"], zip(*rows))))
    return spark.createDataFrame(
        table, "key string, ts timestamp_ntz, id long, value string"
    )


def group_events_by_key(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1] is None, row[1], row[2])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@given(events(st.sampled_from(["a", "a", None]), st.none() | times))
def test_previous_values_span_slices_and_sort_null_timestamps_last(spark, rows):
    expected = [
        (row[2], row[0] and prev_row and (prev_row[2], prev_row[3]))
        for group in group_events_by_key(rows)
        for prev_row, row in zip([None, *group], group)
    ]
    df = make_events_df(spark, rows)
    result = sequences.previous_values(
        df, SkewSlicer(df, "key", ORDER_COLUMNS), ["id", "value"]
    )
    assert values(result, "id", "previous") == sorted(expected)


@given(dated_events)
def test_running_count_accumulates_across_slices(spark, rows):
    expected = [
        (row_id, sum(k == key and i <= row_id and v == "x" for k, _, i, v in rows))
        for key, _, row_id, _ in rows
    ]
    df = make_events_df(spark, rows)
    result = sequences.running_count(
        df, SkewSlicer(df, "key", ["id"]), col("value") == "x", "seen"
    )
    assert values(result, "id", "seen") == expected


@given(dated_events)
def test_consecutive_values_form_contiguous_intervals_per_key(spark, rows):
    expected = []
    for group in group_events_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            key, start_ts, _, value = run[0]
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    start_ts,
                    next_run and next_run[0][1],
                    len(run),
                )
            )
    df = make_events_df(spark, rows)
    assert (
        values(
            sequences.group_consecutive_values(
                df, SkewSlicer(df, "key", ORDER_COLUMNS), "value"
            )
        )
        == expected
    )


@given(dated_events)
def test_neighbour_counts_use_inclusive_window_bounds(spark, rows):
    window = timedelta(days=30)
    expected = [
        (
            row_id,
            sum(
                other_key == key and ts - window <= other_ts < ts
                for other_key, other_ts, _, _ in rows
            ),
            sum(
                other_key == key and ts <= other_ts <= ts + window
                for other_key, other_ts, _, _ in rows
            ),
        )
        for key, ts, row_id, _ in rows
    ]
    result = sequences.neighbour_counts(make_events_df(spark, rows), "key", "ts", 30)
    assert values(result, "id", "rows_before", "rows_after") == expected


@given(dated_events)
def test_ordered_path_concatenates_slices_in_order(spark, rows):
    expected = [
        (group[0][0], ">".join(row[3] or "" for row in group), len(group))
        for group in group_events_by_key(rows)
    ]
    df = make_events_df(spark, rows).fillna("")
    slicer = SkewSlicer(df, "key", ORDER_COLUMNS)
    assert values(sequences.ordered_path(df, slicer, ["value"], ">")) == expected
    expected_lists = [
        (key, path.split(">"), step_count) for key, path, step_count in expected
    ]
    assert values(sequences.ordered_path(df, slicer, ["value"], None)) == expected_lists


def test_only_hot_keys_are_split_and_slices_are_small(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 5, id * 100000000000000, id) AS id", "if(id % 3 = 0, -1, id) AS key"
    )
    sliced_df = SkewSlicer(df, "key", ["id"]).cut(df)
    assert values(sliced_df.where("key != -1").select("_slice").distinct()) == [0]
    assert (
        max(values(sliced_df.groupBy("key", "_slice").count(), "count")) < 30_000 / 16
    )


def test_slice_boundaries_from_another_dataframe_give_the_same_result(spark):
    df = spark.range(500).selectExpr("id", "id % 2 AS key")
    other_df = spark.range(200, 9000, 7).selectExpr("id", "id % 3 AS key")
    result = sequences.running_count(
        df, SkewSlicer(other_df, "key", ["id"]), lit(True), "number"
    )
    assert values(result, "id", "number") == [
        (row_id, row_id // 2 + 1) for row_id in range(500)
    ]
