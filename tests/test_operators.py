"""Test the filter, ranking, join, period and bulk change operators against hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelworks.operators import (
    changes,
    constraints,
    filters,
    joins,
    periods,
    ranking,
    reshape,
    spines,
)
from tests.inputs import at, day, values


def test_filters_keep_nulls_only_when_keep_null_is_set(spark):
    df = spark.createDataFrame([("free",), ("Sandbox QA",), (None,)], "label string")
    assert values(filters.exclude_values(df, "label", ["free"], keep_null=True)) == [
        "Sandbox QA",
        None,
    ]
    assert values(filters.exclude_values(df, "label", ["free"], keep_null=False)) == [
        "Sandbox QA"
    ]
    assert values(filters.filter_patterns(df, "label", ["%sandbox%"])) == ["Sandbox QA"]
    assert values(filters.filter_patterns(df, "label", ["%sandbox%"], negate=True)) == [
        "free"
    ]
    assert values(
        filters.filter_patterns(df, "label", ["%sandbox%"], negate=True, keep_null=True)
    ) == ["free", None]


def test_date_filters_include_last_microsecond_of_day(spark):
    times = [
        at("2024-01-04 23:59:59"),
        at("2024-01-05 23:59:59.999999"),
        at("2024-01-06"),
        None,
    ]
    df = spark.createDataFrame([(ts,) for ts in times], "ts timestamp_ntz")
    assert values(filters.filter_as_of(df, "ts", day("2024-01-05"))) == times[:2]
    assert (
        values(
            filters.filter_as_of(df, "ts", day("2024-01-05"), since=day("2024-01-05"))
        )
        == times[1:2]
    )
    assert [
        values(split) for split in filters.split_by_date(df, "ts", day("2024-01-06"))
    ] == [times[:2], times[2:]]


def test_converted_lead_resolves_to_its_account(spark):
    df = spark.createDataFrame(
        [
            ("L1", None, 1),
            ("L1", "A1", 2),
            ("L2", None, 3),
            ("L3", "A1", 0),
            ("L3", None, 4),
            (None, None, 5),
        ],
        "lead_id string, account_id string, step int",
    )
    assert values(ranking.latest_per_entity(df, ["step"]), "entity_id", "step") == [
        ("A1", 2),
        ("L2", 3),
        ("L3", 4),
    ]


@pytest.mark.parametrize(
    ("keep", "expected"), [("latest", [9, 10]), ("earliest", [1, 10])]
)
def test_dedup_by_time_bucket_uses_tumbling_windows(spark, keep, expected):
    rows = [("A", at(f"2024-01-01 10:{minute:02}"), minute) for minute in (1, 1, 9, 10)]
    touches = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id int")
    assert (
        values(
            ranking.dedup_by_time_bucket(touches, ["key"], ["ts", "id"], keep=keep),
            "id",
        )
        == expected
    )


def test_lookup_join_does_not_duplicate_or_drop_rows(spark):
    df = spark.createDataFrame([("EMAIL",), ("chat",), (None,)], "channel string")
    mapping = spark.createDataFrame(
        [("Email", "B"), ("email", "A"), ("email", None), (None, "C")],
        "channel string, team string",
    )
    mapped = joins.map_category(df, mapping, "channel", "team", "Other")
    assert values(mapped) == [("EMAIL", "A"), ("chat", "Other"), (None, "Other")]


def test_active_dimension_join_ignores_soft_deleted_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id int")
    dimension = spark.createDataFrame(
        [(1, "a", False), (2, "b", True)], "id int, name string, is_deleted boolean"
    )
    assert values(joins.join_active_dimension(df, dimension, ["id"]), "name") == [
        "a",
        None,
        None,
        None,
    ]
    assert values(joins.filter_by_dimension(df, dimension, ["id"], "name = 'b'")) == [2]


def test_asof_join_matches_later_event_on_same_day(spark):
    days = [
        (1, "2024-01-03"),
        (1, "2024-01-05"),
        (1, "2024-01-05"),
        (1, None),
        (2, "2024-01-05"),
        (None, "2024-01-05"),
    ]
    df = spark.createDataFrame(
        [(key, text and day(text)) for key, text in days], "key int, date date"
    )
    times = [
        (1, "2024-01-04"),
        (1, "2024-01-05 18:00"),
        (1, "2024-01-05 18:00"),
        (1, "2024-01-06"),
        (1, None),
    ]
    events = spark.createDataFrame(
        [
            (key, text and at(text), event_id)
            for event_id, (key, text) in enumerate([*times, (None, "2024-01-01")])
        ],
        "key int, ts timestamp_ntz, event int",
    )
    assert values(joins.asof_join(df, events, "key", ["ts", "event"]), "event") == [
        2,
        2,
        None,
        None,
        None,
        None,
    ]


def test_opening_balance_equals_previous_month_end_balance(spark):
    spine = spines.date_spine(
        spines.literal_dimension(spark, "tier", ["a"]),
        day("2024-02-28"),
        day("2024-03-02"),
    )
    result = joins.with_opening_balance(
        spine.withColumn("accounts", F.day("date")), ["tier"], "accounts"
    )
    assert values(result, "accounts", "opening_accounts") == [
        (1, 29),
        (2, 29),
        (28, None),
        (29, None),
    ]


def test_densify_fills_gaps_and_drops_facts_not_in_spine(spark):
    spine = spines.literal_dimension(spark, "tier", ["a", "b"])
    facts = spark.createDataFrame(
        [("a", 2), ("a", 3), ("a", None), ("z", 9)], "tier string, n int"
    )
    assert values(spines.densify(spine, facts, ["n"])) == [("a", 5), ("b", 0)]


def _collect_series(df, grain, column):
    return [
        value for _, value in values(df.where(col("grain") == grain), "date", column)
    ]


def test_weekly_period_spans_year_boundary(spark):
    rows = [(day("2024-12-30"), 1), (day("2024-12-31"), 2), (day("2025-01-01"), 4)]
    daily = spark.createDataFrame(rows, "date date, n int")
    totals = periods.period_totals(daily, [], ["n"], ["weekly", "annually", "total"])
    assert _collect_series(totals, "weekly", "n") == [7, 7, 7]
    assert _collect_series(totals, "annually", "n") == [3, 3, 4]
    assert _collect_series(totals, "total", "n") == [1, 3, 7]
    assert _collect_series(periods.period_to_date(daily, [], ["n"]), "weekly", "n") == [
        1,
        3,
        7,
    ]


def test_period_averages_are_weighted_by_row_not_by_day(spark):
    rows = [
        (day("2024-01-01"), 10),
        (day("2024-01-01"), 20),
        (day("2024-01-02"), 60),
        (day("2024-01-03"), None),
    ]
    means = periods.period_averages(
        spark.createDataFrame(rows, "date date, price int"), [], "price"
    )
    assert _collect_series(means, "weekly", "price") == [30, 30, 30]
    assert _collect_series(means, "daily", "price") == [15, 60, 0]


def test_distinct_counts_deduplicate_across_days(spark):
    visits = [("01", 1), ("01", 2), ("02", 1), ("02", None), ("03", 3)]
    facts = spark.createDataFrame(
        [(day(f"2024-01-{day_num}"), org) for day_num, org in visits],
        "date date, org int",
    )
    assert _collect_series(
        periods.period_distinct_counts(facts, [], "org"), "weekly", "members"
    ) == [3, 3, 3]
    assert values(periods.running_distinct_counts(facts, [], "org"), "members") == [
        2,
        2,
        3,
    ]


def test_restatement_affects_only_open_periods(spark):
    sunday = day("2024-01-07")
    monday = day("2024-01-08")
    tuesday = day("2024-01-09")
    df = spark.createDataFrame(
        [("a", sunday, sunday, 5), ("a", sunday, tuesday, -2)],
        "key string, date date, known_on date, n int",
    )
    totals = periods.point_in_time_totals(
        df, spines.literal_dimension(spark, "key", ["a"]), ["n"], monday, tuesday
    )
    assert _collect_series(totals, "weekly", "n") == [0, 0]
    assert _collect_series(totals, "monthly", "n") == [5, 3]


def test_reports_sort_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "id int")
    assert [row.id for row in reshape.sort_report(df, ["id"]).collect()] == [1, 2, None]


def test_upsert_replaces_whole_rows_with_latest_update(spark):
    target = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0)], "name string, rating double"
    )
    updates = spark.createDataFrame(
        [("b", 9.0, 1), ("b", None, 2), ("c", 3.0, 3)],
        "name string, rating double, n int",
    )
    merged = changes.upsert(target, updates, ["name"], ["n"])
    assert values(merged) == [
        ("a", 1.0, "kept"),
        ("b", None, "replaced"),
        ("c", 3.0, "inserted"),
    ]
    merged_twice = changes.upsert(merged.drop("effect"), updates, ["name"], ["n"])
    assert values(merged_twice, "name", "rating") == values(merged, "name", "rating")


def test_new_ids_continue_from_max_existing_id(spark):
    target = spark.createDataFrame(
        [(7, 50, True)], "id long, request long, done boolean"
    )
    new_rows = spark.createDataFrame([(2**62,), (-3,), (9,)], "request long")
    appended = changes.prepare_rows_to_append(
        target, new_rows, "request", {"done": False}
    )
    assert values(appended) == [(8, -3, False), (9, 9, False), (10, 2**62, False)]


def test_bulk_changes_ignore_unmatched_duplicate_and_null_keys(spark):
    target = spark.createDataFrame(
        [(False, 1), (None, 1), (False, 2), (None, None)], "done boolean, id int"
    )
    keys = spark.createDataFrame([(1,), (1,), (99,), (None,)], "id int")
    updated = changes.update_by_key(target, keys, {"done": True})
    assert values(updated) == [(False, 2), (True, 1), (True, 1), (None, None)]
    assert values(changes.delete_by_key(target, keys)) == [(False, 2), (None, None)]
    assert values(changes.delete_where(updated, "done")) == [(False, 2), (None, None)]


def test_constraints_report_every_violated_rule(spark):
    df = spark.createDataFrame(
        [(1, " ok\n"), (2, None), (2, None), (3, "\t"), (4, "long")],
        "id int, text string",
    )
    rules = constraints.required_text_rules("text", max_length=2)
    violations = constraints.find_constraint_violations(df, ["id"], rules)
    assert values(violations) == [
        (2, 2, "duplicate_key,null_text"),
        (3, 1, "blank_text"),
        (4, 1, "too_long"),
    ]
    constraints.enforce_constraints(df.where("id = 1"), ["id"], rules)
    with pytest.raises(constraints.ConstraintViolation, match="blank_text"):
        constraints.enforce_constraints(df, ["id"], rules)
