"""Tests for month-end closes when later loads retract touches, with hand-computed results."""

import random

import pytest

from funnelworks import Calendar, read_result
from funnelworks.cli import main
from funnelworks.plans.leads.closes import close_table
from funnelworks.plans.leads.queries import lead_closes
from funnelworks.sql_definitions import build_definition_sql
from tests.comparison import assert_same_table, run_sql
from tests.inputs import at, day, touch, values

JANUARY, FEBRUARY, MARCH, APRIL = (day(f"2024-0{month}-01") for month in range(1, 5))
SPRING_CALENDAR = Calendar(JANUARY, day("2024-04-30"))


def make_retraction(touch_id, loaded_at):
    return {"touch_id": touch_id, "is_deleted": True, "loaded_at": at(loaded_at)}


FEED = [
    # The lead is reattributed to the second touch, then reverts to the first when the second is deleted.
    touch(1, "2024-01-10", lead="L1"),
    touch(2, "2024-02-10", lead="L1", channel="Radio"),
    make_retraction(2, "2024-03-01"),
    # A late-arriving January touch, loaded in March.
    touch(3, "2024-01-20", lead="L2", loaded_at=at("2024-03-05")),
    # Lead L2 converts and is counted under its account from then on.
    touch(4, "2024-04-02", lead="L2", account="A"),
    # Deleted in the same month, so it never appears in a close.
    touch(5, "2024-04-03", lead="L1"),
    make_retraction(5, "2024-04-30 23:59"),
]
CLOSES = [
    (JANUARY, JANUARY, "Lifecycle", 1, 1, 0, 0),
    (FEBRUARY, JANUARY, "Lifecycle", 0, 0, 1, 0),
    (FEBRUARY, FEBRUARY, "Organic Other", 1, 1, 0, 0),
    (MARCH, JANUARY, "Lifecycle", 2, 2, 0, 0),
    (MARCH, FEBRUARY, "Organic Other", 0, 0, 0, 1),
    (APRIL, JANUARY, "Lifecycle", 1, 0, 1, 0),
    (APRIL, APRIL, "Lifecycle", 1, 1, 0, 0),
]
CHANNELS = [{"channel": "email", "super_group": "Lifecycle"}]


def test_closes_are_partitioned_by_month_and_unchanged_by_reruns_or_duplicates(
    spark, make_tables, tmp_path
):
    assert (
        values(
            lead_closes(
                spark,
                make_tables(touches=FEED, channels=CHANNELS),
                str(tmp_path),
                SPRING_CALENDAR,
            )
        )
        == CLOSES
    )
    before = close_table(spark, str(tmp_path)).dates()

    replay_dir = make_tables(
        touches=[*FEED, *FEED, FEED[1] | {"loaded_at": at("2024-03-20")}],
        channels=CHANNELS,
    )
    march_args = [
        "--first-close",
        "2024-03-31",
        "--last-close",
        "2024-03-31",
        "--report-date",
        "2024-04-30",
    ]
    main(["lead_closes", "--input", replay_dir, "--output", str(tmp_path), *march_args])
    after = close_table(spark, str(tmp_path)).dates()
    assert [month for month in after if after[month] != before[month]] == ["2024-03-01"]
    assert values(read_result(spark, str(tmp_path), "lead_closes")) == CLOSES


def test_closes_with_many_retractions_match_sql_definition(spark, make_tables):
    rng = random.Random(2)

    def random_timestamp():
        return f"{rng.randint(2022, 2025)}-{rng.randint(1, 12):02}-{rng.choice(['01', '15', '28 23:59'])}"

    parties = [
        ("L1", None),
        ("L2", None),
        ("L1", "A"),
        (None, "A"),
        ("A", None),
        (None, None),
    ]
    feed = [
        touch(
            n,
            random_timestamp(),
            *rng.choice(parties),
            loaded_at=at(random_timestamp()),
        )
        for n in range(300)
    ]
    input_dir = make_tables(
        touches=feed
        + [make_retraction(rng.randrange(300), random_timestamp()) for _ in range(500)]
    )
    assert_same_table(
        lead_closes(spark, input_dir).toArrow(),
        run_sql(input_dir, build_definition_sql("lead_closes")),
    )


def test_rejects_last_close_before_first_close(spark, empty_dir):
    with pytest.raises(ValueError, match="before the first"):
        lead_closes(spark, empty_dir, first_close=MARCH, last_close=JANUARY)
