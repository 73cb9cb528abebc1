"""Test the restatement bridge that reconciles two attribution report runs, using hand-computed results."""

import pytest

from funnelworks.plans.attribution.queries import attribution_restatements
from funnelworks.plans.attribution.restatements import restated_by_last_run
from funnelworks.sources.stored import publish_snapshot
from tests.inputs import at, day, deal, party, touch, values

BRIDGE_COLUMNS = (
    "reported",
    "arrived",
    "dropped",
    "reweighted",
    "converted",
    "restated",
)
LATE_TIMESTAMP = at("2024-02-05")


def test_restatement_breakdown_by_cause_sums_to_total_difference(spark, make_tables):
    data_dir = make_tables(
        touches=[
            touch(
                1,
                "2024-01-20 10:00",
                lead="L1",
                channel="late",
                loaded_at=LATE_TIMESTAMP,
            ),
            touch(2, "2024-01-20 10:01", lead="L2", channel="burst"),
            touch(
                3,
                "2024-01-20 10:02",
                lead="L2",
                channel="burst",
                loaded_at=LATE_TIMESTAMP,
            ),
            touch(4, "2024-01-20 10:00", account="A", channel="won"),
            touch(5, "2024-02-10 10:00", account="A", channel="won"),
        ],
        crm_parties=[party("A")],
        opportunities=[deal(1, "A", "2024-02-15")],
    )
    rows = values(
        attribution_restatements(spark, data_dir, day("2024-02-01")),
        "measure",
        "channel",
        *BRIDGE_COLUMNS,
    )
    assert rows == [
        ("weighted_enrollments", "burst", 0, 0, 0, 0, 0, 0),
        ("weighted_enrollments", "late", 0, 0, 0, 0, 0, 0),
        ("weighted_enrollments", "won", 0, 0, 0, 0, 0.5, 0.5),
        ("weighted_leads", "burst", 1, 1, -1, 0, 0, 1),
        ("weighted_leads", "late", 0, 1, 0, 0, 0, 1),
        ("weighted_leads", "won", 1, 0, 0, -0.5, 0, 0.5),
    ]


def test_compares_latest_two_snapshots(spark, tmp_path):
    def publish_run(channel, weight):
        select_list = f"1L AS touch_id, DATE '2024-01-01' AS date, '{channel}' AS channel, {weight}D AS window_weight"
        publish_snapshot(
            spark.sql(f"SELECT {select_list}, 1 AS enrolled"),
            str(tmp_path),
            "marketing_performance",
        )

    publish_run("radio", 1)
    with pytest.raises(FileNotFoundError, match="fewer than two"):
        restated_by_last_run(spark, str(tmp_path))
    publish_run("email", 0.5)
    publish_run("search", 0.25)
    restatements = restated_by_last_run(spark, str(tmp_path)).where(
        "measure = 'weighted_enrollments'"
    )
    assert values(restatements, "channel", *BRIDGE_COLUMNS) == [
        ("email", 0.5, 0, -0.5, 0, 0, 0),
        ("search", 0, 0.25, 0, 0, 0, 0.25),
    ]
