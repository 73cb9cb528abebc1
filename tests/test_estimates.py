"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from funnelworks.plans.attribution import reach
from funnelworks.plans.attribution.queries import (
    approx_channel_overlap,
    approx_heavy_entities,
)
from funnelworks.plans.payments.queries import (
    approx_payment_attach,
    approx_payment_quantiles,
)
from funnelworks.sources.stored import SnapshotTable
from tests.comparison import query_definition, run_sql


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_estimates_distinct_payers_per_period_from_compact_stored_sketches(
    spark, data_dir, tmp_path
):
    exact_sql = """
        SELECT method, grain, date_trunc(unit, date)::DATE AS start, count(DISTINCT org_id) AS orgs, count(*) AS n
        FROM defined, (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month'),
                              ('quarterly', 'quarter'), ('annually', 'year')) AS grains(grain, unit)
        WHERE org_id IS NOT NULL GROUP BY ALL
    """
    exact = {
        tuple(row.values())[:3]: row
        for row in query_definition(data_dir, "method_payments", exact_sql)
    }
    result = approx_payment_attach(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in result) == sorted(exact)
    for row in result:
        exact_row = exact[row[:3]]
        assert row.payment_count == exact_row["n"]
        assert row.organizations >= 1
        assert abs(row.organizations - exact_row["orgs"]) <= max(
            2, 0.05 * exact_row["orgs"]
        )
    sketches_df = SnapshotTable(spark, str(tmp_path / "daily_payer_sketches")).read()
    assert sketches_df.count() == sum(row.grain == "daily" for row in result)
    assert sketches_df.selectExpr("max(length(payers))").first()[0] < 10_000


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', date)::DATE AS month, method, list(amount ORDER BY amount) AS amounts
        FROM defined GROUP BY ALL
    """
    exact = {
        (r["month"], r["method"]): r["amounts"]
        for r in query_definition(data_dir, "method_payments", exact_sql)
    }
    result = approx_payment_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(exact)
    for row in result:
        amounts = exact[row.month, row.method]
        tolerance = 0.002 * len(amounts) + 1
        assert row.payment_count == len(amounts)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_pairwise_channel_overlap_is_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT lower(channel) AS name, list(entity_id) AS entities FROM defined
        WHERE channel IS NOT NULL AND entity_id IS NOT NULL GROUP BY 1
    """
    exact = {
        row["name"]: set(row["entities"])
        for row in query_definition(data_dir, "live_touches", exact_sql)
    }
    result = approx_channel_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == list(combinations(sorted(exact), 2))
    for row in result:
        a, b = exact[row.channel_a], exact[row.channel_b]
        assert (row.reach_a, row.reach_b) == pytest.approx(
            (len(a), len(b)), rel=0.03, abs=2
        )
        assert abs(row.shared - len(a & b)) <= max(2, 0.03 * len(a | b))


def test_channel_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    touches_df = spark.range(1_000_000).selectExpr(
        "if(id < 600000, 'a', 'b') AS channel",
        "string(if(id < 600000, id, id - 100000)) AS lead_id",
        "string(NULL) AS account_id",
        "false AS is_deleted",
    )
    [row] = reach.channel_overlap(touches_df).collect()
    assert (row.reach_a, row.reach_b) == pytest.approx((600_000, 400_000), rel=0.03)
    assert row.shared == pytest.approx(100_000, abs=0.03 * 900_000)


def test_heavy_hitters_include_all_frequent_entities_and_exclude_infrequent_ones(
    spark, data_dir
):
    exact_sql = """
        SELECT date_trunc('month', ts)::DATE AS month, coalesce(account_id, lead_id) AS entity, count(*) AS n,
               (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS total
        FROM touches WHERE ts IS NOT NULL AND entity IS NOT NULL GROUP BY 1, 2
    """
    exact = {
        (row["month"], row["entity"]): row
        for row in run_sql(data_dir, exact_sql).to_pylist()
    }
    result = {row[:2]: row for row in approx_heavy_entities(spark, data_dir).collect()}
    assert {
        key
        for key, exact_row in exact.items()
        if exact_row["n"] >= 0.002 * exact_row["total"]
    } <= result.keys()
    for key, row in result.items():
        assert row.month_rows == exact[key]["total"]
        assert exact[key]["n"] >= 0.001 * row.month_rows
        assert abs(row.touch_rows - exact[key]["n"]) <= 0.001 * row.month_rows


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    touches_df = spark.range(1_000_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-15 00:00:00' AS ts",
        "string(id) AS lead_id",
        "CASE WHEN id % 500 = 1 THEN 'heavy' WHEN id % 1100 = 2 THEN 'light' END AS account_id",
    )
    [row] = reach.find_heavy_hitters(touches_df).collect()
    assert (row.entity_id, row.touch_rows) == ("heavy", pytest.approx(2000, abs=500))
