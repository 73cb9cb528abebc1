"""Test that the models outperform simple baselines on holdout data without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from funnelworks import CALENDAR, Tables
from funnelworks.models import forecasts, media_mix, queries, recommendations, scores
from funnelworks.plans.payments.volume import method_payments
from funnelworks.plans.upsell.features import FEATURE_NAMES
from tests.comparison import query_definition, run_sql
from tests.inputs import day, values

LEAD_OUTCOMES_SQL = """
    SELECT lead_id, EXISTS (
        FROM defined later WHERE later.lead_id = f.lead_id AND later.account_id IS NOT NULL
                             AND later.ts <= f.ts + INTERVAL 1440 HOUR)::INT AS converted
    FROM (SELECT DISTINCT ON (lead_id) * FROM defined WHERE ts IS NOT NULL ORDER BY ts, touch_id) f
    JOIN crm_parties ON party_id = lead_id AND kind = 'lead'
    WHERE account_id IS NULL AND ts::DATE BETWEEN '2024-12-01' AND '2025-03-31'
    ORDER BY 1
"""
EXIT_OUTCOMES_SQL = """
    SELECT org_id, EXISTS (
        FROM plan_history h WHERE h.org_id = o.org_id AND movetofree = 1
                              AND ts::DATE BETWEEN enrollment_date AND enrollment_date + 90)::INT AS exited
    FROM orgs o WHERE enrollment_date BETWEEN '2024-10-01' AND '2025-02-28'
    ORDER BY 1
"""


def area_under_curve(labels: pd.Series, predictions: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (predictions.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("folder", "floor"), [("messy_dir", 0), ("sample_dir", 0.55), ("large_dir", 0.62)]
)
def test_lead_scores_meet_auc_threshold(request, spark, folder, floor):
    data_dir = request.getfixturevalue(folder)
    result = (
        queries.lead_conversion_model(spark, data_dir).toPandas().sort_values("lead_id")
    )
    assert result[["lead_id", "converted"]].to_dict("records") == query_definition(
        data_dir, "live_touches", LEAD_OUTCOMES_SQL
    )
    assert result.score.between(0, 1).all()
    assert not floor or area_under_curve(result.converted, result.score) >= floor


def test_exit_scores_meet_auc_threshold_and_are_calibrated(spark, large_dir):
    result = queries.early_exit_model(spark, large_dir).toPandas().sort_values("org_id")
    assert (
        result[["org_id", "exited"]].to_dict("records")
        == run_sql(large_dir, EXIT_OUTCOMES_SQL).to_pylist()
    )
    assert area_under_curve(result.exited, result.score) >= 0.62
    assert result.score.mean() == pytest.approx(result.exited.mean(), abs=0.06)


def test_exit_scores_have_no_target_leakage(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    full_history_scores, truncated_history_scores = (
        dict(values(scores.score_early_exit(history, tables.orgs), "org_id", "score"))
        for history in (
            tables.plan_history,
            tables.plan_history.where("ts < DATE '2024-10-01'"),
        )
    )
    assert truncated_history_scores == pytest.approx(full_history_scores, abs=1e-4)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_eltv_model_outperforms_median_baseline(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.eltv_model(spark, data_dir).toPandas()
    customers = run_sql(
        data_dir, "FROM orgs WHERE enrollment_date IS NOT NULL"
    ).to_pandas()
    is_training = customers.eltv_2.notna() & (
        customers.enrollment_date < day("2025-01-01")
    )
    assert sorted(result.org_id) == sorted(customers.org_id[~is_training])
    assert result.predicted.between(0, np.inf, inclusive="left").all()
    actual = result.actual.astype(float)
    median = customers.eltv_2[is_training].astype(float).median()
    assert (actual - result.predicted).abs().mean() <= 0.6 * (
        actual - median
    ).abs().mean()


def test_eltv_model_handles_unseen_and_null_categories(spark, make_tables):
    training_orgs = [
        {
            "org_id": org,
            "tier": tier,
            "eltv_2": Decimal(value),
            "enrollment_date": day("2024-01-01"),
        }
        for org, (tier, value) in enumerate([("small", 100), ("large", 10_000)] * 40)
    ]
    scoring_orgs = [
        {"org_id": org, "tier": tier, "enrollment_date": day("2025-02-01")}
        for org, tier in enumerate(["SMALL ", "new", None, "large"], start=100)
    ]
    result = values(
        queries.eltv_model(spark, make_tables(orgs=training_orgs + scoring_orgs)),
        "org_id",
        "predicted",
    )
    small, unseen, missing, large = (predicted for _, predicted in result)
    assert small < 200 < unseen == missing < 5000 < large


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_four_segments_explain_most_payment_mix_variance(request, spark, folder):
    result = queries.payer_segments(spark, request.getfixturevalue(folder)).toPandas()
    shares = result[["card_share", "instant_share", "ach_share"]]
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(result.segment) == {0, 1, 2, 3}
    assert result.groupby(list(shares)).segment.nunique().max() == 1
    within_cluster_sse = (
        np.square(shares - shares.groupby(result.segment).transform("mean"))
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.2 * np.square(shares - shares.mean()).to_numpy().sum()
    )


def test_payment_mix_includes_null_dates_and_excludes_test_charges(spark, make_tables):
    payments = [
        {"org_id": 1, "card_amount": Decimal(30), "instant_amount": Decimal(1)},
        {
            "org_id": 1,
            "ach_amount": Decimal(10),
            "card_amount": Decimal(-5),
            "payment_date": day("2024-01-01"),
        },
        {"org_id": 2, "card_amount": Decimal("0.5")},
        {"card_amount": Decimal(9)},
    ]
    assert values(queries.payer_segments(spark, make_tables(payments=payments))) == [
        (1, 0.75, 0.0, 0.25, 0)
    ]


def test_assigns_one_segment_per_mix_when_fewer_mixes_than_segments(spark, make_tables):
    payments = [
        {"org_id": org, f"{method}_amount": Decimal(9)}
        for org, method in enumerate(["card", "card", "ach"])
    ]
    first, second, third = values(
        queries.payer_segments(spark, make_tables(payments=payments)),
        "org_id",
        "segment",
    )
    assert first[1] == second[1] != third[1]


def test_near_identical_payment_mixes_use_all_four_segments(spark, make_tables):
    payments = [
        {"org_id": org, "card_amount": Decimal(10**7), "ach_amount": Decimal(2 + org)}
        for org in range(200)
    ]
    result = queries.payer_segments(spark, make_tables(payments=payments)).toPandas()
    assert set(result.segment) == {0, 1, 2, 3}
    residuals = result.ach_share - result.groupby("segment").ach_share.transform("mean")
    assert (
        np.square(residuals).sum()
        <= 0.2 * np.square(result.ach_share - result.ach_share.mean()).sum()
    )


def get_features_by_org(data_dir, cutoff_date):
    sql = f"""
        SELECT org_id, list(feature) AS features FROM defined JOIN (
            SELECT DISTINCT ON (org_id) org_id, history_id FROM plan_history
            WHERE org_id IS NOT NULL AND ts < '{cutoff_date}' ORDER BY ts DESC, history_id DESC) USING (history_id)
        WHERE flag <> '0' GROUP BY org_id
    """
    return {
        row["org_id"]: set(row["features"])
        for row in query_definition(data_dir, "feature_flags", sql)
    }


@pytest.mark.parametrize(
    ("folder", "factor"), [("sample_dir", 0.8), ("large_dir", 1.05)]
)
def test_recommendation_hit_rate_against_popularity_baseline(
    request, spark, folder, factor
):
    data_dir = request.getfixturevalue(folder)
    current_features = get_features_by_org(data_dir, "2025-01-01")
    future_features = get_features_by_org(data_dir, "9999-01-01")
    recommended = defaultdict(set)
    for org, _, feature in queries.next_feature_model(spark, data_dir).collect():
        recommended[org].add(feature)
    assert recommended.keys() == {
        org for org, features in current_features.items() if len(features) <= 19
    }
    assert all(
        len(features - current_features[org]) == 3
        for org, features in recommended.items()
    )

    feature_counts = Counter(
        feature for features in current_features.values() for feature in features
    )
    popular = sorted(
        FEATURE_NAMES, key=lambda feature: (-feature_counts[feature], feature)
    )
    baseline = {
        org: {
            *[feature for feature in popular if feature not in current_features[org]][
                :3
            ]
        }
        for org in recommended
    }

    def count_hits(predictions):
        return sum(
            bool(features & future_features.get(org, set()))
            for org, features in predictions.items()
        )

    assert count_hits(recommended) >= factor * count_hits(baseline)


def test_recommendations_ignore_history_after_cutoff(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    truncated_result = recommendations.recommend_next_features(
        tables.plan_history.where("ts < DATE '2025-01-01'"), tables.orgs
    )
    assert values(truncated_result) == values(
        queries.next_feature_model(spark, messy_dir)
    )


@pytest.mark.parametrize(
    ("folder", "factor"), [("sample_dir", 0.9), ("large_dir", 0.6)]
)
def test_forecast_outperforms_trailing_mean_baseline(request, spark, folder, factor):
    data_dir = request.getfixturevalue(folder)
    baseline_sql = """
        SELECT method, sum(amount) / 28 AS mean FROM defined
        WHERE date BETWEEN '2025-04-03' AND '2025-04-30' GROUP BY method
    """
    means = {
        row["method"]: row["mean"]
        for row in query_definition(data_dir, "method_payments", baseline_sql)
    }
    result = queries.gmv_forecast(spark, data_dir).toPandas()
    actual = result.actual.astype(float)
    assert len(result) == 42
    assert (actual - result.forecast).abs().sum() <= factor * (
        actual - result.method.map(means)
    ).abs().sum()


def test_forecast_reproduces_weekly_seasonality_without_leakage(spark, make_tables):
    start_date = day("2025-05-01")
    history = [
        {"payment_date": start_date - timedelta(n), "ach_amount": Decimal(10 + -n % 7)}
        for n in range(1, 200)
    ]
    data_dir = make_tables(
        payments=[*history, {"payment_date": start_date, "ach_amount": Decimal(9999)}]
    )
    result = forecasts.forecast_volume(
        method_payments(Tables(spark, data_dir).payments), start_date, days=7
    )
    ach = values(result.where("method = 'ACH'"), "date", "actual", "forecast")
    assert [forecast for _, _, forecast in ach] == pytest.approx(range(10, 17))
    assert ach[0][1] == 9999
    assert values(result.where("method != 'ACH'"), "forecast") == [0.0] * 14


def test_forecast_uses_full_history_with_exponential_decay(spark, make_tables):
    def get_mean_forecast(payments, **options):
        result = queries.gmv_forecast(spark, make_tables(payments=payments), **options)
        return np.mean(values(result.where("method = 'ACH'"), "forecast"))

    start_date = day("2025-05-01")
    linear_trend = [
        {"payment_date": start_date - timedelta(age), "ach_amount": Decimal(1000 - age)}
        for age in range(1, 701)
    ]
    assert get_mean_forecast(linear_trend) == pytest.approx(1006.5, rel=0.001)
    with_outlier = [
        *linear_trend,
        {"payment_date": start_date - timedelta(600), "ach_amount": Decimal(20_000)},
    ]
    assert (
        get_mean_forecast(with_outlier, half_life_days=1000)
        < get_mean_forecast(with_outlier)
        < 1006
    )


def make_synthetic_panel(delays, noise):
    rng, panels = np.random.default_rng(4), []
    for index, delay in enumerate(delays):
        spend = np.repeat(rng.uniform(0, 2000, 40), 3)
        lags = np.arange(120)
        kernel = (lags + 1) * (delay / (delay + 2)) ** lags
        adstock = np.convolve(spend, kernel / kernel.sum())[:120]
        enrollments = 30 + 400 * adstock / (adstock + 1000) + rng.normal(0, noise, 120)
        columns = {
            "week": lags,
            "spend": spend,
            "enrollments": enrollments,
            "others": 50,
        }
        panels.append(pd.DataFrame({"channel": f"c{index:02}", **columns}))
    return pd.concat(panels)


def test_media_mix_recovers_per_channel_delays(spark):
    delays = [0.25, 1, 2, 4, 6] * 4
    curves = media_mix.fit_response_curves(
        spark.createDataFrame(make_synthetic_panel(delays, noise=5))
    )
    assert [delay for _, delay in values(curves, "channel", "delay_weeks")] == delays


def test_backtest_evaluates_curve_after_cross_channel_shrinkage(spark):
    def fit_first_channel_curve(peer_scale):
        panel = make_synthetic_panel([2] * 3, noise=60)
        panel.loc[panel.channel != "c00", "enrollments"] *= peer_scale
        return (
            media_mix.fit_response_curves(spark.createDataFrame(panel))
            .where("channel = 'c00'")
            .first()
        )

    with_weak_peers = fit_first_channel_curve(0.01)
    with_strong_peers = fit_first_channel_curve(3)
    assert with_weak_peers.delay_weeks == with_strong_peers.delay_weeks
    assert with_weak_peers.baseline_error == pytest.approx(
        with_strong_peers.baseline_error
    )
    assert with_weak_peers.holdout_error != pytest.approx(
        with_strong_peers.holdout_error
    )


def test_media_mix_recovers_true_delay_and_reallocates_budget_to_effective_channel(
    spark,
):
    rng = np.random.default_rng(3)
    weeks, panels = 120, []
    for channel, ceiling in {"works": 200, "idle": 0, "weak": 110}.items():
        spend = np.repeat(rng.uniform(100, 1900, weeks // 4), 4)
        adstock = np.convolve(
            spend, [0.15, 0.2, 0.2, 0.15, 0.1, 0.08, 0.05, 0.04, 0.03]
        )[:weeks]
        enrollments = rng.poisson(30 + ceiling * adstock / (adstock + 1000))
        columns = {
            "week": range(weeks),
            "spend": spend,
            "enrollments": enrollments,
            "others": 50,
        }
        panels.append(pd.DataFrame({"channel": channel, **columns}))
    curves = media_mix.fit_response_curves(spark.createDataFrame(pd.concat(panels)))
    empty_mapping = spark.createDataFrame([], "channel string, super_group string")
    ineffective, weak, effective = (
        media_mix.propose_budget(curves, empty_mapping, CALENDAR)
        .orderBy("channel")
        .collect()
    )
    assert 2 <= effective.delay_weeks <= 4
    assert effective.max_weekly_enrollments == pytest.approx(200, rel=0.3)
    assert effective.holdout_error < effective.baseline_error
    assert effective.proposed_budget > effective.current_budget
    plans = (ineffective, weak, effective)
    assert sum(plan.proposed_budget for plan in plans) == pytest.approx(
        sum(plan.current_budget for plan in plans)
    )


def test_budget_is_unchanged_when_curve_fails_backtest(spark):
    curves = spark.sql("""
        SELECT *, 1D AS delay_weeks, 100D AS half_saturation, 100D AS weekly_spend, 5D AS baseline_error
        FROM VALUES ('strong', 90D, 1D), ('unproven', 900D, 5D), ('weak', 9D, 1D) AS (channel, ceiling, holdout_error)
    """)
    plan = media_mix.propose_budget(
        curves,
        spark.createDataFrame([], "channel string, super_group string"),
        CALENDAR,
    )
    budgets = sorted(plan.select("channel", "proposed_budget", "held").collect())
    assert budgets == [
        ("strong", 1950, False),
        ("unproven", 1300, True),
        ("weak", 650, False),
    ]


def test_regional_media_mix_recovers_curves_despite_seasonality_duplicates_and_outlier_dates(
    spark, make_tables
):
    rng = np.random.default_rng(5)
    start_date = day("2024-01-01")
    weeks = 60
    regions = 50
    true_params = {"Fast": (0.25, 30), "Idle": (1, 0), "Slow": (4, 50)}
    seasonality, spend, results = 2 + np.sin(np.arange(weeks) / 5), [], []
    for region in range(regions):
        expected = 20 * seasonality + region
        for channel, (delay, ceiling) in true_params.items():
            costs = (
                np.repeat(rng.integers(0, 2, 20) * rng.integers(20, 200, 20), 3)
                * seasonality.round()
            )
            adstock = np.convolve(costs, media_mix.adstock_kernel(delay, weeks))[:weeks]
            expected = expected + ceiling * adstock / (adstock + 220)
            for week in np.flatnonzero(costs).tolist():
                line = {
                    "line_id": len(spend),
                    "region_id": region,
                    "channel": channel,
                    "spend": Decimal(costs[week]),
                }
                spend += [
                    line | {"spend_date": start_date + timedelta(7 * week + week % 7)}
                ] * (1 + region % 2)
        for week, count in enumerate(rng.normal(expected, 1).round().astype(int)):
            observed = None if (week + region) % 17 == 0 else count
            results.append(
                {
                    "region_id": region,
                    "week_end": start_date + timedelta(7 * week + 6),
                    "enrollments": observed,
                }
            )
    spend += [
        spend[0] | {"line_id": -year, "spend_date": day(f"{year}-01-01")}
        for year in (1900, 2999)
    ]
    plan = queries.regional_media_mix(
        spark, make_tables(region_spend=spend, region_results=results + results[:99])
    )
    fast, ineffective, slow = plan.orderBy("channel").collect()
    assert (fast.delay_weeks, slow.delay_weeks) == (0.25, 4)
    assert [
        row.max_weekly_enrollments / regions for row in (fast, ineffective, slow)
    ] == pytest.approx([30, 0, 50], abs=2)
    assert fast.holdout_error < 0.2 * fast.baseline_error
    assert ineffective.proposed_budget == pytest.approx(ineffective.current_budget / 2)


@pytest.mark.parametrize(
    "model", [queries.media_mix_budget, queries.regional_media_mix]
)
@pytest.mark.parametrize("folder", ["messy_dir", "large_dir"])
def test_proposed_budget_preserves_total_and_respects_bounds(
    request, spark, folder, model
):
    plan = model(spark, request.getfixturevalue(folder))
    assert plan.where(col("quarter") != day("2025-07-01")).isEmpty()
    plan = plan.toPandas()
    assert plan.notna().all(axis=None)
    assert plan.proposed_budget.sum() == pytest.approx(plan.current_budget.sum())
    assert plan.proposed_share.sum() == pytest.approx(1)
    assert (
        (plan.proposed_budget - plan.current_budget).abs()
        <= 0.5001 * plan.current_budget
    ).all()
    assert (
        plan.enrollments_at_proposed.sum() >= plan.enrollments_at_current.sum() - 1e-9
    )
