"""Media mix model with per-channel adstock and saturation, and budget allocation based on the fitted curves.

A channel's weekly enrollments are modelled as a baseline plus ``ceiling * x / (x + half_saturation)``,
where x is its adstocked spend. The baseline is a regression on the other channels' enrollments, which
controls for growth, seasonality and promotions. The fit is observational and does not establish causality,
so the proposed budget should be tested, and no channel's budget changes by more than 50%.
"""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from funnelworks.functions.dates import period_start
from funnelworks.models.linear import label
from funnelworks.operators.filters import filter_as_of, filter_not_null
from funnelworks.operators.ranking import earliest_per_key
from funnelworks.operators.reshape import union_all
from funnelworks.operators.spines import densify
from funnelworks.plans.leads.categories import categorize
from funnelworks.reporting_calendar import Calendar
from funnelworks.session import register_pickle_by_value
from funnelworks.sources.workspace import materialize

register_pickle_by_value(__name__)

QUARTER_WEEKS = 13
MEAN_DELAYS_IN_WEEKS = (0.25, 0.5, 1, 1.5, 2, 3, 4, 6)
# Candidate half-saturation points, as multiples of a channel's mean weekly spend.
HALF_SATURATIONS = (0.25, 0.5, 1, 2, 4)
# Maximum relative change in a channel's budget, and the number of steps between its lower and upper bounds.
MAX_SHIFT = 0.5
BUDGET_STEPS = 20
# Number of backtests. Backtest n excludes the last n quarters from training and evaluates on the first of them.
BACKTESTS = 4
# Weight of the mean loss across channels when selecting a curve's shape. Pooled because channels share a sales cycle.
SHAPE_POOLING = 0.2

_FIT_SCHEMA = """
    channel string, quarters_left_out int, delay_weeks double, saturation double, misfit double,
    mean_spend double, weekly_spend double, efficiency double, precision double,
    tested_signal array<double>, tested_unexplained array<double>
"""


def build_weekly_panel(
    ad_spend: DataFrame, enrollments: DataFrame, orgs: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate spend, enrollments by signup channel and all other enrollments per paid channel and full ``week``."""
    first_monday = calendar.start + timedelta(days=-calendar.start.weekday() % 7)
    num_weeks = ((calendar.report_date - first_monday).days + 1) // 7
    if num_weeks < (BACKTESTS + 2) * QUARTER_WEEKS:
        raise ValueError(
            f"a media mix needs at least {BACKTESTS + 2} quarters of history"
        )
    spend_facts = filter_not_null(ad_spend, "channel").select(
        col("spend_date").alias("date"), label("channel"), "spend"
    )
    enrollment_facts = enrollments.join(
        orgs.selectExpr("org_id", "signup_channel AS channel"), "org_id", "left"
    ).select(
        to_date("enrollment_ts").alias("date"),
        label("channel"),
        lit(1).alias("enrollments"),
    )
    facts = filter_as_of(
        union_all(spend_facts, enrollment_facts),
        "date",
        first_monday + timedelta(weeks=num_weeks, days=-1),
        first_monday,
    )
    week = floor(datediff("date", lit(first_monday)) / 7).alias("week")
    totals = facts.groupBy("channel", week).agg(
        F.sum("spend").cast("double").alias("spend"),
        count("enrollments").alias("enrollments"),
    )
    totals = materialize(totals, "media-mix")
    paid_channels = totals.where("spend > 0").select("channel").distinct()
    spine = paid_channels.withColumn(
        "week", expr(f"explode(sequence(0L, {num_weeks - 1}))")
    )
    market_totals = totals.groupBy("week").agg(F.sum("enrollments").alias("market"))
    dense_panel = densify(spine, totals, ["spend", "enrollments"]).join(
        market_totals, "week", "left"
    )
    return dense_panel.selectExpr(
        "channel",
        "week",
        "greatest(spend, 0) AS spend",
        "enrollments",
        "coalesce(market, 0) - enrollments AS others",
    )


def adstock_kernel(mean_delay: float, num_weeks: int) -> np.ndarray:
    """Return normalized weekly adstock weights from lag 0 that rise and then decay, with mean lag ``mean_delay``."""
    lags = np.arange(num_weeks)
    kernel = (lags + 1) * (mean_delay / (mean_delay + 2)) ** lags
    return kernel / kernel.sum()


def _compute_response(
    spend: np.ndarray, mean_delay: float, half_saturation: float
) -> np.ndarray:
    adstock = np.convolve(spend, adstock_kernel(mean_delay, len(spend)))[: len(spend)]
    return adstock / (adstock + half_saturation)


def _fit_candidate_curves(key: tuple, panel: pd.DataFrame) -> pd.DataFrame:
    """Fit every candidate curve to one channel's training weeks, holding out the following quarter for evaluation."""
    channel, quarters_left_out = key
    panel = panel.sort_values("week")
    num_train_weeks = len(panel) - quarters_left_out * QUARTER_WEEKS
    train = slice(num_train_weeks)
    holdout = slice(num_train_weeks, num_train_weeks + QUARTER_WEEKS)
    baseline = np.column_stack([np.ones(len(panel)), panel["others"]])

    def residualize(values: np.ndarray) -> np.ndarray:
        return (
            values
            - baseline @ np.linalg.lstsq(baseline[train], values[train], rcond=None)[0]
        )

    spend = panel["spend"].to_numpy()
    mean_spend = spend[train].mean() or spend.mean()
    baseline_residuals = residualize(panel["enrollments"].to_numpy(float))
    fits = []
    for delay, saturation in product(MEAN_DELAYS_IN_WEEKS, HALF_SATURATIONS):
        # Scale the response so that its coefficient is enrollments per unit of spend at the mean spend.
        signal = residualize(
            _compute_response(spend, delay, saturation * mean_spend)
            * (1 + saturation)
            * mean_spend
        )
        signal_sum_squares = max(signal[train] @ signal[train], 1e-9)
        efficiency = signal[train] @ baseline_residuals[train] / signal_sum_squares
        residuals = baseline_residuals - max(efficiency, 0) * signal
        # Floor the variance at that of one unexplained enrollment, even for channels with no enrollments.
        residual_variance = max(np.square(residuals[train]).mean(), 1 / num_train_weeks)
        fits.append(
            {
                "delay_weeks": delay,
                "saturation": saturation,
                "misfit": np.log(residual_variance),
                "efficiency": efficiency,
                "precision": signal_sum_squares / residual_variance,
                "tested_signal": signal[holdout],
                "tested_unexplained": baseline_residuals[holdout],
            }
        )
    return pd.DataFrame(fits).assign(
        channel=channel,
        quarters_left_out=quarters_left_out,
        mean_spend=mean_spend,
        weekly_spend=spend[train][-QUARTER_WEEKS:].mean(),
    )


def fit_response_curves(panel: DataFrame) -> DataFrame:
    """Fit one response curve per channel and report its weekly backtest MAE alongside that of the baseline alone.

    Channels are fitted in parallel, and each group is bounded at one row per week. A channel's efficiency
    (enrollments per unit of spend) is shrunk toward the mean across channels, more so for less precise estimates.
    Each backtest repeats the full procedure on its training weeks, so it evaluates the same method as the final fit.
    """
    folds = panel.withColumn(
        "quarters_left_out", expr(f"explode(sequence(0, {BACKTESTS}))")
    )
    fits = folds.groupBy("channel", "quarters_left_out").applyInPandas(
        _fit_candidate_curves, _FIT_SCHEMA
    )
    pooled_loss = avg("misfit").over(
        Window.partitionBy("quarters_left_out", "delay_weeks", "saturation")
    )
    scored_fits = fits.withColumn(
        "misfit", (1 - SHAPE_POOLING) * col("misfit") + SHAPE_POOLING * pooled_loss
    )
    best_fits = earliest_per_key(
        scored_fits, ["channel", "quarters_left_out"], ["misfit"]
    )

    fold_window = Window.partitionBy("quarters_left_out")
    mean_efficiency = expr("sum(efficiency * mean_spend)").over(fold_window) / F.sum(
        "mean_spend"
    ).over(fold_window)
    relative_precision = col("precision") * col("average") ** 2
    shrunk_efficiency = greatest(
        (relative_precision * col("efficiency") + col("average"))
        / (relative_precision + 1),
        lit(0.0),
    )
    shrunk_fits = best_fits.withColumn(
        "average", greatest(mean_efficiency, lit(0.0))
    ).withColumn("efficiency", shrunk_efficiency)

    def compute_backtest_mae(efficiency_sql: str) -> Column:
        abs_errors_sql = f"zip_with(tested_unexplained, tested_signal, (seen, signal) -> abs(seen - {efficiency_sql} * signal))"
        mae_sql = f"aggregate({abs_errors_sql}, 0D, (total, miss) -> total + miss) / {QUARTER_WEEKS}"
        return expr(f"avg(if(quarters_left_out > 0, {mae_sql}, NULL))").over(
            Window.partitionBy("channel")
        )

    curves = shrunk_fits.withColumns(
        {
            "half_saturation": expr("saturation * mean_spend"),
            "ceiling": expr("efficiency * (1 + saturation) * mean_spend"),
            "holdout_error": compute_backtest_mae("efficiency"),
            "baseline_error": compute_backtest_mae("0"),
        }
    )
    return materialize(
        curves.where("quarters_left_out = 0").drop(
            "tested_signal", "tested_unexplained"
        ),
        "media-mix",
    )


def _predict_weekly_enrollments(spend: Column) -> Column:
    return col("ceiling") * spend / (spend + col("half_saturation"))


def propose_budget(
    curves: DataFrame, channels: DataFrame, calendar: Calendar
) -> DataFrame:
    """Reallocate the last 13 weeks' total spend across channels to maximize next quarter's enrollments.

    A channel whose curve does not outperform the baseline is ``held`` at its current budget. The others start at
    their minimum, and the remainder is allocated greedily in steps by marginal return. This is optimal because
    every response curve is concave.
    """
    current_spend = col("weekly_spend")
    is_held = expr("holdout_error >= baseline_error")
    max_shift = when(is_held, 0.0).otherwise(MAX_SHIFT)
    min_spend = (1 - max_shift) * current_spend
    step_size = 2 * max_shift * current_spend / BUDGET_STEPS
    step_start = min_spend + col("step") * step_size
    marginal_return = try_divide(
        _predict_weekly_enrollments(step_start + step_size)
        - _predict_weekly_enrollments(step_start),
        step_size,
    )
    # An unpartitioned window is safe here because each channel has a small, fixed number of steps.
    return_window = Window.orderBy(marginal_return.desc(), "step", "channel")
    available_budget = F.sum(step_size / 2).over(
        return_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    remaining_budget = (
        available_budget - F.sum(step_size).over(return_window) + step_size
    )
    allocation = (
        curves.withColumn("step", expr(f"explode(sequence(0, {BUDGET_STEPS - 1}))"))
        .withColumn("bought", least(step_size, greatest(remaining_budget, lit(0.0))))
        .groupBy(*curves.columns)
        .agg((min_spend + F.sum("bought")).alias("proposed"))
    )
    return categorize(allocation, channels).select(
        add_months(period_start(lit(calendar.report_date), "quarterly"), 3).alias(
            "quarter"
        ),
        "channel",
        "category",
        "delay_weeks",
        col("half_saturation").alias("half_saturation_weekly_spend"),
        col("ceiling").alias("max_weekly_enrollments"),
        (QUARTER_WEEKS * current_spend).alias("current_budget"),
        (QUARTER_WEEKS * col("proposed")).alias("proposed_budget"),
        zeroifnull(
            try_divide("proposed", curves.agg(F.sum(current_spend)).scalar())
        ).alias("proposed_share"),
        (QUARTER_WEEKS * _predict_weekly_enrollments(current_spend)).alias(
            "enrollments_at_current"
        ),
        (QUARTER_WEEKS * _predict_weekly_enrollments(col("proposed"))).alias(
            "enrollments_at_proposed"
        ),
        "holdout_error",
        "baseline_error",
        is_held.alias("held"),
    )
