"""Response curves from a geo experiment in which each region switches channels on and off independently.

Weekly enrollments are modelled as region and week fixed effects plus one response curve per channel.
Every candidate curve of every channel is a column of one design matrix. Regions are aggregated in parallel into
Gram matrices, whose size does not depend on the row count, and the curves are selected from those matrices alone.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from funnelworks.models.media_mix import (
    HALF_SATURATIONS,
    MEAN_DELAYS_IN_WEEKS,
    QUARTER_WEEKS,
    adstock_kernel,
)
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.reshape import union_all
from funnelworks.session import register_pickle_by_value
from funnelworks.sources.workspace import materialize

register_pickle_by_value(__name__)

CURVE_PARAM_GRID = tuple(product(MEAN_DELAYS_IN_WEEKS, HALF_SATURATIONS))
# Regions are hashed into this many folds, one of which is held out for evaluation.
HOLDOUT_FOLDS = 5
MAX_COLUMNS = 4000

_COORDINATE_DESCENT_PASSES = 10
_CURVE_SCHEMA = """
    channel string, delay_weeks double, half_saturation double, ceiling double, weekly_spend double,
    holdout_error double, baseline_error double
"""


def build_regional_panel(
    region_spend: DataFrame, region_results: DataFrame
) -> DataFrame:
    """Build a panel by region, ``week`` and channel. ``value`` is the spend, or enrollments where channel is null."""

    def to_week_index(date_column: str):
        return floor((unix_date(date_column) + 3) / 7).alias("week")

    grouped_spend = region_spend.distinct().groupBy(
        "region_id", to_week_index("spend_date"), lower("channel").alias("channel")
    )
    grouped_results = filter_not_null(region_results, "enrollments").groupBy(
        "region_id", to_week_index("week_end")
    )
    return union_all(
        grouped_spend.agg(
            greatest(F.sum("spend"), lit(0)).cast("double").alias("value")
        ),
        grouped_results.agg(F.max("enrollments").cast("double").alias("value")),
    )


def _compute_gram_matrices(
    scales: np.ndarray,
    weeks: np.ndarray,
    result_weeks: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's train and holdout Gram matrices. Columns are curves, week dummies, then enrollments."""
    lags = np.subtract.outer(result_weeks, weeks)
    kernels = (
        adstock_kernel(delay, weeks[-1] - weeks[0] + 1)
        for delay in MEAN_DELAYS_IN_WEEKS
    )
    adstock_weights = np.array([kernel[lags] * (lags >= 0) for kernel in kernels])
    num_columns = len(scales) * len(CURVE_PARAM_GRID) + len(result_weeks) + 1
    gram_matrices = np.zeros((2, num_columns, num_columns))
    for batch in batches:
        for is_holdout, region_rows in zip(
            batch["held_out"].to_pylist(), batch["cells"]
        ):
            series_index, week, value = (
                field.to_numpy() for field in region_rows.values.flatten()
            )
            spend = np.zeros((len(weeks), len(scales) + 1))
            is_result = series_index == len(scales)
            spend[np.searchsorted(weeks, week), series_index] = value
            adstock = (adstock_weights @ (spend[:, :-1] / scales)).transpose(1, 2, 0)[
                ..., None
            ]
            curves = (adstock / (adstock + HALF_SATURATIONS)).reshape(
                -1, len(scales) * len(CURVE_PARAM_GRID)
            )
            design_matrix = np.hstack([curves, np.eye(len(result_weeks))])[
                np.searchsorted(result_weeks, week[is_result])
            ]
            observations = np.column_stack([design_matrix, value[is_result]])
            if len(observations):
                observations -= observations.mean(axis=0)
                gram_matrices[int(is_holdout)] += observations.T @ observations
    yield pa.record_batch(
        {
            "row": np.arange(2 * num_columns),
            "products": list(gram_matrices.reshape(-1, num_columns)),
        }
    )


def _sum_gram_rows(rows: pa.Table) -> pa.Table:
    return pa.table(
        {"row": rows["row"][:1], "products": [np.sum(rows["products"].to_numpy())]}
    )


def _residualize_gram_matrix(
    gram: np.ndarray, columns: list[int], control_columns: list[int]
) -> np.ndarray:
    """Return the Gram matrix of ``columns`` after regressing out ``control_columns`` (the Schur complement)."""
    cross_products = gram[np.ix_(columns, control_columns)]
    inverse = np.linalg.pinv(
        gram[np.ix_(control_columns, control_columns)], rcond=1e-10, hermitian=True
    )
    return gram[np.ix_(columns, columns)] - cross_products @ inverse @ cross_products.T


def _select_curves(gram: np.ndarray, num_channels: int) -> tuple[list[int], np.ndarray]:
    """Select one curve per channel by coordinate descent and return the column indices and non-negative ceilings."""
    selected = [
        channel * len(CURVE_PARAM_GRID) + len(CURVE_PARAM_GRID) // 2
        for channel in range(num_channels)
    ]
    for _, channel in product(range(_COORDINATE_DESCENT_PASSES), range(num_channels)):
        candidates = list(
            range(
                channel * len(CURVE_PARAM_GRID), (channel + 1) * len(CURVE_PARAM_GRID)
            )
        )
        residual_gram = _residualize_gram_matrix(
            gram, [*candidates, -1], selected[:channel] + selected[channel + 1 :]
        )
        selected[channel] = candidates[
            np.argmax(
                residual_gram[-1, :-1]
                / np.sqrt(np.maximum(residual_gram.diagonal()[:-1], 1e-9))
            )
        ]
    active_mask = np.ones(num_channels, bool)
    while True:
        columns = np.array(selected)[active_mask]
        ceilings = np.zeros(num_channels)
        ceilings[active_mask] = np.linalg.lstsq(
            gram[np.ix_(columns, columns)], gram[columns, -1], 1e-10
        )[0]
        if ceilings.min() >= 0:
            return selected, ceilings
        active_mask[ceilings.argmin()] = False


def fit_regional_curves(panel: DataFrame) -> DataFrame:
    """Fit one response curve per channel for ``propose_budget``, assuming spend is split evenly across regions.

    The errors are model-wide weekly RMSEs on the holdout regions, with and without the curves. Only weeks with
    results get a dummy column, so an outlier date adds at most one. Raises ``ValueError`` if those weeks and the
    candidate curves together exceed ``MAX_COLUMNS``.
    """
    spark = panel.sparkSession
    panel = materialize(panel, "regional-mix")
    is_holdout = pmod(xxhash64("region_id"), lit(HOLDOUT_FOLDS)) == 0
    spend_df = panel.where("channel IS NOT NULL AND value > 0")
    num_regions, num_holdout_rows, *week_sets = panel.agg(
        count_distinct("region_id"),
        count_if(is_holdout & isnull("channel")),
        *[
            collect_set(when(predicate("channel"), col("week")))
            for predicate in (isnotnull, isnull)
        ],
    ).first()
    num_channels = spend_df.select("channel").distinct().count()
    if not num_channels:
        return spark.createDataFrame([], _CURVE_SCHEMA)
    spend_weeks, result_weeks = (
        np.array(sorted(week_set), np.int64) for week_set in week_sets
    )
    weeks = np.union1d(spend_weeks, result_weeks)
    last_week = max(
        np.intersect1d(spend_weeks, result_weeks).tolist(), default=int(spend_weeks[-1])
    )
    if num_channels * len(CURVE_PARAM_GRID) + len(result_weeks) > MAX_COLUMNS:
        raise ValueError(
            f"{num_channels} channels over {len(result_weeks)} weeks are too many for one test"
        )

    # Candidate half-saturation points are multiples of the channel's mean spend per active region-week.
    in_last_quarter = col("week").between(last_week - QUARTER_WEEKS + 1, last_week)
    recent_weekly_spend = (
        F.sum(when(in_last_quarter, col("value")).otherwise(0)) / QUARTER_WEEKS
    )
    channel_names, scales, weekly_spends = zip(
        *sorted(
            spend_df.groupBy("channel").agg(avg("value"), recent_weekly_spend).collect()
        )
    )
    series_index = coalesce(
        array_position(lit(list(channel_names)), col("channel")) - 1, lit(num_channels)
    ).alias("series")
    by_region = panel.where(series_index >= 0).groupBy(
        "region_id", is_holdout.alias("held_out")
    )
    compute_partition_grams = partial(
        _compute_gram_matrices, np.array(scales), weeks, result_weeks
    )
    gram_rows = (
        by_region.agg(
            collect_list(struct(series_index, "week", "value")).alias("cells")
        )
        .mapInArrow(compute_partition_grams, "row long, products array<double>")
        .groupBy("row")
        .applyInArrow(_sum_gram_rows, "row long, products array<double>")
    )
    curve_columns = list(range(num_channels * len(CURVE_PARAM_GRID)))
    week_columns = list(
        range(len(curve_columns), len(curve_columns) + len(result_weeks))
    )
    gram_matrices = np.split(
        np.stack(gram_rows.toArrow().sort_by("row")["products"].to_numpy()), 2
    )
    train_gram, holdout_gram = (
        _residualize_gram_matrix(gram, [*curve_columns, -1], week_columns)
        for gram in gram_matrices
    )
    selected, ceilings = _select_curves(train_gram, num_channels)

    def compute_holdout_rmse(coefficients: np.ndarray) -> float:
        weights = np.append(-coefficients, 1)
        residual_sum_squares = (
            weights @ holdout_gram[np.ix_([*selected, -1], [*selected, -1])] @ weights
        )
        return float(np.sqrt(max(residual_sum_squares, 0) / max(num_holdout_rows, 1)))

    delays, saturations = np.array(CURVE_PARAM_GRID)[
        np.mod(selected, len(CURVE_PARAM_GRID))
    ].T
    curve_params = np.column_stack(
        [
            delays,
            saturations * scales * num_regions,
            ceilings * num_regions,
            weekly_spends,
        ]
    ).tolist()
    errors = compute_holdout_rmse(ceilings), compute_holdout_rmse(0 * ceilings)
    return spark.createDataFrame(
        [(name, *curve, *errors) for name, curve in zip(channel_names, curve_params)],
        _CURVE_SCHEMA,
    )
