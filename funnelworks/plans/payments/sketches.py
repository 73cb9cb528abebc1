"""Approximate metrics from compact, mergeable sketches, for queries that should not rescan all payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from funnelworks.functions.dates import month_of
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.periods import explode_by_grain

# 2^14 registers: at most about 8 KB per sketch, with a standard error of 0.8%.
PAYER_SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_payer_sketches(payments: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``payers`` and an exact payment count per method and day."""
    return (
        filter_not_null(payments, "org_id")
        .groupBy("method", "date")
        .agg(
            hll_sketch_agg("org_id", PAYER_SKETCH_LG_K).alias("payers"),
            count("*").alias("payment_count"),
        )
    )


def estimate_payers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paying organizations per method and period by merging the daily sketches."""
    return (
        explode_by_grain(sketches)
        .groupBy("method", "grain", "period_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("payers")).alias("organizations"),
            F.sum("payment_count").alias("payment_count"),
        )
    )


def payment_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate payment amount quantiles per month and method. Each estimate is an observed amount."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    monthly_stats = payments.groupBy(month_of("date").alias("month"), "method").agg(
        count("*").alias("payment_count"), estimates.alias("estimates")
    )
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return monthly_stats.withColumns(quantile_cols).drop("estimates")
