"""Forecasting daily payment volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from funnelworks.functions.numbers import money
from funnelworks.operators.filters import filter_as_of
from funnelworks.operators.spines import date_spine, densify
from funnelworks.plans.payments.volume import payment_method_dimension
from funnelworks.sources.workspace import materialize

FORECAST_START_DATE = date(2025, 5, 1)
HALF_LIFE_DAYS = 91


def forecast_volume(
    payments: DataFrame,
    start_date: date = FORECAST_START_DATE,
    days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` volume per payment method for ``days`` days from ``start_date``.

    Daily volume is modelled as the weekday mean times a linear trend. Both are fitted by weighted least squares
    to every day since the earliest payment. Weights decay exponentially with a half-life of ``half_life_days``.
    """
    end_date = start_date + timedelta(days=days - 1)
    volumes = (
        filter_as_of(payments, "date", end_date)
        .groupBy("method", "date")
        .agg(F.sum("amount").alias("amount"))
    )
    volumes = materialize(volumes, "daily-volumes")
    history_start = volumes.agg(least(F.min("date"), lit(start_date))).first()[0]
    day_index = datediff("date", lit(start_date)).cast("double")
    decay_weight = when(day_index < 0, F.pow(2.0, day_index / half_life_days))
    volume = col("amount").cast("double")
    weekday_mean = col("usual")

    # Window partitions stay small because each method has one row per day.
    def weighted_mean(
        value: Column, weight: Column, *partition_columns: Column
    ) -> Column:
        window = Window.partitionBy("method", *partition_columns)
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    daily = densify(
        date_spine(payment_method_dimension(payments), history_start, end_date),
        volumes,
        ["amount"],
    )
    seasonal = daily.withColumn(
        "usual", weighted_mean(volume, decay_weight, weekday("date"))
    )
    deseasonalized = try_divide(volume, weekday_mean)
    trend_weight = decay_weight * weekday_mean * weekday_mean
    centred = seasonal.withColumns(
        {
            "level": weighted_mean(deseasonalized, trend_weight),
            "offset": day_index - weighted_mean(day_index, trend_weight),
        }
    )
    offset = col("offset")
    covariance = weighted_mean(offset * (deseasonalized - col("level")), trend_weight)
    slope = try_divide(covariance, weighted_mean(offset**2, trend_weight))
    forecast = greatest(
        weekday_mean * (col("level") + zeroifnull(slope) * offset), lit(0.0)
    )
    forecasts = centred.withColumn("forecast", forecast).where(day_index >= 0)
    return forecasts.select(
        "method", "date", money("amount").alias("actual"), "forecast"
    )
