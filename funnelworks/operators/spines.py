"""Date spines: dense grids of dates and dimensions, so that days without activity are reported as zero."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit

from funnelworks.functions.columns import sums


def single_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, as a placeholder for a series without dimensions."""
    return spark.range(1, numPartitions=1).drop("id")


def literal_dimension(
    spark: SparkSession, name: str, values: Sequence[object]
) -> DataFrame:
    return single_row(spark).select(explode(lit(list(values))).alias(name))


def date_spine(
    dimensions: DataFrame, start_date: date, end_date: date, step: str = "day"
) -> DataFrame:
    """Repeat each row for every ``date`` from ``start_date`` through ``end_date``, stepping by 'day' or 'month'."""
    dates_expr = f"sequence(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 {step})"
    return dimensions.selectExpr(f"explode({dates_expr}) AS date", "*")


def observed_spine(dimensions: DataFrame, observations: DataFrame) -> DataFrame:
    """Repeat each row for every ``date`` that occurs in the observations.

    A scalar subquery collects the distinct dates into one array, bounded by the date range rather than the row count.
    """
    dates = observations.select("date").distinct().agg(collect_list("date"))
    return dimensions.select(dates.scalar().alias("date"), "*").withColumn(
        "date", explode("date")
    )


def densify(spine: DataFrame, facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the facts for each spine row, filling gaps with 0. Facts that match no spine row are dropped.

    The spine is unioned with the facts before aggregating, which avoids a join.
    """
    keys = spine.columns
    combined = facts.select(*keys, *measures).unionByName(
        spine.withColumn("_on_spine", lit(True)), allowMissingColumns=True
    )
    totals = combined.groupBy(*keys).agg(
        *sums(measures), F.max("_on_spine").alias("_on_spine")
    )
    return totals.where("_on_spine").drop("_on_spine")
