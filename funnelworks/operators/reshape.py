"""Helpers to union, sort and reshape reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr

from funnelworks.functions.dates import GRAINS


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


def sort_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. End ``columns`` with a unique column so that a hot key can span partitions."""
    return df.orderBy(*map(asc_nulls_last, columns))


def stack_metrics(
    df: DataFrame, category_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into rows labelled by ``type``, then pivot to one column per grain."""
    stack_args = ", ".join(f"'{metric}', double(`{metric}`)" for metric in metrics)
    stacked = df.selectExpr(
        "date",
        f"`{category_col}` AS category",
        "grain",
        f"stack({len(metrics)}, {stack_args}) AS (type, value)",
    )
    grain_cols = [
        expr(f"max(if(grain = '{grain}', value, NULL)) AS {grain}") for grain in GRAINS
    ]
    return stacked.groupBy("date", "type", "category").agg(*grain_cols)


def collapse_fanout(
    df: DataFrame,
    grain: Sequence[str],
    repeated_cols: Sequence[str],
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``grain`` and apply ``aggs``, keeping one value of the ``repeated_cols`` duplicated by join fan-out."""
    return df.groupBy(*grain).agg(
        *aggs, *[F.max(name).alias(name) for name in repeated_cols]
    )
