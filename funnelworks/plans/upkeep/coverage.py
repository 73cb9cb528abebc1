"""Completeness and schema drift metrics for input columns: nulls, missing columns and type mismatches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    inline,
    lit,
    substring_index,
    transform,
)
from pyspark.sql.types import StructType

from funnelworks.functions.columns import sums
from funnelworks.operators.reshape import union_all
from funnelworks.sources.checked_files import FileValidationCache
from funnelworks.sources.drift import read_with_schema_drift, retyped_columns
from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sources.tables import table_path
from funnelworks.sources.workspace import materialize_concurrently

REPORT_INPUTS = (
    "touches",
    "crm_parties",
    "channels",
    "ad_spend",
    "crm_activities",
    "opportunities",
    "plan_history",
    "orgs",
    "payments",
)


def _explode_columns(
    inventory: DataFrame, columns: Column, drift_type: str
) -> DataFrame:
    """Explode ``columns`` to one row per file and column, with file and row counts prefixed by ``drift_type``."""
    count_exprs = [
        lit(1).alias(f"{drift_type}_files"),
        col("row_count").alias(f"{drift_type}_rows"),
    ]
    return inventory.select(explode(columns).alias("column_name"), *count_exprs)


def _table_coverage(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    files = FileValidationCache(spark, table_path(data_dir, name))
    schema = StructType.fromDDL(SCHEMAS[name])
    df = read_with_schema_drift(files, schema)
    count_exprs = [
        f"named_struct('column_name', '{column}', 'row_count', count(*), 'null_rows', count_if(`{column}` IS NULL))"
        for column in df.columns
    ]
    null_counts = df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        inline("counts")
    )
    inventory = files.inventory()
    absent = _explode_columns(
        inventory, array_except(lit(df.columns), "columns"), "absent"
    )
    retyped_names = transform(
        retyped_columns(schema), lambda field: substring_index(field, ":", 1)
    )
    retyped = _explode_columns(inventory, retyped_names, "retyped")
    totals = sums(
        [
            "row_count",
            "null_rows",
            "absent_files",
            "absent_rows",
            "retyped_files",
            "retyped_rows",
        ]
    )
    return (
        union_all(null_counts, absent, retyped)
        .groupBy(lit(name).alias("table_name"), "column_name")
        .agg(*totals)
    )


def column_coverage(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = REPORT_INPUTS
) -> DataFrame:
    """For each table and declared column, count rows, nulls, and the files and rows missing the column.

    Reports fail on the first file with a missing column; this check continues to show how much data must be
    re-exported. It also counts the files and rows with a mismatched type, which every scan has to cast.
    """
    builders = [partial(_table_coverage, spark, data_dir, name) for name in table_names]
    return union_all(*materialize_concurrently(spark, builders, "coverage"))
