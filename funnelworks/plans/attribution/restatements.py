"""Reconcile changes in historical credit between two runs of the attribution report.

A touch's weight has a 30-day lookahead and its milestones can occur even later, so every run restates dates that
were already reported. This module breaks each difference down into additive components by cause.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from funnelworks.operators.filters import split_by_date
from funnelworks.plans.attribution.report import (
    build_entity_funnel,
    marketing_performance,
)
from funnelworks.rules import RULES, Rules
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import SnapshotTable
from funnelworks.sources.tables import Tables

# Maps each measure to its flag column. A measure is the sum of the flagged touches' window weights.
MEASURES = {"weighted_leads": "is_lead", "weighted_enrollments": "enrolled"}

_TOUCH_KEY = ("touch_id", "date", "channel")


def _select_credit(report: DataFrame, alias: str) -> DataFrame:
    credit = struct(
        col("window_weight").alias("weight"), lit(1).alias("is_lead"), "enrolled"
    )
    return report.select(*_TOUCH_KEY, credit.alias(alias))


def _restatement_breakdown(measure: str, flag_col: str) -> Column:
    old_credit = f"old.weight * old.{flag_col}"
    new_credit = f"new.weight * new.{flag_col}"
    components = {
        "reported": old_credit,
        "arrived": f"if(old IS NULL, {new_credit}, 0)",
        "dropped": f"if(new IS NULL, -{old_credit}, 0)",
        "reweighted": f"(new.weight - old.weight) * old.{flag_col}",
        "converted": f"new.weight * (new.{flag_col} - old.{flag_col})",
        "restated": new_credit,
    }
    agg_exprs = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in components.items()
    ]
    return struct(lit(measure).alias("measure"), *agg_exprs)


def restated_credit(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Reconcile the old (``reported``) credit with the new (``restated``) credit per day, channel and ``measure``.

    ``arrived`` covers new touches and ``dropped`` covers removed ones, e.g. soft-deleted or superseded in their time
    bucket. Touches in both runs are ``reweighted`` by new touches in their window, or ``converted`` by a deal that
    closed or was withdrawn. The runs are joined on the touch key to avoid skew from high-volume entities.
    """
    touches = _select_credit(old_report, "old").join(
        _select_credit(new_report, "new"), list(_TOUCH_KEY), "full"
    )
    breakdowns = array(
        *[
            _restatement_breakdown(measure, flag_col)
            for measure, flag_col in MEASURES.items()
        ]
    ).alias("bridges")
    return (
        touches.groupBy("date", "channel")
        .agg(breakdowns)
        .select("date", "channel", inline("bridges"))
    )


def restated_since(tables: Tables, cutover: date, rules: Rules = RULES) -> DataFrame:
    """Compute ``restated_credit`` for dates before ``cutover``, against the touches loaded and deals closed by then."""
    loaded_touches, _ = split_by_date(tables.touches, "loaded_at", cutover)
    closed_deals, _ = split_by_date(tables.opportunities, "close_date", cutover)
    run_inputs = (
        tables.replacing(touches=loaded_touches, opportunities=closed_deals),
        tables,
    )
    reports = [
        marketing_performance(inputs, build_entity_funnel(inputs, rules), rules)
        for inputs in run_inputs
    ]
    return restated_credit(*[report.where(col("date") < cutover) for report in reports])


def restated_by_last_run(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute ``restated_credit`` between the last two snapshots in ``output_dir``, without reading source tables."""
    snapshot_paths = list(
        SnapshotTable(spark, join_path(output_dir, "marketing_performance"))
        .versions()
        .values()
    )
    if len(snapshot_paths) < 2:
        raise FileNotFoundError(
            f"{output_dir} holds fewer than two runs of the attribution report"
        )
    return restated_credit(*map(spark.read.parquet, snapshot_paths[-2:]))
