"""Test the physical plan properties that determine whether a job scales to much larger inputs."""

import inspect
import re
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from funnelworks import CALENDAR, Tables
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.reshape import union_all
from funnelworks.operators.sequences import (
    SkewSlicer,
    neighbour_counts,
    previous_values,
    running_count,
)
from funnelworks.plans.attribution.lineage import classify_touches
from funnelworks.plans.attribution.report import (
    build_entity_funnel,
    marketing_performance,
)
from funnelworks.plans.kpi.report import kpi_section_builders
from funnelworks.plans.todos.tasks import replay
from funnelworks.plans.upsell.report import sales_evidence, upsell_report
from funnelworks.registry import all_queries

PYTHON_QUERIES = {
    "extract_elements",
    "first_element",
    "search_elements",
    "extract_links",
    "char_signature",
}
# Jobs that materialize their result return only a scan of it, so rebuild their plans from the transformations.
STORED_REPORTS = {
    "kpi_report": lambda tables: union_all(
        *[build() for build in kpi_section_builders(tables, CALENDAR)]
    ),
    "marketing_performance": lambda tables: marketing_performance(
        tables, build_entity_funnel(tables)
    ),
    "upsell_report": lambda tables: upsell_report(
        tables.plan_history,
        tables.orgs,
        sales_evidence(tables.opportunities, tables.crm_activities),
    ),
    "todo_replay": lambda tables: replay(tables.todo_requests),
}
PLAIN_REPORTS = {
    name: query
    for name, query in all_queries().items()
    if ".plans." in query.__module__
    and "output_dir" not in inspect.signature(query).parameters
}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(spark, messy_dir, configure, capsys):
    """Provide a function that returns the physical plan of a report or DataFrame, with auto-broadcast disabled."""
    configure(NO_BROADCASTS | {"spark.sql.maxMetadataStringLength": "2000"})

    def explain(report):
        if isinstance(report, str):
            builder = STORED_REPORTS.get(report)
            report = (
                builder(Tables(spark, messy_dir))
                if builder
                else PLAIN_REPORTS[report](spark, messy_dir)
            )
        report.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", [*STORED_REPORTS, *PLAIN_REPORTS])
def test_no_cross_join_forced_broadcast_or_unnecessary_python_udf(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert name in PYTHON_QUERIES or not re.search("Python|Arrow|Pandas", plan)


def test_kpi_report_pushes_down_filters_and_prunes_columns(plans_run_by):
    plan = plans_run_by("kpi_snapshot")
    assert "GreaterThanOrEqual(payment_date,2025-01-01)" in plan
    assert "GreaterThanOrEqual(spend_date,2025-01-01)" in plan
    assert "EqualTo(enrollment,1)" in plan
    assert not re.search(r"subchannel|staff_changes|\bfeatures\b", plan)


@pytest.fixture
def plans_run_by(spark, messy_dir, plan_of, monkeypatch):
    """Provide a function that returns the plans of a query's Parquet writes, followed by the plan of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    def run_query(name):
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        result = all_queries()[name](spark, messy_dir)
        return "\n".join([*plans, plan_of(result)])

    return run_query


@pytest.mark.parametrize(
    "name",
    ["upsell_report", "upsell_rule_impact", "feature_adoption", "parse_responses"],
)
def test_json_is_parsed_only_once(plans_run_by, name):
    parsed_types = re.findall(r"from_json\((ArrayType\(\w+)", plans_run_by(name))
    assert parsed_types and len(parsed_types) == len(set(parsed_types))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("marketing_performance", {"touches": 2, "opportunities": 1}),
        ("kpi_backfill", {"touches": 3, "plan_history": 4}),
        ("lead_efficiency", {"touches": 3}),
        ("lead_closes", {"touches": 1}),
        ("attribution_lineage", {"touches": 2}),
        ("observed_spine", {"touches": 1, "ad_spend": 1}),
        ("touch_tiers", {"touches": 1}),
        ("enrollment_journeys", {"touches": 1, "plan_history": 1}),
    ],
)
def test_large_inputs_have_no_redundant_scans(plans_run_by, name, scans):
    plans = plans_run_by(name)
    assert {table: plans.count(f"/{table}.parquet") for table in scans} == scans
    assert not re.search("CartesianProduct|Broadcast|Python", plans)


def test_account_growth_runs_the_balance_pipeline_once(plan_of):
    assert plan_of("account_growth").count("FileScan") <= plan_of(
        "ending_accounts"
    ).count("FileScan")


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_payers"))
    assert "TakeOrderedAndProject" in plan_of("sample_terms")


SLICED_OPERATORS = {
    "previous_values": lambda df: previous_values(
        df, SkewSlicer(df, "key", ["ts", "id"]), ["id"]
    ),
    "running_count": lambda df: running_count(
        df, SkewSlicer(df, "key", ["ts", "id"]), lit(True), "n"
    ),
    "neighbour_counts": lambda df: neighbour_counts(df, "key", "ts", 30),
}
MINUTE_OFFSET_EXPRS = {
    "spread out": "4 * id",
    "all at once": "id div 1000000",
    "undated": "if(id < 0, id, NULL)",
}


@pytest.mark.parametrize(
    ("name", "times"),
    [
        *product(["previous_values", "running_count"], MINUTE_OFFSET_EXPRS),
        ("neighbour_counts", "spread out"),
    ],
)
def test_hot_key_in_one_partition_is_distributed_across_tasks(
    spark, configure, name, times
):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ts_expr = f"TIMESTAMP_NTZ '2023-01-01 00:00:00.000001' + ({MINUTE_OFFSET_EXPRS[times]}) * INTERVAL 1 MINUTE AS ts"
    single_key_df = spark.range(330_000).selectExpr(
        "id", "id div 1000000 AS key", ts_expr
    )
    result = SLICED_OPERATORS[name](single_key_df.repartition("key"))
    partition_ids = (
        result.select(F.hash("*"), spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pandas()
    )
    assert len(partition_ids) == 330_000
    assert partition_ids.value_counts(normalize=True).max() < 0.3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_hot_key_join_to_aggregate_uses_skew_join(spark, configure, plan_of, how):
    configure(SMALL_PARTITIONS)
    facts = spark.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    latest = latest_per_key(facts, ["key"], ["id"]).withColumnRenamed("id", "latest")
    joined = join_dimension(facts, latest, ["key"], how)
    assert joined.toArrow().num_rows == 300_000
    assert "skew=true" in plan_of(joined)


def test_classify_touches_uses_skew_join_for_large_burst(spark, configure, plan_of):
    # AQE splits skewed partitions by map task, so this small input must not be coalesced into one before the join.
    configure(
        SMALL_PARTITIONS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    touches = spark.range(90_000, numPartitions=8).selectExpr(
        "nullif(id, -1) AS touch_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "string(NULL) AS lead_id",
        "string(if(id % 3 = 0, 0, id)) AS account_id",
        "'email' AS channel",
        "false AS is_deleted",
    )
    classified_df = classify_touches(touches)
    assert classified_df.toArrow()["superseded_by"].null_count == 60_001
    assert "skew=true" in plan_of(classified_df)


def test_aggregation_after_join_repartitions_by_grouping_columns(spark, plan_of):
    facts = spark.range(100).selectExpr("id % 2 AS key", "id % 12 AS month")
    joined = join_dimension(
        facts, spark.range(2).selectExpr("id AS key", "id AS weight"), ["key"]
    )
    assert re.search(
        r"Exchange hashpartitioning\(key\S+ month",
        plan_of(joined.groupBy("key", "month").sum("weight")),
    )
