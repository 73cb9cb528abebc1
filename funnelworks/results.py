"""Read the output tables of batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.catalog.loading import catalog_table
from funnelworks.plans.leads.closes import close_table
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import BatchLog, DatePartitionedTable, SnapshotTable

_CUSTOM_TABLE_FACTORIES = {"catalog": catalog_table, "lead_closes": close_table}


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current version of a batch job's output table, regardless of its storage layout."""
    path = join_path(output_dir, name)
    custom_tables = (
        [_CUSTOM_TABLE_FACTORIES[name](spark, output_dir)]
        if name in _CUSTOM_TABLE_FACTORIES
        else []
    )
    for table in (
        *custom_tables,
        SnapshotTable(spark, path),
        DatePartitionedTable(spark, path),
        BatchLog(spark, path),
    ):
        if table.versions():
            return table.read()
    return spark.read.parquet(path)
