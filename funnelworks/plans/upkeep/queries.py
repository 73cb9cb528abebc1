"""Maintenance jobs for a directory of input tables. Changes are written to a new version; inputs are never modified."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from funnelworks.operators import changes
from funnelworks.operators.filters import split_by_date
from funnelworks.plans.subscriptions.events import is_internal
from funnelworks.plans.upkeep import audit, coverage, identity, touch_loads
from funnelworks.reporting_calendar import LOAD_CUTOVER
from funnelworks.rules import RULES, Rules
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir


def load_live_touches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = LOAD_CUTOVER,
) -> DataFrame:
    """Load the touches delivered before the cutover, then the rest, and return a daily summary of the table."""
    output_dir = output_dir or create_work_dir(spark, "touches")
    initial_batch, incremental_batch = split_by_date(
        Tables(spark, data_dir).touches, "loaded_at", cutover
    )
    touch_loads.load_delivery(initial_batch, output_dir)
    return touch_loads.daily_load_summary(
        touch_loads.load_delivery(incremental_batch, output_dir)
    )


def update_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade account soft deletes to their touches and publish a new snapshot."""
    tables = Tables(spark, data_dir)
    deleted_accounts = tables.crm_parties.where(
        "kind = 'account' AND is_deleted"
    ).selectExpr("party_id AS account_id")
    updated = changes.update_by_key(
        tables.touches, deleted_accounts, {"is_deleted": True}
    )
    return publish_snapshot(
        updated, output_dir or create_work_dir(spark, "touches"), "touches"
    )


def delete_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Publish a payments snapshot that excludes internal organizations."""
    tables = Tables(spark, data_dir)
    internal_orgs = tables.orgs.where(is_internal(rules)).select("org_id")
    remaining = changes.delete_by_key(tables.payments, internal_orgs)
    return publish_snapshot(
        remaining, output_dir or create_work_dir(spark, "payments"), "payments"
    )


def delete_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: Column | str = "is_deleted",
) -> DataFrame:
    """Publish a touches snapshot that excludes rows matching ``condition`` (soft-deleted rows by default)."""
    remaining = changes.delete_where(Tables(spark, data_dir).touches, condition)
    return publish_snapshot(
        remaining, output_dir or create_work_dir(spark, "touches"), "touches"
    )


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned ids for each foreign key in the report input tables."""
    return audit.foreign_key_audit(Tables(spark, data_dir))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per input column, and how many come from files that lack the column and would fail a report."""
    return coverage.column_coverage(spark, data_dir)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads and accounts into customers by shared touches and organizations."""
    tables = Tables(spark, data_dir)
    return identity.identity_clusters(tables.touches, tables.crm_parties)
