"""Referential integrity checks for null and orphaned foreign keys, both of which the report joins hide."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from funnelworks.operators.reshape import union_all
from funnelworks.operators.spines import densify, literal_dimension
from funnelworks.sources.tables import Tables

# Maps each primary key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "crm_parties.party_id": (
        "touches.lead_id",
        "touches.account_id",
        "crm_activities.lead_id",
        "crm_activities.account_id",
        "opportunities.account_id",
    ),
    "orgs.org_id": (
        "crm_parties.org_id",
        "crm_activities.org_id",
        "opportunities.org_id",
        "plan_history.org_id",
        "payments.org_id",
    ),
}
_AUDIT_COUNT_EXPRS = {
    "total_rows": "count",
    "null_rows": "if(id IS NULL, count, 0)",
    "orphan_rows": "if(id IS NULL OR found, 0, count)",
    "orphan_ids": "if(id IS NULL OR found, 0, 1)",
}


def _select_ids(tables: Tables, qualified_column: str) -> DataFrame:
    table, column = qualified_column.split(".")
    return getattr(tables, table).selectExpr(
        f"{column} AS id", f"'{qualified_column}' AS reference"
    )


def _check_references(tables: Tables, primary_key: str) -> DataFrame:
    # Pre-aggregate by id so that high-volume accounts and nulls do not skew the join.
    id_counts = (
        union_all(
            *[_select_ids(tables, column) for column in FOREIGN_KEYS[primary_key]]
        )
        .groupBy("id", "reference")
        .count()
    )
    parent_ids = _select_ids(tables, primary_key).select("id", lit(True).alias("found"))
    count_exprs = [f"{expr} AS {name}" for name, expr in _AUDIT_COUNT_EXPRS.items()]
    return id_counts.join(parent_ids, "id", "left").selectExpr(
        "reference", *count_exprs
    )


def foreign_key_audit(tables: Tables) -> DataFrame:
    """Count total rows, null rows, orphaned rows and distinct orphaned ids for each foreign key."""
    foreign_keys = [column for columns in FOREIGN_KEYS.values() for column in columns]
    audit_counts = union_all(
        *[_check_references(tables, primary_key) for primary_key in FOREIGN_KEYS]
    )
    return densify(
        literal_dimension(tables.spark, "reference", foreign_keys),
        audit_counts,
        list(_AUDIT_COUNT_EXPRS),
    )
