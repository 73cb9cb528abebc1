"""Deduplication and top-N selection per group.

Deduplication uses aggregation rather than a ranking window. Partial aggregation reduces each group to
one candidate per input task before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from funnelworks.functions.dates import time_bucket

DEDUP_BUCKET_MINUTES = 10


def _dedup_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    columns = rows.columns
    other_cols = [name for name in columns if name not in keys and name not in order]
    fields = ", ".join(f"`{name}`" for name in (*order, *other_cols))
    deduplicated = rows.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({fields})) AS _chosen")
    )
    return deduplicated.selectExpr(
        *[f"`{name}`" if name in keys else f"_chosen.`{name}`" for name in columns]
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the row with the greatest ``order`` values per key. Nulls sort as earliest."""
    return _dedup_by_key(rows, keys, order, "max")


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the row with the smallest ``order`` values per key. Nulls sort as earliest."""
    return _dedup_by_key(rows, keys, order, "min")


def explode_by_party(rows: DataFrame) -> DataFrame:
    """Emit each row once for its lead and once for its account, skipping null ids.

    ``lead_id`` and ``account_id`` are replaced by ``entity_id``, ``kind`` and ``is_owner``. A row is owned by
    its account if it has one, and otherwise by its lead.
    """
    stack_expr = """
        stack(2, account_id, 'account', true, lead_id, 'lead', account_id IS NULL)
        AS (entity_id, kind, is_owner)
    """
    return (
        rows.selectExpr("*", stack_expr)
        .where("entity_id IS NOT NULL")
        .drop("lead_id", "account_id")
    )


def latest_per_entity(
    rows: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each account and each lead, identified by ``entity_id``.

    A lead's latest row is chosen from all its rows, including those linked to an account. If that row has
    an account, only the account is returned, which avoids double counting.
    """
    latest = latest_per_key(
        explode_by_party(rows), [*within, "entity_id", "kind"], order
    )
    return latest.where("is_owner").drop("kind", "is_owner")


def dedup_by_time_bucket(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    minutes: int = DEDUP_BUCKET_MINUTES,
    keep: str = "latest",
) -> DataFrame:
    """Keep the 'latest' or 'earliest' row per key and fixed time ``bucket`` of the first ``order`` column."""
    strategies = {"latest": latest_per_key, "earliest": earliest_per_key}
    if keep not in strategies:
        raise ValueError(f"unknown choice {keep!r}; keep 'latest' or 'earliest'")
    bucketed = rows.withColumn("bucket", time_bucket(order[0], minutes))
    return strategies[keep](bucketed, ["bucket", *keys], order)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their rank as ``position``.

    Spark limits each group to ``n`` rows in every input task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= n)


def top_n_rows(rows: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with their ``position``. Only those rows move to a single partition."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order)))
