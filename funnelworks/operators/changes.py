"""Bulk inserts, updates and deletes. Each returns the rows to write without modifying its input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when, zeroifnull

from funnelworks.operators.joins import join_dimension
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.sequences import SkewSlicer, running_count


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep_newer: bool = False,
    with_previous: bool = False,
) -> DataFrame:
    """Insert rows with new keys and fully replace matching rows, using the latest update per key by ``order``.

    With ``keep_newer``, an existing row that is newer by ``order`` is retained, so batches can arrive out of order.
    An added ``effect`` column marks each row as 'inserted', 'replaced' or 'kept'. With ``with_previous``, the
    original target row, if any, is added as the struct column ``previous``.
    """
    row_struct = struct(*target.columns)
    existing = target.select(*keys, row_struct.alias("stored"))
    incoming = latest_per_key(updates, keys, order).select(
        *keys, row_struct.alias("incoming")
    )
    keep_existing = isnull("incoming")
    if keep_newer:
        existing_version, incoming_version = (
            struct(*[f"{side}.`{name}`" for name in order])
            for side in ("stored", "incoming")
        )
        keep_existing |= existing_version > incoming_version
    effect = (
        when(isnull("stored"), "inserted")
        .when(keep_existing, "kept")
        .otherwise("replaced")
    )
    resolved_row = when(keep_existing, col("stored")).otherwise(col("incoming"))
    merged = existing.join(incoming, list(keys), "full").select(
        resolved_row.alias("winner"), effect.alias("effect"), "stored"
    )
    return merged.selectExpr(
        "winner.*", "effect", *["stored AS previous"] * with_previous
    )


def prepare_rows_to_append(
    target: DataFrame,
    new_rows: DataFrame,
    order: str,
    defaults: Mapping[str, object],
    id_column: str = "id",
) -> DataFrame:
    """Align ``new_rows`` with the target's columns and assign consecutive IDs after its maximum ID.

    IDs are assigned by ``order``, which must be a unique numeric column. ``defaults`` fills in missing columns.
    """
    default_columns = {
        name: lit(value)
        for name, value in defaults.items()
        if name not in new_rows.columns
    }
    numbered = running_count(
        new_rows, SkewSlicer(new_rows, None, [order]), lit(True), id_column
    )
    max_id = target.agg(zeroifnull(F.max(id_column))).scalar()
    return numbered.withColumns(
        {id_column: col(id_column) + max_id, **default_columns}
    ).select(*target.columns)


def update_by_key(
    target: DataFrame, keys: DataFrame, values: Mapping[str, object]
) -> DataFrame:
    """Set ``values`` on the rows that match a row of ``keys``. Unmatched and null keys are ignored."""
    flagged = join_dimension(
        target, keys.distinct().withColumn("_listed", lit(True)), keys.columns
    )
    updated_columns = {
        name: when(col("_listed"), value).otherwise(col(name))
        for name, value in values.items()
    }
    return flagged.withColumns(updated_columns).select(*target.columns)


def delete_by_key(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows that match a row of ``keys``. Unmatched and null keys are ignored."""
    return join_dimension(target, keys.distinct(), keys.columns, "left_anti").select(
        *target.columns
    )


def delete_where(target: DataFrame, condition: Column | str) -> DataFrame:
    """Remove the rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    condition = expr(condition) if isinstance(condition, str) else condition
    return target.where(~condition.eqNullSafe(True))
