"""Helpers for building small test inputs."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelworks.sources.schemas import SCHEMAS

day = date.fromisoformat
at = datetime.fromisoformat


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to one Parquet file with the schema of ``table_name``. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples with nulls last, or as scalars if there is only one column."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def touch(
    touch_id: int, ts: str | None, lead=None, account=None, channel="Email", **overrides
) -> dict:
    row = {
        "touch_id": touch_id,
        "ts": ts and at(ts),
        "lead_id": lead,
        "account_id": account,
        "channel": channel,
    }
    return row | {"is_deleted": False, "loaded_at": at(ts or "2024-01-01")} | overrides


def make_plan_row(
    history_id: int, ts: str | None, org_id: int | None = 1, **overrides
) -> dict:
    return {
        "history_id": history_id,
        "ts": ts and at(ts),
        "org_id": org_id,
        "entry_point": "web",
    } | overrides


def start(
    history_id: int, org_id: int, ts: str, price: int = 100, tier: str = "starter"
) -> dict:
    fees = {"saas": Decimal(price), "featuresum": Decimal(0)}
    return make_plan_row(
        history_id, ts, org_id, tier=tier, enrollment=1, enrollment_ts=at(ts), **fees
    )


def cancellation(
    history_id: int, org_id: int, ts: str, start_ts: str, **overrides
) -> dict:
    row = make_plan_row(
        history_id,
        ts,
        org_id,
        tier="free",
        movetofree=1,
        last_enrollment_ts=at(start_ts),
    )
    return row | {"entry_point": "Cancellation", "last_exit_ts": at(ts)} | overrides


def party(party_id: str, org_id: int | None = None, **overrides) -> dict:
    """Build a non-deleted party row: a lead if the id starts with L, otherwise an account."""
    kind = "lead" if party_id.startswith("L") else "account"
    return {
        "party_id": party_id,
        "kind": kind,
        "org_id": org_id,
        "is_deleted": False,
    } | overrides


def deal(
    opportunity_id: int,
    account: str,
    closed_on: str,
    family: str = "Plans",
    **overrides,
) -> dict:
    item = {"family": family, "is_deleted": False, "product_deleted": False}
    row = {
        "opportunity_id": opportunity_id,
        "account_id": account,
        "close_date": day(closed_on),
        "line_items": [item],
    }
    return (
        row
        | {"record_type": "Enrollment", "is_closed": True, "is_deleted": False}
        | overrides
    )


def demo(
    activity_id: int,
    account: str,
    booked_at: str,
    attended_at: str | None = None,
    **overrides,
) -> dict:
    row = {
        "activity_id": activity_id,
        "account_id": account,
        "kind": "demo",
        "record_type": "Sales Demo",
    }
    return (
        row
        | {
            "ts": at(booked_at),
            "attended_ts": attended_at and at(attended_at),
            "is_deleted": False,
        }
        | overrides
    )
