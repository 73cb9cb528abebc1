"""Read column names, types and row counts from Parquet file footers."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from funnelworks.session import register_pickle_by_value
from funnelworks.sources.files import opened

register_pickle_by_value(__name__)

FOOTER_SCHEMA = """
    file string, size bigint, modified bigint, columns array<string>, types array<string>, row_count bigint
"""

_READER_THREADS = 64
# A Parquet file ends with a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


class Footer(NamedTuple):
    """Footer metadata: lowercase ``columns`` (nested fields as ``column.field``) and ``types`` from ``typed_columns``."""

    columns: list[str]
    types: list[str]
    row_count: int


def _type_name(kind: pa.DataType) -> str:
    """Return a normalized type name, ignoring in-memory details such as dictionary encoding and offset width."""
    if pa.types.is_dictionary(kind):
        return _type_name(kind.value_type)
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return f"list<{_type_name(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return f"struct<{', '.join(typed_columns(kind))}>"
    if pa.types.is_timestamp(kind):
        return f"timestamp[{kind.unit}{', zoned' if kind.tz else ''}]"
    return str(kind).removeprefix("large_")


def typed_columns(fields: pa.Schema | pa.StructType) -> list[str]:
    """Return the fields as sorted ``name: type`` strings, such as ``spend: decimal128(18, 2)``."""
    return sorted(f"{field.name.lower()}: {_type_name(field.type)}" for field in fields)


def _read_footer(source: pa.NativeFile) -> Footer:
    metadata = pq.read_metadata(source)
    column_paths = [
        metadata.schema.column(index).path.lower().split(".")
        for index in range(metadata.num_columns)
    ]
    nested_fields = {f"{path[0]}.{path[-1]}" for path in column_paths if len(path) > 1}
    columns = sorted({path[0] for path in column_paths} | nested_fields)
    return Footer(
        columns, typed_columns(metadata.schema.to_arrow_schema()), metadata.num_rows
    )


def _with_footers(
    files: pa.RecordBatch, footers: list[Footer | None]
) -> pa.RecordBatch:
    for name, dtype in zip(
        Footer._fields, (pa.list_(pa.string()), pa.list_(pa.string()), pa.int64())
    ):
        files = files.append_column(
            name,
            pa.array([footer and getattr(footer, name) for footer in footers], dtype),
        )
    return files


def _read_with_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_systems: dict[str, tuple[FileSystem, str]] = {}
    reachable = True

    def try_read_footer(file: str) -> Footer | None:
        nonlocal reachable
        uri = urlsplit(file)
        root = f"{uri.scheme}://{uri.netloc}/"
        try:
            file_system, base_path = file_systems.get(root) or file_systems.setdefault(
                root, FileSystem.from_uri(root)
            )
            with file_system.open_input_file(
                base_path.rstrip("/") + unquote(uri.path)
            ) as source:
                return _read_footer(source)
        except (OSError, pa.ArrowException):
            reachable = False
            return None

    for batch in batches:
        yield _with_footers(
            batch,
            [
                try_read_footer(file) if reachable else None
                for file in batch["file"].to_pylist()
            ],
        )


def read_footers_on_executors(files: DataFrame) -> DataFrame:
    """Add ``Footer`` fields to a file listing. Once a read fails, they are null for that file and the rest of the task.

    Python workers have no access to Hadoop, so this only works for file systems that Arrow can open directly.
    """
    return files.mapInArrow(_read_with_arrow, FOOTER_SCHEMA)


def read_footer(spark: SparkSession, file: str, size: int) -> Footer:
    """Read one footer on the driver through Hadoop, which supports every file system that Spark does."""
    with opened(spark, file) as stream:
        stream.seek(max(size - _TRAILER_BYTES, 0))
        trailer = bytes(stream.readNBytes(_TRAILER_BYTES))
        if not trailer.endswith(b"PAR1"):
            raise ValueError(
                f"{file} is not a whole Parquet file with a readable footer"
            )
        footer_length = int.from_bytes(trailer[:4], "little")
        stream.seek(size - _TRAILER_BYTES - footer_length)
        return _read_footer(
            pa.BufferReader(bytes(stream.readNBytes(footer_length)) + trailer)
        )


def read_footers_on_driver(
    spark: SparkSession, files: pa.RecordBatch
) -> pa.RecordBatch:
    """Read footers concurrently on the driver, as a fallback for files ``read_footers_on_executors`` could not read."""
    with ThreadPoolExecutor(_READER_THREADS) as pool:
        footers = pool.map(
            partial(read_footer, spark),
            files["file"].to_pylist(),
            files["size"].to_pylist(),
        )
        return _with_footers(files, list(footers))
