"""Read tables with schema drift, where a column's type varies across files exported over time.

Spark applies one schema to every file in a scan, and fails mid-job on a boolean stored as a string or a decimal
stored as a float. Files are therefore grouped by *layout*: the column types that differ from the declared schema.
Each group is scanned separately and cast to the declared schema, preserving predicate pushdown and column pruning.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    lit,
    struct,
    substring_index,
    timestamp_add,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from funnelworks.operators.reshape import union_all
from funnelworks.sources.checked_files import FileValidationCache
from funnelworks.sources.files import escape_glob
from funnelworks.sources.footers import typed_columns

MAX_LAYOUTS = 64

# Matches the time zone suffix of a timestamp string: Z, a zone name or an offset after the time.
_ZONE_SUFFIX = r"\d:\d\d(\.\d*)? *[A-Za-z+-]"


def declared_types(schema: StructType) -> list[str]:
    """Return the ``typed_columns`` of a file with exactly this schema."""
    return typed_columns(to_arrow_schema(schema))


def retyped_columns(schema: StructType) -> Column:
    """Filter an inventory's ``types`` to the columns whose type differs from the one declared in ``schema``."""
    unmatched_types = array_except("types", lit(declared_types(schema)))
    return F.filter(
        unmatched_types, lambda entry: substring_index(entry, ":", 1).isin(schema.names)
    )


def _to_utc(timestamp: Column) -> Column:
    """Convert to TIMESTAMP_NTZ in UTC. A plain cast would use the session time zone."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def _cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    match source_type, target_type:
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda element: _cast(
                    element, source_type.elementType, target_type.elementType
                ),
            )
        case StructType(), StructType():
            # Match struct fields by name; Spark's built-in cast matches them by position.
            return when(
                value.isNotNull(),
                struct(*_cast_fields(value, source_type, target_type)),
            )
        case TimestampType(), _:
            value = _to_utc(value)
        case StringType(), TimestampNTZType() | DateType():
            utc_timestamp = _to_utc(value.cast("timestamp"))
            value = when(value.rlike(_ZONE_SUFFIX), utc_timestamp).otherwise(
                value.cast("timestamp_ntz")
            )
    return value.cast(target_type)


def _cast_fields(
    parent: Column | DataFrame, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source_schema}

    def cast_field(name: str, target_type: DataType) -> Column:
        source = source_fields.get(name)
        return (
            _cast(parent[source.name], source.dataType, target_type)
            if source
            else lit(None).cast(target_type)
        )

    return [
        cast_field(field.name, field.dataType).alias(field.name)
        for field in target_schema
    ]


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to a schema, matching column and nested field names case-insensitively. Missing ones become null.

    Timestamps with a time zone, including strings, are converted to UTC. In ANSI mode, an invalid cast fails the job.
    """
    return rows.select(*_cast_fields(rows, rows.schema, schema))


def _read_schema_group(
    cache: FileValidationCache,
    schema: StructType,
    paths: list[str],
    drifted_cols: list[str],
) -> DataFrame:
    """Read one group of files via the table path to keep its partition columns; Spark prunes the other files."""
    read_fields = {field.name: field for field in schema}
    if drifted_cols:
        file_schema = cache.spark.read.parquet(escape_glob(unquote(paths[0]))).schema
        drifted_types = dict(entry.split(": ", 1) for entry in drifted_cols)
        read_fields |= {
            field.name.lower(): field
            for field in file_schema
            if field.name.lower() in drifted_types
        }
        # Exclude null-typed columns, which hold no values and which Spark would infer as integers.
        read_fields = {
            name: field
            for name, field in read_fields.items()
            if drifted_types.get(name) != "null"
        }
    df = cache.spark.read.schema(StructType(list(read_fields.values()))).parquet(
        cache.path
    )
    return cast_to_schema(df.where(col("_metadata.file_path").isin(paths)), schema)


def read_with_schema_drift(cache: FileValidationCache, schema: StructType) -> DataFrame:
    """Read all files into the declared schema, regardless of the types each file stores.

    Drifted file paths are collected to the driver, where Spark's file index already holds them. Data rows are not.
    """
    conforming_df = cache.spark.read.schema(schema).parquet(cache.path)
    drifted_files = (
        cache.inventory()
        .select("file", retyped_columns(schema).alias("retyped"))
        .where("size(retyped) > 0")
    )
    schema_groups: dict[tuple[str, ...], list[str]] = {}
    for file, drifted_cols in drifted_files.toLocalIterator():
        schema_groups.setdefault(tuple(drifted_cols), []).append(file)
        if len(schema_groups) > MAX_LAYOUTS:
            raise ValueError(
                f"the files of {cache.path} have more than {MAX_LAYOUTS} layouts; rewrite some of them"
            )
    if schema_groups:
        conforming_df = conforming_df.where(
            ~col("_metadata.file_path").isin(sum(schema_groups.values(), []))
        )
    drifted_dfs = [
        _read_schema_group(cache, schema, paths, list(cols))
        for cols, paths in sorted(schema_groups.items())
    ]
    return union_all(conforming_df.select(*schema.names), *drifted_dfs)
