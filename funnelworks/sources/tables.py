"""Read input tables with their declared schemas."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from funnelworks.sources.checked_files import FileValidationCache
from funnelworks.sources.drift import (
    cast_to_schema,
    declared_types,
    read_with_schema_drift,
)
from funnelworks.sources.files import join_path
from funnelworks.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """Raised when an input is missing a declared column, which the Parquet reader would silently fill with nulls."""


@cache
def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _get_field_paths(name: str) -> list[str]:
    """Return the declared column names, plus the struct fields of array elements as ``column.field``."""
    element_types = {
        field.name: field.dataType.elementType
        for field in _get_declared_schema(name)
        if type(field.dataType) is ArrayType
    }
    nested_paths = [
        f"{column}.{field}"
        for column, dtype in element_types.items()
        for field in getattr(dtype, "names", ())
    ]
    return [*_get_declared_schema(name).names, *nested_paths]


def _build_missing_column_error(
    name: str, source: str, missing: Sequence[str]
) -> MissingColumnError:
    return MissingColumnError(
        f"{source} lacks the {name} column(s) {', '.join(missing)}"
    )


def _validate_file_columns(spark: SparkSession, path: str, name: str) -> None:
    if violation := FileValidationCache(spark, path).first_lacking(
        _get_field_paths(name)
    ):
        raise _build_missing_column_error(name, *violation)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame from any source to an input table's declared schema, e.g. the string 'False' to a boolean."""
    if missing := [
        column
        for column in _get_declared_schema(name).names
        if column not in map(str.lower, df.columns)
    ]:
        raise _build_missing_column_error(name, "the given DataFrame", missing)
    return cast_to_schema(df, _get_declared_schema(name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of Parquet files."""
    return join_path(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising if any file is missing a declared column.

    Validation reads only the footers of files not seen by an earlier scan. Columns stored with a different
    type are cast to the declared type.
    """
    path = table_path(data_dir, name)
    # Spark lists the files first, so validation also covers any file that lands between the two steps.
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    validation_cache = FileValidationCache(spark, path)
    if not validation_cache.first_lacking(declared_types(_get_declared_schema(name))):
        return df.selectExpr(*_get_declared_schema(name).names)
    _validate_file_columns(spark, path, name)
    df = read_with_schema_drift(validation_cache, _get_declared_schema(name))
    # Revalidate: the read above listed the files again and may have picked up new ones.
    _validate_file_columns(spark, path, name)
    return df


class LandingFolder:
    """A landing directory, or directory glob, that continuously receives Parquet files for input table ``name``."""

    def __init__(self, spark: SparkSession, path: str, name: str) -> None:
        self.spark = spark
        self.path = path
        self.name = name

    def check_new_files(self) -> None:
        """Raise if a file is missing a declared column. Checked files are not reopened, even after a restart."""
        _validate_file_columns(self.spark, self.path, self.name)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[self.name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path)


class Tables:
    """Expose the input tables in a directory as lazily loaded attributes, e.g. ``tables.touches``.

    DataFrames passed as keyword arguments override the stored tables, so inputs can come from any source.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._opened = {name: conform(df, name) for name, df in overrides.items()}

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.data_dir, **self._opened | overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no input table is called {name!r}")
        if name not in self._opened:
            self._opened[name] = scan_table(self.spark, self.data_dir, name)
        return self._opened[name]
