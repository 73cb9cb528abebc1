"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark supports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(directory: str, *segments: str) -> str:
    """Append path segments to ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    if set(directory) & set("[]{}*?\\"):
        raise ValueError(
            f"Spark would read {directory!r} as a pattern; name the folder without glob characters"
        )
    file_system, hadoop_path = _locate(spark, join_path(directory, pattern))
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def file_status(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """Return a file's URI, size and modification time, or None for a directory, glob or missing path."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.isFile(hadoop_path):
        return None
    status = file_system.getFileStatus(hadoop_path)
    return (
        status.getPath().toUri().toString(),
        status.getLen(),
        status.getModificationTime(),
    )


def directory_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


@contextmanager
def opened(spark: SparkSession, uri: str) -> Iterator:
    """Open a file as a seekable Hadoop input stream and close it on exit."""
    file_system, hadoop_path = _locate(spark, getattr(spark._jvm, "java.net.URI")(uri))
    stream = file_system.open(hadoop_path)
    try:
        yield stream
    finally:
        stream.close()


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temp_directory(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted when the application exits. It must not already exist."""
    path = join_path(parent, name)
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_temp_directory(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``make_temp_directory`` immediately. No-op for any other path."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)
