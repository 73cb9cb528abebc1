"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelworks.session import is_local
from funnelworks.sources.files import (
    join_path,
    make_temp_directory,
    remove_temp_directory,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_open_scopes: list[list[str]] = []


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under ``spark.checkpoint.dir`` that lasts until the application or work scope ends."""
    work_dir = make_temp_directory(
        spark, get_shared_dir(spark), f"funnelworks-{purpose}-{uuid4().hex}"
    )
    if _open_scopes:
        _open_scopes[-1].append(work_dir)
    return work_dir


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete work directories created inside the block on exit, so they do not accumulate in long sessions.

    Write results before the block exits: DataFrames built in it may read from those directories. The scope
    applies to all threads of the application.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for work_dir in _open_scopes.pop():
            remove_temp_directory(spark, work_dir)


def _write_and_reload(
    rows: DataFrame, work_dir: str, session: SparkSession | None = None
) -> DataFrame:
    path = join_path(work_dir, "rows")
    rows.write.parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to temporary Parquet and read them back, truncating lineage and providing size statistics."""
    return _write_and_reload(rows, create_work_dir(rows.sparkSession, purpose))


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, session: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize the rows and clean up on exit, so a stream does not leak temporary files on each micro-batch.

    If ``session`` is given, the rows are read back through it so that downstream operations use its configuration.
    """
    work_dir = create_work_dir(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, work_dir, session)
    finally:
        remove_temp_directory(rows.sparkSession, work_dir)


def materialize_concurrently(
    spark: SparkSession, builders: Sequence[Callable[[], DataFrame]], purpose: str
) -> list[DataFrame]:
    """Build and materialize small, independent DataFrames concurrently.

    Spark plans a query on one thread and replans after every stage, so a few plans are faster than one large union.
    """

    def build_and_materialize(builder: Callable[[], DataFrame]) -> DataFrame:
        return materialize(builder(), purpose)

    with ThreadPoolExecutor(len(builders)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(build_and_materialize), builder
            )
            for builder in builders
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a reused DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
