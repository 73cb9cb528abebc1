"""Deduplicate rows that a stream delivers more than once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row to arrive. Only the keys are stored in state.

    Streaming deduplication shuffles all duplicates of a key to one task, so exact duplicates are first dropped
    map-side to limit skew.
    """
    return df.mapInArrow(_deduplicate_per_batch, df.schema).dropDuplicates(list(keys))
