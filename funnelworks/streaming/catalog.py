"""Streaming upserts of lookup responses into the movie catalog."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.ranking import latest_per_key
from funnelworks.plans.catalog.responses import (
    CATALOG_SCHEMA,
    REJECT_SCHEMA,
    decode_responses,
    movies,
    rejects,
)
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import BatchLog
from funnelworks.sources.workspace import cached
from funnelworks.streaming.copies import deduplicate_stream
from funnelworks.streaming.live_table import KeyedLiveTable


class LiveCatalog(KeyedLiveTable):
    """The latest valid response per title, regardless of arrival order. Invalid responses go to ``rejects``."""

    source = "catalog_feed"
    schema = CATALOG_SCHEMA
    keys = ("movie_name",)
    order = ("seq",)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.rejects = BatchLog(spark, join_path(output_dir, "rejects"), REJECT_SCHEMA)

    def _updates(self, df: DataFrame) -> DataFrame:
        return deduplicate_stream(decode_responses(df), "seq")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.rejects.write_batch(rejects(batch_df), batch_id)
            self.table.write_batch(
                latest_per_key(movies(batch_df), self.keys, self.order), batch_id
            )
