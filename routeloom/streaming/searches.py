"""Streaming job that counts dashboard searches by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.operators.searches import search_demand, bucket_searches_by_hour
from routeloom.sources.merged_table import MergedTable
from routeloom.streaming.live_table import LiveTable

_COUNT_COLUMNS = ("search_count", "rejected_count")


class SearchDemand(LiveTable):
    """Counts searches per hour and kind, exactly once despite duplicate or late delivery.

    There is no watermark because arbitrarily late events must be counted. The state store keeps
    one small entry per search, on disk and distributed across the executors.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        schema = "hour_start timestamp_ntz, kind string, search_count bigint, rejected_count bigint"
        self._hours = MergedTable(spark, f"{target}/hours", schema, self._merge)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a
        # stream, current_timestamp() is the batch timestamp and is stable across replays.
        searches = bucket_searches_by_hour(stream_df)
        deliveries = searches.withColumn("delivered", F.current_timestamp()).groupBy(
            *searches.columns
        )
        is_new = F.min("delivered") == F.max("delivered")
        return deliveries.agg(is_new.alias("is_new")).where("is_new")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(search_demand(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "kind").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
