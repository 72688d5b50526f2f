"""Streaming job that updates each feed's tables to its latest valid archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.sources.feed_store import FeedStore
from routeloom.streaming.live_table import LiveTable


class FeedRefresh(LiveTable):
    """Loads a stream of archives into ``store``."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.store = FeedStore(spark, target)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load(batch_df)

    def read(self) -> DataFrame:
        """Return each feed's download and rejection counts, current archive and row counts."""
        archives_by_feed = self.store.archives().groupBy("feed_name")
        downloads = archives_by_feed.agg(
            F.count("*").alias("downloads"), F.count("problem").alias("rejected")
        )
        count_aliases = {
            "pontos_de_onibus": "stop_rows",
            "pontos_de_parada": "visit_rows",
        }
        row_counts = self.store.row_counts(tuple(count_aliases)).withColumnsRenamed(
            count_aliases
        )
        return downloads.join(row_counts, "feed_name", "left")
