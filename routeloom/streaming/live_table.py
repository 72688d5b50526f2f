"""Base class for starting and resuming streaming jobs and reading their results."""

from __future__ import annotations

import abc
import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from routeloom.scale.workspace import release_materialized, materialize

# Keep state in RocksDB on executor disks, backed by the checkpoint. Session settings take priority.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(abc.ABC):
    """A result stored under ``target`` and updated by a streaming query.

    The checkpoint is stored alongside the result, and batch writes are idempotent. Restarting on
    the same target after any interruption therefore neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = str(target)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering each ``interval`` (e.g. ``"1 minute"``) or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        prepared_df = self.prepare(stream_df)
        writer = (
            prepared_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(
                self.apply if prepared_df is stream_df else self._apply_after_state
            )
            .trigger(**trigger)
        )
        with _with_default_settings(stream_df.sparkSession, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before ``foreachBatch``."""
        return stream_df

    @abc.abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    @abc.abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def _apply_after_state(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when a batch is consumed, and a replayed batch would otherwise be skipped.
        changes = materialize(batch_df)
        self.apply(changes, batch_id)
        release_materialized(changes)


@contextlib.contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session lacks. A query copies them when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
