"""Jobs that process feed archives from multiple publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.model import TABLES
from routeloom.operators import history, integrity
from routeloom.plans.inputs import read_archives
from routeloom.scale.workspace import resolve_output_folder, store
from routeloom.sources import archives
from routeloom.sources.feed_store import FeedStore, stage_latest_archives
from routeloom.sources.merged_table import MergedTable


def unpack_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract the archives to plain files and return a manifest of the output."""
    target = resolve_output_folder(spark, target, "feeds")
    return archives.unpack_feeds(read_archives(spark, data_dir), target)


def profile_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every CSV column in the archives, reporting counts and the maximum value."""
    return integrity.profile_columns(
        archives.read_cells(read_archives(spark, data_dir))
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns with raw values that do not fit their type, and the first invalid record."""
    return integrity.check_column_types(
        archives.read_cells(read_archives(spark, data_dir))
    )


def load_feed_archives(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each publisher's latest valid archive and return row counts for its eight tables.

    The ``FeedStore`` at ``target`` also records invalid archives and unparsable values.
    """
    feed_store = FeedStore(spark, resolve_output_folder(spark, target, "feed_store"))
    feed_store.load(read_archives(spark, data_dir))
    counts = feed_store.row_counts().unpivot(
        list(archives.SCOPE_COLUMNS), list(TABLES), "table_name", "row_count"
    )
    return counts.select("feed_name", "table_name", "archive_id", "row_count")


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparsable values in each publisher's latest archive by file, record and column."""
    staged_archives = stage_latest_archives(read_archives(spark, data_dir))
    return integrity.unparsable_report(staged_archives.feed(typed=False))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a route change log by diffing each publisher's consecutive valid archives."""
    return history.route_changes(read_archives(spark, data_dir))


def fare_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each fare's prices with validity periods. The loaded tables keep only current prices."""
    periods = history.fare_history(read_archives(spark, data_dir))
    return store(periods, resolve_output_folder(spark, target, "fare_history"))


def upsert_stop_registry(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert every stop ever published into ``target``, tracking whether it is still listed.

    Archives are merged in ``batches`` of consecutive ids, each committed before the next begins.
    """
    path = resolve_output_folder(spark, target, "stop_registry")
    registry = MergedTable(
        spark, path, history.SIGHTINGS_SCHEMA, history.merge_sightings
    )
    feed_archives = read_archives(spark, data_dir)
    min_id, max_id = feed_archives.agg(F.min("archive_id"), F.max("archive_id")).first()
    if min_id is not None:
        batch_size = (max_id - min_id) // batches + 1
        for start_id in range(min_id, max_id + 1, batch_size):
            in_batch = F.col("archive_id").between(
                start_id, min(start_id + batch_size - 1, max_id)
            )
            registry.upsert(history.stop_sightings(feed_archives.where(in_batch)))
    return history.stop_registry(registry.read())
