"""Stores the eight network tables for many feeds, each from its latest valid archive."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.model import TABLES, Network, to_ddl
from routeloom.operators.integrity import unparsable_values
from routeloom.operators.normalize import build_network
from routeloom.scale.batches import run_concurrently, union_all
from routeloom.scale.folders import Folder
from routeloom.scale.ordered import top_n_per_group
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
    replacing,
)
from routeloom.sources.archives import (
    ARCHIVE_METADATA_COLUMNS,
    SCOPE_COLUMNS,
    StagedArchives,
    inspect_archives,
)
from routeloom.sources.merged_table import MergedTable

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "archive_id bigint, feed_name string, fetched_at timestamp_ntz, problem string, load bigint"
_BAD_VALUES_TABLE = "unparsable_values"
_TABLE_SCHEMAS = {
    **{name: to_ddl(table.columns) for name, table in TABLES.items()},
    _BAD_VALUES_TABLE: "file_name string, line_no bigint, column_name string, value string",
}


class FeedStore:
    """Tables at ``<location>/<table>/load=<n>``, with a ledger that tracks which rows are current.

    Each load writes only the feeds that have a newer archive into one partition per table, then
    commits them to the ledger. As a result, a feed's eight tables update atomically, a table can
    become empty, other feeds are unaffected, and many small feeds do not produce many small files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._ledger = MergedTable(
            spark, f"{location}/ledger", _LEDGER_SCHEMA, _merge_entries
        )

    def load(self, archives: DataFrame) -> None:
        """Record the archives in the ledger and load any that is now its feed's latest valid one.

        Out-of-order and duplicate archives are handled, so an interrupted load is safe to rerun.
        """
        load_id = self._ledger.next_batch()
        inspected = inspect_archives(archives).withColumn(
            "load", F.lit(None).cast("bigint")
        )
        entries, invalid_count = materialize_measured(inspected, F.count("problem"))
        if invalid_count:
            log.warning(
                "%d archives are not usable; see %s/ledger",
                invalid_count,
                self._folder.uri,
            )
        all_entries = _merge_entries(self._ledger.read().unionByName(entries))
        pending = (
            _get_latest_valid_entries(all_entries)
            .where(~filled("load"))
            .withColumn("load", F.lit(load_id))
        )
        pending, pending_count = materialize_measured(pending, F.count("*"))
        if pending_count:
            staged = StagedArchives(
                archives.join(pending, "archive_id", "left_semi"), verified=True
            )
            network = build_network(staged.feed())
            raw_feed = staged.feed(typed=False)
            self._write(
                lambda name: (
                    network[name] if name in TABLES else unparsable_values(raw_feed)
                ),
                load_id,
            )
            staged.close()
        self._ledger.upsert(entries.unionByName(pending), load_id)
        release_materialized(entries, pending)

    def compact(self) -> None:
        """Copy the current rows into a new load partition, so earlier ones are no longer read."""
        load_id = self._ledger.next_batch()
        self._write(self.table, load_id)
        self._ledger.upsert(
            self.current().withColumn("load", F.lit(load_id).cast("bigint")), load_id
        )

    def archives(self) -> DataFrame:
        """Return every recorded archive, with ``problem`` set for invalid ones."""
        return self._ledger.read().drop("load")

    def current(self) -> DataFrame:
        """Return the ledger entry of each feed's current archive."""
        return _get_latest_valid_entries(self._ledger.read())

    def table(self, name: str) -> DataFrame:
        """Return a table's current rows for all feeds, with feed_name and archive_id first."""
        stored = self._stored(name)
        current_keys = self.current().select("archive_id", "load")
        df = salted_join(stored, current_keys, ["archive_id", "load"], "left_semi")
        return df.select(*stored.drop("load").columns)

    def unparsable_values(self) -> DataFrame:
        """Return the current archives' unparsable values, which were loaded as null or 00:00."""
        return self.table(_BAD_VALUES_TABLE)

    def network(self, feed_name: str) -> Network:
        """Return one feed's current tables as a queryable ``Network``."""
        entry = self.current().where(F.col("feed_name") == feed_name).first()
        if entry is None:
            raise KeyError(f"no usable archive of {feed_name!r} has been loaded")
        feed_filter = (F.col("load") == entry.load) & (
            F.col("archive_id") == entry.archive_id
        )
        return Network(
            lambda name: self._stored(name)
            .where(feed_filter)
            .drop(*SCOPE_COLUMNS, "load")
        )

    def row_counts(self, tables: tuple[str, ...] = tuple(TABLES)) -> DataFrame:
        """Return each feed's current archive metadata, with one row count column per table."""
        stored = union_all(
            self._stored(name).select(
                "archive_id", "load", F.lit(name).alias("table_name")
            )
            for name in tables
        )
        counts = stored.groupBy("archive_id", "load").agg(
            *(F.count_if(F.col("table_name") == name).alias(name) for name in tables)
        )
        joined = self.current().join(counts, ["archive_id", "load"], "left")
        return joined.select(*ARCHIVE_METADATA_COLUMNS, *tables).fillna(0)

    def _write(self, get_table: Callable[[str], DataFrame], load_id: int) -> None:
        def write_partition(name: str) -> None:
            path = f"{self._folder.uri}/{name}/load={load_id}"
            replacing(get_table(name), path).parquet(path)

        run_concurrently(self._spark, write_partition, reversed(_TABLE_SCHEMAS))

    def _stored(self, name: str) -> DataFrame:
        """Read a table, skipping load partitions too old to contain current rows."""
        reader = self._spark.read.schema(
            f"feed_name string, archive_id bigint, {_TABLE_SCHEMAS[name]}, load bigint"
        )
        folder = self._folder / name
        df = reader.parquet(folder.uri) if folder.exists() else reader.parquet()
        if self._ledger.next_batch() <= 1:
            return df
        return df.where(F.col("load") >= self.current().agg(F.min("load")).scalar())


def stage_latest_archives(archives: DataFrame) -> StagedArchives:
    """Stage each feed's latest valid archive, as a load into an empty store would."""
    latest = materialize(_get_latest_valid_entries(inspect_archives(archives)))
    return StagedArchives(
        archives.join(latest, "archive_id", "left_semi"), verified=True
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*ARCHIVE_METADATA_COLUMNS, "problem").agg(
        F.max("load").alias("load")
    )


def _get_latest_valid_entries(entries: DataFrame) -> DataFrame:
    newest_first = [F.desc("fetched_at"), F.desc("archive_id")]
    valid_entries = entries.where(~filled("problem"))
    return top_n_per_group(valid_entries, ["feed_name"], newest_first, 1).drop("row_no")
