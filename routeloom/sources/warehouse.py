"""Parquet storage for the eight tables of a single network."""

from __future__ import annotations

import contextlib
import hashlib
import logging
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from routeloom.model import TABLES, Network, to_ddl
from routeloom.operators.integrity import unparsable_report
from routeloom.operators.normalize import build_network, require_columns
from routeloom.scale.batches import row_counts, run_concurrently
from routeloom.scale.folders import Folder
from routeloom.scale.skew import (
    ROWS_PER_TASK,
    max_balanced_load,
    has_small_inputs,
    estimate_num_partitions,
)
from routeloom.scale.workspace import replacing, store
from routeloom.sources.csv_feed import CsvFiles
from routeloom.sources.parquet import open_parquet

log = logging.getLogger(__name__)

VISITS_TABLE = "pontos_de_parada"
VISIT_TRIP_COLUMN = "fk_id_viagem"

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Row groups cannot be split across tasks, and a default 128 MB group holds over ten million visits.
ROWS_PER_GROUP = ROWS_PER_TASK

_BUCKETS_MARKER = "_BUCKETS_"


class Warehouse:
    """Tables stored at ``<location>/<table>``, registered in Spark's catalog by ``create_schema``.

    A full reload of a large feed buckets the visits by trip. They are already partitioned that way
    during the load, and queries can then join them to trips without a shuffle. All metadata can be
    recovered from the table directories, so no persistent catalog is required.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.uri
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"network_{digest[:12]}"

    def path(self, table: str) -> str:
        if table not in TABLES:
            raise KeyError(f"{table!r} is not one of {', '.join(TABLES)}")
        return f"{self.location}/{table}"

    def create_schema(self) -> None:
        """Create the database and the eight typed tables if missing, preserving existing data."""
        for table in TABLES:
            self._recover(table)
            self._register(table, self._buckets(table))

    def execute(self, statement: str, parameters: Mapping[str, Any]) -> None:
        """Run a Spark SQL statement in the warehouse's database.

        New tables are stored under ``<location>/own_tables``. Dropping one of the eight network
        tables moves its data to ``<location>/_edits``, and the next write starts from an empty
        table. The names and columns of the network tables cannot be changed.
        """
        catalog = self.spark.catalog
        with self._as_current_database():
            command = self.spark.sql(statement, dict(parameters))
        is_drop = command._jdf.queryExecution().analyzed().nodeName().startswith("Drop")
        for table, table_spec in TABLES.items():
            name = f"{self.database}.{table}"
            actual_dtypes = (
                self.spark.table(name).dtypes if catalog.tableExists(name) else None
            )
            if actual_dtypes is None and is_drop:
                (self._folder / table).move_to(self._new_edit(table) / "dropped")
            elif actual_dtypes != list(table_spec.columns.items()):
                self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
                self.create_schema()
                raise ValueError(f"{table} keeps its name and columns")

    def read(self, table: str) -> DataFrame:
        if num_buckets := self._buckets(table):
            name = self._register(table, num_buckets)
            self.spark.catalog.refreshTable(name)
            return self.spark.table(name)
        backup_dir = self._set_aside(table)
        path = backup_dir.uri if backup_dir else self.path(table)
        return open_parquet(self.spark, path, to_ddl(TABLES[table].columns))

    def network(self, just_reloaded: bool = False) -> Network:
        """Return the stored tables as a ``Network`` that reads each table on first access.

        A reload only buckets visits that are not skewed by trip. Set ``just_reloaded`` if nothing
        has been appended since the reload, to avoid measuring the skew of bucketed visits again.
        """
        network = _StoredNetwork(self)
        if just_reloaded and (num_buckets := self._buckets(VISITS_TABLE)):
            network.visit_load = max_balanced_load(num_buckets)
        return network

    def load_csv_feed(self, files: CsvFiles, weekend: str = "second_row") -> DataFrame:
        """Check the CSV files for required columns, then load them with ``refresh_network``.

        Unparsable values are reported in ``<location>/unparsable_values``.
        """
        feed = files.feed()
        require_columns(self.spark, feed)
        counts = self.refresh_network(build_network(feed, weekend))
        report_path = f"{self.location}/unparsable_values"
        if unparsable_count := store(
            unparsable_report(files.feed(typed=False)), report_path
        ).count():
            log.warning(
                "%d values could not be read; see %s", unparsable_count, report_path
            )
        return counts

    def row_counts(self) -> DataFrame:
        return row_counts(self.network().frames(), "table_name")

    def refresh_network(self, network: Network) -> DataFrame:
        """Overwrite all eight tables and return their row counts. Safe to rerun if interrupted."""
        tables = network.frames()
        should_bucket = network.balanced_by_trip and not has_small_inputs(
            network.visit_list()
        )
        self.create_schema()

        def overwrite_table(table: str) -> None:
            if table == VISITS_TABLE and should_bucket:
                num_buckets = estimate_num_partitions(
                    self.spark, network.visit_load.row_count
                )
                self._replace_bucketed(tables[table], min(num_buckets, MAX_BUCKETS))
            else:
                self.replace_table(table, tables[table])

        largest_first = reversed(tables)
        run_concurrently(self.spark, overwrite_table, largest_first)
        return self.row_counts()

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, which must not read from that table."""
        self._recover(table)
        _write(
            replacing(_cast_to_schema(table, rows), self.path(table)), self.path(table)
        )
        self._update_catalog(table)

    def append_table(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table without deduplicating, creating the table if it is missing."""
        rows = _cast_to_schema(table, rows)
        self._recover(table)
        if num_buckets := self._buckets(table):
            rows.repartition(num_buckets, VISIT_TRIP_COLUMN).write.insertInto(
                self._register(table, num_buckets)
            )
        else:
            _write(rows.write.mode("append"), self.path(table))
            self._update_catalog(table)

    def rewrite_table(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, which may read from it. A failure leaves it unchanged.

        The rows are written unbucketed to a staging directory and swapped in when complete. The
        previous data is backed up under ``<location>/_edits``. If the job is killed mid-swap,
        readers fall back to the backup, and the next write restores it.
        """
        table_dir = Folder(self.spark, self.path(table))
        edit_dir = self._new_edit(table)
        _write(_cast_to_schema(table, rows).write, (edit_dir / "after").uri)
        self._recover(table)
        table_dir.move_to(edit_dir / "before")
        (edit_dir / "after").move_to(table_dir)
        self._update_catalog(table)

    def recover(self) -> None:
        """Roll back any table rewrite that was interrupted mid-swap."""
        for table in TABLES:
            self._recover(table)

    def _recover(self, table: str) -> None:
        if backup_dir := self._set_aside(table):
            backup_dir.move_to(self._folder / table)

    def _set_aside(self, table: str) -> Folder | None:
        """Return the table's backup directory if a swap is incomplete, otherwise None."""
        if Folder(self.spark, self.path(table)).exists():
            return None
        staged_paths = self._folder.find(f"_edits/{table}-*/after")
        backup_dirs = (
            self._folder / f"{path.removesuffix('after')}before"
            for path in staged_paths
        )
        return next((folder for folder in backup_dirs if folder.exists()), None)

    def _new_edit(self, table: str) -> Folder:
        edit_dir = self._folder / f"_edits/{table}-{uuid.uuid4().hex}"
        edit_dir.create()
        return edit_dir

    @contextlib.contextmanager
    def _as_current_database(self) -> Iterator[None]:
        self.create_schema()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _replace_bucketed(self, visits: DataFrame, num_buckets: int) -> None:
        rows = _cast_to_schema(VISITS_TABLE, visits).repartition(
            num_buckets, VISIT_TRIP_COLUMN
        )
        replacing(rows, self.path(VISITS_TABLE)).insertInto(
            self._register(VISITS_TABLE, num_buckets)
        )
        (self._folder / VISITS_TABLE).mark(f"{_BUCKETS_MARKER}{num_buckets}")

    def _buckets(self, table: str) -> int | None:
        markers = (
            self._folder.find(f"{table}/{_BUCKETS_MARKER}*")
            if table == VISITS_TABLE
            else []
        )
        return int(markers[0].rpartition("_")[2]) if markers else None

    def _register(self, table: str, num_buckets: int | None) -> str:
        """Register the table in the catalog with the given bucketing; return its qualified name."""
        name = f"{self.database}.{table}"
        path = self.path(table)
        owner_prefix = f"routeloom table at {path},"
        description = f"{owner_prefix} {num_buckets or 'no'} buckets"
        if self.spark.catalog.tableExists(name):
            existing_description = self.spark.catalog.getTable(name).description or ""
            if existing_description == description:
                return name
            if not existing_description.startswith(owner_prefix):
                raise ValueError(
                    f"{name} exists already, and is not the table at {path}"
                )
            # The table is external, so dropping it only removes the catalog entry.
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        elif not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                {"name": self.database, "path": f"{self.location}/own_tables"},
            )
        (self._folder / table).create()
        bucket_clause = (
            f"CLUSTERED BY ({VISIT_TRIP_COLUMN}) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(TABLES[table].columns)}) "
            f"USING parquet {bucket_clause} LOCATION :path COMMENT :description",
            {"name": name, "path": path, "description": description},
        )
        return name

    def _update_catalog(self, table: str) -> None:
        """Refresh the table's catalog entry, if it has one, after an unbucketed write."""
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            self.spark.catalog.refreshTable(self._register(table, None))


class _StoredNetwork(Network):
    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.read)
        self._warehouse = warehouse

    def own_tables(self) -> dict[str, str]:
        spark = self._warehouse.spark
        database = self._warehouse.database
        if not spark.catalog.databaseExists(database):
            return {}
        catalog_tables = spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": database}
        ).collect()
        names = {
            row.tableName for row in catalog_tables if not row.isTemporary
        } - TABLES.keys()
        return {name: f"{database}.{name}" for name in names}


def _write(writer: DataFrameWriter, path: str) -> None:
    writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(path)


def _cast_to_schema(table: str, rows: DataFrame) -> DataFrame:
    columns = TABLES[table].columns
    if sorted(rows.columns) != sorted(columns):
        raise ValueError(f"{table} has the columns {list(columns)}, not {rows.columns}")
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )
