"""Tests for warehouse table refreshes, appends, SQL statements and publishing."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from routeloom.model import TABLES
from routeloom.operators import catalogue
from routeloom.operators.adhoc import Delete, Insert, Update, run_sql, run_statement
from routeloom.plans import publishing, publishing_sql, searches
from routeloom.scale.folders import Folder
from routeloom.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    to_row_multiset,
    connect_duckdb,
    get_query_plan,
    rows,
    settings,
    write_tables,
)


def read_json_records(folder: Path) -> list[dict]:
    files = folder.glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.fixture
def warehouse(spark, town, tmp_path) -> Warehouse:
    town_warehouse = Warehouse(spark, tmp_path / "tables")
    town_warehouse.refresh_network(town)
    return town_warehouse


def test_create_schema_creates_eight_empty_typed_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "fresh_schema")
    warehouse.create_schema()
    assert dict(rows(warehouse.row_counts())) == dict.fromkeys(TABLES, 0)
    for name, table in TABLES.items():
        assert spark.table(f"fresh_schema.{name}").dtypes == list(table.columns.items())


def test_large_feeds_bucket_visits_to_avoid_shuffle(spark, town, warehouse):
    visits = rows(town.pontos_de_parada)

    def is_bucketed_after_reopen(expected) -> bool:
        stored_df = Warehouse(spark, warehouse.location, "reopened").read(
            "pontos_de_parada"
        )
        assert to_row_multiset(stored_df) == to_row_multiset(expected)
        assert to_row_multiset(
            stored_df.where("fk_id_viagem = 'T2'")
        ) == to_row_multiset(v for v in expected if v[0] == "T2")
        assert to_row_multiset(
            spark.table(f"{warehouse.database}.pontos_de_parada")
        ) == to_row_multiset(expected)
        return "Exchange" not in get_query_plan(
            stored_df.groupBy("fk_id_viagem").count()
        )

    assert not is_bucketed_after_reopen(visits)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse.refresh_network(town)
        assert is_bucketed_after_reopen(visits)
        with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
            warehouse.refresh_network(town)
    warehouse.append_table("pontos_de_parada", town.pontos_de_parada)
    assert is_bucketed_after_reopen(visits * 2)
    run_statement(warehouse, Delete("pontos_de_parada", "sequencia > 1"))
    assert not is_bucketed_after_reopen(
        [visit for visit in visits * 2 if visit[2] == 1]
    )


def test_refuses_to_overwrite_unrelated_paths_or_databases(
    spark, empty_dir, warehouse, tmp_path
):
    notes_path = tmp_path / "notes" / "keep.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("mine")
    for target in (notes_path, notes_path.parent):
        with pytest.raises(FileExistsError):
            publishing.export_table(spark, empty_dir, target)
    assert notes_path.read_text() == "mine"
    with pytest.raises(ValueError, match="exists already"):
        Warehouse(spark, tmp_path / "elsewhere", warehouse.database).create_schema()


def test_append_creates_missing_table_then_appends_rows(spark, town, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for name, df in town.frames().items():
        warehouse.append_table(name, df)
        warehouse.append_table(name, df.select(df.columns[::-1]))
        assert to_row_multiset(warehouse.read(name)) == to_row_multiset(rows(df) * 2)
    with pytest.raises(ValueError, match="columns"):
        warehouse.append_table("tarifa", town.escala)


def test_sql_binds_parameters_and_leaves_no_temp_views(spark, town):
    query = """
        WITH named AS (SELECT * FROM Linha WHERE numero_linha = :query)
        SELECT id_linha, '{x}' FROM named ORDER BY id_linha DESC -- newest first
        ;
    """
    views_before = spark.catalog.listTables()
    assert rows(run_sql(town, query, query="610")) == [("R2", "{x}"), ("R1", "{x}")]
    assert rows(run_sql(town, query, query="' OR ''='")) == []
    assert spark.catalog.listTables() == views_before


def test_sql_can_join_dataframe_parameters(spark, town):
    fare_ids_df = spark.createDataFrame([("F3",)], "id_tarifa string")
    query = "SELECT valor FROM tarifa JOIN wanted USING (id_tarifa)"
    assert rows(run_sql(town, query, wanted=fare_ids_df)) == [(Decimal("15.00"),)]
    assert rows(run_sql(town, "SELECT :n + 1", n=1)) == [(2,)]


@pytest.mark.parametrize(
    "query",
    ["SELECT nothing FROM linha", "SELECT :unbound FROM linha", "DROP TABLE linha"],
)
def test_invalid_sql_raises(town, query):
    with pytest.raises(AnalysisException):
        run_sql(town, query)


def test_dml_statements_modify_stored_table(spark, warehouse):
    unused_fare_predicate = "id_tarifa NOT IN (SELECT fk_id_tarifa FROM linha WHERE id_linha IN ('R1', 'R6'))"
    run_statement(warehouse, Insert("tarifa", "SELECT 1 AS valor"))
    run_statement(warehouse, Delete("tarifa", unused_fare_predicate))
    assignments = {
        "valor": "valor + :rise",
        "id_tarifa": "concat(id_tarifa, '@', valor)",
    }
    run_statement(
        warehouse,
        Update("tarifa", assignments, "id_tarifa = :fare"),
        rise=Decimal("0.40"),
        fare="F1",
    )
    expected = to_row_multiset(
        [
            ("F1@4.30", Decimal("4.70")),
            ("F3", Decimal("15.00")),
            (None, Decimal("1.00")),
        ]
    )
    assert to_row_multiset(warehouse.read("tarifa")) == expected
    assert to_row_multiset(spark.table(f"{warehouse.database}.tarifa")) == expected


def test_raw_sql_statements_run_in_warehouse_database(spark, warehouse):
    run_statement(warehouse, "INSERT INTO tarifa VALUES (:fare, 2.50)", fare="F4")
    run_statement(
        warehouse, "CREATE VIEW cheap AS SELECT id_tarifa FROM tarifa WHERE valor < 3"
    )
    assert warehouse.read("tarifa").count() == 4
    assert rows(spark.table(f"{warehouse.database}.cheap")) == [("F4",)]
    assert spark.catalog.currentDatabase() == "default"


def test_created_tables_are_stored_in_warehouse_and_queryable(warehouse, tmp_path):
    run_statement(
        warehouse, "CREATE TABLE dear AS SELECT id_tarifa FROM tarifa WHERE valor > 5"
    )
    assert list((tmp_path / "tables" / "own_tables" / "dear").glob("*.parquet"))
    query = "SELECT id_linha FROM linha JOIN dear ON id_tarifa = fk_id_tarifa"
    assert rows(run_sql(warehouse.network(), query)) == [("R6",)]


def test_drop_table_succeeds_and_alter_table_is_rejected(warehouse):
    for alter_clause in ("RENAME TO fares", "ADD COLUMN note string"):
        with pytest.raises(ValueError, match="keeps its name and columns"):
            run_statement(warehouse, f"ALTER TABLE tarifa {alter_clause}")
        assert warehouse.read("tarifa").count() == 3
    run_statement(warehouse, "DROP TABLE tarifa")
    with pytest.raises(AnalysisException):
        run_sql(warehouse.network(), "SELECT * FROM tarifa")
    run_statement(warehouse, "INSERT INTO tarifa VALUES ('F4', 2.50)")
    assert rows(warehouse.read("tarifa")) == [("F4", Decimal("2.50"))]


def test_interrupted_commit_preserves_existing_rows(spark, warehouse, monkeypatch):
    rows_before = rows(warehouse.read("tarifa"))
    original_move_to = Folder.move_to

    def move_then_interrupt(source, target):
        original_move_to(source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_then_interrupt)
        run_statement(warehouse, Delete("tarifa"))
    reopened = Warehouse(spark, warehouse.location)
    assert to_row_multiset(reopened.read("tarifa")) == to_row_multiset(rows_before)
    reopened.create_schema()
    run_statement(reopened, Insert("tarifa", "SELECT * FROM tarifa"))
    assert to_row_multiset(reopened.read("tarifa")) == to_row_multiset(rows_before * 2)


def test_failed_statements_leave_table_unchanged(warehouse):
    rows_before = to_row_multiset(warehouse.read("tarifa"))
    for statement in (
        Delete("tarifa", "1 / (valor - 15) > 0"),
        Update("tarifa", {"valor": "valor * 1e9"}),
        Update("tarifa", {"price": "1"}),
        Insert("tarifa", "SELECT id_tarifa AS valor FROM tarifa"),
    ):
        with pytest.raises((PySparkException, ValueError)):
            run_statement(warehouse, statement)
        assert to_row_multiset(warehouse.read("tarifa")) == rows_before


def test_catalogue_writes_complete_query_results(spark, town, odd_dir, tmp_path):
    row_counts_df = catalogue.store_query_results(
        town, f"{tmp_path}/answers", "route_fare"
    )
    assert rows(row_counts_df) == [("route_fare", 5)]
    with pytest.raises(ValueError, match="no question weather"):
        catalogue.store_query_results(
            town, f"{tmp_path}/answers", ["route_fare", "weather"]
        )
    publishing.run_query_catalogue(spark, odd_dir, tmp_path)
    for name, sql in publishing_sql.CATALOGUE_QUERIES.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/answers/{name}"), odd_dir, sql
        )


def test_api_records_round_trip_with_all_keys(spark, town, odd_dir, tmp_path):
    catalogue.publish_endpoints(town, str(tmp_path))
    publishing.publish_api_answers(spark, odd_dir, tmp_path)
    with connect_duckdb(odd_dir) as connection:
        for name, sql in publishing_sql.ENDPOINT_QUERIES.items():
            expected, records = connection.sql(sql), read_json_records(tmp_path / name)
            assert all(list(record) == expected.columns for record in records)
            assert to_row_multiset(
                tuple(record.values()) for record in records
            ) == to_row_multiset(expected.fetchall())


def test_snapshot_overwrites_previous_output(spark, odd_dir, empty_dir, tmp_path):
    publishing.dashboard_snapshot(spark, odd_dir, tmp_path)
    publishing.dashboard_snapshot(spark, empty_dir, tmp_path)
    assert read_json_records(tmp_path) == [
        {"panel": "average_fare", "label": "", "value": ""}
    ]


def test_search_jobs_write_results(spark, town_feed, tmp_path):
    search_terms = [
        ("route", " sp10\n"),
        ("route", "999"),
        ("stop", "PRAIA"),
        ("stop", "garagem"),
    ]
    search_log = [
        {"search_id": n, "kind": kind, "term": term}
        for n, (kind, term) in enumerate(search_terms)
    ]
    feed_tables = {
        name: df.toArrow().to_pylist() for name, df in town_feed.frames().items()
    }
    input_dir = write_tables(tmp_path / "in", searches=search_log, **feed_tables)
    searches.itinerary_search(spark, input_dir, tmp_path / "routes")
    searches.stop_search(spark, input_dir, tmp_path / "stops")
    assert rows(spark.read.parquet(f"{tmp_path}/routes")) == [("sp10", 0, "Centro", 1)]
    assert rows(spark.read.parquet(f"{tmp_path}/stops")) == [
        ("praia", "610", "Noturna", "Praia")
    ]
