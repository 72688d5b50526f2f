"""More rows make more tasks rather than larger ones, and shuffles carry little."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from routeloom import model
from routeloom.operators import catalogue, constraints
from routeloom.plans import analysis, audits, lookups, publishing
from routeloom.plans.inputs import read_network
from routeloom.plans.publishing_sql import CATALOGUE_QUERIES
from routeloom.scale import skew
from routeloom.sources import csv_feed, warehouse
from routeloom.sources.parquet import read_parquet_feed
from tests.support import (
    assert_matches_sql,
    to_row_multiset,
    get_query_plan,
    settings,
    build_stop_times,
    write_tables,
)
from tests.test_jobs_match_sql import REFERENCE_SQL_BY_JOB

TRIPS, STOPS, ROWS_PER_TASK = 200, 10, 100
EXPECTED_TASK_COUNT = TRIPS * STOPS // ROWS_PER_TASK
MANY_CALLS, ROWS_PER_SCAN = 200_000, 4_000


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def short_scans(spark, monkeypatch):
    """Make a few rows need a shuffle so wide that the tasks feeding it hold what they read."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", MANY_CALLS // 250)
    monkeypatch.setattr(skew, "ROWS_PER_SCAN", ROWS_PER_SCAN)
    monkeypatch.setattr(warehouse, "ROWS_PER_GROUP", ROWS_PER_SCAN // 2)
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        yield


@pytest.fixture(scope="module")
def busy_line(tmp_path_factory) -> str:
    """One route, whose many trips all make the same calls."""
    stops = [f"s{n}" for n in range(STOPS)]
    trips = [f"T{n}" for n in range(TRIPS)]
    return write_tables(
        tmp_path_factory.mktemp("busy_line"),
        fare_attributes=[{"fare_id": "F", "price": 15}],
        fare_rules=[{"fare_id": "F", "route_id": "R"}],
        routes=[{"route_id": "R", "route_short_name": "1"}],
        stops=[{"stop_id": stop, "stop_name": stop.upper()} for stop in stops[1:]],
        trips=[{"trip_id": trip, "route_id": "R", "direction_id": 0} for trip in trips],
        stop_times=[call for trip in trips for call in build_stop_times(trip, stops)],
    )


def get_fixed_partition_counts(frame, key: str) -> set[int]:
    """The sizes of the plan's shuffles by ``key`` that adaptive execution may not merge."""
    shuffle = rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(shuffle, get_query_plan(frame))))


def large_stop_times_df(spark):
    calls = spark.range(MANY_CALLS, numPartitions=1)
    return calls.selectExpr(
        "string(id DIV 10) AS trip_id",
        "string(id) AS stop_id",
        "int(id % 10) AS stop_sequence",
    )


def get_max_rows_per_task(frame) -> int:
    return frame.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_key_too_large_for_a_task_is_not_balanced(spark, small_tasks):
    assert skew.measure_load(spark.range(4_000), "id") == (4_000, True)
    lopsided = spark.range(4_000).selectExpr("greatest(id, 300) AS id")
    assert skew.measure_load(lopsided, "id") == (4_000, False)


def test_calls_are_ordered_in_tasks_of_bounded_size(spark, busy_line, small_tasks):
    links = analysis.stop_links(spark, busy_line)
    assert get_fixed_partition_counts(links, "trip_id") == {EXPECTED_TASK_COUNT}
    assert_matches_sql(links, busy_line, REFERENCE_SQL_BY_JOB[analysis.stop_links])


def test_csv_lines_are_ordered_in_tasks_of_bounded_size(
    spark, tmp_path, small_tasks, monkeypatch
):
    stops = [f"s{n}" for n in range(1, TRIPS * STOPS)]
    lines = ["trip_id,stop_id,stop_sequence", *(f"T,{stop},1" for stop in stops)]
    (tmp_path / "stop_times.txt").write_text("\n".join(lines))
    store = csv_feed.materialize_measured
    sizes = set()

    def recording(rows, *given, **options):
        sizes.update(get_fixed_partition_counts(rows, "[^,]+, stretch"))
        return store(rows, *given, **options)

    monkeypatch.setattr(csv_feed, "materialize_measured", recording)
    calls = csv_feed.read_feed(spark, str(tmp_path)).stop_times
    assert sizes == {EXPECTED_TASK_COUNT}
    assert sorted(calls.select("line_no", "stop_id").collect()) == list(
        enumerate(stops, 1)
    )


@pytest.mark.parametrize("job", [lookups.route_itinerary, lookups.routes_at_stop])
def test_trips_are_compared_whole_rather_than_visit_by_visit(
    spark, busy_line, small_tasks, job
):
    answer = job(spark, busy_line)
    assert re.search(
        r"Generate inline\(arrays_zip.*\n\W*HashAggregate", get_query_plan(answer)
    )
    assert_matches_sql(answer, busy_line, REFERENCE_SQL_BY_JOB[job])


def test_routes_that_share_a_number_and_name_are_listed_once(
    spark, tmp_path, small_tasks
):
    routes = [
        ("A", "1"),
        ("B", "1"),
        ("B", "2"),
        ("C", None),
        ("D", None),
        ("E", "3"),
        ("E", "3"),
    ]
    folder = write_tables(
        tmp_path,
        routes=[
            {"route_id": route, "route_short_name": number} for route, number in routes
        ],
        trips=[{"trip_id": route, "route_id": route} for route in "ABCDE"],
        stop_times=[call for trip in "ABCDE" for call in build_stop_times(trip, "xy")],
        stops=[{"stop_id": stop, "stop_name": "Square"} for stop in "xy"],
    )
    listed = lookups.routes_at_stop(spark, folder)
    assert "arrays_zip" in get_query_plan(listed)
    assert sorted(row.numero_linha or "" for row in listed.collect()) == [
        "",
        "1",
        "2",
        "3",
    ]


def test_foreign_values_are_looked_up_in_tasks_of_bounded_size(
    spark, tmp_path, small_tasks
):
    trips = [f"T{n}" for n in range(EXPECTED_TASK_COUNT * ROWS_PER_TASK + 1)]
    folder = write_tables(
        tmp_path,
        trips=[{"trip_id": trip} for trip in trips[1:]],
        stop_times=[call for trip in trips for call in build_stop_times(trip, "s")],
    )
    orphans = audits.check_foreign_keys(spark, folder)
    assert get_fixed_partition_counts(orphans, "parent") == {EXPECTED_TASK_COUNT}
    assert_matches_sql(orphans, folder, REFERENCE_SQL_BY_JOB[audits.check_foreign_keys])


def test_hot_stops_are_found_without_deduplicating_visits(
    spark, busy_line, small_tasks, monkeypatch
):
    count, plans = skew._count_hot_keys, []

    def recording(keyed):
        plans.append(get_query_plan(keyed, "formatted"))
        return count(keyed)

    monkeypatch.setattr(skew, "_count_hot_keys", recording)
    constraints.classify_rows(read_network(spark, busy_line))
    (of_visits,) = (plan for plan in plans if "stop_times" in plan)
    assert "Exchange" not in of_visits


def test_trips_are_scanned_once_to_find_orphans_and_repeats(
    spark, city_dir, monkeypatch
):
    store, plans = constraints.materialize, []

    def recording(rows):
        if "id_viagem" in rows.columns:
            rows.collect()
            plans.append(get_query_plan(rows).partition("Initial Plan")[0])
        return store(rows)

    monkeypatch.setattr(constraints, "materialize", recording)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        constraints.classify_rows(read_network(spark, city_dir))
    assert [plan.count("FileScan parquet [id_viagem") for plan in plans] == [1]


def test_published_answers_share_one_shuffle_of_the_visits(
    spark, odd_dir, tmp_path, monkeypatch
):
    export, published = catalogue.export_json, {}

    def recording(rows, path):
        published[path] = rows, export(rows, path)

    monkeypatch.setattr(catalogue, "export_json", recording)
    catalogue.publish_endpoints(read_network(spark, odd_dir), str(tmp_path))
    for job in (lookups.route_itinerary, lookups.routes_at_stop):
        answer, records = published[f"{tmp_path}/{job.__name__}"]
        assert "fk_id_viagem" not in get_query_plan(answer)
        assert_matches_sql(records, odd_dir, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_answers_share_summaries_of_trips_and_visits(
    spark, tmp_path, monkeypatch, threshold
):
    trips = [("T", "A", "sun"), ("T", "A", "sun"), ("U", "A", None), ("V", None, "sun")]
    trips += [(None, "B", "sun"), (None, "C", None), ("W", "unknown", "mon")]
    calls = [
        ("T", "x"),
        ("T", "x"),
        ("U", "x"),
        (None, "y"),
        ("T", None),
        ("T", "unknown"),
    ]
    folder = write_tables(
        tmp_path / "feed",
        agency=[{"agency_id": 1, "agency_name": "North"}, {"agency_id": 2}],
        calendar=[
            {"service_id": "mon", "sunday": 0},
            {"service_id": "sun", "sunday": 1},
        ],
        routes=[
            {"route_id": r, "agency_id": 1 if r == "A" else 2} for r in [*"AABCD", None]
        ],
        stops=[{"stop_id": stop} for stop in [*"xyzz", None]],
        trips=[
            dict(zip(("trip_id", "route_id", "service_id"), trip)) for trip in trips
        ],
        stop_times=[{"trip_id": trip, "stop_id": stop} for trip, stop in calls],
    )
    names = [
        "unserved_stops",
        "stop_status_counts",
        "weekend_routes",
        "routes_without_weekend",
    ]
    names += [
        "routes_with_unscheduled_trips",
        "inactive_route_count",
        "route_status_counts",
    ]
    names += ["trips_per_agency"]
    store, plans = catalogue.store, []

    def recording(rows, path):
        plans.append(get_query_plan(rows, "formatted"))
        return store(rows, path)

    monkeypatch.setattr(catalogue, "store", recording)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        publishing.run_query_catalogue(spark, folder, tmp_path, names)
    assert len(plans) == len(names)
    assert not re.search("network/(viagem|pontos_de_parada)", "".join(plans))
    for name in names:
        answer = spark.read.parquet(f"{tmp_path}/answers/{name}")
        assert_matches_sql(answer, folder, CATALOGUE_QUERIES[name])


def test_the_catalogue_measures_visits_once(
    spark, busy_line, small_tasks, tmp_path, monkeypatch
):
    measure, measured = model.measure_load, []
    store, sizes = catalogue.materialize, set()

    def counting(rows, *key):
        measured.append(key)
        return measure(rows, *key)

    def recording(rows):
        sizes.update(get_fixed_partition_counts(rows, "fk_id_viagem"))
        return store(rows)

    monkeypatch.setattr(model, "measure_load", counting)
    monkeypatch.setattr(catalogue, "materialize", recording)
    publishing.run_query_catalogue(spark, busy_line, tmp_path, catalogue.PATH_QUERIES)
    assert measured == [("fk_id_viagem",)]
    assert sizes == {EXPECTED_TASK_COUNT}
    for name in catalogue.PATH_QUERIES:
        answer = spark.read.parquet(f"{tmp_path}/answers/{name}")
        assert_matches_sql(answer, busy_line, CATALOGUE_QUERIES[name])


@pytest.mark.parametrize("write", ["append_table", "replace_table", "rewrite_table"])
def test_stored_visits_are_read_in_tasks_of_bounded_size(
    spark, short_scans, tmp_path, write
):
    visits = large_stop_times_df(spark).toDF("fk_id_viagem", "fk_id_ponto", "sequencia")
    stored = warehouse.Warehouse(spark, str(tmp_path))
    stored.append_table(warehouse.VISITS_TABLE, visits.limit(0))
    getattr(stored, write)(warehouse.VISITS_TABLE, visits)
    stored.append_table(warehouse.VISITS_TABLE, stored.read(warehouse.VISITS_TABLE))
    doubled = stored.read(warehouse.VISITS_TABLE)
    assert get_max_rows_per_task(doubled) <= 2 * ROWS_PER_SCAN
    assert to_row_multiset(doubled) == to_row_multiset(visits.union(visits))


@pytest.mark.parametrize("as_stored", [False, True])
def test_calls_are_read_in_tasks_of_bounded_size(
    spark, short_scans, tmp_path, as_stored
):
    written = large_stop_times_df(spark).toArrow()
    pq.write_table(
        written, tmp_path / "stop_times.parquet", row_group_size=ROWS_PER_SCAN // 2
    )
    before = spark.conf.getAll
    calls = read_parquet_feed(spark, str(tmp_path), as_stored).stop_times
    assert get_max_rows_per_task(calls) <= 2 * ROWS_PER_SCAN
    assert to_row_multiset(calls.select(written.column_names)) == to_row_multiset(
        written
    )
    assert calls.sparkSession is spark
    assert spark.conf.getAll == before


def test_splits_stay_as_they_are_for_a_narrow_shuffle(
    spark, short_scans, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", MANY_CALLS // 200)
    pq.write_table(large_stop_times_df(spark).toArrow(), tmp_path / "calls.parquet")
    calls = spark.read.parquet(str(tmp_path))
    assert skew.estimate_split_bytes(calls) is None
    with settings(spark, {"spark.sql.shuffle.partitions": "201"}):
        assert skew.estimate_split_bytes(calls) < skew.estimate_input_bytes(calls)
