from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from routeloom.operators import calls, nearby, overlap, spelling
from routeloom.operators.normalize import build_network
from routeloom.scale import skew
from routeloom.session import get_session
from routeloom.sources.csv_feed import read_feed
from routeloom.sources.warehouse import Warehouse
from tests import small_town
from tests.odd_rows import generate_edge_case_tables
from tests.support import settings, write_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        # Allow two attempts per task so tests can inject a single task failure.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Return the path to a mid-sized feed with searches and archives."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-feed code paths by lowering size thresholds and disabling auto-broadcast."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(skew, "_measured", {})
    monkeypatch.setattr(calls, "CALLS_PER_BLOCK", 3)
    monkeypatch.setattr(overlap, "HUB_DEGREE", 2)
    monkeypatch.setattr(overlap, "SIGNATURE_LENGTH", 3)
    monkeypatch.setattr(nearby, "POSITIONS_PER_CELL", 2)
    monkeypatch.setattr(spelling, "STRETCH", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["city", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize over the datasets. The edge-case dataset also uses the large-feed code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def finished_jobs() -> dict[tuple, Future]:
    return {}


@pytest.fixture
def result(request, spark, finished_jobs, data_dir, job) -> pa.Table:
    """Return the output of ``job`` for ``data_dir``, or re-raise its exception.

    Small jobs leave most cores idle, so the first request runs all selected jobs concurrently.
    """
    if (job, data_dir) not in finished_jobs:
        dependent_tests = (
            item for item in request.session.items if "result" in item.fixturenames
        )
        with ThreadPoolExecutor(6) as pool:
            for selected_job in dict.fromkeys(
                item.callspec.params["job"] for item in dependent_tests
            ):
                future = pool.submit(
                    lambda run_job=selected_job: run_job(spark, data_dir).toArrow()
                )
                finished_jobs[selected_job, data_dir] = future
    return finished_jobs[job, data_dir].result()


@pytest.fixture(scope="session")
def town_folder(tmp_path_factory) -> str:
    return small_town.write_csv_files(tmp_path_factory.mktemp("town"))


@pytest.fixture(scope="session")
def town_feed(spark, town_folder):
    return read_feed(spark, town_folder)


@pytest.fixture(scope="session")
def town_warehouse(spark, town_feed, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("town_tables"))
    warehouse.refresh_network(build_network(town_feed))
    return warehouse


@pytest.fixture(scope="session")
def town(town_warehouse):
    """Return the small town's stored network."""
    return town_warehouse.network()
