"""Jobs return the same rows after repeated shuffle data loss, which simulates executor failures."""

import contextlib
import threading

import pytest

from routeloom.plans import graph, lookups, searches
from tests.support import assert_matches_sql
from tests.test_jobs_match_sql import REFERENCE_SQL_BY_JOB


@contextlib.contextmanager
def losing_shuffle_data(spark, times: int = 3, seconds_apart: float = 0.5):
    """Periodically unregister this process's shuffle outputs, for up to `times` rounds."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_shuffle_outputs():
        for _ in range(times):
            if not stop_event.wait(seconds_apart):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=unregister_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [lookups.route_timetable, searches.itinerary_search, graph.network_components],
)
def test_job_recovers_from_shuffle_data_loss(spark, odd_dir, as_if_large, job):
    with losing_shuffle_data(spark):
        actual = job(spark, odd_dir).toArrow()
    assert_matches_sql(actual, odd_dir, REFERENCE_SQL_BY_JOB[job])
