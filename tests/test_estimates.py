"""Approximate aggregates are within tolerance, and models beat a baseline on held-out rows."""

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest

from routeloom.operators.learning import MAX_TRIP_SECONDS, ROUTE_TYPES
from routeloom.plans import analysis, analysis_sql, learning
from tests.support import rows, fetch_sql_rows, build_stop_times, write_tables


@pytest.mark.parametrize("job", [analysis.approx_stop_traffic])
def test_approx_stop_traffic_is_within_tolerance(data_dir, result):
    exact = sorted(fetch_sql_rows(data_dir, analysis_sql.EXACT_STOP_TRAFFIC))
    estimates = sorted(rows(result))
    assert estimates == [
        (stop, *(pytest.approx(n, rel=0.03) for n in counts)) for stop, *counts in exact
    ]


@pytest.mark.parametrize("job", [analysis.approx_trip_durations])
def test_duration_quantiles_are_within_rank_error(data_dir, result):
    exact = dict(fetch_sql_rows(data_dir, analysis_sql.SORTED_AGENCY_DURATIONS))
    estimates = rows(result)
    assert {row[:2] for row in estimates} == {
        (agency, len(durations)) for agency, durations in exact.items()
    }
    for agency, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect.bisect_left(exact[agency], value),
                bisect.bisect(exact[agency], value),
            )
            assert (
                min(abs(rank + 1 - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_route_type_predictions_beat_majority_baseline(spark, data_dir, tmp_path):
    labels = defaultdict(set)
    for number, label in fetch_sql_rows(
        data_dir, "SELECT servico, lower(tipo_rota) FROM itinerario"
    ):
        labels[number] |= {label} & set(ROUTE_TYPES)
    route_numbers = {
        row[0]
        for row in fetch_sql_rows(data_dir, "SELECT route_short_name FROM routes")
    } - {None}
    predictions = rows(learning.predict_route_type(spark, data_dir, tmp_path))
    assert sorted(row[:2] for row in predictions) == [
        (number, min(labels[number]) if len(labels[number]) == 1 else None)
        for number in sorted(route_numbers)
    ]
    assert all(predicted in ROUTE_TYPES for _, _, predicted in predictions)

    label_counts = Counter(label for _, label, _ in predictions if label)
    model_errors = sum(
        label not in (None, predicted) for _, label, predicted in predictions
    )
    baseline_errors = label_counts.total() - max(label_counts.values(), default=0)
    assert rows(spark.read.parquet(f"{tmp_path}/errors")) == [
        (label_counts.total(), model_errors, baseline_errors)
    ]
    assert label_counts.total() < 200 or model_errors <= 0.4 * baseline_errors


def test_trip_duration_predictions_beat_median_baseline(spark, data_dir, tmp_path):
    expected_durations = {
        trip: (
            duration if duration is not None and duration <= MAX_TRIP_SECONDS else None
        )
        for trip, _, duration in fetch_sql_rows(data_dir, analysis_sql.TRIP_TIMES)
    }
    predictions = rows(learning.predict_trip_duration(spark, data_dir, tmp_path))
    assert sorted(row[:2] for row in predictions) == sorted(expected_durations.items())
    assert all(0 <= predicted < np.inf for _, _, predicted in predictions)

    labeled = np.array([row[1:] for row in predictions if row[1] is not None])
    if len(labeled):
        scheduled, predicted = labeled.T
        model_mae, baseline_mae = (
            np.abs(scheduled - estimate).mean()
            for estimate in (predicted, np.median(scheduled))
        )
        assert rows(spark.read.parquet(f"{tmp_path}/errors")) == [
            pytest.approx((len(labeled), model_mae, baseline_mae))
        ]
        assert len(labeled) < 1000 or model_mae <= 0.4 * baseline_mae


def test_predictions_have_no_label_leakage(spark, tmp_path):
    def predict_first_row(first_route_type: str, first_trip_hop_minutes: int) -> tuple:
        ids = [str(n) for n in range(30)]
        input_dir = write_tables(
            tmp_path / first_route_type,
            routes=[{"route_id": n, "route_short_name": n} for n in ids],
            fare_rules=[{"route_id": n, "fare_id": n} for n in ids],
            itinerario=[
                {
                    "servico": n,
                    "tipo_rota": (
                        ROUTE_TYPES[int(n) % 2] if int(n) else first_route_type
                    ),
                }
                for n in ids
            ],
            trips=[{"trip_id": n, "route_id": n} for n in ids],
            stop_times=[
                row
                for n in ids
                for row in build_stop_times(n, "abc", int(n) or first_trip_hop_minutes)
            ],
        )
        jobs = (learning.predict_route_type, learning.predict_trip_duration)
        return tuple(min(rows(job(spark, input_dir)))[2] for job in jobs)

    assert predict_first_row("frescao", 1) == pytest.approx(
        predict_first_row("distrital", 170)
    )


@pytest.mark.parametrize("job", [learning.cluster_route_schedules])
def test_schedule_clusters_group_similar_hourly_profiles(data_dir, result):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    start_hours_sql = f"""
        SELECT DISTINCT route_id, trip_id, first_departure // 3600 % 24
        FROM trips JOIN ({analysis_sql.TRIP_TIMES}) USING (trip_id)
        WHERE route_id IS NOT NULL AND first_departure IS NOT NULL
    """
    for route, _, hour in fetch_sql_rows(data_dir, start_hours_sql):
        hourly_counts[route][hour] += 1
    actual = sorted(rows(result))
    assert [row[:2] for row in actual] == sorted(
        (route, counts.sum())
        for route, counts in hourly_counts.items()
        if counts.sum() >= 5
    )
    clusters = np.array([cluster for _, _, cluster in actual])
    assert set(clusters) <= {0, 1, 2, 3}

    if len(actual) >= 150:
        profiles = np.array(
            [hourly_counts[route] / trip_count for route, trip_count, _ in actual]
        )
        assert len(set(clusters)) == 4
        centroids = np.array(
            [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
        total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
        assert (
            (profiles - centroids[clusters]) ** 2
        ).sum() <= 0.85 * total_sum_of_squares
