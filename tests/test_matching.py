"""Searches that prune candidates return the same results as a brute-force comparison."""

import functools
import itertools
import operator
import random
from collections import Counter

import pytest

from routeloom.operators import overlap
from routeloom.plans import analysis, analysis_sql, searches, searches_sql
from routeloom.sources.parquet import read_parquet_feed
from tests.support import (
    assert_matches_sql,
    to_row_multiset,
    build_stop_times,
    write_tables,
)


def write_single_trip_routes(output_dir, stops_by_route: dict[str, list[str]]) -> str:
    return write_tables(
        output_dir,
        trips=[{"trip_id": route, "route_id": route} for route in stops_by_route],
        stop_times=[
            row
            for route, stops in stops_by_route.items()
            for row in build_stop_times(route, stops)
        ],
    )


@pytest.fixture(scope="module")
def families() -> dict[str, list[str]]:
    """Return stops by route for groups of near-duplicate routes, most of which share hub stops."""
    rng = random.Random(4)
    routes = {}
    for group in range(12):
        stops = [
            "hub",
            f"hub{group % 3}",
            *(f"s{rng.randrange(60)}" for _ in range(group)),
        ]
        for variant in range(7):
            sampled_stops = [stop for stop in stops if rng.random() < 0.9] or stops
            routes[f"R{variant}.{group}"] = sampled_stops + [
                f"s{rng.randrange(60)}"
            ] * rng.randrange(2)
    return routes | {
        "ten": list("abcdefghij"),
        "seven": list("abcdefg"),
        "six": list("efghij"),
    }


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similar_routes_matches_brute_force_jaccard(
    spark, tmp_path, families, threshold
):
    expected = []
    for a, b in itertools.combinations(sorted(families), 2):
        intersection_size = len({*families[a]} & {*families[b]})
        union_size = len({*families[a], *families[b]})
        if intersection_size / union_size >= threshold:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    feed = read_parquet_feed(spark, write_single_trip_routes(tmp_path, families))
    assert expected
    assert to_row_multiset(overlap.similar_routes(feed, threshold)) == to_row_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("degree", "length"), [(0, 100), (5, 1), (5, 100), (1000, 100)]
)
def test_transfer_counts_are_independent_of_hub_thresholds(
    spark, tmp_path, monkeypatch, families, degree, length
):
    monkeypatch.setattr(overlap, "HUB_DEGREE", degree)
    monkeypatch.setattr(overlap, "SIGNATURE_LENGTH", length)
    input_dir = write_single_trip_routes(tmp_path, families)
    assert_matches_sql(
        analysis.route_transfer_counts(spark, input_dir),
        input_dir,
        analysis_sql.ROUTE_TRANSFER_COUNTS,
    )


def test_stop_shared_by_all_routes_avoids_pair_explosion(spark, tmp_path):
    num_routes = 60_000
    input_dir = write_single_trip_routes(
        tmp_path, {f"R{n}": ["terminal", f"s{n // 2}"] for n in range(num_routes)}
    )
    counts_df = analysis.route_transfer_counts(spark, input_dir).drop("route_id")
    assert to_row_multiset(counts_df) == {(2, 2, num_routes - 1): num_routes}
    assert analysis.similar_routes(spark, input_dir).count() == num_routes // 2


def test_routes_with_many_hubs_avoid_pair_explosion(spark, tmp_path):
    rng = random.Random(8)
    stops_by_route = {
        f"R{n}": [f"s{k}" for k in rng.sample(range(60), 12)] for n in range(8_000)
    }
    route_mask_by_stop = Counter()
    for route_index, stops in enumerate(stops_by_route.values()):
        route_mask_by_stop.update(dict.fromkeys(stops, 1 << route_index))
    expected = (
        (
            route,
            12,
            12,
            functools.reduce(
                operator.or_, map(route_mask_by_stop.get, stops)
            ).bit_count()
            - 1,
        )
        for route, stops in stops_by_route.items()
    )
    input_dir = write_single_trip_routes(tmp_path, stops_by_route)
    assert to_row_multiset(
        analysis.route_transfer_counts(spark, input_dir)
    ) == to_row_multiset(expected)


def test_suggestions_cover_all_edit_types_and_positions(spark, tmp_path, as_if_large):
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in itertools.product("a🚌", repeat=size)
    ]
    random.Random(6).shuffle(words)
    input_dir = write_tables(
        tmp_path,
        stops=[{"stop_id": word, "stop_name": word} for word in words[::2]],
        searches=[
            {"search_id": n, "kind": "stop", "term": word}
            for n, word in enumerate(words)
        ],
    )
    assert_matches_sql(
        searches.suggest_stop_names(spark, input_dir),
        input_dir,
        searches_sql.STOP_NAME_SUGGESTIONS,
    )


def test_suggestions_do_not_truncate_long_strings(spark, tmp_path):
    name = "".join(random.Random(7).choices("abcdef", k=20_000))
    terms = [
        name[:-1],
        name + "z",
        name[:9999] + "z" + name[10_000:],
        "z" + name[1:-1] + "z",
    ]
    input_dir = write_tables(
        tmp_path,
        stops=[{"stop_name": name}],
        searches=[
            {"search_id": n, "kind": "stop", "term": term}
            for n, term in enumerate(terms)
        ],
    )
    assert to_row_multiset(
        searches.suggest_stop_names(spark, input_dir)
    ) == to_row_multiset((term, name, 1, 0) for term in terms[:3])


def test_nearest_stop_handles_pole_antimeridian_and_dense_clusters(spark, tmp_path):
    rng = random.Random(8)

    def jitter(centre: float, max_offset: float) -> float:
        return centre + rng.uniform(-max_offset, max_offset)

    coordinates = [(jitter(89.99, 0.01), jitter(0, 180)) for _ in range(60)]
    coordinates += [(jitter(-17, 0.01), jitter(0, 0.01) % 360 - 180) for _ in range(60)]
    for max_offset in (1e-2, 1e-4, 1e-6):
        coordinates += [
            (jitter(-23, max_offset), jitter(-43, max_offset)) for _ in range(400)
        ]
    stops = [
        {"stop_id": f"s{n}", "stop_lat": lat, "stop_lon": lon}
        for n, (lat, lon) in enumerate(coordinates)
    ]
    stop_times = build_stop_times("T", [stop["stop_id"] for stop in stops[::2]])
    input_dir = write_tables(tmp_path, stops=stops, stop_times=stop_times)
    assert_matches_sql(
        analysis.nearest_served_stop(spark, input_dir),
        input_dir,
        analysis_sql.NEAREST_SERVED_STOP,
    )
