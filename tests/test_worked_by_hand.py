"""Test jobs on small synthetic inputs against manually calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from routeloom.operators import coverage, integrity, profiles
from routeloom.plans import analysis, audits, searches
from tests.support import to_row_multiset, build_stop_times, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    return lambda job, **tables: to_row_multiset(
        job(spark, write_tables(tmp_path, **tables))
    )


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def calls(*rows: tuple) -> list[dict]:
    return records(
        "trip_id stop_sequence stop_id departure_time shape_dist_traveled", *rows
    )


def windows(*rows: tuple) -> list[dict]:
    return records("trip_id start_time end_time headway_secs", *rows)


def trips(*rows: tuple) -> list[dict]:
    return records("trip_id route_id service_id direction_id", *rows)


def test_stop_links_median_averages_middle_values_for_even_count(answer):
    stop_times = [
        stop_time
        for n in (1, 2, 5, 9)
        for stop_time in build_stop_times(f"T{n}", "AB", n)
    ]
    stop_times += calls(("U", 1, "A", "8:00:00"), ("U", 2, "B", "7:00:00"))
    stop_times += calls(("U", 3, "B"), ("U", 4, "C"))
    assert answer(analysis.stop_links, stop_times=stop_times) == to_row_multiset(
        [("A", "B", 5, 4, 60, 210.0), ("B", "C", 1, 0, None, None)]
    )


def test_main_pattern_tie_is_broken_by_smallest_path(answer):
    paths = {"T1": "BA", "T2": "BA", "T3": "ABA", "T4": "ABA", "T5": "A", "T6": "C"}
    actual = answer(
        analysis.trip_patterns,
        trips=trips(
            *((trip, "R", "S", None if trip == "T6" else 0) for trip in [*paths, "T1"])
        ),
        stop_times=[
            stop_time
            for trip, path in paths.items()
            for stop_time in build_stop_times(trip, path)
        ],
    )
    assert actual == to_row_multiset(
        [
            ("R", 0, "A>B>A", 2, True),
            ("R", 0, "B>A", 2, False),
            ("R", 0, "A", 1, False),
            ("R", None, "C", 1, True),
        ]
    )


def test_variant_overlap_compares_stops_with_base_route(answer):
    paths = {"10": "ABCD", "SP10": "AB", "sv10": "ABCX", "SV99": "Y", " SP10": "Z"}
    actual = answer(
        analysis.variant_overlap,
        routes=records("route_id route_short_name", *zip(paths, paths)),
        trips=trips(*zip(paths, paths)),
        stop_times=[
            stop_time
            for trip, path in paths.items()
            for stop_time in build_stop_times(trip, path)
        ],
    )
    assert actual == to_row_multiset(
        [
            ("SP10", "10", True, 2, 0, 2),
            ("sv10", "10", True, 3, 1, 1),
            ("SV99", "99", False, 0, 1, 0),
        ]
    )


def test_adjacent_frequency_windows_merge_into_one_span(answer):
    actual = answer(
        analysis.route_service_spans,
        trips=trips(("T1", "R", "S", 0), ("T2", "R", "S", 0)),
        frequencies=windows(
            ("T1", "1:00:00", "2:00:00"),
            ("T2", "01:00:00", "2:00:00"),
            ("T1", "1:10:00", "1:20:00"),
            ("T2", "2:00:00", "3:00:00"),
            ("T1", "3:00:01", "25:00:00"),
            ("T1", "4:00:00", "2:00:00"),
        ),
    )
    assert actual == to_row_multiset(
        [("R", 0, "S", 3600, 10800, 3, None), ("R", 0, "S", 10801, 90000, 1, 1)]
    )


def test_frequency_window_end_time_is_exclusive(answer):
    actual = answer(
        analysis.stop_departures_by_hour,
        calendar=records("service_id monday", ("WEEK", 1), ("SUN", 0)),
        trips=trips(("T1", "R", "WEEK"), ("T2", "R", "WEEK"), ("T3", "R", "SUN")),
        frequencies=windows(("T1", "23:00:00", "24:00:00", 1200)),
        stop_times=calls(
            ("T1", 1, "A", "6:00:00"),
            ("T1", 2, "B", "6:30:00"),
            ("T2", 1, "A", "25:10:00"),
            ("T3", 1, "A", "9:00:00"),
        ),
    )
    assert actual == to_row_multiset(
        [("A", 23, 3), ("B", 23, 2), ("B", 0, 1), ("A", 1, 1)]
    )


def test_invalid_trip_sequences_are_reported(answer):
    stop_times = build_stop_times("sound", "ABC") + calls(
        ("loop", 1, "A", "9:00:00"),
        ("loop", 2, "B", "7h30"),
        ("loop", 2, "C", "9:05:00"),
        ("loop", 3, "A", "8:00:00"),
        ("short", 1, "A"),
        ("none", None, "A"),
    )
    assert answer(
        audits.check_trip_sequences, stop_times=stop_times
    ) == to_row_multiset(
        [("loop", 3, 1, 1, 1), ("short", 1, 0, 0, 0), ("none", 0, 1, 0, 0)]
    )


def test_stop_name_variants_prefer_most_frequent_spelling(answer):
    names = ["Sé", "Sé", " SE\t", "lapa", "Lapa", "La pa", " ", "", None]
    assert answer(
        audits.stop_name_variants, stops=records("stop_name", *zip(names))
    ) == to_row_multiset(
        [
            ("Sé", "Sé", 2, 2),
            (" SE\t", "Sé", 1, 2),
            ("lapa", "Lapa", 1, 2),
            ("Lapa", "Lapa", 1, 2),
        ]
    )


def test_value_limits_at_and_beyond_boundaries(answer):
    actual = answer(
        audits.check_value_limits,
        agency=records(
            "agency_id agency_name", (2**31 - 1, "🚌" * 255), (2**31, "x" * 256), (1,)
        ),
        trips=records("direction_id", (-128,), (128,), (None,)),
        frequencies=windows(("T", " 100:00:00 ", ""), ("T", None, "08:61:00")),
    )
    assert actual == to_row_multiset(
        [
            ("agency", "agency_id", 1, 3),
            ("agency", "agency_name", 1, 2),
            ("trips", "direction_id", 1, 2),
            ("frequencies", "end_time", 2, 2),
        ]
    )


def test_frequent_terms_count_each_search_once(answer):
    search_terms = (
        [("stop", " Sé\n")] * 1_000 + [("stop", "SE")] * 995 + [("route", "610")] * 4
    )
    search_terms += [("route", "rare"), ("route", " "), ("route", None)]
    search_log = records(
        "search_id kind term", *((n, *search) for n, search in enumerate(search_terms))
    )
    assert answer(
        searches.frequent_search_terms, searches=search_log + search_log[-6:] * 5
    ) == to_row_multiset(
        [("stop", "sé", 1_000), ("stop", "se", 995), ("route", "610", 4)]
    )


def test_route_profiles_for_town_feed(town_feed):
    low_fare = Decimal("4.30")
    high_fare = Decimal("15.00")
    assert to_row_multiset(profiles.route_profile(town_feed)) == to_row_multiset(
        [
            ("R1", 2, 3, 3, low_fare, low_fare, True),
            ("R2", 1, 0, 2, low_fare, low_fare, True),
            ("R3", 1, 0, 1, low_fare, low_fare, False),
            ("R4", 0, 0, 0, None, None, False),
            ("R5", 0, 0, 0, None, None, False),
            ("R6", 1, 0, 0, high_fare, high_fare, False),
        ]
    )


def test_agency_scorecard_for_town_feed(town_feed):
    assert to_row_multiset(profiles.agency_scorecard(town_feed)) == to_row_multiset(
        [
            (1, "Norte", 3, 3, 4, 4, 4),
            (2, "Sul, Oeste", 3, 1, 1, 0, 0),
            (3, "Sem Linhas", *[0] * 5),
        ]
    )


def test_route_fanout_for_town_feed(town_feed):
    assert to_row_multiset(integrity.route_fanout_report(town_feed)) == to_row_multiset(
        [("R3", 1, 2, 0, 2, 1, 2), ("R4", 1, 0, 2, 2, 0, 0)]
    )


def test_service_days_for_town_feed(town_feed):
    no_service_rows = [(route, False, False, False) for route in ("R3", "R4", "R5")]
    assert to_row_multiset(coverage.route_service_days(town_feed)) == to_row_multiset(
        [
            ("R1", True, True, True),
            ("R2", False, True, True),
            *no_service_rows,
            ("R6", False, False, True),
        ]
    )


def test_trip_with_two_services_is_counted_once_per_day(answer):
    # 3 March 2025 was a Monday.
    actual = answer(
        analysis.daily_service_supply,
        calendar=records(
            "service_id monday tuesday start_date end_date",
            ("MON", 1, 0, "20250303", "20250310"),
            ("BOTH", 1, 1, "20250303", "20250304"),
            ("BAD", 1, 1, "20250230", "20250304"),
        ),
        routes=records(
            "route_id agency_id", ("R1", 1), ("R2", 1), ("R2", 2), ("R2", None)
        ),
        trips=trips(
            ("T1", "R1", "MON"),
            ("T1", "R1", "BOTH"),
            ("T2", "R2", "MON"),
            ("T3", "R1", "BAD"),
        ),
        frequencies=windows(*[("T1", "6:00:00", "7:00:00", 1200)] * 2),
        stop_times=calls(
            *(("T1", 1, "A", None, metres) for metres in (500.0, 2500.0, math.nan))
        ),
    )
    assert actual == to_row_multiset(
        [
            (1, date(2025, 3, 3), 2, 2, 4, 6.0),
            (1, date(2025, 3, 4), 1, 1, 3, 6.0),
            (1, date(2025, 3, 10), 2, 2, 4, 6.0),
            (2, date(2025, 3, 3), 1, 1, 1, 0.0),
            (2, date(2025, 3, 10), 1, 1, 1, 0.0),
        ]
    )


def test_missing_times_are_interpolated_by_distance_with_position_fallback(
    answer, as_if_large
):
    cases = [
        (1, None, 0.0, None, "unknown"),
        (2, "0:10:00", 100.0, 600.0, "listed"),
        (10, None, 200.0, 675.0, "distance"),
        (50, "7h30", 999.0, 800.0, "position"),
        (51, "0:15:00", 500.0, 900.0, "listed"),
        (52, None, 600.0, None, "unknown"),
        (90, "0:01:00", 700.0, 60.0, "listed"),
    ]
    stop_times = calls(
        *(("T", sequence, "S", time, metres) for sequence, time, metres, *_ in cases)
    )
    assert answer(analysis.fill_stop_times, stop_times=stop_times) == to_row_multiset(
        ("T", sequence, "S", seconds, source)
        for sequence, _, _, seconds, source in cases
    )
