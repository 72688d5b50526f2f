"""End-to-end tests from CSV to stored tables, with hand-computed results in display order."""

from decimal import Decimal

import pytest

from routeloom.operators import (
    coverage,
    dashboard,
    integrity,
    lookups,
    normalize,
    reports,
)
from tests import small_town
from tests.support import to_row_multiset, rows


def test_tables_have_expected_row_counts(town_warehouse):
    assert dict(rows(town_warehouse.row_counts())) == small_town.EXPECTED_ROW_COUNTS


@pytest.mark.parametrize(
    ("rule", "services"),
    [
        ("second_row", {"S_REG", "D_REG"}),
        ("saturday_or_sunday", {"S_REG", "D_REG", "S_EXTRA"}),
    ],
)
def test_weekend_rules(town_feed, rule, services):
    calendar = rows(normalize.build_calendar(town_feed, rule))
    assert {service for service, _, is_weekend in calendar if is_weekend} == services


def test_single_service_is_not_flagged_as_weekend(town_feed):
    feed = town_feed.replacing(
        calendar=town_feed.calendar.where("service_id = 'U_REG'")
    )
    assert rows(normalize.build_calendar(feed)) == [("U_REG", 1, 0)]
    with pytest.raises(ValueError, match="weekend rule"):
        normalize.build_calendar(feed, "fridays")


def test_fare_rules_override_fares_and_itinerario_overrides_route_types(town):
    assert sorted(rows(town.linha.select("id_linha", "tipo", "fk_id_tarifa"))) == [
        ("R1", "regular", "F1"),
        ("R2", "regular", "F1"),
        ("R3", "700", "F1"),
        ("R3", "700", "F2"),
        ("R4", "brt", None),
        ("R4", "regular", None),
        ("R5", "702", "F9"),
        ("R6", "frescao", "F3"),
    ]


def test_preview_preserves_file_order_and_wraps_times_at_midnight(town_feed):
    preview_df = normalize.preview_trips(town_feed, 4).select(
        "row_no", "id_viagem", "hora_inicio", "hora_fim"
    )
    assert rows(preview_df) == [
        (1, "T1", "05:07", "09:00"),
        (2, "T1", "23:30", "01:10"),
        (3, "T2", "00:00", "01:10"),
        (4, "T3", "00:00", "00:00"),
    ]


def test_stop_visits_are_deduplicated_by_file_order_not_stop_sequence(town):
    visits = {
        (trip, stop): sequence for trip, stop, sequence in rows(town.pontos_de_parada)
    }
    assert (visits["T1", "S1"], visits["T2", "S3"]) == (1, 3)


def test_itinerary_by_route_number(town):
    itinerary = [("Méier", 1), ("Centro", 2), ("Praia", 2)]
    assert rows(lookups.route_itinerary(town, "610", 0)) == itinerary
    assert rows(lookups.route_itinerary(town, "610"))[3:] == [
        (1, "Méier", 2),
        (1, "Centro", 3),
    ]
    assert rows(lookups.default_itinerary(town, " 610 ")) == [
        (0, *stop) for stop in itinerary
    ]
    assert rows(lookups.first_stops(town, "610", 0, 2)) == [
        (1, "Méier", 1),
        (2, "Centro", 2),
    ]
    assert rows(lookups.route_itinerary(town, "sp10", 0)) == [("Centro", 1)]
    assert rows(lookups.default_itinerary(town, "SV20")) == []


def test_route_destinations_uses_top_ranked_route(town):
    assert rows(lookups.route_destinations(town, "610")) == [
        (0, "Centro"),
        (1, "Méier"),
    ]


def test_routes_by_stop_name(town):
    assert rows(lookups.routes_at_stop(town, "centro")) == [
        ("610", "Circular", "Centro"),
        ("610", "Circular", "Méier"),
        ("SP10", "Parcial", None),
    ]
    assert len(rows(lookups.routes_at_stop(town, "MEIER"))) == 3


@pytest.mark.parametrize("term", ["%", "6_0", "6.*", "7", "' OR '1'='1"])
def test_search_terms_are_matched_literally(town, term):
    assert rows(lookups.route_fare(town, term)) == []


@pytest.mark.parametrize("lookup", [lookups.route_itinerary, lookups.routes_at_stop])
def test_blank_search_terms_are_rejected(town, lookup):
    with pytest.raises(ValueError, match="blank"):
        lookup(town, " \t")


def test_fares(town):
    executive_fare = [(Decimal("15.00"), "Executiva", "007")]
    assert rows(lookups.route_fare(town, "007")) == executive_fare
    assert rows(lookups.routes_at_price(town, 15)) == executive_fare
    assert len(rows(lookups.routes_at_price(town, 4.3))) == 4
    assert rows(lookups.routes_at_price(town, "4.304")) == []


def test_timetables(town):
    assert rows(lookups.route_timetable(town, "610")) == [
        ("610", 1, "Praia", 0, "00:00", "00:00"),
        ("610", 2, "Centro", 0, "05:07", "09:00"),
        ("610", 3, "Centro", 0, "23:30", "01:10"),
        ("610", 4, "Méier", 1, "00:00", "01:10"),
    ]
    assert rows(lookups.first_trips(town, "R1", 0, "U_REG", count=1)) == [
        ("T1", "Centro", 0, "R1", "U_REG", "05:07", "09:00", 1)
    ]


def test_routes_by_prefix(town):
    assert rows(lookups.experimental_routes(town)) == [("LECD1", "Piloto")]
    assert rows(lookups.partial_routes(town)) == [("SP10", "Parcial")] * 2
    assert rows(lookups.variant_routes(town)) == [("SV20", "Variante")] * 2


def test_weekend_coverage(town):
    assert sorted(rows(coverage.weekend_routes(town))) == [
        ("610", "Circular"),
        ("610", "Noturna"),
    ]
    assert [
        (number, route_type)
        for number, _, route_type in rows(coverage.routes_without_weekend(town))
    ] == [
        ("007", "frescao"),
        ("LECD1", "702"),
        ("SP10", "700"),
        ("SP10", "700"),
        ("SV20", "regular"),
        ("SV20", "brt"),
    ]


def test_network_coverage_gaps(town):
    assert rows(coverage.unserved_stops(town)) == [("S5", "Garagem", None)]
    assert rows(coverage.routes_with_unscheduled_trips(town)) == [("R3", "Parcial")]
    assert to_row_multiset(coverage.routes_without_fare(town)) == {
        ("R4", "Variante"): 2,
        ("R5", "Piloto"): 1,
    }
    assert rows(coverage.inactive_route_count(town)) == [(3,)]
    assert dict(rows(coverage.route_status_counts(town))) == {"Ativa": 4, "Inativa": 2}
    labels = ("Com viagem", "Sem viagem")
    assert dict(rows(coverage.stop_status_counts(town, labels))) == {
        "Com viagem": 4,
        "Sem viagem": 1,
    }


def test_report_aggregates(town):
    assert dict(rows(reports.routes_per_agency(town))) == {"Norte": 4, "Sul, Oeste": 4}
    assert dict(rows(reports.route_numbers_per_agency(town))) == {
        "Norte": 2,
        "Sul, Oeste": 3,
    }
    assert rows(reports.trips_per_agency(town)) == [("Norte", 6), ("Sul, Oeste", 1)]
    assert rows(reports.routes_per_fare(town)) == [(4.3, 4), (15.0, 1)]
    assert rows(reports.average_fare(town)) == [(pytest.approx(23.6 / 3, rel=1e-14),)]
    fares_by_type = rows(reports.fares_by_route_type(town))
    assert sorted(fares_by_type[:2]) + fares_by_type[2:] == [
        ("Especial", 4.3),
        ("Regular", 4.3),
        ("Frescão", 15.0),
    ]


def test_integrity_checks(town):
    assert sorted(rows(integrity.check_primary_keys(town))) == [
        ("linha", "R3", None, 2),
        ("linha", "R4", None, 2),
        ("viagem", "T1", None, 2),
    ]
    assert sorted(rows(integrity.check_foreign_keys(town))) == [
        ("linha", "fk_id_tarifa", "F9", 1),
        ("pontos_de_parada", "fk_id_viagem", "T9", 1),
    ]
    assert rows(integrity.check_unique_names(town)) == []


def test_dashboard(town):
    panels = rows(dashboard.dashboard_snapshot(town))
    assert len({panel for panel, _, _ in panels}) == 11
    assert set(panels) >= {
        ("average_fare", "", "R$ 7,87"),
        ("routes_per_fare", "R$ 4,30", "4"),
        ("routes_per_agency", "Norte", "50.0%"),
        ("route_status_counts", "Ativa", "4\n(66.7%)"),
        ("stop_status_counts", "Desativados", "1\n(20.0%)"),
        ("routes_without_weekend", "007", "Executiva | frescao"),
    }
