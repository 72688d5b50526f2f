"""Sorted results ignore case and accents, and treat null as the lowest value."""

import unicodedata

import pytest

from routeloom.plans import coverage, lookups, reports

# Sort columns for each job; True means descending.
SORT_ORDER_BY_JOB = {
    lookups.partial_routes: {"numero_linha": False, "nome_linha": False},
    lookups.variant_routes: {"numero_linha": False, "nome_linha": False},
    coverage.routes_without_weekend: {"numero_linha": False, "tipo": True},
    reports.routes_per_agency: {"total_linhas": True},
    reports.trips_per_agency: {"total_viagens": True},
    reports.routes_per_fare: {"valor": False},
    reports.fares_by_route_type: {"valor": False},
}


def sort_key(value) -> tuple:
    if isinstance(value, str):
        decomposed = unicodedata.normalize("NFD", value)
        value = "".join(
            char for char in decomposed if not unicodedata.combining(char)
        ).lower()
    return () if value is None else (value,)


@pytest.mark.parametrize("job", SORT_ORDER_BY_JOB)
def test_rows_are_sorted_in_display_order(job, result):
    expected = result.to_pylist()
    for column, descending in reversed(SORT_ORDER_BY_JOB[job].items()):
        expected.sort(key=lambda row: sort_key(row[column]), reverse=descending)
    assert result.to_pylist() == expected
