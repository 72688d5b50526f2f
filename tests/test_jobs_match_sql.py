"""Every job expressible in SQL matches its reference query on typical, edge-case and empty input."""

import pytest

from routeloom.plans import (
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    coverage,
    coverage_sql,
    graph,
    graph_sql,
    lookups,
    lookups_sql,
    publishing,
    publishing_sql,
    reports,
    reports_sql,
    searches,
    searches_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    lookups.route_itinerary: lookups_sql.ROUTE_ITINERARY,
    lookups.first_stops: lookups_sql.FIRST_STOPS,
    lookups.route_destinations: lookups_sql.ROUTE_DESTINATIONS,
    lookups.default_itinerary: lookups_sql.DEFAULT_ITINERARY,
    lookups.routes_at_stop: lookups_sql.ROUTES_AT_STOP,
    lookups.route_timetable: lookups_sql.ROUTE_TIMETABLE,
    lookups.first_trips: lookups_sql.FIRST_TRIPS,
    lookups.experimental_routes: lookups_sql.EXPERIMENTAL_ROUTES,
    lookups.partial_routes: lookups_sql.PARTIAL_ROUTES,
    lookups.variant_routes: lookups_sql.VARIANT_ROUTES,
    lookups.route_fare: lookups_sql.ROUTE_FARE,
    lookups.routes_at_price: lookups_sql.ROUTES_AT_PRICE,
    coverage.weekend_routes: coverage_sql.WEEKEND_ROUTES,
    coverage.routes_without_weekend: coverage_sql.ROUTES_WITHOUT_WEEKEND,
    coverage.route_service_days: coverage_sql.ROUTE_SERVICE_DAYS,
    coverage.unserved_stops: coverage_sql.UNSERVED_STOPS,
    coverage.routes_with_unscheduled_trips: coverage_sql.ROUTES_WITH_UNSCHEDULED_TRIPS,
    coverage.routes_without_fare: coverage_sql.ROUTES_WITHOUT_FARE,
    coverage.inactive_route_count: coverage_sql.INACTIVE_ROUTE_COUNT,
    coverage.route_status_counts: coverage_sql.ROUTE_STATUS_COUNTS,
    coverage.stop_status_counts: coverage_sql.STOP_STATUS_COUNTS,
    reports.routes_per_agency: reports_sql.ROUTES_PER_AGENCY,
    reports.route_numbers_per_agency: reports_sql.ROUTE_NUMBERS_PER_AGENCY,
    reports.trips_per_agency: reports_sql.TRIPS_PER_AGENCY,
    reports.routes_per_fare: reports_sql.ROUTES_PER_FARE,
    reports.average_fare: reports_sql.AVERAGE_FARE,
    reports.fares_by_route_type: reports_sql.FARES_BY_ROUTE_TYPE,
    reports.share_of_total: reports_sql.SHARE_OF_TOTAL,
    reports.route_type_labels: reports_sql.ROUTE_TYPE_LABELS,
    reports.route_price_labels: reports_sql.ROUTE_PRICE_LABELS,
    reports.stop_visit_labels: reports_sql.STOP_VISIT_LABELS,
    reports.destination_labels: reports_sql.DESTINATION_LABELS,
    publishing.run_query_catalogue: publishing_sql.CATALOGUE_ROW_COUNTS,
    publishing.publish_api_answers: publishing_sql.ENDPOINT_RECORD_COUNTS,
    publishing.dashboard_snapshot: publishing_sql.DASHBOARD_SNAPSHOT,
    publishing.export_table: publishing_sql.EXPORTED_TRIPS,
    searches.itinerary_search: searches_sql.ITINERARY_SEARCH,
    searches.stop_search: searches_sql.STOP_SEARCH,
    searches.suggest_stop_names: searches_sql.STOP_NAME_SUGGESTIONS,
    searches.frequent_search_terms: searches_sql.FREQUENT_SEARCH_TERMS,
    audits.check_primary_keys: audits_sql.BROKEN_PRIMARY_KEYS,
    audits.check_unique_names: audits_sql.REPEATED_AGENCY_NAMES,
    audits.check_foreign_keys: audits_sql.BROKEN_FOREIGN_KEYS,
    audits.check_value_limits: audits_sql.VALUES_BEYOND_LIMITS,
    audits.route_fanout_report: audits_sql.ROUTE_FANOUT,
    audits.check_trip_sequences: audits_sql.BROKEN_TRIP_SEQUENCES,
    audits.stop_name_variants: audits_sql.STOP_NAME_VARIANTS,
    analysis.route_profile: analysis_sql.ROUTE_PROFILE,
    analysis.agency_scorecard: analysis_sql.AGENCY_SCORECARD,
    analysis.trip_patterns: analysis_sql.TRIP_PATTERNS,
    analysis.stop_links: analysis_sql.STOP_LINKS,
    analysis.variant_overlap: analysis_sql.VARIANT_OVERLAP,
    analysis.route_transfer_counts: analysis_sql.ROUTE_TRANSFER_COUNTS,
    analysis.similar_routes: analysis_sql.SIMILAR_ROUTES,
    analysis.route_service_spans: analysis_sql.ROUTE_SERVICE_SPANS,
    analysis.stop_departures_by_hour: analysis_sql.STOP_DEPARTURES_BY_HOUR,
    analysis.daily_service_supply: analysis_sql.DAILY_SERVICE_SUPPLY,
    analysis.fill_stop_times: analysis_sql.FILLED_STOP_TIMES,
    analysis.nearest_served_stop: analysis_sql.NEAREST_SERVED_STOP,
    graph.station_roots: graph_sql.STATION_ROOTS,
    graph.network_components: graph_sql.NETWORK_COMPONENTS,
    graph.rides_from_hub: graph_sql.RIDES_FROM_HUB,
    graph.travel_time_from_hub: graph_sql.TRAVEL_TIME_FROM_HUB,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(data_dir, job, result):
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])
