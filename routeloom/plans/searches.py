"""Jobs that process the dashboard's search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import searches, spelling
from routeloom.plans.inputs import read_network, read_searches
from routeloom.scale.workspace import resolve_output_folder, store
from routeloom.sources.parquet import read_parquet_feed


def itinerary_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay route searches and return each one's status and stop count.

    The status is ``rejected`` (blank term), ``not_found`` or ``ok``. The deduplicated itineraries
    are written to ``target``.
    """
    network = read_network(spark, data_dir)
    search_log_df = read_searches(spark, data_dir)
    target = resolve_output_folder(spark, target, "itineraries")
    results_df = store(searches.get_itinerary_results(network, search_log_df), target)
    return searches.summarize_itinerary_searches(network, search_log_df, results_df)


def stop_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay stop searches and return each one's status and result count.

    The status is ``rejected`` (blank term), ``not_found`` or ``ok``. The deduplicated results
    are written to ``target``.
    """
    network = read_network(spark, data_dir)
    search_log_df = read_searches(spark, data_dir)
    results_df = store(
        searches.stop_answers(network, search_log_df),
        resolve_output_folder(spark, target, "stop_answers"),
    )
    return searches.summarize_stop_searches(network, search_log_df, results_df)


def suggest_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stop names at edit distance 1 from each unmatched stop search term."""
    feed = read_parquet_feed(spark, data_dir)
    return spelling.suggest_stop_names(feed, read_searches(spark, data_dir))


def frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that account for at least 0.2% of searches, as candidates for caching."""
    return searches.frequent_search_terms(read_searches(spark, data_dir))
