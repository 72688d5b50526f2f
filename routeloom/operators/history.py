"""Track changes between versions of a feed, which a full reload would discard.

A feed's versions are its usable archives, ordered by ``fetched_at`` and then ``archive_id``. Within
a file, records with a null id are skipped, and duplicate ids keep their first record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.functions.times import HOURS_PER_DAY
from routeloom.scale.ordered import top_n_per_group, with_next_row
from routeloom.scale.skew import salted_join
from routeloom.sources.archives import StagedArchives

ROUTE_ATTRIBUTE_COLUMNS = [
    "route_short_name",
    "route_long_name",
    "route_desc",
    "route_type",
    "agency_id",
]

SIGHTINGS_SCHEMA = (
    "feed_name string, stop_id string, stop_name string, parent_station string, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, last_archive_id bigint"
)


def route_changes(archives: DataFrame) -> DataFrame:
    """Return the routes each version adds, removes or changes, comparing attributes as raw text."""
    staged = StagedArchives(archives, ["routes"])
    versions = _get_superseded_versions(staged)
    routes = staged.file("routes", typed=False)
    version_pairs = versions.select(
        "feed_name", "next.archive_id", F.col("archive_id").alias("previous_archive_id")
    )
    change_kind = (
        F.when(~filled("old"), "added")
        .when(~filled("new"), "removed")
        .otherwise("changed")
    )
    changes = _diff_versions(routes, "route_id", ROUTE_ATTRIBUTE_COLUMNS, versions)
    return salted_join(changes, version_pairs, "archive_id").select(
        "feed_name",
        "archive_id",
        "previous_archive_id",
        "route_id",
        change_kind.alias("change_kind"),
        F.col("old.route_long_name").alias("old_name"),
        F.col("new.route_long_name").alias("new_name"),
    )


def fare_history(archives: DataFrame) -> DataFrame:
    """Return one row per fare and run of consecutive versions at the same price (SCD type 2)."""
    staged = StagedArchives(archives, ["fare_attributes"])
    fares = staged.file("fare_attributes")
    changes = _diff_versions(
        fares, "fare_id", ["price"], _get_superseded_versions(staged)
    )
    # A validity period runs from the event that sets a price to the fare's next event of any kind.
    events = salted_join(changes, staged.usable(), "archive_id")
    periods = _with_next_version(events, ["feed_name", "fare_id"]).where(filled("new"))
    return periods.select(
        "feed_name",
        "fare_id",
        F.col("archive_id").alias("first_archive_id"),
        "new.price",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
    )


def stop_sightings(archives: DataFrame) -> DataFrame:
    """Return one row per stop and version, plus a marker row with a null stop id per version."""
    staged = StagedArchives(archives, ["stops"])
    versions = staged.usable()
    stops = _deduplicate_records(staged.file("stops"), "stop_id").drop("feed_name")
    versioned_stops = salted_join(stops, versions, "archive_id")
    return versioned_stops.unionByName(versions, allowMissingColumns=True).select(
        "feed_name",
        "stop_id",
        "stop_name",
        "parent_station",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.col("archive_id").alias("last_archive_id"),
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Merge to one row per feed and stop. The merge is idempotent and ignores order and batching."""
    version = F.struct("last_seen", "last_archive_id")
    return sightings.groupBy("feed_name", "stop_id").agg(
        F.max_by("stop_name", version).alias("stop_name"),
        F.max_by("parent_station", version).alias("parent_station"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max_by("last_archive_id", version).alias("last_archive_id"),
    )


def stop_registry(merged_sightings: DataFrame) -> DataFrame:
    """Build the stop registry, setting ``is_current`` for stops in the feed's latest version."""
    latest_versions = merged_sightings.where(~filled("stop_id")).select(
        "feed_name", F.col("last_archive_id").alias("latest_archive_id")
    )
    stops = salted_join(
        merged_sightings.where(filled("stop_id")), latest_versions, "feed_name"
    )
    is_current = F.col("last_archive_id") == F.col("latest_archive_id")
    return stops.withColumn("is_current", is_current).drop(
        "last_archive_id", "latest_archive_id"
    )


def _get_superseded_versions(staged: StagedArchives) -> DataFrame:
    """Return the versions that have a successor, which is given in the ``next`` column."""
    return _with_next_version(staged.usable(), ["feed_name"]).where(filled("next"))


def _with_next_version(df: DataFrame, keys: list[str]) -> DataFrame:
    version_cols = ["fetched_at", "archive_id"]
    epoch_hour = F.unix_date(F.col("fetched_at").cast("date")) * HOURS_PER_DAY + F.hour(
        "fetched_at"
    )
    with_hour = df.withColumn("hour", epoch_hour)
    return with_next_row(
        with_hour, keys, ["hour", *version_cols], span=1, values=version_cols
    ).drop("hour")


def _deduplicate_records(records: DataFrame, key: str) -> DataFrame:
    return top_n_per_group(
        records.where(filled(key)), ["archive_id", key], ["line_no"], 1
    )


def _diff_versions(
    records: DataFrame, key: str, attribute_cols: list[str], versions: DataFrame
) -> DataFrame:
    """Return the ``new`` and ``old`` attributes for each archive and key where they differ."""
    new = _deduplicate_records(records, key).select(
        "archive_id", key, F.struct(*attribute_cols).alias("new")
    )
    old = salted_join(new, versions, "archive_id").select(
        "next.archive_id", key, F.col("new").alias("old")
    )
    return new.join(old, ["archive_id", key], "full").where(
        ~F.col("new").eqNullSafe(F.col("old"))
    )
