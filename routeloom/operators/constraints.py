"""Validate the rows of a network against its primary key, foreign key and unique constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.model import TABLES, Network, Table
from routeloom.scale.batches import run_concurrently
from routeloom.scale.skew import has_small_inputs, replicate_rows, salted_join
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)

LOADED = "loaded"


def classify_rows(net: Network) -> dict[str, DataFrame]:
    """Return every table with an ``outcome`` column, set to the first of these that applies.

    * ``null_key``: the primary key contains a null.
    * ``orphan``: a foreign key matches no loaded parent row, so rejections cascade.
    * ``repeated_key``: duplicate key. The row that sorts first by its columns, nulls last, is kept.
    * ``repeated_name``: a remaining row with a lower key has the same unique name.
    * ``loaded``: the row satisfies all constraints.
    """
    spark = net.consorcio.sparkSession

    def count_duplicates(name: str) -> tuple[DataFrame, int]:
        rows = net[name]
        distinct_rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        return materialize_measured(distinct_rows, F.count("*"))

    deduplicated = run_concurrently(
        spark, count_duplicates, TABLES.keys() - set(net.unique_by_key)
    )
    classified: dict[str, DataFrame] = {}

    def classify_table(name: str) -> DataFrame:
        table = TABLES[name]
        if name in deduplicated:
            source, row_count = deduplicated[name]
            rows = _flag_missing_keys(source, row_count, table, classified)
            rows = _flag_duplicates(rows, table, source)
        else:
            row_count, partitioned_by_trip = net.visit_load
            source_ids = net.visit_list()
            rows = _flag_missing_keys(
                net[name], row_count, table, classified, partitioned_by_trip, source_ids
            )
        return materialize(rows.select(*table.columns, "outcome"))

    while len(classified) < len(TABLES):
        ready_tables = [
            name
            for name, table in TABLES.items()
            if name not in classified
            and set(table.foreign_keys.values()) <= set(classified)
        ]
        classified.update(run_concurrently(spark, classify_table, ready_tables))
    release_materialized(*(source for source, _ in deduplicated.values()))
    return {name: classified[name] for name in TABLES}


def _flag_missing_keys(
    source: DataFrame,
    row_count: int,
    table: Table,
    classified: Mapping[str, DataFrame],
    partitioned_by_trip: bool = False,
    source_ids: DataFrame | None = None,
) -> DataFrame:
    """Flag null keys and orphans. ``source_ids`` holds the ids of a costly-to-compute ``source``.

    Such a source is joined to the ids missing from a large parent instead of to the parent itself.
    The missing ids are usually few enough to broadcast, which avoids shuffling the source.
    """
    rows = source.withColumn(
        "outcome", F.when(filled(*table.key), LOADED).otherwise("null_key")
    )
    measured_on = source if source_ids is None else source_ids
    for column, parent in table.foreign_keys.items():
        (parent_key,) = TABLES[parent].key
        loaded_parents = classified[parent].where(F.col("outcome") == LOADED)
        lookup_ids = loaded_parents.select(
            F.col(parent_key).alias(column), F.lit(True).alias("matched")
        )
        is_orphan = filled(column) & ~filled("matched")
        if partitioned_by_trip and column == table.key[0]:
            # Stop visits are already partitioned by trip; salting would force a repartition.
            rows = rows.join(lookup_ids, column, "left")
        else:
            if source_ids is not None and not has_small_inputs(lookup_ids):
                lookup_ids = _find_missing_ids(source_ids, lookup_ids, column)
                is_orphan = filled("matched")
            rows = salted_join(rows, lookup_ids, column, "left", measured_on, row_count)
        rows = _mark_rejected(rows, is_orphan, "orphan").drop("matched")
    return rows


def _find_missing_ids(rows: DataFrame, parent_ids: DataFrame, column: str) -> DataFrame:
    """Return the distinct ids not in ``parent_ids``, materialized so that their size is known."""
    referenced_ids = rows.select(column).where(filled(column)).distinct()
    return materialize(
        referenced_ids.join(parent_ids, column, "left_anti").withColumn(
            "matched", F.lit(True)
        )
    )


def _flag_duplicates(rows: DataFrame, table: Table, source: DataFrame) -> DataFrame:
    """Flag duplicate keys and names among distinct rows, then expand each to its ``copies``."""
    # Filter as ``replicate_rows`` does, or pushdown reaches only one side of ``_keep_min_per_key``.
    rows = rows.where(F.col("copies") > 0)
    nulls_last = (
        expr for column in table.columns for expr in (F.isnull(column), F.col(column))
    )
    rows = _keep_min_per_key(
        rows, table.key, F.struct(*nulls_last), "repeated_key", source
    )
    rows = rows.withColumn("kept_for_key", F.col("outcome") == LOADED)
    if table.unique_name:
        name_key = (table.unique_name,)
        rows = _keep_min_per_key(
            rows, name_key, F.struct(*table.key), "repeated_name", source
        )
    is_extra_copy = F.col("kept_for_key") & (F.col("copy_no") > 1)
    outcome = F.when(is_extra_copy, "repeated_key").otherwise(F.col("outcome"))
    return replicate_rows(rows, "copies", "copy_no").withColumn("outcome", outcome)


def _keep_min_per_key(
    rows: DataFrame, key: tuple[str, ...], rank: Column, outcome: str, source: DataFrame
) -> DataFrame:
    """Reject all but each key's lowest ``rank``, aggregating so no task holds all rows of a key."""
    # The two sides of the join reuse upstream shuffles only if they need the same rows and columns.
    # The aggregate therefore has no filter before it, and counts candidates on ``copies``.
    is_candidate = (F.col("outcome") == LOADED) & filled(*key)
    min_rank = F.min(F.when(is_candidate, rank))
    candidate_count = F.count(F.when(is_candidate, F.col("copies")))
    keyed, source = (df.withColumn("key", F.struct(*key)) for df in (rows, source))
    duplicate_keys = (
        keyed.groupBy("key")
        .agg(min_rank.alias("least"), candidate_count.alias("rivals"))
        .where(F.col("rivals") > 1)
    )
    ranked = salted_join(keyed, duplicate_keys, "key", "left", measured_on=source)
    return _mark_rejected(ranked, rank > F.col("least"), outcome).drop(
        "key", "least", "rivals"
    )


def _mark_rejected(rows: DataFrame, condition: Column, outcome: str) -> DataFrame:
    is_rejected = (F.col("outcome") == LOADED) & condition
    return rows.withColumn(
        "outcome", F.when(is_rejected, outcome).otherwise(F.col("outcome"))
    )
