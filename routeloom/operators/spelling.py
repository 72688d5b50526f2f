"""Stop name spelling variants and fuzzy matching of search terms at edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.text import fold, trim_whitespace
from routeloom.model import Feed
from routeloom.scale.skew import salted_join, repartition_across_cluster

# Chunk size in characters. Long strings are chunked so that an edit never copies the whole string.
STRETCH = 256


def stop_name_variants(feed: Feed) -> DataFrame:
    """Map names differing only in case, accents or outer whitespace to the most common spelling."""
    spellings = (
        feed.stops.where(trim_whitespace("stop_name") != "")
        .groupBy("stop_name")
        .agg(F.count("*").alias("stop_rows"))
        .withColumn("folded", _normalize_text("stop_name"))
    )
    groups = spellings.groupBy("folded").agg(
        F.min_by("stop_name", F.struct(-F.col("stop_rows"), "stop_name")).alias(
            "preferred_name"
        ),
        F.count("*").alias("spellings"),
    )
    variants = salted_join(spellings, groups.where(F.col("spellings") > 1), "folded")
    return variants.select("stop_name", "preferred_name", "stop_rows", "spellings")


def suggest_stop_names(feed: Feed, searches: DataFrame) -> DataFrame:
    """Return all stop names at edit distance 1 from each search term that has no exact match.

    Uses symmetric deletion: two strings are within one edit only if deleting at most one character
    from each makes them equal. Joining on these deletion variants finds every pair and compares
    only near matches, no matter how many names share a prefix.
    """
    names = feed.stops.groupBy(_normalize_text("stop_name").alias("folded_name")).agg(
        F.count_distinct("stop_id").alias("stop_count")
    )
    terms = (
        searches.where(F.col("kind") == "stop")
        .groupBy(_normalize_text("term").alias("folded_term"))
        .agg(F.count_distinct("search_id").alias("search_count"))
    )
    names = names.where(F.col("folded_name") != "")
    unmatched_terms = terms.where(F.col("folded_term") != "").join(
        names, F.col("folded_term") == F.col("folded_name"), "left_anti"
    )
    candidates = (
        _hash_deletion_variants(unmatched_terms, "folded_term", "term_hash")
        .join(_hash_deletion_variants(names, "folded_name", "name_hash"), "form")
        .drop("form")
        .distinct()
    )
    return (
        candidates.join(
            unmatched_terms, F.col("term_hash") == F.xxhash64("folded_term")
        )
        .join(names, F.col("name_hash") == F.xxhash64("folded_name"))
        .where(F.levenshtein("folded_term", "folded_name", threshold=1) == 1)
        .select("folded_term", "folded_name", "search_count", "stop_count")
    )


def _normalize_text(text: str) -> Column:
    return fold(trim_whitespace(text))


def _hash_deletion_variants(
    rows: DataFrame, column: str, hash_column: str
) -> DataFrame:
    """Hash each string's variants with zero or one character deleted, keyed by the string's hash.

    Each variant is hashed in three parts: prefix, chunk and suffix. A single edit falls within
    one chunk, so both strings have the same prefix and suffix around that chunk.
    """
    text = F.col(column)
    start = F.col("start")
    delete_pos = F.col("gap")
    length = F.length(text)
    chunks = (
        repartition_across_cluster(rows.select(column), column)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), length + 1, F.lit(STRETCH)))
        )
        .select(
            F.xxhash64(text).alias(hash_column),
            F.xxhash64(F.left(text, start - 1)).alias("before"),
            F.substr(text, start, F.lit(STRETCH + 1)).alias("piece"),
            F.xxhash64(F.substr(text, start + STRETCH)).alias("after_whole"),
            F.xxhash64(F.substr(text, start + STRETCH + 1)).alias("after_shortened"),
        )
    )
    original_hash = F.xxhash64("before", F.left("piece", F.lit(STRETCH)), "after_whole")
    edited_chunk = F.concat(
        F.left("piece", delete_pos - 1), F.substr("piece", delete_pos + 1)
    )
    deletion_hash = F.xxhash64("before", edited_chunk, "after_shortened")
    # Every deletion in a run of repeated characters gives the same variant, so keep only the first.
    is_run_start = F.substr("piece", delete_pos, F.lit(1)) != F.substr(
        "piece", delete_pos - 1, F.lit(1)
    )
    return (
        chunks.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length("piece"))))
        .where((delete_pos <= 1) | is_run_start)
        .select(
            hash_column,
            F.when(delete_pos == 0, original_hash)
            .otherwise(deletion_hash)
            .alias("form"),
        )
    )
