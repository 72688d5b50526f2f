"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008. With every
set sorted by ascending token frequency, two similar sets share a token in their prefixes. Pairs
that share such a token go through length, positional and suffix filters, and each remaining
candidate is verified once against the full texts. Identical texts are deduplicated before the join.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import integer_divide
from routeloom.llm.arrays import chunks
from routeloom.llm.components import connected_components
from routeloom.llm.frames import (
    bloom_might_contain,
    eager_shuffle_cleanup,
    row_key,
    limit_arrow_batch_bytes,
    text_or_empty,
    anti_join_findings,
)
from routeloom.llm.shingles import (
    PARITY_WORDS,
    chunks_per_block,
    build_prefix_profiles,
    shingle_sets,
)
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)

# Texts that share a token are compared in tiles of roughly this many texts per side.
TILE_SIZE = 1_000

# Each grouping pass increases the number of texts compared per token by this factor.
WIDENING_FACTOR = 64


class JaccardJoin:
    """Find documents whose sets of ``words``-word shingles meet a Jaccard similarity threshold.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words forms one
    shingle. A text that is null, empty or has no words has no shingles and matches nothing. The
    threshold is inclusive, and long texts are not truncated. Every row is processed, even with a
    null or duplicate ``doc_id``, and matching depends only on the text. Empty input gives empty
    output. Other columns are ignored.
    """

    def __init__(self, docs: DataFrame, words: int = 5, threshold: float = 0.8):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold is above 0 and at most 1"
            )
        self._spark = docs.sparkSession
        self._words = words
        self._least = Fraction(threshold).limit_denominator(1_000_000)
        with eager_shuffle_cleanup(self._spark), limit_arrow_batch_bytes(
            self._spark, chunks_per_block(docs)
        ):
            self._rows = materialize(build_prefix_profiles(docs, words, self._least))
            self._nodes = materialize(self._distinct_texts())
            self._postings = self._shared_postings()
            self._texts = materialize(self._texts_to_verify(docs))

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``text_id``, the smallest id with the same non-empty text."""
        text_ids = self._nodes.select("fingerprint", F.col("doc_id").alias("text_id"))
        rows = salted_join(
            self._rows.select("doc_id", "fingerprint"), text_ids, "fingerprint", "left"
        )
        return rows.select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id"))

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts as ``text_a``, ``text_b`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster. ``groups`` avoids
        enumerating the pairs.
        """
        all_postings = self._postings.withColumns(
            {"x_count": F.col("holders"), "y_count": F.col("holders")}
        )
        candidates = self._candidates(
            all_postings, all_postings, F.col("x.node") < F.col("y.node")
        )
        edges = materialize(self._verified(candidates).where("linked"))
        for side in "ab":
            ids = self._nodes.select(
                F.col("node").alias(side), F.col("doc_id").alias(f"id_{side}")
            )
            edges = salted_join(edges, ids, side)
        ids = F.sort_array(F.array("id_a", "id_b"))
        return edges.select(
            ids[0].alias("text_a"), ids[1].alias("text_b"), "similarity"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        Each connected component of the similarity graph is identified by its smallest ``doc_id``.
        """
        return self._grouped_rows().select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            "component_size",
        )

    def surplus(self) -> DataFrame:
        """Return the ``key`` of each duplicate row, meaning any row after the first in its group.

        ``is_first`` flags the key of a first row that itself occurs more than once.
        """
        key = F.struct("doc_id", "fingerprint")
        return (
            self._grouped_rows()
            .groupBy(key.alias("key"), (key == F.col("first")).alias("is_first"))
            .count()
            .where(~F.col("is_first") | (F.col("count") > 1))
            .drop("count")
        )

    def _distinct_texts(self) -> DataFrame:
        """Assign a ``node`` to each distinct text with a prefix. Duplicated texts always have one."""
        profile = F.first(F.struct("size", "centrality", "prefix")).alias("profile")
        return (
            self._rows.where(F.size("prefix") > 0)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), profile)
            .select("fingerprint", "doc_id", "copies", "profile.*")
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _shared_postings(self) -> DataFrame:
        """Return the postings (``token``, ``entry``) of tokens that occur in multiple prefixes.

        ``pivot`` is the token's most central text, set for entries that pass the filters against it.
        """
        entry = F.struct("centrality", "node", "size", "rest", *PARITY_WORDS).alias(
            "entry"
        )
        postings = self._nodes.select("*", F.inline("prefix")).select("token", entry)
        token_stats = materialize(
            postings.groupBy("token")
            .agg(
                F.count("*").alias("holders"),
                F.min("entry.size").alias("smallest"),
                F.max("entry").alias("central"),
            )
            .where(F.col("holders") > 1)
        )
        posting, pivot = F.col("entry"), F.col("central")
        is_candidate = (posting["node"] != pivot["node"]) & self._passes_filters(
            posting, pivot
        )
        shared_postings = materialize(
            salted_join(postings, token_stats, "token")
            .where(self._suffices(posting["rest"], posting["size"] + F.col("smallest")))
            .select(
                "token",
                "holders",
                "entry",
                F.when(is_candidate, pivot["node"]).alias("pivot"),
            )
        )
        release_materialized(token_stats)
        return shared_postings

    def _texts_to_verify(self, docs: DataFrame) -> DataFrame:
        candidate_nodes = self._nodes.join(
            self._postings.select("entry.node").distinct(), "node"
        )
        candidate_nodes = materialize(
            candidate_nodes.select(
                "node", F.struct("doc_id", "fingerprint").alias("key")
            )
        )
        texts = docs.where(bloom_might_contain(docs, candidate_nodes))
        texts = texts.select(
            row_key(docs).alias("key"), text_or_empty(docs).alias("text")
        )
        return texts.join(candidate_nodes, "key").drop("key").dropDuplicates(["node"])

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap * self._least.denominator
            >= (total_size - overlap) * self._least.numerator
        )

    def _passes_filters(self, x: Column, y: Column) -> Column:
        """Check whether two sets can meet the threshold if this is their first shared token."""
        parity_diffs = (
            F.bit_count(x[word].bitwiseXOR(y[word])) for word in PARITY_WORDS
        )
        length_bound = F.least(x["size"], y["size"])
        position_bound = F.least(x["rest"], y["rest"])
        # Each differing parity bit implies a token that is in only one of the two suffixes.
        suffix_bound = integer_divide(
            x["rest"] + y["rest"] - functools.reduce(operator.add, parity_diffs), 2
        )
        return self._suffices(
            F.least(length_bound, position_bound, suffix_bound), x["size"] + y["size"]
        )

    def _candidates(
        self, x_postings: DataFrame, y_postings: DataFrame, wanted: Column
    ) -> DataFrame:
        """Return the distinct node pairs that share a token, satisfy ``wanted`` and pass the filters.

        Both inputs carry each side's entry count per token, so that hot tokens are split into tiles.
        """
        num_tiles = {side: F.ceil(F.col(f"{side}_count") / TILE_SIZE) for side in "xy"}

        def assign_tiles(postings: DataFrame, side: str, other_side: str) -> DataFrame:
            return postings.select(
                "token",
                F.col("entry").alias(side),
                F.pmod(F.xxhash64("entry.node"), num_tiles[side]).alias(f"{side}_tile"),
                F.explode(F.sequence(F.lit(0), num_tiles[other_side] - 1)).alias(
                    f"{other_side}_tile"
                ),
            )

        joined = assign_tiles(x_postings, "x", "y").join(
            assign_tiles(y_postings, "y", "x"), ["token", "x_tile", "y_tile"]
        )
        filtered = joined.where(wanted & self._passes_filters(F.col("x"), F.col("y")))
        return _distinct_pairs(filtered, "x.node", "y.node")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's exact ``similarity`` and whether it meets the threshold (``linked``)."""
        with_texts = pairs = materialize(pairs)
        for side in "ab":
            texts = self._texts.select(
                F.col("node").alias(side), F.col("text").alias(f"text_{side}")
            )
            with_texts = salted_join(with_texts, texts, side, measured_on=pairs)
        overlap = F.col("overlap")
        total_size = F.col("sizes")
        return with_texts.mapInArrow(
            functools.partial(_compute_shingle_overlaps, self._words),
            "a bigint, b bigint, overlap bigint, sizes bigint",
        ).select(
            "a",
            "b",
            (overlap / (total_size - overlap)).alias("similarity"),
            self._suffices(overlap, total_size).alias("linked"),
        )

    def _components(self) -> DataFrame:
        """Return the ``component`` of every linked ``node``, skipping already connected pairs.

        Texts are first compared with their pivots, which connects a near-duplicate cluster with one
        edge per text. After that, only texts outside a token's main component can add edges. They
        are compared with all of the token's other texts, in growing batches if there are many.
        """
        pivot_postings = self._postings.where(F.col("pivot").isNotNull())
        verified = materialize(
            self._verified(_distinct_pairs(pivot_postings, "pivot", "entry.node"))
        )
        labels = connected_components(verified.where("linked"))
        postings = self._postings.withColumn("inside", F.lit(False))
        batch_start = 0
        while unresolved := _find_unresolved_postings(
            postings.where(F.col("holders") > batch_start), labels
        ):
            postings, max_frequency, fits_one_pass = unresolved
            batch_end = (
                max_frequency
                if fits_one_pass
                else max(batch_start, 1) * WIDENING_FACTOR
            )
            hash_position = (
                F.pmod(F.hash("entry.node"), F.lit(2**31)) / 2**31 * F.col("holders")
            )
            with_counts = postings.withColumn(
                "y_count", F.least("holders", F.lit(batch_end))
            )
            pairs = self._candidates(
                with_counts.where(~F.col("inside")),
                with_counts.where(
                    (hash_position >= batch_start) & (hash_position < batch_end)
                ),
                F.col("x.component") != F.col("y.component"),
            )
            newly_verified = self._verified(
                pairs.join(verified, ["a", "b"], "left_anti")
            )
            newly_verified, num_new_edges = materialize_measured(
                newly_verified, F.count_if("linked")
            )
            if num_new_edges:
                edges = newly_verified.where("linked").select("a", "b")
                labels = connected_components(edges.union(labels))
            verified = verified.union(newly_verified)
            batch_start = batch_end
            if batch_start >= max_frequency:
                break
        return labels

    def _grouped_rows(self) -> DataFrame:
        """Return each row with the key of its group's ``first`` document and ``component_size``."""
        key = F.struct("doc_id", "fingerprint")
        with eager_shuffle_cleanup(self._spark), limit_arrow_batch_bytes(self._spark):
            nodes = self._nodes.select("node", "doc_id", "fingerprint", "copies")
            nodes = materialize(_assign_components(nodes, self._components()))
            first_key = F.min_by(key, F.struct(F.col("doc_id").isNull(), key)).alias(
                "first"
            )
            groups = nodes.groupBy("component").agg(
                first_key, F.sum("copies").alias("component_size")
            )
            text_groups = salted_join(nodes, materialize(groups), "component")
            text_groups = materialize(
                text_groups.select("fingerprint", "first", "component_size")
            )
        rows = self._rows.select("doc_id", "fingerprint", "size")
        return salted_join(rows, text_groups, "fingerprint", "left").withColumns(
            {
                "first": F.coalesce("first", key),
                "component_size": F.coalesce("component_size", F.lit(1)),
            }
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group found by ``JaccardJoin``.

    Rows with the same id and text are deduplicated to one. All columns are preserved. Duplicates
    are filtered out during a scan, so most of the corpus avoids a shuffle.
    """
    duplicates = JaccardJoin(docs, words, threshold).surplus()
    duplicates, num_repeated_keys = materialize_measured(
        duplicates, F.count_if("is_first")
    )
    unique_docs = anti_join_findings(docs, duplicates, row_key(docs))
    return (
        unique_docs.union(_deduplicate_by_keys(docs, duplicates.where("is_first")))
        if num_repeated_keys
        else unique_docs
    )


def _deduplicate_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    candidates = docs.where(bloom_might_contain(docs, keys))
    keyed = candidates.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    return keyed.dropDuplicates(["key"]).join(keys, "key", "left_semi").select("row.*")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    ).distinct()


def _assign_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_postings(
    postings: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int, bool] | None:
    """Return the postings of tokens that span multiple components, or None if there are none.

    Also returns the highest frequency of such a token, and whether all remaining comparisons cost
    little more than one pass. Entries already ``inside`` the main component stay inside it, and
    ``x_count`` is the number of entries outside it.
    """
    labelled = materialize(
        _assign_components(postings.withColumn("node", F.col("entry.node")), labels)
    )
    priority = F.struct("inside", "entries", "component")
    token_stats, metrics = materialize_measured(
        labelled.groupBy("token", "holders", "component")
        .agg(F.bool_or("inside").alias("inside"), F.count("*").alias("entries"))
        .groupBy("token", "holders")
        .agg(
            F.max(priority)["component"].alias("main"),
            (F.sum("entries") - F.max(priority)["entries"]).alias("x_count"),
        )
        .where(F.col("x_count") > 0),
        F.struct(
            F.max("holders").alias("most"),
            F.sum(
                (F.col("x_count").cast("double") - WIDENING_FACTOR) * F.col("holders")
            ).alias("excess"),
        ),
    )
    if metrics.most is None:
        return None
    unresolved = materialize(
        salted_join(labelled.drop("x_count", "holders"), token_stats, "token").select(
            "token",
            "holders",
            "x_count",
            F.col("entry").withField("component", F.col("component")).alias("entry"),
            (F.col("component") == F.col("main")).alias("inside"),
        )
    )
    release_materialized(labelled, token_stats)
    return unresolved, metrics.most, metrics.excess <= 0


def _compute_shingle_overlaps(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text_a", "text_b"):
        texts = pa.concat_arrays([chunk["text_a"], chunk["text_b"]]).dictionary_encode()
        shingles, offsets = shingle_sets(texts.dictionary, words)
        sets = [shingles[start:end] for start, end in itertools.pairwise(offsets)]
        pair_indices = texts.indices.to_numpy().reshape(2, -1)
        overlap = [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pair_indices.T
        ]
        total_sizes = np.diff(offsets)[pair_indices].sum(axis=0)
        yield pa.record_batch(
            {"a": chunk["a"], "b": chunk["b"], "overlap": overlap, "sizes": total_sizes}
        )
