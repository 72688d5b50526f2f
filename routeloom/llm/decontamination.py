"""Detect benchmark items in a corpus, even if their numbers, names or units were changed.

Items and documents are normalized to templates, and their n-gram windows are joined by hash.
Aligned windows form a run, which counts only if its slots are substituted consistently: each name
or number in the item maps to a single value in the document, and distinct values stay distinct.

Short or number-heavy passages produce no template windows, since they would match by chance. Items
with such passages are also searched as outlines, which keep arithmetic operators and must match in
full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunks,
    ngram_hashes,
    offsets_to_parent_indices,
    concat_ranges,
)
from routeloom.llm.frames import (
    join_findings,
    fingerprint,
    row_key,
    limit_arrow_batch_bytes,
    text_or_empty,
    anti_join_findings,
)
from routeloom.llm.templates import (
    NAME,
    OUTLINE,
    UNIT,
    TokenView,
    build_outlines,
    build_views,
)
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)

# Shorter items, and windows with fewer non-placeholder words, would match by chance.
MIN_ITEM_WORDS = 5
MIN_FIXED_WORDS = 3

# Any capitalized word counts as a name, so an outline needs this many symbols besides changed names.
MIN_OUTLINE_SYMBOLS = 3

# A Bloom filter of at most 64 MB prunes non-matching windows before the join.
FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 2**29

_WINDOW_SCHEMA = "window bigint, form tinyint, place bigint, slots array<bigint>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_share: float = 0.6,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Add a ``leaks`` column of the ``benchmark`` items (``item_id``, ``text``) in each document.

    An item has leaked if consistent runs cover at least ``min_words`` of its words, or a
    ``min_share`` fraction of them. A run is consistent if at least a ``min_consistency`` fraction
    of its slots follow a one-to-one substitution. An item with too few fixed words for that has
    also leaked if its full outline matches, with every slot consistent and some wording unchanged.
    Each leak has ``item_id``, ``matched_words``, ``item_words`` and a ``reparameterised`` flag.

    Null and empty texts never match, and long texts are not truncated. Items with identical text
    are reported under their smallest id. Every document row is returned, including duplicates and
    regardless of ``doc_id``. An empty benchmark gives no leaks, and empty input gives empty output.
    Other columns are preserved, but an existing ``leaks`` column is overwritten.
    """
    leaks = _compute_leaks(
        docs, benchmark, window, min_words, min_share, min_consistency
    )
    return join_findings(docs, leaks).withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_share: float = 0.6,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Return the rows in which ``find_leaks`` detects no leaks, preserving all columns."""
    leaks = _compute_leaks(
        docs, benchmark, window, min_words, min_share, min_consistency
    )
    return anti_join_findings(docs, leaks, row_key(docs))


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_words: int,
    min_share: float,
    min_consistency: float,
) -> DataFrame:
    if window < MIN_ITEM_WORDS:
        raise ValueError(f"a window has at least {MIN_ITEM_WORDS} words")
    item_key = F.struct(
        F.min("item_id").cast("bigint").alias("item_id"),
        fingerprint(F.col("text")).alias("text"),
    )
    shapes = F.collect_set(F.struct("form", F.size("item_slots")))
    item_windows, metrics = materialize_measured(
        benchmark.select("item_id", text_or_empty(benchmark).alias("text"))
        .groupBy("text")
        .agg(item_key.alias("item"))
        .mapInArrow(
            functools.partial(_extract_item_windows, window),
            f"{_WINDOW_SCHEMA}, item struct<item_id bigint, text binary>, item_words bigint, "
            "item_symbols bigint, first_word bigint, last_word bigint, is_name array<boolean>",
        )
        .withColumnsRenamed({"place": "item_place", "slots": "item_slots"}),
        F.struct(F.count("*").alias("windows"), shapes.alias("shapes")),
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, metrics.windows)
    )
    with limit_arrow_batch_bytes(docs.sparkSession):
        doc_windows = materialize(
            docs.select(
                row_key(docs).alias("key"), text_or_empty(docs).alias("text")
            ).mapInArrow(
                functools.partial(
                    _extract_document_windows, metrics.shapes, bloom_filter
                ),
                f"{_WINDOW_SCHEMA}, key struct<doc_id bigint, fingerprint binary>",
            )
        )
    matched_words = F.col("matched_words")
    is_consistent = F.col("conflicts") <= (1 - min_consistency) * F.col("slots")
    leak = F.struct("item.item_id", "matched_words", "item_words", "reparameterised")
    leaks = materialize(
        _aggregate_match_runs(
            salted_join(doc_windows, item_windows, ["window", "form"])
        )
        .where(
            F.when(F.col("form") == OUTLINE, _is_full_outline_match()).otherwise(
                is_consistent
            )
        )
        .groupBy("key", "item", "item_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("words")))).alias(
                "matched_words"
            ),
            F.bool_or("changed").alias("reparameterised"),
        )
        .where(
            (matched_words >= min_words)
            | (matched_words >= min_share * F.col("item_words"))
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
    release_materialized(item_windows, doc_windows)
    return leaks


def _aggregate_match_runs(matches: DataFrame) -> DataFrame:
    """Group matches into runs, with the item ``words`` covered and ``slots``/``conflicts`` counts."""
    bindings = F.transform(
        "slots",
        lambda new_value, i: F.struct(
            (F.col("item_place") + i).alias("slot"),
            F.get("is_name", i).alias("is_name"),
            F.struct(F.get("item_slots", i).alias("old"), new_value.alias("new")).alias(
                "swap"
            ),
        ),
    )
    bindings = F.filter(bindings, lambda binding: binding["swap"]["new"].isNotNull())
    offset = (F.col("place") - F.col("item_place")).alias("shift")
    # A window containing only operators covers no words.
    word_positions = F.when(
        F.col("first_word") <= F.col("last_word"), F.sequence("first_word", "last_word")
    )
    total_windows = F.col("item_symbols") - F.max(F.size("slots")) + 1
    runs = matches.groupBy(
        "key", "item", "item_words", "item_symbols", "form", offset
    ).agg(
        F.flatten(F.collect_set(word_positions)).alias("words"),
        F.array_distinct(F.flatten(F.collect_set(bindings))).alias("fillings"),
        (F.size(F.collect_set("item_place")) == total_windows).alias("is_whole"),
    )
    runs = runs.withColumn("swaps", F.col("fillings.swap"))
    changed_bindings = F.filter(
        "fillings", lambda binding: binding["swap"]["old"] != binding["swap"]["new"]
    )
    num_pairs, num_old, num_new = (
        F.size(F.array_distinct(f"swaps{suffix}")) for suffix in ("", ".old", ".new")
    )
    return runs.withColumns(
        {
            "words": F.sort_array(F.array_distinct("words")),
            "slots": F.size("swaps"),
            "conflicts": num_pairs - F.least(num_old, num_new),
            "changed": F.size(changed_bindings) > 0,
            "swapped_names": F.size(
                F.filter(changed_bindings, lambda binding: binding["is_name"])
            ),
            "quantities": F.size(
                F.filter("fillings", lambda binding: ~binding["is_name"])
            ),
        }
    )


def _is_full_outline_match() -> Column:
    """Check that a run covers the full item without conflicts and retains a word, operator or name."""
    retained_symbols = F.col("item_symbols") - F.col("swapped_names")
    is_distinctive = (retained_symbols >= MIN_OUTLINE_SYMBOLS) & (
        retained_symbols > F.col("quantities")
    )
    return F.col("is_whole") & (F.col("conflicts") == 0) & is_distinctive


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter that sets two bits per window, one from each half of its hash."""
    num_bits = min(
        64 << (num_windows * FILTER_BITS_PER_WINDOW // 64).bit_length(), MAX_FILTER_BITS
    )
    hash_halves = F.explode(F.array("window", F.shiftright("window", 32))).alias("half")
    nonzero_words = (
        windows.select(hash_halves)
        .groupBy(
            F.shiftright(F.pmod("half", F.lit(num_bits)), 6).cast("int").alias("word")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    def is_bit_set(hash_halves: np.ndarray) -> np.ndarray:
        bit_index = hash_halves.view(np.int64) & (8 * len(sieve) - 1)
        return (
            sieve.take(bit_index >> 3) >> (bit_index.astype(np.uint8) & 7) & 1
        ).view(bool)

    candidates = np.flatnonzero(is_bit_set(hashes))
    return candidates[is_bit_set(hashes[candidates] >> np.uint64(32))]


def _build_window_columns(
    view: TokenView,
    length: int,
    hashes: np.ndarray,
    starts: np.ndarray,
    text_indices: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Build the columns for the windows at ``starts``. ``slots`` is null except at placeholders."""
    symbol_indices = (starts[:, None] + np.arange(length)).ravel()
    slots = pa.array(
        view.values[symbol_indices].view(np.int64),
        mask=view.symbols[symbol_indices] > UNIT,
    )
    return {
        "window": hashes.view(np.int64),
        "form": np.full(len(starts), view.form, np.int8),
        "place": starts - view.bounds[text_indices],
        "slots": to_list_array(slots, np.arange(len(starts) + 1) * length),
    }


def _extract_item_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all item windows, adding outlines for items that template windows do not fully cover."""
    for chunk in chunks(batches, "text"):
        verbatim, template = build_views(chunk["text"])
        has_min_words = np.diff(verbatim.bounds) >= MIN_ITEM_WORDS
        for window_group in _windows(verbatim, window, has_min_words):
            yield _build_item_window_batch(chunk["item"], verbatim, *window_group)

        is_uncovered = np.ones(len(template.symbols), bool)
        has_windows = np.diff(template.bounds) >= MIN_ITEM_WORDS
        for window_group in _windows(template, window, has_windows, MIN_FIXED_WORDS):
            length, _, starts, _ = window_group
            is_uncovered[concat_ranges(starts, np.full(len(starts), length))] = False
            yield _build_item_window_batch(chunk["item"], template, *window_group)

        needs_outline = has_min_words & _any_per_text(is_uncovered, template)
        if needs_outline.any():
            outline = build_outlines(chunk["text"])
            is_literal_or_name = (outline.symbols > UNIT) | (outline.symbols == NAME)
            needs_outline &= _any_per_text(is_literal_or_name, outline)
            needs_outline &= np.diff(outline.bounds) >= MIN_OUTLINE_SYMBOLS
            for window_group in _windows(outline, window, needs_outline):
                yield _build_item_window_batch(chunk["item"], outline, *window_group)


def _any_per_text(flags: np.ndarray, view: TokenView) -> np.ndarray:
    return np.diff(lengths_to_offsets(flags)[view.bounds]) > 0


def _windows(
    view: TokenView, window: int, text_mask: np.ndarray, min_fixed_words: int = 0
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (length, hashes, starts, text indices) per window length for texts in ``text_mask``.

    A text shorter than ``window`` forms a single window.
    """
    lengths = np.minimum(np.diff(view.bounds), window)
    fixed_prefix_sums = lengths_to_offsets(view.symbols > UNIT)
    for length in np.unique(lengths[text_mask]):
        hashes, offsets = ngram_hashes(view.symbols, view.bounds, length)
        text_indices = offsets_to_parent_indices(offsets)
        starts = (
            view.bounds[text_indices] + np.arange(len(hashes)) - offsets[text_indices]
        )
        fixed_counts = fixed_prefix_sums[starts + length] - fixed_prefix_sums[starts]
        mask = (
            text_mask[text_indices]
            & (lengths[text_indices] == length)
            & (fixed_counts >= min_fixed_words)
        )
        yield length, hashes[mask], starts[mask], text_indices[mask]


def _build_item_window_batch(
    items: pa.Array,
    view: TokenView,
    length: int,
    hashes: np.ndarray,
    starts: np.ndarray,
    text_indices: np.ndarray,
) -> pa.RecordBatch:
    word_offsets = view.places[view.bounds]
    is_name = view.symbols[(starts[:, None] + np.arange(length)).ravel()] == NAME
    return pa.record_batch(
        {
            **_build_window_columns(view, length, hashes, starts, text_indices),
            "item": items.take(text_indices),
            "item_words": np.diff(word_offsets)[text_indices],
            "item_symbols": np.diff(view.bounds)[text_indices],
            "first_word": view.places[starts] - word_offsets[text_indices],
            "last_word": view.places[starts + length] - word_offsets[text_indices] - 1,
            "is_name": to_list_array(is_name, np.arange(len(starts) + 1) * length),
        }
    )


def _extract_document_windows(
    shapes: Sequence[tuple[int, int]],
    sieve: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that pass the Bloom filter ``sieve``, for each (form, length) in ``shapes``."""
    for chunk in chunks(batches, "text"):
        views_by_form = {view.form: view for view in build_views(chunk["text"])}
        if any(form == OUTLINE for form, _ in shapes):
            views_by_form[OUTLINE] = build_outlines(chunk["text"])
        for form, length in shapes:
            view = views_by_form[form]
            hashes, offsets = ngram_hashes(view.symbols, view.bounds, length)
            hit_indices = _probe_bloom_filter(sieve.value, hashes)
            text_indices = np.searchsorted(offsets, hit_indices, "right") - 1
            starts = view.bounds[text_indices] + hit_indices - offsets[text_indices]
            window_columns = _build_window_columns(
                view, length, hashes[hit_indices], starts, text_indices
            )
            yield pa.record_batch(
                {**window_columns, "key": chunk["key"].take(text_indices)}
            )
