"""Sequence packing that places similar documents next to each other.

Signed feature hashing projects each document's token counts to a point in a low-dimensional cube.
Documents are sorted along a Hilbert curve through that cube, which preserves locality: points close
on the curve are close in the cube. They are then concatenated and split into sequences, so only the
last sequence needs padding.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    chunks,
    flatten_bytes,
    hash_strings,
    segment_sums,
    offsets_to_parent_indices,
    concat_ranges,
)
from routeloom.llm.frames import (
    select_id_and_text,
    estimate_num_partitions,
    limit_arrow_batch_bytes,
)
from routeloom.llm.prefix_sums import running_totals
from routeloom.llm.tokenizing import SharedTokenizer
from routeloom.scale.workspace import materialize


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``length`` tokens.

    Each piece has ``doc_id``, ``start`` (within its document), ``length``, ``ids`` (little-endian
    uint32), ``doc_tokens``, ``sequence_id``, ``offset`` (within its sequence) and ``curve_key``.

    ``end_id`` is appended to every document and is the only token of a null or empty text. Long
    texts span multiple sequences. Ties on ``curve_key`` are ordered by ``doc_id``, nulls first.
    Duplicate rows are all packed. Empty input gives empty output. Other columns are ignored.
    """
    if length < 1 or not 1 <= dimensions <= 16:
        raise ValueError(
            "sequences hold at least one id, and the curve has 1 to 16 dimensions"
        )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path, end_id)
    stored_as = np.dtype("<u2" if tokenizer.bits <= 16 else "<u4")
    encode = functools.partial(_tokenize_and_project, tokenizer, stored_as, dimensions)
    with limit_arrow_batch_bytes(docs.sparkSession):
        encoded = materialize(
            select_id_and_text(docs)
            .mapInArrow(
                encode, "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
            )
            .withColumns(
                {
                    "ids_hash": F.xxhash64("ids"),
                    "number": F.monotonically_increasing_id(),
                }
            )
        )
    # Sort without the token ids so that they are shuffled only once, in the join with positions.
    sort_keys = [F.col("curve_key"), F.col("doc_id"), F.col("ids_hash")]
    positions = running_totals(
        encoded.drop("ids"), sort_keys, F.col("doc_tokens")
    ).select("row.number", F.col("amount_before").alias("position"))
    # Each task holds its positions in memory, so the partition count must scale with the corpus.
    num_partitions = estimate_num_partitions(encoded)
    encoded, positions = (
        df.repartition(num_partitions, "number") for df in (encoded, positions)
    )
    return encoded.join(positions.hint("shuffle_hash"), "number").mapInArrow(
        functools.partial(_split_at_sequence_boundaries, stored_as, length),
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, curve_key bigint",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``sequence_id``, ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``length`` with ``pad_id``, unless its token count is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    padded_length = (
        F.when(F.bit_count("n") == 1, F.col("n")).otherwise(length).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.col("n").alias("n_tokens"),
        F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates, which must be below ``2 ** bits``.

    Based on Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the Hilbert index.
    keys = np.zeros(len(coordinates), np.int64)
    decoded_bit = 0
    for level in reversed(range(bits)):
        for axis in axes:
            decoded_bit = decoded_bit ^ (axis >> level & 1)
            keys = keys << 1 | decoded_bit
    return keys


def _tokenize_and_project(
    tokenizer: SharedTokenizer,
    stored_as: np.dtype,
    dimensions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hashes = hash_strings(pa.array(np.arange(tokenizer.id_count)).cast(pa.string()))
    signs = [(hashes >> axis & 1).astype(np.int8) * 2 - 1 for axis in range(dimensions)]
    bits = min(62 // dimensions, 16)
    for chunk in chunks(batches, "text"):
        ids, offsets = tokenizer.encode(chunk["text"])
        indices = ids.astype(np.intp)
        points = np.column_stack(
            [segment_sums(sign.take(indices), offsets, np.int32) for sign in signs]
        )
        directions = points / np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), 1
        )
        coordinates = np.rint((directions + 1) / 2 * (2**bits - 1))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "curve_key": hilbert_keys(coordinates, bits),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.astype(stored_as), offsets),
            }
        )


def _split_at_sequence_boundaries(
    stored_as: np.dtype, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "ids"):
        doc_starts = chunk["position"].to_numpy()
        doc_tokens = chunk["doc_tokens"].to_numpy()
        doc_ends = doc_starts + doc_tokens
        piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
        doc_indices = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
        sequence_ids = concat_ranges(doc_starts // length, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length)
            - piece_starts
        )
        ids = flatten_bytes(chunk["ids"])[0].view(stored_as).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "curve_key": chunk["curve_key"].take(doc_indices),
            }
        )
