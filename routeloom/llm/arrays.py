"""Array helpers for tasks, which handle a few megabytes of text at a time.

Many lists are kept as one flat array and its ``bounds``: list ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 16_384

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(
    batches: Iterable[pa.RecordBatch], *columns: str, width: int = 1
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``columns`` hold about ``width`` times ``CHUNK_BYTES``.

    No row is ever cut, and no chunk has more than ``CHUNK_ROWS``.
    """
    chunk_bytes = width * CHUNK_BYTES
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        before = lengths_to_offsets(np.maximum(sizes, chunk_bytes // CHUNK_ROWS))[:-1]
        starts = np.flatnonzero(run_start_mask(before // chunk_bytes))
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The number of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, joined."""
    bounds = lengths_to_offsets(lengths)
    joined = np.repeat(starts - bounds[:-1], lengths)
    joined += np.arange(bounds[-1])
    return joined


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, and their bounds. A null has none."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each list as one binary value, without a copy."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class EncodedWords(NamedTuple):
    """The words of many texts, as ``codes`` into their distinct spellings."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split at runs of ASCII white space."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    bounds = lengths_to_offsets(split.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[bounds],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after each gains one more element. Order matters."""
    extended = hashes * _HASH_MULTIPLIER
    extended ^= extended >> np.uint64(29)
    extended += following
    return extended


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every ``n`` neighbours within a list, in order, and the bounds of those."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    total = max(len(hashes) - n + 1, 0)
    grams = hashes[:total]
    for step in range(1, n):
        grams = combine_hashes(grams, hashes[step : step + total])
    return grams[concat_ranges(bounds[:-1], counts)], lengths_to_offsets(counts)
