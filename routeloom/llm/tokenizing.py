"""Tokenization with a ``tokenizers`` file, using a per-worker cache of encoded words.

Most words in a corpus are repeats. Texts are therefore split into pieces at positions where the
tokenizer would start a new token anyway, and only uncached pieces are passed to the library. The
resulting token ids are identical to those from encoding each text whole.
"""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from routeloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Per-worker cache limits. Exceeding either one evicts pieces until the cache is within half of both.
MAX_PIECES = 1_000_000
MAX_IDS = 8_000_000

_PIECES_PER_CALL = 512

# Covers every split rule, next to the characters that could make the split unsafe.
_PROBE_TEXT = "It's a test,  of 12 3.5 cuts.\nNew\nline!\n\n  É e\u0301, \xa0 ΟΣ. f(x)* 中 文\n'll \t a "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer broadcast once to each worker. Appends ``end_id`` to every document."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        if not 0 <= end_id < 2**32:
            raise ValueError("the end id must fit in 32 unsigned bits")
        definition = Path(path).read_text(encoding="utf-8")
        self.id_count = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.bits = max((self.id_count - 1).bit_length(), 1)
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Adds no special tokens except ``end_id``."""
        # Workers reuse broadcast values across tasks, so the encoder's cache persists too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class PieceEncoder:
    """Encodes texts as cached pieces, or whole if splitting changes a probe text's token ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Pieces are identified by array index. A dict would use several times the memory.
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " a ".join([_PROBE_TEXT, *added, _PROBE_TEXT])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self.cuts_texts = True
        self.cuts_texts = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        splits = (
            _find_piece_boundaries(data, offsets)
            if self.cuts_texts
            else np.unique(offsets)
        )
        pieces = to_binary_array(data, splits).dictionary_encode()
        indices = self._numbers_of(pieces.dictionary.cast(pa.large_binary()))
        starts = self._bounds[indices]
        lengths = self._bounds[indices + 1] - self._bounds[indices]
        codes = pieces.indices.to_numpy()
        lengths = lengths.take(codes)
        ids = self._ids.take(concat_ranges(starts.take(codes), lengths))
        return ids, lengths_to_offsets(lengths)[np.searchsorted(splits, offsets)]

    def _forget(self) -> None:
        """Evict the newest cache entries, since frequent pieces tend to be cached first."""
        keep_count = min(
            MAX_PIECES // 2, np.searchsorted(self._bounds[1:], MAX_IDS // 2)
        )
        self._pieces = self._pieces[:keep_count]
        self._bounds = self._bounds[: keep_count + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        if len(self._pieces) > MAX_PIECES or len(self._ids) > MAX_IDS:
            self._forget()
        matches = pc.index_in(self._pieces, pieces)
        indices = np.full(len(pieces), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(indices < 0)
        if len(cache_misses):
            indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
            self._learn(pieces.take(cache_misses))
        return indices

    def _learn(self, pieces: pa.Array) -> None:
        ids, lengths = [], []
        texts = map(bytes.decode, pieces.to_numpy(zero_copy_only=False))
        for batch in itertools.batched(texts, _PIECES_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        end_offsets = len(self._ids) + np.cumsum(np.concatenate(lengths))
        self._ids = np.concatenate([self._ids, *ids])
        self._bounds = np.concatenate([self._bounds, end_offsets])
        self._pieces = pa.concat_arrays([self._pieces, pieces])


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: before a word's leading space, at a word's end, and at a line start."""
    is_visible = data - np.uint8(0x21) < 0x5E
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    starts_visible = is_visible | ((data > 0xC2) & (data - np.uint8(0xE1) > 2))
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    is_delimiter = is_newline | (data == ord(".")) | (data == ord(","))
    is_delimiter |= data - np.uint8(ord("!")) <= ord("*") - ord("!")

    is_boundary = np.zeros(len(data) + 2, bool)
    interior = is_boundary[1 : max(len(data) - 1, 1)]
    interior |= (data[1:-1] == ord(" ")) & starts_visible[2:]
    interior |= is_letter[:-2] & is_delimiter[1:-1]
    is_boundary[2:-2] |= is_visible[:-2] & is_newline[1:-1] & starts_visible[2:]
    # Next to a text boundary, the rules above would read bytes from the adjacent text.
    is_boundary[offsets - 1] = is_boundary[offsets + 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
