"""Byte trigram models that score the likelihood of a text in each language."""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.llm.arrays import to_list_array, chunks, flatten_bytes, segment_sums
from routeloom.llm.frames import limit_arrow_batch_bytes, text_or_empty

UNDETERMINED = "und"

# Together, these limits cap the broadcast model at 256 MB.
MAX_LANGUAGES = 256
TRIGRAM_BITS = 18

# Assumed fraction of each language's trigrams that are noise, and of texts in no known language.
NOISE_SHARE = 0.1
UNDETERMINED_SHARE = 0.01

_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_lowercase else _SPACE
    for byte in range(256)
)


@dataclass(frozen=True)
class CharTrigramModels:
    """One trigram model per language. The last, ``und``, is a uniform distribution."""

    languages: list[str]
    priors: list[float]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharTrigramModels:
        """Fit on each ``text`` with a ``lang`` label. With no labels, everything is ``und``."""
        labelled = docs.select("lang", text_or_empty(docs).alias("text"))
        labelled = labelled.where(~F.col("lang").isin("", UNDETERMINED))
        doc_counts = dict(
            labelled.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
        with limit_arrow_batch_bytes(docs.sparkSession):
            sparse_counts = (
                labelled.mapInArrow(
                    functools.partial(_count, list(doc_counts)), "cell int, n bigint"
                )
                .groupBy("cell")
                .agg(F.sum("n").alias("n"))
                .toArrow()
            )
        counts = np.zeros((len(doc_counts), 2**TRIGRAM_BITS), np.float32)
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
        ratio_to_uniform = (
            counts * 2**TRIGRAM_BITS / np.maximum(counts.sum(1, keepdims=True), 1)
        )
        priors = [
            (1 - UNDETERMINED_SHARE) * n / sum(doc_counts.values())
            for n in doc_counts.values()
        ]
        return cls(
            [*doc_counts, UNDETERMINED],
            [*priors, 1.0 - sum(priors)],
            np.log((1 - NOISE_SHARE) * ratio_to_uniform + NOISE_SHARE),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``has_letters`` and ``log_likelihoods`` relative to ``und``."""
        broadcast_ratios = df.sparkSession.sparkContext.broadcast(self.log_ratios)
        added_fields = StructType.fromDDL(
            "has_letters boolean, log_likelihoods array<double>"
        )
        schema = StructType([*df.drop("text").schema, *added_fields])
        return df.mapInArrow(
            functools.partial(_score_batches, broadcast_ratios), schema
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and the per-text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8)
    padded = np.insert(data, offsets, _SPACE)
    letter_indices = np.flatnonzero(padded[1:-1] != _SPACE)
    padded_u32 = padded.astype(np.uint32)
    trigrams = (padded_u32[:-2] << 16 | padded_u32[1:-1] << 8 | padded_u32[2:]).take(
        letter_indices
    )
    hashes = trigrams * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)
    return hashes.astype(np.intp), np.searchsorted(
        letter_indices, offsets + np.arange(len(offsets))
    )


def _count(
    languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 2**TRIGRAM_BITS), np.int64)
    for chunk in chunks(batches, "text"):
        for language in chunk["lang"].unique():
            trigrams, _ = _hash_trigrams(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            language_index = languages.index(language.as_py())
            counts[language_index] += np.bincount(trigrams, minlength=2**TRIGRAM_BITS)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices.astype(np.int32), "n": counts.flat[nonzero_indices]}
    )


def _score_batches(
    log_ratios: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        trigrams, offsets = _hash_trigrams(chunk["text"])
        sums = [
            segment_sums(ratios.take(trigrams), offsets) for ratios in log_ratios.value
        ]
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting its evidence.
        scores = np.column_stack([*sums, np.zeros(len(chunk))]) / 3
        log_likelihoods = to_list_array(
            scores.ravel(), np.arange(len(chunk) + 1) * scores.shape[1]
        )
        yield (
            chunk.drop_columns("text")
            .append_column("has_letters", pa.array(np.diff(offsets) > 0))
            .append_column("log_likelihoods", log_likelihoods)
        )
