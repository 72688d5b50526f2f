"""Word n-gram (shingle) sets and their prefixes, ordered by ascending document frequency.

Computing document frequencies requires counting every shingle, which is the largest shuffle of the
similarity join. It is limited to about six bytes per shingle:

1. Each block of documents sends its distinct *tokens* (truncated shingle hashes) to hash buckets,
   as one row, or *cell*, per block and bucket.
2. Each bucket counts its tokens and returns frequencies only for those that occur more than once.
3. Each block merges the returned frequencies and sorts its documents' shared tokens by them.

Even a token present in every document costs only one entry per block. Token collisions can add
false-positive candidates, but never cause false negatives.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    chunks,
    flatten_bytes,
    hash_strings,
    segment_sums,
    ngram_hashes,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
)
from routeloom.llm.frames import (
    fingerprint,
    select_id_and_text,
    estimate_num_partitions,
    ensure_deterministic_order,
)

MIN_BUCKETS = 256
BUCKETS_PER_PARTITION = 4

# Blocks grow by one chunk of text per this many buckets, capped to fit in task memory. This avoids
# sparse cells and limits the number of blocks reporting a token that occurs in every document.
BUCKETS_PER_CHUNK = 8_192
MAX_CHUNKS_PER_BLOCK = 8

# A suffix is summarised as a 4 x 64-bit bitmap holding the parity of its token count per hash class.
PARITY_WORDS = ("parity_0", "parity_1", "parity_2", "parity_3")

# ``holder`` is the document's index within its block or, if several of the block's documents
# contain the token, _MULTI_DOC_FLAG plus the document count.
_MULTI_DOC_FLAG = 0x8000
_TOKEN_REPORT_DTYPE = np.dtype([("token", "<u4"), ("holder", "<u2")])
_TOKEN_FREQUENCY_DTYPE = np.dtype(
    [("token", "<u4"), ("holder", "<u2"), ("level", "u1")]
)

# Document frequencies are quantised to a log-scale ``level``, with this many levels per doubling.
_LEVELS_PER_DOUBLING = 8

_CELL_SCHEMA = "block bigint, bucket bigint, data binary"
_PROFILE_SCHEMA = (
    "doc_id bigint, fingerprint binary, size bigint, centrality bigint, "
    "prefix array<struct<token bigint, rest bigint, "
    f"{', '.join(f'{word} bigint' for word in PARITY_WORDS)}>>"
)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, with per-text offsets.

    Only ASCII letters are lower-cased. A text with fewer than ``words`` words yields one shingle,
    or none if it is empty.
    """
    tokenized = split_words(texts)
    hashes = hash_strings(pc.ascii_lower(tokenized.spellings)).take(tokenized.codes)
    lengths = np.diff(tokenized.bounds)
    pad_lengths = np.where(lengths > 0, np.maximum(words - lengths, 0), 0)
    padded = np.insert(hashes, np.repeat(tokenized.bounds[1:], pad_lengths), 0)
    shingles, offsets = ngram_hashes(
        padded, lengths_to_offsets(lengths + pad_lengths), words
    )
    for start, end in itertools.pairwise(offsets):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, offsets_to_parent_indices(offsets))
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def build_prefix_profiles(
    docs: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, set ``size``, ``centrality`` and ``prefix`` for each row.

    Each prefix entry holds a ``token``, the number of tokens from that position onward (``rest``),
    and the parity bitmap of the suffix after it. Tokens unique to one document are omitted, so most
    prefixes are empty.
    """
    return (
        ensure_deterministic_order(select_id_and_text(docs))
        .withColumn("fingerprint", fingerprint(F.col("text")))
        .mapInArrow(
            functools.partial(_emit_token_cells, words, _buckets(docs)), _CELL_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(lambda cells: _count_tokens(cells), _CELL_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            lambda cells: _build_block_profiles(cells, threshold), _PROFILE_SCHEMA
        )
    )


def chunks_per_block(docs: DataFrame) -> int:
    """Return the number of text chunks that ``build_prefix_profiles`` processes per block."""
    return _chunks_per_block_for_buckets(_buckets(docs))


def _buckets(docs: DataFrame) -> int:
    return max(MIN_BUCKETS, BUCKETS_PER_PARTITION * estimate_num_partitions(docs))


def _chunks_per_block_for_buckets(buckets: int) -> int:
    return min(max(buckets // BUCKETS_PER_CHUNK, 1), MAX_CHUNKS_PER_BLOCK)


def _emit_token_cells(
    words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one cell per block and bucket, plus each block's metadata under a negative bucket id."""
    blocks = chunks(batches, "text", width=_chunks_per_block_for_buckets(buckets))
    for block_id, chunk in enumerate(blocks, TaskContext.get().partitionId() << 32):
        shingles, offsets = shingle_sets(chunk["text"], words)
        tokens = (shingles % np.uint64(buckets << 32)).astype(np.int64)
        order = np.argsort(tokens)
        tokens = tokens[order]
        doc_indices = offsets_to_parent_indices(offsets).astype(np.uint16)[order]
        run_starts = np.flatnonzero(run_start_mask(tokens))
        counts = np.diff(run_starts, append=len(tokens))
        tokens = tokens[run_starts]

        reports = np.empty(len(tokens), _TOKEN_REPORT_DTYPE)
        reports["token"] = tokens & 0xFFFFFFFF
        reports["holder"] = np.where(
            counts > 1, _MULTI_DOC_FLAG + counts, doc_indices[run_starts]
        )
        cell_starts = np.flatnonzero(run_start_mask(tokens >> 32))
        docs = chunk.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets))
        )
        metadata = _serialize_block_metadata(
            docs, doc_indices[np.repeat(counts > 1, counts)]
        )
        reports_by_bucket = to_binary_array(
            reports, np.append(cell_starts, len(tokens))
        )
        yield pa.record_batch(
            {
                "block": np.full(len(cell_starts) + 1, block_id),
                "bucket": np.append(tokens[cell_starts] >> 32, -1 - block_id),
                "data": pa.concat_arrays([reports_by_bucket, metadata]),
            }
        )


def _serialize_block_metadata(
    docs: pa.RecordBatch, doc_indices: np.ndarray
) -> pa.Array:
    """Serialize a block's document rows and the document indices of its multi-document tokens."""
    schema = docs.schema.with_metadata({"holders": doc_indices.tobytes()})
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), schema) as writer:
        writer.write(docs)
    return pa.array([sink.getvalue().to_pybytes()])


def _deserialize_block_metadata(payload: bytes) -> tuple[pa.Table, np.ndarray]:
    docs = pa.ipc.open_stream(payload).read_all()
    doc_indices = np.frombuffer(docs.schema.metadata[b"holders"], np.uint16)
    return docs.replace_schema_metadata(), doc_indices


def _count_tokens(cells: pa.Table) -> pa.Table:
    if cells["bucket"][0].as_py() < 0:
        return cells
    data, offsets = flatten_bytes(cells["data"].combine_chunks())
    reports = data.view(_TOKEN_REPORT_DTYPE)
    _, token_indices = np.unique(reports["token"], return_inverse=True)
    doc_frequency = np.bincount(token_indices, _decode_document_counts(reports))[
        token_indices
    ]
    is_shared = doc_frequency > 1
    entries = np.empty(is_shared.sum(), _TOKEN_FREQUENCY_DTYPE)
    entries["token"], entries["holder"] = (
        reports["token"][is_shared],
        reports["holder"][is_shared],
    )
    entries["level"] = np.minimum(
        np.rint(_LEVELS_PER_DOUBLING * np.log2(doc_frequency[is_shared])), 255
    )
    entries_by_block = to_binary_array(
        entries, lengths_to_offsets(is_shared)[offsets // _TOKEN_REPORT_DTYPE.itemsize]
    )
    return cells.drop_columns("data").append_column("data", entries_by_block)


def _decode_document_counts(entries: np.ndarray) -> np.ndarray:
    return np.maximum(entries["holder"].astype(np.int64) - _MULTI_DOC_FLAG, 1)


def _build_block_profiles(cells: pa.Table, threshold: Fraction) -> pa.Table:
    cells = cells.sort_by("bucket")
    docs, multi_doc_indices = _deserialize_block_metadata(cells["data"][0].as_py())
    data, cell_offsets = flatten_bytes(cells["data"][1:].combine_chunks())
    entries = data.view(_TOKEN_FREQUENCY_DTYPE)
    buckets = cells["bucket"].to_numpy()[1:][
        offsets_to_parent_indices(cell_offsets // _TOKEN_FREQUENCY_DTYPE.itemsize)
    ]
    counts = _decode_document_counts(entries)
    tokens = np.repeat(buckets << 32 | entries["token"], counts)
    levels = np.repeat(entries["level"], counts)
    doc_indices = np.repeat(entries["holder"], counts)
    doc_indices[doc_indices >= _MULTI_DOC_FLAG] = multi_doc_indices

    min_overlap = -(
        -docs["size"].to_numpy() * threshold.numerator // threshold.denominator
    )
    shared_counts = np.bincount(doc_indices, minlength=len(docs))
    shared_counts[shared_counts < min_overlap] = 0
    candidate_indices = np.flatnonzero(shared_counts[doc_indices])
    # The sort is stable, so tokens with the same level stay in ascending order.
    order = candidate_indices[
        np.lexsort((levels[candidate_indices], doc_indices[candidate_indices]))
    ]
    offsets = lengths_to_offsets(shared_counts)
    return docs.append_column(
        "centrality",
        pa.array(_compute_centrality(levels[order], offsets, docs["size"].to_numpy())),
    ).append_column("prefix", _build_prefixes(tokens[order], offsets, min_overlap))


def _build_prefixes(
    tokens: np.ndarray, offsets: np.ndarray, min_overlap: np.ndarray
) -> pa.Array:
    """Build each set's prefix from the positions with at least ``min_overlap`` tokens remaining."""
    doc_indices = offsets_to_parent_indices(offsets)
    remaining = offsets[doc_indices + 1] - np.arange(len(tokens))
    in_prefix = remaining >= min_overlap[doc_indices]
    last_indices = offsets[doc_indices[in_prefix] + 1] - 1
    fields = {"token": tokens[in_prefix], "rest": remaining[in_prefix]}
    bit_masks = np.int64(1) << (tokens & 63)
    word_indices = (tokens >> 6) % len(PARITY_WORDS)
    for word_index, field_name in enumerate(PARITY_WORDS):
        cumulative_xor = np.bitwise_xor.accumulate(
            np.where(word_indices == word_index, bit_masks, 0)
        )
        fields[field_name] = cumulative_xor[in_prefix] ^ cumulative_xor[last_indices]
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        lengths_to_offsets(in_prefix)[offsets],
    )


def _compute_centrality(
    levels: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Score each document so that the original in a near-duplicate cluster ranks highest.

    Tokens near the set's median frequency are treated as common to the cluster, and rarer tokens
    as the document's own edits.
    """
    median_indices = ((offsets[:-1] + offsets[1:]) // 2)[
        offsets_to_parent_indices(offsets)
    ]
    level_deltas = levels.astype(np.int64) - levels[median_indices]
    typical_counts = segment_sums(
        np.abs(level_deltas) <= _LEVELS_PER_DOUBLING, offsets, np.int64
    )
    rare_counts = sizes - segment_sums(
        level_deltas >= -_LEVELS_PER_DOUBLING, offsets, np.int64
    )
    return typical_counts - rare_counts
