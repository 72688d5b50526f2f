import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from routeloom.llm import jobs
from routeloom.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from routeloom.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import (
    SYLLABLES,
    create_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import to_row_multiset, rows


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_contain_every_token_once_in_hilbert_order(
    spark, vocabulary, ids_of, tiny_chunks
):
    docs = [
        (n, generate_text(n, 3 * n)) for n in range(60)
    ] + make_edge_case_documents()
    segments_df = pack_documents(
        with_clashing_columns(create_df(spark, docs)), vocabulary, 1, length=100
    )
    segments = segments_df.orderBy("sequence_id", "offset").collect()
    reconstructed_docs, position = [], 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 100)
        position += segment.length
        if segment.start == 0:
            reconstructed_docs.append([segment.doc_id, b""])
        assert 4 * segment.start == len(reconstructed_docs[-1][1])
        reconstructed_docs[-1][1] += segment.ids
    assert to_row_multiset(reconstructed_docs) == to_row_multiset(
        (doc_id, ids_of(text).tobytes()) for doc_id, text in docs
    )
    assert all(a.curve_key <= b.curve_key for a, b in itertools.pairwise(segments))

    sequences = (
        assemble_sequences(segments_df, length=100, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    padding = 0 if (position % 100).bit_count() == 1 else -position % 100
    assert b"".join(sequence.ids for sequence in sequences) == (
        b"".join(ids for _, ids in reconstructed_docs)
        + np.full(padding, 7, "<u4").tobytes()
    )


def test_similar_documents_are_packed_together(spark, vocabulary):
    languages = [*SYLLABLES] * 40
    docs_df = create_df(
        spark,
        [(n, generate_text(n, 300, language)) for n, language in enumerate(languages)],
    )
    first_segments_df = (
        pack_documents(docs_df, vocabulary, 1)
        .where("start = 0")
        .orderBy("sequence_id", "offset")
    )
    ordered_languages = [
        languages[doc_id] for doc_id, in rows(first_segments_df.select("doc_id"))
    ]
    assert sum(a != b for a, b in itertools.pairwise(ordered_languages)) <= 12


def test_empty_input(spark, vocabulary):
    assert rows(pack_documents(create_df(spark, []), vocabulary, 1)) == []


def test_job_matches_tokenizer_and_leaves_no_gaps(spark, corpus_dir, ids_of):
    docs = run_duckdb_query(corpus_dir, "SELECT doc_id, text FROM documents")
    tokens_by_doc = {doc_id: ids_of(text) for doc_id, text in docs}
    position = 0
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for segment in (
        jobs.pack_sequences(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert segment.offset + segment.length <= 2048
        position += segment.length
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
