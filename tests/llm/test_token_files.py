import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from routeloom.llm import jobs, tokenizing
from routeloom.llm.bit_packing import pack, unpack
from routeloom.llm.token_files import TokenStore
from routeloom.llm.tokenizing import PieceEncoder, get_tokenizer_path
from tests.llm.corpora import (
    create_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import to_row_multiset, rows


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_tokenizer(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [
        token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_PIECES", 500)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = PieceEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.cuts_texts
    rng = random.Random(0)
    fragments = [
        *"abAB   \n\n\t\r.,!'\"#s12é́\xa0　\x85\x1cΣ中😀",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(2_000)
        ]
        assert_encoding_matches_tokenizer(encoder, tokenizer, [*texts, None])


def test_falls_back_to_full_text_when_splitting_would_change_tokens():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = PieceEncoder(tokenizer.to_str())
    assert not encoder.cuts_texts
    assert_encoding_matches_tokenizer(
        encoder, tokenizer, ["One, two.\nThree", "", "four"]
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_big_integer_reference(bits):
    values = np.random.default_rng(bits).integers(0, 2**bits, 21, np.uint32)
    packed_int = sum(
        int(value) << position * bits for position, value in enumerate(values)
    )
    assert pack(values, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack(pack(values, bits), bits).tolist() == [*values, 0, 0, 0]


def test_pack_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="fit"):
        pack(np.array([8]), 3)


def test_round_trip_and_random_access_with_17_bit_ids(spark, tmp_path, tiny_chunks):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    eos_id = 70_000
    tokenizer = Tokenizer.from_file(tokenizer_path)
    docs = [
        (n * 37 % 100, generate_text(n, n)) for n in range(100)
    ] + make_edge_case_documents()
    store = TokenStore(spark, str(tmp_path / "odd name #1"))
    store.write(with_clashing_columns(create_df(spark, docs)), tokenizer_path, eos_id)
    assert rows(store.blocks().select("bits").distinct()) == [(17,)]

    stored_rows = rows(store.documents().orderBy("start"))
    token_ids = [tuple(np.frombuffer(row[3], "<u4")) for row in stored_rows]
    assert to_row_multiset(
        zip((row[0] for row in stored_rows), token_ids)
    ) == to_row_multiset(
        (doc_id, (*reference_token_ids(tokenizer, text), eos_id))
        for doc_id, text in docs
    )
    assert [row[0] for row in stored_rows] == [
        None,
        None,
        *sorted(n for n, _ in docs if n is not None),
    ]
    assert [row[1] + row[2] for row in stored_rows] == list(
        itertools.accumulate(map(len, token_ids))
    )

    stream = b"".join(row[3] for row in stored_rows)
    for start, end in [(0, 1), (13, 5_003), (77, 77), (len(stream) // 4 - 3, 10**9)]:
        actual = b"".join(chunk for _, chunk in sorted(rows(store.ids_at(start, end))))
        assert actual == stream[4 * start : 4 * end]
    assert to_row_multiset(store.documents(between=(40, 42))) == to_row_multiset(
        r for r in stored_rows if r[0] in (40, 41, 42)
    )
    with pytest.raises(FileExistsError):
        store.write(create_df(spark, docs), tokenizer_path, eos_id)


def test_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(create_df(spark, []), get_tokenizer_path("word_bpe_49k.json"), 2)
    assert rows(store.documents()) == []


def test_job_matches_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected, start = [], 0
    for doc_id, text in run_duckdb_query(
        corpus_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        token_ids = np.array([*reference_token_ids(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert to_row_multiset(jobs.encode_documents(spark, corpus_dir)) == to_row_multiset(
        expected
    )
