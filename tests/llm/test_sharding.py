import zlib
from collections import Counter

from routeloom.llm import jobs
from routeloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    create_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import to_row_multiset, rows


def reference_shard_assignments(texts, num_shards):
    """Yield the expected (size, shard, slot) for each text. The input must already be ordered."""
    sizes = [len((text or "").encode()) + 1 for text in texts]
    offset = 0
    total_size = sum(sizes)
    shard_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield size, shard, shard_counts[shard]
        offset += size
        shard_counts[shard] += 1


def test_write_shards_preserves_and_sorts_edge_case_rows(spark, tmp_path):
    docs = [
        (n * 37 % 200, generate_text(n, n)) for n in range(200)
    ] + make_edge_case_documents(3_000)
    docs += [(50, "one id holds a third of the rows")] * 100
    input_df = with_clashing_columns(create_df(spark, docs), "shard", "slot")
    written_rows = (
        write_shards(input_df, 7, str(tmp_path / "shards"))
        .orderBy("shard", "slot")
        .collect()
    )
    assert to_row_multiset(
        (row.doc_id, row.text) for row in written_rows
    ) == to_row_multiset(docs)
    assert [row.doc_id for row in written_rows[2:]] == sorted(
        n for n, _ in docs if n is not None
    )
    assignments = [(row.size, row.shard, row.slot) for row in written_rows]
    assert assignments == list(
        reference_shard_assignments([row.text for row in written_rows], 7)
    )
    assert {row.part for row in written_rows} == {"extra"}


def test_fewer_rows_than_shards_and_empty_input(spark):
    assert rows(assign_shards(create_df(spark, [(1, "é")]), 4)) == [(1, "é", 3, 2, 0)]
    assert rows(assign_shards(create_df(spark, []), 4)) == []


def test_job_matches_reference_running_total(spark, corpus_dir):
    docs = run_duckdb_query(
        corpus_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    )
    assignments = reference_shard_assignments([text for _, text in docs], 16)
    assert to_row_multiset(jobs.shard_documents(spark, corpus_dir)) == to_row_multiset(
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for (doc_id, text), (size, shard, slot) in zip(docs, assignments)
    )
