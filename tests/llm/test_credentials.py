"""All keys, passwords, accounts and hosts in this file are fake test data."""

import hashlib
import random
import re

from routeloom.llm import jobs
from routeloom.llm.credentials import find_secrets, redact_secrets
from tests.llm.corpora import (
    create_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import to_row_multiset, get_query_plan, rows

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_TOKEN = "Zq7Xw2Lm9Pv4Tk8Rj3Hn6Ys1"


def reference_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(matches))


def test_strong_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
    ]
    fragments += ["0123456789ab", "AKIA", "ABCDEFG8", "x.y-z"]
    docs = [(n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    docs += [
        (300, "token=abcdef " * 5_000),
        (301, "a" * 300_000),
        *make_edge_case_documents(),
    ]
    input_df = with_clashing_columns(create_df(spark, docs), "secrets")
    result_df = find_secrets(input_df)
    assert result_df.columns == input_df.columns
    strong_spans = [
        (
            doc_id,
            tuple(
                tuple(span.values())
                for span in spans
                if span["kind"] in REFERENCE_PATTERNS
            ),
        )
        for doc_id, spans in rows(result_df.select("doc_id", "secrets"))
    ]
    assert to_row_multiset(strong_spans) == to_row_multiset(
        (doc_id, reference_spans(text)) for doc_id, text in docs
    )


def test_weak_matches_are_redacted_only_near_complementary_match(spark):
    cases = {
        f"{ACCESS_KEY}\n{FAKE_TOKEN}": "[SECRET]\n[SECRET]",
        "host=db.example.test user=ana pwd=abc!": "[SECRET] [SECRET] [SECRET]",
        f"😀 see https://api.example.test/v1 with {FAKE_TOKEN}.": "😀 see [SECRET] with [SECRET].",
        f"login: ana, token = {FAKE_TOKEN}": "[SECRET], [SECRET]",
        f"{ACCESS_KEY}{' ' * 200}{FAKE_TOKEN}": f"[SECRET]{' ' * 200}[SECRET]",
        f"{ACCESS_KEY}{' ' * 201}{FAKE_TOKEN}": f"[SECRET]{' ' * 201}[SECRET]",
        f"user=ana{' ' * 200}{FAKE_TOKEN}": f"[SECRET]{' ' * 200}[SECRET]",
        f"{ACCESS_KEY}\n\n{FAKE_TOKEN}": f"[SECRET]\n\n{FAKE_TOKEN}",
    }
    negative_cases = [
        FAKE_TOKEN,
        f"user=ana{' ' * 201}{FAKE_TOKEN}",
        "user=ana at https://example.test",
        f"pwd=abc! {FAKE_TOKEN}",
        "user=ana calls AbstractWidgetFactoryBuilder2",
        f"https://example.test/watch?v={FAKE_TOKEN}",
        generate_text(1, 50),
        None,
    ]
    cases |= {text: text for text in negative_cases}
    redacted = sorted(rows(redact_secrets(create_df(spark, enumerate(cases)))))
    assert [text for _, text, _ in redacted] == list(cases.values())
    assert [[span["kind"] for span in spans] for _, _, spans in redacted[:4]] == [
        ["access", "linked_secret"],
        ["linked_endpoint", "linked_identifier", "linked_password"],
        ["linked_endpoint", "linked_secret"],
        ["linked_identifier", "assign"],
    ]


def test_strong_match_links_across_entire_paragraph(spark):
    gap = "\n" + "retries = 3\n" * 500
    cases = {
        f"{ACCESS_KEY}{gap}{FAKE_TOKEN}": f"[SECRET]{gap}[SECRET]",
        f"pwd=abc!{gap}{ACCESS_KEY}": f"[SECRET]{gap}[SECRET]",
        f"user=ana{gap}token=abcdef{gap}host=db.test": f"[SECRET]{gap}[SECRET]{gap}[SECRET]",
        f"{ACCESS_KEY}{gap}token={FAKE_TOKEN}": f"[SECRET]{gap}[SECRET]",
        f"{ACCESS_KEY}{gap}\n{FAKE_TOKEN}": f"[SECRET]{gap}\n{FAKE_TOKEN}",
        f"{ACCESS_KEY}{gap}user=ana": f"[SECRET]{gap}user=ana",
        f"https://example.test/{'0a' * 12}": "https://example.test/[SECRET]",
    }
    redacted = sorted(rows(redact_secrets(create_df(spark, enumerate(cases)))))
    assert [(len(spans), text) for _, text, spans in redacted] == [
        (text.count("[SECRET]"), text) for text in cases.values()
    ]


def test_empty_input(spark):
    assert rows(find_secrets(create_df(spark, []))) == []


def test_job_matches_reference_patterns_without_python_udfs(spark, corpus_dir):
    expected = []
    for doc_id, text in run_duckdb_query(
        corpus_dir, "SELECT doc_id, text FROM documents"
    ):
        spans = reference_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    report_df = jobs.secrets_report(spark, corpus_dir)
    assert to_row_multiset(report_df.drop("spans")) == to_row_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(report_df))
