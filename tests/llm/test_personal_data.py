"""All addresses, numbers and names in this file are fake test data."""

import hashlib
import random
import re
from collections import Counter

from routeloom.llm import jobs
from routeloom.llm.personal_data import find_personal_data, sanitise
from tests.llm.corpora import (
    create_df,
    make_edge_case_documents,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import to_row_multiset, get_query_plan, rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = (
        digit << position % 2
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_entities_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..-+ (_😀a\n",
        "b.c",
        "1.",
        "25.",
        "256",
        "007",
        "4111 1111 ",
        "11111111",
        "+1 55",
    ]
    docs = [(n, "".join(rng.choices(fragments, k=80))) for n in range(400)]
    docs += [
        (400, " ".join(f"u{n}@example.test" for n in range(3_000))),
        *make_edge_case_documents(),
    ]
    input_df = with_clashing_columns(create_df(spark, docs), "personal_data")
    result_df = find_personal_data(input_df)
    assert result_df.columns == input_df.columns
    entities = [
        (
            doc_id,
            tuple(
                tuple(span.values())[:3]
                for span in spans
                if span["kind"] in REFERENCE_DETECTORS
            ),
        )
        for doc_id, spans in rows(result_df.select("doc_id", "personal_data"))
    ]
    assert {span[0] for _, spans in entities for span in spans} == set(
        REFERENCE_DETECTORS
    )
    assert to_row_multiset(entities) == to_row_multiset(
        (doc_id, reference_spans(text)) for doc_id, text in docs
    )


def test_quasi_identifiers_are_generalised_or_removed(spark, as_if_large):
    cases = {
        f"Note {word}: write to Quillon at the harbourside, q@example.test": (
            f"Note {word}: write to [REMOVED] at the ha*, [EMAIL]"
        )
        for word in ("one", "two", "three")
    }
    filler = " and" * 100
    cases[f"QUILLON{filler} quillon Q@example.test"] = (
        f"[REMOVED]{filler} [REMOVED] [EMAIL]"
    )
    cases["Zyxwort alone has 10.0.0.1"] = "Zyxwort alone has [IP]"
    long_runs = ["1" * 200_000, "a" * 200_000 + "@", "a@b" + ".c" * 50_000]
    cases |= {
        long_runs[0]: long_runs[0],
        long_runs[1]: long_runs[1],
        long_runs[2]: "[EMAIL]",
    }
    negative_cases = [
        f"Note {n}: write to us and ask at the harbour" for n in range(60)
    ]
    cases |= {text: text for text in [*negative_cases, None]}
    # Duplicate texts do not increase a term's support count.
    texts = [*cases, *["Zyxwort alone has 10.0.0.1"] * 20]
    sanitised = sorted(
        rows(sanitise(create_df(spark, enumerate(texts))).select("doc_id", "text"))
    )
    assert [text for _, text in sanitised] == [cases[text] for text in texts]


def test_quasi_identifiers_are_detected_at_any_distance_from_entity(spark, as_if_large):
    filler = " and" * 100
    cases = {f"{n} and": f"{n} and" for n in range(10)}
    for n in range(3):
        cases[f"Quillon{filler} {n} q@example.test"] = f"[REMOVED]{filler} {n} [EMAIL]"
    for n in range(10):
        gap = filler if n >= 3 else ""
        cases[f"Zyxwort{gap} {n} z@example.test"] = f"[REMOVED]{gap} {n} [EMAIL]"
        # A name inside the email address must not count as an occurrence without that address.
        name, masked = ("Vexley", "[REMOVED]") if n < 3 else ("and", "and")
        cases[f"{name}{filler} {n} vexley@example.test"] = (
            f"{masked}{filler} {n} [EMAIL]"
        )
    texts = [*cases, *[f"{n} and" for n in range(10)] * 30]
    sanitised = sorted(
        rows(sanitise(create_df(spark, enumerate(texts))).select("doc_id", "text"))
    )
    assert [text for _, text in sanitised] == [cases[text] for text in texts]


def test_quasi_identifiers_match_brute_force_cooccurrence_counts(spark):
    rng = random.Random(0)
    docs = []
    for _ in range(400):
        user_ids = {int(rng.expovariate(0.15)) for _ in range(rng.randrange(3))}
        words = {f"w{int(rng.expovariate(0.02))}" for _ in range(80)}
        words |= {
            f"n{user_id}x{k}"
            for user_id in user_ids
            for k in range(4)
            if rng.random() < 0.6
        }
        words |= {f"n{rng.randrange(20)}x{rng.randrange(3)}"}
        docs.append(
            (sorted(words), sorted(f"u{user_id}@example.test" for user_id in user_ids))
        )
    docs += docs[:40]

    def is_quasi_identifier(word, entity):
        cooccurrences = [
            str(doc) for doc in docs if entity in doc[1] and word in doc[0]
        ]
        threshold = (entity_doc_counts[entity] / len(docs)) ** (1 - 0.9)
        return (
            len(set(cooccurrences)) >= 3
            and len(cooccurrences) / word_doc_counts[word] >= threshold
        )

    word_doc_counts = Counter(word for words, _ in docs for word in words)
    entity_doc_counts = Counter(entity for _, entities in docs for entity in entities)
    expected = [
        {w for w in words for e in entities if is_quasi_identifier(w, e)}
        for words, entities in docs
    ]
    texts = [" ".join(words + entities) for words, entities in docs]
    actual = sorted(rows(find_personal_data(create_df(spark, enumerate(texts)))))
    assert any(expected)
    assert expected == [
        {
            text[span["start"] : span["end"]]
            for span in spans
            if span["kind"] not in REFERENCE_DETECTORS
        }
        for _, text, spans in actual
    ]


def test_empty_input(spark):
    assert rows(sanitise(create_df(spark, []))) == []


def test_job_matches_reference_patterns_without_python_udfs(spark, corpus_dir):
    expected = []
    for doc_id, text in run_duckdb_query(
        corpus_dir, "SELECT doc_id, text FROM documents"
    ):
        spans = reference_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    report_df = jobs.personal_data_report(spark, corpus_dir)
    assert to_row_multiset(report_df.drop("spans")) == to_row_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(report_df))
