"""Detect personal data (PII) and terms that could disclose it, using only built-in expressions.

Masking an address is not enough if the text keeps a term that only ever co-occurs with that
address. Following Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016, the fraction of an entity's information that a term discloses is

    PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log(p(entity))

which is 1 if the term always co-occurs with the entity, and 0 if they are independent. The
probabilities are document frequencies over the whole corpus, and co-occurrence means appearing in
the same document. A document's terms are the words that remain after its entities are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.frames import join_findings, fingerprint, select_id_and_text
from routeloom.llm.spans import find_matches, replace_spans
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import release_materialized, materialize

GENERALISED, REMOVED = "generalised", "removed"

# Number of leading characters kept when a term is generalised.
STEM_LENGTH = 2

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = rf"[{_TERM_CHARACTERS}]++"
_EMAIL_LOCAL_CHAR_PATTERN = r"[A-Za-z0-9._%+-]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


# Regex and match validator for each entity kind. Patterns match only from the start of a character
# run and never backtrack into one, so long runs cannot cause slow matching or a stack overflow.
ENTITY_KINDS = {
    "email": (
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def find_personal_data(
    docs: DataFrame, max_disclosure: float = 0.9, min_support: int = 3
) -> DataFrame:
    """Add ``personal_data``: spans with a ``kind`` and ``replacement``, ordered by kind and start.

    The protected entities are emails, IP addresses, card numbers and phone numbers. In a document
    that mentions one, every term that discloses at least ``max_disclosure`` of it is also flagged:
    as generalised to its stem if the stem is below that threshold, otherwise as removed. A term
    must co-occur with the entity, at any distance, in at least ``min_support`` distinct texts,
    since a single co-occurrence makes any rare word look disclosive. Other documents get no spans.

    Null or empty texts have no spans, and long texts are not truncated. Every row is returned and
    counted, regardless of ``doc_id``; duplicate texts add no support. Empty input gives empty
    output. Other columns are passed through, but an existing ``personal_data`` is overwritten.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("the share that a term may disclose is above 0 and at most 1")
    corpus = select_id_and_text(docs)
    pii_docs = materialize(
        corpus.select(
            "*", F.explode(F.array(_extract_entities(F.col("text")))).alias("entities")
        )
        .where(F.size("entities") > 0)
        .withColumn("fingerprint", fingerprint(F.col("text")))
    )
    masked_texts = materialize(
        pii_docs.groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.first(F.struct("text", "entities")).alias("first"),
        )
        .select("fingerprint", "copies", "first.*")
        .withColumn("text", _mask_entities(F.col("text"), F.col("entities")))
    )
    doc_freqs = materialize(
        _compute_document_frequencies(corpus, pii_docs, masked_texts).where(
            F.col("with_term") >= min_support
        )
    )
    disclosing_terms = _find_disclosing_terms(
        masked_texts, doc_freqs, corpus.count(), max_disclosure, min_support
    )
    spans = materialize(_collect_spans_by_fingerprint(masked_texts, disclosing_terms))
    doc_keys = pii_docs.select("doc_id", "fingerprint").distinct()
    findings = materialize(
        salted_join(doc_keys, spans, "fingerprint").select(
            F.struct("doc_id", "fingerprint").alias("key"), "personal_data"
        )
    )
    release_materialized(pii_docs, masked_texts, doc_freqs, disclosing_terms, spans)
    annotated = join_findings(docs, findings)
    return annotated.withColumn("personal_data", F.coalesce("personal_data", F.array()))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Run ``find_personal_data`` and redact each span in ``text``. Null texts stay null."""
    redacted = replace_spans(
        F.col("text"), F.col("personal_data"), lambda span: span["replacement"]
    )
    return find_personal_data(docs, **thresholds).withColumn("text", redacted)


def _build_span(kind: Column, match: Column, replacement: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _extract_entities(text: Column) -> Column:
    """Return the entity mentions in a text. ``entity`` is normalised across formats of a value."""

    def find_mentions(kind: str) -> Column:
        pattern, is_valid = ENTITY_KINDS[kind]
        normalise = _extract_digits if kind in ("card", "phone") else F.lower
        # Cheap prefilter: most texts lack the character that this kind requires.
        required_char = {"email": "@", "phone": "+"}.get(kind, "")
        search_text = (
            F.when(F.instr(text, required_char) > 0, text).otherwise("")
            if required_char
            else text
        )
        return F.transform(
            F.filter(
                find_matches(search_text, pattern),
                lambda match: is_valid(match["value"]),
            ),
            lambda match: _build_span(
                F.lit(kind), match, F.lit(f"[{kind.upper()}]")
            ).withField(
                "entity", F.concat(F.lit(f"{kind}:"), normalise(match["value"]))
            ),
        )

    return F.concat(*map(find_mentions, ENTITY_KINDS))


def _mask_entities(text: Column, entities: Column) -> Column:
    """Replace entities with spaces, preserving character offsets."""

    def mask_kind(acc: Column, kind: Column) -> Column:
        # Spans of the same kind never overlap.
        spans = F.filter(entities, lambda span: span["kind"] == kind)
        return replace_spans(
            acc, spans, lambda s: F.repeat(F.lit(" "), s["end"] - s["start"])
        )

    return F.aggregate(F.lit(list(ENTITY_KINDS)), text, mask_kind)


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(_fold_case(text), F.lit(_TERM_PATTERN), 0)
    )


def _fold_case(text: Column) -> Column:
    """Lowercase text and normalise the Greek final sigma, so the result is context-independent."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _stem(term: Column) -> Column:
    return F.substring(term, 1, STEM_LENGTH)


def _compute_document_frequencies(
    corpus: DataFrame, pii_docs: DataFrame, masked_texts: DataFrame
) -> DataFrame:
    """Count documents per term as ``with_term``, using ``masked_texts`` in place of ``pii_docs``."""

    def explode_terms(df: DataFrame, weight: Column) -> DataFrame:
        return df.select(
            F.explode(_extract_terms(F.col("text"))).alias("term"),
            weight.alias("weight"),
        )

    return (
        explode_terms(corpus, F.lit(1))
        .unionByName(explode_terms(pii_docs, F.lit(-1)))
        .unionByName(explode_terms(masked_texts, F.col("copies")))
        .groupBy("term")
        .agg(F.sum("weight").alias("with_term"))
    )


def _find_disclosing_terms(
    masked_texts: DataFrame,
    doc_freqs: DataFrame,
    num_docs: int,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return disclosing (``entity``, ``term``) pairs. ``reveals`` is true if the stem discloses too."""
    prior = F.col("with_entity") / max(num_docs, 1)

    def discloses(joint_count_column: str, term_count_column: str) -> Column:
        return F.col(joint_count_column) / F.col(term_count_column) >= F.pow(
            prior, 1 - max_disclosure
        )

    mentions = masked_texts.select(
        "fingerprint",
        "copies",
        F.explode(F.array_distinct("entities.entity")).alias("entity"),
    )
    entity_counts = materialize(
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), F.count("*").alias("support"))
        # An entity that appears in every document carries no information to disclose.
        .where((F.col("support") >= min_support) & (prior < 1))
        .drop("support")
    )
    supported_mentions = materialize(salted_join(mentions, entity_counts, "entity"))

    # Prune terms too frequent to reach the threshold even if they appear in all of an entity's
    # documents. This bound grows with the entity count, so use each text's most frequent entity.
    may_disclose = discloses("with_entity", "with_term")
    max_entity_counts = supported_mentions.groupBy("fingerprint").agg(
        F.max("with_entity").alias("with_entity")
    )
    text_terms = masked_texts.join(max_entity_counts, "fingerprint").select(
        "fingerprint",
        "with_entity",
        F.explode(_extract_terms(F.col("text"))).alias("term"),
    )
    candidates = materialize(
        salted_join(text_terms, doc_freqs, "term")
        .where(may_disclose)
        .drop("with_entity")
    )
    pairs = materialize(
        salted_join(candidates, supported_mentions, "fingerprint")
        .where(may_disclose)
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("support"))
        .where((F.col("support") >= min_support) & discloses("with_both", "with_term"))
        .withColumn("stem", _stem(F.col("term")))
    )

    # Upper bound on a stem's disclosure: it appears in at least as many documents as its most
    # frequent term, and in the worst case in all of the entity's documents.
    stem_freqs = materialize(
        doc_freqs.groupBy(_stem(F.col("term")).alias("stem")).agg(
            F.max("with_term").alias("with_stem")
        )
    )
    disclosing_terms = materialize(
        salted_join(pairs, stem_freqs, "stem").select(
            "entity", "term", discloses("with_entity", "with_stem").alias("reveals")
        )
    )
    release_materialized(
        entity_counts, supported_mentions, candidates, pairs, stem_freqs
    )
    return disclosing_terms


def _collect_spans_by_fingerprint(
    masked_texts: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    """Collect the spans of entities and their disclosing terms for each ``fingerprint``."""
    text_terms = masked_texts.select(
        "fingerprint", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    mentions = masked_texts.select(
        "fingerprint", F.explode("entities.entity").alias("entity")
    )
    must_remove = F.bool_or(F.col("reveals") | (F.length("term") <= STEM_LENGTH))
    term_actions = materialize(
        salted_join(text_terms, disclosing_terms, "term")
        .join(mentions, ["fingerprint", "entity"], "left_semi")
        .groupBy("fingerprint", "term")
        .agg(F.when(must_remove, REMOVED).otherwise(GENERALISED).alias("kind"))
    )
    replacement = F.when(
        F.col("kind") == GENERALISED, F.concat(_stem(F.col("term")), F.lit("*"))
    )
    span = _build_span(
        F.col("kind"), F.col("match"), replacement.otherwise("[REMOVED]")
    )
    term_spans = (
        masked_texts.join(term_actions, "fingerprint", "left_semi")
        .select(
            "fingerprint",
            F.explode(find_matches(F.col("text"), _TERM_PATTERN)).alias("match"),
        )
        .withColumn("term", _fold_case(F.col("match.value")))
        .join(term_actions, ["fingerprint", "term"])
        .groupBy("fingerprint")
        .agg(F.sort_array(F.collect_list(span)).alias("terms"))
    )
    entity_spans = F.transform("entities", lambda mention: mention.dropFields("entity"))
    return masked_texts.join(term_spans, "fingerprint", "left").select(
        "fingerprint",
        F.concat(entity_spans, F.coalesce("terms", F.array())).alias("personal_data"),
    )
