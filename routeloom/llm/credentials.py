"""Secrets in text, including credentials that come in several parts. Built-in expressions only.

Three patterns are proof enough by themselves. Others are weak: a user name, a random-looking word
or an address is usually harmless. A weak part is reported only if a complementary one lies in the
same paragraph: a secret with an identifier or an endpoint, or the reverse. A strong part vouches
for its whole paragraph, while two weak ones must also be within reach of each other.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import integer_divide
from routeloom.llm.frames import join_findings, row_key, text_or_empty
from routeloom.llm.spans import let, find_matches, replace_spans
from routeloom.scale.workspace import release_materialized, materialize

REDACTED = "[SECRET]"

_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_PATTERN = r"""["']?+\x20*+[:=]\x20*+["']?+"""
_HAS_DIGIT_PATTERN = r"\A[^0-9]*+[0-9]"
_HOST_PATTERN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)"


class CredentialRule(NamedTuple):
    """A kind of credential part. ``role`` is secret, identifier or endpoint.

    ``holds`` tests a match, and ``worth_searching`` is a quick test that any text with one passes.
    """

    role: str
    pattern: str
    holds: Callable[[Column], Column] | None = None
    worth_searching: Callable[[Column], Column] | None = None


def _has_assignment_operator(text: Column) -> Column:
    return text.contains("=") | text.contains(":")


def _looks_random(value: Column) -> Column:
    """Digits and letters of both cases, changing between them more often than names do."""
    runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+"))
    mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return mixed & (3 * runs >= F.length(value))


STRONG_RULES = {
    "assign": CredentialRule(
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}++",
        lambda match: match.rlike(
            rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}"
        ),
        _has_assignment_operator,
    ),
    "access": CredentialRule(
        "identifier", r"AKIA[A-Z0-9]{16,}+", None, lambda text: text.contains("AKIA")
    ),
    "hex": CredentialRule("secret", r"[0-9a-f]{24,}+"),
}
WEAK_RULES = {
    "linked_secret": CredentialRule(
        "secret",
        r"[A-Za-z0-9+/_-]{20,}+={0,2}",
        _looks_random,
        lambda text: text.rlike(_HAS_DIGIT_PATTERN),
    ),
    "linked_password": CredentialRule(
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin){_ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}+""",
        worth_searching=_has_assignment_operator,
    ),
    "linked_identifier": CredentialRule(
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:name)?|login|uid|account|(?:client|app|user|key)_?id){_ASSIGNMENT_PATTERN}"
        r"[a-z0-9_.@-]{3,}+",
    ),
    "linked_endpoint": CredentialRule(
        "endpoint",
        rf"""(?<![A-Za-z0-9.+-])(?:[A-Za-z][A-Za-z0-9+]*+://[^\s"'<>]++"""
        rf"|(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}{_HOST_PATTERN}*+(?!://)(?::[0-9]++)?"
        rf"|{_HOST_PATTERN}++:[0-9]{{2,5}}+)",
    ),
}
_ALL_RULES = STRONG_RULES | WEAK_RULES
_PARAGRAPH_BREAK_RULE = CredentialRule("break", r"\n[\x20\t\r]*+\n\s*+")


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``secrets``: spans with their ``kind``, by start and then in the order of the kinds.

    Parts of one paragraph link if they do not overlap, and either one of them is strong or at most
    ``reach`` characters lie between them. A weak part that a strong one covers is not listed again.
    A null or empty text has no spans, and a long one is searched whole. Every row is answered,
    whatever its ``doc_id`` and however often it repeats; no rows give none. Other columns are
    passed on, but one named ``secrets`` is replaced.
    """
    if reach < 1:
        raise ValueError("the reach is at least one character")
    parts = materialize(_extract_matches_by_paragraph(docs))
    is_strong = F.col("rank") < len(STRONG_RULES)
    reported = parts.where(is_strong).select("key", "start", "rank", "end")
    weak = parts.withColumn("vouched", _has_strong_complement(is_strong)).where(
        ~is_strong
    )
    reported = reported.unionByName(_filter_linked_weak_matches(weak, parts, reach))
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end"))),
        lambda part: F.struct(
            F.lit(list(_ALL_RULES))[part["rank"]].alias("kind"),
            part["start"].alias("start"),
            part["end"].alias("end"),
        ),
    )
    findings = materialize(reported.groupBy("key").agg(spans.alias("secrets")))
    release_materialized(parts)
    return join_findings(docs, findings).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def redact_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``find_secrets``, with each span in ``text`` replaced by a marker. A null text stays null."""
    redacted = replace_spans(F.col("text"), F.col("secrets"), lambda _: F.lit(REDACTED))
    return find_secrets(docs, reach).withColumn("text", redacted)


def _find_rule_matches(text: Column, rank: int, part: CredentialRule) -> Column:
    if part.worth_searching:
        text = F.when(part.worth_searching(text), text).otherwise("")
    spans = find_matches(text, part.pattern)
    if part.holds:
        spans = F.filter(spans, lambda span: part.holds(span["value"]))
    return F.transform(
        spans,
        lambda span: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(part.role).alias("role"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _extract_matches_by_paragraph(docs: DataFrame) -> DataFrame:
    """One row per part of each distinct document, with the number of its paragraph as ``scope``."""
    text = F.col("text")
    always = []
    beside_secret = [_find_rule_matches(text, -1, _PARAGRAPH_BREAK_RULE)]
    for rank, (kind, part) in enumerate(_ALL_RULES.items()):
        needs_no_secret = kind in STRONG_RULES or part.role == "secret"
        (always if needs_no_secret else beside_secret).append(
            _find_rule_matches(text, rank, part)
        )
    found = let(
        F.concat(*always),
        lambda first: F.when(F.size(first) > 0, F.concat(first, *beside_secret)),
    )
    is_break = F.col("role") == _PARAGRAPH_BREAK_RULE.role
    return (
        docs.select("doc_id", text_or_empty(docs).alias("text"))
        .select("doc_id", "text", F.explode(F.array(found)).alias("parts"))
        .where(F.col("parts").isNotNull())
        .transform(lambda hits: hits.select(row_key(hits).alias("key"), "parts"))
        .dropDuplicates(["key"])
        .select("key", F.inline("parts"))
        .withColumn(
            "scope",
            F.count_if(is_break).over(Window.partitionBy("key").orderBy("start")),
        )
        .where(~is_break)
    )


def _has_strong_complement(is_strong: Column) -> Column:
    """Whether a strong part that completes this one lies before or after it in its paragraph."""
    paragraph = Window.partitionBy("key", "scope")
    is_secret = F.col("role") == "secret"

    def lies_apart(wanted: Column) -> Column:
        first_end = F.min(F.when(is_strong & wanted, F.col("end"))).over(paragraph)
        last_start = F.max(F.when(is_strong & wanted, F.col("start"))).over(paragraph)
        return (first_end <= F.col("start")) | (last_start >= F.col("end"))

    return F.when(is_secret, lies_apart(~is_secret)).otherwise(lies_apart(is_secret))


def _filter_linked_weak_matches(
    weak: DataFrame, parts: DataFrame, reach: int
) -> DataFrame:
    """The weak parts that are ``vouched`` for, or have a complement within ``reach``.

    This is an interval join on stretches of ``reach``, in which each part meets itself at least.
    A stretch has room for few parts, so the join grows with the length of a document at most.
    """

    def by_stretch(rows: DataFrame, margin: int, name: str) -> DataFrame:
        first = F.col("start") - margin
        last = F.col("end") + margin
        stretches = F.sequence(
            integer_divide(first, reach), integer_divide(last, reach)
        )
        part = F.struct(*rows.drop("key", "scope").columns).alias(name)
        return rows.select("key", "scope", F.explode(stretches).alias("stretch"), part)

    own, other = F.col("own"), F.col("other")
    gap = F.greatest(other["start"] - own["end"], own["start"] - other["end"])
    completes = gap.between(0, reach) & (
        (own["role"] == "secret") != (other["role"] == "secret")
    )
    covers = (
        (other["rank"] < len(STRONG_RULES))
        & (other["start"] <= own["start"])
        & (other["end"] >= own["end"])
    )
    return (
        by_stretch(weak, reach, "own")
        .join(by_stretch(parts, 0, "other"), ["key", "scope", "stretch"])
        .where(own["vouched"] | completes | covers)
        .groupBy("key", "own")
        .agg(F.bool_or(covers).alias("covered"))
        .where(~F.col("covered"))
        .select("key", "own.start", "own.rank", "own.end")
    )
