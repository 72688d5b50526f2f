"""Language identification that combines text, markup and URL evidence using Bayes' rule.

    posterior = p(text | language) * p(declared language | language) * p(language | host)

The last two factors are estimated from the input by summing the text-only posteriors (votes). A
host's prior is smoothed towards its site's, the site's towards its domain suffix's, and the
suffix's towards the corpus prior. Each level excludes the rows of the level below, so no text is
counted twice. The text likelihood dominates for long texts; short texts rely on the other factors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.frames import (
    row_key,
    limit_arrow_batch_bytes,
    text_or_empty,
    anti_join_findings,
)
from routeloom.llm.letter_models import UNDETERMINED, CharTrigramModels
from routeloom.llm.spans import let
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import materialize

# Pseudo-count: the weight, in rows, that each estimate gives to its parent-level prior.
SMOOTHING_ROWS = 5.0

# Prior probability that the markup declares the correct language.
DECLARED_ACCURACY_PRIOR = 0.9

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?+(?:[^/?#@]*+@)?([^/?#:]*+)"
_SITE_PATTERN = (
    r"(?:^|\.)([^.]++(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]++)?)$"
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])"""


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments, scripts, styles and character references from HTML."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the language code in ``<html lang=...>`` without its region, or null if absent."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def identify_languages(
    docs: DataFrame,
    models: CharTrigramModels,
    address: Column | None = None,
    declared: Column | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence``, ``text_language`` and ``accepted`` per row.

    ``address`` is a URL or source name, and ``declared`` is a language code; nulls in either add no
    evidence. ``text_language`` is the text-only prediction. A row is accepted if it has letters and
    its language is in ``wanted`` (by default any but ``und``) with at least ``min_confidence``.

    Null or empty texts are classified from the remaining evidence and are never accepted. Long
    texts are not truncated. Ties are broken by language name. Every row is returned and counted,
    including duplicates and regardless of ``doc_id``. Empty input gives empty output. Other
    columns are ignored.
    """
    predictions = _predict_languages(
        docs, models, _key(docs, address, declared), wanted, min_confidence
    )
    return predictions.select(
        "key.doc_id", "language", "confidence", "text_language", "accepted"
    )


def filter_by_language(
    docs: DataFrame,
    models: CharTrigramModels,
    address: Column | None = None,
    declared: Column | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the rows accepted by ``identify_languages``, keeping all input columns."""
    key = _key(docs, address, declared)
    predictions = _predict_languages(docs, models, key, wanted, min_confidence)
    rejected = materialize(predictions.where(~F.col("accepted")).select("key"))
    return anti_join_findings(docs, rejected, key)


def _key(docs: DataFrame, address: Column | None, declared: Column | None) -> Column:
    """Build a join key covering every field that a row's prediction depends on."""
    host = F.regexp_extract(F.lower(F.lit(address).cast("string")), _HOST_PATTERN, 1)
    return (
        row_key(docs)
        .withField("host", F.nullif(host, F.lit("")))
        .withField("declared", F.lit(declared).cast("string"))
    )


def _predict_languages(
    docs: DataFrame,
    models: CharTrigramModels,
    key: Column,
    wanted: Sequence[str] | None,
    min_confidence: float,
) -> DataFrame:
    languages = models.languages
    corpus_prior = F.lit(models.priors)
    declared = F.col("key.declared")
    declared_label = F.when(declared.isin(languages), declared).when(
        declared.isNotNull(), UNDETERMINED
    )
    text_posterior = _compute_posterior(F.col("log_likelihoods"), corpus_prior)
    votes = F.when(F.col("has_letters"), text_posterior).otherwise(
        F.lit([0.0] * len(languages))
    )
    scored = models.score(
        docs.select(key.alias("key"), text_or_empty(docs).alias("text"))
    )
    with limit_arrow_batch_bytes(docs.sparkSession):
        scored = materialize(
            scored.withColumns(
                {"host": F.col("key.host"), "declared": declared_label, "votes": votes}
            )
        )
    host_priors = materialize(_compute_host_priors(scored, models))
    prior = _smooth_votes(F.col("host_votes"), F.col("votes"), F.col("site_prior"))
    prior = F.coalesce(prior, corpus_prior)
    prior_with_markup = F.zip_with(prior, "declared_given", lambda a, b: a * b)
    posterior = _compute_posterior(
        F.col("log_likelihoods"), F.coalesce(prior_with_markup, prior)
    )

    def argmax_language(probs_column: str) -> Column:
        position = F.array_position(probs_column, F.array_max(probs_column))
        return F.element_at(F.lit(languages), position.cast("int"))

    language = F.col("language")
    confidence = F.col("confidence")
    is_wanted = language != UNDETERMINED if wanted is None else language.isin(*wanted)
    return (
        salted_join(scored, host_priors, "host", "left")
        # Safe to broadcast: one row per language.
        .join(
            F.broadcast(_compute_declaration_rates(scored, languages)),
            "declared",
            "left",
        )
        .withColumn("posterior", F.explode(F.array(posterior)))
        .withColumns(
            {
                "language": argmax_language("posterior"),
                "confidence": F.array_max("posterior"),
                "text_language": F.when(F.col("has_letters"), argmax_language("votes")),
            }
        )
        .fillna({"text_language": UNDETERMINED})
        .withColumn(
            "accepted",
            F.col("has_letters") & is_wanted & (confidence >= min_confidence),
        )
    )


def _compute_host_priors(scored: DataFrame, models: CharTrigramModels) -> DataFrame:
    """Return ``host_votes`` per ``host``, and a ``site_prior`` that excludes the host's own votes."""

    def sum_votes(df: DataFrame, level: str, votes_column: str) -> DataFrame:
        sums = _elementwise_sum(votes_column, len(models.languages)).alias(
            f"{level}_votes"
        )
        return df.where(F.col(level).isNotNull()).groupBy(level).agg(sums)

    hosts = sum_votes(scored, "host", "votes").withColumn(
        "site", F.regexp_extract("host", _SITE_PATTERN, 1)
    )
    hosts = materialize(hosts)
    suffix = F.regexp_extract("site", r"\.([^.]++)$", 1)
    sites = materialize(
        sum_votes(hosts, "site", "host_votes").withColumn("suffix", suffix)
    )
    suffixes = materialize(sum_votes(sites, "suffix", "site_votes"))
    suffix_prior = _smooth_votes(
        F.col("suffix_votes"), F.col("site_votes"), F.lit(models.priors)
    )
    site_prior = _smooth_votes(F.col("site_votes"), F.col("host_votes"), suffix_prior)
    joined = salted_join(hosts, salted_join(sites, suffixes, "suffix"), "site")
    return joined.select("host", "host_votes", site_prior.alias("site_prior"))


def _compute_declaration_rates(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Estimate ``declared_given``, p(declared | true language), for each ``declared`` language."""
    with_declaration = scored.where(F.col("declared").isNotNull())
    sums = _elementwise_sum("votes", len(languages)).alias("votes")
    totals = with_declaration.agg(sums).scalar()
    error_prior = (1 - DECLARED_ACCURACY_PRIOR) / max(len(languages) - 1, 1)

    def smoothed_rate(language: Column, index: Column) -> Column:
        prior_rate = F.when(
            language == F.col("declared"), DECLARED_ACCURACY_PRIOR
        ).otherwise(error_prior)
        smoothed_count = F.get("votes", index) + SMOOTHING_ROWS * prior_rate
        return smoothed_count / (F.get("totals", index) + SMOOTHING_ROWS)

    counts = with_declaration.groupBy("declared").agg(sums).withColumn("totals", totals)
    return counts.select(
        "declared", F.transform(F.lit(languages), smoothed_rate).alias("declared_given")
    )


def _elementwise_sum(array_column: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(array_column)[i]) for i in range(length)))


def _smooth_votes(votes: Column, excluded_votes: Column, prior: Column) -> Column:
    other_votes = F.zip_with(
        votes, excluded_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(other_votes, prior, lambda count, p: count + SMOOTHING_ROWS * p)
    )


def _compute_posterior(log_likelihoods: Column, prior: Column) -> Column:
    def stable_exp(logs: Column) -> Column:
        return let(
            F.array_max(logs),
            lambda max_log: F.transform(logs, lambda x: F.exp(x - max_log)),
        )

    log_joint = F.zip_with(
        log_likelihoods, prior, lambda log_likelihood, p: log_likelihood + F.log(p)
    )
    return _normalise(let(log_joint, stable_exp))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda divisor: F.transform(values, lambda weight: weight / divisor)
        )

    return let(weights, divide_by_sum)
