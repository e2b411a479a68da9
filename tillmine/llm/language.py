"""Identify a page's language from its text, its declared language and a URL-based prior.

    posterior  ~  P(text | language) ^ weight  x  P(declared | language)  x  P(language | address)

The text likelihood dominates for long texts; markup and address matter for short or mixed ones.
The address prior is smoothed hierarchically over corpus, suffix, domain and host: each level sums
the text-based predictions of its other pages, and backs off to its parent when data is sparse.

An extra class covers all languages unknown to the model. Markup and suffixes that indicate such a
language count as evidence for this class, and supply the language code if it is predicted.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.llm.documents import broadcast_model, let, apply_text_udf
from tillmine.llm.language_model import LanguageModel, language_code
from tillmine.llm.web import (
    extract_host_parts,
    extract_declared_language,
    extract_visible_text,
)
from tillmine.runtime.sizing import lookup_join, measure
from tillmine.runtime.workspace import scratch_table

UNDETERMINED = "und"
# Country-code TLDs with one clearly dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "vi": ("vn",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for combining text, markup and address evidence.

    `text_weight` tempers the likelihood, since overlapping trigrams are far from independent.
    `smoothing` is the pseudo-count, in pages, given to the parent level's prior. `country_share` is
    the prior mass reserved for a country suffix's language before any of its pages are observed.
    Markup accuracy is estimated from the corpus and capped at `max_markup_trust`. `other_share` is
    the minimum share of the corpus prior reserved for unknown languages.
    """

    text_weight: float = 0.2
    smoothing: float = 5.0
    country_share: float = 0.8
    max_markup_trust: float = 0.95
    other_share: float = 0.1


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    weights: EvidenceWeights = EvidenceWeights(),
    *,
    id_column: str = "page_id",
    address_column: str = "url",
    content_column: str = "html",
    is_markup: bool = True,
) -> DataFrame:
    """Predict each row's language as `(id, lang, confidence, text_lang, declared_lang, host)`.

    `confidence` is the posterior of `lang`, and `text_lang` is the text-only prediction. For plain
    documents pass `is_markup=False`; any name, such as the source, can serve as the address. A
    language unknown to the model is reported as `und` unless the markup or suffix identifies it.

    Missing evidence is ignored: a null or empty text is classified by markup and address alone. If
    all three are missing, or the model has no languages, `lang` is `und` with confidence 0. Ties go
    to the first language in sorted order. Long pages are not truncated. Rows with null or duplicate
    ids are each counted and returned. Empty input gives an empty result.
    """
    languages = (*model.languages, UNDETERMINED)
    model_broadcast = broadcast_model(rows.sparkSession, model)

    def score_text(content: str) -> list[float] | None:
        text = extract_visible_text(content) if is_markup else content
        scores = model_broadcast.value.log_likelihoods(text, weights.text_weight)
        return None if scores is None else scores.tolist()

    declared = extract_declared_language(content_column) if is_markup else F.lit(None)
    evidence = scratch_table(
        rows.select(
            F.col(id_column).alias("id"),
            extract_host_parts(address_column).alias("site"),
            language_code(declared).alias("declared_lang"),
            apply_text_udf(score_text, "array<double>", content_column).alias("text"),
        )
    )
    code = F.col("declared_lang")
    iso_codes = rows.sparkSession._jvm.java.util.Locale.getISOLanguages()
    markup_class = F.when(code.isin(*model.languages), code).when(
        code.isin(*iso_codes), UNDETERMINED
    )
    evidence = evidence.withColumns(
        {"vote": _softmax(F.col("text")), "claim": markup_class}
    )

    sites = _site_evidence(evidence, languages, weights)
    return _predict_language(lookup_join(evidence, sites, ["site"]), languages, weights)


def _site_evidence(
    evidence: DataFrame, languages: tuple[str, ...], weights: EvidenceWeights
) -> DataFrame:
    """Return each host's votes and parent-level prior as `(site, host_votes, inherited, trust)`."""

    def sum_votes(column: str) -> Column:
        return F.array(
            *(F.zeroifnull(F.sum(F.col(column)[i])) for i in range(len(languages)))
        )

    declared_position = F.array_position(F.lit(list(languages)), F.col("claim")).cast(
        "int"
    )
    agreement = F.get("vote", declared_position - 1)
    hosts = measure(
        evidence.groupBy("site").agg(
            sum_votes("vote").alias("host_votes"),
            F.sum(agreement).alias("n_true"),
            F.count(agreement).alias("n_declared"),
        )
    ).frame
    votes, n_true, n_declared = hosts.agg(
        sum_votes("host_votes"),
        F.zeroifnull(F.sum("n_true")),
        F.zeroifnull(F.sum("n_declared")),
    ).first()
    counts = [n + 1 for n in votes[:-1]] + votes[-1:]
    corpus_prior = [(1 - weights.other_share) * n / max(sum(counts), 1) for n in counts]
    corpus_prior[-1] = 1 - sum(corpus_prior[:-1])
    accuracy = (n_true + weights.smoothing * weights.max_markup_trust) / (
        n_declared + weights.smoothing
    )

    join_keys = {"suffix": F.struct("site.suffix"), "domain": F.struct("site.domain")}
    keyed = joined = hosts.withColumns(join_keys)
    for level in join_keys:
        level_votes = keyed.groupBy(level).agg(
            sum_votes("host_votes").alias(f"{level}_votes")
        )
        joined = lookup_join(joined, level_votes, [level])
    country_prior = _country_prior(
        F.col("site.suffix"), languages, corpus_prior, weights.country_share
    )
    suffix_prior = _smooth_votes(
        F.col("suffix_votes"), F.col("domain_votes"), country_prior, weights
    )
    domain_prior = _smooth_votes(
        F.col("domain_votes"), F.col("host_votes"), suffix_prior, weights
    )
    return joined.select(
        "site",
        "host_votes",
        F.when(F.col("site.host").isNull(), F.lit(corpus_prior))
        .otherwise(domain_prior)
        .alias("inherited"),
        F.lit(min(accuracy, weights.max_markup_trust)).alias("trust"),
    )


def _country_prior(
    suffix: Column, languages: tuple[str, ...], corpus_prior: list[float], share: float
) -> Column:
    prior = F.lit(corpus_prior)
    suffixes_by_lang = defaultdict(list)
    for lang, countries in COUNTRY_SUFFIXES.items():
        suffixes_by_lang[lang if lang in languages else UNDETERMINED] += countries
    for dominant, countries in suffixes_by_lang.items():
        mixture = [
            (1 - share) * p + share * (lang == dominant)
            for lang, p in zip(languages, corpus_prior)
        ]
        prior = F.when(suffix.isin(countries), F.lit(mixture)).otherwise(prior)
    return prior


def _smooth_votes(
    votes: Column, child_votes: Column, prior: Column, weights: EvidenceWeights
) -> Column:
    """Return a level's Dirichlet mean, excluding `child_votes` to avoid double counting."""
    others = F.zip_with(
        votes, child_votes, lambda n, n_child: F.greatest(n - n_child, F.lit(0.0))
    )
    counts = F.zip_with(
        F.coalesce(others, votes), prior, lambda n, p: n + weights.smoothing * p
    )
    return _normalize(counts)


def _predict_language(
    rows: DataFrame, languages: tuple[str, ...], weights: EvidenceWeights
) -> DataFrame:
    codes = F.lit(list(languages))
    has_host = F.col("site.host").isNotNull()
    declared = F.col("claim")
    host_prior = _smooth_votes(
        F.col("host_votes"), F.col("vote"), F.col("inherited"), weights
    )
    prior = F.when(has_host, host_prior).otherwise(F.col("inherited"))

    def log_posterior(prior_prob: Column, i: Column) -> Column:
        error_prob = (1 - F.col("trust")) / max(len(languages) - 1, 1)
        markup_prob = F.when(declared == codes[i], F.col("trust")).otherwise(error_prob)
        return F.log(prior_prob) + F.log(markup_prob) + F.zeroifnull(F.get("text", i))

    def argmax(column: str) -> Column:
        return F.get(
            codes, F.array_position(column, F.array_max(column)).cast("int") - 1
        )

    has_evidence = (
        F.col("text").isNotNull() | has_host | F.array_contains(codes, declared)
    )
    posterior = _softmax(F.transform(prior, log_posterior))
    suffix_langs = (
        F.when(F.col("site.suffix").isin(*countries), code)
        for code, countries in COUNTRY_SUFFIXES.items()
        if code not in languages
    )
    fallback = F.coalesce(
        F.when(declared == UNDETERMINED, F.col("declared_lang")), *suffix_langs
    )
    lang = F.when(argmax("posterior") == UNDETERMINED, fallback).otherwise(
        argmax("posterior")
    )
    scored = rows.withColumn(
        "posterior", F.when(has_evidence & (len(languages) > 1), posterior)
    )
    return scored.select(
        "id",
        F.coalesce(lang, F.lit(UNDETERMINED)).alias("lang"),
        F.zeroifnull(F.array_max("posterior")).alias("confidence"),
        F.coalesce(argmax("text"), F.lit(UNDETERMINED)).alias("text_lang"),
        "declared_lang",
        "site.host",
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda v_max: F.transform(values, lambda v: F.exp(v - v_max)),
        )

    return _normalize(let(logits, shifted_exp))
