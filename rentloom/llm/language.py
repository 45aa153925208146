"""Identify the language of web pages by combining their text, markup and URL.

    P(language | page)  ~  P(text | language) * P(declaration | language) * P(language | host)

The last two factors are estimated from the pages themselves, using each page's text-only
probabilities as soft votes. A declaration is therefore weighted by its observed reliability. A
host's prior comes from its other pages and is smoothed hierarchically: towards the other hosts in
its domain, then towards its top-level domain (TLD), and finally towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.literals import array_literal
from rentloom.llm import web
from rentloom.llm.expressions import bind_once
from rentloom.llm.trigrams import TrigramModel
from rentloom.operators.lookup import Lookup
from rentloom.sources.scratch import materialize

UNDETERMINED = "und"

# Main language of some country-code TLDs. Votes from the pages quickly outweigh these hints.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
    "us": "en",
}

# Prior weight of a declared language or TLD hint, before any votes are counted.
_INITIAL_TRUST = 0.8

_OUTPUT_COLUMNS = (
    "host",
    "declared_language",
    "text_language",
    "language",
    "confidence",
)


def identify_languages(
    pages: DataFrame, model: TrigramModel, smoothing: float = 5.0
) -> DataFrame:
    """Replace each page's ``html`` with its predicted ``language`` and ``confidence``.

    Also adds the ``host`` of its ``url``, its ``declared_language``, and the ``text_language``
    predicted from the text alone. ``smoothing`` is the weight, in pages, of the parent prior.

    Null or empty HTML or URLs are ignored and the remaining signals are used; ``text_language`` is
    null without text. Pages are never truncated. Ties go to the language that sorts first.
    Duplicate rows are each counted and returned. The new columns replace any of the same name. A
    model without languages returns 'und' with null confidence. Empty input gives an empty result.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    log_likelihoods = model.log_likelihoods(web.page_content("html"))
    features = materialize(
        pages.drop(*_OUTPUT_COLUMNS).select(
            F.struct("*").dropFields("html").alias("row"),
            F.nullif(web.host_name(web.url_host("url")), F.lit("")).alias("host"),
            web.declared_language("html").alias("declared_language"),
            log_likelihoods.alias("of_text"),
        )
    )
    has_text = F.exists("of_text", lambda value: value != 0)
    page_votes = features.withColumn(
        "votes", F.when(has_text, _softmax(F.col("of_text")))
    )
    estimator = _LanguageEstimator(model.languages, smoothing, page_votes)
    enriched = estimator.declarations(page_votes).attach(
        estimator.hosts(page_votes).attach(page_votes)
    )

    prior = estimator.smoothed(
        _subtract_votes("host_votes", "votes"),
        F.coalesce("of_domain", estimator.overall),
    )
    context_logits = F.zip_with(
        prior, F.coalesce("odds", estimator.ones), lambda p, odds: F.ln(p * odds)
    )
    posterior = _softmax(
        F.zip_with("of_text", context_logits, lambda text, context: text + context)
    )
    return enriched.withColumn("posterior", posterior).select(
        "row.*",
        "host",
        "declared_language",
        estimator.likeliest("votes").alias("text_language"),
        F.coalesce(estimator.likeliest("posterior"), F.lit(UNDETERMINED)).alias(
            "language"
        ),
        F.array_max("posterior").alias("confidence"),
    )


class _LanguageEstimator:
    """Estimate probabilities from summed ``votes``, as arrays with one entry per language."""

    def __init__(
        self, languages: Sequence[str], smoothing: float, page_votes: DataFrame
    ):
        self._languages = array_literal(languages, "string")
        self._smoothing = smoothing
        sums = (
            F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0))
            for i in range(len(languages))
        )
        self._total = F.array(*sums).cast("array<double>")
        votes = page_votes.agg(self._total).first()[0]
        corpus_prior = [(vote + 1) / (sum(votes) + len(votes)) for vote in votes]
        self.overall = array_literal(corpus_prior, "double")
        self.ones = array_literal([1.0] * len(votes), "double")

    def smoothed(self, votes: Column, prior: Column) -> Column:
        weights = F.zip_with(
            votes, prior, lambda n, p: F.zeroifnull(n) + self._smoothing * p
        )
        return _normalize(weights)

    def likeliest(self, column: str) -> Column:
        position = F.array_position(column, F.array_max(column)).cast("int")
        return F.get(self._languages, position - 1)

    def declarations(self, page_votes: DataFrame) -> Lookup:
        """Build a lookup of ``odds``, proportional to P(declaration | language) by Bayes' rule."""
        declared = F.col("declared_language")
        conditional = self.smoothed(self._total, self._hinted(declared))
        odds = F.zip_with(
            conditional, self.overall, lambda posterior, prior: posterior / prior
        )
        groups = page_votes.filter(declared.isNotNull()).groupBy(declared)
        return Lookup.of(groups.agg(odds.alias("odds")), ["declared_language"])

    def hosts(self, page_votes: DataFrame) -> Lookup:
        """Build a lookup of each host's votes and its smoothed domain prior, ``of_domain``."""
        hosts = materialize(
            page_votes.filter(F.isnotnull("host"))
            .groupBy("host")
            .agg(self._total.alias("votes"))
            .withColumn("domain", web.registered_domain(F.col("host")))
            .withColumn("suffix", F.substring_index("host", ".", -1))
        )
        hints = F.create_map(
            *(F.lit(code) for hint in SUFFIX_LANGUAGES.items() for code in hint)
        )
        suffix_prior = self.smoothed(
            _subtract_votes("suffix_votes", "domain_votes"),
            self._hinted(F.try_element_at(hints, "suffix")),
        )
        domain_prior = self.smoothed(
            _subtract_votes("domain_votes", "votes"), suffix_prior
        )
        enriched = hosts
        for level in ("domain", "suffix"):
            totals = hosts.groupBy(level).agg(self._total.alias(f"{level}_votes"))
            enriched = Lookup.of(totals, [level]).attach(enriched)
        priors = enriched.select("host", "votes", domain_prior).toDF(
            "host", "host_votes", "of_domain"
        )
        return Lookup.of(priors, ["host"])

    def _hinted(self, language: Column) -> Column:
        """Return the corpus prior, weighted towards ``language`` if the model supports it."""

        def hinted_weight(name: Column, prior: Column) -> Column:
            return (
                F.when(name == language, _INITIAL_TRUST).otherwise(0.0)
                + prior * corpus_weight
            )

        corpus_weight = 1 - _INITIAL_TRUST
        return _normalize(F.zip_with(self._languages, self.overall, hinted_weight))


def _subtract_votes(total_column: str, excluded_column: str) -> Column:
    """Subtract votes element-wise to avoid double counting. Null is treated as no votes."""
    operands = (
        F.coalesce(name, F.array().cast("array<double>"))
        for name in (total_column, excluded_column)
    )
    return F.zip_with(
        *operands,
        lambda total, excluded: F.greatest(total - F.zeroifnull(excluded), F.lit(0.0)),
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return bind_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        max_logit = F.array_max(values)
        return bind_once(
            max_logit,
            lambda shift: F.transform(values, lambda value: F.exp(value - shift)),
        )

    return _normalize(bind_once(logits, shifted_exp))
