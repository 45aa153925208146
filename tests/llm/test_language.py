"""Language identification tests. The generated pages and their two languages are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.llm import jobs, web
from rentloom.llm.language import identify_languages
from rentloom.llm.trigrams import TrigramModel
from rentloom.sources.tables import create_small_df
from tests.helpers import evaluate
from tests.llm.corpora import generate_text, collect_tuples, with_clashing_columns

LETTERS = {"de": "abcdü", "fr": "klmné"}
LABELLED_SCHEMA = "lang string, text string"


def make_html_page(
    language: str | None, declared_lang: str = "", n_words: int = 30
) -> str:
    text = (
        generate_text(random.Random(1), n_words, LETTERS[language])
        if language
        else "12 34"
    )
    return f'<html lang="{declared_lang}"><body><p>{text}</p></body></html>'


def pages(spark, rows):
    df = create_small_df(spark, rows, "case string, url string, html string")
    return with_clashing_columns(df).repartition(3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(random.Random(0), 2000, alphabet))
        for lang, alphabet in LETTERS.items()
    ]
    return TrigramModel.fit(
        create_small_df(spark, [*rows, (None, "abc"), ("de", None)], LABELLED_SCHEMA)
    )


def test_falls_back_to_strongest_available_signal(spark, model):
    background_rows = [("de", "http://a.shop.com/", make_html_page("de", "de"))] * 30
    background_rows += [("fr", "http://b.shop.com/", make_html_page("fr", "fr"))] * 10
    background_rows += [("fr", "http://a.paper.com/", make_html_page("fr", "xx"))] * 10
    case_rows = [
        (
            "fr by text",
            "http://a.shop.com/",
            make_html_page("fr", "de", n_words=50_000),
        ),
        ("fr by host", "http://me@B.Shop.com:8080/", make_html_page(None)),
        ("fr by domain", "http://new.paper.com/", make_html_page(None)),
        ("fr by suffix", "http://new.fr/", ""),
        ("fr by markup", None, make_html_page(None, "FR-ca")),
        ("fr by what this markup has meant", "no address", make_html_page(None, "xx")),
        ("de by the corpus", None, None),
    ]
    result = identify_languages(pages(spark, background_rows + case_rows), model)
    actual = collect_tuples(
        result, "case", "language", "text_language", "confidence", "votes"
    )
    assert len(actual) == len(background_rows + case_rows)
    for case, language, text_language, confidence, passthrough_value in actual:
        assert (language, passthrough_value) == (case[:2], "mine"), case
        assert 0.5 < confidence <= 1
        assert text_language == (
            language if case in ("de", "fr", "fr by text") else None
        )


def test_posterior_matches_per_page_reference(spark, model):
    rng = random.Random(4)
    hosts = [
        None,
        *(f"{n}.{site}" for n in "ab" for site in ("x.com", "y.com", "x.fr", "y.fr")),
    ]
    choices = hosts, ["de", "fr", "xx", ""], ["de", "fr", "fr", None]
    samples = [tuple(map(rng.choice, choices)) for _ in range(80)]
    html_pages = [
        make_html_page(language, declared_lang, n_words=1)
        for _, declared_lang, language in samples
    ]
    log_likelihoods = np.array(
        evaluate(
            spark, lambda h: model.log_likelihoods(web.page_content(h)), html_pages
        )
    )

    def normalize(weights):
        return weights / weights.sum()

    votes = np.array(
        [normalize(np.exp(scores)) * scores.any() for scores in log_likelihoods]
    )
    corpus_prior = normalize(votes.sum(axis=0) + 1)

    def get_hint_prior(lang_code):
        return normalize(
            0.8 * (np.array(model.languages) == lang_code) + 0.2 * corpus_prior
        )

    def smooth_votes(mask, backoff_prior):
        return normalize(votes[mask].sum(axis=0) + 5 * backoff_prior)

    def match_hosts(host_suffix):
        return np.array(
            [f".{host}".endswith(f".{host_suffix}") for host, _, _ in samples]
        )

    expected = {}
    for i, (host, declared_lang, _) in enumerate(samples):
        prior, markup_ratio = corpus_prior, 1
        if host:
            domain, suffix = host[2:], host[4:]
            prior = smooth_votes(
                match_hosts(suffix) & ~match_hosts(domain), get_hint_prior(suffix)
            )
            prior = smooth_votes(match_hosts(domain) & ~match_hosts(host), prior)
            prior = smooth_votes(
                match_hosts(host) & (np.arange(len(samples)) != i), prior
            )
        if declared_lang:
            markup_ratio = (
                smooth_votes(
                    [sample[1] == declared_lang for sample in samples],
                    get_hint_prior(declared_lang),
                )
                / corpus_prior
            )
        posterior = normalize(np.exp(log_likelihoods[i]) * prior * markup_ratio)
        expected[str(i)] = model.languages[posterior.argmax()], pytest.approx(
            posterior.max()
        )

    rows = [
        (str(i), host and f"http://{host}/", html_pages[i])
        for i, (host, *_) in enumerate(samples)
    ]
    actual = collect_tuples(
        identify_languages(pages(spark, rows), model), "case", "language", "confidence"
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_prior_excludes_current_page_and_ties_resolve_to_first_language(spark, model):
    result = identify_languages(
        pages(spark, [("alone", "http://a.com/", make_html_page(None))]), model
    )
    assert collect_tuples(result, "language", "confidence") == [("de", 0.5)]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(pages(spark, []), model).collect() == []
    empty_model = TrigramModel.fit(create_small_df(spark, [], LABELLED_SCHEMA))
    result = identify_languages(
        pages(spark, [("any", "http://a.de/", make_html_page("de"))]), empty_model
    )
    assert collect_tuples(result, "language", "confidence") == [("und", None)]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        TrigramModel.fit(
            create_small_df(spark, [("a", ""), ("b", "")], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_page_content_strips_scripts_and_boilerplate(spark):
    html = '<script>a="</p>"</script><nav><a>menu</a></nav><!-- c --><p>1 < 2&amp;<b>so<style>x'
    assert evaluate(spark, web.page_content, [html])[0].split() == ["1", "<", "2", "so"]


def test_identifies_language_of_held_out_documents_from_text(spark):
    docs = jobs.read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"
    )
    is_held_out = F.col("doc_id") % 2 == 0
    held_out_df = docs.filter(is_held_out).select(
        "lang",
        F.concat(F.lit("http://"), "source").alias("url"),
        F.col("text").alias("html"),
    )
    result = identify_languages(
        held_out_df, TrigramModel.fit(docs.filter(~is_held_out))
    )
    is_correct = [
        label == predicted
        for label, predicted in collect_tuples(result, "lang", "language")
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_job_predictions_match_language_in_url_path(spark, market_dir):
    predictions = collect_tuples(
        jobs.page_languages(spark, market_dir), "url", "language"
    )
    assert (
        sum(f"/{language}/" in url for url, language in predictions)
        >= 0.95 * len(predictions)
        > 0
    )
