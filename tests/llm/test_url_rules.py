"""Tests for URL filtering rules. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentloom.limits import BROADCAST_BYTES
from rentloom.llm import jobs, jobs_sql
from rentloom.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from rentloom.sources.tables import create_small_df
from tests.helpers import assert_same_rows, get_physical_plan, read_rows, settings
from tests.llm.corpora import sort_rows, collect_tuples, with_clashing_columns

# Maps each URL to its expected (host, path, site rule, verdict).
URL_CASES = {
    "https://A.Example.ORG/es/1?x": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://casino.org/": ("casino.org", "/", "org/", "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "ftp://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "http://É.net/a.com/de/?u=http://b.com/de/": ("É.net", "/a.com/de/", None, "allow"),
    "http://casino-win.example.com/en/1": (
        "casino-win.example.com",
        "/en/1",
        None,
        "block",
    ),
    "http://occasinos.net/": ("occasinos.net", "/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    df = create_small_df(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )
    return with_clashing_columns(df).repartition(3)


def matches_pattern(pattern: str, url: str) -> bool:
    host, suffix = re.search(r"://([^/?#]*)(.*)", url).groups()
    wildcards = {"*": ".*", "^": "([^A-Za-z0-9]|$)"}
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(wildcards.get(char, re.escape(char)) for char in body)
    regex = (
        r"^[^/?#]*\." * pattern.startswith("||") + regex + "$" * pattern.endswith("|")
    )
    return bool(re.search(regex, f".{host.lower()}{suffix}"))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_indexed_rule_lookup_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)
    tokens = ["ad", "ads", "x", "X", "7", ".", "/", "/", "?", "-", "(", "\\", "$"]
    urls = [
        "http://" + "".join(rng.choices(tokens, k=rng.randint(0, 12)))
        for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["", "||"])
            + "".join(rng.choices([*tokens, "*", "^", "^"], k=rng.randint(3, 6)))
            + rng.choice(["", "", "|"]),
            rng.choice(["allow", "block"]),
            rng.choice([None, 0, 1]),
        )
        for _ in range(300)
    ]

    def get_expected_row(url):
        matches = [
            (-(priority or 0), -len(p), verdict, p)
            for p, verdict, priority in rules
            if matches_pattern(p, url)
        ]
        return url, *min(matches, default=(0, 0, "unlisted", None))[2:], "mine"

    invalid_rules = [(None, "block", 9), ("", "block", 9), ("*", None, 9)]
    rules_df = create_small_df(spark, rules + rules[:9] + invalid_rules, RULE_SCHEMA)
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        result_df = apply_url_rules(pages(spark, urls), rules_df, default="unlisted")
        assert collect_tuples(
            result_df, "url", "verdict", "pattern", "token"
        ) == sort_rows(map(get_expected_row, urls))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_by_pattern = {
        "||shop.com/buy^": "buy",
        "||shop.com/buy": "shop",
        "^new^com^": "new",
        "a*b": "",
    }
    rules_df = create_small_df(
        spark, [(pattern, "block", 0) for pattern in token_by_pattern], RULE_SCHEMA
    )
    counts_df = create_small_df(
        spark, [("com", 90), ("shop", 9), ("buy", 2)], "token string, count long"
    )
    assert (
        dict(collect_tuples(index_rules(rules_df, counts_df).rows, "pattern", "token"))
        == token_by_pattern
    )


def test_many_wildcards_on_very_long_url(spark):
    rules_df = create_small_df(spark, [("/a*a*a*a*a*b|", "block", 0)], RULE_SCHEMA)
    urls = [f"http://host/{'a' * 300_000}{last_char}" for last_char in "bc"]
    assert collect_tuples(
        apply_url_rules(pages(spark, urls), rules_df), "url", "verdict"
    ) == [
        (urls[0], "block"),
        (urls[1], "allow"),
    ]


@pytest.mark.parametrize(
    ("urls", "rules"), [([], [("a", "block", 0)]), (["http://a/"], [])]
)
def test_empty_pages_or_rules(spark, urls, rules):
    result_df = apply_url_rules(
        pages(spark, urls), create_small_df(spark, rules, RULE_SCHEMA)
    )
    assert collect_tuples(result_df, "verdict") == [("allow",)] * len(urls)


def test_url_verdicts_job_applies_site_rules(spark, market_dir, tmp_path):
    urls = [*URL_CASES, *(page["url"] for page in read_rows(market_dir, "pages"))]
    pages_table = pa.table({"page_id": range(len(urls)), "url": urls})
    pq.write_table(pages_table, tmp_path / "pages.parquet")
    result = jobs.url_verdicts(spark, str(tmp_path)).toArrow().sort_by("page_id")
    case_rows = result.drop_columns("page_id").to_pylist()[: len(URL_CASES)]
    assert [tuple(row.values()) for row in case_rows] == list(URL_CASES.values())
    with duckdb.connect() as conn:
        conn.register("pages", pages_table)
        assert_same_rows(result, conn.sql(jobs_sql.URL_VERDICTS).to_arrow_table())
