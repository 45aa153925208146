"""Allow or block URLs using any number of pattern rules.

Patterns are matched against the URL from the host onwards. They are literal, except that ``*``
matches any sequence of characters and ``^`` matches a non-alphanumeric character or either end. A
leading ``||`` anchors the pattern to the start of the host or of one of its labels, and a trailing
``|`` anchors it to the end.

A token is a maximal run of letters and digits. A URL can only match a pattern if it contains all of
the pattern's complete tokens, so each rule is indexed by the token that occurs in the fewest URLs.
URLs are joined to candidate rules on token, and only those rules' regexes are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.web import url_host, url_path, url_tail
from rentloom.operators.lookup import Lookup, salted_left_join
from rentloom.sources.scratch import materialize

RULE_SCHEMA = "pattern string, verdict string, priority int"
ALLOW, BLOCK = "allow", "block"

_TOKEN = "[A-Za-z0-9]+"

# Excludes runs next to a wildcard or either end of the pattern, which may be partial URL tokens.
_WHOLE_TOKEN = "(?<=[^*A-Za-z0-9])[A-Za-z0-9]++(?=[^*A-Za-z0-9])"

# Added to every URL's tokens, and used as the index key for rules with no complete token.
_UNIVERSAL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``pattern`` and its ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. Matches are ranked by highest priority, then longest pattern,
    then allow over block, then pattern sort order. If no rule matches, ``pattern`` is null and the
    verdict is ``default``. Only the host is matched case-insensitively.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated, and
    duplicates get the same verdict. Rules with a null verdict, or a null or empty pattern, are
    ignored; a null priority is treated as 0. The new columns replace any of the same name. Empty
    ``pages`` produces an empty result, and empty ``rules`` gives every page the default verdict.
    """
    address = F.concat(F.lit("."), url_host("url"), url_tail("url")).alias("address")
    url_tokens = F.array_distinct(F.regexp_extract_all("address", F.lit(_TOKEN), 0))
    addresses = materialize(pages.select(address).distinct())
    tokens = addresses.withColumn(
        "token", F.explode(F.array_append(url_tokens, _UNIVERSAL_TOKEN))
    )
    candidates = index_rules(rules, tokens.groupBy("token").count()).attach(tokens)
    # Sort by regex: unlike regexp_like, regexp_instr only recompiles when it changes between rows.
    by_regex = materialize(
        candidates.filter(F.isnotnull("regex")).sortWithinPartitions("regex")
    )
    precedence = F.struct(
        -F.col("priority"), -F.length("pattern"), "verdict", "pattern"
    )
    best_matches = (
        by_regex.filter(F.regexp_instr("address", "regex", 0) > 0)
        .groupBy("address")
        .agg(F.min(precedence).alias("winner"))
        .select("address", "winner.pattern", "winner.verdict")
    )

    base_pages = pages.drop("host", "path", "pattern", "verdict")
    keyed_pages = base_pages.select(F.struct("*").alias("row"), address)
    return salted_left_join(keyed_pages, best_matches, ["address"]).select(
        "row.*",
        url_host("row.url").alias("host"),
        url_path("row.url").alias("path"),
        "pattern",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> Lookup:
    """Build a lookup of rules and their ``regex``, keyed by each rule's least frequent ``token``."""
    priority = F.coalesce(F.col("priority").cast("long"), F.lit(0)).alias("priority")
    valid_rules = (
        rules.select("pattern", "verdict", priority)
        .dropna()
        .filter(F.col("pattern") != "")
    )
    whole_tokens = F.regexp_extract_all("pattern", F.lit(_WHOLE_TOKEN), 0)
    rule_tokens = valid_rules.withColumn("token", F.explode_outer(whole_tokens))
    rule_tokens = rule_tokens.fillna(_UNIVERSAL_TOKEN, "token")
    counts = token_counts.join(rule_tokens.select("token").distinct(), "token")
    rarest = F.min(
        F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    ).token
    by_rule = (
        Lookup.of(counts, ["token"]).attach(rule_tokens).groupBy(*valid_rules.columns)
    )
    return Lookup.of(
        by_rule.agg(rarest.alias("token")).withColumn("regex", _pattern_to_regex()),
        ["token"],
    )


def _pattern_to_regex() -> Column:
    """Convert ``pattern`` to a regex that matches against the dot-prefixed ``address`` column.

    Each segment between wildcards is an atomic group that commits to its first match, which
    prevents catastrophic backtracking in patterns with many wildcards.
    """
    pattern = F.col("pattern")
    unanchored = F.regexp_replace(pattern, r"\A\|\|", "")
    body = F.regexp_replace(unanchored, r"\|\z", "")
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(body, F.lit("*"), F.lit(")(?>.*?"))
    body = F.replace(body, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\z)"))
    prefix = F.when(pattern.startswith("||"), r"[^/?#]*?\.").otherwise(".*?")
    suffix = F.when(unanchored.endswith("|"), r"\z").otherwise("")
    return F.concat(F.lit(r"(?s)\A(?>"), prefix, body, suffix, F.lit(")"))
