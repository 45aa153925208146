"""Column expressions for parsing URLs and HTML pages."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS = r"(?s)://([^/?#]*)(([^?#]*).*)"

# Second-level public suffixes under country-code TLDs, as in example.co.uk.
_SHARED_SECOND_LEVEL = r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"

# Matches comments, whole script/style/nav/footer elements, other tags and entities. An unclosed
# comment or element matches to the end of the page, so that no input is scanned twice.
_BOILERPLATE = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style|nav|footer)(?=[\s>]).*?(?:</\1\s*>|\z)"
    r"|[a-z/!?][^<>]*+>)"
    r"|&#?\w{1,10};"
)
_ROOT_TAG = r"(?i)<html\b([^<>]*)"
_LANGUAGE_ATTRIBUTE = r"""(?i)[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""


def url_host(url: Column | str) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_tail(url: Column | str) -> Column:
    """Extract everything after the host: path, query and fragment."""
    return _url_part(url, 2)


def url_path(url: Column | str) -> Column:
    return _url_part(url, 3)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?$", "")


def registered_domain(hostname: Column) -> Column:
    """Extract the registered domain of a hostname, such as example.com or example.co.uk."""
    has_second_level_suffix = hostname.rlike(_SHARED_SECOND_LEVEL)
    return F.when(
        has_second_level_suffix, F.substring_index(hostname, ".", -3)
    ).otherwise(F.substring_index(hostname, ".", -2))


def page_content(html: Column | str) -> Column:
    """Extract a page's text, replacing markup, entities, navigation and footers with spaces."""
    return F.regexp_replace(html, _BOILERPLATE, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the primary language from the root element's ``lang`` attribute, or null."""
    language = F.regexp_extract(
        F.regexp_extract(html, _ROOT_TAG, 1), _LANGUAGE_ATTRIBUTE, 1
    )
    return F.nullif(F.lower(language), F.lit(""))


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group), F.lit(""))
