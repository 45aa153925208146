"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), later AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM later)
    USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

URL_VERDICTS = r"""
WITH site_rules(site, section, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '(?s)://[^/?#]*(.*)', 1) AS tail
    FROM pages
)
SELECT page_id, host, path, site || section AS rule,
    CASE
        WHEN verdict IS NOT NULL THEN verdict
        WHEN contains('.' || host, '.ads.') OR ends_with(host || tail, '.exe') THEN 'block'
        WHEN regexp_matches(
            '.' || host || tail,
            '(?s)([^A-Za-z0-9](casino|poker|free-bets|porn|xxx)|/click[^A-Za-z0-9].*affiliate)'
                || '([^A-Za-z0-9]|$)'
        ) THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM addresses
LEFT JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""
