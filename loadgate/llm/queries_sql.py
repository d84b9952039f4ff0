"""DuckDB reference SQL for the exact corpus queries, using string comparisons where the operators use indexes."""

from __future__ import annotations

import string

_BASE32_DIGITS = f"{string.ascii_uppercase}234567"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _extract_words_sql(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_ascii_lower_sql('text')}, '{pattern}'), [])"


def _ngrams_sql(width: str) -> str:
    """Build a SQL expression listing the n-grams of length ``width`` in a row's ``words``, in order."""
    return f"[array_to_string(words[n : n + {width} - 1], ' ') FOR n IN range(1, len(words) - {width} + 2)]"


_ALPHANUMERIC_WORDS = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_DELIMITED_WORDS = _extract_words_sql(r"[^\x20\x09-\x0D]+")

URL_VERDICTS = f"""
    WITH rules(domain, prefix, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
               ('org', '/fr/', 'allow')
    ), addresses AS (
        SELECT page_id, coalesce(regexp_extract({_ascii_lower_sql("url")}, '://([^/?#]*)', 1), '') AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain) DESC, length(prefix) DESC) = 1
"""

ARCHIVE_RECORDS = f"""
    WITH payloads AS (
        SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
               max(page_id) OVER (PARTITION BY payload) AS response
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
    SELECT page_id, payload_bytes,
           array_to_string(
               [substr('{_BASE32_DIGITS}', 1 + ('0b' || substr(bits, n, 5))::INT, 1) FOR n IN range(1, 160, 5)], ''
           ) AS payload_digest,
           if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
    FROM payloads
"""

BENCHMARK_LEAKS = f"""
    WITH texts AS (
        SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
    ), items AS (
        SELECT item_id, row_number() OVER () AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width
        FROM benchmark WHERE width > 0
    ), item_windows AS (
        SELECT item_id, item, unnest(runs) AS run, generate_subscripts(runs, 1) AS item_place
        FROM (SELECT item_id, item, {_ngrams_sql("width")} AS runs FROM items)
    ), text_windows AS (
        SELECT doc_id, width, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
        FROM (SELECT doc_id, width, {_ngrams_sql("width")} AS runs
              FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words))
    ), hits AS MATERIALIZED (
        SELECT *, place - item_place AS shift,
               place - row_number() OVER (PARTITION BY doc_id, item, place - item_place ORDER BY place) AS streak
        FROM text_windows JOIN item_windows USING (run)
    ), covered AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS leaked
        FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM hits) GROUP BY doc_id
    ), longest AS (
        SELECT doc_id, max(matched) AS matched
        FROM (SELECT doc_id, count(*) + width - 1 AS matched FROM hits GROUP BY doc_id, item, width, shift, streak)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(leaked), 0) AS n_items,
           sha256(coalesce(array_to_string(leaked, ','), '')) AS items_sha256, leaked IS NOT NULL AS contaminated,
           coalesce(matched, 0) AS longest_match
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE profiles AS MATERIALIZED (
        SELECT doc_id, if(len(words) = 0, [], list_distinct({_ngrams_sql("least(len(words), 5)")})) AS shingles
        FROM (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents)
    ), postings AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM profiles
    ), links AS MATERIALIZED (
        SELECT own.doc_id, other.doc_id AS peer
        FROM postings AS own JOIN postings AS other USING (shingle)
        GROUP BY own.doc_id, other.doc_id, own.size, other.size
        HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))
    ), reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM profiles UNION SELECT peer, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM profiles JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
