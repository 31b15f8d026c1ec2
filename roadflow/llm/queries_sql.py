"""DuckDB reference SQL for the corpus queries that can be expressed in SQL. Assumes unique ids."""


def _words(pattern: str) -> str:
    lowered = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all(coalesce({lowered}, ''), '{pattern}')"


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATES = f"""
WITH RECURSIVE
spelt AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM spelt
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM spelt LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT s.doc_id, other
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= 75 * (a.n + b.n - s.n)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION
    SELECT r.doc_id, other FROM reached r JOIN links l ON l.doc_id = member
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(member) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""

BENCHMARK_CONTAMINATION = f"""
WITH
spelt AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS words
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
    FROM spelt, (SELECT DISTINCT len(words) AS width FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(words))) AS hit
    FROM passages JOIN windows USING (words)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM spelt LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           strlen(payload) >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM payloads
"""
