"""DuckDB reference SQL giving the exact results of :mod:`shelfwise.llm.queries` on small tables."""

TEXTS_WITHOUT_COMMON_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM numbered
),
judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS common
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT common), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id"""

TEXTS_WITHOUT_REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
numbered AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM split
),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS complete, string_agg(word, ' ') OVER ahead AS passage
    FROM numbered
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    )
),
starts AS (SELECT *, complete AND count(*) OVER (PARTITION BY passage) > 1 AS twice FROM windows),
judged AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

ARCHIVED_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS kept
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(kept = page_id, 'response', 'revisit') AS record_type, nullif(kept, page_id) AS refers_to
FROM grouped"""
