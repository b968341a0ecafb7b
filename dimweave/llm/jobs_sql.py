"""Equivalent DuckDB queries for the corpus jobs whose output can be fully expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER onward = 4 OR place = 0
),
postings AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM postings) USING (doc_id)
GROUP BY doc_id, size
"""

CONTAINED_BENCHMARK_ITEMS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, min(item_id), text FROM benchmark GROUP BY text
),
worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
),
shingled AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW onward AS (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
    QUALIFY count(*) OVER onward = 5
),
postings AS (SELECT *, count(*) OVER (PARTITION BY is_item, id) AS size FROM shingled),
matches AS (
    SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.size AS share
    FROM postings doc JOIN postings item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.size
    HAVING 100 * count(*) >= 80 * item.size
)
SELECT doc_id, count(share) > 0 AS contaminated,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS original,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM payloads
"""
