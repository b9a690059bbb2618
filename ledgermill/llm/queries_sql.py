"""DuckDB reference SQL for the corpus queries that have exact results."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_windows_sql(width: int) -> str:
    """Build SQL that unnests ``words`` into n-grams of size ``width``, or a single n-gram if there are fewer words."""
    starts = f"range(1, greatest(len(words) - {width - 1}, 1) + 1)"
    return (
        f"unnest([array_to_string(words[i : i + {width - 1}], ' ') FOR i IN {starts}])"
    )


CONTAMINATION_REPORT = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, {_word_windows_sql(13)} AS phrase
    FROM items WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT *, unnest(range(start, start + width)) AS word_no FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, {_word_windows_sql(5)} AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM (FROM shingles JOIN sizes USING (doc_id)) one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) other USING (shingle)
    WHERE one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
