"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

import string

_LOWER_TEXT = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_EDGE_SPACE = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"
# doc_id may be duplicated or null, so use the row number as a surrogate key.
_NUMBERED = "SELECT row_number() OVER () AS r, doc_id, coalesce(text, '') AS text FROM documents"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT r, doc_id, {_WORDS} AS words FROM ({_NUMBERED})),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
starts AS (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS i FROM items WHERE len(words) > 0
),
phrases AS (
    SELECT DISTINCT item_id, width, array_to_string(words[i : i + width - 1], ' ') AS phrase
    FROM starts
),
runs AS (
    SELECT r, i, list(word) OVER (
        PARTITION BY r ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM (SELECT r, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs)
),
probes AS (
    SELECT r, i, array_to_string(run[1 : width], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(run)
),
hits AS (
    SELECT r, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (
        SELECT r, item_id, unnest(range(i, i + width)) AS place
        FROM probes JOIN phrases USING (phrase)
    )
    GROUP BY r
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (r)
"""

REPEATED_LINES = f"""
WITH docs AS MATERIALIZED (SELECT r, doc_id, split(text, chr(10)) AS parts FROM ({_NUMBERED})),
keyed AS (
    SELECT *, regexp_replace({_LOWER_TEXT}, '{_EDGE_SPACE}', '', 'g') AS line_key
    FROM (SELECT r, doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS i FROM docs)
),
judged AS (
    SELECT *, length(line_key) >= 10
        AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY r, doc_id
"""
