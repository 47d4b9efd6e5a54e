"""DuckDB reference queries for ``starsift.plans.collections``."""

from starsift.plans.common_sql import lower, round2, words

DOCUMENT_WORDS = (
    f"SELECT doc_id, {words('text')} AS words FROM passages WHERE text IS NOT NULL"
)

WORD_COUNTS = f"""
SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM ({DOCUMENT_WORDS})) GROUP BY word
"""

LETTER_COUNTS = f"""
SELECT doc_id, chr(code::INT) AS letter, len(string_split({lower("text")}, letter)) - 1 AS n
FROM passages CROSS JOIN range(ascii('a'), ascii('z') + 1) AS letters(code) WHERE text IS NOT NULL
"""

LETTER_STATS = f"""
SELECT letter, sum(n)::BIGINT AS total, sum(n * n)::BIGINT AS total_squares, count(*) AS n_docs,
       {round2("avg(n)")} AS mean, {round2("stddev_pop(n)")} AS std
FROM ({LETTER_COUNTS}) GROUP BY letter
"""

_MEMBERS = """
WITH members AS (
    FROM (SELECT label, unnest(elements) AS element FROM labelled_sets)
    WHERE label IS NOT NULL AND element IS NOT NULL
)"""

SET_DIFFERENCE = f"""
{_MEMBERS}
SELECT element FROM members WHERE label = 'R' EXCEPT SELECT element FROM members WHERE label != 'R'
"""

SINGLE_OCCURRENCE_ELEMENTS = f"""
{_MEMBERS} SELECT element FROM members GROUP BY element HAVING list(label) = ['R']
"""

SET_OVERLAPS = f"""
{_MEMBERS}, whole AS (SELECT label, list(DISTINCT element) AS elements FROM members GROUP BY label)
SELECT a.label AS left_label, b.label AS right_label, len(a.elements) AS n_left,
       len(list_intersect(a.elements, b.elements)) AS n_common, n_left - n_common AS n_only_left
FROM whole AS a JOIN whole AS b ON a.label != b.label
"""

NON_ZERO_CELLS = """
SELECT DISTINCT * FROM (
    SELECT label, i, unnest(range(len(cells)))::INT AS j, unnest(cells) AS value FROM matrix_rows
) WHERE value != 0
"""

MATRIX_PRODUCT = f"""
WITH finite AS (FROM ({NON_ZERO_CELLS}) WHERE isfinite(value))
SELECT a.j, b.j AS k, count(*) AS n_terms, sum(a.value * b.value) AS value
FROM finite AS a JOIN finite AS b USING (i) WHERE a.label = 'A' AND b.label = 'B' GROUP BY ALL
"""

KEYED_SUMS = """
SELECT vec_key, n_rows,
       [list_sum([coalesce(v[place + 1], 0) FOR v IN lists])::BIGINT FOR place IN range(shortest)]
       AS totals
FROM (
    SELECT vec_key, count(*) AS n_rows, list(vals) AS lists, min(len(vals)) AS shortest
    FROM keyed_vectors WHERE vec_key IS NOT NULL AND vals IS NOT NULL GROUP BY vec_key
)
"""
