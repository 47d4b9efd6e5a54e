"""DuckDB reference queries for ``starsift.plans.custom``."""

from starsift.plans.collections_sql import DOCUMENT_WORDS
from starsift.plans.samples_sql import VALID_WITHDRAWALS

WORD_PAIRS = f"""
FROM (
    SELECT doc_id, unnest(range(len(words)))::INT AS position,
           unnest(words) || ' ' || unnest(words[2:]) AS pair
    FROM ({DOCUMENT_WORDS})
) WHERE pair IS NOT NULL
"""

MEDIAN_USER_AMOUNTS = f"""
SELECT user_id, count(*) AS n, median(amount) AS median {VALID_WITHDRAWALS} GROUP BY user_id HAVING n > 1
"""

WORD_DOCUMENT_STATS = f"""
SELECT word, count(*) AS n_docs, sum(n)::BIGINT AS total, max(n) AS max_count
FROM (
    SELECT word, count(*) AS n
    FROM (SELECT row_number() OVER () AS document, unnest(words) AS word FROM ({DOCUMENT_WORDS}))
    GROUP BY document, word
) GROUP BY word HAVING n_docs > 1
"""
