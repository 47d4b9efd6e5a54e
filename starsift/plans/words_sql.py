"""DuckDB SQL equivalents of ``starsift.plans.words``, based on a dense document-term matrix."""

from starsift.plans.common_sql import (
    P_CORRECTED,
    controlled_fit,
    key_hash,
    pearson,
    simple_fit,
    t_test,
    tokens,
)
from starsift.plans.feeds_sql import COMBINED_REVIEWS, VALID_REVIEWS


def usable_reviews_sql(source: str = "reviews") -> str:
    """Build a query for usable reviews with ``tokens``, rating ``y`` and verified flag ``z``."""
    return f"""
    SELECT *, {tokens("review_text")} AS tokens, overall AS y, coalesce(verified::INT, 0) AS z
    FROM {source} WHERE isfinite(overall) AND len(tokens) > 0
    """


def vocabulary(source: str = "reviews") -> str:
    """Build a query for the 1000 most frequent tokens (``word``) and their counts (``n``)."""
    return f"""
    SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM ({usable_reviews_sql(source)}))
    GROUP BY word ORDER BY n DESC, word LIMIT 1000
    """


def build_word_matrix_ctes(
    source: str = "reviews", words_from: str | None = None
) -> str:
    """Build CTEs ``counted``, ``words``, ``cells`` and ``dense``; ``x`` is relative frequency."""
    return f"""
    WITH counted AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id FROM ({usable_reviews_sql(source)})
    ),
    words AS ({vocabulary(words_from or source)}),
    cells AS (
        SELECT id, word, count(*) AS n, count(*) / any_value(size) AS x
        FROM (SELECT id, len(tokens) AS size, unnest(tokens) AS word FROM counted) GROUP BY id, word
    ),
    dense AS NOT MATERIALIZED (
        SELECT counted.*, words.word, coalesce(x, 0) AS x
        FROM counted CROSS JOIN words
        LEFT JOIN cells ON cells.id = counted.id AND cells.word = words.word
    )"""


CORRELATIONS = (
    f"count(*) AS n, {pearson('x', 'y')} AS r_xy, {pearson('x', 'z')} AS r_xz, "
    f"{pearson('y', 'z')} AS r_yz"
)
_WORD_CORRELATIONS = f"(SELECT word, {CORRELATIONS} FROM dense GROUP BY word)"
_BETA_EXPR = f"{pearson('x', 'y')} AS beta"
_REVIEWS_WITH_ASIN = "(FROM reviews WHERE asin IS NOT NULL)"


def _extreme_terms_sql(fits: str, partition_by: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY {partition_by}, direction ORDER BY round(beta * sign, 9) DESC, word
        )::INT AS rank
        FROM {fits} CROSS JOIN (VALUES ('positive', 1), ('negative', -1)) AS d(direction, sign)
        WHERE beta IS NOT NULL QUALIFY rank <= 20
    )"""


def _word_associations_sql(source: str) -> str:
    fits = f"""(
        SELECT 'simple' AS model, * FROM {simple_fit("by_word")} UNION ALL BY NAME
        SELECT 'controlled' AS model, * FROM {controlled_fit("by_word")}
    )"""
    return f"""
    {build_word_matrix_ctes(source)}, by_word AS MATERIALIZED {_WORD_CORRELATIONS}
    SELECT model, direction, rank, word, beta, 1000 * p AS p_corrected
    FROM {t_test(_extreme_terms_sql(fits, "model"))}
    """


FEED_WORD_ASSOCIATIONS = _word_associations_sql(f"({VALID_REVIEWS})")
SIMPLE_WORD_ASSOCIATIONS = f"SELECT * EXCLUDE (model) FROM ({_word_associations_sql('reviews')}) WHERE model = 'simple'"
CONTROLLED_WORD_ASSOCIATIONS = f"SELECT * EXCLUDE (model) FROM ({_word_associations_sql('reviews')}) WHERE model = 'controlled'"

TOKEN_POSITIONS = f"""
SELECT review_id, unnest(range(len(tokens)))::INT AS position, unnest(tokens) AS token
FROM (SELECT review_id, {tokens("review_text")} AS tokens FROM reviews)
"""

TOKEN_COUNTS = f"SELECT token, count(*) AS n FROM ({TOKEN_POSITIONS}) GROUP BY token"

EXPORTED_TOKEN_COUNTS = f"""
SELECT unnest(['parquet', 'json', 'csv']) AS format, token, n FROM ({TOKEN_COUNTS})
"""

USABLE_REVIEWS = (
    f"SELECT review_id, tokens, overall, z AS verified FROM ({usable_reviews_sql()})"
)

VOCABULARY_COVERAGE = f"""
{build_word_matrix_ctes()}
SELECT word, row_number() OVER commonest::INT AS rank, n, n_reviews,
       sum(n) OVER commonest / (SELECT sum(n) FROM cells) AS coverage
FROM words JOIN (SELECT word, count(*) AS n_reviews FROM cells GROUP BY word) USING (word)
WINDOW commonest AS (ORDER BY n DESC, word)
"""

RELATIVE_FREQUENCIES = f"""
{build_word_matrix_ctes()}
SELECT review_id, word, cells.n, x AS frequency
FROM cells JOIN counted USING (id) JOIN words USING (word)
"""

TERM_OBSERVATIONS = f"""
{build_word_matrix_ctes()}
SELECT word, x AS frequency, z AS verified, overall, count(*) AS n_reviews FROM dense GROUP BY ALL
"""

CONTROLLED_WORD_EFFECTS = f"""
{build_word_matrix_ctes()}
SELECT word, n, r_xy AS beta_simple, beta, t, p, {P_CORRECTED}
FROM {t_test(controlled_fit(_WORD_CORRELATIONS))}
"""

# A dense matrix over all tokens would be too large, so account for zero entries algebraically.
SIGNIFICANT_TOKENS = f"""
{build_word_matrix_ctes()},
ratings AS (SELECT count(*) AS total, avg(y) AS mean_y, stddev_pop(y) AS std_y FROM counted),
centred AS (
    SELECT word, total, x, sum(x) OVER (PARTITION BY word) / total AS mean_x,
           (y - mean_y) / std_y AS score
    FROM cells JOIN counted USING (id) CROSS JOIN ratings WHERE std_y > 0 AND total >= 3
),
by_token AS (
    SELECT word AS token, total AS n, count(*) AS n_reviews,
           sum(pow(x - mean_x, 2)) + (n - n_reviews) * pow(max(mean_x), 2) AS squares,
           sum(x * score) / sqrt(n * squares) AS r_xy
    FROM centred GROUP BY word, total HAVING n_reviews < n OR min(x) < max(x)
)
SELECT token, n_reviews, beta, p * count(*) OVER () AS p_corrected
FROM {t_test(simple_fit("by_token"))} QUALIFY p_corrected < 0.05
"""

ITEM_WORD_ASSOCIATIONS = f"""
{build_word_matrix_ctes()},
fits AS (
    SELECT asin, word, {_BETA_EXPR} FROM dense WHERE asin IS NOT NULL
    GROUP BY asin, word HAVING count(*) >= 25
)
SELECT asin, direction, rank, word, beta FROM {_extreme_terms_sql("fits", "asin")}
"""

YEARLY_WORD_EFFECTS = f"""
{build_word_matrix_ctes()}
SELECT word, year(make_timestamp(unix_review_time * 1000000))::INT AS year, count(*) AS n,
       avg(x) AS mean_frequency, {_BETA_EXPR}
FROM dense WHERE unix_review_time IS NOT NULL GROUP BY ALL
"""

YEARLY_EXTREME_TERMS = f"""
SELECT year, direction, rank, word, beta FROM {_extreme_terms_sql(f"({YEARLY_WORD_EFFECTS})", "year")}
"""

WITHIN_ITEM_WORD_EFFECTS = f"""
{build_word_matrix_ctes(_REVIEWS_WITH_ASIN)},
means AS (
    SELECT asin, word, IF(min(x) = max(x), min(x), avg(x)) AS mean_x,
           IF(min(y) = max(y), min(y), avg(y)) AS mean_y
    FROM dense GROUP BY asin, word
),
fits AS (
    SELECT word, {pearson("x - mean_x", "y - mean_y")} AS beta,
           count(*) - count(DISTINCT asin) - 1 AS df
    FROM dense JOIN means USING (asin, word) GROUP BY word
)
SELECT *, CASE WHEN df >= 1 AND 1 - beta * beta >= 1e-9
               THEN beta * sqrt(df / (1 - beta * beta)) END AS t
FROM fits
"""

SAMPLED_WORD_EFFECTS = f"""
{build_word_matrix_ctes()},
drawn AS (SELECT id FROM counted WHERE {key_hash("reviewer_id")} % 50 = 0)
SELECT word, (SELECT count(*) FROM drawn) AS n_sample, part.beta AS beta_sample,
       whole.beta AS beta_full
FROM (SELECT word, {_BETA_EXPR} FROM dense GROUP BY word) AS whole
LEFT JOIN (SELECT word, {_BETA_EXPR} FROM dense JOIN drawn USING (id) GROUP BY word) AS part USING (word)
"""

WORD_EFFECT_CHANGES = f"""
SELECT word, n, pool.beta, archive.beta AS beta_before,
       word NOT IN (SELECT word FROM ({vocabulary()})) AS is_new
FROM ({vocabulary(f"({COMBINED_REVIEWS})")})
JOIN (
    {build_word_matrix_ctes(f"({COMBINED_REVIEWS})")} SELECT word, {_BETA_EXPR} FROM dense GROUP BY word
) AS pool USING (word)
LEFT JOIN (
    {build_word_matrix_ctes(words_from=f"({COMBINED_REVIEWS})")} SELECT word, {_BETA_EXPR} FROM dense GROUP BY word
) AS archive USING (word)
"""
