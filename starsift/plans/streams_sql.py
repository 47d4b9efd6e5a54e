"""DuckDB SQL for the final results of ``starsift.plans.streams`` that have no batch equivalent."""

from starsift.plans.common_sql import key_hash, pearson
from starsift.plans.feeds_sql import COMBINED_REVIEWS, VALID_REVIEWS, VALID_TRANSACTIONS
from starsift.plans.neighbors_sql import PREDICTION_EXPR, build_recommender_ctes
from starsift.plans.ratings_sql import latest_ratings_sql
from starsift.plans.samples_sql import HASH_SAMPLE_STATS, USER_AMOUNT_STATS
from starsift.plans.words_sql import build_word_matrix_ctes

PANEL_TRANSACTIONS = f"FROM ({VALID_TRANSACTIONS}) WHERE {key_hash('user_id')} % 50 = 0"

USER_SAMPLE_STATS = f"""
SELECT fraction, n_rows, mean, std FROM ({HASH_SAMPLE_STATS}) WHERE key_position = 2
"""

FIXED_SIZE_SAMPLE = (
    f"{USER_AMOUNT_STATS} ORDER BY {key_hash('user_id')}, user_id LIMIT 100"
)

FEED_RATINGS = latest_ratings_sql(f"({VALID_REVIEWS})")

FEED_ITEM_MEANS = f"""
SELECT asin, count(*) AS n_reviewers, avg(rating) AS mean, count(*) >= 25 AS supported
FROM ({FEED_RATINGS}) GROUP BY asin
"""

FEED_WORD_EFFECTS = f"""
{build_word_matrix_ctes(f"({VALID_REVIEWS})", words_from="reviews")}
SELECT word, count(x) AS n, count(*) FILTER (x > 0) AS n_with_word, {pearson("x", "y")} AS beta
FROM words LEFT JOIN dense USING (word) GROUP BY word
"""

COMBINED_PREDICTIONS = f"""
{build_recommender_ctes()}, pool AS ({latest_ratings_sql(f"({COMBINED_REVIEWS})")})
FROM (
    SELECT neighbors.asin, reviewer_id, {PREDICTION_EXPR}
    FROM neighbors JOIN pool ON pool.asin = neighbor_asin GROUP BY ALL HAVING count(*) >= 2
) ANTI JOIN pool USING (asin, reviewer_id)
"""
