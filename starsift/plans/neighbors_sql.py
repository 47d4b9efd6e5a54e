"""DuckDB reference queries for ``starsift.plans.neighbors``."""

from starsift.plans.common_sql import key_hash, round2
from starsift.plans.feeds_sql import COMBINED_REVIEWS, VALID_REVIEWS
from starsift.plans.ratings_sql import (
    LATEST_RATINGS,
    supported_ratings_sql,
    latest_ratings_sql,
)
from starsift.plans.words_sql import build_word_matrix_ctes

PREDICTION_EXPR = f"{round2('sum(rating * sim) / sum(sim)')} AS prediction"
_TARGET_FILTER = "asin IN (SELECT asin FROM target_items)"


def build_recommender_ctes(
    ratings_query: str = supported_ratings_sql(),
    items: str = _TARGET_FILTER,
    k: int = 50,
) -> str:
    """Build the CTEs from ``ratings_query`` to predictions, filtered by the ``items`` predicate."""
    return f"""
    WITH RECURSIVE kept AS ({ratings_query}),
    centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY asin) AS x FROM kept),
    pairs AS (
        SELECT a.asin, b.asin AS other_asin, count(*) AS n_common, sum(a.x * b.x) AS products,
               sum(a.x * a.x) AS squares, sum(b.x * b.x) AS other_squares
        FROM (FROM centred WHERE {items}) AS a JOIN centred AS b USING (reviewer_id)
        WHERE a.asin != b.asin GROUP BY ALL HAVING n_common >= 2
    ),
    similarities AS (
        SELECT asin, other_asin, n_common,
               {round2("products / nullif(sqrt(squares * other_squares), 0)")} AS sim
        FROM pairs
    ),
    neighbors AS (
        SELECT asin, other_asin AS neighbor_asin,
               row_number() OVER (PARTITION BY asin ORDER BY sim DESC, other_asin)::INT AS rank,
               sim, n_common
        FROM similarities WHERE sim > 0 QUALIFY rank <= {k}
    ),
    evidence AS (
        SELECT neighbors.asin, reviewer_id, neighbor_asin, rating, sim, rank
        FROM neighbors JOIN kept ON kept.asin = neighbor_asin
    ),
    scores AS (
        SELECT asin, reviewer_id, {PREDICTION_EXPR} FROM evidence GROUP BY ALL HAVING count(*) >= 2
    ),
    predictions AS (FROM scores ANTI JOIN kept USING (asin, reviewer_id))
    """


_ALL_ITEMS_CTES = build_recommender_ctes(items="true")

FEED_PREDICTIONS = f"{build_recommender_ctes(supported_ratings_sql(f'({VALID_REVIEWS})'))} FROM predictions"
CO_RATED_PAIRS = f"{build_recommender_ctes()} FROM pairs"
TARGET_SIMILARITIES = f"{build_recommender_ctes()} FROM similarities"
POSITIVE_SIMILARITIES = f"{build_recommender_ctes()} FROM similarities WHERE sim > 0"
TARGET_NEIGHBORS = f"{build_recommender_ctes()} FROM neighbors"
ALL_NEIGHBORS = f"{_ALL_ITEMS_CTES} FROM neighbors"
NEIGHBOR_RATINGS = f"{build_recommender_ctes()} SELECT * EXCLUDE (rank) FROM evidence"
WEIGHTED_RATINGS = f"{build_recommender_ctes()} FROM scores"

UNRATED_PREDICTIONS = f"""
{build_recommender_ctes()}
FROM predictions ANTI JOIN ({latest_ratings_sql(f"({VALID_REVIEWS})")}) USING (asin, reviewer_id)
"""

NESTED_PREDICTIONS = f"""
{build_recommender_ctes()}
SELECT asin, ({key_hash("reviewer_id")} % n_parts)::INT AS part,
       list(struct_pack(reviewer_id, prediction) ORDER BY reviewer_id) AS predictions
FROM (
    SELECT *, ceil(count(*) OVER (PARTITION BY asin) / 100000)::BIGINT AS n_parts FROM predictions
) GROUP BY ALL
"""

NEIGHBOR_CHANGES = f"""
WITH archive AS ({TARGET_NEIGHBORS}),
pool AS ({build_recommender_ctes(supported_ratings_sql(f"({COMBINED_REVIEWS})"))} FROM neighbors)
SELECT asin, neighbor_asin, archive.sim AS sim_before, pool.sim AS sim_after
FROM archive FULL JOIN pool USING (asin, neighbor_asin)
"""

COMPLETED_TARGET_ROWS = f"""
{build_recommender_ctes()}
SELECT asin, reviewer_id, rating, prediction
FROM (FROM kept WHERE {_TARGET_FILTER}) FULL JOIN scores USING (asin, reviewer_id)
"""

PREDICTION_WEIGHTS = f"""
{build_recommender_ctes()}
SELECT * EXCLUDE (rank), sim / sum(sim) OVER (PARTITION BY asin, reviewer_id) AS weight
FROM evidence SEMI JOIN predictions USING (asin, reviewer_id)
"""

TOP_RECOMMENDATIONS = f"""
{_ALL_ITEMS_CTES}
SELECT reviewer_id,
       row_number() OVER (PARTITION BY reviewer_id ORDER BY prediction DESC, asin)::INT AS rank,
       asin, prediction
FROM predictions QUALIFY rank <= 10
"""

RECOMMENDATION_OUTCOMES = f"""
WITH rated AS ({supported_ratings_sql()}),
lists AS (
    SELECT 'neighbors' AS method, reviewer_id, asin FROM ({TOP_RECOMMENDATIONS})
    UNION ALL
    SELECT 'popular', reviewer_id, asin
    FROM (
        FROM (SELECT DISTINCT reviewer_id FROM rated),
             (SELECT asin, count(*) AS n FROM rated GROUP BY ALL)
    ) ANTI JOIN rated USING (reviewer_id, asin)
    QUALIFY row_number() OVER (PARTITION BY reviewer_id ORDER BY n DESC, asin) <= 10
)
SELECT method, count(asin) AS n_recommended, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM (VALUES ('neighbors'), ('popular')) AS methods(method)
LEFT JOIN lists USING (method)
LEFT JOIN ({latest_ratings_sql(f"({VALID_REVIEWS})")}) USING (reviewer_id, asin)
GROUP BY ALL
"""

_RATINGS_BY_RECENCY = f"""
SELECT *, row_number() OVER (
    PARTITION BY reviewer_id ORDER BY unix_review_time DESC NULLS LAST, asin DESC
) AS age FROM ({supported_ratings_sql()})
"""

HELD_OUT_ERRORS = f"""
{build_recommender_ctes(f"FROM ({_RATINGS_BY_RECENCY}) WHERE age > 1", items="true", k=100)},
held_out AS (SELECT reviewer_id, asin, rating AS truth FROM ({_RATINGS_BY_RECENCY}) WHERE age = 1),
sizes AS (SELECT unnest([10, 25, 50, 100]) AS k),
guesses AS (
    SELECT k, reviewer_id, truth, {PREDICTION_EXPR}
    FROM evidence JOIN held_out USING (asin, reviewer_id) JOIN sizes ON rank <= k
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT k, (SELECT count(*) FROM held_out) AS n_held_out, count(prediction) AS n_predicted,
       sqrt(avg(pow(prediction - truth, 2))) AS rmse, avg(abs(prediction - truth)) AS mae
FROM sizes LEFT JOIN guesses USING (k) GROUP BY k
"""

_TARGET_COUNTS = f"""
{build_recommender_ctes()}
SELECT asin,
       (SELECT count(*) FROM ({LATEST_RATINGS}) WHERE asin = wanted.asin) AS n_reviewers,
       (SELECT count(*) FROM kept WHERE asin = wanted.asin) AS n_kept,
       (SELECT count(*) FROM neighbors WHERE asin = wanted.asin)::INT AS n_neighbors
FROM (SELECT DISTINCT asin FROM target_items WHERE asin IS NOT NULL) AS wanted
"""

TARGET_COVERAGE = f"""
SELECT *, CASE WHEN n_reviewers = 0 THEN 'unknown' WHEN n_reviewers < 25 THEN 'too_few_reviewers'
               WHEN n_neighbors < 2 THEN 'too_few_neighbors' ELSE 'ready' END AS status
FROM ({_TARGET_COUNTS})
"""

ITEM_FAMILIES = f"""
{_ALL_ITEMS_CTES},
links AS MATERIALIZED (FROM similarities WHERE n_common >= 10 AND sim >= 0.8),
reached AS (
    SELECT DISTINCT asin, asin AS relative FROM kept
    UNION
    SELECT reached.asin, other_asin FROM reached JOIN links ON links.asin = relative
)
SELECT asin, min(relative) AS family, count(*) OVER (PARTITION BY family) AS family_size
FROM reached GROUP BY asin
"""

TEXT_NEIGHBORS = f"""
{build_word_matrix_ctes("(FROM reviews WHERE asin IS NOT NULL)")},
profiles AS MATERIALIZED (
    SELECT asin, word, avg(x) - sum(sum(x)) OVER uses / sum(count(*)) OVER uses AS x
    FROM dense GROUP BY asin, word WINDOW uses AS (PARTITION BY word)
),
cosines AS (
    SELECT a.asin, b.asin AS neighbor_asin,
           sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)) AS sim
    FROM (FROM profiles WHERE {_TARGET_FILTER}) AS a JOIN profiles AS b USING (word)
    WHERE a.asin != b.asin GROUP BY ALL HAVING least(sum(a.x * a.x), sum(b.x * b.x)) > 1e-24
)
SELECT asin,
       row_number() OVER (
           PARTITION BY asin ORDER BY round(sim, 9) DESC, neighbor_asin
       )::INT AS rank,
       neighbor_asin, sim
FROM cosines WHERE round(sim, 9) > 0 QUALIFY rank <= 50
"""
