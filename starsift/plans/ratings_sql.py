"""DuckDB SQL equivalents of the plans in ``starsift.plans.ratings``."""

from starsift.plans.feeds_sql import COMBINED_REVIEWS


def latest_ratings_sql(source: str = "reviews") -> str:
    """Build a query for the latest rating per reviewer and item in ``source``."""
    return f"""
    SELECT reviewer_id, asin, overall AS rating, unix_review_time FROM {source}
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND isfinite(overall)
    QUALIFY row_number() OVER (
        PARTITION BY reviewer_id, asin ORDER BY unix_review_time DESC NULLS LAST, overall DESC
    ) = 1
    """


def supported_ratings_sql(source: str = "reviews") -> str:
    """Build a query that filters the latest ratings by minimum item, then reviewer, support."""
    return f"""
    FROM (FROM ({latest_ratings_sql(source)}) QUALIFY count(*) OVER (PARTITION BY asin) >= 25)
    QUALIFY count(*) OVER (PARTITION BY reviewer_id) >= 5
    """


def profile_pages_sql(key: str, member: str) -> str:
    """Build a query for each key's supported ratings in pages of 1000, ordered by ``member``."""
    return f"""
    SELECT {key}, place // 1000 AS page, (n + 999) // 1000 AS n_pages, n, min(mean) AS mean,
           min({member}) AS first_id, max({member}) AS last_id,
           list(struct_pack({member}, rating) ORDER BY {member}) AS ratings
    FROM (
        SELECT *, row_number() OVER (own ORDER BY {member}) - 1 AS place,
               count(*) OVER own AS n, avg(rating) OVER own AS mean
        FROM ({supported_ratings_sql()}) WINDOW own AS (PARTITION BY {key})
    ) GROUP BY ALL
    """


LATEST_RATINGS = latest_ratings_sql()
SUPPORTED_RATINGS = f"SELECT reviewer_id, asin, rating FROM ({supported_ratings_sql()})"
COMBINED_SUPPORTED_RATINGS = f"""
SELECT reviewer_id, asin, rating FROM ({supported_ratings_sql(f"({COMBINED_REVIEWS})")})
"""

MERGED_RATINGS = f"""
SELECT pool.*,
       CASE WHEN archive.rating IS NULL THEN 'inserted'
            WHEN archive.rating != pool.rating
                 OR archive.unix_review_time IS DISTINCT FROM pool.unix_review_time THEN 'updated'
            ELSE 'unchanged' END AS status
FROM ({latest_ratings_sql(f"({COMBINED_REVIEWS})")}) AS pool
LEFT JOIN ({LATEST_RATINGS}) AS archive USING (reviewer_id, asin)
"""

ITEM_PROFILES = f"""
SELECT asin, count(*) AS n, avg(rating) AS mean,
       list(struct_pack(reviewer_id, rating) ORDER BY reviewer_id) AS ratings
FROM ({SUPPORTED_RATINGS}) GROUP BY asin
"""

USER_PROFILES = f"""
SELECT reviewer_id, count(*) AS n, list(struct_pack(asin, rating) ORDER BY asin) AS ratings
FROM ({SUPPORTED_RATINGS}) GROUP BY reviewer_id
"""

ITEM_PROFILE_PAGES = profile_pages_sql("asin", "reviewer_id")
USER_PROFILE_PAGES = profile_pages_sql("reviewer_id", "asin")

_PRIOR_STATS_TEMPLATE = """(
    SELECT count(*) AS n, avg(past.rating) AS mean FROM versions AS past
    WHERE past.{key} = now.{key} AND now.valid_from IS NOT NULL
          AND (past.valid_from IS NULL OR past.valid_from < now.valid_from)
          AND (past.valid_to IS NULL OR past.valid_to >= now.valid_from)
)"""
RATING_HISTORY = f"""
WITH versions AS (
    SELECT reviewer_id, asin, (row_number() OVER pair)::INT AS version, max(overall) AS rating,
           unix_review_time AS valid_from, lead(unix_review_time) OVER pair AS valid_to
    FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND isfinite(overall)
    GROUP BY reviewer_id, asin, unix_review_time
    WINDOW pair AS (PARTITION BY reviewer_id, asin ORDER BY unix_review_time NULLS FIRST)
)
SELECT now.*, item.n AS item_n, item.mean AS item_mean,
       reviewer.n AS reviewer_n, reviewer.mean AS reviewer_mean
FROM versions AS now,
     LATERAL {_PRIOR_STATS_TEMPLATE.format(key="asin")} AS item,
     LATERAL {_PRIOR_STATS_TEMPLATE.format(key="reviewer_id")} AS reviewer
"""

CO_RATING_RULES = f"""
WITH RECURSIVE kept AS ({SUPPORTED_RATINGS}),
held AS (
    SELECT reviewer_id, [asin] AS asins FROM kept
    UNION ALL
    SELECT reviewer_id, asins || [asin] AS larger FROM held JOIN kept USING (reviewer_id)
    WHERE asin > asins[-1] QUALIFY count(*) OVER (PARTITION BY asins, asin) >= 25
),
sets AS (SELECT asins, count(*) AS n FROM held GROUP BY asins),
members AS (SELECT *, unnest(asins) AS asin FROM sets WHERE len(asins) > 1)
SELECT given.asins AS given_asins, asin, members.n AS n_reviewers,
       members.n / given.n AS confidence,
       confidence / (alone.n / (SELECT count(DISTINCT reviewer_id) FROM kept)) AS lift
FROM members
JOIN sets AS given ON given.asins = [other FOR other IN members.asins IF other != asin]
JOIN sets AS alone ON alone.asins = [asin]
"""

TARGET_MEANS = (
    f"SELECT asin, n, mean FROM ({ITEM_PROFILES}) SEMI JOIN target_items USING (asin)"
)

RATING_CORE = f"""
WITH RECURSIVE peeled AS (
    SELECT reviewer_id, asin, rating, false AS settled FROM ({LATEST_RATINGS})
    UNION ALL
    SELECT reviewer_id, asin, rating, bool_and(supported) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY asin) >= 25
                  AND count(*) OVER (PARTITION BY reviewer_id) >= 5 AS supported
        FROM peeled WHERE NOT settled
    ) QUALIFY supported
)
SELECT reviewer_id, asin, rating FROM peeled WHERE settled
"""
