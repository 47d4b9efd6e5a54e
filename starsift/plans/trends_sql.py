"""DuckDB SQL equivalents of the plans in ``starsift.plans.trends``."""

from starsift.plans.common_sql import (
    P_CORRECTED,
    controlled_fit,
    pearson,
    simple_fit,
    t_test,
)
from starsift.plans.words_sql import CORRELATIONS, usable_reviews_sql


def _z_scores_sql(columns: str, table: str, key: str, value: str) -> str:
    return f"""
    SELECT {columns},
           CASE WHEN min({value}) OVER peers < max({value}) OVER peers
                THEN ({value} - avg({value}) OVER peers) / stddev_pop({value}) OVER peers END AS z
    FROM {table} WHERE {key} IS NOT NULL AND isfinite({value})
    WINDOW peers AS (PARTITION BY {key})
    """


def _trend_tests_sql(table: str, key: str, time: str, value: str) -> str:
    correlations = f"""(
        SELECT {key}, count(*) AS n, {pearson("x", "y")} AS r_xy
        FROM (
            SELECT {key}, {time} - min({time}) OVER (PARTITION BY {key}) AS x, {value} AS y
            FROM {table} WHERE {key} IS NOT NULL AND {time} IS NOT NULL AND isfinite({value})
        ) GROUP BY {key}
    )"""
    return t_test(simple_fit(correlations))


def _length_correlations_sql(key: str) -> str:
    return f"""(
        SELECT {key}, {CORRELATIONS} FROM (SELECT *, len(tokens) AS x FROM ({usable_reviews_sql()}))
        WHERE {key} IS NOT NULL GROUP BY {key}
    )"""


RATING_Z_SCORES = _z_scores_sql("review_id, asin", "reviews", "asin", "overall")
AMOUNT_Z_SCORES = _z_scores_sql(
    "record_id, user_id, amount", "withdrawals", "user_id", "amount"
)

ITEM_RATING_TRENDS = f"""
SELECT asin, n, beta, t, p, {P_CORRECTED}
FROM {_trend_tests_sql("reviews", "asin", "unix_review_time", "overall")}
"""

REVIEWER_RATING_TRENDS = f"""
SELECT reviewer_id, n, beta, t, p
FROM {_trend_tests_sql("reviews", "reviewer_id", "unix_review_time", "overall")}
"""

USER_AMOUNT_TRENDS = f"""
SELECT user_id, n, beta, t, p, {P_CORRECTED}
FROM {_trend_tests_sql("withdrawals", "user_id", "epoch_us(booked_at)", "amount")}
"""

ITEM_LENGTH_EFFECTS = f"""
SELECT asin, n, beta, t, p, {P_CORRECTED}
FROM {t_test(controlled_fit(_length_correlations_sql("asin")))}
"""

REVIEWER_LENGTH_FITS = f"""
SELECT reviewer_id, n, beta, r_squared FROM {simple_fit(_length_correlations_sql("reviewer_id"))}
"""

CONTROLLED_REVIEWER_LENGTH_FITS = f"""
SELECT reviewer_id, n, beta, r_squared FROM {controlled_fit(_length_correlations_sql("reviewer_id"))}
"""
