"""DuckDB SQL equivalents of the plans in ``starsift.plans.samples``."""

from starsift.plans.common_sql import key_hash
from starsift.plans.feeds_sql import TRANSACTIONS_BY_FILE, VALID_TRANSACTIONS

VALID_WITHDRAWALS = "FROM withdrawals WHERE user_id IS NOT NULL AND isfinite(amount)"
AMOUNT_STATS = "count(amount) AS n_rows, avg(amount) AS mean, stddev_pop(amount) AS std"

_PANEL_FILTER = f"{key_hash('user_id')} % 50 = 0"
_USER_STATS = f"count(DISTINCT user_id) AS n_users, {AMOUNT_STATS}"
_DESIGNS = """
SELECT key_position, fraction::DOUBLE AS fraction, n_buckets
FROM (VALUES (0, 0.01, 100), (2, 0.02, 50), (2, 0.005, 200)) AS d(key_position, fraction, n_buckets)
"""


def _sampled_lines_sql(partition_by: str) -> str:
    """Build a query that flags each line's exact and hash sample membership per sample design."""
    return f"""
    SELECT *, place <= floor(max(place) OVER (PARTITION BY {partition_by}) * fraction) AS in_exact,
           hash % n_buckets = 0 AS in_hash
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY {partition_by} ORDER BY hash, key) AS place
        FROM (
            SELECT *, IF(key_position = 0, record_key, user_id) AS key, {key_hash("key")} AS hash
            FROM ({TRANSACTIONS_BY_FILE}) CROSS JOIN ({_DESIGNS})
        )
    )
    """


def _sampled_keys_sql(table: str, key: str) -> str:
    return f"""
    FROM (SELECT DISTINCT {key} FROM {table} WHERE {key} IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY {key_hash(key)}, {key}) <= count(*) OVER () // 50
    """


EXACT_SAMPLE_STATS = f"""
SELECT key_position, fraction, count(DISTINCT key) AS n_keys, {AMOUNT_STATS}
FROM ({_DESIGNS}) LEFT JOIN (FROM ({_sampled_lines_sql("fraction")}) WHERE in_exact)
USING (key_position, fraction) GROUP BY ALL
"""

HASH_SAMPLE_STATS = f"""
SELECT key_position, fraction, n_buckets, {AMOUNT_STATS}
FROM ({_DESIGNS}) LEFT JOIN (FROM ({_sampled_lines_sql("fraction")}) WHERE in_hash)
USING (key_position, fraction, n_buckets) GROUP BY ALL
"""

SAMPLER_COMPARISON = f"""
SELECT source_file, fraction, sampler, count(*) FILTER (taken) AS n_rows,
       avg(amount) FILTER (taken) AS mean, stddev_pop(amount) FILTER (taken) AS std,
       avg(amount) AS full_mean, stddev_pop(amount) AS full_std
FROM (
    SELECT *, unnest(['exact', 'hash']) AS sampler, unnest([in_exact, in_hash]) AS taken
    FROM ({_sampled_lines_sql("source_file, fraction")}) WHERE key_position = 2
) GROUP BY ALL
"""

LEDGER_STATS = f"SELECT {_USER_STATS} {VALID_WITHDRAWALS}"
USER_AMOUNT_STATS = (
    f"SELECT user_id, {AMOUNT_STATS} {VALID_WITHDRAWALS} GROUP BY user_id"
)
LEDGER_USERS = "SELECT DISTINCT user_id FROM withdrawals WHERE user_id IS NOT NULL"
SAMPLED_REVIEWERS = _sampled_keys_sql("reviews", "reviewer_id")
PANEL_WITHDRAWALS = f"FROM withdrawals WHERE {_PANEL_FILTER}"
ACTIVE_USER_HISTORIES = (
    f"FROM withdrawals SEMI JOIN ({VALID_TRANSACTIONS}) USING (user_id)"
)
PANEL_REVIEWS = f"FROM reviews WHERE {key_hash('reviewer_id')} % 50 = 0"

SAMPLED_USER_HISTORIES = f"""
FROM withdrawals SEMI JOIN ({_sampled_keys_sql("withdrawals", "user_id")}) USING (user_id)
"""

BUCKET_ESTIMATES = f"""
SELECT bucket, {_USER_STATS}, avg(amount) - (SELECT avg(amount) {VALID_WITHDRAWALS}) AS mean_error
FROM (SELECT range::INT AS bucket FROM range(50))
LEFT JOIN ({VALID_WITHDRAWALS}) ON {key_hash("user_id")} % 50 = bucket GROUP BY bucket
"""

MEAN_CONFIDENCE_INTERVAL = f"""
WITH panel AS ({VALID_WITHDRAWALS} AND {_PANEL_FILTER}),
deviations AS (
    SELECT sum(amount - (SELECT avg(amount) FROM panel)) AS d FROM panel GROUP BY user_id
)
SELECT n_users, n_rows, mean,
       CASE WHEN n_users >= 2
            THEN sqrt(0.98 * n_users / (n_users - 1) * squares) / n_rows END AS std_error,
       mean - 1.96 * std_error AS low, mean + 1.96 * std_error AS high
FROM (SELECT {_USER_STATS}, (SELECT sum(d * d) FROM deviations) AS squares FROM panel)
"""

MONTHLY_PANEL_STATS = f"""
SELECT strftime(booked_at, '%Y-%m') AS month, {_USER_STATS}, 50 * sum(amount) AS estimated_total
{VALID_WITHDRAWALS} AND {_PANEL_FILTER} AND booked_at IS NOT NULL GROUP BY ALL
"""

PRIORITY_SAMPLE = f"""
WITH users AS (
    SELECT user_id, count(*) AS n_rows, sum(amount) AS total,
           n_rows * pow(2, 60) / ({key_hash("user_id")} + 1) AS priority
    {VALID_WITHDRAWALS} GROUP BY user_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY priority DESC, user_id) <= count(*) OVER () // 50 AS drawn
    FROM users
)
SELECT user_id, n_rows, total,
       greatest((SELECT max(priority) FROM ranked WHERE NOT drawn) / n_rows, 1) AS weight
FROM ranked WHERE drawn
"""
