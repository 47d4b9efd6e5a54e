"""DuckDB reference queries for ``starsift.plans.feeds``."""

_VALIDATED_REVIEW_LINES = """
SELECT source_file, line, object,
       object IS NOT NULL
       AND coalesce(json_type(object, '$.reviewerID'), 'NULL') IN ('NULL', 'VARCHAR')
       AND coalesce(json_type(object, '$.asin'), 'NULL') IN ('NULL', 'VARCHAR')
       AND coalesce(json_type(object, '$.reviewText'), 'NULL') IN ('NULL', 'VARCHAR')
       AND coalesce(json_type(object, '$.verified'), 'NULL') IN ('NULL', 'BOOLEAN')
       AND coalesce(json_type(object, '$.overall'), 'NULL')
           IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
       AND CASE coalesce(json_type(object, '$.unixReviewTime'), 'NULL')
           WHEN 'NULL' THEN true
           WHEN 'BIGINT' THEN true
           WHEN 'UBIGINT' THEN try_cast(object ->> 'unixReviewTime' AS BIGINT) IS NOT NULL
           ELSE false END AS valid
FROM (
    SELECT *, CASE WHEN json_valid(line) AND starts_with(trim(line), '{') THEN line END AS object
    FROM review_lines
)
"""

VALID_REVIEWS = f"""
SELECT object ->> 'reviewerID' AS reviewer_id,
       object ->> 'asin' AS asin,
       try_cast(object ->> 'overall' AS DOUBLE) AS overall,
       try_cast(object ->> 'verified' AS BOOLEAN) AS verified,
       try_cast(object ->> 'unixReviewTime' AS BIGINT) AS unix_review_time,
       object ->> 'reviewText' AS review_text
FROM ({_VALIDATED_REVIEW_LINES}) WHERE valid
"""

COMBINED_REVIEWS = (
    f"SELECT * EXCLUDE (review_id) FROM reviews UNION ALL BY NAME ({VALID_REVIEWS})"
)

FEED_AUDIT = f"""
SELECT source_file,
       count(*) AS n_lines,
       count(*) FILTER (valid) AS n_valid,
       count(*) FILTER (object IS NOT NULL AND NOT valid) AS n_mistyped,
       count(*) FILTER (object IS NULL) AS n_malformed,
       count(*) FILTER (valid AND (object ->> 'reviewText') IS NULL) AS n_without_text,
       count(*) FILTER (
           valid
           AND (object ->> 'reviewerID') || (object ->> 'asin') || (object ->> 'overall') IS NULL
       ) AS n_without_rating,
       count(*) - count(DISTINCT line) AS n_repeats
FROM ({_VALIDATED_REVIEW_LINES}) GROUP BY source_file
"""

TRANSACTIONS_BY_FILE = r"""
SELECT source_file, fields[1] AS record_key, fields[3] AS user_id,
       try_cast(fields[4] AS DOUBLE) AS amount
FROM (SELECT source_file, string_split(line, ',') AS fields FROM withdrawal_lines)
WHERE regexp_full_match(fields[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(amount)
"""

VALID_TRANSACTIONS = f"SELECT record_key, user_id, amount FROM ({TRANSACTIONS_BY_FILE})"
