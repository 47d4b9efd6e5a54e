"""Data quality checks for incoming review files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources.reviews import MALFORMED, MISTYPED, parse_reviews

_LINE_COUNT_CONDITIONS = {
    "n_lines": "true",
    "n_valid": "reason IS NULL",
    "n_mistyped": f"startswith(reason, '{MISTYPED}')",
    "n_malformed": f"reason = '{MALFORMED}'",
    "n_without_text": "reason IS NULL AND review_text IS NULL",
    "n_without_rating": (
        "reason IS NULL AND (reviewer_id IS NULL OR asin IS NULL OR overall IS NULL)"
    ),
}


def audit_review_feed(lines: DataFrame) -> DataFrame:
    """Count the valid, invalid, incomplete and duplicate lines in each ``source_file``.

    Duplicates are detected by comparing whole lines, and each distinct line is parsed only once.
    """
    parsed = parse_reviews(lines.groupBy("source_file", "line").count())
    count_exprs = (
        f"sum(IF({condition}, count, 0)) AS {name}"
        for name, condition in _LINE_COUNT_CONDITIONS.items()
    )
    return parsed.groupBy("source_file").agg(
        *map(F.expr, count_exprs), F.expr("sum(count - 1) AS n_repeats")
    )
