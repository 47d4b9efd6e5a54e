"""Read and validate reviews in JSON Lines format."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import select_without_pushdown
from starsift.sources.lines import Paths, read_lines
from starsift.sources.quarantine import get_valid_rows


class _Field(NamedTuple):
    json_name: str
    column: str
    type: str


# The review fields used by the jobs. Any others are ignored.
_FIELDS = (
    _Field("reviewerID", "reviewer_id", "string"),
    _Field("asin", "asin", "string"),
    _Field("overall", "overall", "double"),
    _Field("verified", "verified", "boolean"),
    _Field("unixReviewTime", "unix_review_time", "bigint"),
    _Field("reviewText", "review_text", "string"),
)
REVIEW_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in _FIELDS)

MALFORMED = "malformed"
MISTYPED = "mistyped"

# The variant types accepted for each declared column type.
_ACCEPTED_TYPES = {
    "string": "STRING",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
# Matches the text Spark produces when it coerces a non-string JSON value to a string.
_NON_STRING_VALUE_PATTERN = (
    r"^(?:[\[{]|(?:true|false|-?Infinity|\"-?Infinity\"|[-+.0-9eE]+)\z)"
)


def read_reviews(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read reviews from plain or gzipped JSON Lines files, skipping invalid lines."""
    return get_valid_rows(parse_reviews(read_lines(spark, paths)))


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the review columns, setting ``reason`` on invalid lines.

    A line is ``malformed`` unless it is exactly one JSON object, and ``mistyped <field>`` if a
    known field's JSON type does not match the schema. Nothing is coerced. Other columns pass
    through.

    Spark's typed parser is fast but lenient: it coerces any value to a string and ignores trailing
    content. Only lines that may be affected are reparsed strictly.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    json_schema = ", ".join(f"{field.json_name} {field.type}" for field in _FIELDS)
    parsed_json = F.from_json(
        "line", f"{json_schema}, _unparsed string", _STRICT_JSON_OPTIONS
    )
    validated_df = (
        lines.select("*", parsed_json.alias("_typed"))
        .select("*", _in_doubt().alias("_in_doubt"))
        .select("*", F.when(F.col("_in_doubt"), _parse_strictly()).alias("_strict"))
        .select(
            "*", F.when(F.col("_in_doubt"), _get_rejection_reason()).alias("reason")
        )
    )
    review_cols = [
        F.expr(f"_typed.{field.json_name} AS {field.column}") for field in _FIELDS
    ]
    invalid_line = F.expr("IF(reason IS NOT NULL, line, NULL) AS line")
    return validated_df.select(
        *passthrough_cols, select_without_pushdown(*review_cols, invalid_line, "reason")
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse reviews and drop ``review_text``, which the rating jobs do not need."""
    return parse_reviews(lines).drop("review_text")


def parse_texts(lines: DataFrame) -> DataFrame:
    """Parse reviews and keep only the columns that the word jobs need."""
    return parse_reviews(lines).drop("reviewer_id", "asin", "unix_review_time")


def _in_doubt() -> Column:
    # If the only closing brace is the last character, there is no trailing content.
    maybe_malformed = F.expr(
        "_typed IS NULL OR _typed._unparsed IS NOT NULL OR NOT startswith(line, '{') "
        "OR octet_length(substring_index(line, '}', 1)) != octet_length(line) - 1"
    )
    coercion_checks = [
        F.col(f"_typed.{field.json_name}").rlike(_NON_STRING_VALUE_PATTERN)
        for field in _FIELDS
        if field.type == "string"
    ]
    return reduce(or_, coercion_checks, maybe_malformed)


def _parse_strictly() -> Column:
    """Parse the line as the first of two array elements, forcing the parser to consume all of it.

    The second element is a sentinel holding the line's hash, which the line itself cannot forge.
    """
    template = '{"_pair":[%s,{"_line_hash":"%s"}]}'
    wrapped_json = F.format_string(template, "line", F.sha2("line", 256))
    variant_fields = ", ".join(f"{field.json_name} variant" for field in _FIELDS)
    schema = (
        f"_pair array<struct<{variant_fields}, _line_hash string>>, _unparsed string"
    )
    return F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _get_rejection_reason() -> Column:
    is_single_object = (
        "_strict._unparsed IS NULL AND size(_strict._pair) = 2 "
        "AND get(_strict._pair, 0) IS NOT NULL "
        "AND get(_strict._pair, 1)._line_hash = sha2(line, 256)"
    )
    type_checks = " ".join(
        f"WHEN schema_of_variant(get(_strict._pair, 0).{field.json_name}) "
        f"NOT RLIKE '^(VOID|{_ACCEPTED_TYPES[field.type]})' THEN '{MISTYPED} {field.json_name}'"
        for field in _FIELDS
    )
    return F.expr(
        f"CASE WHEN ({is_single_object}) IS NOT TRUE THEN '{MALFORMED}' {type_checks} END"
    )
