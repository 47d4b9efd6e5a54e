"""Row-level PII detection and masking, with no shuffle.

A regex finds candidate spans, a validator such as the Luhn or mod-97 checksum checks them, and
context words raise or lower their score. The patterns use possessive quantifiers and lookbehinds
to avoid stack overflows and quadratic matching time on long runs of digits or letters.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import bind, replace_spans, running
from starsift.llm.frames import with_struct_fields
from starsift.llm.text import extract_matches, or_empty

MIN_SCORE = 0.5
CUE_BONUS, DOUBT_PENALTY = 0.35, 0.3
CHARS_BEFORE, CHARS_AFTER = 40, 20
# Context words that suggest a number is not PII.
NEGATIVE_CUES = (
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    Matches of ``pattern`` that fail the ``confirms`` validator are dropped, and their substrings
    are not retried. Valid matches start at ``score``, which the context words in ``cues`` boost.
    Spans from a ``base`` recognizer are reported regardless of score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: Sequence[str]
    base: bool = False


def is_card_number(match: Column) -> Column:
    """Check whether a string has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return bind(_digits(match), passes_luhn)


def is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _looks_random(match: Column) -> Column:
    has_varied_chars = F.size(F.array_distinct(F.split(match, ""))) >= 10
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & has_varied_chars


def _always_true(_: Column) -> Column:
    return F.lit(True)


# Anchor at the start of a run of local-part characters, or at the end of the previous match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Standard printed card formats, which match even if an expiry date or another card follows.
PRINTED_CARD = (
    r"\b[0-9]{4}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})\b"
)
NATIONAL_PHONE = (
    r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-])"
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
)
IBAN = r"(?=[A-Z]{2}[0-9]{2})\b(?:%s)\b" % "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
SSN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
SECRET = r"(?<![\w+/-])[\w+/-]{20,200}+(?![\w+/-])"

CARD_CUES = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
PHONE_CUES = ("call", "cell", "fax", "mobile", "phone", "tel", "telefon", "telephone")
SECRET_CUES = ("bearer", "key", "password", "secret", "token")
RECOGNIZERS = (
    Recognizer(
        "email",
        EMAIL,
        _always_true,
        0.8,
        ("contact", "email", "mail", "mailto"),
        base=True,
    ),
    Recognizer(
        "ip", IP_ADDRESS, _is_ip_address, 0.6, ("client", "host", "ip"), base=True
    ),
    Recognizer("card", DIGIT_RUN, is_card_number, 0.6, CARD_CUES, base=True),
    Recognizer(
        "phone", INTERNATIONAL_PHONE, _is_phone_number, 0.6, PHONE_CUES, base=True
    ),
    Recognizer("card", PRINTED_CARD, is_card_number, 0.6, CARD_CUES),
    Recognizer("phone", NATIONAL_PHONE, _is_phone_number, 0.3, PHONE_CUES),
    Recognizer(
        "iban", IBAN, is_iban, 0.85, ("account", "bank", "compte", "iban", "konto")
    ),
    Recognizer(
        "ssn", SSN, _is_issuable_ssn, 0.3, ("social security", "ssn", "taxpayer")
    ),
    Recognizer("secret", SECRET, _looks_random, 0.2, SECRET_CUES),
)
# Every span from the built-in recognizers contains a digit or "@", so other texts can be skipped.
PREFILTER_PATTERN = "[0-9@]"


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans``, with fields ``start``, ``end``, ``kind``, ``score`` and ``base``.

    Offsets are zero-based, in code points, and end-exclusive. Spans are sorted by start, then by
    kind in recognizer order, then by end. They may overlap, but duplicates are removed, keeping the
    first recognizer's result. Null and empty texts have no spans. Texts are never truncated,
    duplicate rows are processed independently, and empty input returns no rows. Other columns pass
    through, except an existing ``pii_spans``, which is overwritten.
    """
    spans = _find_all_spans(or_empty("text"), recognizers, min_score)
    return with_struct_fields(docs, F.struct(spans.alias("pii_spans")))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a tag such as ``<email>``, keeping all rows.

    Overlapping spans are merged and tagged with the first span's kind. Null texts stay null.
    """
    text = F.col("text")

    def mask_spans(spans: Column) -> Column:
        masked_text = replace_spans(
            F.split(text, ""), spans, lambda span: F.format_string("<%s>", span["kind"])
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return docs.withColumn(
        "text",
        bind(_find_all_spans(or_empty(text), recognizers, min_score), mask_spans),
    )


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    kinds = [recognizer.kind for recognizer in recognizers]
    candidates = F.concat(
        *(
            _find_recognizer_spans(text, rec, kinds.index(rec.kind), i)
            for i, rec in enumerate(recognizers)
        )
    )
    accepted = F.filter(
        candidates, lambda span: span["base"] | (span["score"] >= min_score)
    )

    def deduplicate_spans(sorted_spans: Column) -> Column:
        unique_spans = F.filter(
            sorted_spans,
            lambda span, i: ~span["place"].eqNullSafe(
                F.get(sorted_spans, i - 1)["place"]
            ),
        )
        return F.transform(
            unique_spans,
            lambda span: F.struct(
                *(span["place"][field].alias(field) for field in ("start", "end")),
                *(span[field].alias(field) for field in ("kind", "score", "base")),
            ),
        )

    spans = bind(F.sort_array(accepted), deduplicate_spans)
    if all(recognizer in RECOGNIZERS for recognizer in recognizers):
        return F.when(text.rlike(PREFILTER_PATTERN), spans).otherwise(F.array())
    return spans


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, kind_rank: int, recognizer_index: int
) -> Column:
    """Return an array with a scored span for each valid match and null for each invalid one.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them. The gaps are also searched for context words.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            sort_key = F.struct(
                start.alias("start"), F.lit(kind_rank).alias("rank"), end.alias("end")
            )
            span = F.struct(
                sort_key.alias("place"),
                F.lit(recognizer_index).alias("turn"),
                F.lit(recognizer.kind).alias("kind"),
                _score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
                F.lit(recognizer.base).alias("base"),
            )
            return F.when(recognizer.confirms(matches[i]), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(running(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(extract_matches(text, recognizer.pattern), locate_matches)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def adjust_score(context: Column) -> Column:
        def has_any(words: Sequence[str]) -> Column:
            alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
            return context.rlike(f"(?i)(?<![a-z])(?:{alternation})(?![a-z])").cast(
                "int"
            )

        delta = CUE_BONUS * has_any(recognizer.cues) - DOUBT_PENALTY * has_any(
            NEGATIVE_CUES
        )
        return F.round(
            F.greatest(F.least(recognizer.score + delta, F.lit(1.0)), F.lit(0.0)), 2
        )

    context_parts = F.right(before, F.lit(CHARS_BEFORE)), F.left(
        after, F.lit(CHARS_AFTER)
    )
    return bind(F.concat_ws(" ", *context_parts), adjust_score)
