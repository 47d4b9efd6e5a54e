"""Tests for PII detection. All addresses, numbers and keys are synthetic or published format examples."""

import random

from pyspark.sql import functions as F

from starsift.llm.pii import NEGATIVE_CUES, RECOGNIZERS, Recognizer, find_pii, mask_pii
from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

CARD = "4111 1111 1111 1111"
OTHER_CARD = "5500000000000004"
KEY = "0a1b2c3d4e5f6a7b8c9d0e1f"
MASKED = {
    "😀 Write to jo.doe+x@mail.example.org.": "😀 Write to <email>.",
    "from 192.0.2.1, not 192.0.2.256": "from <ip>, not 192.0.2.256",
    f"{CARD}, not 4111 1111 1111 1112": "<card>, not 4111 1111 1111 1112",
    f"{CARD} {OTHER_CARD}": "<card> <card>",
    f"order {CARD} 12 30": f"order {CARD} 12 30",
    f"order {CARD}": "order <card>",
    "call +1 (202) 555-0100!": "call <phone>!",
    "call (202) 555-0100": "call <phone>",
    "part 202-555-0100": "part 202-555-0100",
    "GB82 WEST 1234 5698 7654 32 or BE68539007547034": "<iban> or <iban>",
    "BE68 5390 0754 7034 BIC": "<iban> BIC",
    "GB83WEST12345698765432": "GB83WEST12345698765432",
    "SSN: 123-45-6789; ssn 000-45-6789": "SSN: <ssn>; ssn 000-45-6789",
    "see 123-45-6789": "see 123-45-6789",
    f'api_key = "{KEY}"': 'api_key = "<secret>"',
    f"commit {KEY}": f"commit {KEY}",
    f"{OTHER_CARD}@192.0.2.1 é": "<email> é",
    "": "",
    None: None,
}


def detect_pii_spans(spark, texts, **options):
    result_df = find_pii(documents(spark, texts), **options).orderBy("doc_id")
    return result_df.toArrow()["pii_spans"].to_pylist()


def base_spans(spans):
    return [
        (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
    ]


def test_masks_pii_based_on_checksums_and_context(spark):
    masked_df = mask_pii(documents(spark, list(MASKED)))
    assert sorted(collect_sorted_rows(masked_df)) == list(enumerate(MASKED.values()))


def test_context_words_adjust_confidence_score(spark):
    texts = [
        CARD,
        f"Visa: {CARD}",
        f"{CARD} is my card",
        f"invoice {CARD}",
        f"cardigan {CARD}",
    ]
    texts.append(f"visa{' ' * 40}{CARD}")
    scores = [
        [span["score"] for span in spans] for spans in detect_pii_spans(spark, texts)
    ]
    assert scores == [[0.6], [0.95], [0.95], [0.3], [0.6], [0.6]]


def test_linear_time_patterns_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [*"0149..@@+-_ (é😀a", "1.2", "b.c", "255", "0000", "+49 30", CARD]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    expected = list(map(brute_force.base_pii_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert list(map(base_spans, detect_pii_spans(spark, texts))) == expected


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    email_spans = [("email", i + 2, i + 7) for i in range(0, 160_000, 8)]
    expected = [[], [], [("email", 0, 200_003)], email_spans]
    assert list(map(base_spans, detect_pii_spans(spark, texts))) == expected
    assert collect_sorted_rows(mask_pii(documents(spark, texts[3:]))) == [
        (0, "é <email> " * 20_000)
    ]


def test_custom_recognizer_matches_text_without_digits(spark):
    badge_recognizer = Recognizer(
        "badge", "ID-[A-Z]+", lambda match: F.length(match) == 6, 0.2, ["staff"]
    )
    spans = detect_pii_spans(
        spark, ["staff ID-ABC, staff ID-AB", "ID-ABC"], recognizers=[badge_recognizer]
    )
    assert spans == [
        [{"start": 6, "end": 12, "kind": "badge", "score": 0.55, "base": False}],
        [],
    ]


def test_extra_spans_in_random_texts_match_brute_force(spark):
    rng = random.Random(9)
    numbers = [
        CARD,
        OTHER_CARD,
        "4111111111111112",
        "202-555-0100",
        "123-45-6789",
        "666-45-6789",
    ]
    other_fragments = [
        KEY,
        "a" * 30,
        "BE68539007547034",
        "BE69 5390 0754 7034",
        "é😀",
        "and so on and on",
    ]
    fragments = [
        *numbers,
        *other_fragments,
        *"Call ssn card token order iban tokens".split(),
    ]
    texts = [
        rng.choice([" ", ", ", ": "]).join(rng.choices(fragments, k=8))
        for _ in range(400)
    ]
    spans_df = find_pii(documents(spark, texts)).select("doc_id", F.inline("pii_spans"))
    expected = {
        (i, *span)
        for i, text in enumerate(texts)
        for span in brute_force.find_extra_pii_spans(text, RECOGNIZERS, NEGATIVE_CUES)
        if span not in brute_force.base_pii_spans(text)
    }
    assert {kind for _, kind, _, _ in expected} == {
        "card",
        "phone",
        "iban",
        "ssn",
        "secret",
    }
    extra_spans_df = spans_df.filter("NOT base").select(
        "doc_id", "kind", "start", "end"
    )
    assert set(collect_sorted_rows(extra_spans_df)) == expected
