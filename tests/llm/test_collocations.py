import random
from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from starsift.llm import collocations
from starsift.llm.collocations import PhraseRules, split_score, mine_collocations
from starsift.llm.phrase_counts import count_around, materialize_token_blocks
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose, with_conflicting_columns
from tests.support import assert_rows, create_df, collect_sorted_rows

SCHEMA = "lang string, text string"


def generate_text_with_collocations(seed):
    """Generate text with known collocations, some starting or ending with the most frequent word."""
    rng = random.Random(seed)
    phrases = [f"name{i} of{i}" for i in range(12)] + [
        "kaka hong kong",
        "rio de janeiro kaka",
        "one two three four five six seven",
        "ha ha ha ha",
    ]
    sentences = [prose(seed + i, 9) for i in range(500)]
    for i, phrase in enumerate(phrases):
        for _ in range(4 + i % 3):
            sentences.append(
                f"{prose(rng.random(), 2)} {phrase} {prose(rng.random(), 2)}"
            )
    rng.shuffle(sentences)
    return ". ".join(sentences)


TEXTS = [
    ("en", generate_text_with_collocations(1)),
    (None, generate_text_with_collocations(2)),
    ("und", "Hong\tKONG  hong,kong"),
    *[("fr", "É a. é A! z 😀? z ￿; x y w\x0bw")] * 4,
    ("de", None),
    ("", ""),
]


def assert_matches_brute_force(spark, texts, rules, **options):
    docs = with_conflicting_columns(create_df(spark, SCHEMA, texts)).withColumn(
        "phrase", F.lit("mine")
    )
    expected = list(brute_force.collocations(texts, **asdict(rules)))
    assert expected
    assert_rows(mine_collocations(docs.repartition(3), rules, **options), expected)


@pytest.fixture
def grown(monkeypatch):
    """Record the phrases that each search step extends."""
    steps = []

    def record_step(blocks, queries_df, *limits):
        steps.append(
            collect_sorted_rows(queries_df.filter("NOT verify").drop("verify"))
        )
        return count_around(blocks, queries_df, *limits)

    monkeypatch.setattr(collocations, "count_around", record_step)
    return steps


def test_prunes_frequent_words_that_cannot_reach_top_k(spark, grown, monkeypatch):
    monkeypatch.setattr(collocations, "BAND_RATIO", 2)
    assert_matches_brute_force(spark, TEXTS, PhraseRules(top=6, min_count=4))
    extended_phrases = {phrase for step in grown for phrase in step}
    assert ("en", "hong") in extended_phrases
    assert ("en", "kaka") not in extended_phrases


def test_returns_all_qualifying_phrases_when_fewer_than_top_k(spark, as_if_large):
    texts = [*TEXTS, *(("odd", text) for _, text in EDGE_CASE_DOCUMENTS)]
    assert_matches_brute_force(spark, texts, PhraseRules(top=10_000, min_count=4))


def test_small_step_size_does_not_change_results(spark, grown):
    texts = [("en", f"first{i} last{i}") for i in range(9) for _ in range(2 + i // 6)]
    assert_matches_brute_force(
        spark, texts, PhraseRules(top=2, min_count=2, max_words=3), step_phrases=7
    )
    assert max(map(len, grown)) == 7


def test_longer_phrase_absorbs_subphrase_at_threshold(spark):
    texts = [("en", "a b c")] * 4 + [("en", "a b")] + [("en", "b c")] * 2
    assert_matches_brute_force(
        spark, texts, PhraseRules(min_count=2, max_words=3, absorb_percent=80)
    )


def test_long_text_is_not_truncated(spark):
    texts = [("en", prose(1, 400_000) + " last words" * 100)]
    assert_matches_brute_force(spark, texts, PhraseRules(top=3, max_words=2))


def test_hash_collisions_add_phrases_without_changing_counts(spark):
    blocks = materialize_token_blocks(
        create_df(spark, SCHEMA, [("en", "a b. a c. a b. d b. b")])
    )
    colliding_blocks = blocks.withColumn(
        "hashes", F.array_repeat(F.xxhash64(F.lit("a")), F.size("words"))
    )
    queries_df = create_df(
        spark, "lang string, phrase string, verify boolean", [("en", "a", False)]
    )
    expected = [("en", "a b", 2), ("en", "a c", 1)]
    assert_rows(count_around(blocks, queries_df, 5, 1), expected)
    assert_rows(
        count_around(colliding_blocks, queries_df, 5, 1), [*expected, ("en", "d b", 1)]
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**17 - 3
    splits = [
        (n - 9, n, n - 4, n - 5),
        (10**15 - 1, 10**15 + 1, 10**15, 10**15),
        (100, n, 100, 100),
    ]
    counts = create_df(spark, "a bigint, n bigint, l bigint, r bigint", splits)
    scores = counts.select(split_score(*map(F.col, counts.columns)))
    assert_rows(scores, [(1000 * a * n // (x * y),) for a, n, x, y in splits])


def test_rejects_invalid_rules():
    for settings in ({"top": 0}, {"min_count": 0}, {"max_words": 1}):
        with pytest.raises(ValueError, match="at least"):
            PhraseRules(**settings)
