import itertools
from collections import Counter

import numpy as np
import pytest

from starsift.operators.vocabulary import (
    compute_token_frequencies,
    select_top_tokens,
    usable_reviews,
    build_vocabulary,
)
from starsift.operators.word_effects import (
    select_extreme_terms,
    find_significant_tokens,
    word_associations,
)
from starsift.operators.word_models import (
    WordModel,
    fit_word_model,
    compute_joint_word_effects,
)
from starsift.operators.word_permutations import (
    sample_multivariate_hypergeometric,
    run_word_permutation_test,
)
from starsift.plans import words
from starsift.plans.inputs import load_tokenized_reviews
from tests.support import assert_rows, assert_same_rows, create_df, collect_sorted_rows

REVIEWS = [
    ("good good app", 5.0, True),
    ("bad app", 1.0, False),
    ("Good app!", 4.0, True),
    ("bad, bad app", 2.0, True),
    ("good", 5.0, None),
    ("app app bad good", 3.0, True),
    ("slow app", 2.0, False),
    ("good fast app", 4.0, True),
    (None, 3.0, True),
    ("***", 1.0, False),
    ("good", None, True),
]


def create_usable_reviews_df(spark, reviews=REVIEWS):
    schema = "review_id bigint, review_text string, overall double, verified boolean"
    return usable_reviews(
        create_df(
            spark,
            schema,
            [(review_id, *review) for review_id, review in enumerate(reviews)],
        )
    )


def build_standardized_matrix(reviews_df, vocabulary):
    """Return a dense matrix of standardized columns: word frequencies, verified flag, then rating."""
    rows = [
        [*(tokens.count(word) / len(tokens) for word in vocabulary), verified, overall]
        for tokens, verified, overall in reviews_df.select(
            "tokens", "verified", "overall"
        ).collect()
    ]
    matrix = np.array(rows)
    return (matrix - matrix.mean(0)) / np.where(
        np.ptp(matrix, 0) > 0, matrix.std(0), np.inf
    )


def test_report_matches_worked_example(spark):
    report_df = word_associations(
        create_usable_reviews_df(spark), vocabulary_size=3, k=2
    )
    expected = [
        ("simple", "positive", 1, "good", 0.900566, 0.006834),
        ("simple", "positive", 2, "app", -0.626310, 0.289886),
        ("simple", "negative", 1, "bad", -0.759746, 0.086169),
        ("simple", "negative", 2, "app", -0.626310, 0.289886),
        ("controlled", "positive", 1, "good", 0.908926, 0.001729),
        ("controlled", "positive", 2, "app", -0.644528, 0.277283),
        ("controlled", "negative", 1, "bad", -0.748582, 0.102587),
        ("controlled", "negative", 2, "app", -0.644528, 0.277283),
    ]
    assert_rows(report_df, expected, tolerance=1e-6)


def test_controlled_model_is_omitted_when_control_is_constant(spark):
    reviews_df = create_usable_reviews_df(
        spark, [(text, rating, True) for text, rating, _ in REVIEWS]
    )
    assert collect_sorted_rows(
        word_associations(reviews_df).select("model").distinct()
    ) == [("simple",)]


def test_zero_variance_token_is_skipped_and_perfect_fit_is_significant(spark):
    reviews_df = create_usable_reviews_df(
        spark, [("the good good", 5.0, True), ("the bad bad", 1.0, True)] * 25
    )
    assert_rows(
        find_significant_tokens(reviews_df),
        [("good", 25, 1.0, 0.0), ("bad", 25, -1.0, 0.0)],
    )


def test_token_frequencies_are_correct_across_run_lengths(spark):
    run_lengths = [1, 2, 15, 16, 17, 255, 256, 257, 4095, 4096, 4097]
    counts = Counter(
        {f"{prefix}{n}": n for prefix in "az" for n in run_lengths} | {"0": 20}
    )
    actual_df = compute_token_frequencies(
        create_usable_reviews_df(spark, [(" ".join(counts.elements()), 1.0, True)])
    )
    expected = [(token, n, n / counts.total()) for token, n in counts.items()]
    assert_rows(actual_df.select("token", "n", "frequency"), expected)


def test_ties_are_broken_lexicographically(spark):
    counts_df = create_df(
        spark, "token string, n bigint", [("b", 2), ("c", 3), ("a", 2)]
    )
    assert collect_sorted_rows(select_top_tokens(counts_df, 2)) == [("a", 2), ("c", 3)]
    betas_df = create_df(
        spark, "word string, beta double", [("b", 0.5 + 1e-13), ("a", 0.5), ("c", None)]
    )
    assert collect_sorted_rows(select_extreme_terms(betas_df, k=1).select("word")) == [
        ("a",),
        ("a",),
    ]
    with pytest.raises(ValueError, match="vocabulary size"):
        select_top_tokens(counts_df, 10**9)


def test_vocabulary_from_stored_tokens_matches_raw_text(spark, odd_dir):
    reviews_df = load_tokenized_reviews(spark, odd_dir)
    assert_same_rows(
        build_vocabulary(reviews_df.drop("review_text"), 9),
        build_vocabulary(reviews_df, 9),
    )


def test_joint_effects_match_dense_ridge_regression(spark, odd_dir):
    collinear_df = create_usable_reviews_df(
        spark, [("x y the", 5.0, True), ("the z z", 1.0, True), ("the q z", 2.0, True)]
    )
    for reviews_df in (load_tokenized_reviews(spark, odd_dir), collinear_df):
        vocabulary, betas = zip(
            *collect_sorted_rows(
                compute_joint_word_effects(reviews_df, vocabulary_size=12)
            )
        )
        matrix = build_standardized_matrix(reviews_df, vocabulary)
        x, y = matrix[:, :-1], matrix[:, -1]
        expected = np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(x.shape[1]), x.T @ y)
        assert betas == pytest.approx(expected[:-1], abs=1e-9)


def test_saved_model_scores_unknown_words_within_training_range(spark, tmp_path):
    model = fit_word_model(create_usable_reviews_df(spark), exponent=0.5)
    model.save(spark, str(tmp_path))
    assert WordModel.load(spark, str(tmp_path)) == model
    texts = ["good", "GOOD", "never seen", "bad bad slow"]
    scored_df = model.score(
        create_usable_reviews_df(spark, [(text, 3.0, True) for text in texts])
    )
    positive_score, uppercase_score, unknown_score, negative_score = (
        row.prediction for row in scored_df.collect()
    )
    assert 5 >= positive_score == uppercase_score > unknown_score > negative_score >= 1


def test_word_model_outperforms_mean_baseline_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reviews_pdf = load_tokenized_reviews(spark, data_dir).drop("tokens").toPandas()
    holdout_mask = reviews_pdf.unix_review_time >= words.HOLDOUT_START_TIME
    scored_pdf = words.rating_from_words(spark, data_dir).toPandas()
    assert sorted(scored_pdf.review_id) == sorted(reviews_pdf.review_id[holdout_mask])
    error = np.linalg.norm(scored_pdf.overall - scored_pdf.prediction)
    assert error < 0.92 * np.linalg.norm(
        scored_pdf.overall - reviews_pdf.overall[~holdout_mask].mean()
    )


def assert_p_values_match_permutations(reviews_df, generate_permutations, **options):
    vocabulary, betas, p_values = zip(
        *collect_sorted_rows(run_word_permutation_test(reviews_df, **options))
    )
    matrix = build_standardized_matrix(reviews_df, vocabulary)
    x, y = matrix[:, :-2] / len(matrix), matrix[:, -1]
    max_abs_betas = np.abs(np.array(generate_permutations(y)) @ x).max(axis=1)
    assert betas == pytest.approx(y @ x, abs=1e-9)
    assert p_values == pytest.approx(
        [(max_abs_betas >= abs(beta) - 1e-9).mean() for beta in betas], abs=0.04
    )
    p_values_by_effect_size = np.array(p_values)[np.argsort(np.abs(betas))]
    assert (np.diff(p_values_by_effect_size) <= 0).all()


def test_p_values_match_exact_permutation_test(spark):
    assert_p_values_match_permutations(
        create_usable_reviews_df(spark),
        lambda y: list(itertools.permutations(y)),
        shuffles=3000,
    )


def test_blockwise_permutation_matches_global_permutation(spark, odd_dir):
    rng = np.random.default_rng(0)
    assert_p_values_match_permutations(
        load_tokenized_reviews(spark, odd_dir),
        lambda y: [rng.permutation(y) for _ in range(10_000)],
        shuffles=3000,
        block_reviews=200,
    )


def test_strong_effect_does_not_mask_borderline_effects_with_small_blocks(spark):
    rng = np.random.default_rng(1)
    ratings = rng.integers(1, 6, 20_000).astype(float)
    slopes = {"strong": 0.3, "a": 0.004, "b": 0.006, "c": 0.008, "d": 0.01, "e": 0.012}
    token_columns = [
        np.where(
            rng.random(len(ratings)) < 0.5 + slope * (ratings - 3), word, f"not-{word}"
        )
        for word, slope in slopes.items()
    ]
    texts = map(" ".join, zip(*token_columns))
    reviews_df = create_usable_reviews_df(
        spark,
        [(text, rating, rating > 2) for text, rating in zip(texts, ratings.tolist())],
    )
    vocabulary, betas, p_values = zip(
        *collect_sorted_rows(run_word_permutation_test(reviews_df, block_reviews=20))
    )
    matrix = build_standardized_matrix(reviews_df, vocabulary)
    x, y = matrix[:, :-2] / len(matrix), matrix[:, -1]
    max_abs_betas = np.array(
        [np.abs(rng.permutation(y) @ x).max() for _ in range(2000)]
    )
    expected = [(max_abs_betas >= abs(beta)).mean() for beta in betas]
    assert max(betas) > 0.7
    assert sum(0.001 < p < 0.8 for p in expected) >= 4
    assert p_values == pytest.approx(expected, abs=0.1)


def test_samples_are_hypergeometric_for_small_and_large_populations():
    rng = np.random.default_rng(2)
    small_samples = sample_multivariate_hypergeometric(
        np.tile([2, 0, 3], (40_000, 1)), 2, rng
    )
    assert np.bincount(small_samples[:, 0]) / len(small_samples) == pytest.approx(
        [0.3, 0.6, 0.1], abs=0.01
    )
    large_samples = sample_multivariate_hypergeometric(
        np.full((4000, 2), 2 * 10**12), 2 * 10**12, rng
    )
    assert (large_samples.sum(axis=1) == 2 * 10**12).all()
    assert large_samples[:, 0].std() == pytest.approx(500_000, rel=0.05)
