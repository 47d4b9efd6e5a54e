"""Word-rating associations, with one regression and significance test per word.

Review inputs must come from ``usable_reviews``. ``beta`` is the standardised coefficient of the
word's frequency, so without a control variable it equals the Pearson correlation with the rating.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import with_scalars
from starsift.functions.numeric import to_billionths, utc_year
from starsift.operators.regression import (
    apply_bonferroni_correction,
    controlled_fit,
    correlation_sql,
    simple_fit,
    with_slope_t_test,
    t_statistic,
)
from starsift.operators.relational import get_top_k_per_group
from starsift.operators.sampling import Design, sample_by_key_hash
from starsift.operators.vocabulary import (
    VOCABULARY_SIZE,
    filter_by_vocabulary,
    select_top_tokens,
    build_vocabulary,
)
from starsift.operators.word_summary import (
    WordSummary,
    grouped_correlations,
    vocabulary_correlations,
)
from starsift.sources.scratch import materialize

NUM_TOP_WORDS = 20
MIN_ITEM_REVIEWS = 25
SIGNIFICANCE_LEVEL = 0.05
MODELS = {"simple": simple_fit, "controlled": controlled_fit}


def select_extreme_terms(
    fits: DataFrame, group_cols: Sequence[str] = (), k: int = NUM_TOP_WORDS
) -> DataFrame:
    """Select the k largest and k smallest betas in each group, excluding nulls.

    ``direction`` is 'positive' for the largest and 'negative' for the smallest, regardless of sign.
    ``rank`` 1 is the most extreme, compared at 9 decimals, with ties broken by ascending ``word``.
    """
    fits_by_direction = fits.filter("beta IS NOT NULL").selectExpr(
        "*", "explode(array('positive', 'negative')) AS direction"
    )
    sort_key = to_billionths(F.expr("IF(direction = 'positive', -beta, beta)"))
    return get_top_k_per_group(
        fits_by_direction, [*group_cols, "direction"], [sort_key, "word"], k
    )


def word_associations(
    reviews: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    k: int = NUM_TOP_WORDS,
    models: Sequence[str] = tuple(MODELS),
) -> DataFrame:
    """Find the words most associated with high and low ratings in a single scan of the reviews.

    Model 'simple' regresses the rating on a word's frequency, and 'controlled' adds ``verified``.
    Returns ``model, direction, rank, word, beta`` and ``p_corrected``, the two-sided p-value times
    the vocabulary size, not capped at 1.
    """
    fits = [F.struct(F.lit(model).alias("model"), *MODELS[model]()) for model in models]
    correlations = vocabulary_correlations(reviews, vocabulary_size)
    extreme_terms = select_extreme_terms(
        correlations.select("word", F.inline(F.array(*fits))), ["model"], k
    )
    test_results = apply_bonferroni_correction(
        with_slope_t_test(extreme_terms), vocabulary_size, cap=False
    )
    return test_results.select(
        "model", "direction", "rank", "word", "beta", "p_corrected"
    )


def compute_controlled_word_effects(
    reviews: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute each word's ``beta, t, p, p_corrected``, controlling for ``verified``.

    ``beta_simple`` is the coefficient without the control.
    """
    correlations = vocabulary_correlations(reviews, vocabulary_size)
    fits = correlations.select(
        "word", "n", F.col("r_xy").alias("beta_simple"), *controlled_fit()
    )
    return apply_bonferroni_correction(with_slope_t_test(fits).drop("df"))


def find_significant_tokens(
    reviews: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test every distinct token, and keep those significant after Bonferroni correction."""
    fits = materialize(
        WordSummary.of(reviews)
        .correlations()
        .select(F.col("word").alias("token"), "n_reviews", *simple_fit())
        .filter("beta IS NOT NULL AND df >= 1")
    )
    n_tests = fits.count()
    # Student's t has heavier tails than the normal, so |t| below the normal critical value cannot
    # be significant. Skip computing those p-values.
    min_abs_t = -NormalDist().inv_cdf(alpha / (2 * max(n_tests, 1)))
    candidates = fits.select("*", t_statistic()).filter(
        f"t IS NULL OR abs(t) >= {min_abs_t}D"
    )
    test_results = apply_bonferroni_correction(
        with_slope_t_test(candidates.drop("t")), n_tests, cap=False
    )
    significant = test_results.filter(F.col("p_corrected") < alpha)
    return significant.select("token", "n_reviews", "beta", "p_corrected")


def compute_word_associations_by_item(
    reviews: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    k: int = NUM_TOP_WORDS,
    min_reviews: int = MIN_ITEM_REVIEWS,
) -> DataFrame:
    """Find the words most associated with high and low ratings per item with enough reviews."""
    vocabulary = build_vocabulary(reviews, vocabulary_size)
    correlations = grouped_correlations(
        reviews.filter("asin IS NOT NULL"), ["asin"], vocabulary
    )
    fits = correlations.filter(F.col("n") >= min_reviews).selectExpr(
        "asin", "word", "r_xy AS beta"
    )
    return select_extreme_terms(fits, ["asin"], k).select(
        "asin", "direction", "rank", "word", "beta"
    )


def compute_word_effects_by_year(
    reviews: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute each word's ``mean_frequency`` and ``beta`` per UTC year over a shared vocabulary."""
    # There are few years, so aggregating every token is cheaper than tokenising a second time.
    summary = WordSummary.of(
        reviews.withColumn("year", utc_year("unix_review_time")), ["year"]
    )
    token_stats = materialize(summary.tokens)
    vocabulary = select_top_tokens(
        token_stats.groupBy("token").agg(F.sum("n").alias("n")), vocabulary_size
    )
    yearly_summary = WordSummary(
        filter_by_vocabulary(token_stats, vocabulary),
        materialize(summary.ratings),
        ("year",),
    )
    correlations = yearly_summary.padded(vocabulary).correlations()
    return correlations.selectExpr(
        "word", "year", "n", "mean_frequency", "r_xy AS beta"
    )


def compute_word_effects_within_item(
    reviews: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute each word's ``beta, df, t`` with item fixed effects.

    This removes the effect of words that merely identify good or bad products. Per-item centred
    sums are aggregated across items, which avoids joining reviews to their item's means.
    """
    item_reviews = reviews.filter("asin IS NOT NULL")
    vocabulary = build_vocabulary(item_reviews, vocabulary_size)
    grouped_by_word = grouped_correlations(item_reviews, ["asin"], vocabulary).groupBy(
        "word"
    )
    word_stats = grouped_by_word.agg(
        F.expr("sum(cxx) AS cxx"), F.expr("sum(cxy) AS cxy")
    )
    rating_stats = WordSummary.of(item_reviews, ["asin"]).ratings.selectExpr(
        "sum(IF(low < high, m2, NULL)) AS cyy", "sum(n_rows) - count(*) - 1 AS df"
    )
    fits = with_scalars(word_stats, rating_stats).selectExpr(
        "word",
        f"{correlation_sql('cxy', 'cxx', 'cyy')} AS beta",
        "df",
        "beta * beta AS r_squared",
        "1D AS tolerance",
    )
    return fits.select("word", "beta", "df", t_statistic())


def compute_sampled_word_effects(
    reviews: DataFrame, design: Design, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute each word's ``beta_sample`` on a hash sample and ``beta_full`` on all reviews."""
    correlations = vocabulary_correlations(reviews, vocabulary_size)
    full_effects = materialize(correlations.selectExpr("word", "r_xy AS beta_full"))
    vocabulary = full_effects.selectExpr("word AS token")
    sample = materialize(
        sample_by_key_hash(reviews, design).select("tokens", "overall", "verified")
    )
    sample_correlations = (
        WordSummary.of(sample, vocabulary=vocabulary).padded(vocabulary).correlations()
    )
    return sample_correlations.selectExpr(
        "word", "n AS n_sample", "r_xy AS beta_sample"
    ).join(full_effects, "word")


def compare_word_effects(
    before: WordSummary, after: WordSummary, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return ``word, n, beta, beta_before, is_new`` for the later summary's vocabulary."""
    current = after.commonest(vocabulary_size)
    previous = WordSummary(
        filter_by_vocabulary(before.tokens, current.tokens), before.ratings
    )
    previous_effects = previous.correlations().selectExpr("word", "r_xy AS beta_before")
    previous_vocabulary = before.commonest(vocabulary_size).tokens.selectExpr(
        "token AS word", "false AS is_new"
    )
    return (
        current.correlations()
        .selectExpr("word", "n_occurrences AS n", "r_xy AS beta")
        .join(F.broadcast(previous_effects), "word", "left")
        .join(F.broadcast(previous_vocabulary), "word", "left")
        .fillna(True, ["is_new"])
    )
