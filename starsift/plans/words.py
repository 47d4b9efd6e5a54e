"""Plans for review text statistics and word-rating associations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text as text_functions
from starsift.jobs import words as jobs
from starsift.operators import (
    sketches,
    text,
    vocabulary,
    word_effects,
    word_models,
    word_permutations,
)
from starsift.plans.inputs import (
    REVIEWER_PANEL,
    load_review_texts,
    load_tokenized_reviews,
)
from starsift.sources.scratch import resolve_output_dir
from starsift.sources.sinks import write_results
from starsift.sources.tables import empty_table, table_path

# Reviews on or after 2019-01-01 UTC are held out from word model training.
HOLDOUT_START_TIME = 1_546_300_800


def word_association_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the raw feed's top 20 positive and negative words (simple and controlled models)."""
    feed_path = table_path(data_dir, "review_lines")
    return jobs.report_word_associations(
        spark, feed_path, resolve_output_dir(spark, output)
    )


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's top 20 positive and top 20 negative word-rating associations."""
    reviews = load_tokenized_reviews(spark, data_dir)
    return word_effects.word_associations(reviews, models=["simple"]).drop("model")


def word_associations_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's top positive and negative words, controlling for verified purchases."""
    reviews = load_tokenized_reviews(spark, data_dir)
    return word_effects.word_associations(reviews, models=["controlled"]).drop("model")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index of the archive, with one row per token occurrence in each review."""
    tokens = F.posexplode(text_functions.tokenize("review_text")).alias(
        "position", "token"
    )
    return load_review_texts(spark, data_dir).select("review_id", tokens)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the archive."""
    return text.count_tokens(load_review_texts(spark, data_dir), "review_text")


def export_token_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the token counts as Parquet, JSON lines and CSV, and read all three back."""
    return jobs.export_token_counts(
        load_review_texts(spark, data_dir), resolve_output_dir(spark, output)
    )


def usable_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tokenised reviews that are valid for word statistics, for downstream analysis."""
    reviews = load_tokenized_reviews(spark, data_dir).select(
        "review_id", "tokens", "overall", "verified"
    )
    return write_results(reviews, resolve_output_dir(spark, output), "usable_reviews")


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 most frequent tokens with their cumulative corpus coverage."""
    return vocabulary.compute_vocabulary_coverage(
        load_tokenized_reviews(spark, data_dir)
    )


def approx_top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 1000 most frequent tokens with a sketch whose size is independent of cardinality."""
    return sketches.approx_top_tokens(load_review_texts(spark, data_dir), "review_text")


def relative_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the document-term matrix used by the word regressions."""
    frequencies = vocabulary.compute_relative_frequencies(
        load_tokenized_reviews(spark, data_dir)
    )
    return frequencies.select("review_id", "word", "n", "frequency")


def term_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each word's regression input as weighted rows, including zeros, for external tools."""
    return vocabulary.build_term_observations(load_tokenized_reviews(spark, data_dir))


def word_effects_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each word's regression with and without controlling for verified purchases."""
    return word_effects.compute_controlled_word_effects(
        load_tokenized_reviews(spark, data_dir)
    )


def significant_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tokens significantly associated with rating after Bonferroni correction."""
    return word_effects.find_significant_tokens(load_tokenized_reviews(spark, data_dir))


def word_associations_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top positive and negative words for each item with enough reviews."""
    return word_effects.compute_word_associations_by_item(
        load_tokenized_reviews(spark, data_dir)
    )


def word_effects_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's mean frequency and association with rating per year."""
    return word_effects.compute_word_effects_by_year(
        load_tokenized_reviews(spark, data_dir)
    )


def extreme_terms_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 positive and top 20 negative word-rating associations per year."""
    top_terms = word_effects.select_extreme_terms(
        word_effects_by_year(spark, data_dir), ["year"]
    )
    return top_terms.select("year", "direction", "rank", "word", "beta")


def word_effects_within_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's association with rating, using item fixed effects."""
    return word_effects.compute_word_effects_within_item(
        load_tokenized_reviews(spark, data_dir)
    )


def sampled_word_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word effects from a 2% reviewer-level sample with those from the full archive."""
    return word_effects.compute_sampled_word_effects(
        load_tokenized_reviews(spark, data_dir), REVIEWER_PANEL
    )


def refresh_word_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the archive's stored word summary and report the changes."""
    archive = load_review_texts(spark, data_dir)
    feed_path = table_path(data_dir, "review_lines")
    return jobs.refresh_word_effects(
        archive, feed_path, resolve_output_dir(spark, output)
    )


def word_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's p-value, corrected for multiple testing by permuting the ratings."""
    return word_permutations.run_word_permutation_test(
        load_tokenized_reviews(spark, data_dir)
    )


def joint_word_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's association with rating, controlling for all other words."""
    return word_models.compute_joint_word_effects(
        load_tokenized_reviews(spark, data_dir)
    )


def review_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ten topics and per-review topic distributions, and report topic-rating associations."""
    return jobs.report_topics(
        load_review_texts(spark, data_dir), resolve_output_dir(spark, output)
    )


def rating_from_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a word model on reviews before 2019, save it and score the holdout reviews."""
    reviews = load_tokenized_reviews(spark, data_dir)
    is_holdout = F.expr(f"unix_review_time >= {HOLDOUT_START_TIME} IS TRUE")
    model = word_models.fit_word_model(reviews.filter(~is_holdout), exponent=0.5)
    if model is None:
        return empty_table(spark, "review_id bigint, overall double, prediction double")
    output = resolve_output_dir(spark, output)
    model.save(spark, output)
    predictions = word_models.WordModel.load(spark, output).score(
        reviews.filter(is_holdout)
    )
    return predictions.select("review_id", "overall", "prediction")
