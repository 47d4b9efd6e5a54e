"""Compare each exact plan with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starsift.plans import (
    collections,
    collections_sql,
    custom,
    custom_sql,
    feeds,
    feeds_sql,
    neighbors,
    neighbors_sql,
    ratings,
    ratings_sql,
    samples,
    samples_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
    words,
    words_sql,
)
from starsift.session import configured
from starsift.sources.tables import SCHEMAS
from tests.odd_tables import write_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

EXPECTED = {
    feeds.load_reviews: feeds_sql.VALID_REVIEWS,
    feeds.load_withdrawals: feeds_sql.VALID_TRANSACTIONS,
    feeds.review_feed_audit: feeds_sql.FEED_AUDIT,
    words.word_association_report: words_sql.FEED_WORD_ASSOCIATIONS,
    words.word_associations: words_sql.SIMPLE_WORD_ASSOCIATIONS,
    words.word_associations_controlled: words_sql.CONTROLLED_WORD_ASSOCIATIONS,
    words.tokenize: words_sql.TOKEN_POSITIONS,
    words.token_counts: words_sql.TOKEN_COUNTS,
    words.export_token_counts: words_sql.EXPORTED_TOKEN_COUNTS,
    words.usable_reviews: words_sql.USABLE_REVIEWS,
    words.top_vocabulary: words_sql.VOCABULARY_COVERAGE,
    words.relative_frequencies: words_sql.RELATIVE_FREQUENCIES,
    words.term_observations: words_sql.TERM_OBSERVATIONS,
    words.word_effects_controlled: words_sql.CONTROLLED_WORD_EFFECTS,
    words.significant_tokens: words_sql.SIGNIFICANT_TOKENS,
    words.word_associations_by_item: words_sql.ITEM_WORD_ASSOCIATIONS,
    words.word_effects_by_year: words_sql.YEARLY_WORD_EFFECTS,
    words.extreme_terms_by_year: words_sql.YEARLY_EXTREME_TERMS,
    words.word_effects_within_item: words_sql.WITHIN_ITEM_WORD_EFFECTS,
    words.sampled_word_effects: words_sql.SAMPLED_WORD_EFFECTS,
    words.refresh_word_effects: words_sql.WORD_EFFECT_CHANGES,
    trends.standardize_ratings: trends_sql.RATING_Z_SCORES,
    trends.standardize_amounts: trends_sql.AMOUNT_Z_SCORES,
    trends.item_rating_trends: trends_sql.ITEM_RATING_TRENDS,
    trends.item_length_effects: trends_sql.ITEM_LENGTH_EFFECTS,
    trends.reviewer_length_fits: trends_sql.REVIEWER_LENGTH_FITS,
    trends.reviewer_length_fits_controlled: trends_sql.CONTROLLED_REVIEWER_LENGTH_FITS,
    trends.reviewer_rating_trends: trends_sql.REVIEWER_RATING_TRENDS,
    trends.user_amount_trends: trends_sql.USER_AMOUNT_TRENDS,
    ratings.current_ratings: ratings_sql.LATEST_RATINGS,
    ratings.supported_ratings: ratings_sql.SUPPORTED_RATINGS,
    ratings.pooled_supported_ratings: ratings_sql.COMBINED_SUPPORTED_RATINGS,
    ratings.upsert_latest_ratings: ratings_sql.MERGED_RATINGS,
    ratings.item_profiles: ratings_sql.ITEM_PROFILES,
    ratings.user_profiles: ratings_sql.USER_PROFILES,
    ratings.item_profile_pages: ratings_sql.ITEM_PROFILE_PAGES,
    ratings.user_profile_pages: ratings_sql.USER_PROFILE_PAGES,
    ratings.rating_history: ratings_sql.RATING_HISTORY,
    ratings.rated_together_rules: ratings_sql.CO_RATING_RULES,
    ratings.target_means: ratings_sql.TARGET_MEANS,
    ratings.rating_core: ratings_sql.RATING_CORE,
    neighbors.predict_ratings: neighbors_sql.FEED_PREDICTIONS,
    neighbors.co_rated_pairs: neighbors_sql.CO_RATED_PAIRS,
    neighbors.item_similarity: neighbors_sql.TARGET_SIMILARITIES,
    neighbors.positive_similarities: neighbors_sql.POSITIVE_SIMILARITIES,
    neighbors.target_neighbors: neighbors_sql.TARGET_NEIGHBORS,
    neighbors.all_item_neighbors: neighbors_sql.ALL_NEIGHBORS,
    neighbors.refresh_item_neighbors: neighbors_sql.NEIGHBOR_CHANGES,
    neighbors.text_item_neighbors: neighbors_sql.TEXT_NEIGHBORS,
    neighbors.item_families: neighbors_sql.ITEM_FAMILIES,
    neighbors.neighbor_ratings: neighbors_sql.NEIGHBOR_RATINGS,
    neighbors.weighted_ratings: neighbors_sql.WEIGHTED_RATINGS,
    neighbors.still_open_predictions: neighbors_sql.UNRATED_PREDICTIONS,
    neighbors.predictions_by_item: neighbors_sql.NESTED_PREDICTIONS,
    neighbors.completed_target_rows: neighbors_sql.COMPLETED_TARGET_ROWS,
    neighbors.explain_predictions: neighbors_sql.PREDICTION_WEIGHTS,
    neighbors.recommend_top_items: neighbors_sql.TOP_RECOMMENDATIONS,
    neighbors.backtest_recommendations: neighbors_sql.RECOMMENDATION_OUTCOMES,
    neighbors.evaluate_predictions: neighbors_sql.HELD_OUT_ERRORS,
    neighbors.target_coverage: neighbors_sql.TARGET_COVERAGE,
    samples.exact_sample_stats: samples_sql.EXACT_SAMPLE_STATS,
    samples.hash_sample_stats: samples_sql.HASH_SAMPLE_STATS,
    samples.sampler_comparison: samples_sql.SAMPLER_COMPARISON,
    samples.withdrawal_stats: samples_sql.LEDGER_STATS,
    samples.user_amount_stats: samples_sql.USER_AMOUNT_STATS,
    samples.ledger_users: samples_sql.LEDGER_USERS,
    samples.exact_reviewer_sample: samples_sql.SAMPLED_REVIEWERS,
    samples.panel_withdrawals: samples_sql.PANEL_WITHDRAWALS,
    samples.active_user_histories: samples_sql.ACTIVE_USER_HISTORIES,
    samples.exact_sample_rows: samples_sql.SAMPLED_USER_HISTORIES,
    samples.weighted_user_sample: samples_sql.PRIORITY_SAMPLE,
    samples.hash_sample_reviews: samples_sql.PANEL_REVIEWS,
    samples.bucket_sample_spread: samples_sql.BUCKET_ESTIMATES,
    samples.sample_mean_interval: samples_sql.MEAN_CONFIDENCE_INTERVAL,
    samples.monthly_sample_stats: samples_sql.MONTHLY_PANEL_STATS,
    collections.word_count: collections_sql.WORD_COUNTS,
    collections.letter_stats: collections_sql.LETTER_STATS,
    collections.document_words: collections_sql.DOCUMENT_WORDS,
    collections.letter_counts: collections_sql.LETTER_COUNTS,
    collections.set_difference: collections_sql.SET_DIFFERENCE,
    collections.set_difference_only_once: collections_sql.SINGLE_OCCURRENCE_ELEMENTS,
    collections.set_overlaps: collections_sql.SET_OVERLAPS,
    collections.to_sparse_matrix: collections_sql.NON_ZERO_CELLS,
    collections.sparse_matrix_product: collections_sql.MATRIX_PRODUCT,
    collections.keyed_sum: collections_sql.KEYED_SUMS,
    custom.adjacent_word_pairs: custom_sql.WORD_PAIRS,
    custom.median_amounts: custom_sql.MEDIAN_USER_AMOUNTS,
    custom.word_spread: custom_sql.WORD_DOCUMENT_STATS,
    streams.stream_withdrawals: feeds_sql.VALID_TRANSACTIONS,
    streams.stream_key_sample: streams_sql.PANEL_TRANSACTIONS,
    streams.stream_sample_stats: streams_sql.USER_SAMPLE_STATS,
    streams.stream_fixed_size_sample: streams_sql.FIXED_SIZE_SAMPLE,
    streams.stream_word_count: collections_sql.WORD_COUNTS,
    streams.stream_letter_stats: collections_sql.LETTER_STATS,
    streams.stream_set_difference: collections_sql.SET_DIFFERENCE,
    streams.stream_latest_ratings: streams_sql.FEED_RATINGS,
    streams.stream_item_means: streams_sql.FEED_ITEM_MEANS,
    streams.stream_word_effects: streams_sql.FEED_WORD_EFFECTS,
    streams.stream_predictions: streams_sql.COMBINED_PREDICTIONS,
}

# Approximate plans, mapped to their expected output for empty tables.
APPROXIMATE_PLANS = {
    words.approx_top_vocabulary: [],
    words.word_permutation_test: [],
    words.joint_word_effects: [],
    words.rating_from_words: [],
    words.review_topics: [],
    ratings.rating_baselines: [],
    ratings.factor_model_ratings: [],
    ratings.factor_item_neighbors: [],
    neighbors.approx_item_neighbors: [],
    samples.bootstrap_sample_error: [(0, None, None, None, None)],
    samples.approx_distinct_users: [("all", 0, 0)],
    collections.approx_set_difference: [],
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request, spark):
    """Yield a data directory. Edge-case tables use large-input settings and a time zone far from UTC."""
    if request.param == "sample":
        yield str(request.getfixturevalue("data_root") / "sf0.01")
    elif request.param == "empty":
        yield request.getfixturevalue("empty_dir")
    else:
        with configured(
            spark,
            {**LARGE_INPUT_SETTINGS, "spark.sql.session.timeZone": "Pacific/Auckland"},
        ):
            yield request.getfixturevalue("odd_dir")


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future per selected plan. Plans run concurrently because a single plan leaves most cores idle."""
    selected_plans = {
        item.callspec.params["plan"]: None
        for item in request.session.items
        if item.function is test_plan_matches_its_sql
    }
    pool = ThreadPoolExecutor(6)
    yield {
        plan: pool.submit(lambda plan_fn: plan_fn(spark, tables).toArrow(), plan)
        for plan in selected_plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_plan_matches_its_sql(plan, tables, results):
    expected = run_sql(EXPECTED[plan], tables)
    assert_same_rows(results[plan].result(), expected)


@pytest.mark.parametrize("plan", APPROXIMATE_PLANS, ids=lambda plan: plan.__name__)
def test_approximate_plan_handles_empty_tables(plan, spark, empty_dir):
    assert collect_sorted_rows(plan(spark, empty_dir)) == APPROXIMATE_PLANS[plan]
