"""Test that operators that shuffle return the same rows after repeated shuffle output loss."""

import pytest

from starsift.llm import plans
from tests.support import assert_same_rows, losing_shuffles

PLANS_WITH_SHUFFLE = (
    plans.document_quality,
    plans.benchmark_contamination,
    plans.language_model_scores,
    plans.repeated_lines,
    plans.near_duplicates,
    plans.shard_manifest,
    plans.dataset_manifest,
    plans.top_phrases,
)


@pytest.mark.parametrize("plan", PLANS_WITH_SHUFFLE, ids=lambda plan: plan.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_corpus, plan):
    expected = plan(spark, sample_corpus).toArrow()
    with losing_shuffles(spark):
        assert_same_rows(plan(spark, sample_corpus), expected)
