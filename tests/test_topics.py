import random

import numpy as np
import pytest

from starsift.jobs.words import report_topics
from starsift.operators.topics import TopicModel, TopicSettings
from tests.support import create_df, collect_sorted_rows

SCHEMA = "review_id bigint, overall double, review_text string"
# Mean review rating per synthetic topic. Each topic's words are prefixed with its name.
TOPIC_RATINGS = {"broken": 1.5, "parcel": 3.0, "tasty": 4.5}


def generate_reviews(seed, count):
    rng = random.Random(seed)
    for review_id in range(count):
        topic = list(TOPIC_RATINGS)[review_id % 3]
        words = [f"{topic}{rng.randrange(12)}" for _ in range(rng.randint(5, 20))]
        rating = TOPIC_RATINGS[topic] + rng.choice([-0.5, 0.5])
        yield review_id, (
            None if review_id % 10 == 0 else rating
        ), "The " + ", and ".join(words) + "!"


REVIEWS_WITHOUT_TERMS = [(-1, 3.0, None), (-2, float("nan"), ""), (-3, 1.0, "the, 42!")]


@pytest.fixture(scope="module")
def learnt(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("topics"))
    reviews_df = create_df(
        spark, SCHEMA, [*generate_reviews(1, 900), *REVIEWS_WITHOUT_TERMS]
    )
    return (
        output_dir,
        report_topics(
            reviews_df, output_dir, TopicSettings(n_topics=3, n_steps=20)
        ).collect(),
    )


def test_recovers_synthetic_topics_and_mean_ratings(learnt):
    topics_by_name = {row.words[0].rstrip("0123456789"): row for row in learnt[1]}
    assert topics_by_name.keys() == TOPIC_RATINGS.keys()
    for name, row in topics_by_name.items():
        assert all(word.startswith(name) for word in row.words)
        assert row.n_reviews == 300
        assert row.mean_rating == pytest.approx(TOPIC_RATINGS[name], abs=0.15)
    assert topics_by_name["broken"].beta < -0.7 and topics_by_name["tasty"].beta > 0.7
    assert (
        topics_by_name["tasty"].p_corrected < 1e-9
        and topics_by_name["parcel"].p_corrected > 0.05
    )


def test_saves_topic_distribution_for_each_review_with_terms(spark, learnt):
    distributions_df = spark.read.parquet(f"{learnt[0]}/topic_shares")
    distributions = dict(
        collect_sorted_rows(distributions_df.select("review_id", "shares"))
    )
    assert [
        distributions.pop(review_id) for review_id, *_ in REVIEWS_WITHOUT_TERMS
    ] == [None] * 3
    assert np.sum(list(distributions.values()), axis=1) == pytest.approx(np.ones(900))
    totals_df = (
        spark.read.parquet(f"{learnt[0]}/topic_words")
        .groupBy("topic")
        .sum("probability")
    )
    assert [total for _, total in collect_sorted_rows(totals_df)] == pytest.approx(
        [1, 1, 1]
    )


def test_saved_model_infers_topics_for_unseen_reviews(spark, learnt):
    topic_names = {row.topic: row.words[0].rstrip("0123456789") for row in learnt[1]}
    unseen_df = create_df(spark, SCHEMA, list(generate_reviews(2, 60)))
    for review_id, _, distribution in collect_sorted_rows(
        TopicModel.load(spark, learnt[0]).shares(unseen_df)
    ):
        assert (
            topic_names[np.argmax(distribution)] == list(TOPIC_RATINGS)[review_id % 3]
        )


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no topic model"):
        TopicModel.load(spark, str(tmp_path))
