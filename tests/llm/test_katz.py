import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import ngram_tables
from starsift.llm.katz import (
    UNIT,
    KatzModel,
    good_turing_discounts,
    probability,
    score_documents,
    train_katz,
)
from starsift.llm.ngram_tables import ShardLayout, Ngrams
from starsift.llm.numbered_corpus import FIRST_WORD, number_words
from starsift.session import configured
from tests.llm import brute_force
from tests.llm.corpora import documents, prose
from tests.support import assert_rows

# "always" has a single successor that is too frequent to be discounted, so no backoff mass is freed.
TRAINING = [*(prose(seed, 150) for seed in range(12)), *["Always this"] * 9, "", None]
HELD_OUT = [prose(99), "always unheard-of words", "this always", ""]
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}
SCORING_APPLICATION = """
import sys

from starsift.llm.katz import KatzModel, score_documents
from starsift.llm.numbered_corpus import number_words
from starsift.session import build_session

folder = sys.argv[1]
settings = {"spark.checkpoint.dir": f"{folder}/checkpoints", "spark.sql.shuffle.partitions": "2"}
spark = build_session("scoring", "local[2]", settings)
model = KatzModel.load(spark, f"{folder}/model")
corpus = number_words(spark.read.parquet(f"{folder}/docs"), vocabulary=model.vocabulary)
score_documents(corpus, model).write.parquet(f"{folder}/scores")
"""


@pytest.fixture(scope="module")
def numbered(spark):
    with configured(spark, SMALL_ARROW_BATCH_SETTINGS):
        docs = documents(spark, TRAINING + HELD_OUT)
        return number_words(docs, training=F.col("doc_id") < len(TRAINING))


@pytest.fixture(scope="module")
def trigrams(numbered):
    return train_katz(numbered, order=3, n_shards=5)


def as_dict(table):
    shards = table.shards.toArrow()
    ngrams = table.layout.ngrams(shards).tolist()
    entries = dict(zip(map(tuple, ngrams), table.layout.values(shards)))
    assert len(entries) == len(ngrams)
    return entries


@pytest.mark.parametrize("order", [1, 3])
def test_scores_across_blocks_and_shards_match_brute_force(numbered, trigrams, order):
    model = trigrams if order == 3 else train_katz(numbered, order)
    expected = brute_force.Katz(TRAINING, order).scores(enumerate(TRAINING + HELD_OUT))
    assert numbered.blocks.count() > 5
    assert_rows(score_documents(numbered, model), list(expected))


def test_conditional_probabilities_sum_to_one(trigrams):
    counts = list(map(as_dict, trigrams.counts))
    contexts = [{(): trigrams.empty_context}, *map(as_dict, trigrams.contexts)]
    word_ids = range(FIRST_WORD + trigrams.vocabulary.count())
    for history in [*contexts[2], (0, 0), (0, FIRST_WORD)]:
        suffixes = [history[2:], history[1:], history]
        ngram_counts = [
            np.array([table.get((*suffix, word_id), [0])[0] for word_id in word_ids])
            for table, suffix in zip(counts, suffixes)
        ]
        masses = [
            np.array([table.get(suffix, [0, 0, 0])])
            for table, suffix in zip(contexts, suffixes)
        ]
        probabilities = probability(ngram_counts, masses, trigrams.discounts)
        assert probabilities.min() > 0
        assert probabilities.sum() == pytest.approx(1, abs=1e-13)


def test_scores_larger_corpus_against_replicated_tables(spark, numbered, monkeypatch):
    model = train_katz(numbered, order=2)
    monkeypatch.setattr(ngram_tables, "NGRAMS_PER_SHARD", 100)
    texts = HELD_OUT * 5
    with configured(spark, SMALL_ARROW_BATCH_SETTINGS):
        new_corpus = number_words(documents(spark, texts), vocabulary=model.vocabulary)
    expected = brute_force.Katz(TRAINING, 2).scores(enumerate(texts))
    assert_rows(score_documents(new_corpus, model), list(expected))


def test_saved_model_scores_match_with_multi_hop_routing(
    spark, numbered, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngram_tables, "NGRAMS_PER_SHARD", 500)
    train_katz(numbered, order=2, n_shards=7, fan_out=3).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    assert model.counts[0].layout.spans == [3, 1]
    tables = [
        model.vocabulary,
        *(table.shards for table in (*model.counts, *model.contexts)),
    ]
    assert all(str(tmp_path) in path for table in tables for path in table.inputFiles())
    expected = brute_force.Katz(TRAINING, 2).scores(enumerate(TRAINING + HELD_OUT))
    assert_rows(score_documents(numbered, model), list(expected))


def test_saved_model_scores_match_in_separate_spark_application(
    spark, trigrams, tmp_path
):
    trigrams.save(f"{tmp_path}/model")
    documents(spark, HELD_OUT).write.parquet(f"{tmp_path}/docs")
    command = [sys.executable, "-c", SCORING_APPLICATION, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    expected = brute_force.Katz(TRAINING, 3).scores(enumerate(HELD_OUT))
    assert_rows(spark.read.parquet(f"{tmp_path}/scores"), list(expected))


@pytest.mark.parametrize("n_shards", [4096, 200_000, 20_000_000])
def test_routing_batches_ngrams_regardless_of_shard_count(n_shards):
    bigrams = np.random.default_rng(0).integers(FIRST_WORD, 10**6, size=(450_000, 2))
    _, addresses, _ = ShardLayout(n_shards, 2, 1, 10**6, 255).route(bigrams, hop=0)
    assert len(bigrams) / len(addresses) > 100


def test_good_turing_smooths_noisy_counts_of_counts():
    discounts = (
        good_turing_discounts({1: 9000, 2: 1500, 3: 450, 4: 300, 5: 280, 6: 90}, 5)
        / UNIT
    )
    assert 0.9 < discounts[4] < 1.3


def test_rejects_corpus_with_mismatched_vocabulary(spark, trigrams):
    with pytest.raises(ValueError, match="model's vocabulary"):
        score_documents(number_words(documents(spark, ["other"])), trigrams)


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(counts_of_counts, 5) / UNIT
    discounted_mass = sum(n * discounts[count] for count, n in counts_of_counts.items())
    assert discounted_mass == pytest.approx(1000, abs=0.02)
    assert (discounts[0], discounts[6]) == (0, 0)
    assert good_turing_discounts({2: 7}, 2).tolist() == [0, UNIT // 2, UNIT // 2, 0]


def test_frequent_first_word_does_not_skew_shards():
    bigrams = np.random.default_rng(0).integers(FIRST_WORD, 10**6, size=(90_000, 2))
    bigrams[::3, 0] = FIRST_WORD
    layout = ShardLayout(n_shards=50, order=2, width=1, max_word=10**6, max_value=255)
    partial_sums = layout.partial_sums(
        Ngrams.of(bigrams), np.ones((len(bigrams), 1), np.int64)
    )
    shard_sizes = list(map(len, partial_sums["values"].to_pylist()))
    assert len(shard_sizes) == 50
    assert max(shard_sizes) < 2.5 * np.mean(shard_sizes)


@pytest.mark.parametrize("largest", [5, 2**25, 2**40, 2**62])
def test_deduplicates_ngrams_regardless_of_word_id_range(largest):
    ngrams = np.random.default_rng(1).choice(
        [0, 1, largest - 1, largest], size=(500, 3)
    )
    result = Ngrams.of(ngrams)
    assert (result.distinct == np.unique(ngrams, axis=0)).all()
    assert (result.distinct[result.places] == ngrams).all()
