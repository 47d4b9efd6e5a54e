import pyarrow as pa
import pytest

from starsift.llm import batches, numbered_corpus
from starsift.llm.katz import score_documents, train_katz
from starsift.llm.numbered_corpus import number_words
from starsift.session import configured
from tests.llm import brute_force
from tests.llm.corpora import documents, prose
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture
def portions_of_three_rows(spark, monkeypatch):
    monkeypatch.setattr(batches, "PORTION_BYTES", 1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield


def test_hot_key_lookups_are_processed_in_chunks(spark, portions_of_three_rows):
    def count_rows(queries, lookup):
        n_queries, n_lookup_rows = (
            pa.repeat(len(table), len(queries)) for table in (queries, lookup)
        )
        return pa.table(
            {"id": queries["id"], "n_known": n_lookup_rows, "n_asked": n_queries}
        )

    queries_df = spark.range(90).selectExpr("id", "IF(id < 60, 0, id % 3 + 1) AS key")
    lookup_df = spark.range(9).selectExpr(
        "CASE WHEN id < 7 THEN 0L WHEN id = 7 THEN 1L END AS key"
    )
    schema = "id bigint, n_known bigint, n_asked bigint"
    actual = collect_sorted_rows(
        batches.answer_groups(queries_df, lookup_df, ["key"], count_rows, schema)
    )
    expected = [(i, 7 if i < 60 else int(i % 3 == 0)) for i in range(90)]
    assert sorted(row[:2] for row in actual) == expected
    assert max(row[2] for row in actual) == 3


def test_language_model_is_independent_of_chunk_size(spark, portions_of_three_rows):
    rows = [(i, prose(i, 30)) for i in range(40)]
    corpus = number_words(documents(spark, rows))
    expected = brute_force.Katz([text for _, text in rows], 2).scores(rows)
    assert_rows(
        score_documents(corpus, train_katz(corpus, 2, n_shards=2)), list(expected)
    )


def test_large_vocabulary_stays_sharded_for_small_corpus(spark, monkeypatch):
    answer_groups = numbered_corpus.answer_groups
    shard_sizes = []

    def record_shard_sizes(queries_df, lookup_df, *args):
        words = lookup_df.selectExpr("shard", "explode(words)")
        shard_sizes.extend(
            n for _, n in collect_sorted_rows(words.groupBy("shard").count())
        )
        return answer_groups(queries_df, lookup_df, *args)

    large_corpus = number_words(documents(spark, [" ".join(map(str, range(1000)))]))
    monkeypatch.setattr(numbered_corpus, "WORDS_PER_SHARD", 100)
    monkeypatch.setattr(numbered_corpus, "answer_groups", record_shard_sizes)
    number_words(documents(spark, ["7"]), vocabulary=large_corpus.vocabulary)
    assert sum(shard_sizes) == 1000 and max(shard_sizes) < 200
