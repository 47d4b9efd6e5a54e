"""Compare each corpus query with its brute-force reference on sample, edge-case and empty tables."""

import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from starsift.llm import plans, plans_sql
from starsift.llm.__main__ import main
from starsift.llm.merkle import FIELDS
from starsift.llm.tables import SCHEMAS
from starsift.llm.url_filter import UrlVocabulary
from tests.llm import brute_force
from tests.llm.corpora import read_columns, read_pairs
from tests.support import assert_rows, assert_same_rows, collect_sorted_rows, run_sql

EXPECTED = {
    plans.benchmark_contamination: plans_sql.BENCHMARK_CONTAMINATION,
    plans.repeated_lines: plans_sql.REPEATED_LINES,
}


@pytest.fixture
def docs(corpus):
    return read_pairs(corpus, "documents")


def select_leading_columns(df, schema):
    """Assert that the leading columns match the schema and return them as an Arrow table."""
    fields = [tuple(field.split()) for field in schema.split(",")]
    assert df.dtypes[: len(fields)] == fields
    return df.toArrow().select(range(len(fields)))


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_query_matches_reference_sql(spark, corpus, plan):
    assert_same_rows(plan(spark, corpus), run_sql(EXPECTED[plan], corpus, SCHEMAS))


def test_document_quality(spark, corpus, docs):
    result = select_leading_columns(
        plans.document_quality(spark, corpus),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    labels = read_columns(corpus, "labels", ["doc_id", "quality", "toxic"])
    trusted_ids = {i for i, quality, toxic in labels if quality == 1 and toxic != 1} - {
        None
    }
    scored_rows = zip(
        brute_force.quality_measures(docs),
        brute_force.quality_scores(docs, trusted_ids),
    )
    assert_rows(
        result, [(*row, not row[-1] and score >= -0.25) for row, score in scored_rows]
    )
    verdicts = set(collect_sorted_rows(result.select(["base_failed", "kept"])))
    assert verdicts == (
        {(True, False), (False, False), (False, True)} if docs else set()
    )


def test_document_token_counts(spark, corpus, docs, tokenizer):
    result = select_leading_columns(
        plans.document_token_counts(spark, corpus),
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    )
    assert_rows(result, list(brute_force.token_counts(docs, tokenizer)))


def test_benchmark_contamination(spark, corpus, docs):
    result = select_leading_columns(
        plans.benchmark_contamination(spark, corpus),
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
    )
    assert_rows(
        result, list(brute_force.contamination(docs, read_pairs(corpus, "benchmark")))
    )


def test_language_model_scores(spark, corpus, docs):
    result = select_leading_columns(
        plans.language_model_scores(spark, corpus),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )
    held_out = {
        i: None if i is None else zlib.crc32(b"%d" % i) % 10 == 0 for i, _ in docs
    }
    train_texts = [text for i, text in docs if held_out[i] is False]
    model = brute_force.Katz(train_texts, plans.MODEL_ORDER)
    train_tokens = model.after[()].total()
    expected = [
        (i, held_out[i], n, k, train_tokens, *scores)
        for i, n, k, *scores in model.scores(docs)
    ]
    assert_rows(result, expected)


def test_personal_data(spark, corpus, docs):
    result = select_leading_columns(
        plans.personal_data(spark, corpus),
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string",
    )
    assert_rows(result.drop_columns("spans"), list(brute_force.base_pii(docs)))
    reported_spans = {
        (row[0], span)
        for row in collect_sorted_rows(result)
        for span in row[-1].split(",")
    }
    for doc_id, text in docs:
        for span in brute_force.base_pii_spans(text):
            assert (doc_id, "{}:{}:{}".format(*span)) in reported_spans


def test_repeated_lines(spark, corpus, docs):
    result = select_leading_columns(
        plans.repeated_lines(spark, corpus),
        "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    )
    deduped_rows = brute_force.remove_repeated_lines(docs)
    assert_rows(
        result, [(*counts, brute_force.sha256(text)) for *counts, text in deduped_rows]
    )


def test_token_round_trips(spark, corpus, docs, tokenizer):
    result = select_leading_columns(
        plans.token_round_trips(spark, corpus),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    assert_rows(result, list(brute_force.round_trips(docs, tokenizer)))


def test_near_duplicates(spark, corpus, docs):
    result = select_leading_columns(
        plans.near_duplicates(spark, corpus),
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    assert_rows(result, list(brute_force.near_duplicates(docs)))


def test_url_verdicts(spark, corpus):
    result = select_leading_columns(
        plans.url_verdicts(spark, corpus),
        "page_id bigint, host string, path string, rule string, verdict string",
    )
    pages = read_pairs(corpus, "pages")
    vocabulary = UrlVocabulary.read()
    expected = [
        (*fields, verdict or brute_force.url_verdict(url, vocabulary))
        for (_, url), (*fields, verdict) in zip(
            pages, brute_force.match_url_rules(pages, plans.URL_RULES)
        )
    ]
    assert_rows(result, expected)


def test_shard_manifest(spark, corpus, docs):
    result = select_leading_columns(
        plans.shard_manifest(spark, corpus),
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int",
    )
    assignments = brute_force.assign_shards(docs, plans.N_SHARDS)
    assert_rows(
        result,
        [(*record, "bytes", shard, slot, None) for *record, shard, slot in assignments],
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, data_root):
    manifest = plans.shard_manifest(spark, str(data_root / "sf0.01")).toPandas()
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == plans.N_SHARDS
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert manifest.groupby("text_crc32").shard.nunique().max() == 1


def test_dataset_manifest(spark, corpus):
    records = read_columns(corpus, "documents", FIELDS)
    expected = [
        (
            record[0],
            *digests,
            [{"before": before, "after": after} for before, after in proof],
        )
        for record, *digests, proof in brute_force.manifest(records)
    ]
    assert_rows(plans.dataset_manifest(spark, corpus), expected)


def test_page_texts(spark, corpus):
    result = select_leading_columns(
        plans.page_texts(spark, corpus),
        "page_id bigint, url string, text string, n_chars bigint",
    )
    expected = []
    for page_id, url, source in read_columns(
        corpus, "pages", ["page_id", "url", "html"]
    ):
        article = "".join(
            re.findall("<article>(.*)</article>", source or "", re.DOTALL)
        )
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(result, expected)


def test_top_phrases(spark, corpus):
    result = select_leading_columns(
        plans.top_phrases(spark, corpus),
        "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, "
        "score bigint",
    )
    texts = read_columns(corpus, "documents", ["lang", "text"])
    assert_rows(result, list(brute_force.collocations(texts)))


def test_cli_runs_query(spark, odd_corpus, tmp_path):
    main(["shard_manifest", odd_corpus, "--output", str(tmp_path)])
    assert len(pq.read_table(tmp_path / "result")) == len(
        read_pairs(odd_corpus, "documents")
    )
    assert len(list(tmp_path.glob("slot-map-*.json"))) == 1
