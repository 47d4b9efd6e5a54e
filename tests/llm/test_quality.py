import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from starsift.llm.quality import (
    QualityModel,
    QualityRules,
    calibrate_min_score,
    fit_quality_model,
    evaluate_quality,
)
from starsift.llm.tables import read_table, read_trusted_ids
from tests.llm.corpora import documents, prose, spam
from tests.support import assert_rows, create_df, collect_sorted_rows

TEXTS = [*map(prose, range(30)), *map(spam, range(30, 36))]


def ids(spark, doc_ids):
    return create_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def compute_ngram_buckets(text, n_buckets):
    tokens = [token.encode() for token in re.findall(r"\w+|[^\w\s]+", text)]
    unigrams = [xxhash.xxh64_intdigest(token, 42) for token in tokens]
    bigrams = map(xxhash.xxh64_intdigest, tokens[1:], unigrams)
    return [ngram_hash % n_buckets for ngram_hash in (*unigrams, *bigrams)]


def test_scores_are_mean_log_ratios_of_two_multinomials(spark):
    docs = documents(spark, TEXTS)
    model = fit_quality_model(
        docs, ids(spark, [*range(10), 0, 0, None, 99]), 256, prior=1
    )

    doc_buckets = [compute_ngram_buckets(text, 256) for text in TEXTS]
    raw_counts, trusted_counts = (
        np.bincount(sum(subset, []), minlength=256)
        for subset in (doc_buckets, doc_buckets[:10])
    )
    raw_probs = raw_counts / raw_counts.sum()
    target_probs = (
        raw_probs * (trusted_counts + 1) / (raw_probs * trusted_counts.sum() + 1)
    )
    target_probs /= target_probs.sum()
    expected = list(
        enumerate(
            float(np.log(target_probs[b] / raw_probs[b]).mean()) for b in doc_buckets
        )
    )
    assert_rows(
        evaluate_quality(docs, model).select("doc_id", "quality_score"), expected, 1e-6
    )


@pytest.mark.parametrize("calibrated", [False, True])
def test_classifies_held_out_documents(spark, data_root, calibrated):
    data_dir = data_root / "sf0.01"
    docs = read_table(spark, str(data_dir), "documents")
    trusted_ids = read_trusted_ids(spark, str(data_dir)).filter("doc_id % 2 = 0")
    model = fit_quality_model(docs, trusted_ids)
    rules = QualityRules()
    if calibrated:
        rules = QualityRules(
            min_score=calibrate_min_score(docs.join(trusted_ids, "doc_id"), model)
        )
    kept_by_id = dict(
        collect_sorted_rows(
            evaluate_quality(docs, model, rules).select("doc_id", "kept")
        )
    )
    labels = collect_sorted_rows(pq.read_table(data_dir / "labels.parquet"))
    confusion_matrix = Counter(
        (quality, kept_by_id[i]) for i, quality, _ in labels if i % 2
    )
    assert confusion_matrix[1, True] >= 20 * max(confusion_matrix[1, False], 1)
    assert confusion_matrix[0, False] >= 10 * max(confusion_matrix[0, True], 1)


def test_only_rules_apply_without_trusted_documents(spark):
    docs = documents(spark, [prose(1), spam(2), "too short", None])
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, ids(spark, []), n_buckets=64)
    )
    expected = [(0, 0.0, True), (1, 0.0, True), (2, 0.0, False), (3, None, False)]
    assert (
        collect_sorted_rows(scored_df.select("doc_id", "quality_score", "kept"))
        == expected
    )


def test_trusted_id_limit_is_independent_of_order_and_partitioning(spark):
    docs = documents(spark, TEXTS)
    first, second, unbounded = (
        fit_quality_model(docs.repartition(n), ids(spark, doc_ids), 64, max_trusted)
        for n, doc_ids, max_trusted in (
            (1, range(30), 5),
            (4, range(29, -1, -1), 5),
            (1, range(30), 30),
        )
    )
    assert first == second != unbounded


@pytest.mark.parametrize(
    ("min_score", "kept"), [(-0.5, True), (math.nextafter(-0.5, 0), False)]
)
def test_thresholds_are_inclusive(spark, min_score, kept):
    filler = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(filler[:10]),
        " ".join(filler[:9]),
        " ".join([*"abcde", *filler, *"abcde"]),
        " ".join([*"abcde", *filler[1:], *"abcde"]),
    ]
    rules = QualityRules(min_score=min_score)
    scored_df = evaluate_quality(documents(spark, texts), QualityModel([-0.5]), rules)
    expected = [(0, 0, kept), (1, 0, False), (2, 10, kept), (3, 10, False)]
    assert (
        collect_sorted_rows(scored_df.select("doc_id", "n_repeat_words", "kept"))
        == expected
    )
