"""Tests shared by all operators: passthrough columns, long texts and physical plans."""

import pytest
from pyspark.sql import functions as F

from starsift.llm import plans
from starsift.llm.bpe import decode_documents, encode_documents
from starsift.llm.decontamination import find_contamination
from starsift.llm.frames import (
    BROADCAST_BYTES_SETTING,
    can_broadcast,
    document_key,
    join_findings,
)
from starsift.llm.katz import score_documents, train_katz
from starsift.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from starsift.llm.numbered_corpus import number_words
from starsift.llm.pii import find_pii
from starsift.llm.quality import fit_quality_model, evaluate_quality
from starsift.llm.sharding import plan_shards
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.tables import tokenizer_path
from starsift.llm.token_counts import count_tokens
from starsift.llm.url_filter import classify_urls
from starsift.session import configured
from starsift.sources.scratch import materialize, resolve_output_dir
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import (
    create_df,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
)


def katz_scores(docs):
    corpus = number_words(docs)
    return score_documents(corpus, train_katz(corpus, order=1))


def contamination(docs):
    benchmark_df = create_df(
        docs.sparkSession, "item_id bigint, text string", [(1, prose(1, 20))]
    )
    return find_contamination(docs, with_conflicting_columns(benchmark_df))


# Each entry holds an operator, a result expression and its expected values for a long and a short text.
LONG_WORDS = 400_000
OPERATORS = {
    "quality": (
        lambda df: evaluate_quality(df, fit_quality_model(df, df, 64)),
        "n_words",
        LONG_WORDS,
        20,
    ),
    "counts": (
        lambda df: count_tokens(df, tokenizer_path()),
        "n_tokens > 1000",
        True,
        False,
    ),
    "contamination": (contamination, "n_hit", 20, 20),
    "katz": (katz_scores, "n_tokens", LONG_WORDS + 1, 21),
    "pii": (find_pii, "size(pii_spans)", 0, 0),
    "lines": (
        lambda df: apply_bitmaps(df, build_keep_bitmaps(df)),
        "n_lines - n_dropped",
        20_000,
        0,
    ),
    "bpe": (
        lambda df: decode_documents(
            encode_documents(df, tokenizer_path()), tokenizer_path()
        ),
        "decoded_text = text",
        True,
        True,
    ),
    "simhash": (near_duplicate_groups, "component_id", 0, 1),
    "urls": (
        lambda df: classify_urls(df.withColumn("url", df.text)),
        "verdict",
        "allow",
        "allow",
    ),
    "shards": (
        lambda df: plan_shards(df, 2, resolve_output_dir(df.sparkSession)),
        "position",
        0,
        0,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_long_text_and_conflicting_columns(spark, name):
    operator, result_expr, *expected = OPERATORS[name]
    result_df = operator(
        with_conflicting_columns(documents(spark, [prose(1, LONG_WORDS), prose(1, 20)]))
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    passthrough_cols = [
        f"`{column}`"
        for column in ("_finding", "_terms", "a.b")
        if "text" in result_df.columns
    ]
    rows = collect_sorted_rows(
        result_df.selectExpr("doc_id", result_expr, *passthrough_cols)
    )
    assert rows == [
        (i, value, *["mine"] * len(passthrough_cols))
        for i, value in enumerate(expected)
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_invalid_utf8_and_preserves_session_config(spark, name):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).selectExpr("id AS doc_id", "string(x'6120ff80c3') AS text")
    operator, result_expr, *_ = OPERATORS[name]
    original_settings = spark.conf.getAll
    assert len(operator(docs).selectExpr(result_expr).collect()) == 1
    assert spark.conf.getAll == original_settings


@pytest.mark.parametrize(
    "plan",
    [
        plans.document_quality,
        plans.benchmark_contamination,
        plans.personal_data,
        plans.repeated_lines,
        plans.shard_manifest,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_corpus, plan):
    with recorded_plans() as write_plans:
        plan_text = "".join([get_physical_plan(plan(spark, odd_corpus)), *write_plans])
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "Python",
        "Pandas",
        "Arrow",
        "RDD",
    ):
        assert operator not in plan_text


def test_broadcast_threshold_applies_to_uncompressed_size(spark):
    df = materialize(
        spark.range(100).withColumn("filler", F.repeat(F.lit("x"), 10_000))
    )
    for threshold, expected in ((100_000, False), (2_000_000, True)):
        with configured(spark, {BROADCAST_BYTES_SETTING: threshold}):
            assert can_broadcast(df) == expected


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large):
    docs = spark.range(0, 6000, 1, 24).selectExpr(
        "IF(id % 3 = 0, NULL, id) doc_id", "'' AS text"
    )
    findings = materialize(
        docs.groupBy(document_key().alias("document")).agg(F.expr("count(*) n"))
    )
    settings = {BROADCAST_BYTES_SETTING: 1, "spark.sql.adaptive.enabled": False}
    with configured(spark, settings):
        joined_df, finding_col = join_findings(
            docs.withColumn("_slice", F.lit("mine")), findings
        )
        hot_key_df = joined_df.where(
            F.col(finding_col)["n"].eqNullSafe(2000) & (F.col("_slice") == "mine")
        )
        partition_sizes = [
            n
            for _, n in collect_sorted_rows(
                hot_key_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 1000
