"""Queries that run each corpus operator on a directory of tables.

Large outputs, such as texts and token ids, are reported as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.bpe import encode_documents
from starsift.llm.collocations import mine_collocations
from starsift.llm.decontamination import find_contamination
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.katz import score_documents, train_katz
from starsift.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from starsift.llm.manifest_audit import audit_dataset, publish_manifest
from starsift.llm.merkle import build_manifest
from starsift.llm.numbered_corpus import number_words
from starsift.llm.pii import RECOGNIZERS, find_pii
from starsift.llm.quality import fit_quality_model, evaluate_quality
from starsift.llm.sharding import plan_shards
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.tables import (
    repartition_if_small,
    read_documents,
    read_table,
    tokenizer_path,
    read_trusted_ids,
)
from starsift.llm.text import or_empty
from starsift.llm.token_counts import count_tokens
from starsift.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from starsift.sources.scratch import resolve_output_dir

CONTEXT_LENGTH = 1024
MODEL_ORDER = 2
N_FOLDS = 10
N_SHARDS = 24
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, score against the trusted set, and ``kept`` flag."""
    docs = _read_texts(spark, data_dir)
    quality_df = evaluate_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 1,024-token context length."""
    return count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    overlap_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = MODEL_ORDER
) -> DataFrame:
    """Score each document with a Katz backoff model trained on 90% of the corpus.

    Documents with a null id are scored but excluded from training, and their ``held_out`` is null.
    ``perplexity`` is per token, so unlike ``score`` it is comparable across text lengths.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    corpus = number_words(_read_texts(spark, data_dir), training=~held_out)
    model = train_katz(corpus, order)
    return score_documents(corpus, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, cards and phone numbers per document, and list all PII spans."""
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(kind_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    return find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        F.size("pii_spans").cast("bigint").alias("n_spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the rest."""
    docs = _read_texts(spark, data_dir)
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return round_trip(_read_texts(spark, data_dir), tokenizer_path(tokenizer_dir)).drop(
        "token_ids"
    )


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each document's ``token_ids``, their count, and digests of the ids and decoded text."""
    return encode_documents(docs, tokenizer, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL, and report the reason."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def shard_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, and save the slot map in ``output``.

    Identical texts are co-located in one shard, unless they would fill over half of it.
    ``slot`` is the position within the shard. ``grown_shard`` is null because the assignment after
    adding a shard depends on the sizes at that time, not just on the document id.
    """
    docs = read_table(spark, data_dir, "documents")
    return plan_shards(docs, N_SHARDS, resolve_output_dir(spark, output)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf, language subroot, root and inclusion proof."""
    return build_manifest(read_table(spark, data_dir, "documents")).entries


def published_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the document manifest to ``output`` and return each language's subroot."""
    docs = read_table(spark, data_dir, "documents")
    manifest = publish_manifest(docs, resolve_output_dir(spark, output))
    return manifest.subroots.withColumn("root", F.lit(manifest.root).cast("string"))


def changed_documents(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Return documents added, removed or changed since the manifest in ``output`` was published."""
    return audit_dataset(read_table(spark, data_dir, "documents"), output).changes


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association strength."""
    return mine_collocations(read_documents(spark, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
