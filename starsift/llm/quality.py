"""Quality filtering with heuristic rules and a likelihood ratio against trusted documents.

The ratio is the importance weight from Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), normalized by document length and thresholded instead of resampled.
Fitting is one scan that shuffles only bucket counts. Evaluation is a second scan with no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.llm.arrays import (
    bind,
    constant_array,
    count_covered_positions,
    span,
    sliding_windows,
)
from starsift.llm.frames import with_struct_fields, unique_column_name
from starsift.llm.text import WORD, lines, extract_matches, or_empty

SYMBOL = r"[#*$%&|<>]"
# Explicitly listed characters are matched by table lookup, which is faster than a named class.
PUNCTUATION = "".join(f"\\{char}" for char in string.punctuation)
# Preserve case and tokenize punctuation runs separately: both help distinguish junk from prose.
TOKEN = rf"[^{PUNCTUATION} \t\n\x0B\f\r]+|[{PUNCTUATION}]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A score of 0 means a document is equally likely under the trusted and raw distributions, as is
    the case for every document in a clean corpus. ``min_score`` therefore leaves a margin below 0.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_score: float = -0.25


@dataclass(frozen=True)
class QualityModel:
    """Hashed unigram and bigram model with ln(trusted probability / raw probability) per bucket."""

    log_ratios: Sequence[float]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or null if it has none."""
        weights = constant_array(self.log_ratios, "double")
        to_bucket = partial(_bucket, len(self.log_ratios))

        def mean_log_ratio(tokens: Column) -> Column:
            buckets = F.concat(
                F.transform(tokens, lambda t: to_bucket(t)),
                sliding_windows(tokens, 2, to_bucket),
            )
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return F.when(F.size(tokens) > 0, total / (2 * F.size(tokens) - 1))

        return bind(extract_matches(text, TOKEN), mean_log_ratio)


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 16_384,
    max_trusted: int = 250_000,
    prior: float = 10.0,
) -> QualityModel:
    """Fit a model from n-gram counts in all documents and in the ``trusted_ids`` subset.

    At most ``max_trusted`` ids are sampled by hash to bound the broadcast size. Null ids are never
    trusted, and duplicate rows are all counted. Each bucket's ratio is smoothed towards 1 with
    ``prior`` pseudo-counts, so every score is 0 if there are no trusted documents.
    """
    ids = trusted_ids.select("doc_id").dropna().distinct()
    sampled_ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    bigram = F.when(F.col("next").isNotNull(), _bucket(n_buckets, "token", "next"))
    bucket_counts = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(sampled_ids.withColumn("trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select("trusted", extract_matches(or_empty("text"), TOKEN).alias("token"))
        .withColumn("next", F.slice("token", 2, F.size("token")))
        .select("trusted", F.inline(F.arrays_zip("token", "next")))
        .select(
            "trusted",
            F.explode(F.array(_bucket(n_buckets, "token"), bigram)).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("*"), F.count("trusted"))
    )
    raw_counts = [0] * n_buckets
    trusted_counts = [0] * n_buckets
    for bucket, n_raw, n_trusted in bucket_counts.dropna().collect():
        raw_counts[bucket], trusted_counts[bucket] = n_raw, n_trusted
    return QualityModel(_log_ratios(raw_counts, trusted_counts, prior))


def calibrate_min_score(
    trusted_docs: DataFrame, model: QualityModel, quantile: float = 0.01
) -> float:
    """Estimate ``min_score`` from trusted documents, for corpora where the default is a poor fit.

    The threshold is a low quantile of their scores minus its distance from the median. This margin
    allows for unseen high-quality documents. Scores are rounded down to three decimal places.
    """
    score = F.floor(model.score(or_empty("text")) * 1000) / 1000
    low, median = trusted_docs.agg(F.percentile(score, [quantile, 0.5])).first()[0] or (
        None,
        None,
    )
    if low is None:
        raise ValueError("there is no trusted document with a word")
    return 2 * low - median


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document.

    * ``n_words`` and ``word_chars``: word count and total word length in code points.
    * ``n_symbols``: number of characters typical of markup and spam.
    * ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by an n-gram that is repeated within the text.
    * ``base_failed``: the document has too few words or too many repeated words.
    * ``quality_score``: see ``QualityModel.score``.
    * ``kept``: the document passes the base rules and meets the score threshold.

    Null and blank texts get zero counts and a null score, and are not kept. Identical texts get
    identical results regardless of id. Texts are never truncated, and empty input returns no rows.
    Existing columns with these names are overwritten; all others pass through.
    """
    return with_struct_fields(docs, _quality_verdict(or_empty("text"), model, rules))


def filter_quality_documents(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows ``evaluate_quality`` keeps, unchanged. Rows failing a rule are not scored."""
    keep_col = unique_column_name(docs, "_kept")
    text = or_empty("text")
    passes = ~fails_base_rules(text, rules) & (model.score(text) >= rules.min_score)
    # Using explode prevents this expensive filter from being pushed down below a repartition.
    return (
        docs.withColumn(keep_col, F.explode(F.array(passes)))
        .filter(keep_col)
        .drop(keep_col)
    )


def fails_base_rules(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Check whether a text has too few words or too many repeated words. No model is required."""
    return bind(
        extract_matches(text, WORD),
        lambda words: _fails_word_rules(
            F.size(words), _count_repeated_words(words, rules.repeat_window), rules
        ),
    )


def _fails_word_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words.cast(
        "bigint"
    )
    return (n_words < rules.min_words) | is_repetitive


def _bucket(n_buckets: int, *ngram: ColumnOrName) -> Column:
    return F.pmod(F.xxhash64(*ngram), F.lit(n_buckets))


def _log_ratios(
    raw_counts: Sequence[int], trusted_counts: Sequence[int], prior: float
) -> list[float]:
    n_raw = sum(raw_counts)
    n_trusted = sum(trusted_counts)
    if not n_trusted:
        return [0.0] * len(raw_counts)
    ratios = [
        (t + prior) / (r * n_trusted / n_raw + prior)
        for r, t in zip(raw_counts, trusted_counts)
    ]
    # Normalize so that the smoothed trusted probabilities sum to 1, like the raw ones.
    mass = sum(r * ratio for r, ratio in zip(raw_counts, ratios)) / n_raw
    return [round(math.log(ratio / mass), 6) for ratio in ratios]


def _quality_verdict(text: Column, model: QualityModel, rules: QualityRules) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines_with_words = F.filter(lines(text), lambda line: line.rlike(WORD))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": bind(lines_with_words, _count_repeats),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            model.score(text).alias("quality_score"),
        )

    def apply_rules(metrics: Column) -> Column:
        failed = _fails_word_rules(metrics["n_words"], metrics["n_repeat_words"], rules)
        meets_min_score = F.coalesce(
            metrics["quality_score"] >= rules.min_score, F.lit(False)
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & meets_min_score
        )

    return bind(bind(extract_matches(text, WORD), compute_metrics), apply_rules)


def _count_repeats(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column, width: int) -> Column:
    def find_repeated_spans(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                *(F.get(sorted_ngrams, i + step)["phrase"] for step in (-1, 1))
            )

        starts = F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        return F.transform(starts, lambda start: span(start, start + width))

    ngrams = sliding_windows(words, width, lambda *window: F.concat_ws(" ", *window))
    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("phrase"), i.alias("start"))
    )
    # Most texts have no repeated n-grams, so skip the sort when all hashes are distinct.
    may_repeat = bind(sliding_windows(words, width, F.xxhash64), _count_repeats) > 0
    return F.when(
        may_repeat,
        count_covered_positions(bind(F.sort_array(indexed), find_repeated_spans)),
    ).otherwise(0)
