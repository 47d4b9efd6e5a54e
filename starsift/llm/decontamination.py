"""Detect and remove benchmark passages in training documents.

The hashes of the benchmark's word windows (n-grams) are broadcast as a blocked Bloom filter. Every
document window is probed against it in a single scan of the corpus. Only the few candidates that
pass are kept, and a join to the benchmark windows verifies them by exact match.

The filter's size is bounded regardless of the benchmark size: some bits of a hash select a row, and
the others select the bits to set in that row. A larger benchmark raises the false positive rate, to
a few per thousand at 50 MB, which adds verification work but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import select_without_pushdown
from starsift.llm.arrays import (
    bind,
    count_covered_positions,
    replace_spans,
    span,
    sliding_windows,
)
from starsift.llm.frames import (
    SOURCE_PARTITION_COLUMN,
    broadcast_limit,
    document_key,
    join_findings,
    with_source_partition,
)
from starsift.llm.text import ascii_lower, extract_matches, or_empty
from starsift.operators.skew import join_skewed
from starsift.sources.scratch import materialize, drop_scratch_tables

WINDOW = 13
MIN_HIT_PERCENT = 5
# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"
# Bits set per hash in a 64-bit filter row, and the approximate broadcast size of one row.
BITS_PER_HASH = 4
SET_ROW_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Report each ``doc_id``'s overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Matching ignores ASCII case and punctuation. Each item is split into sliding windows of
    ``window`` words; a shorter item is a single window, and an item without words has none.

    * ``n_words``, ``n_hit``: the total word count, and the number covered by a matching window.
    * ``hit_spans``: the matches, as sorted zero-based word ranges, end exclusive.
    * ``item_ids``: the distinct matching items. An item with a null id matches but is not listed.
    * ``contaminated``: ``n_hit`` is nonzero and at least ``min_hit_percent`` percent of all words.

    Texts are read once and never truncated. A null text has no words. Every input row produces an
    output row, including duplicates and rows that share an id, and empty input gives empty output.
    All other columns are dropped, regardless of their names.
    """
    candidates, findings = _scan(docs, benchmark, window, min_hit_percent)
    word_counts = candidates.filter("phrase = ''").select("document", "n_words")
    joined, finding_col = join_findings(word_counts, findings, F.col("document"))
    defaults = {
        "n_hit": 0,
        "hit_spans": F.array(),
        "item_ids": F.array(),
        "contaminated": False,
    }
    result_cols = (
        F.coalesce(f"{finding_col}.{key}", F.lit(value)).alias(key)
        for key, value in defaults.items()
    )
    return joined.select("document.doc_id", "n_words", *result_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated; keep the rest unchanged."""
    findings = _compute_contamination(docs, benchmark, window, min_hit_percent)
    joined, finding_col = join_findings(
        docs, findings.filter("contaminated").select("document", "n")
    )
    return joined.filter(F.isnull(finding_col)).drop(finding_col)


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows. Nulls stay null."""
    findings = _compute_contamination(docs, benchmark, window, 0)
    joined, finding_col = join_findings(
        docs, findings.select("document", "n", "hit_spans")
    )
    text = F.col("text")
    tokens = extract_matches(text, f"{WORD}[{SEPARATORS}]*")
    remaining_text = replace_spans(
        tokens, F.col(finding_col)["hit_spans"], lambda _: F.lit("")
    )
    cleaned_text = F.concat(
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0), remaining_text
    )
    return joined.withColumn(
        "text", F.when(F.isnull(finding_col), text).otherwise(cleaned_text)
    ).drop(finding_col)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, min_hit_percent: int
) -> DataFrame:
    candidates, findings = _scan(docs, benchmark, window, min_hit_percent)
    drop_scratch_tables(candidates)
    return findings


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, min_hit_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the candidate windows, and one row per distinct document with a verified match.

    The Bloom filter also contains the empty window, so every document emits one candidate row with
    its word count.
    """
    phrases = materialize(_benchmark_windows(benchmark, window))
    words = phrases.select(F.split("phrase", " ").alias("words"))
    words = words.union(
        docs.sparkSession.range(1).select(F.array().cast("array<string>"))
    )
    widths = sorted(
        width for (width,) in words.select(F.size("words")).distinct().collect()
    )
    n_filter_rows = max(1, broadcast_limit(docs) // SET_ROW_BYTES)
    hashes = words.select(F.xxhash64(_word_hashes(F.col("words"))).alias("hash"))
    bloom_filter = (
        _with_filter_positions(hashes, n_filter_rows)
        .groupBy("row")
        .agg(F.bit_or("marks").alias("held"))
    )

    start, width = F.col("start"), F.col("width")
    probes = _with_filter_positions(
        _document_windows(docs, widths), n_filter_rows
    ).join(F.broadcast(bloom_filter), "row")
    candidates = materialize(
        with_source_partition(probes.filter("(marks & held) = marks")).select(
            "document",
            SOURCE_PARTITION_COLUMN,
            F.size("words").cast("bigint").alias("n_words"),
            span(start, start + width).alias("span"),
            F.concat_ws(" ", F.slice("words", start + 1, width)).alias("phrase"),
        )
    )
    findings = materialize(
        join_skewed(
            candidates.filter("phrase != ''"),
            phrases,
            "phrase",
            ["document", SOURCE_PARTITION_COLUMN],
        )
        .groupBy("document", "n_words")
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_set("span")).alias("hit_spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", count_covered_positions(F.col("hit_spans")))
        .withColumn(
            "contaminated", 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
        )
    )
    drop_scratch_tables(phrases)
    return candidates, findings


def _words() -> Column:
    return extract_matches(ascii_lower(or_empty("text")), WORD)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_filter_positions(hashes: DataFrame, n_filter_rows: int) -> DataFrame:
    """Add the Bloom filter ``row`` and bitmask (``marks``) for each ``hash``."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(hash, {6 * i}) & 63))"
        for i in range(BITS_PER_HASH)
    )
    row_index = F.pmod(F.shiftright("hash", 6 * BITS_PER_HASH), F.lit(n_filter_rows))
    return hashes.withColumns(
        {"row": row_index, "marks": F.expr(" | ".join(bit_exprs))}
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window as a ``phrase``, with the ``items`` that contain it."""

    def build_phrases(words: Column) -> Column:
        single_window = F.array(F.concat_ws(" ", words))
        windows = sliding_windows(
            words, window, lambda *ngram: F.concat_ws(" ", *ngram)
        )
        return F.when(F.size(words).between(1, window), single_window).otherwise(
            windows
        )

    return (
        benchmark.select(
            "item_id", F.explode(bind(_words(), build_phrases)).alias("phrase")
        )
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per window. Codegen loops over them without copying the document's words."""
    return (
        docs.select(
            select_without_pushdown(
                document_key().alias("document"), _words().alias("words")
            )
        )
        .withColumn("hashes", _word_hashes(F.col("words")))
        .withColumn("width", F.explode(F.lit(widths)))
        .filter("size(words) >= width")
        .withColumn(
            "start",
            F.expr("explode(sequence(0, IF(width = 0, 0, size(words) - width)))"),
        )
        .withColumn("hash", F.expr("xxhash64(slice(hashes, start + 1, width))"))
    )
