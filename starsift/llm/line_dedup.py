"""Deduplicate lines across documents, keeping each in the earliest document that contains it.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so a
line's earliest occurrence sorts first and its duplicates are found in a single pass. The result is
one compressed bitmap per document, which can be stored and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.arrays import bind
from starsift.llm.frames import with_struct_fields, document_key, join_findings
from starsift.llm.text import WHITE_SPACE, ascii_lower, lines, or_empty
from starsift.sources.scratch import materialize, drop_scratch_tables

MIN_LENGTH = 10
# Large enough that no collision is expected among 10^15 lines.
HASH_BYTES = 16
# A line is a hot key if its count exceeds both this minimum and a quarter of a range partition.
MIN_COMMON = 100
WORD_BITS = 64


def build_keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Materialize the ``keep`` bitmap and dropped line count ``n`` for each affected ``document``.

    Comparison ignores surrounding whitespace and ASCII case. A line of at least ``min_length`` code
    points is kept only in the smallest ``doc_id`` that contains it, including any repeats there.
    Rows that share an id count as one document, as do all rows with a null id, which sort last.

    Bitmaps are run-length encoded in 64-bit words, one bit per line. Each entry has ``skip``, the
    number of words whose lines are all kept, and ``bits``, the next word, where 1 means keep. Lines
    after the last entry are kept.
    """
    occurrences = materialize(_line_hashes(docs, min_length))
    keep_bits = F.expr(f"~bit_or(shiftleft(1L, position % {WORD_BITS}))")
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    bitmaps = materialize(
        _find_duplicate_occurrences(occurrences)
        .groupBy("document", F.expr(f"int(position DIV {WORD_BITS})").alias("word"))
        .agg(F.count("*").alias("n"), keep_bits.alias("bits"))
        .groupBy("document")
        .agg(F.sum("n").alias("n"), bind(sorted_words, _compress_bitmap).alias("keep"))
    )
    drop_scratch_tables(occurrences)
    return bitmaps


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the remaining lines joined by newlines.

    A null or empty text counts as one empty line. If every line is dropped, ``kept_text`` is empty.
    Texts are never truncated, and empty input gives empty output. Other columns pass through,
    except those with the same name as an output column, which are replaced.
    """
    joined, finding_col = join_findings(docs, bitmaps)
    return with_struct_fields(
        joined, _apply_bitmap(or_empty("text"), F.col(finding_col)["keep"])
    ).drop(finding_col)


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps`` from each ``text``.

    All rows are kept, and null texts stay null.
    """
    joined, finding_col = join_findings(docs, build_keep_bitmaps(docs, min_length))
    text = F.col("text")
    deduped_text = _apply_bitmap(text, F.col(finding_col)["keep"])["kept_text"]
    return joined.withColumn(
        "text", F.when(F.isnull(finding_col), text).otherwise(deduped_text)
    ).drop(finding_col)


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    normalized_lines = F.transform(
        lines(or_empty("text")),
        lambda line: bind(F.btrim(line, F.lit(WHITE_SPACE)), ascii_lower),
    )
    digest = F.unhex(F.substring(F.sha2("line", 256), 1, 2 * HASH_BYTES))
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.posexplode(normalized_lines).alias("position", "line"))
        .filter(F.length("line") >= min_length)
        .select(digest.alias("hash"), "document", "position")
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each line's occurrences outside its ``owner``, the first document that contains it.

    A hot key would skew its range partition, so its owner is found by partial aggregation and
    broadcast, which avoids shuffling its occurrences. There are fewer than four hot keys per
    partition, which bounds the broadcast size.
    """
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_threshold = max(occurrences.count() // (4 * n_partitions), MIN_COMMON)
    hash_stats = occurrences.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("document.doc_id").alias("owner")
    )
    hot_keys = F.broadcast(
        materialize(hash_stats.filter(F.col("n") > hot_key_threshold).drop("n"))
    )

    hash_window = Window.partitionBy("hash").orderBy("document", "position")
    first_doc_id = F.first("document.doc_id").over(
        hash_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    non_skewed = (
        occurrences.join(hot_keys, "hash", "left_anti")
        .repartitionByRange("hash")
        .sortWithinPartitions("hash", "document", "position")
        .withColumn("owner", first_doc_id)
    )
    with_owner = non_skewed.unionByName(occurrences.join(hot_keys, "hash"))
    return with_owner.filter("NOT document.doc_id <=> owner")


def _compress_bitmap(words: Column) -> Column:
    def encode_entry(word: Column, i: Column) -> Column:
        previous_index = F.coalesce(F.get(words, i - 1)["word"], F.lit(-1))
        return F.struct(
            (word["word"] - previous_index - 1).alias("skip"),
            word["bits"].alias("bits"),
        )

    return F.transform(words, encode_entry)


def _apply_bitmap(text: Column, bitmap: Column) -> Column:
    keep_all_mask = F.lit(-1).cast("bigint")
    decoded_runs = F.transform(
        bitmap,
        lambda entry: F.array_append(
            F.array_repeat(keep_all_mask, entry["skip"]), entry["bits"]
        ),
    )

    def filter_lines(all_lines: Column, words: Column) -> Column:
        def should_keep(_: Column, i: Column) -> Column:
            word = F.coalesce(F.get(words, (i / WORD_BITS).cast("int")), keep_all_mask)
            return F.bit_get(word, i % WORD_BITS) == 1

        return F.filter(all_lines, should_keep)

    def build_result(all_lines: Column) -> Column:
        return bind(
            bind(F.flatten(decoded_runs), lambda words: filter_lines(all_lines, words)),
            lambda kept_lines: F.struct(
                F.size(all_lines).cast("bigint").alias("n_lines"),
                (F.size(all_lines) - F.size(kept_lines))
                .cast("bigint")
                .alias("n_dropped"),
                F.concat_ws("\n", kept_lines).alias("kept_text"),
            ),
        )

    return bind(lines(text), build_result)
