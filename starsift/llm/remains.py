"""Remove residual duplicates after line-level deduplication.

Line deduplication reduces a duplicate document to a few short or modified lines. The result no
longer resembles the original, so it must be detected using its text from before deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import document_key, join_findings
from starsift.llm.quality import QualityRules, fails_base_rules
from starsift.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, assign_duplicate_groups
from starsift.llm.text import or_empty
from starsift.operators.skew import with_key_stats
from starsift.sources.scratch import materialize, drop_scratch_tables


def drop_residual_duplicates_and_stubs(
    edited_docs: DataFrame,
    original_docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Drop residual duplicates and stubs from ``edited_docs``, leaving other rows unchanged.

    Among rows that are near duplicates in ``original_docs``, the one with the smallest id is kept.
    A stub is a row whose text was modified and now fails the base quality rules.

    Rows are joined on ``doc_id``. A row is always kept if its id is null, unmatched, or duplicated
    in either table. Texts are never truncated, other columns pass through regardless of name, and
    empty input returns no rows.
    """
    groups = assign_duplicate_groups(original_docs, shingle_words, max_distance).select(
        "document", "leader"
    )
    before_df = _filter_unique_ids(groups).withColumnRenamed("document", "original")
    fails = fails_base_rules(or_empty("text"), rules).alias("fails")
    after_df = _filter_unique_ids(
        edited_docs.select(document_key().alias("document"), fails)
    )
    matched_df = materialize(after_df.join(before_df, "doc_id"))
    to_drop_df = materialize(
        with_key_stats(
            matched_df, "leader", F.min("doc_id").alias("first"), spread_by=["doc_id"]
        )
        .filter("doc_id != first OR (fails AND document != original)")
        .selectExpr("document", "1 AS n")
    )
    drop_scratch_tables(matched_df)
    joined_df, findings_col = join_findings(edited_docs, to_drop_df)
    return joined_df.filter(F.isnull(findings_col)).drop(findings_col)


def _filter_unique_ids(keyed_df: DataFrame) -> DataFrame:
    """Return the rows whose ``document.doc_id`` occurs exactly once."""
    by_id = keyed_df.groupBy("document.doc_id")
    id_counts = by_id.agg(
        F.count("*").alias("n"), F.max(F.struct(*keyed_df.columns)).alias("row")
    )
    return id_counts.filter("n = 1").select("doc_id", "row.*")
