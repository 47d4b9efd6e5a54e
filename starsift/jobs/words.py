"""Jobs for the word association report and the incrementally updated word summary."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.intake import ingest_files
from starsift.operators.text import count_tokens
from starsift.operators.topics import (
    TOPIC_WORDS_SCHEMA,
    TopicModel,
    TopicSettings,
    build_topic_report,
)
from starsift.operators.vocabulary import VOCABULARY_SIZE, usable_reviews
from starsift.operators.word_effects import (
    NUM_TOP_WORDS,
    word_associations,
    compare_word_effects,
)
from starsift.operators.word_summary import (
    RATING_SUMS_SCHEMA,
    TOKEN_SUMS_SCHEMA,
    WordSummary,
)
from starsift.sources.lines import Paths, read_lines
from starsift.sources.quarantine import quarantining
from starsift.sources.reviews import parse_texts
from starsift.sources.sinks import FORMATS, write_results
from starsift.sources.store import Store, Table
from starsift.sources.tables import empty_table

SummaryTables = tuple[Table, Table]

SUMMARY = Table("token_sums", TOKEN_SUMS_SCHEMA), Table(
    "rating_sums", RATING_SUMS_SCHEMA
)
ARCHIVE_SUMMARY = tuple(
    Table(f"archive_{table.name}", table.schema) for table in SUMMARY
)


def report_word_associations(
    spark: SparkSession,
    paths: Paths,
    output: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    top_words: int = NUM_TOP_WORDS,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Read review files and report the words most associated with high and low ratings.

    Writes four ranked lists, with and without controlling for verified purchases, as
    ``word_associations``.
    """
    with quarantining(parse_texts(read_lines(spark, paths)), output, strict) as reviews:
        report = word_associations(usable_reviews(reviews), vocabulary_size, top_words)
        sort_columns = ["model", "direction", "rank"]
        return write_results(
            report,
            output,
            "word_associations",
            file_format=file_format,
            sort_by=sort_columns,
        )


def report_topics(
    archive: DataFrame, output: str, topic_settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit a topic model on all reviews and report the topics associated with high and low ratings.

    Writes the model, its ``topic_words``, each review's ``topic_shares`` and the ``topics``
    report. If the texts contain no words, no model is saved and the report has no topics.
    """
    spark = archive.sparkSession
    if model := TopicModel.fit(archive, topic_settings):
        model.save(spark, output)
        words = model.topic_words(spark)
        shares = model.shares(archive)
    else:
        words = empty_table(spark, TOPIC_WORDS_SCHEMA)
        shares = archive.selectExpr(
            "review_id", "overall", "CAST(NULL AS array<double>) AS shares"
        )
    words = write_results(words, output, "topic_words")
    shares = write_results(shares, output, "topic_shares")
    return write_results(
        build_topic_report(words, shares), output, "topics", sort_by=["topic"]
    )


def export_token_counts(reviews: DataFrame, output: str) -> DataFrame:
    """Write token counts, sorted by token, to one directory per format.

    Returns the ``format, token, n`` rows read back from the exports. The first format's output is
    the source for the remaining formats.
    """
    counts = count_tokens(reviews, "review_text")
    exports = {}
    for fmt in FORMATS:
        source = exports.get(FORMATS[0], counts)
        exports[fmt] = write_results(
            source, output, fmt, file_format=fmt, sort_by=["token"]
        )
    labelled = (
        df.select(F.lit(fmt).alias("format"), "*") for fmt, df in exports.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def refresh_word_effects(
    archive: DataFrame,
    paths: Paths,
    output: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Merge new review files into the stored word summary and compare it with the archive summary.

    The archive is read on the first run only. The summary covers every token, so a word can enter
    the vocabulary later and the result still matches a full recomputation over all reviews.
    """
    store = Store(archive.sparkSession, output)
    if not store.has_table(ARCHIVE_SUMMARY[0]):
        with store.commit():
            merge_into_summary(store, WordSummary.of(usable_reviews(archive)))
            for table, archive_table in zip(SUMMARY, ARCHIVE_SUMMARY):
                store.keep_copy(table, archive_table)

    def add_reviews(reviews: DataFrame) -> None:
        merge_into_summary(store, WordSummary.of(usable_reviews(reviews)))

    ingest_files(store, paths, parse_texts, add_reviews, strict)
    before = read_summary(store, ARCHIVE_SUMMARY)
    after = read_summary(store)
    return compare_word_effects(before, after, vocabulary_size)


def read_summary(store: Store, tables: SummaryTables = SUMMARY) -> WordSummary:
    """Read a word summary from the store."""
    return WordSummary(*map(store.read, tables))


def merge_into_summary(store: Store, summary: WordSummary) -> None:
    """Merge a summary of new reviews into the stored summary."""
    if store.has_table(SUMMARY[0]):
        summary = read_summary(store).merge(summary)
    for table, df in zip(SUMMARY, (summary.tokens, summary.ratings)):
        store.replace(table, df)
