"""Family-wise p-values for the word tests, using the Westfall-Young max-statistic method.

Rare-word frequencies and star ratings are far from normally distributed, which makes the t-test
less reliable. A permutation test makes no distributional assumptions about either.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import with_scalars
from starsift.functions.hashing import DEFAULT_SEED
from starsift.operators.arrays import (
    MATRIX_ROWS_SCHEMA,
    frequency_cells,
    sum_matrices,
    to_matrix_rows,
)
from starsift.operators.vocabulary import VOCABULARY_SIZE
from starsift.operators.word_summary import WordSummary
from starsift.sources.tables import empty_table

NUM_PERMUTATIONS = 255
REVIEWS_PER_BLOCK = 10_000

# Target number of blocks per task, and the lower and upper bounds on the task count.
_TASK_BLOCKS = 100
_MIN_TASKS = 16
_MAX_TASKS = 65_536
# Rating bin width in standard deviations. Permutations use the mean of each bin.
_RATING_STEP = 1 / 64
# Permuted betas are summed in single precision, so differences within rounding error are ties.
_TIE_TOLERANCE = 1e-6


def run_word_permutation_test(
    tokenized_reviews: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    shuffles: int = NUM_PERMUTATIONS,
    seed: int = DEFAULT_SEED,
    block_reviews: int = REVIEWS_PER_BLOCK,
) -> DataFrame:
    """Return ``word``, ``beta`` and ``p_family`` for each word with a defined beta.

    ``p_family`` is the fraction of permutations whose maximum absolute beta is at least this
    word's absolute beta. The observed ratings count as one permutation.

    Each permutation is uniform over all reviews: ratings are sampled without replacement for each
    task, then for each of its blocks, and are randomly ordered within the block. As a result,
    ``block_reviews`` only bounds memory, and all permutations share one exchange of the reviews.
    """
    spark = tokenized_reviews.sparkSession
    observed = (
        WordSummary.of(tokenized_reviews)
        .commonest(vocabulary_size)
        .correlations()
        .filter("r_xy IS NOT NULL")
        .selectExpr("word", "r_xy AS beta", "cxx", "cyy", "n", "mean_rating")
        .toArrow()
    )
    if not observed.num_rows:
        return empty_table(spark, "word string, beta double, p_family double")
    n, mean, cyy = (observed[name][0].as_py() for name in ("n", "mean_rating", "cyy"))
    words = observed["word"].to_pylist()
    scales = np.sqrt(observed["cxx"].to_numpy() * n)
    n_blocks = math.ceil(n / block_reviews)
    n_tasks = min(n_blocks, max(_MIN_TASKS, n_blocks // _TASK_BLOCKS), _MAX_TASKS)
    review_hash = F.xxhash64("review_id", F.lit(seed))
    reviews = tokenized_reviews.select(
        "tokens",
        ((F.col("overall") - mean) / math.sqrt(cyy / n)).alias("z"),
        review_hash.alias("lot"),
        F.pmod(review_hash, F.lit(n_tasks)).cast("int").alias("task"),
    )
    values, counts, task_sizes = _count_ratings_and_task_sizes(reviews, n_tasks)

    def compute_permuted_betas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield one task's partial betas, with a row per word and a column per permutation."""
        remaining_counts = None
        sums = np.zeros((len(words), shuffles))
        for batch in batches:
            if remaining_counts is None:
                task_id = batch["task"][0].as_py()
                remaining_counts = _sample_task_rating_counts(
                    np.tile(counts, (shuffles, 1)), task_sizes, task_id, seed
                )
                rng = np.random.default_rng([abs(seed), task_id, task_id + 1])
            for start in range(0, len(batch), block_reviews):
                tokens = batch["tokens"].slice(start, block_reviews)
                block_counts = sample_multivariate_hypergeometric(
                    remaining_counts, len(tokens), rng
                )
                remaining_counts -= block_counts
                ratings = np.repeat(
                    np.tile(values, shuffles), block_counts.ravel()
                ).reshape(shuffles, -1)
                _accumulate_cross_products(
                    sums, tokens, words, rng.permuted(ratings, axis=1).T.copy()
                )
        yield to_matrix_rows(sums / scales[:, None])

    partial_betas = (
        reviews.repartitionById(n_tasks, "task")
        .sortWithinPartitions("lot")
        .select("task", "tokens")
        .mapInArrow(compute_permuted_betas, MATRIX_ROWS_SCHEMA)
    )
    maxima = (
        sum_matrices(partial_betas)
        .selectExpr("posexplode(cells) AS (shuffle, beta)")
        .groupBy("shuffle")
        .agg(F.expr("max(abs(beta)) AS largest"))
        .selectExpr("collect_list(largest) AS maxima")
    )
    exceedance_count_sql = (
        f"size(filter(maxima, largest -> largest >= abs(beta) - {_TIE_TOLERANCE}D))"
    )
    return with_scalars(spark.createDataFrame(observed), maxima).selectExpr(
        "word", "beta", f"({exceedance_count_sql} + 1) / {shuffles + 1:d} AS p_family"
    )


def sample_multivariate_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` items without replacement from each row of category counts.

    NumPy's sampler is limited to a billion items. This one uses repeated Bernoulli sampling: an
    undersized sample is accepted and the remainder is drawn next, while an oversized sample
    becomes the population for the next draw. Every step selects items with equal probability, so
    all subsets are equally likely.
    """
    sampled_counts = np.zeros_like(counts)
    while (n_needed := size - sampled_counts.sum(axis=1, keepdims=True)).any():
        n_available = counts.sum(axis=1, keepdims=True)
        if (n_needed > n_available).any():
            raise ValueError("the urn holds too few balls")
        candidate_counts = rng.binomial(counts, n_needed / np.maximum(n_available, 1))
        is_accepted = candidate_counts.sum(axis=1, keepdims=True) <= n_needed
        sampled_counts += candidate_counts * is_accepted
        counts = np.where(is_accepted, counts - candidate_counts, candidate_counts)
    return sampled_counts


def _count_ratings_and_task_sizes(
    reviews: DataFrame, n_tasks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the binned standardised ratings, their counts, and the review count per task."""
    rows = (
        reviews.withColumn("level", F.rint(F.col("z") / _RATING_STEP))
        .groupingSets([["level"], ["task"]], "level", "task")
        .agg(F.avg("z").alias("z"), F.count("*").alias("n"))
        .collect()
    )
    values, counts = zip(*sorted((row.z, row.n) for row in rows if row.task is None))
    size_by_task = {row.task: row.n for row in rows}
    task_sizes = [size_by_task.get(task_id, 0) for task_id in range(n_tasks)]
    return np.array(values, np.float32), np.array(counts), np.array(task_sizes)


def _sample_task_rating_counts(
    counts: np.ndarray, task_sizes: np.ndarray, task_id: int, seed: int
) -> np.ndarray:
    """Sample one task's rating counts by repeatedly bisecting the task range.

    Each split is seeded by its range, so all tasks in that range compute the same split.
    """
    low, high = 0, len(task_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([abs(seed), low, high])
        left_counts = sample_multivariate_hypergeometric(
            counts, task_sizes[low:middle].sum(), rng
        )
        counts, low, high = (
            (left_counts, low, middle)
            if task_id < middle
            else (counts - left_counts, middle, high)
        )
    return counts


def _accumulate_cross_products(
    sums: np.ndarray, tokens: pa.ListArray, words: list[str], ratings: np.ndarray
) -> None:
    """Add word-frequency by rating products to ``sums``. ``ratings`` has one row per review."""
    cells = frequency_cells(tokens, words)
    frequencies = cells.values.astype(np.float32)
    sort_order = np.argsort(cells.columns, kind="stable")
    word_indices, offsets = np.unique(cells.columns[sort_order], return_index=True)
    for word_index, cell_indices in zip(
        word_indices, np.split(sort_order, offsets[1:])
    ):
        sums[word_index] += (
            frequencies[cell_indices] @ ratings[cells.rows[cell_indices]]
        )
