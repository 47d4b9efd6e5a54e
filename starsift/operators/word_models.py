"""Ridge regression of the rating on all vocabulary words jointly.

Each task accumulates the normal equations for its partition, and Spark sums them. Their size
depends only on the vocabulary, so solve time is independent of the number of reviews.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.arrays import (
    MATRIX_ROWS_SCHEMA,
    Cells,
    frequency_cells,
    sum_matrices,
    to_matrix,
    to_matrix_rows,
)
from starsift.operators.moments import build_moment_aggregates
from starsift.operators.vocabulary import VOCABULARY_SIZE, build_vocabulary
from starsift.sources.sinks import read_results, write_results

RIDGE_PENALTY = 0.1
# The Gram matrix is quadratic in the vocabulary size: 128 MB of doubles at this limit.
MAX_MODEL_WORDS = 4000

_MODEL_TABLE = "word_model"
_MODEL_SCHEMA = (
    "words array<string>, betas array<double>, weights array<double>, verified_weight double, "
    "intercept double, exponent double, low double, high double"
)
# A variance below this fraction of the mean square is cancellation error on a constant column.
_ZERO_VARIANCE_TOLERANCE = 1e-12
_PRODUCT_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class WordModel:
    """A linear model of the rating on ``frequency ** exponent`` of each word, and ``verified``.

    ``weights`` apply to those raw features, and ``betas`` are their standardised counterparts.
    ``low`` and ``high`` are the minimum and maximum training ratings.
    """

    words: list[str]
    betas: list[float]
    weights: list[float]
    verified_weight: float
    intercept: float
    exponent: float
    low: float
    high: float

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add a ``prediction`` per usable review, clipped to the training range. No shuffle."""

        @F.arrow_udf("double")
        def predict(tokens: pa.Array, verified: pa.Array) -> pa.Array:
            cells = frequency_cells(tokens, self.words)
            contributions = (
                cells.values**self.exponent * np.array(self.weights)[cells.columns]
            )
            baseline = self.intercept + self.verified_weight * verified.to_numpy()
            scores = baseline + np.bincount(cells.rows, contributions, len(tokens))
            return pa.array(scores.clip(self.low, self.high))

        return reviews.withColumn("prediction", predict("tokens", "verified"))

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Save the model and its vocabulary to ``<output_dir>/word_model``."""
        model_df = spark.createDataFrame(
            pa.Table.from_pylist([asdict(self)]), _MODEL_SCHEMA
        )
        write_results(model_df, output_dir, _MODEL_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "WordModel":
        """Load the model that ``save`` wrote to the output directory."""
        return cls(
            **read_results(spark, output_dir, _MODEL_TABLE, _MODEL_SCHEMA)
            .first()
            .asDict()
        )


def fit_word_model(
    reviews: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    penalty: float = RIDGE_PENALTY,
    exponent: float = 1.0,
) -> WordModel | None:
    """Fit a ridge regression on the usable reviews, or return None if there are none.

    Minimises the mean squared error plus ``penalty`` times the sum of squared betas. All variables
    are standardised, and constant features get a coefficient of 0. An ``exponent`` of 0.5 keeps
    very short reviews from dominating, which improves predictions.
    """
    if vocabulary_size > MAX_MODEL_WORDS or penalty <= 0:
        raise ValueError(
            f"expected at most {MAX_MODEL_WORDS} words and a positive penalty"
        )
    vocabulary = build_vocabulary(reviews, vocabulary_size).selectExpr(
        "sort_array(collect_list(token))"
    )
    stats = (
        reviews.agg(*build_moment_aggregates("overall"))
        .withColumn("words", vocabulary.scalar())
        .first()
    )
    if not stats.n_rows:
        return None

    # Column order: word features, verified, the centred rating and the constant 1.
    gram = _compute_gram_matrix(
        reviews, stats.words, exponent, stats.mean, stats.n_rows
    )
    means, gram = gram[-1, :-1], gram[:-1, :-1]
    covariance = gram - np.outer(means, means)
    has_variance = covariance.diagonal() > _ZERO_VARIANCE_TOLERANCE * gram.diagonal()
    std = np.sqrt(np.where(has_variance, covariance.diagonal(), 1.0))
    correlations = covariance * np.outer(has_variance / std, has_variance / std)

    ridge_matrix = correlations[:-1, :-1] + penalty * np.eye(len(means) - 1)
    betas = np.linalg.solve(ridge_matrix, correlations[:-1, -1])
    weights = betas * std[-1] / std[:-1]
    return WordModel(
        words=stats.words,
        betas=betas[:-1].tolist(),
        weights=weights[:-1].tolist(),
        verified_weight=float(weights[-1]),
        intercept=float(stats.mean - weights @ means[:-1]),
        exponent=float(exponent),
        low=stats.low,
        high=stats.high,
    )


def compute_joint_word_effects(
    reviews: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Compute ``beta`` for each ``word``, controlling for all other words and ``verified``."""
    model = fit_word_model(reviews, vocabulary_size, penalty)
    words, betas = (model.words, model.betas) if model else ([], [])
    effects = {
        "word": pa.array(words, pa.string()),
        "beta": pa.array(betas, pa.float64()),
    }
    return reviews.sparkSession.createDataFrame(pa.table(effects))


def _compute_gram_matrix(
    reviews: DataFrame,
    words: list[str],
    exponent: float,
    mean_rating: float,
    n_reviews: int,
) -> np.ndarray:
    """Compute X^T X / n for X = [word features, verified, rating - mean, 1]."""
    n_words = len(words)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.zeros((n_words + 3, n_words + 3))
        for batch in batches:
            cells = frequency_cells(batch["tokens"], words)
            cells = cells._replace(values=cells.values**exponent)
            centered_ratings = batch["overall"].to_numpy() - mean_rating
            dense = np.stack(
                [
                    batch["verified"].to_numpy(),
                    centered_ratings,
                    np.ones(batch.num_rows),
                ]
            )
            _accumulate_gram_matrix(upper, cells)
            for column_idx, column in enumerate(dense, n_words):
                products = cells.values * column[cells.rows]
                upper[:n_words, column_idx] += np.bincount(
                    cells.columns, products, n_words
                )
            upper[n_words:, n_words:] += np.triu(dense @ dense.T)
        yield to_matrix_rows(upper)

    training_df = reviews.select("tokens", "verified", "overall")
    partial_sums = training_df.mapInArrow(accumulate, MATRIX_ROWS_SCHEMA)
    upper = to_matrix(sum_matrices(partial_sums).toArrow().sort_by("row")["cells"])
    return (upper + np.triu(upper, 1).T) / n_reviews


def _accumulate_gram_matrix(upper: np.ndarray, cells: Cells) -> None:
    """Add the upper triangle of X^T X to ``upper`` in place, batching reviews by non-zero count."""
    _, starts, row_nnz = np.unique(cells.rows, return_index=True, return_counts=True)
    for nnz in np.unique(row_nnz):
        left_offsets, right_offsets = np.triu_indices(nnz)
        row_starts = starts[row_nnz == nnz, None]
        for chunk in np.array_split(
            row_starts, len(row_starts) * len(left_offsets) // _PRODUCT_BATCH_SIZE + 1
        ):
            left = (chunk + left_offsets).ravel()
            right = (chunk + right_offsets).ravel()
            flat_idx = cells.columns[left] * len(upper) + cells.columns[right]
            np.add.at(
                upper.reshape(-1), flat_idx, cells.values[left] * cells.values[right]
            )
