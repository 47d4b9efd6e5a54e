"""Online latent Dirichlet allocation (Hoffman, Blei and Bach, 2010) for many short documents.

Spark's ``LDA`` runs inference one document at a time, so overhead dominates for short documents.
This implementation vectorizes inference over batches. It uses the same updates, convergence
criterion and random draws as ``LDA``, so the same seed produces the same model. The result is a
Spark ``LocalLDAModel``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.digamma import exp_digamma
from starsift.operators.arrays import (
    MATRIX_ROWS_SCHEMA,
    sum_matrices,
    to_matrix,
    to_matrix_rows,
)

# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3
# Weights are initialized from a gamma distribution with this shape and mean 1.
INIT_GAMMA_SHAPE = 100.0


def fit_in_batches(estimator: LDA, corpus: DataFrame) -> LocalLDAModel:
    """Run a vectorized ``estimator.fit`` on a materialized table of sparse word counts.

    Uses a fixed, symmetric document-topic prior.
    """
    spark = corpus.sparkSession
    k = estimator.getK()
    fraction = estimator.getSubsamplingRate()
    features_col, [alpha] = estimator.getFeaturesCol(), estimator.getDocConcentration()
    n_docs = corpus.count()
    vocab_size = corpus.first()[features_col].size
    rng = spark._jvm.java.util.Random(estimator.getSeed())
    docs_rdd = corpus._jdf.javaRDD()
    weights = _start(spark, rng.nextLong(), k * vocab_size).reshape(k, vocab_size)
    n_steps = 0
    for _ in range(estimator.getMaxIter()):
        sample_rdd = docs_rdd.sample(True, fraction, rng.nextLong())
        if sample_rdd.isEmpty():
            continue
        n_steps, seed = n_steps + 1, rng.nextLong()
        init_by_partition = [
            _start(spark, seed + partition_id, k)
            for partition_id in range(docs_rdd.getNumPartitions())
        ]
        batch = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, corpus._jdf.schema()),
            spark,
        )
        expected_counts = _compute_expected_word_counts(
            batch.select(*_unpack_sparse_vector(features_col)),
            weights,
            init_by_partition,
            alpha,
        )
        if not expected_counts.any():
            continue
        learning_rate = (
            estimator.getLearningOffset() + n_steps
        ) ** -estimator.getLearningDecay()
        scaled_counts = expected_counts * (n_docs / math.ceil(fraction * n_docs))
        weights = (1 - learning_rate) * weights + learning_rate * (
            scaled_counts + 1 / k
        )
    return _build_lda_model(spark, estimator, weights)


def infer_topic_distribution(spark: SparkSession, model: LocalLDAModel) -> Column:
    """Return each document's topic distribution as an array, matching ``model.transform``.

    Empty documents get all zeros.
    """
    word_probs = _exp_dirichlet_expectation(model.topicsMatrix().toArray().T)
    alpha = model.getDocConcentration()[0]
    init_weights = _start(
        spark, model._java_obj.oldLocalModel().getSeed(), len(word_probs)
    )

    @F.arrow_udf("array<double>")
    def infer_batch(words: pa.Array, counts: pa.Array) -> pa.Array:
        distributions = np.zeros((len(words), len(word_probs)))
        for doc_indices, word_ids, word_counts in _batch_by_length(words, counts):
            topic_weights = _infer_topic_weights(
                word_probs.take(word_ids, axis=1), word_counts, init_weights, alpha
            )
            distributions[doc_indices] = (topic_weights / topic_weights.sum(axis=0)).T
        return to_matrix_rows(distributions)["cells"]

    return infer_batch(*_unpack_sparse_vector(model.getFeaturesCol()))


def _unpack_sparse_vector(vector_col: str) -> tuple[Column, Column]:
    fields = F.unwrap_udt(vector_col)
    return fields["indices"].alias("words"), fields["values"].alias("counts")


def _compute_expected_word_counts(
    batch: DataFrame,
    weights: np.ndarray,
    init_by_partition: list[np.ndarray],
    alpha: float,
) -> np.ndarray:
    """Compute a mini-batch's expected word counts as a topic-by-word matrix (the E-step)."""
    word_probs = _exp_dirichlet_expectation(weights)

    def accumulate_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(word_probs.shape)
        init_weights = init_by_partition[TaskContext.get().partitionId()]
        for record_batch in record_batches:
            for _, word_ids, word_counts in _batch_by_length(*record_batch.columns):
                assignments = word_probs.take(word_ids, axis=1)
                assignments *= exp_digamma(
                    _infer_topic_weights(assignments, word_counts, init_weights, alpha)
                )[:, None]
                assignments *= word_counts / (assignments.sum(axis=0) + 1e-100)
                for topic_counts, topic_assignments in zip(
                    expected_counts, assignments
                ):
                    topic_counts += np.bincount(
                        word_ids.ravel(), topic_assignments.ravel(), len(topic_counts)
                    )
        yield to_matrix_rows(expected_counts)

    total = sum_matrices(batch.mapInArrow(accumulate_counts, MATRIX_ROWS_SCHEMA))
    return to_matrix(total.toArrow().sort_by("row")["cells"])


def _batch_by_length(
    words: pa.Array, counts: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket non-empty documents by length and yield each bucket's indices, word IDs and counts.

    Word IDs and counts have one column per document. Padding positions have a count of 0.
    """
    lengths = pc.list_value_length(words).to_numpy()
    words, counts = (
        pc.list_flatten(list_array).to_numpy() for list_array in (words, counts)
    )
    offsets = np.cumsum(lengths) - lengths
    buckets = np.frexp(np.maximum(lengths, 4))[1]
    for bucket in np.unique(buckets[lengths > 0]):
        doc_indices = np.flatnonzero((buckets == bucket) & (lengths > 0))
        positions = np.arange(lengths[doc_indices].max())[:, None]
        mask = positions < lengths[doc_indices]
        flat_indices = offsets[doc_indices] + positions * mask
        yield doc_indices, words[flat_indices], counts[flat_indices] * mask


def _infer_topic_weights(
    word_probs: np.ndarray, counts: np.ndarray, init_weights: np.ndarray, alpha: float
) -> np.ndarray:
    """Infer topic-by-document weights from ``word_probs`` of shape (topics, words, documents)."""
    doc_indices, active = np.arange(counts.shape[1]), np.ones(counts.shape[1], bool)
    weights = np.repeat(init_weights[:, None], len(doc_indices), axis=1)
    final_weights = np.empty_like(weights)
    while len(doc_indices):
        exp_elog_theta = exp_digamma(weights)
        previous = weights
        normalizer = np.einsum("kwt,kt->wt", word_probs, exp_elog_theta)
        normalizer += 1e-100
        weights = np.einsum(
            "kwt,wt->kt", word_probs, np.divide(counts, normalizer, out=normalizer)
        )
        weights *= exp_elog_theta
        weights += alpha
        previous -= weights
        changed = np.abs(previous, out=previous).sum(axis=0) > TOLERANCE * len(
            init_weights
        )
        if len(converged := np.flatnonzero(active & ~changed)):
            final_weights[:, doc_indices[converged]], active[converged] = (
                weights[:, converged],
                False,
            )
            if np.count_nonzero(active) < 0.75 * len(doc_indices):
                state = doc_indices, word_probs, counts, weights, active
                doc_indices, word_probs, counts, weights, active = [
                    x.compress(active, -1) for x in state
                ]
    return final_weights


def _exp_dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log p])`` for each word, given one row of Dirichlet parameters per topic."""
    return exp_digamma(weights) / exp_digamma(weights.sum(axis=1, keepdims=True))


def _start(spark: SparkSession, seed: int, n: int) -> np.ndarray:
    """Sample the same ``n`` initial weights as Spark's ``LDA`` for the given seed."""
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_array[0], seed_array[1] = (
        (bits + 2**31) % 2**32 - 2**31 for bits in (seed >> 32, seed)
    )
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_array
    )
    basis = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(spark._jvm, "breeze.stats.distributions.Gamma")
    samples = gamma(INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, basis).sample(n)
    return np.array(samples.mkString(" ").split(), float)


def _build_lda_model(
    spark: SparkSession, estimator: LDA, weights: np.ndarray
) -> LocalLDAModel:
    (k, vocab_size), package = weights.shape, spark._jvm.org.apache.spark
    mllib_model = callJavaFunc(
        spark.sparkContext,
        package.mllib.clustering.LocalLDAModel,
        DenseMatrix(vocab_size, k, weights.ravel()),
        DenseVector(estimator.getDocConcentration() * k),
        1 / k,
        INIT_GAMMA_SHAPE,
    )
    java_model = package.ml.clustering.LocalLDAModel(
        estimator.uid, vocab_size, mllib_model, spark._jsparkSession
    )
    return estimator._copyValues(LocalLDAModel(java_model))
