"""Compare batched LDA inference with Spark's built-in per-document inference."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array

from starsift.operators.lda import fit_in_batches, infer_topic_distribution
from starsift.sources.scratch import materialize


@pytest.mark.parametrize(
    "n_texts", [4, 300], ids=["some steps draw nothing", "many texts"]
)
def test_batched_lda_matches_spark_model_and_topic_distributions(spark, n_texts):
    words_expr = (
        "transform(sequence(1, 40), n -> string(id % 3 * 15 + pmod(hash(id, n), 20)))"
    )
    tokens_df = spark.range(0, n_texts, 1, 3).selectExpr(
        f"slice({words_expr}, 1, int(id % 40)) AS tokens"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(50))), "tokens", "features"
    )
    features_df = materialize(vectorizer.transform(tokens_df).select("features"))
    estimator = LDA(
        k=3,
        maxIter=5,
        subsamplingRate=0.2,
        docConcentration=[0.1],
        optimizeDocConcentration=False,
        learningOffset=1.0,
        seed=42,
    )
    actual = fit_in_batches(estimator, features_df)
    expected = estimator.fit(features_df)
    assert actual.topicsMatrix().toArray() == pytest.approx(
        expected.topicsMatrix().toArray(), 1e-9
    )
    comparison_df = expected.transform(features_df).select(
        infer_topic_distribution(spark, actual), vector_to_array("topicDistribution")
    )
    distributions = np.array(comparison_df.collect())
    assert distributions[:, 0] == pytest.approx(distributions[:, 1], abs=1e-9)
