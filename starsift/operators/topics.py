"""Topic modelling of review text, and each topic's association with the rating.

Topics are learned by online latent Dirichlet allocation (Hoffman, Blei and Bach, 2010).
Only the topic-word matrix, which is bounded in both dimensions, passes through the driver.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.numeric import is_finite
from starsift.functions.text import tokenize
from starsift.operators.lda import fit_in_batches, infer_topic_distribution
from starsift.operators.regression import (
    apply_bonferroni_correction,
    fit_grouped_ols,
    with_slope_t_test,
)
from starsift.operators.text import count_tokens
from starsift.operators.vocabulary import select_top_tokens
from starsift.sources import files
from starsift.sources.scratch import materialize, drop_scratch_tables

NUM_TOP_WORDS = 10
# Penalty on a word's total probability across topics when ranking a topic's top words. This is
# the relevance metric of Sievert and Shirley (2014), with their recommended weight.
WORD_FREQUENCY_PENALTY = 0.4
TOPIC_WORDS_SCHEMA = "topic int, word string, probability double"


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters. Each of ``n_steps`` iterations samples ``step_share`` of the corpus.

    ``mixing`` is the document-topic prior (alpha). It is small because reviews are short and cover
    few topics.
    """

    n_topics: int = 10
    vocabulary_size: int = 5000
    n_steps: int = 25
    step_share: float = 0.2
    mixing: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class TopicModel:
    """A fitted pipeline that maps ``tokens`` to word ``counts`` and then to a topic ``mixture``."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, reviews: DataFrame, settings: TopicSettings = TopicSettings()
    ) -> "TopicModel | None":
        """Fit on every ``review_text``, rated or not. Return None if the vocabulary is empty.

        The vocabulary is the most frequent tokens with a letter, excluding English stop words.
        """
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
        is_word = F.col("token").rlike("[a-z]") & ~F.col("token").isin(stop_words)
        counts = count_tokens(reviews, "review_text").filter(is_word)
        vocabulary = [
            row.token
            for row in select_top_tokens(counts, settings.vocabulary_size).collect()
        ]
        if not vocabulary:
            return None
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "tokens", "counts"
        )
        count_vectors = materialize(
            vectorizer.transform(_with_tokens(reviews)).select("counts")
        )
        lda = LDA(
            featuresCol="counts",
            topicDistributionCol="mixture",
            k=settings.n_topics,
            maxIter=settings.n_steps,
            subsamplingRate=settings.step_share,
            docConcentration=[settings.mixing],
            optimizeDocConcentration=False,
            # The default downweights the first thousand iterations, but only a few dozen are run.
            learningOffset=1.0,
            seed=settings.seed,
        )
        lda_model = fit_in_batches(lda, count_vectors)
        drop_scratch_tables(count_vectors)
        return cls(PipelineModel([vectorizer, lda_model]))

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "TopicModel":
        """Load the latest model saved in the output directory."""
        if not (
            latest_marker := next(
                files.glob_relative_paths(spark, output_dir, "topic_models/*.json"),
                None,
            )
        ):
            raise FileNotFoundError(f"{output_dir} holds no topic model")
        return cls(
            PipelineModel.load(
                files.join_path(output_dir, latest_marker.removesuffix(".json"))
            )
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Save a new model version. It becomes visible once its JSON commit marker is written."""
        version = len(
            list(files.glob_relative_paths(spark, output_dir, "topic_models/*"))
        )
        model_path = files.join_path(output_dir, "topic_models", f"{version:08d}")
        self.pipeline.save(model_path)
        files.create_json(
            spark, f"{model_path}.json", {"n_topics": self.pipeline.stages[1].getK()}
        )

    def topic_words(self, spark: SparkSession) -> DataFrame:
        """Return the ``probability`` of each vocabulary ``word`` in each 0-based ``topic``."""
        vectorizer, lda_model = self.pipeline.stages
        weights = lda_model.topicsMatrix().toArray()
        word_probabilities = {
            "word": vectorizer.vocabulary,
            "chances": list(weights / weights.sum(axis=0)),
        }
        return (
            spark.createDataFrame(pa.table(word_probabilities))
            .select("word", F.posexplode("chances").alias("topic", "probability"))
            .select("topic", "word", "probability")
        )

    def shares(self, reviews: DataFrame) -> DataFrame:
        """Return each review's ``review_id``, ``overall`` and topic distribution (``shares``).

        The shares sum to 1, or are null if the review contains no vocabulary word.
        """
        vectorizer, lda_model = self.pipeline.stages
        count_vectors = vectorizer.transform(
            _with_tokens(reviews, "review_id", "overall")
        )
        distributions = count_vectors.withColumn(
            "shares", infer_topic_distribution(reviews.sparkSession, lda_model)
        )
        shares_or_null = F.when(F.array_max("shares") > 0, F.col("shares")).alias(
            "shares"
        )
        return distributions.select("review_id", "overall", shares_or_null)


def build_topic_report(
    topic_words: DataFrame, topic_shares: DataFrame, k: int = NUM_TOP_WORDS
) -> DataFrame:
    """Summarise each ``topic`` by its k most relevant ``words``, prevalence and rating effect.

    ``n_reviews`` counts reviews where the topic is dominant, and ``mean_share`` is its mean
    proportion per review. Over rated reviews, ``mean_rating`` is weighted by topic share, and
    ``beta`` is the share's standardised effect on the rating, with a Bonferroni ``p_corrected``.
    ``topic_shares`` is scanned twice.
    """
    frequency_penalty = (
        F.sum("probability").over(Window.partitionBy("word")) ** WORD_FREQUENCY_PENALTY
    )
    scored_words = topic_words.withColumn(
        "relevance", F.col("probability") / frequency_penalty
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("relevance"), "word")))
    top_words = scored_words.groupBy("topic").agg(
        F.slice(ranked["word"], 1, k).alias("words")
    )
    review_topics = topic_shares.select(
        F.when(is_finite("overall"), F.col("overall")).alias("rating"),
        F.expr("array_position(shares, array_max(shares)) - 1 AS main"),
        F.posexplode("shares").alias("topic", "share"),
    )
    topic_stats = review_topics.groupBy("topic").agg(
        F.expr("count_if(topic = main) AS n_reviews"),
        F.expr("avg(share) AS mean_share"),
        F.expr(
            "try_divide(sum(share * rating), sum(IF(rating IS NULL, 0, share))) AS mean_rating"
        ),
    )
    effects = apply_bonferroni_correction(
        with_slope_t_test(fit_grouped_ols(review_topics, ["topic"], "share", "rating"))
    )
    effects = effects.select("topic", "beta", "p_corrected")
    return top_words.join(topic_stats, "topic", "left").join(effects, "topic", "left")


def _with_tokens(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    return reviews.select(
        *passthrough_cols,
        tokenize(F.coalesce("review_text", F.lit(""))).alias("tokens"),
    )
