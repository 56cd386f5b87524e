"""Latent Dirichlet allocation (LDA) over item sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, posexplode

from stackquarry.operators.learning.features import SEED, repartition_deterministically
from stackquarry.runtime.sizing import collect_bounded
from stackquarry.runtime.workspace import checkpoint

MAX_VOCABULARY = 1 << 18
N_UPDATES = 10

_WEIGHTS_SCHEMA = "topic int, item string, n bigint, weight double"


class TopicModel(NamedTuple):
    """The ``weight`` and document frequency ``n`` per ``topic`` and ``item``, and each document's topic ``mixture``."""

    weights: DataFrame
    mixtures: DataFrame


def fit_topics(documents: DataFrame, key: str, k: int) -> TopicModel:
    """Fit ``k`` topics with online variational Bayes, using mini-batches as large as the corpus."""
    spark = documents.sparkSession
    documents = checkpoint(documents.select(key, "items"))
    item_stats = documents.select(
        posexplode("items").alias("position", "item")
    ).groupBy("item")
    item_stats = item_stats.agg(count("*"), count_if(col("position") == 0))
    vocabulary = sorted(collect_bounded(item_stats, MAX_VOCABULARY, "different items"))
    if not vocabulary:
        null_mixtures = documents.select(
            key, lit(None).cast("array<double>").alias("mixture")
        )
        return TopicModel(spark.createDataFrame([], _WEIGHTS_SCHEMA), null_mixtures)

    items, counts, first_item_counts = map(list, zip(*vocabulary, strict=True))
    n_documents = sum(first_item_counts)
    vectorizer = CountVectorizerModel.from_vocabulary(
        items, inputCol="items", outputCol="features"
    )
    vectors = repartition_deterministically(
        vectorizer.transform(documents).drop("items"), key, n_documents
    )
    # MLlib's default learningOffset assumes thousands of updates; ten would barely move from the random initialization.
    model = LDA(
        k=k,
        seed=SEED,
        maxIter=N_UPDATES,
        subsamplingRate=1.0,
        learningOffset=0.1,
        optimizeDocConcentration=False,
    ).fit(vectors)

    topics = model.topicsMatrix().toArray().T
    weights = {
        "topic": np.repeat(np.arange(k, dtype=np.int32), len(items)),
        "item": items * k,
        "n": counts * k,
        "weight": (topics / topics.sum(axis=1, keepdims=True)).ravel(),
    }
    mixtures = model.transform(vectors).select(
        key, vector_to_array(col("topicDistribution")).alias("mixture")
    )
    return TopicModel(
        spark.createDataFrame(pa.table(weights), _WEIGHTS_SCHEMA), mixtures
    )
