"""Logistic regression over sets of items, fitted on training rows and evaluated on held-out rows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    nanvl,
    try_divide,
    unwrap_udt,
)

from stackquarry.functions.arrays import nested_literal
from stackquarry.operators.joins import skew_join
from stackquarry.operators.learning.features import build_item_index, with_features
from stackquarry.operators.ranking import with_prefix_sum
from stackquarry.runtime.sizing import collect_bounded
from stackquarry.runtime.workspace import checkpoint

MAX_ITERATIONS = 20
MAX_CLASSES = 1_000
# Number of equal-width score buckets, which are ranked in parallel.
_SCORE_BUCKETS = 100_000


class ItemModel(NamedTuple):
    """A fitted ``regression`` and the lookup table from each training ``item`` to its feature ``index``."""

    regression: LogisticRegressionModel
    items: DataFrame


class ClassificationResult(NamedTuple):
    """The fitted ``model`` (``None`` if there were no training rows) and all ``scored`` rows."""

    model: ItemModel | None
    scored: DataFrame


def classify(
    df: DataFrame, label: str, regularization: float = 0.003
) -> ClassificationResult:
    """Fit a binary classifier for ``label`` on the rows not ``held_out``, and replace ``items`` with a ``score``."""
    model, scored = _fit(df, col(label), "binomial", regularization)
    score = 1 / (1 + exp(-col("margins")[0])) if model else lit(0.5)
    return ClassificationResult(
        model, scored.withColumn("score", score).drop("margins")
    )


def predict_class(
    df: DataFrame, label: str, prediction: str, regularization: float = 0.01
) -> ClassificationResult:
    """Like :func:`classify`, but for a nullable string ``label``. Adds the ``prediction`` and its ``confidence``."""
    df = checkpoint(df)
    labels = df.filter(~col("held_out")).select(label).dropna().distinct()
    classes = nested_literal(
        sorted(row[0] for row in collect_bounded(labels, MAX_CLASSES, "classes")),
        "array<string>",
    )
    model, scored = _fit(
        df, array_position(classes, col(label)) - 1, "multinomial", regularization
    )
    max_margin = array_max("margins")
    # With a single class the margin is infinite, so subtracting the maximum gives NaN.
    exp_sum = aggregate(
        "margins", lit(0.0), lambda acc, x: acc + exp(nanvl(x - max_margin, lit(0.0)))
    )
    outputs = {
        prediction: get(classes, array_position("margins", max_margin).cast("int") - 1),
        "confidence": 1 / exp_sum,
    }
    return ClassificationResult(model, scored.withColumns(outputs).drop("margins"))


def _fit(
    df: DataFrame, label: Column, family: str, regularization: float
) -> ClassificationResult:
    """Fit a logistic regression and replace ``items`` with its ``margins``, which are null without training rows."""
    df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    is_training = ~col("held_out") & label.isNotNull()
    if df.filter(is_training).isEmpty():
        return ClassificationResult(
            None,
            df.withColumn("margins", lit(None).cast("array<double>")).drop(
                "_row", "items"
            ),
        )
    item_index = build_item_index(df.filter(is_training))
    vectors = checkpoint(with_features(df, "_row", item_index).drop("items"))
    # Without standardization, regularization shrinks rare items the most, as they have the least evidence.
    regression = LogisticRegression(
        family=family,
        regParam=regularization,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(
        vectors.filter(is_training).select(
            "features", label.cast("double").alias("label")
        )
    )

    # A freshly fitted model serializes its whole session into the tasks, which fails once the session has used an
    # Observation. Score with its coefficients directly instead.
    matrix = regression.coefficientMatrix.toArray()
    intercepts = regression.interceptVector.toArray().tolist()
    columns = {
        f"_class_{index}": class_weights for index, class_weights in enumerate(matrix)
    }
    weights = df.sparkSession.createDataFrame(
        pa.table({"index": np.arange(matrix.shape[1]), **columns})
    )
    active_features = vectors.select(
        "_row", explode(unwrap_udt("features")["indices"]).alias("index")
    )
    # Decimal sums are order-independent, so rows with the same items get exactly the same score.
    sums = (
        F.sum(col(name).cast("decimal(18, 12)")).cast("double").alias(name)
        for name in columns
    )
    summed = vectors.join(
        skew_join(active_features, weights, "index").groupBy("_row").agg(*sums),
        "_row",
        "left",
    )
    margins = array(
        *(
            coalesce(name, lit(0.0)) + bias
            for name, bias in zip(columns, intercepts, strict=True)
        )
    )
    scored = summed.withColumn("margins", margins).drop("_row", "features", *columns)
    return ClassificationResult(ItemModel(regression, item_index), scored)


def evaluate_held_out(scored: DataFrame, label: str) -> DataFrame:
    """Return one row of ``held_out`` metrics: ``n_rows``, ``n_positive``, ``area_under_roc`` and ``brier_score``."""
    is_positive = col(label)
    by_score = (
        scored.filter("held_out")
        .groupBy("score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.sum((col("score") - is_positive.cast("int")) ** 2).alias("error"),
        )
    )
    ranked = with_prefix_sum(
        by_score,
        "negatives",
        "outranked",
        [],
        floor(col("score") * _SCORE_BUCKETS),
        ["score"],
    )
    u_statistic = F.sum(col("positives") * (col("outranked") + col("negatives") / 2))
    n_positive, n_negative = (
        coalesce(F.sum(count), lit(0)) for count in ("positives", "negatives")
    )
    return ranked.agg(
        (n_positive + n_negative).alias("n_rows"),
        n_positive.alias("n_positive"),
        try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
            "area_under_roc"
        ),
        try_divide(F.sum("error"), n_positive + n_negative).alias("brier_score"),
    )
