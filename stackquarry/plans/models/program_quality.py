"""Models that use tested programs as the baseline for production-grade infrastructure."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    floor,
    lit,
    log2,
)

from stackquarry.operators.distributions import quantile
from stackquarry.operators.learning.classifier import (
    ItemModel,
    classify,
    evaluate_held_out,
)
from stackquarry.operators.learning.density import DependenceTree
from stackquarry.operators.resources import with_aliases
from stackquarry.plans.resources import inputs
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint, run_concurrently
from stackquarry.sources.snapshots import publish

HOLDOUT_MODULUS = 5


def publish_model(
    model: ItemModel | None,
    output_dir: str | None,
    quality: DataFrame,
    **tables: DataFrame,
) -> None:
    """Publish ``model`` as a ``PipelineModel``, with its ``items`` index, ``quality`` metrics and extra ``tables``."""
    tables |= {"quality": quality} | ({"items": model.items} if model else {})
    with publish(quality.sparkSession, output_dir) as snapshot_dir:
        write_tasks = [
            partial(df.write.parquet, f"{snapshot_dir}/{name}")
            for name, df in tables.items()
        ]
        save_tasks = (
            [partial(PipelineModel([model.regression]).save, f"{snapshot_dir}/model")]
            if model
            else []
        )
        run_concurrently(quality.sparkSession, *write_tasks, *save_tasks)


@query
def production_readiness_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score how closely each catalog program's resources resemble those of tested programs.

    The train/test split is by repository, so near-duplicates within a repository cannot inflate the reported metrics.
    """
    resources = inputs.read_resources(spark, data_dir).select(
        "program", "name", "repository", "resource_type"
    )
    size_bucket = concat(lit("size:"), floor(log2(count("*"))).cast("string"))
    features = [
        collect_set(concat(lit(f"{name}:"), name))
        for name in ("shared_type", "solution", "provider")
    ]
    programs = (
        with_aliases(resources.distinct(), inputs.read_aliases(spark, data_dir), "left")
        .groupBy("program")
        .agg(
            concat(*features, array(size_bucket)).alias("items"),
            count("shared_type").alias("n_known"),
            (F.min("repository") % HOLDOUT_MODULUS == 0).alias("held_out"),
        )
    )
    labeled = programs.filter(col("n_known") > 0).join(
        inputs.read_test_status(spark, data_dir), "program"
    )
    model, scored = classify(
        labeled.select("program", "tested", "held_out", "items"), "tested"
    )
    publish_model(model, output_dir, evaluate_held_out(scored, "tested"))
    return scored


@query
def learned_anomaly_detector(
    spark: SparkSession, data_dir: str, usual_share: float = 0.95
) -> DataFrame:
    """Flag programs whose resource type anomaly score exceeds the ``usual_share`` quantile of tested programs."""
    baskets = inputs.read_baskets(spark, data_dir).join(
        inputs.read_test_status(spark, data_dir), "program", "left"
    )
    baskets = checkpoint(
        baskets.withColumn("in_baseline", col("tested").eqNullSafe(True))
    )
    tree = DependenceTree.fit(baskets.filter("in_baseline"))
    score = tree.surprise(col("items")) if tree else lit(None).cast("double")
    scored = checkpoint(baskets.select("program", "in_baseline", score.alias("score")))
    threshold = quantile(scored.filter("in_baseline"), "score", usual_share)
    return scored.withColumn("is_anomaly", col("score") > lit(threshold))
