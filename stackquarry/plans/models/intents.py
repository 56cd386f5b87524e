"""Program intent classification from annotator votes, and evaluation of unsupervised clusterings against the labels."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    get,
    log,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from stackquarry.operators.joins import union_all, union_with_label
from stackquarry.operators.learning.classifier import predict_class
from stackquarry.operators.learning.clustering import (
    assign_clusters,
    most_frequent_items,
)
from stackquarry.operators.learning.topics import fit_topics
from stackquarry.plans.models.grouping import LINK_SEPARATOR, read_dependency_baskets
from stackquarry.plans.models.program_quality import HOLDOUT_MODULUS, publish_model
from stackquarry.plans.resources import inputs
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint, run_concurrently
from stackquarry.sources.sinks import publish_tables
from stackquarry.sources.tables import read_table


def read_intent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-voted intent of each ``program`` as its ``label``, excluding programs with a tie for first."""
    votes = (
        read_table(spark, data_dir, "intent_votes")
        .dropna()
        .distinct()
        .groupBy("program", "intent")
        .count()
    )
    ranked_votes = votes.groupBy("program").agg(
        sort_array(collect_list(struct("count", "intent")), False).alias("all")
    )
    winner = get("all", 0)
    runner_up = get("all", 1)
    return ranked_votes.filter(~winner["count"].eqNullSafe(runner_up["count"])).select(
        "program", winner["intent"].alias("label")
    )


@query
def classify_program_intents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each program's intent from its resource types and dependencies, and write each intent's top features.

    The train/test split is by repository, and the ``quality`` table is computed on the held-out programs.
    """
    resources = inputs.read_resources_with_types(spark, data_dir)
    edges = inputs.read_typed_edges(spark, data_dir)
    feature_dfs = [
        resources.select("program", "repository", col("shared_type").alias("item")),
        edges.select(
            "program",
            concat_ws(LINK_SEPARATOR, "source_type", "target_type").alias("item"),
        ),
    ]
    held_out = (F.min("repository") % HOLDOUT_MODULUS == 0).alias("held_out")
    programs = (
        union_all(feature_dfs)
        .groupBy("program")
        .agg(held_out, collect_set("item").alias("items"))
    )
    programs = programs.join(
        read_intent_labels(spark, data_dir), "program", "left"
    ).withColumn("traits", col("items"))
    model, predictions = predict_class(programs, "label", "intent")
    predictions = checkpoint(predictions)

    is_correct = col("intent") == col("label")
    metrics = predictions.filter(col("held_out") & col("label").isNotNull()).groupBy(
        "label"
    )
    metrics = metrics.agg(
        count("*").alias("n_programs"), avg(is_correct.cast("int")).alias("recall")
    )
    publish_model(
        model, output_dir, quality=metrics, intents=_summarize_intents(predictions)
    )
    return predictions.select("program", "label", "held_out", "intent", "confidence")


def _summarize_intents(predictions: DataFrame) -> DataFrame:
    counts = predictions.select("intent", explode("traits").alias("item")).groupBy(
        "intent", "item"
    )
    counts = counts.agg(count("*").alias("n"))
    is_edge = col("item").contains(LINK_SEPARATOR)
    intents = predictions.groupBy("intent").agg(count("*").alias("size"))
    for name, condition in {
        "commonest_types": ~is_edge,
        "commonest_links": is_edge,
    }.items():
        intents = intents.join(
            most_frequent_items(counts.filter(condition), "intent").toDF(
                "intent", name
            ),
            "intent",
            "left",
        )
    return intents


@query
def cluster_intent_agreement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 12,
    n_topics: int = 10,
) -> DataFrame:
    """Evaluate the unsupervised clusters and topics against the annotated intent labels, using purity and NMI."""
    baskets = checkpoint(inputs.read_baskets(spark, data_dir))

    def assign_dominant_topics() -> DataFrame:
        topic = array_position("mixture", array_max("mixture")).cast("int") - 1
        return fit_topics(baskets, "program", n_topics).mixtures.withColumn(
            "cluster", topic
        )

    methods = {
        "cluster_programs": partial(assign_clusters, baskets, "program", n_clusters),
        "cluster_by_topology": partial(
            assign_clusters,
            read_dependency_baskets(spark, data_dir),
            "program",
            n_clusters,
            True,
        ),
        "resource_topics": assign_dominant_topics,
    }
    clusterings = (
        df.select("program", "cluster")
        for df in run_concurrently(spark, *methods.values())
    )
    assignments = union_with_label(
        "method", dict(zip(methods, clusterings, strict=True))
    )
    assignments = checkpoint(
        assignments.join(read_intent_labels(spark, data_dir), "program")
    )
    contingency = checkpoint(
        assignments.groupBy("method", "cluster", "label").agg(count("*").alias("n"))
    )
    publish_tables({"clusters_by_label": contingency}, output_dir)
    # The metrics have only one row per method, so they are safe to broadcast.
    evaluated = assignments.join(
        broadcast(compute_cluster_agreement(contingency, "method")), "method"
    )
    return evaluated.select("method", "program", "label", "cluster", "purity", "nmi")


def compute_cluster_agreement(contingency: DataFrame, group_col: str) -> DataFrame:
    """Compute ``purity`` and normalized mutual information ``nmi`` from counts ``n`` by ``cluster`` and ``label``."""

    def probability(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy(group_col, *keys)) / F.sum("n").over(
            Window.partitionBy(group_col)
        )

    is_top_label = (
        row_number().over(Window.partitionBy(group_col, "cluster").orderBy(desc("n")))
        == 1
    )
    probs = {
        "joint": probability("cluster", "label"),
        "of_cluster": probability("cluster"),
        "of_label": probability("label"),
    }
    joint_entropy, cluster_entropy, label_entropy = (
        -F.sum(col("joint") * log(name)) for name in probs
    )
    return (
        contingency.withColumns({**probs, "is_largest": is_top_label})
        .groupBy(group_col)
        .agg(
            F.sum(when(col("is_largest"), col("joint"))).alias("purity"),
            try_divide(
                cluster_entropy + label_entropy - joint_entropy,
                (cluster_entropy + label_entropy) / 2,
            ).alias("nmi"),
        )
    )
