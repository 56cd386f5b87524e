"""Clustering, topic modeling and graph embeddings for programs and edit requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    struct,
    when,
)

from stackquarry.functions.arrays import collect_sorted_set
from stackquarry.functions.text import words
from stackquarry.operators.graphs.edges import resolve_references
from stackquarry.operators.graphs.structure import count_typed_chains
from stackquarry.operators.itemsets import MinSupport
from stackquarry.operators.joins import union_all
from stackquarry.operators.learning.clustering import ClusteringResult, cluster_sets
from stackquarry.operators.learning.embedding import embed_sets
from stackquarry.operators.learning.hierarchy import cluster_by_density
from stackquarry.operators.learning.open_vocabulary import assign_by_tables
from stackquarry.operators.learning.topics import fit_topics
from stackquarry.plans.resources import inputs
from stackquarry.plans.semantics.similarity import read_vectors
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.sinks import publish_tables
from stackquarry.sources.tables import read_table

UNKNOWN_TYPE = "?"
LINK_SEPARATOR = " > "


def read_dependency_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect distinct edge types, such as ``function > role``, into ``items`` for each program with dependencies."""
    edge_type = concat_ws(LINK_SEPARATOR, "source_type", "target_type")
    return (
        inputs.read_typed_edges(spark, data_dir)
        .groupBy("program")
        .agg(collect_sorted_set(edge_type).alias("items"))
    )


def _publish_clusters(
    clustering: ClusteringResult, size_col: str, output_dir: str | None
) -> DataFrame:
    publish_tables({"clusters": clustering.clusters}, output_dir)
    return clustering.members.withColumnRenamed("n_items", size_col)


@query
def cluster_programs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 12
) -> DataFrame:
    """Cluster programs into architectural styles by resource type, and write each cluster's characteristic types."""
    return _publish_clusters(
        cluster_sets(inputs.read_baskets(spark, data_dir), "program", k),
        "n_types",
        output_dir,
    )


@query
def cluster_by_topology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 12
) -> DataFrame:
    """Cluster programs by their dependency edge types, since most have no description to infer intent from."""
    clustering = cluster_sets(
        read_dependency_baskets(spark, data_dir), "program", k, unit_length=True
    )
    return _publish_clusters(clustering, "n_links", output_dir)


@query
def cluster_edit_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster edit requests into change types by their tokens, and write each cluster's characteristic tokens."""
    requests = read_table(spark, data_dir, "template_edits").withColumn(
        "items", array_distinct(words("request"))
    )
    non_empty_requests = requests.filter(F.size("items") > 0)
    clustering = cluster_sets(
        non_empty_requests, "edit_id", k, unit_length=True, assign=assign_by_tables
    )
    return _publish_clusters(clustering, "n_tokens", output_dir)


@query
def density_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_percent: int = 1,
    min_programs: int = 10,
) -> DataFrame:
    """Cluster programs with similar code by density, with no preset cluster count. Outliers get a null ``cluster``."""
    vectors = read_vectors(spark, data_dir, "program_vectors", "program")
    members = cluster_by_density(vectors, MinSupport(min_percent, min_programs))
    members = checkpoint(members.withColumnRenamed("id", "program"))
    exemplar = F.min(struct("core_distance", "program"))["program"].alias(
        "most_typical"
    )
    publish_tables(
        {
            "clusters": members.groupBy("cluster").agg(
                count("*").alias("size"), exemplar
            )
        },
        output_dir,
    )
    return members


@query
def resource_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Fit topics (e.g. serverless API) as weights over resource types, and write each program's topic mixture."""
    topics = fit_topics(inputs.read_baskets(spark, data_dir), "program", k)
    publish_tables({"program_topics": topics.mixtures}, output_dir)
    return topics.weights.toDF("topic", "shared_type", "n_programs", "weight")


@query
def learned_graph_embeddings(
    spark: SparkSession, data_dir: str, size: int = 32
) -> DataFrame:
    """Embed each dependency graph as a unit vector, so programs with the same intent have high cosine similarity.

    Graph features are the type sequences along walks of one, two and three resources, matching the receptive field
    of two message-passing layers. Names, tools and text are not used as features.
    """
    resources = inputs.read_resources_with_types(spark, data_dir).fillna(
        UNKNOWN_TYPE, ["shared_type"]
    )
    nodes = resources.select("program", "name", "shared_type").distinct()
    edges = checkpoint(resolve_references(resources).filter("resolved"))
    walks = [
        nodes.select("program", array("shared_type").alias("types")),
        edges.select("program", array("source_type", "target_type").alias("types")),
        count_typed_chains(edges).select("program", "types"),
    ]
    walk_counts = checkpoint(
        union_all(walks).groupBy("program", col("types").alias("item")).count()
    )
    size_aggs = (
        F.sum(when(F.size("item") == length, col("count")).otherwise(0))
        for length in (1, 2)
    )
    graph_sizes = (
        walk_counts.groupBy("program")
        .agg(*size_aggs)
        .toDF("program", "n_resources", "n_edges")
    )
    return graph_sizes.join(embed_sets(walk_counts, "program", size), "program")
