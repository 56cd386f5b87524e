"""Queries over program dependency graphs: edges, size, connected components, depth and frequent subgraphs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    try_divide,
)

from stackquarry.functions.arrays import collect_sorted_set
from stackquarry.functions.numbers import chi_square
from stackquarry.operators.graphs import structure
from stackquarry.operators.graphs.components import connected_components
from stackquarry.operators.graphs.cycles import strongly_connected_components
from stackquarry.operators.graphs.depth import longest_paths
from stackquarry.operators.graphs.edges import resolve_references
from stackquarry.operators.graphs.labels import program_signatures
from stackquarry.operators.graphs.subgraphs import mine_subgraphs
from stackquarry.operators.itemsets import MinSupport
from stackquarry.operators.joins import skew_join
from stackquarry.plans.corpus.source_code import count_program_lines
from stackquarry.plans.resources import inputs
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.sinks import publish_result


@query
def dependency_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``nodes``, ``edges`` and ``unknown_references`` of all dependency graphs, and return the edges."""
    resources = inputs.read_resources_with_types(spark, data_dir)
    references = checkpoint(resolve_references(resources))
    edge_keys = ["program", "source", "target"]
    return publish_result(
        "edges",
        references.filter("resolved").select(
            *edge_keys, "source_type", "target_type", "mutual"
        ),
        output_dir,
        nodes=resources.select(
            "program", "name", "resource_type", "shared_type"
        ).distinct(),
        unknown_references=references.filter(~col("resolved")).select(*edge_keys),
    )


@query
def program_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program's resource count, edge count, maximum degree and lines of code."""
    line_counts = (
        count_program_lines(spark, data_dir)
        .groupBy("program")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    return structure.graph_sizes(inputs.read_resources(spark, data_dir)).join(
        line_counts, "program", "left"
    )


@query
def dependency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each program's dependency graph."""
    return connected_components(inputs.read_resources(spark, data_dir))


@query
def dependency_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many deployment steps must precede each resource, or report that a cycle blocks its deployment."""
    return longest_paths(inputs.read_resources(spark, data_dir))


@query
def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resources with circular dependencies, grouped by strongly connected component."""
    return strongly_connected_components(inputs.read_resources(spark, data_dir))


@query
def graph_signatures(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    """Fingerprint each program's dependency graph, ignoring tool and resource names, and group matching programs."""
    signatures = checkpoint(
        program_signatures(inputs.read_resources_with_types(spark, data_dir), steps)
    )
    groups = signatures.groupBy("signature").agg(
        F.min("program").alias("representative"), count("*").alias("n_alike")
    )
    joined = skew_join(signatures, groups, "signature")
    return joined.select(
        "program", "signature", "representative", "n_alike", "n_labels"
    )


@query
def cross_tool_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependency chains of three types, such as ``api > function > role``, that occur in more than one tool."""
    motifs = (
        structure.count_typed_chains(
            checkpoint(inputs.read_typed_edges(spark, data_dir))
        )
        .groupBy(array_join("types", " > ").alias("motif"))
        .agg(
            collect_sorted_set("solution").alias("solutions"),
            F.sum("n_chains").alias("n_chains"),
            count_distinct("program").alias("n_programs"),
        )
    )
    return motifs.filter(size("solutions") > 1)


@query
def frequent_subgraphs(
    spark: SparkSession, data_dir: str, min_percent: int = 2, min_programs: int = 5
) -> DataFrame:
    """Mine frequent dependency subgraphs with two or more edges, and report their support per tool.

    ``edges`` values such as ``1>0,1>2`` are indices into the sorted ``types``.
    """
    tools = (
        inputs.read_known_resources(spark, data_dir)
        .groupBy("program")
        .agg(F.min("solution").alias("group"))
    )
    subgraphs = mine_subgraphs(
        inputs.read_typed_edges(spark, data_dir),
        tools,
        MinSupport(min_percent, min_programs),
    )
    motifs = subgraphs.filter(col("code").contains(",")).withColumn(
        "types", array_join("types", ",")
    )
    return motifs.toDF("types", "edges", "solution", "n_programs", "support")


@query
def cross_tool_architectures(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """List the complete architectures implemented in more than one tool, with an example program per tool.

    Examples with the same ``signature`` implement the same architecture, so they can be used to compare the tools.
    """
    tools = (
        inputs.read_known_resources(spark, data_dir)
        .select("program", "repository", "solution")
        .distinct()
    )
    per_tool = (
        skew_join(
            tools,
            program_signatures(
                inputs.read_resources_with_types(spark, data_dir), steps
            ),
            "program",
        )
        .groupBy("signature", "solution")
        .agg(
            count_distinct("program").alias("n_programs"),
            count_distinct("repository").alias("n_repositories"),
            F.min("program").alias("example"),
        )
    )
    # Require distinct examples: one program that mixes types from two tools is not a second implementation.
    signature_window = Window.partitionBy("signature")
    is_shared = F.min("example").over(signature_window) < F.max("example").over(
        signature_window
    )
    return (
        per_tool.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .drop("is_shared")
    )


@query
def contrast_dependencies(
    spark: SparkSession, data_dir: str, min_programs: int = 5
) -> DataFrame:
    """Compare the support of each edge type in tested and untested programs with a chi-square test."""
    edges = (
        inputs.read_typed_edges(spark, data_dir)
        .select("program", "source_type", "target_type")
        .distinct()
    )
    edges = checkpoint(edges.join(inputs.read_test_status(spark, data_dir), "program"))
    count_aggs = [
        count_if("tested").alias("n_tested"),
        count_if(~col("tested")).alias("n_untested"),
    ]
    total_tested, total_untested = map(
        lit, edges.select("program", "tested").distinct().agg(*count_aggs).first()
    )
    n_tested = col("n_tested")
    n_untested = col("n_untested")
    metrics = {
        "support_tested": try_divide(n_tested, total_tested),
        "support_untested": try_divide(n_untested, total_untested),
        "chi_square": chi_square(n_tested, total_tested, n_untested, total_untested),
    }
    edge_type_counts = edges.groupBy("source_type", "target_type").agg(*count_aggs)
    return edge_type_counts.filter(n_tested + n_untested >= min_programs).withColumns(
        metrics
    )
