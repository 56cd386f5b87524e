"""Graph statistics computed by aggregating nodes and edges, without path traversal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from stackquarry.operators.graphs.batching import referenced_names


def graph_sizes(resources: DataFrame) -> DataFrame:
    """Return ``n_resources``, ``n_edges`` and ``max_dependents`` (the maximum in-degree) for each ``program``.

    Each resource emits its own name and the names it references. Grouping these by name avoids a join.
    """
    nodes = resources.select(
        "program", array_prepend(referenced_names(), col("name")).alias("names")
    ).distinct()
    exploded = nodes.select("program", posexplode("names").alias("position", "name"))
    name_stats = exploded.groupBy("program", "name").agg(
        bool_or(col("position") == 0).alias("exists"),
        count_if(col("position") > 0).alias("dependents"),
    )
    return (
        name_stats.filter(col("exists"))
        .groupBy("program")
        .agg(
            count("*").alias("n_resources"),
            F.sum("dependents").alias("n_edges"),
            F.max("dependents").alias("max_dependents"),
        )
    )


def count_typed_chains(edges: DataFrame) -> DataFrame:
    """Count chains of three distinct nodes, returning ``program``, ``solution``, their ``types`` and ``n_chains``.

    Chains are never enumerated. Each middle node's incoming and outgoing edges are counted by neighbour type and the
    counts are multiplied, so a hub's cost depends on the number of neighbour types rather than on its degree.
    """
    incoming = edges.groupBy(
        "program",
        col("target").alias("middle"),
        "solution",
        "source_type",
        "target_type",
    )
    incoming = incoming.agg(
        count("*").alias("n_in"), count_if("mutual").alias("n_returning")
    )
    outgoing = edges.groupBy(
        "program", col("source").alias("middle"), col("target_type").alias("last_type")
    )
    outgoing = outgoing.agg(count("*").alias("n_out"))
    n_two_cycles = when(
        col("last_type") == col("source_type"), col("n_returning")
    ).otherwise(0)
    chains = incoming.join(outgoing, ["program", "middle"]).select(
        "program",
        "solution",
        array("source_type", "target_type", "last_type").alias("types"),
        (col("n_in") * col("n_out") - n_two_cycles).alias("n_chains"),
    )
    return chains.filter(col("n_chains") > 0)
