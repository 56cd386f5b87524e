"""Semantic similarity search over program code embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stackquarry.functions.vectors import is_valid_vector
from stackquarry.operators.neighbors.approximate import approximate_neighbors
from stackquarry.operators.neighbors.exact import nearest_neighbors
from stackquarry.registry import query
from stackquarry.sources.tables import read_table


def read_vectors(
    spark: SparkSession, data_dir: str, table_name: str, id_column: str
) -> DataFrame:
    """Read a table's valid embeddings as ``id`` and ``vector`` columns."""
    vectors = (
        read_table(spark, data_dir, table_name)
        .select(id_column, "embedding")
        .toDF("id", "vector")
    )
    return vectors.filter(is_valid_vector(col("vector")))


@query
def embedding_similarity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest real programs for each curated scenario by exact cosine similarity."""
    scenarios = read_vectors(spark, data_dir, "scenarios", "scenario_id")
    matches = nearest_neighbors(
        scenarios, read_vectors(spark, data_dir, "program_vectors", "program"), k
    )
    return matches.select(
        col("query").alias("scenario_id"),
        "rank",
        col("neighbor").alias("program"),
        "similarity",
    )


@query
def approx_program_neighbors(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find each program's ``k`` approximate nearest neighbors, excluding itself, at the target ``recall``."""
    matches = approximate_neighbors(
        read_vectors(spark, data_dir, "program_vectors", "program"), k, recall
    )
    return matches.select(
        col("query").alias("program"), "rank", "neighbor", "similarity"
    )
