"""Term statistics and keyword extraction for descriptions, prompts, requests and README files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, greatest

from stackquarry.functions.numbers import percent
from stackquarry.functions.paths import directory, is_readme
from stackquarry.functions.text import words
from stackquarry.operators.corpus import exclude_directories
from stackquarry.operators.joins import flag_matches, union_with_label
from stackquarry.operators.terms import token_distribution, top_keywords
from stackquarry.registry import query
from stackquarry.runtime.sizing import spread
from stackquarry.sources.tables import read_catalog, read_table


def read_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the repositories' own README files, skipping excluded directories."""
    files = exclude_directories(read_table(spark, data_dir, "source_files"))
    return files.filter(is_readme(col("path")))


@query
def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per text corpus, to compare real-world and benchmark vocabulary."""
    corpora = {
        "repositories": read_catalog(spark, data_dir, "repositories").select(
            "description"
        ),
        "programs": read_catalog(spark, data_dir, "programs").select("description"),
        "scenarios": read_table(spark, data_dir, "scenarios").select("prompt"),
        "template_edits": read_table(spark, data_dir, "template_edits").select(
            "request"
        ),
    }
    documents = union_with_label(
        "corpus", {name: df.toDF("text") for name, df in corpora.items()}
    )
    return token_distribution(documents, "corpus", words("text"))


@query
def readme_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Extract the top ``k`` keywords from each repository's READMEs, as a fallback for a missing description."""
    keywords = top_keywords(
        spread(read_readmes(spark, data_dir)), "repository", words("content"), k
    )
    return keywords.select("repository", "rank", "token", "tf", "df", "score")


@query
def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count programs per tool that have a description, a repository description or a README in their directory."""
    programs = read_catalog(spark, data_dir, "programs").dropna(
        subset=["id", "solution"]
    )
    described = read_catalog(spark, data_dir, "repositories").filter(
        col("description").isNotNull()
    )
    programs = flag_matches(
        programs,
        described.withColumnRenamed("id", "repository"),
        "repository",
        "in_repository",
    )
    readmes = read_readmes(spark, data_dir).withColumn(
        "directory", directory(col("path"))
    )
    source_flags = {
        "own": col("description").isNotNull(),
        "repository": col("in_repository"),
        "readme": col("in_readme"),
    }
    source_flags["any"] = greatest(*source_flags.values())
    counts = (
        flag_matches(programs, readmes, "directory", "in_readme")
        .groupBy("solution", "id")
        .agg(
            *(bool_or(has_text).alias(name) for name, has_text in source_flags.items())
        )
        .groupBy("solution")
        .agg(
            count("*").alias("n_programs"),
            *(count_if(name).alias(f"n_{name}") for name in source_flags),
        )
    )
    return counts.withColumn("pct_any", percent("n_any", "n_programs"))
