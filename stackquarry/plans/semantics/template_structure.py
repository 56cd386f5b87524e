"""Template structure analysis, for comparing Terraform and CloudFormation with code-based tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, try_divide

from stackquarry.functions.text import count_lines
from stackquarry.operators.distributions import median_count
from stackquarry.operators.edits import filter_complete_edits
from stackquarry.operators.joins import union_with_label
from stackquarry.operators.templates import classify_mutations, template_resources
from stackquarry.plans.resources.dependencies import program_complexity
from stackquarry.plans.resources.inputs import read_aliases
from stackquarry.registry import query
from stackquarry.runtime.sizing import spread
from stackquarry.sources.rules import read_rules
from stackquarry.sources.tables import read_catalog, read_table

_SIZE_COLUMNS = ("n_lines", "n_resources", "n_references")


@query
def parse_template_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resources of every template before and after its edit, with their settings and references."""
    return template_resources(
        spread(read_table(spark, data_dir, "template_edits")),
        read_aliases(spark, data_dir),
    )


@query
def edit_mutation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify edits as adding or removing a resource, modifying a property, or changing one covered by a scan rule."""
    edits = spread(filter_complete_edits(read_table(spark, data_dir, "template_edits")))
    rule_settings = sorted(
        {
            term.partition("=")[0]
            for term in read_rules(spark, data_dir).terms("setting")
        }
    )
    return classify_mutations(edits, read_aliases(spark, data_dir), rule_settings)


@query
def compare_tool_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lines and references per resource by tool and language, for both templates and programs."""
    sizes = {
        "template": _compute_template_sizes(spark, data_dir),
        "program": _compute_program_sizes(spark, data_dir),
    }
    grouped = union_with_label("origin", sizes).groupBy("origin", "tool", "language")
    return grouped.agg(
        count("*").alias("n_units"),
        *(F.sum(column).alias(column) for column in _SIZE_COLUMNS),
        median_count("n_resources").alias("median_resources"),
        try_divide(F.sum("n_lines"), F.sum("n_resources")).alias("lines_per_resource"),
        try_divide(F.sum("n_references"), F.sum("n_resources")).alias(
            "references_per_resource"
        ),
    )


def _compute_template_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    edits = read_table(spark, data_dir, "template_edits").filter(
        col("initial_text").isNotNull()
    )
    resources = template_resources(
        spread(edits), read_aliases(spark, data_dir), ["initial"]
    ).groupBy("edit_id")
    counts = resources.agg(
        count("*").alias("n_resources"), F.sum(size("refs")).alias("n_references")
    )
    line_counts = edits.withColumns(
        {"tool": col("template_format"), "n_lines": count_lines("initial_text")}
    )
    return (
        line_counts.join(counts, "edit_id", "left")
        .select("tool", "language", *_SIZE_COLUMNS)
        .fillna(0)
    )


def _compute_program_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    programs = read_catalog(spark, data_dir, "programs").groupBy(
        col("id").alias("program")
    )
    programs = programs.agg(
        F.min("solution").alias("tool"), F.min("language").alias("language")
    )
    sizes = program_complexity(spark, data_dir).withColumnRenamed(
        "n_edges", "n_references"
    )
    return (
        sizes.join(programs, "program")
        .select("tool", "language", *_SIZE_COLUMNS)
        .dropna()
    )
