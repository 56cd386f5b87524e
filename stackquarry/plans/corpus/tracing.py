"""Trace insecure settings to their origin: the source code or the tool's generated output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from stackquarry.functions.paths import detect_iac_tool
from stackquarry.operators.joins import flag_matches, union_all
from stackquarry.operators.settings import triggered_rules
from stackquarry.plans.corpus.source_code import read_all_declarations
from stackquarry.plans.resources.findings import insecure_configurations
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.rules import RuleBook, read_rules
from stackquarry.sources.sinks import publish_result


@query
def trace_findings_to_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine whether and where each insecure setting appears in the source, and write origin counts per tool."""
    reported = insecure_configurations(spark, data_dir)
    traced = checkpoint(
        trace_findings(
            read_all_declarations(spark, data_dir),
            reported,
            read_rules(spark, data_dir),
        )
    )
    counts = traced.groupBy("solution", "finding", "origin").agg(
        count("*").alias("n_findings")
    )
    return publish_result("findings", traced, output_dir, counts=counts)


def trace_findings(
    declarations: DataFrame, reported: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return one row per ``program``, ``name`` and ``finding`` detected in the code or ``reported`` by its tool.

    ``origin`` is ``written`` if the settings of a declaration with that name trigger the finding, ``unwritten`` if none
    do, ``undeclared`` if the program does not declare the name, and ``no_source`` if it has no parsed declarations.
    ``path`` and ``position`` locate the first declaration that determines the origin.
    """
    resource_keys = ["program", "name"]
    finding_keys = ["program", "name", "finding"]
    location = struct("path", "position").alias("place")
    findings = triggered_rules(rules)["label"].alias("findings")
    declared = checkpoint(
        declarations.select(*resource_keys, location, findings).fillna("", "name")
    )
    source_findings = declared.select(
        *resource_keys, explode("findings").alias("finding"), "place"
    )
    merged = union_all(
        [source_findings, reported.select(*finding_keys, lit(True).alias("reported"))]
    ).groupBy(*finding_keys)
    merged = merged.agg(
        F.min("place").alias("written"), (count("reported") > 0).alias("reported")
    )
    located = merged.join(
        declared.groupBy(*resource_keys).agg(F.min("place").alias("declared")),
        resource_keys,
        "left",
    )
    origin = (
        when(col("written").isNotNull(), "written")
        .when(col("declared").isNotNull(), "unwritten")
        .when(col("has_source"), "undeclared")
        .otherwise("no_source")
    )
    located = located.withColumn("place", coalesce("written", "declared"))
    traced = flag_matches(located, declared, "program", "has_source")
    solution = detect_iac_tool(col("program")).alias("solution")
    return traced.select(
        *finding_keys, solution, origin.alias("origin"), "reported", "place.*"
    )
