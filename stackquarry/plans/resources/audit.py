"""Audit programs with rules and anomaly detectors, and evaluate the detectors against the rule findings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, try_divide, when

from stackquarry.functions.arrays import nested_literal, collect_sorted_set
from stackquarry.operators.joins import union_all, union_with_label
from stackquarry.plans.resources import findings, inputs, patterns
from stackquarry.registry import query
from stackquarry.runtime.workspace import run_concurrently, store
from stackquarry.sources.rules import read_rules
from stackquarry.sources.sinks import publish_result


@query
def audit_configurations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each program's findings and triggered detectors, and return metrics for each detector and finding.

    A ``lift`` above 1 means that programs flagged by the detector have the finding more often than other programs.
    """
    checks = (
        findings.insecure_configurations,
        findings.rare_settings,
        patterns.missing_companions,
        findings.anomaly_scores,
    )
    insecure, rare, incomplete, scores = run_concurrently(
        spark, *(partial(check, spark, data_dir) for check in checks)
    )
    flagged = {
        "rare_settings": rare,
        "missing_companions": incomplete,
        "anomaly_scores": scores.filter("is_anomaly"),
    }
    audit_dfs = [
        inputs.read_resources(spark, data_dir).select("program"),
        insecure.select("program", "finding"),
        union_with_label(
            "detector", {name: df.select("program") for name, df in flagged.items()}
        ),
    ]
    programs = union_all(audit_dfs).groupBy("program")
    audit = store(
        programs.agg(
            collect_sorted_set("finding").alias("findings"),
            collect_sorted_set("detector").alias("detectors"),
        )
    )
    comparison = evaluate_detectors(
        audit, list(flagged), read_rules(spark, data_dir).labels("setting")
    )
    return publish_result("comparison", comparison, output_dir, audit=audit)


def evaluate_detectors(
    audit: DataFrame, detectors: list[str], labels: list[str]
) -> DataFrame:
    """Compute precision, recall and lift for every detector and finding pair, even if neither occurs in ``audit``."""
    # Pre-aggregate by (detectors, findings). A zero-count placeholder row preserves the grid when the audit is empty.
    placeholder = audit.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("count")
    )
    grid = union_all([audit.groupBy("detectors", "findings").count(), placeholder])
    for name, values in {"detector": detectors, "finding": labels}.items():
        grid = grid.withColumn(name, explode(nested_literal(values, "array<string>")))

    def count_programs(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_flagged = array_contains("detectors", col("detector"))
    has_finding = array_contains("findings", col("finding"))
    precision = try_divide(
        count_programs(is_flagged & has_finding), count_programs(is_flagged)
    )
    return grid.groupBy("detector", "finding").agg(
        count_programs(is_flagged).alias("n_flagged"),
        count_programs(has_finding).alias("n_insecure"),
        count_programs(is_flagged & has_finding).alias("n_both"),
        precision.alias("precision"),
        try_divide(
            count_programs(is_flagged & has_finding), count_programs(has_finding)
        ).alias("recall"),
        try_divide(
            precision, try_divide(count_programs(has_finding), F.sum("count"))
        ).alias("lift"),
    )
