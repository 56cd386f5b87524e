"""Template edit analysis: diff sizes, cross-language comparisons and alignment with the edit request."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    size,
    when,
)

from stackquarry.functions.matching import edit_distance
from stackquarry.functions.numbers import correlation
from stackquarry.functions.text import words
from stackquarry.functions.vectors import cosine_similarity
from stackquarry.operators.declarations import extract_declared_types
from stackquarry.operators.distributions import exact_quantiles
from stackquarry.operators.edits import (
    change_kind,
    filter_complete_edits,
    with_line_changes,
)
from stackquarry.operators.joins import skew_join
from stackquarry.operators.resources import type_spellings
from stackquarry.registry import query
from stackquarry.runtime.sizing import spread
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.tables import read_table


@query
def template_diff(
    spark: SparkSession, data_dir: str, max_distance: int = 1_000
) -> DataFrame:
    """Compute the character edit distance and line counts of each diff. Distances above ``max_distance`` are null."""
    edits = with_line_changes(spread(read_table(spark, data_dir, "template_edits")))
    return edits.select(
        "edit_id",
        edit_distance(col("initial_text"), col("expected_text"), max_distance).alias(
            "edit_distance"
        ),
        *(
            array_size(name).cast("bigint").alias(f"lines_{name}")
            for name in ("added", "removed", "kept")
        ),
    )


@query
def cross_format_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of template languages by the number of lines changed for the same requests."""
    edits = with_line_changes(
        filter_complete_edits(read_table(spark, data_dir, "template_edits"))
    )
    sizes = edits.groupBy("request_id", "language").agg(
        max_by(size("added") + size("removed"), "edit_id")
    )
    # There is one row per request and language, so the self-join fan-out is bounded by the few language pairs.
    left, right = (
        sizes.toDF("request_id", f"language_{side}", f"size_{side}") for side in "ab"
    )
    return (
        left.join(right, "request_id")
        .filter(col("language_a") < col("language_b"))
        .groupBy("language_a", "language_b")
        .agg(
            count("*").alias("n_requests"),
            avg("size_a").alias("mean_size_a"),
            avg("size_b").alias("mean_size_b"),
            count_if(col("size_a") < col("size_b")).alias("n_a_smaller"),
            count_if(col("size_b") < col("size_a")).alias("n_b_smaller"),
            correlation("size_a", "size_b").alias("correlation"),
        )
    )


@query
def request_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each edited template to its request, along with the median for its format."""
    alignment = cosine_similarity(
        col("request_embedding"), col("expected_embedding")
    ).alias("alignment")
    edits = checkpoint(
        read_table(spark, data_dir, "template_edits").select(
            "edit_id", "template_format", alignment
        )
    )
    medians = exact_quantiles(
        edits, "alignment", {"format_median": 0.5}, by=["template_format"]
    )
    return skew_join(edits, medians, "template_format", "left")


@query
def request_terms_by_change(
    spark: SparkSession, data_dir: str, min_edits: int = 5
) -> DataFrame:
    """Compute the lift of each request token for predicting whether lines are added, removed or modified."""
    edits = filter_complete_edits(read_table(spark, data_dir, "template_edits")).filter(
        col("request").isNotNull()
    )
    labeled_requests = with_line_changes(edits).select(
        "request", change_kind().alias("change_kind")
    )
    # Append a null sentinel token to every edit so the same aggregation also counts the edits per change kind.
    tokens = explode(
        array_append(array_distinct(words("request")), lit(None).cast("string"))
    )
    counts = labeled_requests.withColumn("token", tokens).groupBy(
        "token", "change_kind"
    )
    counts = checkpoint(counts.agg(count("*").alias("n_edits")))
    # One row per change kind (four at most), so this is safe to broadcast.
    kind_totals = counts.filter(col("token").isNull())
    total_edits = kind_totals.agg(F.sum("n_edits")).scalar()
    shares = broadcast(
        kind_totals.select(
            "change_kind", (col("n_edits") / total_edits).alias("kind_share")
        )
    )
    frequent = (
        counts.filter(col("token").isNotNull())
        .withColumn("n_token", F.sum("n_edits").over(Window.partitionBy("token")))
        .filter(col("n_token") >= min_edits)
    )
    lift = col("n_edits") / col("n_token") / col("kind_share")
    return frequent.join(shares, "change_kind").select(
        "token", "change_kind", "n_edits", "n_token", lift.alias("lift")
    )


@query
def edited_resource_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edits that contain, add or remove each resource type, per template format.

    Types are normalized to their shared names, so formats can be compared with each other and with real programs.
    """
    edits = spread(filter_complete_edits(read_table(spark, data_dir, "template_edits")))
    texts = edits.unpivot(
        ["edit_id", "template_format", "language"],
        ["initial_text", "expected_text"],
        "side",
        "text",
    )
    declared = texts.withColumn(
        "spelling", explode(extract_declared_types(col("text"), col("language")))
    )
    type_aliases = type_spellings(read_table(spark, data_dir, "resource_aliases"))
    net_change = F.sum(when(col("side") == "expected_text", 1).otherwise(-1))
    return (
        skew_join(declared, type_aliases, "spelling")
        .groupBy("edit_id", "template_format", "shared_type")
        .agg(net_change.alias("growth"))
        .groupBy("template_format", "shared_type")
        .agg(
            count("*").alias("n_edits"),
            count_if(col("growth") > 0).alias("n_adding"),
            count_if(col("growth") < 0).alias("n_removing"),
        )
    )
