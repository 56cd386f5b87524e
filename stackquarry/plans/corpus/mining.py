"""Mine resource patterns directly from downloaded sources, without the catalog or any tool reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    count_if,
    explode_outer,
    shiftright,
    size,
)

from stackquarry.functions.arrays import coalesce_to_empty, collect_sorted_set
from stackquarry.functions.numbers import percent
from stackquarry.operators.cooccurrence import pair_counts
from stackquarry.operators.corpus import select_code_files
from stackquarry.operators.declarations import extract_call_names
from stackquarry.operators.itemsets import MinSupport, itemset_name, itemsets_by_group
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ownership import (
    assign_to_program,
    checkout_roots,
    folder_owners,
)
from stackquarry.operators.projects import detect_projects
from stackquarry.operators.techniques import with_techniques
from stackquarry.plans.corpus.source_code import read_code_files
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.rules import read_rules
from stackquarry.sources.sinks import publish_result
from stackquarry.sources.tables import read_table


@query
def mine_source_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_percent: int = 2,
    min_programs: int = 5,
) -> DataFrame:
    """Mine resource itemsets that are frequent for at least one tool, and compute their support for every tool.

    ``balanced_support`` weights all tools equally, regardless of program count. In addition to ``patterns``, the job
    writes each program's basket and the per-tool type ``cooccurrence`` matrix and its ``sparsity``.
    """
    programs = checkpoint(_build_source_baskets(spark, data_dir))
    baskets = programs.filter(size("items") > 0)
    itemsets = itemsets_by_group(
        baskets, "solution", "tested", MinSupport(min_percent, min_programs)
    )
    patterns = itemsets.select(
        itemset_name("pattern").alias("itemset"),
        "solution",
        col("n").alias("n_programs"),
        col("n_with").alias("n_tested"),
        "support",
        avg("support").over(Window.partitionBy("pattern")).alias("balanced_support"),
    )
    pairs = checkpoint(pair_counts(baskets, ["solution"]))
    side_outputs = {
        "programs": programs,
        "cooccurrence": pairs,
        "sparsity": _compute_pair_sparsity(pairs),
    }
    return publish_result("patterns", patterns, output_dir, **side_outputs)


def _build_source_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``solution``, ``tested`` and resource types (``items``) per ``program``, scanning the code only once."""
    files = read_table(spark, data_dir, "source_files")
    projects = detect_projects(files)
    scanned = with_techniques(
        read_code_files(spark, data_dir), read_rules(spark, data_dir)
    ).select(
        "path",
        (size("techniques") > 0).alias("tested"),
        array_distinct(extract_call_names(col("content"))).alias("calls"),
    )
    program_files = assign_to_program(
        scanned, folder_owners(select_code_files(files), checkout_roots(projects))
    )
    aliases = (
        read_table(spark, data_dir, "resource_aliases")
        .select("call_name", "shared_type")
        .distinct()
    )
    typed_calls = skew_join(
        program_files.withColumn("call_name", explode_outer("calls")),
        aliases,
        "call_name",
        "left",
    )
    baskets = typed_calls.groupBy("program").agg(
        bool_or("tested").alias("tested"),
        collect_sorted_set("shared_type").alias("items"),
    )
    programs = projects.select(col("path").alias("program"), "solution").join(
        baskets, "program", "left"
    )
    return programs.fillna(False).withColumn("items", coalesce_to_empty("items"))


def _compute_pair_sparsity(pairs: DataFrame) -> DataFrame:
    """Compute, per tool, how many of the possible resource type pairs co-occur in at least one program."""
    n_types = count_if(col("item_a") == col("item_b"))
    n_pairs = count_if(col("item_a") < col("item_b"))
    n_possible_pairs = shiftright(n_types * (n_types - 1), 1)
    return pairs.groupBy("solution").agg(
        n_types.alias("n_types"),
        n_pairs.alias("nonzero_pairs"),
        n_possible_pairs.alias("possible_pairs"),
        percent(n_pairs, n_possible_pairs).alias("pct_nonzero"),
    )
