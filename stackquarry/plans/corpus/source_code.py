"""Compute source code statistics, and extract resources and training pairs from the code."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
)

from stackquarry.functions import text
from stackquarry.functions.arrays import nested_literal, collect_sorted_set
from stackquarry.functions.matching import find_keywords
from stackquarry.functions.paths import detect_code_language, extension, detect_iac_tool
from stackquarry.operators import catalog, declarations
from stackquarry.operators.corpus import (
    select_code_files,
    exclude_directories,
    filter_by_repositories,
)
from stackquarry.operators.distributions import median_count
from stackquarry.operators.joins import skew_join, union_all, union_with_label
from stackquarry.operators.ownership import (
    assign_to_program,
    catalog_roots,
    folder_owners,
)
from stackquarry.operators.resources import type_spellings
from stackquarry.operators.terms import heavy_hitters
from stackquarry.registry import query
from stackquarry.runtime.sizing import spread
from stackquarry.runtime.workspace import checkpoint, run_concurrently
from stackquarry.sources.rules import read_rules
from stackquarry.sources.sinks import publish_result
from stackquarry.sources.tables import read_catalog, read_table

# The current checkout, and archived code from repositories that are no longer available.
CODE_TABLES = ("source_files", "archived_files")
SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A single task merges all sketches for an extension, so the sketch count must not grow with the input size.
MAX_SKETCHES = 10_000


def read_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read code files with non-null content, partitioned across the cores for parallel scanning."""
    return spread(
        select_code_files(read_table(spark, data_dir, "source_files")).filter(
            col("content").isNotNull()
        )
    )


def read_folder_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each folder that contains code to its catalog program."""
    files = select_code_files(read_table(spark, data_dir, "source_files"))
    return folder_owners(
        files, catalog_roots(read_catalog(spark, data_dir, "programs"))
    )


def count_program_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``n_files``, ``n_lines`` and ``n_comment_lines`` per catalog ``program`` and ``language``."""
    line_counts = read_code_files(spark, data_dir).select(
        "path",
        "language",
        text.count_lines("content").alias("lines"),
        text.count_comment_lines("content").alias("comments"),
    )
    return (
        assign_to_program(line_counts, read_folder_programs(spark, data_dir))
        .groupBy("program", "language")
        .agg(
            count("*").alias("n_files"),
            F.sum("lines").alias("n_lines"),
            F.sum("comments").alias("n_comment_lines"),
        )
    )


@query
def scan_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the code files and repositories matching each testing keyword, to see which keywords identify tests."""
    keywords = read_rules(spark, data_dir).labels("keyword")
    matched_keyword = explode(find_keywords(col("content"), keywords)).alias("keyword")
    repo_counts = (
        read_code_files(spark, data_dir)
        .select("repository", matched_keyword)
        .groupBy("keyword", "repository")
        .count()
    )
    zero_counts = spark.range(1, numPartitions=1).select(
        explode(nested_literal(keywords, "array<string>")).alias("keyword"),
        lit(0).alias("count"),
    )
    by_keyword = union_all([repo_counts, zero_counts]).groupBy("keyword")
    return by_keyword.agg(
        F.sum("count").alias("n_files"), count("repository").alias("n_repositories")
    )


@query
def code_structure_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize program length and comment line counts by tool and language."""
    solutions = catalog.program_solutions(read_catalog(spark, data_dir, "programs"))
    return (
        count_program_lines(spark, data_dir)
        .join(solutions, "program")
        .groupBy("solution", "language")
        .agg(
            count("*").alias("n_programs"),
            *(
                F.sum(name).alias(name)
                for name in ("n_files", "n_lines", "n_comment_lines")
            ),
            median_count("n_lines").alias("median_lines"),
        )
    )


@query
def approx_size_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Estimate file size quantiles per extension. The relative rank error is at most ``1 / accuracy``."""
    percentiles = percentile_approx("size", list(SIZE_QUANTILES.values()), accuracy)
    files = read_table(spark, data_dir, "source_files").coalesce(MAX_SKETCHES)
    by_extension = files.groupBy(extension(col("path")).alias("extension"))
    quantile_cols = (
        percentiles[index].alias(name) for index, name in enumerate(SIZE_QUANTILES)
    )
    return by_extension.agg(count("*").alias("n_files"), *quantile_cols)


@query
def approx_top_code_tokens(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent identifiers per language. The frequency error is at most ``min_share / 4``."""
    return heavy_hitters(
        read_code_files(spark, data_dir),
        "language",
        "content",
        min_share,
        min_share / 4,
    )


@query
def resource_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resource types that each program constructs, identified by the call names in its code."""
    calls = read_code_files(spark, data_dir).select(
        "path", declarations.extract_call_names(col("content")).alias("calls")
    )
    # With a plain explode, Spark would infer a filter on the calls and scan each file's content two more times.
    program_calls = assign_to_program(
        calls, read_folder_programs(spark, data_dir)
    ).withColumn("call_name", explode_outer("calls"))
    known_calls = read_table(spark, data_dir, "resource_aliases").select("call_name")
    resource_calls = skew_join(
        program_calls, known_calls, "call_name", "left_semi"
    ).groupBy("program")
    return resource_calls.agg(
        collect_sorted_set("call_name").alias("call_names"), count("*").alias("n_calls")
    )


@query
def parse_program_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each catalog program's resources, with their settings and references, from its code or YAML.

    This static analysis needs no cloud account or build, so it also covers programs that their own tool cannot run.
    It only sees explicit declarations: tool-generated resources and computed values are not included.
    """
    return _parse_resources(spark, data_dir, "source_files")


@query
def parse_archived_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the resources of catalog programs whose code is only available in the archive."""
    return _parse_resources(spark, data_dir, "archived_files")


def read_all_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the resource declarations from the checkout and the archive, labeled with their source ``table``."""
    parsed = run_concurrently(
        spark,
        *(partial(_parse_resources, spark, data_dir, table) for table in CODE_TABLES),
    )
    return union_with_label("table", dict(zip(CODE_TABLES, parsed, strict=True)))


def _parse_resources(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return one row per ``path`` and ``position``. Computed names fall back to the variable, or type and position."""
    path = col("path")
    aliases = read_table(spark, data_dir, "resource_aliases")
    language = when(detect_iac_tool(path) == "Pulumi", "yaml").otherwise(
        detect_code_language(path)
    )
    files = exclude_directories(read_table(spark, data_dir, table)).withColumn(
        "language", language
    )
    parsed = declarations.find_declarations(
        spread(files.dropna(subset=["language", "content"])).drop("size"), aliases
    )
    derived_cols = {
        # A YAML program is identified by its project file, even if it shares a folder with another program.
        "program": when(col("language") == "yaml", path).otherwise(col("program")),
        "name": coalesce("name", "variable", concat_ws("#", "spelling", "position")),
        "settings": concat("settings", "inner_settings"),
    }
    owners = folder_owners(
        files.dropna(subset=["language"]),
        catalog_roots(read_catalog(spark, data_dir, "programs")),
    )
    assigned = assign_to_program(
        skew_join(parsed, type_spellings(aliases), "spelling"), owners
    ).withColumns(derived_cols)
    resources = declarations.resolve_declaration_references(
        assigned.drop("root", "inner_settings"), ["path"], "program"
    )
    attribute_cols = (
        "repository",
        "language",
        "spelling",
        "shared_type",
        "settings",
        "refs",
        "targets",
    )
    return resources.select("program", "path", "position", "name", *attribute_cols)


@query
def training_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_words: int = 3,
) -> DataFrame:
    """Pair each redistributable program's description with its concatenated code, and flag whether it is tested."""
    programs = read_catalog(spark, data_dir, "programs")
    descriptions = programs.groupBy(col("id").alias("program")).agg(
        catalog.min_informative_description(min_words).alias("description"),
        bool_or(catalog.is_tested()).alias("tested"),
    )
    descriptions = checkpoint(descriptions.dropna())
    code_files = select_code_files(read_table(spark, data_dir, "source_files")).filter(
        col("content") != ""
    )
    redistributable = filter_by_repositories(
        code_files,
        catalog.redistributable_repositories(
            read_catalog(spark, data_dir, "repositories")
        ),
    )
    owners = skew_join(
        read_folder_programs(spark, data_dir), descriptions.select("program"), "program"
    )
    sources = (
        assign_to_program(redistributable, owners)
        .groupBy("program")
        .agg(sort_array(collect_list(struct("path", "content"))).alias("files"))
    )
    pairs = sources.join(descriptions, "program").select(
        "program",
        "description",
        array_join("files.content", "\n").alias("code"),
        size("files").cast("bigint").alias("n_files"),
        "tested",
    )
    return publish_result("pairs", pairs, output_dir)
