"""Build a fine-tuning corpus of (intent, code) pairs from raw source files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from stackquarry.operators.catalog import redistributable_repositories
from stackquarry.operators.joins import flag_matches, skew_join, union_with_label
from stackquarry.operators.settings import triggered_rules
from stackquarry.plans.corpus.source_code import CODE_TABLES, read_all_declarations
from stackquarry.plans.resources.inputs import read_test_status
from stackquarry.plans.semantics.descriptions import program_descriptions
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint, new_scratch_path, run_concurrently
from stackquarry.sources.rules import RuleBook, read_rules
from stackquarry.sources.stages import StagedRun
from stackquarry.sources.tables import read_catalog, read_table

STATUS_KEPT = "kept"


@query
def build_finetuning_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, describe and filter all programs, and write training pairs for those that pass the filters.

    Under ``output_dir``, ``pairs`` has one row per description of a kept program with its code, ``rejected`` has the
    rejection reason for every other program, and ``report`` counts both by tool and language. Rerunning with the same
    directory resumes after the last completed stage. Returns each program's ``status`` and a hash of its code.
    """
    run = StagedRun(
        spark,
        output_dir or new_scratch_path(spark, "finetuning"),
        {"data_dir": data_dir},
    )
    files, descriptions = run_concurrently(
        spark,
        partial(run.table, "files", partial(_read_declaration_files, spark, data_dir)),
        partial(
            run.table, "descriptions", partial(program_descriptions, spark, data_dir)
        ),
    )
    programs = run.table(
        "programs",
        partial(_assign_program_status, spark, data_dir, files, descriptions),
    )
    outputs = {
        "pairs": lambda: programs.select("program", inline("texts"), "code", "tested"),
        "rejected": lambda: programs.filter(col("status") != STATUS_KEPT).select(
            "program", "status"
        ),
        "report": lambda: _build_status_report(
            programs, read_catalog(spark, data_dir, "programs")
        ),
    }
    run_concurrently(
        spark, *(partial(run.table, name, build) for name, build in outputs.items())
    )
    return programs.select(
        "program",
        "status",
        "n_files",
        "n_resources",
        "code_sha256",
        "n_pairs",
        "tested",
    )


def _read_declaration_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = select_source_files(
        read_all_declarations(spark, data_dir), read_rules(spark, data_dir)
    )
    redistributable = redistributable_repositories(
        read_catalog(spark, data_dir, "repositories")
    )
    return flag_matches(files, redistributable, "repository", "is_licensed")


def select_source_files(declarations: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute ``n_resources`` and ``is_insecure`` per file. Use the archive only if a program has no current files."""
    files = declarations.groupBy("program", "table", "path", "repository").agg(
        count("*").alias("n_resources"),
        bool_or(size(triggered_rules(rules)) > 0).alias("is_insecure"),
    )
    files = checkpoint(files)
    is_current = col("table") == CODE_TABLES[0]
    current = files.filter(is_current)
    archived = skew_join(
        files.filter(~is_current),
        current.select("program").distinct(),
        "program",
        "left_anti",
    )
    return current.union(archived)


def _assign_program_status(
    spark: SparkSession, data_dir: str, files: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return ``code``, ``status`` and, if kept, the training ``texts`` for each program in ``descriptions``."""
    contents = {
        table: read_table(spark, data_dir, table).select("path", "content")
        for table in CODE_TABLES
    }
    sources = files.join(
        union_with_label("table", contents), ["table", "path"]
    ).groupBy("program")
    sources = sources.agg(
        array_join(
            sort_array(collect_list(struct("path", "content")))["content"], "\n"
        ).alias("code"),
        count("*").alias("n_files"),
        F.sum("n_resources").alias("n_resources"),
        bool_and("is_licensed").alias("is_licensed"),
        bool_or("is_insecure").alias("is_insecure"),
    )
    status = (
        when(col("code").isNull(), "no_resources")
        .when(~col("is_licensed"), "unlicensed")
        .when(col("is_insecure"), "insecure")
        .when(coalesce("description", "synthetic").isNull(), "undescribed")
        .otherwise(STATUS_KEPT)
    )
    extracted = struct(col("description").alias("text"), "origin")
    synthetic = struct(col("synthetic").alias("text"), lit("synthetic").alias("origin"))
    texts = F.filter(
        array(extracted, synthetic),
        lambda entry: entry["text"].isNotNull() & (status == STATUS_KEPT),
    )
    programs = descriptions.join(sources, "program", "left").join(
        read_test_status(spark, data_dir), "program"
    )
    return programs.fillna(0, ["n_files", "n_resources"]).select(
        *("program", "n_files", "n_resources", "code", "tested"),
        status.alias("status"),
        sha2("code", 256).alias("code_sha256"),
        texts.alias("texts"),
        size(texts).alias("n_pairs"),
    )


def _build_status_report(programs: DataFrame, catalog: DataFrame) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("solution", "language"))
    tools = catalog.groupBy(col("id").alias("program")).agg(*min_aggs)
    grouped = programs.join(tools, "program").groupBy("solution", "language", "status")
    return grouped.agg(
        count("*").alias("n_programs"), F.sum("n_pairs").alias("n_pairs")
    )
