"""Generate descriptions for the many programs that lack an author-written one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    element_at,
    format_string,
    lit,
    nullif,
    posexplode,
    translate,
    when,
)

from stackquarry.functions.text import split_passages, words
from stackquarry.operators.catalog import min_informative_description
from stackquarry.operators.retrieval import retrieve_top_passages
from stackquarry.plans.resources.inputs import read_baskets
from stackquarry.plans.semantics.vocabulary import read_readmes
from stackquarry.registry import query
from stackquarry.runtime.sizing import spread
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.sinks import publish_result
from stackquarry.sources.tables import read_catalog


@query
def describe_programs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each program's catalog description or best-matching README passage, plus a summary of its resources."""
    return publish_result(
        "descriptions", program_descriptions(spark, data_dir), output_dir
    )


def program_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog ``program``'s ``description``, its ``origin`` and a ``synthetic`` request for its resources.

    The origin is ``own`` if the catalog description has at least three words. Otherwise it is ``readme`` if a passage
    in the repository's READMEs mentions any of the program's resource types, in which case the top-ranked passage's
    ``path`` and ``score`` are also returned.
    """
    catalog = (
        read_catalog(spark, data_dir, "programs")
        .dropna(subset="id")
        .groupBy(col("id").alias("program"))
    )
    programs = catalog.agg(
        min_informative_description().alias("own"),
        F.min("repository").alias("repository"),
    )
    programs = checkpoint(
        programs.join(read_baskets(spark, data_dir), "program", "left")
    )

    terms = words(array_join("items", " ")).alias("terms")
    search_queries = (
        programs.filter(col("own").isNull())
        .select("program", "repository", terms)
        .dropna()
    )
    passage_cols = posexplode(split_passages("content")).alias("position", "text")
    passages = spread(read_readmes(spark, data_dir)).select(
        "repository", "path", passage_cols
    )
    top_passages = retrieve_top_passages(
        search_queries, passages, "repository", ["path", "position"]
    )
    return programs.join(top_passages, "program", "left").select(
        "program",
        when(col("own").isNotNull(), "own")
        .when(col("text").isNotNull(), "readme")
        .alias("origin"),
        coalesce("own", "text").alias("description"),
        "path",
        "score",
        _build_request_text(col("items")).alias("synthetic"),
    )


def _build_request_text(types: Column) -> Column:
    """Build a sentence such as "Set up api route, bucket and role resources.", or null if ``types`` is null."""
    all_but_last = nullif(
        array_join(F.slice(types, 1, array_size(types) - 1), ", "), lit("")
    )
    formatted_types = translate(
        concat_ws(" and ", all_but_last, element_at(types, -1)), "_", " "
    )
    return when(
        types.isNotNull(), format_string("Set up %s resources.", formatted_types)
    )
