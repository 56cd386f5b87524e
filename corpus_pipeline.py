"""Build a training mix from raw documents: toxicity filtering, line and document dedup, decontamination and mixing.

Run it as ``python corpus_pipeline.py run <data folder> --save <output folder>``. The data folder contains the tables
``documents``, ``labels`` and ``benchmark``. Each stage handles nulls, ties and duplicate rows as documented by its
operator, returns an empty result for empty input, and passes extra columns through.

Line deduplication can remove so much text that a near-duplicate or benchmark leak is no longer detectable. The two
stages that follow it therefore also check each document's original text from the data folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stackquarry.cli import main
from stackquarry.llm.decontamination import (
    drop_contaminated,
    drop_residual_leaks,
    add_long_line_items,
)
from stackquarry.llm.jaccard_join import drop_near_duplicates_with_originals
from stackquarry.llm.line_dedup import drop_repeated_lines
from stackquarry.llm.mixing import assign_cyclic_weights, materialize_mix, plan_mix
from stackquarry.llm.tables import read_corpus_table
from stackquarry.llm.toxicity import drop_toxic, fit_lexicon
from stackquarry.runtime.sizing import spread
from stackquarry.runtime.workspace import new_scratch_path
from stackquarry.sources.stages import StagedRun


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def _read_original_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon fitted on all labels. Null and empty texts are kept."""
    docs = spread(docs)
    return drop_toxic(
        docs, fit_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines. Documents that lose every line are dropped; those that had no lines are kept."""
    return _with_char_count(drop_repeated_lines(spread(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, by current or original text. Texts without words never match."""
    return drop_near_duplicates_with_originals(
        spread(docs), _read_original_documents(spark, sf_dir)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, a long line of one, or any line of one they originally had in full.

    Null texts are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    decontaminated = drop_contaminated(spread(docs), add_long_line_items(benchmark))
    return drop_residual_leaks(
        decontaminated, _read_original_documents(spark, sf_dir), benchmark
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the mix with cyclic weights 1, 2 and 3: one row per occurrence of a document in a block, with its position.

    Texts without words produce no rows.
    """
    return _with_char_count(
        materialize_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build a clean training mix from the documents in a data folder.

    Each stage is checkpointed as Parquet under ``output_dir`` and read back by the next. Rerunning with the same
    folder resumes an interrupted run after its last completed stage.
    """
    staged_run = StagedRun(
        spark, output_dir or new_scratch_path(spark, "corpus"), {"data_dir": sf_dir}
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged_run.table(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs=[run])
