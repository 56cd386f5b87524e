"""Queries that run each operator on a full table from a corpus directory and summarize its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    size,
    substring_index,
    when,
)

from stackquarry.llm.collocations import mine_collocations
from stackquarry.llm.conversations import repair_conversations, summarize_repairs
from stackquarry.llm.decontamination import find_leaks
from stackquarry.llm.jaccard_join import Partitioning, find_similarity_components
from stackquarry.llm.language_id import fit_language_profiles, identify_languages
from stackquarry.llm.language_model import score_documents, train_language_model
from stackquarry.llm.line_dedup import deduplicate_lines
from stackquarry.llm.main_text import extract_main_text, fit_block_weights
from stackquarry.llm.mixing import assign_cyclic_weights, plan_mix
from stackquarry.llm.nearest import nearest_neighbors
from stackquarry.llm.tables import read_corpus_table
from stackquarry.llm.token_counts import count_tokens
from stackquarry.llm.toxicity import fit_lexicon, score_toxicity
from stackquarry.llm.warc import read_archives, write_archives
from stackquarry.runtime.sizing import spread


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by hashing ``doc_id``, deterministically across runs and engines. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def line_dedup(spark: SparkSession, data_dir: str, min_percent: int = 80) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(_read_documents(spark, data_dir), min_percent)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a recurrent model and a word-count baseline, both trained on a 6/7 split."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, 7)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(documents, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating identical payloads, and read back each page's record."""
    records = read_archives(
        write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    )
    headers = col("headers")
    is_response = col("record_type") == "response"
    content_length = col("http_headers")["content-length"].cast("bigint")
    return records.select(
        headers["warc-page-id"].cast("bigint").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers["warc-refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents into connected components, each labeled with its smallest id."""
    return find_similarity_components(
        _read_documents(spark, data_dir), Partitioning(width, min_percent)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, using a lexicon fitted on the labels of a 4/5 training split."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    lexicon = fit_lexicon(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(documents, lexicon)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each vector whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(spread(pages), fit_block_weights(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length of ``limit`` tokens."""
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_file)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching item ids and the maximum similarity."""
    leaks = find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2 and 3, and report how many words each document contributes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents), seed=seed).documents


def phrase_collocations(
    spark: SparkSession, data_dir: str, k: int = 2_000, min_count: int = 30
) -> DataFrame:
    """Return the strongest collocations of two to four words for each language."""
    documents = spread(
        read_corpus_table(spark, data_dir, "documents").select("lang", "text")
    )
    return mine_collocations(documents, k, min_count)


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's errors, and report the minimum-cost edits that make its roles alternate."""
    return summarize_repairs(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, using profiles fitted on a 2/3 training split."""
    held_out = _is_in_fold(1, 3)
    profiles = fit_language_profiles(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


QUERIES = (
    line_dedup,
    language_model_scores,
    warc_round_trip,
    jaccard_components,
    toxicity_scores,
    nearest_embeddings,
    main_texts,
    token_counts,
    benchmark_leaks,
    source_mix,
    phrase_collocations,
    conversation_repairs,
    document_languages,
)
