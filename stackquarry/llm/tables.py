"""Helpers for reading corpus tables and for checkpointing and filtering intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr
from pyspark.sql.types import StructType

from stackquarry.runtime.workspace import store

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
MAX_BLOOM_FILTER_WORDS = 1 << 21
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``name.parquet`` and cast it to the declared types. Embeddings keep their precision."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[name])
    scalar_columns = [
        column
        for column, dtype in df.dtypes
        if column in schema.names and not dtype.startswith("array")
    ]
    return df.withColumns(
        {column: col(column).cast(schema[column].dataType) for column in scalar_columns}
    )


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, and let Spark clean up the shuffle files used to compute it.

    A job then needs only enough local disk for its largest step rather than for all steps combined. If the session
    already configures shuffle cleanup, that setting is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return store(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Filter ``df`` to the rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    Uses a Bloom filter sized for about ``n_keys`` keys and stored as a table of 64-bit words. Its size is capped so
    it can be broadcast, and false positives increase past the cap. Callers must follow up with an exact join.
    """
    hash_expr = f"xxhash64(bigint({key}))"
    n_words = min(n_keys // 2 + 1, MAX_BLOOM_FILTER_WORDS)
    word_index = expr(f"pmod(shiftright({hash_expr}, 24), {n_words})").alias("_word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    )
    candidates = (
        df.select("*", word_index)
        .join(bloom_filter, "_word")
        .filter(col("_bits").bitwiseAND(bitmask) == bitmask)
    )
    return candidates.drop("_word", "_bits")
