"""BM25 passage retrieval over an inverted index, with rank-safe pruning.

Queries only match passages in the same *scope*, such as a repository, but a single scope may be very large. To limit
the work, queries are deduplicated, at most ``k`` passages with identical term weights are indexed, and each query first
scores the top passages of each of its terms. The ``k``-th best score becomes the pruning threshold. Posting lists are
split into tiers by weight, and the query reads only the tiers that could reach the threshold (Turtle and Flood, 1995).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    ln,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stackquarry.functions.text import words
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import top_per_group
from stackquarry.runtime.workspace import checkpoint, store

_TIERS_PER_UNIT = 8
# Scores equal to nine decimal places are ties, so floating-point summation order cannot change a ranking.
_TIE_DIGITS = 9


@dataclass(frozen=True)
class BM25:
    """BM25 scoring parameters: ``k1`` controls term frequency saturation and ``b`` controls length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def weight(
        self,
        term_freq: Column,
        doc_freq: Column,
        relative_length: Column,
        n_passages: int,
    ) -> Column:
        length_norm = self.k1 * (1 - self.b + self.b * relative_length)
        return (
            ln((n_passages + 1) / (doc_freq + 0.5))
            * term_freq
            * (self.k1 + 1)
            / (term_freq + length_norm)
        )


def retrieve_top_passages(
    queries: DataFrame,
    passages: DataFrame,
    scope: str,
    id_cols: Sequence[str],
    k: int = 1,
    bm25: BM25 = BM25(),
) -> DataFrame:
    """Join each query to the ``k`` passages in its ``scope`` whose ``text`` best matches its ``terms`` array.

    Adds the passage columns, a positive ``score`` and a one-based ``rank``. ``id_cols`` uniquely identify a passage
    and break ties. Duplicate query terms count once, and term statistics are computed across all scopes.
    """
    queries = checkpoint(
        queries.withColumn("terms", sort_array(array_distinct("terms")))
    )
    distinct_queries = checkpoint(queries.select(scope, "terms").distinct())
    passages = store(
        passages.withColumns({"_tokens": words("text"), "passage": struct(*id_cols)})
    )
    postings = build_index(passages, distinct_queries, scope, k, bm25)
    ranked = _rank_passages(
        search_index(distinct_queries, postings, scope, k), scope, k
    )
    top_passages = skew_join(ranked, passages.drop(scope, "_tokens"), "passage").drop(
        "passage"
    )
    return skew_join(queries, top_passages, [scope, "terms"])


def build_index(
    passages: DataFrame, queries: DataFrame, scope: str, k: int, bm25: BM25
) -> DataFrame:
    """Build one posting per ``passage`` and queried ``term``, with its ``weight`` and all the passage's ``weights``."""
    with_length = passages.withColumn("length", size("_tokens"))
    n_passages, mean_length = with_length.agg(count("*"), avg("length")).first()
    tokens = with_length.select(
        scope, "passage", "length", explode("_tokens").alias("term")
    )
    matched_tokens = skew_join(
        tokens, queries.select(explode("terms").alias("term")).distinct(), "term"
    )
    term_counts = checkpoint(
        matched_tokens.groupBy(*matched_tokens.columns).agg(count("*").alias("tf"))
    )
    term_counts = skew_join(
        term_counts, term_counts.groupBy("term").agg(count("*").alias("df")), "term"
    )

    weight = bm25.weight(
        col("tf"), col("df"), col("length") / (mean_length or 1), n_passages
    ).alias("weight")
    weights = sort_array(collect_list(struct("term", weight)))
    passage_vectors = term_counts.groupBy(scope, "passage").agg(
        weights.alias("weights")
    )
    pruned_vectors = top_per_group(passage_vectors, [scope, "weights"], ["passage"], k)
    return checkpoint(
        pruned_vectors.select(scope, "passage", "weights", inline("weights"))
    )


def search_index(
    queries: DataFrame, postings: DataFrame, scope: str, k: int
) -> DataFrame:
    """Return candidate postings for each query, guaranteed to include its top ``k`` passages."""
    term_keys = [scope, "term"]
    query_keys = [scope, "terms"]
    top_postings = top_per_group(postings, term_keys, [desc("weight"), "passage"], k)
    initial_hits = checkpoint(
        skew_join(queries.withColumn("term", explode("terms")), top_postings, term_keys)
    )
    threshold = when(
        count("*") == k, F.min("score") - 2 * 10.0**-_TIE_DIGITS
    ).otherwise(0.0)
    thresholds = (
        _rank_passages(initial_hits, scope, k)
        .groupBy(*query_keys)
        .agg(threshold.alias("hurdle"))
    )

    # A passage is retrieved via its term with the highest max weight. Each other term adds at most its own max weight.
    lower_terms_window = (
        Window.partitionBy(*query_keys)
        .orderBy("weight", "term")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_weight = col("hurdle") - coalesce(
        F.sum("weight").over(lower_terms_window), lit(0.0)
    )
    term_bounds = (
        initial_hits.filter(col("rank") == 1)
        .join(thresholds, query_keys)
        .withColumn("needed", greatest(min_weight, lit(0.0)))
    )
    tiers = explode(sequence(_tier("needed"), _tier("weight"))).alias("tier")
    probes = term_bounds.filter(col("needed") <= col("weight")).select(
        *query_keys, "term", "needed", tiers
    )
    candidates = skew_join(
        probes, postings.withColumn("tier", _tier("weight")), [*term_keys, "tier"]
    )
    return candidates.filter(col("weight") >= col("needed"))


def _tier(weight_col: str) -> Column:
    return floor(col(weight_col) * _TIERS_PER_UNIT)


def _rank_passages(candidates: DataFrame, scope: str, k: int) -> DataFrame:
    matched_weights = F.filter("weights", lambda x: array_contains("terms", x["term"]))
    score = aggregate(matched_weights, lit(0.0), lambda acc, x: acc + x["weight"])
    scored = candidates.select(
        scope, "terms", "passage", score.alias("score")
    ).distinct()
    return top_per_group(
        scored, [scope, "terms"], [F.round("score", _TIE_DIGITS).desc(), "passage"], k
    )
