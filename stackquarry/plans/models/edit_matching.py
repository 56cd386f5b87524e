"""Train a contrastive model that matches requests to edits, using negative sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_union,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stackquarry.functions.arrays import bind_once
from stackquarry.functions.text import extract_identifiers, words
from stackquarry.functions.vectors import dot, norm
from stackquarry.operators.edits import (
    change_kind,
    filter_complete_edits,
    with_line_changes,
)
from stackquarry.operators.learning.features import thermometer_encode
from stackquarry.operators.learning.open_vocabulary import fit_item_weights, score_items
from stackquarry.plans.models.program_quality import HOLDOUT_MODULUS
from stackquarry.registry import query
from stackquarry.runtime.sizing import spread
from stackquarry.runtime.workspace import checkpoint, store
from stackquarry.sources.sinks import publish_tables
from stackquarry.sources.tables import read_table

EDITS_PER_POOL = 256
POOLS_PER_TASK = 250

_ID_COLUMNS = ("edit_id", "request_id", "template_format", "language")
_DIFF_PARTS = ("added", "removed", "context")


@query
def contrastive_edit_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_decoys: int = 8
) -> DataFrame:
    """Score each request against its own edit, the reversed edit, and other requests' edits in any format.

    Edits are represented by their added, removed and context tokens, so one model covers all template languages.
    The reversed edit is a hard negative with the same names and template, forcing the model to learn edit direction.
    ``rank`` is 1 if the correct edit scores highest of ``n_candidates``. A request's formats are held out together.
    """
    edits = filter_complete_edits(read_table(spark, data_dir, "template_edits")).filter(
        col("request").isNotNull()
    )
    features = store(_build_pair_features(generate_candidate_pairs(edits, n_decoys)))
    weights = fit_item_weights(
        features.filter(~col("held_out")), "is_right", regularization=1e-4
    )
    scored_pairs = score_items(features, weights)

    keys = [*_ID_COLUMNS, "held_out"]
    scores_by_edit = scored_pairs.groupBy(*keys).agg(
        max_by("score", "is_right").alias("score"),
        collect_list(when(~col("is_right"), col("score"))).alias("decoys"),
    )
    ranked = checkpoint(
        scores_by_edit.select(
            *keys,
            "score",
            array_max("decoys").alias("best_decoy_score"),
            (
                size(
                    F.filter(
                        "decoys", lambda negative_score: negative_score >= col("score")
                    )
                )
                + 1
            ).alias("rank"),
            (size("decoys") + 1).alias("n_candidates"),
        )
    )
    metrics = ranked.groupBy("held_out", "template_format").agg(
        count("*").alias("n_edits"),
        avg((col("rank") == 1).cast("int")).alias("accuracy"),
        avg(1 / col("rank")).alias("mean_reciprocal_rank"),
    )
    publish_tables({"weights": weights, "quality": metrics}, output_dir)
    return ranked


def _extract_terms(text: Column) -> Column:
    """Tokenize text into distinct words and unsplit compound identifiers."""
    return array_union(words(text), extract_identifiers(lower(text)))


def _build_edit_features(edits: DataFrame) -> DataFrame:
    """Return each request's ``terms`` and an ``edit`` struct of the features that requests are matched against."""

    def with_norm(embedding_col: str) -> Column:
        return struct(
            col(embedding_col).alias("vector"), norm(col(embedding_col)).alias("norm")
        )

    changes = with_line_changes(edits).withColumn(
        "context", concat("added", "removed", "kept")
    )
    diff_terms = [
        _extract_terms(array_join(part, "\n")).alias(part) for part in _DIFF_PARTS
    ]
    return changes.select(
        *_ID_COLUMNS,
        (pmod(xxhash64("request_id"), lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
        _extract_terms(col("request")).alias("terms"),
        with_norm("request_embedding").alias("asked"),
        struct(
            *diff_terms, with_norm("expected_embedding").alias("result"), "request_id"
        ).alias("edit"),
    )


def generate_candidate_pairs(edits: DataFrame, n_decoys: int) -> DataFrame:
    """Hash edits into small pools, and pair each request with its own edit, its reverse and neighboring negatives.

    Held-out edits are pooled separately so that they never leak into training, even as negative samples.
    """
    n_pools = max(1, edits.count() // EDITS_PER_POOL)
    # Each edit fans out into many pairs, so set the partition count explicitly rather than by input size.
    n_partitions = max(
        edits.sparkSession.sparkContext.defaultParallelism, n_pools // POOLS_PER_TASK
    )
    edit_hash = xxhash64("edit_id")
    pooled = _build_edit_features(spread(edits)).withColumn(
        "pool", pmod(edit_hash, lit(n_pools))
    )
    pool_window = Window.partitionBy("pool", "held_out").orderBy(edit_hash)
    following = collect_list("edit").over(pool_window.rowsBetween(1, n_decoys))
    preceding = collect_list("edit").over(pool_window.rowsBetween(-n_decoys, -1))
    with_neighbors = pooled.repartition(n_partitions, "pool").withColumn(
        "beside", concat(following, preceding)
    )

    edit = col("edit")
    reversed_edit = edit.withField("added", edit.removed).withField(
        "removed", edit.added
    )
    own_candidates = when(
        sort_array(edit.added) == sort_array(edit.removed), array(edit)
    ).otherwise(array(edit, reversed_edit))
    # Exclude edits for the same request in another language, which would be false negatives.
    negatives = F.slice(
        F.filter("beside", lambda neighbor: neighbor.request_id != col("request_id")),
        1,
        n_decoys,
    )
    pairs = with_neighbors.select(
        "*",
        posexplode(concat(own_candidates, negatives)).alias("position", "candidate"),
    )
    candidate_cols = [f"candidate.{part}" for part in (*_DIFF_PARTS, "result")]
    return pairs.select(
        *_ID_COLUMNS,
        "held_out",
        "terms",
        "asked",
        *candidate_cols,
        (col("position") == 0).alias("is_right"),
    )


def _build_pair_features(pairs: DataFrame) -> DataFrame:
    """Encode term overlap per diff part, embedding similarity, and feature crosses of term and change kind."""
    identifiers = F.filter("terms", lambda term: term.contains("_"))
    request_emb = col("asked")
    result_emb = col("result")
    cosine_similarity = dot(request_emb.vector, result_emb.vector) / (
        request_emb.norm * result_emb.norm
    )
    numeric_features = {
        part: size(array_intersect(part, "terms")) for part in _DIFF_PARTS
    } | {
        "foreign_names": size(array_except(identifiers, "context")),
        "alignment": greatest(cosine_similarity * 10, lit(0)),
    }
    feature_crosses = bind_once(
        change_kind(),
        lambda kind: transform("terms", lambda term: concat_ws(":", kind, term)),
    )
    items = concat(
        feature_crosses,
        *(thermometer_encode(name, value) for name, value in numeric_features.items()),
    )
    return pairs.select(*_ID_COLUMNS, "held_out", "is_right", items.alias("items"))
