"""Infer the shared type of resource types that are missing from the alias table.

Type names that differ only in case, punctuation and namespace are grouped into one *concept*. Concepts are compared
with shared types by name tokens, resource settings, and upstream and downstream dependency types. A provider has one
concept per shared type, so concepts are then matched one-to-one within each namespace. Most neighboring types are
also unknown, so matching is iterative: each round's matches provide neighbor features for the next.

Resources are read once and aggregated into per-type counts, which all rounds reuse.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sqrt,
    stack,
    struct,
    transform,
    when,
)

from stackquarry.operators.assignment import max_weight_matching
from stackquarry.operators.graphs.edges import resolve_references
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.operators.settings import known_settings
from stackquarry.runtime.workspace import checkpoint, run_concurrently, store

# Weight of each feature group in the combined score, which is at most 1.
EVIDENCE_WEIGHTS = {"name": 0.3, "settings": 0.3, "neighbors": 0.4}
# Pseudocount added to each type's resource count to down-weight small samples.
_SMOOTHING_RESOURCES = 3


def suggest_aliases(
    resources: DataFrame, aliases: DataFrame, n_rounds: int = 3, min_score: float = 0.12
) -> DataFrame:
    """Return each unaliased ``resource_type`` with ``n_resources``, a ``suggested`` shared type and a ``confidence``.

    The last two are null if no available shared type reaches ``min_score``. Confidence ranges from 0 to 1 and is the
    score times its share among the type's candidates; it is 1 for a case-insensitive match to a known alias. Resource
    and program names are used only to resolve references.
    """
    resources = resources.filter(col("resource_type").isNotNull())
    nodes = resources.select(
        "program", "name", "resource_type", known_settings().alias("settings")
    ).distinct()
    type_counts, settings, links = run_concurrently(
        resources.sparkSession,
        lambda: store(
            nodes.groupBy("resource_type").agg(count("*").alias("n_resources"))
        ),
        lambda: store(_setting_counts(nodes)),
        lambda: store(_link_counts(resources)),
    )
    types = store(_assign_owners(type_counts, aliases))
    owners = types.select("resource_type", "owner")
    top_namespace = F.max(struct("n_resources", "namespace"))["namespace"].alias(
        "namespace"
    )
    totals = store(
        types.groupBy("owner").agg(F.sum("n_resources").alias("size"), top_namespace)
    )
    links = skew_join(
        skew_join(links, owners, "resource_type"),
        owners.toDF("other_type", "other"),
        "other_type",
    )
    base = union_all(
        [
            _name_features(types),
            _feature_rates(
                skew_join(settings, owners, "resource_type"), totals, "settings"
            ),
        ]
    )
    base = store(_cosine_similarities(base))
    n_shared = aliases.select("shared_type").distinct().count()

    matches = base.limit(0)
    for _ in range(n_rounds):
        labeled_links = skew_join(
            links,
            matches.select(col("owner").alias("other"), "suggested"),
            "other",
            "left",
        )
        neighbors = labeled_links.withColumn(
            "trait", concat("relation", coalesce("other.shared_type", "suggested"))
        )
        evidence = base.union(
            _cosine_similarities(
                _feature_rates(neighbors.dropna(subset="trait"), totals, "neighbors")
            )
        )
        scores = evidence.groupBy("owner", "suggested").agg(
            F.round(F.sum("score"), 9).alias("score")
        )
        share = col("score") ** 4 / F.sum(col("score") ** 4).over(
            Window.partitionBy("owner")
        )
        scores = scores.filter(col("score") >= min_score).withColumn(
            "confidence", F.round(col("score") * share, 9)
        )
        candidates = scores.join(totals, "owner").withColumn(
            "concept", col("owner.concept")
        )
        matches = store(
            max_weight_matching(
                candidates, "namespace", "suggested", "concept", "score", n_shared
            )
        )

    unaliased = skew_join(types.filter(~col("is_known")), matches, "owner", "left")
    suggested = coalesce("owner.shared_type", "suggested").alias("suggested")
    confidence = when(col("owner.shared_type").isNotNull(), 1.0).otherwise(
        col("confidence")
    )
    return unaliased.select(
        "resource_type", "n_resources", suggested, confidence.alias("confidence")
    )


def _tokenize_name(name: Column | str) -> Column:
    """Split a name in any case style, such as ``azure:web/functionApp:FunctionApp``, into distinct lowercase tokens."""
    tokens = regexp_extract_all(
        name, lit(r"\p{Lu}?+[\p{Ll}\p{Lo}\p{Nd}]++|[\p{Lu}\p{Nd}]+(?!\p{Ll})"), 0
    )
    return array_distinct(transform(tokens, lambda token: lower(token)))


def _assign_owners(type_counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each resource type with its ``namespace``, remaining ``words`` and ``owner`` (shared type or concept)."""
    types = type_counts.join(
        aliases.select("resource_type", "shared_type"), "resource_type", "full"
    ).fillna(0)
    lowercase_window = Window.partitionBy(lower("resource_type"))
    tokens = _tokenize_name(
        F.max(struct("n_resources", "resource_type")).over(lowercase_window)[
            "resource_type"
        ]
    )
    types = types.withColumns(
        {"is_known": col("shared_type").isNotNull(), "words": tokens}
    )
    types = types.withColumns(
        {
            "shared_type": coalesce(
                "shared_type", F.min("shared_type").over(lowercase_window)
            ),
            "namespace": when(size("words") > 1, get("words", 0)).otherwise(""),
            "words": when(
                size("words") > 1, F.slice("words", 2, size("words"))
            ).otherwise(col("words")),
        }
    )
    concept = when(col("shared_type").isNull(), array_join("words", " ")).alias(
        "concept"
    )
    return types.withColumn("owner", struct("shared_type", concept))


def _setting_counts(nodes: DataFrame) -> DataFrame:
    key_values = transform(
        "settings", lambda setting: concat_ws("=", setting.prop, setting.val)
    )
    features = nodes.select(
        "resource_type",
        explode(array_union("settings.prop", key_values)).alias("trait"),
    )
    return features.groupBy("resource_type", "trait").count()


def _link_counts(resources: DataFrame) -> DataFrame:
    """Count dependency edges by ``resource_type``, ``relation`` (direction) and ``other_type``."""
    raw_typed = resources.withColumns(
        {"shared_type": col("resource_type"), "solution": lit("")}
    )
    edge_counts = (
        resolve_references(raw_typed)
        .filter("resolved")
        .groupBy("source_type", "target_type")
        .count()
    )
    directions = stack(
        lit(2),
        "source_type",
        lit(">"),
        "target_type",
        "target_type",
        lit("<"),
        "source_type",
    )
    return edge_counts.select(
        directions.alias("resource_type", "relation", "other_type"), "count"
    )


def _name_features(types: DataFrame) -> DataFrame:
    tokens = explode(
        array_union("words", _tokenize_name(coalesce("owner.shared_type", lit(""))))
    )
    return types.select(
        "owner",
        lit("name").alias("view"),
        tokens.alias("trait"),
        lit(1.0).alias("rate"),
    ).distinct()


def _feature_rates(
    counts: DataFrame, totals: DataFrame, feature_group: str
) -> DataFrame:
    owner_counts = skew_join(
        counts.groupBy("owner", "trait").agg(F.sum("count").alias("count")),
        totals,
        "owner",
    )
    rate = col("count") / (col("size") + _SMOOTHING_RESOURCES)
    return owner_counts.select(
        "owner", lit(feature_group).alias("view"), "trait", rate.alias("rate")
    )


def _cosine_similarities(features: DataFrame) -> DataFrame:
    """Compute a weighted cosine ``score`` for each concept and ``suggested`` shared type with a feature in common.

    Each feature is weighted by the square root of its rate and down-weighted, as in IDF, by how many shared types
    have it. Both norms are smoothed so that two types with no informative features do not score as similar.
    """
    features = checkpoint(features)
    is_shared = col("owner.shared_type").isNotNull()
    doc_freqs = features.groupBy("view", "trait").agg(
        F.sum(when(is_shared, least("rate", lit(1.0)))).alias("spread")
    )
    value = sqrt(col("rate") / sqrt(greatest("spread", lit(1.0))))
    weighted = skew_join(features, doc_freqs, ["view", "trait"]).withColumn(
        "value", value
    )
    norms = weighted.groupBy("owner", "view").agg(
        sqrt(F.sum(col("value") ** 2) + 0.25).alias("length")
    )
    normalized = skew_join(weighted, norms, ["owner", "view"])
    normalized = checkpoint(
        normalized.withColumn("value", col("value") / col("length"))
    )
    shared = normalized.filter(is_shared).select(
        "view", "trait", "owner.shared_type", "value"
    )
    joined = skew_join(
        normalized.filter(~is_shared),
        shared.toDF("view", "trait", "suggested", "offered"),
        ["view", "trait"],
    )
    weight = create_map(
        *(lit(part) for entry in EVIDENCE_WEIGHTS.items() for part in entry)
    )[col("view")]
    return joined.groupBy("owner", "suggested").agg(
        F.sum(weight * col("value") * col("offered")).alias("score")
    )
