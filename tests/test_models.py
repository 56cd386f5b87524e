"""Test ML model outputs against brute-force results and evaluate model quality on held-out data."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from stackquarry.operators.learning import features
from stackquarry.operators.learning.classifier import classify
from stackquarry.operators.learning.clustering import assign_clusters
from stackquarry.operators.learning.density import DependenceTree
from stackquarry.operators.learning.features import build_item_index
from stackquarry.operators.learning.open_vocabulary import (
    assign_by_tables,
    fit_item_weights,
    score_items,
)
from stackquarry.operators.learning.topics import fit_topics
from stackquarry.plans.models import grouping, intents, program_quality
from stackquarry.plans.models.edit_matching import (
    generate_candidate_pairs,
    contrastive_edit_model,
)
from stackquarry.sources.snapshots import get_latest_snapshot
from stackquarry.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_TABLES, RESOURCE_TYPES
from tests.comparison import run_sql
from tests.tables import resource, read_parquet_rows, collect_sorted_tuples

NODES_SQL = (
    "(SELECT * FROM program_resources JOIN resource_aliases USING (resource_type))"
)
BASKETS_SQL = f"SELECT program, list(DISTINCT shared_type) FROM {NODES_SQL} GROUP BY 1"
LINKS_SQL = f"""SELECT s.program, list(DISTINCT s.shared_type || ' > ' || t.shared_type)
            FROM {NODES_SQL} s JOIN {NODES_SQL} t ON s.program = t.program AND s.name <> t.name AND t.name IN s.refs
            GROUP BY 1"""
REQUESTS_SQL = r"""SELECT edit_id, list_distinct(regexp_extract_all(lower(request), '[\p{L}\p{Nd}]+')) AS tokens
               FROM template_edits WHERE len(tokens) > 0"""


def build_incidence_matrix(
    statement: str, data_dir: str
) -> tuple[list, list[str], np.ndarray]:
    """Return the sorted keys, the sorted items and the binary key-by-item incidence matrix."""
    items_by_key = dict(
        sorted(tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist())
    )
    items = sorted({item for basket in items_by_key.values() for item in basket})
    return (
        list(items_by_key),
        items,
        np.array([np.isin(items, basket) for basket in items_by_key.values()], float),
    )


def area_under_roc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]) + 1).mean() / 2
    )


@pytest.mark.parametrize(
    ("job", "statement", "k", "unit_length", "most_left"),
    [
        pytest.param(
            grouping.cluster_programs, BASKETS_SQL, 12, False, 0.65, id="types"
        ),
        pytest.param(
            grouping.cluster_by_topology, LINKS_SQL, 12, True, 0.72, id="links"
        ),
        pytest.param(
            grouping.cluster_edit_requests, REQUESTS_SQL, 8, True, 0.85, id="requests"
        ),
    ],
)
def test_clusters_are_compact_with_exact_distances(
    spark, sample_dir, tmp_path, job, statement, k, unit_length, most_left
):
    keys, items, matrix = build_incidence_matrix(statement, sample_dir)
    vectors = (
        matrix / np.sqrt(matrix.sum(axis=1, keepdims=True)) if unit_length else matrix
    )
    rows = sorted(job(spark, sample_dir, str(tmp_path)).collect())
    actual_keys, sizes, clusters, distances = map(np.array, zip(*rows))
    centroids = {
        cluster: vectors[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assert (
        actual_keys.tolist() == keys
        and np.array_equal(sizes, matrix.sum(axis=1))
        and set(centroids) <= set(range(k))
    )
    assert distances == pytest.approx(
        ((vectors - [centroids[cluster] for cluster in clusters]) ** 2).sum(axis=1),
        abs=1e-9,
    )
    assert distances.sum() <= most_left * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert len(np.unique(np.column_stack([matrix, clusters]), axis=0)) == len(
        np.unique(matrix, axis=0)
    )
    for profile in read_parquet_rows(
        f"{get_latest_snapshot(spark, str(tmp_path))}/clusters"
    ):
        members = matrix[clusters == profile["cluster"]]
        assert (profile["size"], profile["commonest"][0]["item"]) == (
            len(members),
            items[members.sum(axis=0).argmax()],
        )


def test_clustering_is_independent_of_row_order(spark, awkward_dir, make_tables):
    reversed_dir = make_tables(
        **{name: rows[::-1] for name, rows in EDGE_CASE_TABLES.items()}
    )
    original_df, reversed_df = (
        grouping.cluster_programs(spark, data_dir, k=4)
        for data_dir in (awkward_dir, reversed_dir)
    )
    assert collect_sorted_tuples(
        original_df, "program", "cluster"
    ) == collect_sorted_tuples(reversed_df, "program", "cluster")


def test_topic_model_has_lower_perplexity_than_unigram_baseline(
    spark, sample_dir, tmp_path
):
    programs, types, matrix = build_incidence_matrix(BASKETS_SQL, sample_dir)
    rows = sorted(grouping.resource_topics(spark, sample_dir, str(tmp_path)).collect())
    assert [row[:3] for row in rows] == [
        (topic, *usage)
        for topic in range(10)
        for usage in zip(types, matrix.sum(axis=0))
    ]
    topics = np.array([row.weight for row in rows]).reshape(10, -1)
    assert topics.min() >= 0 and topics.sum(axis=1) == pytest.approx(1)

    output_rows = read_parquet_rows(
        f"{get_latest_snapshot(spark, str(tmp_path))}/program_topics"
    )
    mixtures = {row["program"]: row["mixture"] for row in output_rows}
    item_probs = np.array([mixtures[program] for program in programs]) @ topics
    log_likelihood_gain = (
        matrix * np.log(item_probs / (matrix.sum(axis=0) / matrix.sum()))
    ).sum() / matrix.sum()
    assert math.exp(-log_likelihood_gain) <= 0.6


def test_readiness_model_generalizes_to_held_out_repositories(
    spark, sample_dir, tmp_path
):
    scored_pdf = program_quality.production_readiness_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert scored_pdf.score.between(0, 1).all() and scored_pdf.program.is_unique
    assert {int(program.split("/")[0]) % 5 for program in held_out_pdf.program} == {0}
    auc = area_under_roc(held_out_pdf.score.to_numpy(), held_out_pdf.tested.to_numpy())
    assert auc >= 0.65
    snapshot_dir = get_latest_snapshot(spark, str(tmp_path))
    (metrics,) = read_parquet_rows(f"{snapshot_dir}/quality")
    assert (metrics["n_rows"], metrics["area_under_roc"]) == (
        len(held_out_pdf),
        pytest.approx(auc, abs=1e-12),
    )
    assert (
        PipelineModel.load(f"{snapshot_dir}/model").stages[-1].coefficients.norm(2) > 0
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    df = spark.range(60, numPartitions=1).selectExpr(
        "id",
        "array(string(id % 4)) AS items",
        "id % 4 = 0 AS tested",
        "id >= 40 AS held_out",
    )
    flipped_df = df.withColumn("tested", col("tested") != col("held_out"))
    scored_df, flipped_scored_df = (
        classify(input_df, "tested").scored for input_df in (df, flipped_df)
    )
    assert collect_sorted_tuples(scored_df, "id", "score") == collect_sorted_tuples(
        flipped_scored_df, "id", "score"
    )


def test_scoring_works_in_session_with_observed_metrics(spark):
    df = spark.range(8).selectExpr(
        "array(string(id % 2)) AS items", "id % 2 = 0 AS tested", "false AS held_out"
    )
    df.observe(Observation(), count("*")).collect()
    assert all(
        (row.score > 0.5) == row.tested
        for row in classify(df, "tested").scored.collect()
    )


def test_classifier_handles_single_class(spark):
    df = spark.range(4).selectExpr(
        "array('a') AS items", "false AS tested", "false AS held_out"
    )
    assert {row.score for row in classify(df, "tested").scored.collect()} == {0.0}


def test_dependence_tree_is_normalized_and_captures_cooccurrence(spark):
    train_baskets = (
        [["network", "subnet"]] * 30 + [["function", "role"]] * 30 + [["role"]] * 5
    )
    tree = DependenceTree.fit(
        spark.createDataFrame(
            [(items,) for items in train_baskets], "items array<string>"
        )
    )
    subsets = [
        subset
        for size in range(5)
        for subset in combinations(["function", "network", "role", "subnet"], size)
    ]
    df = spark.createDataFrame(
        [(list(items),) for items in [*subsets, ("role", "unseen")]],
        "items array<string>",
    )
    surprisal = {
        tuple(items): score
        for items, score in df.select("items", tree.surprise(col("items"))).collect()
    }
    assert sum(math.exp(-surprisal[subset]) for subset in subsets) == pytest.approx(1)
    assert surprisal["network", "subnet"] + 3 < min(
        surprisal["function", "subnet"], surprisal["role", "unseen"]
    )


def test_programs_with_rare_types_have_higher_anomaly_scores(spark, sample_dir):
    programs, _, matrix = build_incidence_matrix(BASKETS_SQL, sample_dir)
    rows = sorted(program_quality.learned_anomaly_detector(spark, sample_dir).collect())
    actual_programs, in_baseline, scores, is_anomaly = map(np.array, zip(*rows))
    assert actual_programs.tolist() == programs
    assert np.array_equal(is_anomaly, scores > np.quantile(scores[in_baseline], 0.95))
    assert len(np.unique(np.column_stack([matrix, scores]), axis=0)) == len(
        np.unique(matrix, axis=0)
    )
    assert (
        area_under_roc(
            scores, matrix[:, matrix[in_baseline].mean(axis=0) < 0.01].any(axis=1)
        )
        >= 0.9
    )


def test_anomaly_scores_are_null_without_baseline(spark, make_tables):
    scored_df = program_quality.learned_anomaly_detector(
        spark, make_tables(**EDGE_CASE_TABLES | {"programs": []})
    )
    assert set(
        collect_sorted_tuples(scored_df, "in_baseline", "score", "is_anomaly")
    ) == {(False, None, None)}


def test_graph_embeddings_separate_intents_that_differ_only_in_topology(
    spark, make_tables
):
    rng = random.Random(1)
    intent_chains = [
        RESOURCE_TYPES,
        RESOURCE_TYPES[::-1],
        RESOURCE_TYPES[::2] + RESOURCE_TYPES[1::2],
    ]
    resources = []
    for i in range(90):
        program, chain, tool = (
            f"{100 + i}/cdk.json",
            intent_chains[i % 3],
            rng.choice(["cdk", "pulumi"]),
        )
        resources += [
            resource(program, f"r{j}", f"{tool}:aws:{type_name}", [f"r{j + 1}"])
            for j, type_name in enumerate(chain)
        ]
        resources.append(
            resource(
                program,
                "extra",
                f"{tool}:aws:{rng.choice([*RESOURCE_TYPES, 'odd'])}",
                [f"r{rng.randrange(5)}"],
            )
        )
    data_dir = make_tables(
        program_resources=resources,
        resource_aliases=EDGE_CASE_TABLES["resource_aliases"],
    )
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                grouping.learned_graph_embeddings(spark, data_dir, 8).collect()
            )
        ]
    )
    cosines = vectors @ vectors.T
    same_intent = np.subtract.outer(range(90), range(90)) % 3 == 0
    assert vectors.shape == (90, 8) and np.diag(cosines) == pytest.approx(1, abs=1e-5)
    assert cosines[same_intent].min() > cosines[~same_intent].max()


def test_edit_model_has_high_held_out_accuracy_for_every_format(
    spark, sample_dir, tmp_path
):
    ranked_pdf = contrastive_edit_model(spark, sample_dir, str(tmp_path)).toPandas()
    assert (
        ranked_pdf.edit_id.is_unique
        and ranked_pdf.groupby("request_id").held_out.nunique().max() == 1
    )
    assert ranked_pdf.n_candidates.mean() > 9
    metrics = [
        row
        for row in read_parquet_rows(
            f"{get_latest_snapshot(spark, str(tmp_path))}/quality"
        )
        if row["held_out"]
    ]
    accuracy = (
        ranked_pdf[ranked_pdf.held_out]
        .assign(hit=lambda pdf: pdf["rank"] == 1)
        .groupby("template_format")
        .hit.mean()
    )
    assert {
        row["template_format"]: row["accuracy"] for row in metrics
    } == pytest.approx(accuracy.to_dict())
    assert len(accuracy) == 3 and accuracy.min() >= 0.8


def test_held_out_edits_are_not_used_as_training_negatives(spark, make_tables):
    edits = [
        {
            "edit_id": n,
            "request_id": n,
            "request": "add",
            "initial_text": "",
            "expected_text": f"w{n}",
        }
        for n in range(300)
    ]
    pairs = generate_candidate_pairs(
        read_table(spark, make_tables(template_edits=edits), "template_edits"), 8
    ).collect()
    is_held_out = {f"w{pair.edit_id}": pair.held_out for pair in pairs}
    assert all(
        is_held_out[word] == pair.held_out
        for pair in pairs
        for word in pair.added + pair.removed
    )


def test_items_with_hash_collisions_remain_distinct(spark):
    word_by_bucket = {}
    hasher = HashingTF(numFeatures=1 << 13)
    pairs = (
        (word, word_by_bucket.setdefault(hasher.indexOf(word), word))
        for word in map(str, range(9999))
    )
    colliding_words = next(pair for pair in pairs if pair[0] != pair[1])
    df = spark.createDataFrame(
        [(n, [colliding_words[n % 2]], n % 2 == 0, False) for n in range(20)],
        ["id", "items", "even", "held_out"],
    )
    assert (
        len(
            {
                (row.id + row.cluster) % 2
                for row in assign_clusters(df, "id", 2).collect()
            }
        )
        == 1
    )
    assert all(
        abs(row.score - row.even) < 0.1 for row in classify(df, "even").scored.collect()
    )
    item_index_df = build_item_index(
        spark.range(10_000).selectExpr("array(string(id), '0') AS items")
    )
    assert sorted(row["index"] for row in item_index_df.collect()) == list(
        range(10_000)
    )


def test_topic_model_trains_on_all_baskets_of_large_corpus(spark):
    baskets_df = spark.range(21_000).selectExpr(
        "id", "array(string(id % 2), if(id < 100, concat('own', id), 'x')) AS items"
    )
    weights_pdf = (
        fit_topics(baskets_df, "id", 2).weights.where("item LIKE 'own%'").toPandas()
    )
    # An item unseen during training would have only the prior, and therefore the minimum weight, in every topic.
    ratio_to_min = weights_pdf.weight / weights_pdf.groupby("topic").weight.transform(
        "min"
    )
    assert ratio_to_min.groupby(weights_pdf["item"]).max().min() > 1.01


@pytest.fixture(scope="module")
def voted_dir(make_tables):
    """Create two intents with the same types and reversed edges. Held-out programs are deliberately mislabeled."""
    resources, votes = [resource("200/cdk.json", "untyped")], []
    for repo_id in range(101, 141):
        program, chain = (
            f"{repo_id}/cdk.json",
            RESOURCE_TYPES[:: 1 if repo_id % 2 else -1],
        )
        resources += [
            resource(program, f"r{i}", f"cdk:aws:{type_name}", [f"r{i + 1}"])
            for i, type_name in enumerate(chain)
        ]
        votes.append(
            (
                program,
                (
                    "other"
                    if repo_id % 5 == 0
                    else "web_app" if repo_id % 2 else "ml_system"
                ),
            )
        )
    votes += [("101/cdk.json", "other"), ("102/cdk.json", None), ("102/cdk.json", None)]
    votes = [
        {"vote_id": vote_id, "program": program, "intent": intent}
        for vote_id, (program, intent) in enumerate(votes)
    ]
    return make_tables(
        program_resources=resources,
        intent_votes=[*votes, votes[0]],
        resource_aliases=EDGE_CASE_TABLES["resource_aliases"],
    )


def test_intent_classifier_learns_from_topology_without_label_leakage(
    spark, voted_dir, tmp_path
):
    predictions = {
        row.program: row
        for row in intents.classify_program_intents(
            spark, voted_dir, str(tmp_path)
        ).collect()
    }
    assert [
        predictions[f"{repo_id}/cdk.json"].intent for repo_id in range(101, 141)
    ] == ["web_app", "ml_system"] * 20
    labels = [
        predictions[f"{repo_id}/cdk.json"][1:3] for repo_id in (101, 102, 105, 200)
    ]
    assert labels == [
        (None, False),
        ("ml_system", False),
        ("other", True),
        (None, True),
    ]
    assert (
        0.5
        <= predictions["200/cdk.json"].confidence
        < 0.6
        < predictions["103/cdk.json"].confidence
        < 1
    )
    snapshot_dir = get_latest_snapshot(spark, str(tmp_path))
    assert read_parquet_rows(f"{snapshot_dir}/quality") == [
        {"label": "other", "n_programs": 8, "recall": 0.0}
    ]
    top_links = {
        row["intent"]: row["commonest_links"][0]["item"]
        for row in read_parquet_rows(f"{snapshot_dir}/intents")
    }
    assert top_links == {
        "web_app": "bucket > function",
        "ml_system": "function > bucket",
    }


def test_only_topology_clustering_agrees_with_intent_labels(spark, voted_dir):
    agreement_df = intents.cluster_intent_agreement(spark, voted_dir)
    metrics = {
        row[0]: row[1:]
        for row in agreement_df.groupBy("method", "purity", "nmi").count().collect()
    }

    def entropy(*counts: int) -> float:
        return -sum(n / 39 * math.log(n / 39) for n in counts)

    cluster_entropy = entropy(19, 20)
    label_entropy = entropy(15, 16, 8)
    nmi = (cluster_entropy + label_entropy - entropy(15, 4, 16, 4)) / (
        (cluster_entropy + label_entropy) / 2
    )
    assert metrics["cluster_by_topology"] == pytest.approx((31 / 39, nmi, 39))
    assert (
        metrics["cluster_programs"]
        == metrics["resource_topics"]
        == pytest.approx((16 / 39, 0, 39))
    )


@pytest.mark.parametrize("items_per_shard", [100_000, 4_000])
def test_table_based_classifier_matches_mllib_scores(spark, items_per_shard):
    rng = random.Random(0)
    true_weights = {f"w{i}": rng.gauss(0, 1) for i in range(30)}
    baskets = [rng.sample(sorted(true_weights), 4) for _ in range(3_000)]
    labels = [
        rng.random() < 1 / (1 + math.exp(-sum(map(true_weights.get, items))))
        for items in baskets
    ]
    rows = [
        (i, items, label, False)
        for i, (items, label) in enumerate(zip(baskets, labels, strict=True))
    ]
    examples_df = spark.createDataFrame(
        rows, "id int, items array<string>, label boolean, held_out boolean"
    )
    weights = fit_item_weights(
        examples_df, "label", 0.003, items_per_shard=items_per_shard
    )
    actual, expected = (
        scored_df.orderBy("id").toPandas().score
        for scored_df in (
            score_items(examples_df, weights),
            classify(examples_df, "label").scored,
        )
    )
    assert (actual - expected).abs().max() < 0.03


def test_table_based_clustering_recovers_true_clusters_despite_unique_items(spark):
    rows = [(i, [f"kind{i % 3}", f"sort{i % 3}", f"own{i}"]) for i in range(600)]
    assignments = assign_by_tables(
        spark.createDataFrame(rows, "id int, items array<string>"), "id", 3
    ).collect()
    assert sorted(
        cluster for _, cluster in {(row.id % 3, row.cluster) for row in assignments}
    ) == [0, 1, 2]


def test_mllib_clustering_raises_when_vocabulary_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_ITEMS", 2)
    with pytest.raises(ValueError, match="at most 2 items"):
        assign_clusters(
            spark.createDataFrame([(1, list("abc"))], "id int, items array<string>"),
            "id",
            2,
        )
