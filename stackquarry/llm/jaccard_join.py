"""Exact Jaccard similarity self-join on word shingles, by partitioning the universe (Deng et al., VLDB 2015).

Two similar sets differ in at most ``H`` shingles, a bound derived from their sizes. Sets are grouped into size
bands, and each band hashes all shingles into a fixed number of segments. A segment in which two sets differ
accounts for one difference, or two if neither subset is a one-deletion neighbour of the other. So if a set probes
segments that account for ``H + 1`` differences, every similar set matches in at least one of them. Each set probes
the segments with the shortest posting lists, which avoids passages that many documents share.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stackquarry.llm.batches import lengths_to_offsets, positions_in_runs, chunk_batches
from stackquarry.llm.collisions import Entries, find_colliding_entries
from stackquarry.llm.linking import BLOCK_BYTES, count_links, find_verified_components
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.llm.texts import (
    RaggedArray,
    to_sorted_sets,
    document_key,
    fingerprint,
    hash_shingles,
    hash_words,
    encode_shingles,
    hash_integers,
    split_words,
)
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.sizing import broadcast_if_small, spread

# Use more than the minimum number of segments so that every set can skip some, such as its empty ones.
_SEGMENT_MARGIN = 1.15
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class Partitioning:
    """The size bands and segments for shingles of ``width`` words and a Jaccard threshold of ``min_percent``.

    A pair is matched in the band of its smaller set, so each set is indexed in up to two bands, called *visits*:
    visit 0 is its own band, and visit 1 is the band below if that can contain a similar set. An index entry's tag
    is ``2 * segment + visit``, bitwise complemented for a one-deletion neighbour.
    """

    width: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and min_percent must be from 1 to 100."
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Encode the shingles of each text as integers that are equal if and only if their words are equal."""
        words, offsets = split_words(texts)
        return encode_shingles(
            RaggedArray(words.dictionary_encode().indices.to_numpy(), offsets),
            self.width,
        )

    def hashed_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return to_sorted_sets(hash_shingles(hash_words(split_words(texts)), self.width))

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band's maximum set size and segment count (0 if not visited) for each set and visit."""
        growth = max(1.5, (100 / self.min_percent) ** 2)
        max_sizes = [0]
        while max_sizes[-1] < _MAX_SET_SIZE:
            max_sizes.append(math.ceil((max_sizes[-1] + 1) * growth))
        max_sizes = np.array(max_sizes)[
            np.maximum(np.searchsorted(max_sizes, sizes)[:, None] - [0, 1], 0)
        ]
        n_segments = (
            np.ceil(
                _SEGMENT_MARGIN
                * self._differences(max_sizes, max_sizes * 100 // self.min_percent)
            )
            + 1
        )
        is_visited = (max_sizes > 0) & (
            100 * max_sizes >= self.min_percent * sizes[:, None]
        )
        return max_sizes, np.where(is_visited, n_segments, 0).astype(np.int64)

    def spare_segments(self, sizes: np.ndarray) -> np.ndarray:
        """Return, per set and visit, the largest number of colliding segments that still rules out a link."""
        max_sizes, n_segments = self.visits(sizes)
        max_match_sizes = np.column_stack(
            [sizes * 100 // self.min_percent, max_sizes[:, 1]]
        )
        return n_segments - self._differences(sizes[:, None], max_match_sizes) - 1

    def spare_probes(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many probes, out of two per segment, each set can skip on each visit.

        The remaining probes still find every similar set of equal or smaller size.
        """
        max_sizes, n_segments = self.visits(sizes)
        return (
            2 * n_segments
            - self._differences(sizes[:, None], np.minimum(sizes[:, None], max_sizes))
            - 1
        )

    def _differences(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (
            (100 - self.min_percent) * (sizes + other_sizes) // (100 + self.min_percent)
        )

    def entries(self, batch: pa.RecordBatch, with_deletions: bool) -> Entries:
        """Build index entries for segment subsets, keyed by hash sum, and optionally their one-deletion neighbours."""
        sets = self.hashed_sets(batch["text"])
        ids = batch["id"].to_numpy()
        parts = []
        for visit, (max_sizes, n_segments) in enumerate(
            zip(*(table.T for table in self.visits(sets.lengths)))
        ):
            sizes = np.where(n_segments > 0, sets.lengths, 0)
            hashes = sets.values[np.repeat(n_segments > 0, sets.lengths)]
            slots = (hashes >> 33).view(np.int64) * np.repeat(n_segments, sizes) >> 31
            slots += np.repeat(lengths_to_offsets(n_segments)[:-1], sizes)
            segments = positions_in_runs(n_segments)
            hash_sums = hash_integers(np.repeat(max_sizes, n_segments) << 30 | segments)
            np.add.at(hash_sums, slots, hashes)
            set_ids = np.repeat(ids, n_segments)
            tags = (2 * segments + visit).astype(np.int32)
            parts.append((hash_integers(hash_sums), set_ids, tags))
            if with_deletions:
                parts.append(
                    (
                        hash_integers(hash_sums[slots] - hashes),
                        set_ids[slots],
                        ~tags[slots],
                    )
                )
        return Entries(*map(np.concatenate, zip(*parts)))


def find_similarity_components(
    documents: DataFrame,
    partitioning: Partitioning = Partitioning(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text of any length is represented by its set of
    shingles; one shorter than the shingle width has its whole word sequence as its only shingle. No link is missed,
    and each is verified against the actual words. Null texts and texts without words have no links. Duplicate rows
    and ids are each evaluated on their own text. A null id is linked like any other, but is never the
    ``component_id`` of a component with a non-null id. Other columns are ignored, and empty input gives empty output.
    """
    labelled, _ = _label(documents, partitioning, block_bytes)
    return labelled.select(
        "document.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def count_similarity_links(
    documents: DataFrame,
    partitioning: Partitioning = Partitioning(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Extend :func:`find_similarity_components` with ``n_links``, the exact number of other rows linked to each row.

    Exact duplicates are counted without comparison, but all distinct texts in a component are compared pairwise.
    """
    labelled, linked_texts = _label(documents, partitioning, block_bytes)
    copy_counts = (
        labelled.filter(col("n_shingles") > 0)
        .groupBy("content")
        .agg(count("*").alias("n_copies"))
    )
    members = checkpoint_and_release_shuffles(linked_texts.join(copy_counts, "content"))
    link_counts = count_links(
        members, partitioning.shingles, partitioning.min_percent, block_bytes
    )
    link_counts = copy_counts.join(
        link_counts.join(members.select("id", "content"), "id"), "content", "left"
    )
    n_links = zeroifnull(col("n_copies") - 1 + zeroifnull("n_links")).alias("n_links")
    with_counts = skew_join(labelled, link_counts, "content", "left")
    return with_counts.select(
        "document.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        n_links,
    )


def drop_near_duplicates(
    documents: DataFrame, partitioning: Partitioning = Partitioning()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, in each :func:`find_similarity_components` component.

    Ties between rows with the same id and text are broken by the smallest hash of their other columns.
    """
    labelled, _ = _label(documents, partitioning, BLOCK_BYTES)
    canonical_keys = checkpoint_and_release_shuffles(
        labelled.filter(col("document") == col("first")).groupBy("document").count()
    )
    rows = documents.select(document_key().alias("document"), struct("*").alias("row"))
    deduplicated = skew_join(
        rows,
        canonical_keys.filter(col("count") == 1).hint("shuffle_hash"),
        "document",
        "left_semi",
    )
    if not (duplicate_keys := canonical_keys.filter(col("count") > 1)).isEmpty():
        duplicate_groups = skew_join(
            rows, broadcast_if_small(duplicate_keys), "document", "left_semi"
        ).groupBy("document")
        deduplicated = deduplicated.union(
            duplicate_groups.agg(min_by("row", xxhash64(col("row").cast("string"))))
        )
    return deduplicated.select("row.*")


def drop_near_duplicates_with_originals(
    documents: DataFrame,
    originals: DataFrame,
    partitioning: Partitioning = Partitioning(),
) -> DataFrame:
    """Apply :func:`drop_near_duplicates` to shortened texts, also comparing their ``originals``, matched by id.

    A near-duplicate whose shared lines were removed looks unique but is only a stub. A row is therefore also dropped
    if its original is in the same component as the original of a smaller id in ``documents``. Null ids, and ids whose
    originals span several components, are deduplicated on their current text only.
    """
    components = find_similarity_components(originals, partitioning).groupBy("doc_id")
    components = components.agg(
        F.min("component_id").alias("group"), F.max("component_id").alias("other")
    )
    components = components.filter(col("group") == col("other"))
    current_ids = checkpoint_and_release_shuffles(
        components.join(documents.select("doc_id").distinct(), "doc_id")
    )
    with_min_id = skew_join(
        current_ids,
        current_ids.groupBy("group").agg(F.min("doc_id").alias("first")),
        "group",
    )
    duplicate_ids = checkpoint_and_release_shuffles(
        with_min_id.filter(col("doc_id") > col("first")).select("doc_id")
    )
    rows = drop_near_duplicates(documents, partitioning).select(
        "doc_id", struct("*").alias("row")
    )
    return skew_join(rows, duplicate_ids, "doc_id", "left_anti").select("row.*")


def _label(
    documents: DataFrame, partitioning: Partitioning, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` key with its component's smallest (``first``), and the distinct linked texts."""
    rows = documents.select(
        document_key().alias("document"), fingerprint("text").alias("content"), "text"
    )
    schema = f"{rows.drop('text').schema.toDDL()}, n_shingles bigint, n_segments bigint, spare array<bigint>"
    set_sizes = checkpoint_and_release_shuffles(
        rows.mapInArrow(partial(_compute_set_sizes, partitioning), schema)
    )
    texts = _find_candidate_texts(
        rows.select("content.id", "content", "text"), set_sizes, partitioning
    )
    probes = _allocate_probes(texts, partitioning)
    components = find_verified_components(
        probes, texts, partitioning.shingles, partitioning.min_percent, block_bytes
    )

    # Exact duplicates of an unlinked text form their own cluster. Texts without shingles get a null cluster key.
    linked_texts = components.join(texts, "id")
    cluster_key = struct(
        "component", when(col("component").isNull(), col("content")).alias("content")
    )
    clusters = skew_join(
        set_sizes, linked_texts.select("content", "component"), "content", "left"
    )
    clusters = clusters.withColumn("family", when(col("n_shingles") > 0, cluster_key))
    clusters = checkpoint_and_release_shuffles(
        clusters.select("document", "content", "n_shingles", "family")
    )
    min_keys = clusters.groupBy("family").agg(F.min("document").alias("first"))
    return (
        skew_join(clusters, min_keys, "family", "left").withColumn(
            "first", coalesce("first", "document")
        ),
        linked_texts,
    )


def _compute_set_sizes(
    partitioning: Partitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        sizes = partitioning.hashed_sets(batch["text"]).lengths
        spare_segments = pa.ListArray.from_arrays(
            np.arange(0, 2 * len(sizes) + 1, 2),
            partitioning.spare_segments(sizes).ravel(),
        )
        with_sizes = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes)
        )
        with_sizes = with_sizes.append_column(
            "n_segments", pa.array(partitioning.visits(sizes)[1].sum(axis=1))
        )
        yield with_sizes.append_column("spare", spare_segments)


def _find_candidate_texts(
    rows: DataFrame, set_sizes: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Return the distinct texts that have no zero-cost probe allocation, each with a new ``id``.

    Most documents have enough unique segment subsets to rule out any link. Filtering them out here avoids building
    their one-deletion neighbourhoods, which make up the bulk of the index.
    """
    n_entries = set_sizes.agg(F.sum("n_segments")).first()[0] or 0
    collisions = find_colliding_entries(
        rows.select("id", "text"),
        partial(partitioning.entries, with_deletions=False),
        n_entries,
    )
    collision_counts = collisions.groupBy("id", (col("tag") % 2).alias("visit")).count()
    distinct_sizes = set_sizes.select(
        "content.id", "content", "n_shingles", "spare"
    ).distinct()
    candidates = collision_counts.join(distinct_sizes, "id").filter(
        col("count") > col("spare")[col("visit")]
    )
    candidates = broadcast_if_small(
        checkpoint_and_release_shuffles(
            candidates.select("content", "n_shingles").distinct()
        )
    )
    texts = skew_join(rows.drop("id"), candidates, "content").dropDuplicates(
        ["content"]
    )
    return checkpoint_and_release_shuffles(
        texts.withColumn("id", monotonically_increasing_id())
    )


def _allocate_probes(texts: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Return the colliding entries of the full index, with a ``probes`` flag marking those their set probes."""
    n_entries = 2 * (texts.agg(F.sum("n_shingles")).first()[0] or 0)
    build_entries = partial(partitioning.entries, with_deletions=True)
    index = checkpoint_and_release_shuffles(
        find_colliding_entries(
            spread(texts.select("id", "text")), build_entries, n_entries
        )
    )
    key_stats = index.groupBy("key").agg(
        (count("*") - 1).alias("cost"), (F.max("tag") >= 0).alias("has_subset")
    )
    entry_costs = skew_join(index, key_stats.filter(col("has_subset")), "key").groupBy(
        "id"
    )
    entry_costs = entry_costs.agg(
        collect_list(struct("key", "tag", "cost")).alias("entries")
    )
    entry_costs = entry_costs.join(texts.select("id", "n_shingles"), "id")
    return checkpoint_and_release_shuffles(
        entry_costs.mapInArrow(
            partial(_allocate_batch, partitioning),
            "key bigint, id bigint, probes boolean",
        )
    )


def _allocate_batch(
    partitioning: Partitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, tags, costs = (
            column.to_numpy() for column in batch["entries"].flatten().flatten()
        )
        lengths = batch["entries"].value_lengths().to_numpy()
        segments, visits = np.divmod(np.where(tags < 0, ~tags, tags), 2)
        probes = np.zeros(len(keys), bool)
        spare_probes = partitioning.spare_probes(
            batch["n_shingles"].to_numpy()
        ).tolist()
        for (start, stop), n_spare in zip(
            pairwise(lengths_to_offsets(lengths)), spare_probes
        ):
            for visit in np.unique(visits[start:stop]):
                indices = start + np.flatnonzero(visits[start:stop] == visit)
                probes[indices] = select_cheapest_probes(
                    segments[indices], tags[indices] < 0, costs[indices], n_spare[visit]
                )
        yield pa.record_batch(
            {
                "key": keys,
                "id": np.repeat(batch["id"].to_numpy(), lengths),
                "probes": probes,
            }
        )


def select_cheapest_probes(
    segments: np.ndarray, is_deletion: np.ndarray, costs: np.ndarray, n_spare: int
) -> np.ndarray:
    """Return a boolean mask of the entries that one set should probe, chosen by greedy allocation.

    A segment is at level 0 (skipped), 1 (subset probed) or 2 (one-deletion neighbours probed too). Segments without
    entries cost nothing and are at level 2. The cheapest increment is applied until only ``n_spare`` remain.
    """
    unique_segments, slots = np.unique(segments, return_inverse=True)
    step_costs = (
        np.bincount(2 * slots + is_deletion, costs, 2 * len(unique_segments))
        .reshape(-1, 2)
        .tolist()
    )
    levels = [0] * len(unique_segments)
    heap = [(subset_cost, slot) for slot, (subset_cost, _) in enumerate(step_costs)]
    heapq.heapify(heap)
    for _ in range(2 * len(unique_segments) - n_spare):
        _, slot = heapq.heappop(heap)
        levels[slot] += 1
        if levels[slot] == 1:
            heapq.heappush(heap, (step_costs[slot][1], slot))
    return np.array(levels, np.int8)[slots] > is_deletion
