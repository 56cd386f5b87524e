"""Removing lines that repeat across a corpus, exactly or nearly, by MinHash (Broder 1997)."""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    ltrim,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stackquarry.functions.arrays import coalesce_to_empty
from stackquarry.functions.text import ASCII_WHITESPACE
from stackquarry.llm.batches import map_texts
from stackquarry.llm.buckets import split_buckets
from stackquarry.llm.collisions import Entries, find_colliding_entries
from stackquarry.llm.linking import BLOCK_BYTES, find_verified_components
from stackquarry.llm.tables import bloom_semi_join, checkpoint_and_release_shuffles
from stackquarry.llm.texts import (
    RaggedArray,
    to_sorted_sets,
    code_points,
    document_key,
    fingerprint,
    hash_shingles,
    encode_shingles,
    hash_integers,
)
from stackquarry.operators.joins import skew_join


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash signatures over shingles of ``width`` characters, cut into ``n_bands`` bands of ``band_rows`` values.

    By default a pair with a Jaccard index of 0.8 shares a band with a chance of 99.7%, and one of 0.85 of 99.99%.
    """

    width: int = 5
    n_bands: int = 20
    band_rows: int = 6

    def recall(self, similarity: float) -> float:
        """About the chance that two lines with this Jaccard index become candidates."""
        return 1 - (1 - similarity**self.band_rows) ** self.n_bands

    def shingles(self, lines: pa.Array) -> RaggedArray:
        """The exact shingles of some lines. A line shorter than the width is its only shingle."""
        return encode_shingles(code_points(lines), self.width)

    def hashed_sets(self, lines: pa.Array) -> RaggedArray:
        """The distinct shingles of some lines, as 64-bit hashes that are the same in every task."""
        characters, offsets = code_points(lines)
        return to_sorted_sets(
            hash_shingles(RaggedArray(hash_integers(characters), offsets), self.width)
        )

    def shingle_entries(self, lines: pa.RecordBatch) -> Entries:
        """One key per shingle for each ``id`` and ``text``."""
        sets = self.hashed_sets(lines["text"])
        return Entries(
            sets.values,
            lines["id"].to_numpy()[sets.owners],
            np.zeros(len(sets.values), np.int32),
        )

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """One row per non-empty line, whose values each equal another line's with the chance of their Jaccard index.

        One permutation is cut into a bin per value. An empty bin takes the minimum of the first filled one in a
        random order of its own (Shrivastava, ICML 2017).
        """
        hashes = hash_shingles(code_points(lines), self.width)
        n_bins = len(self._lenders)
        empty = np.uint32(2**32 - 1)
        cells = np.repeat(np.arange(len(lines)) * n_bins, hashes.lengths)
        cells += (hashes.values >> 16) * n_bins >> 16
        minima = np.full(len(lines) * n_bins, empty)
        np.minimum.at(minima, cells, hashes.values)
        signatures = minima.copy()
        waiting = np.flatnonzero(minima == empty)
        tried = 0
        while len(waiting) and tried < n_bins:
            bins = waiting % n_bins
            offers = minima.take(
                self._lenders[:, tried : 3 * tried + 2][bins]
                + (waiting - bins)[:, None]
            )
            signatures[waiting] = offers[
                np.arange(len(offers)), (offers != empty).argmax(axis=1)
            ]
            waiting = waiting[signatures[waiting] == empty]
            tried = 3 * tried + 2
        return signatures.reshape(-1, n_bins)

    def band_entries(self, lines: pa.RecordBatch) -> Entries:
        """One key per band for each ``id`` and non-empty ``text``."""
        signatures = self.signatures(lines["text"]).reshape(
            -1, self.n_bands, self.band_rows
        )
        multipliers = hash_integers(
            np.arange(self.n_bands * self.band_rows).reshape(self.n_bands, -1)
        )
        keys = hash_integers(np.einsum("lbr,br->bl", signatures, multipliers).ravel())
        return Entries(
            keys,
            np.tile(lines["id"].to_numpy(), self.n_bands),
            np.zeros(len(keys), np.int32),
        )

    @cached_property
    def _lenders(self) -> np.ndarray:
        n_bins = self.n_bands * self.band_rows
        return (
            hash_integers(np.arange(n_bins**2)).reshape(n_bins, n_bins).argsort(axis=1)
        )


def deduplicate_lines(
    documents: DataFrame,
    min_percent: int = 80,
    banding: MinHashConfig = MinHashConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one line of every group of similar lines: the first in the document with the smallest ``doc_id``.

    Lines end at line feeds. Two are linked if they share a band and the exact Jaccard index of their shingles is
    at least ``min_percent``; a group is a connected component. Equal lines are always linked, also within one
    document. Lines of any length count whole. Blank lines take no part and stay.

    Returns every row with its ``text`` shortened, ``n_lines`` that are not blank and ``n_removed`` of them. These
    two replace columns of their names, and other columns pass through. A null text stays null. A null id comes
    after all others. Rows of equal id and text are one document, and each of them gets its result. Different
    texts of one id are ordered by their hashes. No rows give no rows.
    """
    shortened = _filter_lines(
        documents, _find_lines_to_keep(documents, min_percent, banding, block_bytes)
    )
    row = (
        col("row")
        .withField("n_lines", col("n_lines"))
        .withField("n_removed", col("n_removed"))
    )
    return shortened.select(row.alias("row")).select("row.*")


def drop_repeated_lines(
    documents: DataFrame,
    min_percent: int = 80,
    banding: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """:func:`deduplicate_lines` without its two counts, and without the rows that had lines and lost them all."""
    shortened = _filter_lines(
        documents, _find_lines_to_keep(documents, min_percent, banding, BLOCK_BYTES)
    )
    return shortened.filter((F.size("kept") > 0) | (col("n_lines") == 0)).select(
        "row.*"
    )


def _find_lines_to_keep(
    documents: DataFrame, min_percent: int, banding: MinHashConfig, block_bytes: int
) -> DataFrame:
    """For each ``document`` that has any, the numbers of the lines that come first in their groups, as ``kept``."""
    lines = documents.select(document_key().alias("document"), "text")
    lines = lines.select(
        "document", posexplode(split("text", "\n")).alias("number", "text")
    )
    lines = (
        lines.filter(_is_non_blank(col("text")))
        .withColumn("line", fingerprint("text"))
        .select("*", "line.*")
    )
    first = F.min(struct("document", "number")).alias("first")
    # The version is part of the document key, but a plain number in front gives the sort a prefix to use.
    firsts = (
        lines.groupBy("id", "check")
        .agg(first)
        .groupBy(col("first.document.version"), "first.document")
    )
    firsts = checkpoint_and_release_shuffles(
        firsts.agg(collect_list("first.number").alias("kept")).drop("version")
    )

    n_entries = (firsts.agg(F.sum(F.size("kept"))).first()[0] or 0) * banding.n_bands
    entries = checkpoint_and_release_shuffles(
        find_colliding_entries(
            lines.select("id", "text"), banding.band_entries, n_entries
        )
    )
    # A line that has shared entries at all usually has several.
    texts = bloom_semi_join(lines, entries, "id", entries.count() // 8)
    # Should two lines share an id, only the one with the smaller check is compared, and the other stays.
    texts = texts.groupBy("id").agg(
        F.min(struct("check", "document", "number", "text"))
    )
    texts = checkpoint_and_release_shuffles(
        texts.toDF("id", "first").select("id", "first.*")
    )
    entries = checkpoint_and_release_shuffles(
        split_buckets(entries, texts, banding.hashed_sets, min_percent)
    )
    probing = entries.withColumn("probes", lit(True))
    loners_among = partial(_find_dissimilar_lines, banding, min_percent)
    components = find_verified_components(
        probing,
        texts,
        banding.shingles,
        min_percent,
        block_bytes,
        loners_among,
        banding.hashed_sets,
    )

    linked = components.join(texts, "id")
    linked = skew_join(linked, linked.groupBy("component").agg(first), "component")
    outdone = linked.filter(struct("document", "number") != col("first")).groupBy(
        "document"
    )
    kept = firsts.join(
        outdone.agg(collect_list("number").alias("outdone")), "document", "left"
    )
    return kept.select(
        "document", array_except("kept", coalesce_to_empty("outdone")).alias("kept")
    )


def _find_dissimilar_lines(
    banding: MinHashConfig, min_percent: int, lines: DataFrame
) -> DataFrame:
    """The lines with so many shingles of their own that no two of them are similar, like filled-in templates.

    Two similar lines differ in at most ``(1 - t) / (1 + t)`` of their summed sizes, so at least one of them has no
    greater share of shingles that no other line has.
    """
    n_entries = lines.agg(F.sum(length("text"))).first()[0]
    shared = (
        find_colliding_entries(lines, banding.shingle_entries, n_entries)
        .groupBy("id")
        .count()
    )
    size = map_texts(
        "text",
        lambda: lambda texts: pa.array(banding.hashed_sets(texts).lengths),
        "bigint",
    )
    counted = (
        lines.select("id", size.alias("size")).join(shared, "id", "left").fillna(0)
    )
    return counted.filter(
        (100 + min_percent) * (col("size") - col("count"))
        > (100 - min_percent) * col("size")
    )


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(ASCII_WHITESPACE)) != ""


def _filter_lines(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """Each input ``row`` with a text of just its blank and its ``kept`` lines, beside the counts of lines."""
    rows = documents.select(document_key().alias("document"), struct("*").alias("row"))
    rows = skew_join(rows, kept.hint("shuffle_hash"), "document", "left")
    rows = rows.withColumns(
        {"lines": split("row.text", "\n"), "kept": coalesce_to_empty("kept")}
    )
    blank = array_compact(
        transform("lines", lambda line, number: when(~_is_non_blank(line), number))
    )
    remaining = transform(
        sort_array(concat("kept", "blank")), lambda number: col("lines")[number]
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0)).cast("bigint")
    row = col("row").withField("text", array_join(remaining, "\n"))
    counts = {"n_lines": n_lines, "n_removed": n_lines - F.size("kept")}
    return rows.withColumn("blank", blank).withColumns({"row": row, **counts})
