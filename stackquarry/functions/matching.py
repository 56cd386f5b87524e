"""Keyword search and edit distance as Arrow UDFs, which are several times faster than Spark's built-ins."""

from collections import defaultdict
from collections.abc import Collection
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Number of characters processed between shifts of the edit distance band.
_BAND_STEP = 1_024


def find_keywords(content: Column, keywords: Collection[str]) -> Column:
    """Return the sorted ``keywords`` found in the text. Matches are literal, case-sensitive and may overlap.

    An Aho-Corasick automaton scans each text once, whereas ``contains`` would scan it once per keyword.
    """
    empty_keywords = set(keywords) & {""}
    automaton = ahocorasick.Automaton()
    for keyword in keywords:
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()

    def search(text: str | None) -> list[str]:
        if text is None:
            return []
        return sorted(
            empty_keywords.union(
                keyword for _, keyword in (automaton.iter(text) if automaton else ())
            )
        )

    @arrow_udf("array<string>")
    def find_keywords_udf(texts: pa.Array) -> pa.Array:
        return pa.array((search(text.as_py()) for text in texts), pa.list_(pa.string()))

    return find_keywords_udf(content)


def edit_distance(source: Column, target: Column, limit: int) -> Column:
    """Compute the Levenshtein distance between two full texts in code points; null if it exceeds ``limit``."""

    @arrow_udf("int")
    def edit_distance_udf(sources: pa.Array, targets: pa.Array) -> pa.Array:
        pairs = zip(sources.to_pylist(), targets.to_pylist(), strict=True)
        return pa.array(
            (
                None if None in pair else bounded_edit_distance(*pair, limit)
                for pair in pairs
            ),
            pa.int32(),
        )

    return edit_distance_udf(source, target)


def bounded_edit_distance(
    source: str, target: str, limit: int, band_step: int = _BAND_STEP
) -> int | None:
    """Compute the edit distance with Myers' bit-parallel algorithm (Journal of the ACM, 1999); None above ``limit``.

    Only the band within ``limit`` of the diagonal is computed. Each column of the distance matrix is stored as its
    value at the top of the band plus two bit vectors, ``vp`` and ``vn``, which mark the rows with a positive or
    negative vertical delta. The cost is linear in the length of the texts.
    """
    if abs(len(source) - len(target)) > limit:
        return None
    # Strip the common prefix and suffix. Neither affects the distance, and nor does reversing both strings.
    for _ in range(2):
        prefix_len = len(commonprefix([source, target]))
        source = source[prefix_len:][::-1]
        target = target[prefix_len:][::-1]

    top_row = top_value = vp = vn = band_mask = 0
    for start in range(0, max(1, len(target)), band_step):
        n_dropped = max(0, start - limit) - top_row
        dropped_mask = (1 << n_dropped) - 1
        top_value += (vp & dropped_mask).bit_count() - (vn & dropped_mask).bit_count()
        top_row += n_dropped
        window = source[top_row : start + band_step + limit]
        overlap_mask = band_mask >> n_dropped
        band_mask = (1 << len(window)) - 1
        vp = vp >> n_dropped | band_mask ^ overlap_mask
        vn = vn >> n_dropped

        char_masks = defaultdict(int)
        for position, char in enumerate(window):
            char_masks[char] |= 1 << position
        for char in target[start : start + band_step]:
            match_mask = char_masks[char]
            d0 = ((match_mask & vp) + vp) ^ vp | match_mask | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
            top_value += 1
    distance = top_value + vp.bit_count() - vn.bit_count()
    return distance if distance <= limit else None
