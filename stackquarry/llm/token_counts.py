"""Count tokens per document with a tokenizer compiled to transducers, without materializing the token sequence."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from stackquarry.llm.batches import map_texts
from stackquarry.llm.texts import CharacterMap, code_points
from stackquarry.llm.transducers import (
    CHUNK_LENGTH,
    Kind,
    MergeTransducer,
    SplitTransducer,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_COUNT_CHUNK_BYTES = 2 << 20
# A byte-level vocabulary maps these bytes to the same code points, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens`` for the full ``text``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    ``tokenizer_file`` is the path of a byte-level BPE tokenizer on the driver and defaults to the one in
    ``TOKENIZER_DIR``. A special token in the text counts as one token, and a null or empty text has zero. An existing
    ``n_tokens`` column is overwritten. All other columns and all rows, including duplicates, are preserved, and
    empty input is supported.
    """
    tables = compile_tokenizer(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    # The tables scale with the vocabulary. Broadcast them so workers reuse them, and cached transitions, across tasks.
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(tables)
    n_tokens = map_texts(
        "text",
        lambda: make_token_counter(broadcast_tables.value),
        "bigint",
        _COUNT_CHUNK_BYTES,
    )
    return documents.withColumn("n_tokens", n_tokens)


def compile_tokenizer(path: str | Path) -> dict:
    """Build the transducer tables from a ``tokenizers`` file. Raise ``ValueError`` unless it is plain byte-level BPE."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    byte_decoder = dict(
        enumerate(
            (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
        )
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair): rank
        for rank, pair in enumerate(pairs)
    }
    prefixes = frozenset(
        token[:n] for token in map(b"".join, ranks) for n in range(1, len(token))
    )
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return {
        "ranks": ranks,
        "unfinished": prefixes,
        "states": {},
        "special": "|".join(map(re.escape, special_tokens)),
    }


def make_token_counter(
    tables: dict, chunk_length: int = CHUNK_LENGTH
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that counts the tokens of each text in a non-empty array."""
    splitter = SplitTransducer()
    classify = CharacterMap(_classify_character)
    merger = MergeTransducer(tables["ranks"], tables["unfinished"], tables["states"])

    def count_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"")
        segments = pc.split_pattern_regex(
            texts, tables["special"], max_splits=None if tables["special"] else 0
        )
        # Append a one-token sentinel to each segment to count the special token that follows it.
        # The last sentinel of each text is subtracted below.
        characters, offsets = code_points(segments.flatten(), ending="\n")
        kinds = classify(characters)
        kinds[offsets[1:] - 1] = Kind.END
        starts = splitter.piece_starts(kinds, chunk_length)

        data = characters.tobytes().decode("utf-32-le").encode()
        byte_offsets = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[starts],
            len(data),
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        # Every piece starts from the same state, so deduplicate the pieces and count each distinct one once.
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()
        token_counts = np.array(
            merger.count(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        first_piece_indices = np.searchsorted(
            starts, offsets[segments.offsets.to_numpy()[:-1]]
        )
        return pa.array(
            np.add.reduceat(
                token_counts[pieces.indices.to_numpy()], first_piece_indices
            )
            - 1
        )

    return count_batch


def _classify_character(character: str) -> int:
    """Classify a character with the library's pre-tokenizer, so letters and numbers follow its Unicode version."""
    literal_kinds = {
        " ": Kind.SPACE,
        "'": Kind.QUOTE,
        "e": Kind.E,
        "l": Kind.L,
        "r": Kind.RV,
        "v": Kind.RV,
    }
    if character in literal_kinds or character in "stmd":
        return literal_kinds.get(character, Kind.STMD)
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe, kind in (("a", Kind.LETTER), ("1", Kind.NUMBER), ("!", Kind.OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return kind
    return Kind.WHITE
