"""A byte-level BPE tokenizer implemented as a cascade of two deterministic transducers.

The first reads characters and emits the boundaries of the pre-tokenizer's split pattern. It has only nine states,
so text of any length can be processed in parallel chunks: each chunk is reduced to a map from entry to exit states,
and a parallel prefix scan composes the maps to find each chunk's actual entry state (Ladner and Fischer, 1980). The
second reads the bytes of each piece between boundaries, and each transition stores the number of tokens it emits.
"""

import math
from enum import IntEnum
from itertools import pairwise, product

import numpy as np

# Character classes of the split pattern. LETTER and all later members are letters; the last four identify
# the contractions 's 't 'm 'd, 're 've and 'll.
Kind = IntEnum("Kind", "END SPACE WHITE NUMBER OTHER QUOTE LETTER STMD RV E L", start=0)
_State = IntEnum(
    "_State", "START SPACE WHITE NUMBER OTHER QUOTE LETTER QUOTE_RV QUOTE_L", start=0
)
_CUT_HERE, _CUT_ONE_BACK = 1, 2
CHUNK_LENGTH = 256
_MAX_STATES = 250_000
_PENDING, _FLUSH = -1, 256


def _split_transition(state: _State, kind: Kind) -> tuple[_State, int]:
    """Return the next state and bit flags for whether a piece starts at this character or the previous one."""
    entry_state = (
        _State.START if kind == Kind.END else _State[min(kind, Kind.LETTER).name]
    )
    run_state = _State.OTHER if entry_state == _State.QUOTE else entry_state
    if state in (_State.SPACE, _State.WHITE) and kind != Kind.END:
        if kind in (Kind.SPACE, Kind.WHITE):
            return entry_state, 0
        return (
            (run_state, _CUT_ONE_BACK)
            if state == _State.SPACE
            else (entry_state, _CUT_ONE_BACK | _CUT_HERE)
        )
    if state == _State.QUOTE:
        contraction_states = {
            Kind.STMD: _State.START,
            Kind.RV: _State.QUOTE_RV,
            Kind.L: _State.QUOTE_L,
        }
        return (
            (contraction_states[kind], 0)
            if kind in contraction_states
            else _split_transition(_State.OTHER, kind)
        )
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        if kind == (Kind.E if state == _State.QUOTE_RV else Kind.L):
            return _State.START, 0
        next_state, cut_flags = _split_transition(_State.LETTER, kind)
        return next_state, cut_flags | _CUT_ONE_BACK
    return (
        (state, 0) if state == run_state != _State.START else (entry_state, _CUT_HERE)
    )


class SplitTransducer:
    """The split pattern compiled to transition and output tables, both indexed by ``kind * len(_State) + state``."""

    def __init__(self) -> None:
        self._next, self._cuts = np.array(
            [_split_transition(s, k) for k, s in product(Kind, _State)], np.uint8
        ).T.copy()

    def piece_starts(
        self, kinds: np.ndarray, chunk_length: int = CHUNK_LENGTH
    ) -> np.ndarray:
        """Return the start index of each piece, given each character's kind. Each ``END`` is a separate piece."""
        padded = np.pad(
            kinds.astype(np.uint8) * len(_State), (0, -len(kinds) % chunk_length)
        )
        steps = padded.reshape(-1, chunk_length).T.copy()
        state_maps = np.repeat(
            np.arange(len(_State), dtype=np.uint8)[:, None], steps.shape[1], axis=1
        )
        for table_indices in steps:
            state_maps = self._next.take(state_maps + table_indices)
        states = np.insert(
            compose_prefixes(state_maps)[_State.START, :-1], 0, _State.START
        )
        for table_indices in steps:
            table_indices += states
            states = self._next.take(table_indices)
        cut_flags = self._cuts.take(steps.T.ravel()[: len(kinds)])
        is_start = (cut_flags & _CUT_HERE) > 0
        is_start[:-1] |= cut_flags[1:] >= _CUT_ONE_BACK
        return np.flatnonzero(is_start)


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose each column's state map with all preceding ones, using an inclusive prefix scan in O(log n) steps."""
    state_maps, stride = state_maps.copy(), 1
    while stride < state_maps.shape[1]:
        state_maps[:, stride:] = np.take_along_axis(
            state_maps[:, stride:], state_maps[:, :-stride], axis=0
        )
        stride *= 2
    return state_maps


class MergeTransducer:
    """A transducer that applies BPE merges to the bytes of a piece and emits token counts.

    A state represents the pending bytes, whose tokenization still depends on later input, and maps each byte to
    the next state and the number of finalized tokens. Few of the possible states occur in natural language, so
    transitions are compiled lazily into the ``states`` cache, which may be shared and is cleared when it grows large.
    """

    def __init__(
        self,
        ranks: dict[tuple[bytes, bytes], int],
        unfinished: frozenset[bytes],
        states: dict,
    ) -> None:
        self._ranks = ranks
        self._unfinished = unfinished
        self._states = states

    def count(self, pieces: list[bytes]) -> list[int]:
        """Return the token count of each piece."""
        counts, start_state = [], self._state(b"")
        for piece in pieces:
            state, total = start_state, 0
            for byte in (*piece, _FLUSH):
                try:
                    state, n_emitted = state[byte]
                except KeyError:
                    state, n_emitted = self._compile(state[_PENDING], byte)
                    start_state = self._state(b"")
                total += n_emitted
            counts.append(total)
        return counts

    def _state(self, pending: bytes) -> dict:
        return self._states.setdefault(pending, {_PENDING: pending})

    def _compile(self, pending: bytes, byte: int) -> tuple[dict, int]:
        if len(self._states) > _MAX_STATES:
            while self._states:
                self._states.popitem()[1].clear()
        if byte == _FLUSH:
            remaining = b""
            n_emitted = len(self._merge(pending))
        else:
            remaining, n_emitted = self._emit_certain(pending + bytes([byte]))
        return self._state(pending).setdefault(
            byte, (self._state(remaining), n_emitted)
        )

    def _emit_certain(self, pending: bytes) -> tuple[bytes, int]:
        """Strip the leading tokens that later input cannot change; return the remaining bytes and the token count.

        For any continuation, a token boundary falls either at the end of ``pending`` or at the start of a suffix that
        is a token prefix, and the tokens before a boundary do not depend on what follows it.
        """
        if pending in self._unfinished:
            return pending, 0
        boundaries = [
            i for i in range(1, len(pending)) if pending[i:] in self._unfinished
        ] + [len(pending)]
        n_emitted = 0
        for candidates in zip(*(self._merge(pending[:i]) for i in boundaries)):
            if len(set(candidates)) > 1:
                break
            pending, n_emitted = pending[len(candidates[0]) :], n_emitted + 1
        return pending, n_emitted

    def _merge(self, data: bytes) -> list[bytes]:
        tokens = [data[i : i + 1] for i in range(len(data))]
        while ranks := [self._ranks.get(pair, math.inf) for pair in pairwise(tokens)]:
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens
