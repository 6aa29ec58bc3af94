"""Check which pieces of a BPE vocabulary can be adjacent in an encoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded on
its own, yields that same pair. A forward pass over prefixes can therefore also reproduce a BPE
model: of all pieces that could end a prefix, exactly one is compatible with the preceding piece.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

# Sentinel for an unknown character or the start of a word. It never takes part in a merge.
NO_PIECE = -1


def _history(
    piece: str, ids: Mapping[str, int], priority: Mapping[str, float]
) -> list[tuple]:
    """Return (first symbol id, last symbol id, next merge priority) for each merge step of a piece."""
    symbols, states = list(piece), []
    while True:
        pair_priorities = [
            priority.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        max_priority = max(pair_priorities, default=-np.inf)
        states.append(
            (
                ids.get(symbols[0], NO_PIECE),
                ids.get(symbols[-1], NO_PIECE),
                max_priority,
            )
        )
        if max_priority == -np.inf:
            return states
        i = pair_priorities.index(max_priority)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class BpeMerger:
    """A BPE vocabulary's merge rules. The highest-priority merge applies first, leftmost on ties."""

    def __init__(self, pieces: Sequence[str], priorities: Sequence[float]) -> None:
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        priority = dict(zip(pieces, priorities, strict=True))
        histories = [_history(piece, ids, priority) for piece in pieces]
        histories.append([(NO_PIECE, NO_PIECE, -np.inf)])
        self._starts = np.cumsum([0, *map(len, histories[:-1])])
        states = (state for history in histories for state in history)
        self._first, self._last, self._next = map(np.array, zip(*states))
        self._is_reached = np.array(
            [history[-1][0] == i for i, history in enumerate(histories)]
        )
        self._is_reached[NO_PIECE] = True
        merges = sorted(
            ((ids[piece[:split]] << 32) + ids[piece[split:]], priority[piece])
            for piece in pieces
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs, self._priorities = map(np.array, zip(*merges, (2**62, -np.inf)))

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's pieces are fully merged before any cross-boundary merge."""
        _, unique_idx, inverse = np.unique(
            (left << 32) + right, return_index=True, return_inverse=True
        )
        allowed = self._is_reached[right[unique_idx]]
        active = np.arange(len(unique_idx))
        left_state = self._starts[left[unique_idx]]
        right_state = self._starts[right[unique_idx]]
        while len(active):
            boundary_key = (self._last[left_state] << 32) + self._first[right_state]
            merge_idx = np.searchsorted(self._pairs, boundary_key)
            cross_prio = np.where(
                self._pairs[merge_idx] == boundary_key,
                self._priorities[merge_idx],
                -np.inf,
            )
            left_prio = self._next[left_state]
            right_prio = self._next[right_state]
            allowed[active[(cross_prio > left_prio) & (cross_prio >= right_prio)]] = (
                False
            )
            is_pending = allowed[active] & (np.maximum(left_prio, right_prio) > -np.inf)
            left_state = left_state + (left_prio >= right_prio)
            right_state = right_state + (left_prio < right_prio)
            active = active[is_pending]
            left_state = left_state[is_pending]
            right_state = right_state[is_pending]
        return allowed[inverse]
