"""Compact windows over token sequences, and an interval join to find where they overlap.

A compact window (Peng, Wang and Deng, 2023) is a node of the Cartesian tree over the token hashes.
Every subsequence that lies within the node's span and contains its centre has the centre's value as
its min-hash, so a few windows represent all long subsequences of a text. Each hash function yields
a separate tree. Where windows from several trees overlap and another text has all of their
min-hashes, a subsequence shares that many MinHash signature values with the other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from storecast.llm import arrays

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1

# Window record: min-hash, hash function index, and token span within the text.
WINDOW_DTYPE = np.dtype(
    [("key", "i8"), ("function", "i8"), ("start", "i8"), ("end", "i8")]
)


def _find_nearest_smaller(ranks: np.ndarray, direction: int) -> np.ndarray:
    """Find the index of each rank's nearest smaller rank in ``direction`` by pointer jumping."""
    active = indices = np.arange(len(ranks))
    nearest = np.clip(indices + direction, 0, len(ranks) - 1)
    if direction < 0:
        # Ties are ranked by position, so a long run of equal values can be skipped in one jump.
        indices = np.maximum.accumulate(
            indices * (np.diff(ranks >> _POSITION_BITS, prepend=0) != 0)
        )
    while len(active := active[ranks[nearest[active]] > ranks[active]]):
        nearest[active] = nearest[indices[nearest[active]]]
    return nearest


def _find_window_minima(
    values: np.ndarray, starts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the distinct minima of the ``min_length``-value sliding windows at ``starts``.

    Each minimum is bit-packed with its position.
    """
    minima = values.astype(np.int64) << _POSITION_BITS | np.arange(len(values))
    width = 1
    while step := min(width, min_length - width):
        minima = np.minimum(minima[step:], minima[:-step])
        width = width + step
    minima = minima[starts]
    return minima[np.diff(minima, prepend=~minima[:1]) != 0]


def _starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of all ``length``-token spans that lie within a single text."""
    return arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )


def find_compact_windows(
    values: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return (start, centre, end) rows for tree nodes spanning at least ``min_length`` values.

    Values must fit in 32 bits. On ties, the leftmost value is the ancestor. A qualifying node's
    centre is the minimum of some sliding window of ``min_length`` values, and its span is bounded
    by its ancestors, which also qualify. The top of every text's tree can therefore be built from
    these minima alone. Rows are ordered by centre.
    """
    ranks = _find_window_minima(values, _starts(offsets, min_length), min_length)
    centres = ranks & _POSITION_MASK

    # Insert sentinels at the text boundaries to act as ancestors of every node.
    boundaries = centres.searchsorted(offsets)
    ranks = np.insert(ranks, boundaries, np.iinfo(np.int64).min)
    is_centre = np.insert(np.ones(len(centres), dtype=bool), boundaries, False)
    starts = np.insert(centres + 1, boundaries, offsets)[
        _find_nearest_smaller(ranks, -1)[is_centre]
    ]
    ends = np.insert(centres, boundaries, offsets)[
        _find_nearest_smaller(ranks, 1)[is_centre]
    ]
    return np.column_stack([starts, centres, ends])


def find_overlaps(starts: np.ndarray, ends: np.ndarray, min_count: int) -> np.ndarray:
    """Return (start, end) rows for ranges covered by at least ``min_count`` half-open intervals."""
    starts = np.sort(starts)[min_count - 1 :]
    ends = np.sort(ends)[: len(starts)]
    return arrays.merge_intervals(starts[starts < ends], ends[starts < ends])


@dataclass(frozen=True)
class SubsequenceMinHasher:
    """MinHash for subsequences of ``shortest`` to ``longest`` tokens.

    ``functions`` is the number of hash functions. Tokens are hashed as shingles of ``phrase``
    tokens, so that a few common words do not cause texts to match.
    """

    functions: int
    phrase: int
    shortest: int
    longest: int

    def _hashes(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        for seed in arrays.mix64(np.arange(self.functions, dtype=np.uint64)):
            yield arrays.mix64(shingles ^ seed).view(np.int64)

    def keys(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each hash function, yield the window keys and the number of windows per text."""
        starts = _starts(offsets, self.shortest)
        for hashes in self._hashes(arrays.rolling_hashes(tokens, self.phrase)):
            ranks = _find_window_minima(
                hashes >> _POSITION_BITS, starts, self.shortest - self.phrase + 1
            )
            centres = ranks & _POSITION_MASK
            yield hashes[centres], np.diff(centres.searchsorted(offsets))

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows for all hash functions, grouped by text, and the per-text offsets."""
        n_shingles = np.maximum(np.diff(offsets) - self.phrase + 1, 0)
        shingles = arrays.rolling_hashes(tokens, self.phrase)
        shingles = shingles[_starts(offsets, self.phrase)]
        offsets = arrays.bounds_of(n_shingles)
        batches, text_indices = [], []
        for function_idx, hashes in enumerate(self._hashes(shingles)):
            nodes = find_compact_windows(
                hashes >> _POSITION_BITS, offsets, self.shortest - self.phrase + 1
            )
            starts, centres, ends = nodes.T
            text_indices.append(arrays.get_group_indices(centres.searchsorted(offsets)))
            batch = np.empty(len(nodes), WINDOW_DTYPE)
            text_starts = offsets[text_indices[-1]]
            batch["key"], batch["function"] = hashes[centres], function_idx
            batch["start"] = (
                np.maximum(starts, centres + self.phrase - self.longest) - text_starts
            )
            batch["end"] = (
                np.minimum(ends + self.phrase - 1, centres + self.longest) - text_starts
            )
            batches.append(batch)
        text_indices = np.concatenate(text_indices)
        sorted_windows = np.concatenate(batches).take(
            np.argsort(text_indices, kind="stable")
        )
        return sorted_windows, arrays.bounds_of(
            np.bincount(text_indices, minlength=len(n_shingles))
        )

    def agreeing(
        self, windows: np.ndarray, group_ids: np.ndarray, votes: int
    ) -> np.ndarray:
        """Return (group, start, end) rows where windows from at least ``votes`` functions overlap.

        Groups are shifted to disjoint ranges of one axis, so a single sweep performs the interval
        join for every group.
        """
        stride = windows["end"].max(initial=0) + 1
        offsets = (group_ids * self.functions + windows["function"]) * stride
        # Merge per hash function so that each counts once per position, even with nested windows.
        spans = arrays.merge_intervals(
            offsets + windows["start"], offsets + windows["end"]
        )
        spans = spans % stride + spans // (stride * self.functions) * stride
        overlaps = find_overlaps(*spans.T, votes)
        overlaps = overlaps[overlaps[:, 1] - overlaps[:, 0] >= self.shortest]
        return np.column_stack([overlaps[:, 0] // stride, overlaps % stride])
