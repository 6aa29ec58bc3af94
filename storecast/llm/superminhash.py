"""Vectorized SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from storecast.llm import arrays

SIGNATURE_SIZE = 256
FRACTION_BITS = 40
EMPTY_SLOT = np.iinfo(np.int64).max

_POSITION_BITS = 64 - FRACTION_BITS


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    hashes, bounds = arrays.Words.of(texts).shingles(shingle_words)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, dtype=bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return hashes[unique_idx], np.searchsorted(unique_idx, bounds)


def draw_slots_and_values(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a pseudorandom position in ``[rank, size)`` and a value for each element at this rank.

    The value is the rank plus a fraction, in fixed point.
    """
    random_bits = arrays.mix64(
        elements + np.uint64((rank + 1) * int(arrays.GOLDEN_GAMMA) % 2**64)
    )
    low_bits = (random_bits & (2**_POSITION_BITS - 1)).view(np.int64)
    fraction = (random_bits >> _POSITION_BITS).view(np.int64)
    return rank + (low_bits * (size - rank) >> _POSITION_BITS), fraction + (
        rank << FRACTION_BITS
    )


def signatures(
    elements: np.ndarray, bounds: np.ndarray, size: int = SIGNATURE_SIZE
) -> np.ndarray:
    """Compute a signature of ``size`` values for each set, one row per set.

    The fraction of matching values in two signatures estimates the sets' Jaccard similarity.

    Each element permutes the slots with a Fisher-Yates shuffle and draws a value between ``j`` and
    ``j + 1`` for the slot at rank ``j``; each slot keeps its minimum. An element that ranks first
    for one slot ranks later for the others, which gives lower variance than independent MinHash.
    Later ranks cannot lower a filled slot, so a set stops early once all its slots are filled.
    """
    min_values = np.full((len(bounds) - 1, size), EMPTY_SLOT)
    set_idx = arrays.get_group_indices(bounds)
    is_active = np.diff(bounds) > 0
    permutations = row_offsets = None
    for rank in range(size):
        positions, values = draw_slots_and_values(elements, rank, size)
        slots = permutations[row_offsets + positions] if rank else positions
        np.minimum.at(min_values.ravel(), set_idx * size + slots, values)
        is_active[is_active] = min_values[is_active].max(axis=1) == EMPTY_SLOT
        active_idx = np.flatnonzero(is_active[set_idx])
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_idx = set_idx[active_idx]
        positions = positions[active_idx]
        if rank:
            row_offsets = row_offsets[active_idx]
        else:
            # Large sets finish at rank 0, so only elements of small sets need a stored permutation.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * size
        permutations[row_offsets + positions] = permutations[row_offsets + rank]
    return min_values


def choose_rows_per_band(
    threshold: float, max_miss: float, size: int = SIGNATURE_SIZE
) -> int:
    """Return the largest band size whose false negative rate at ``threshold`` is <= ``max_miss``."""
    valid_band_sizes = (
        r for r in range(1, size + 1) if (1 - threshold**r) ** (size // r) <= max_miss
    )
    return max(valid_band_sizes, default=1)


def band_keys(signature_matrix: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of each signature. Each band has its own seed, so its keys are independent."""
    n_bands = signature_matrix.shape[1] // rows_per_band
    keys = np.tile(
        arrays.mix64(np.arange(n_bands, dtype=np.uint64)), (len(signature_matrix), 1)
    )
    for row in range(rows_per_band):
        keys = arrays.mix64(
            keys
            + signature_matrix[:, row : n_bands * rows_per_band : rows_per_band].astype(
                np.uint64
            )
        )
    return keys.view(np.int64)
