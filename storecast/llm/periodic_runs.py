"""Find and collapse periodic runs: spans in which a text repeats the same words consecutively.

A *run* of period q has at least 2q words, and words q apart are equal. It has no smaller period and
cannot be extended by an adjacent word. Runs of every period are found:

- The shortest periods are found by comparing the text with itself at each lag.
- Longer periods are searched one scale at a time. A scale hashes phrases of k words and covers
  periods from 2k up to 8k. A window of k phrases fits within one such period, so its minimum hash,
  the *minimizer*, recurs exactly one period later. Equal minimizers at such a distance are seeds,
  which are extended in both directions.
- A phrase that is itself periodic would tie with its neighbours, so it is never a minimizer. A
  period with only such phrases lies within a shorter run, whose end is used as the seed instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, call_function, struct, transform

from storecast.llm import arrays
from storecast.llm.frames import with_struct_fields

# Factor by which the phrase length grows from one scale to the next.
_SCALE_FACTOR = 4
_SENTINEL_HASH = np.iinfo(np.uint64).max

_RUN_FIELDS = ("start", "length", "period")
_COLLAPSED_SCHEMA = (
    "text string, n_words long, n_dropped_words long, "
    "runs array<struct<start:long, length:long, period:long>>"
)

# Positions in the word sequence, and the lag at which the phrase at each position recurs.
Seeds = tuple[np.ndarray, np.ndarray]


class _PhraseHashes:
    """Hashes of the phrase starting at each word, for every scale computed so far."""

    def __init__(self, words: np.ndarray) -> None:
        self.length, self.hashes = 1, words
        self._scales = [(1, words)]

    def grow(self) -> None:
        """Compute the phrase hashes for the next scale."""
        n_phrases = len(self.hashes) - (_SCALE_FACTOR - 1) * self.length
        combined = self.hashes[:n_phrases].copy()
        for offset in range(self.length, _SCALE_FACTOR * self.length, self.length):
            combined *= arrays.GOLDEN_GAMMA
            combined += self.hashes[offset : offset + n_phrases]
        self.length, self.hashes = _SCALE_FACTOR * self.length, arrays.mix64(combined)
        self._scales.append((self.length, self.hashes))

    def _reach(
        self, positions: np.ndarray, lag: np.ndarray, forward: bool
    ) -> np.ndarray:
        """Return the positions where words stop matching those ``lag`` later, longest stride first."""
        positions = positions.copy()
        for length, hashes in reversed(self._scales):
            active = np.arange(len(positions))
            while len(active):
                starts = positions[active] - (0 if forward else length)
                in_bounds = (starts >= 0) & (starts + lag[active] < len(hashes))
                active = active[in_bounds]
                starts = starts[in_bounds]
                active = active[hashes[starts] == hashes[starts + lag[active]]]
                positions[active] += length if forward else -length
        return positions

    def extend(self, positions: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """Return (start, end, lag) rows for the seeds that extend to at least two full periods."""
        starts = self._reach(positions, lag, forward=False)
        ends = self._reach(positions, lag, forward=True)
        return _deduplicate_runs(
            np.column_stack([starts, ends + lag, lag])[ends - starts >= lag]
        )


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period for each (start, end). Multiples of a period give the same span."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def _find_runs_at_lag(words: np.ndarray, lag: int) -> np.ndarray:
    starts, ends = arrays.find_true_runs(words[lag:] == words[:-lag])
    candidates = np.column_stack([starts, ends + lag, np.full(len(starts), lag)])
    return candidates[ends - starts >= lag]


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open intervals."""
    edges = np.concatenate([[0], arrays.merge_intervals(starts, ends).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def find_minimizers(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of all sliding-window minima, including ties.

    ``window_size`` must be a power of two.
    """
    steps = [2**power for power in range(window_size.bit_length() - 1)]
    window_min = values
    for step in steps:
        window_min = np.minimum(window_min[step:], window_min[:-step])
    # A window's minimum never exceeds a value in it, so checking the largest minimum is enough.
    largest_min = np.pad(window_min, window_size - 1, mode="edge")
    for step in steps:
        largest_min = np.maximum(largest_min[step:], largest_min[:-step])
    return np.flatnonzero(values == largest_min)


def _minimizer_seeds(
    phrases: _PhraseHashes, is_periodic: np.ndarray, lags: range
) -> Iterator[Seeds]:
    """Yield seeds by pairing each minimizer with its next occurrence, then the one after, and so on.

    Equal minimizers are more than k / 2 words apart.
    """
    positions = find_minimizers(
        np.where(is_periodic, _SENTINEL_HASH, phrases.hashes), phrases.length
    )
    positions = positions[~is_periodic[positions]]
    positions = positions[np.argsort(phrases.hashes[positions], kind="stable")]
    hashes = phrases.hashes[positions]
    active = np.arange(len(positions))
    for step in count(1):
        active = active[active + step < len(positions)]
        lag = positions[active + step] - positions[active]
        is_match = (hashes[active + step] == hashes[active]) & (lag < lags.stop)
        active, lag = active[is_match], lag[is_match]
        if not len(active):
            return
        yield positions[active[lag >= lags.start]], lag[lag >= lags.start]


def _border_seeds(
    phrases: _PhraseHashes,
    is_periodic: np.ndarray,
    shorter_runs: np.ndarray,
    lags: range,
) -> Iterator[Seeds]:
    """Yield seeds by testing every lag at the end of each shorter run that leads into another."""
    starts, ends, _ = shorter_runs[shorter_runs[:, 1] < len(is_periodic)].T
    lag_counts = (
        np.clip(ends - starts - lags.start + 1, 0, len(lags)) * is_periodic[ends]
    )
    run_ends = np.repeat(ends, lag_counts)
    lag = arrays.concat_ranges(lags.start, lag_counts)
    is_match = phrases.hashes[run_ends - lag] == phrases.hashes[run_ends]
    yield (run_ends - lag)[is_match], lag[is_match]


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> np.ndarray:
    """Return (text, start, length, period) rows for the runs in texts of hashed words.

    Each text's runs are sorted by start and period. Time and memory are proportional to the word
    count times the number of scales, which is logarithmic.
    """
    # Separate the texts with unique sentinels so that no run crosses a text boundary.
    sentinels = (
        arrays.mix64(~np.arange(len(bounds), dtype=np.uint64)) ^ arrays.GOLDEN_GAMMA
    )
    words, text_starts = (
        np.insert(words, bounds, sentinels),
        bounds + np.arange(len(bounds)) + 1,
    )
    runs = _deduplicate_runs(
        np.concatenate(
            [_find_runs_at_lag(words, lag) for lag in range(1, 2 * _SCALE_FACTOR)]
        )
    )

    phrases = _PhraseHashes(words)
    max_period = np.diff(bounds).max(initial=0) // 2
    while 2 * _SCALE_FACTOR * phrases.length <= max_period:
        phrases.grow()
        k = phrases.length
        shorter_runs = runs[(2 * runs[:, 2] <= k) & (runs[:, 1] - runs[:, 0] >= k)]
        is_periodic = _interval_mask(
            shorter_runs[:, 0], shorter_runs[:, 1] - k + 1, len(phrases.hashes)
        )
        lags = range(2 * k, 2 * _SCALE_FACTOR * k)
        seed_batches = chain(
            _minimizer_seeds(phrases, is_periodic, lags),
            _border_seeds(phrases, is_periodic, shorter_runs, lags),
        )
        runs = _deduplicate_runs(
            np.concatenate([runs, *(phrases.extend(*seeds) for seeds in seed_batches)])
        )

    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    starts, ends, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    text_idx = np.searchsorted(text_starts, starts, side="right") - 1
    return np.column_stack(
        [text_idx, starts - text_starts[text_idx], ends - starts, periods]
    )


def _collapse_runs(min_words: int, fold: bool, texts: pa.Array) -> pa.StructArray:
    words = arrays.Words.of(texts, fold=fold)
    text_idx, starts, lengths, periods = find_runs(
        words.hashes(), words.bounds, min_words
    ).T
    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS),
    )

    global_starts = words.bounds[text_idx] + starts
    dropped_spans = arrays.merge_intervals(
        global_starts + periods, global_starts + lengths
    )
    span_bounds = np.searchsorted(dropped_spans[:, 0], words.bounds)
    byte_spans = words.ends[dropped_spans - 1]
    data, byte_bounds = arrays.utf8_bytes(texts)
    offsets = (
        byte_bounds - arrays.bounds_of(byte_spans[:, 1] - byte_spans[:, 0])[span_bounds]
    )
    retained_bytes = data[~_interval_mask(*byte_spans.T, len(data))]
    collapsed = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), collapsed.cast(pa.string()), None),
        "n_words": words.counts,
        "n_dropped_words": arrays.group_sums(
            dropped_spans[:, 1] - dropped_spans[:, 0], span_bounds
        ),
        "runs": runs_per_text,
    }
    return pa.record_batch(columns).to_struct_array()


def collapse_runs(
    docs: DataFrame, min_words: int = 12, ignore_case: bool = False
) -> DataFrame:
    """Collapse every run of at least ``min_words`` in ``text`` to its first period.

    Words are split on ASCII whitespace and compared by their 64-bit hashes; ``ignore_case`` folds
    ASCII letters only. A word is removed, along with the preceding whitespace, if it falls after
    the first period of any run that contains it. Adds or replaces ``n_words`` (before collapsing),
    ``n_dropped_words`` and ``runs``, which lists each run's zero-based ``start``, ``length`` and
    ``period`` in words, sorted by start and period.

    Null and empty texts are unchanged and have no runs. Texts of any length are searched in full.
    Rows are processed independently, without a shuffle, so null ids, duplicate rows and other
    columns are preserved.
    """
    collapse_udf = arrays.make_text_udf(
        partial(_collapse_runs, min_words, ignore_case), _COLLAPSED_SCHEMA
    )
    return with_struct_fields(docs, collapse_udf("text"))


def longest_run(runs: Column | str = "runs") -> Column:
    """Return the longest run, or null if there are no runs.

    Adds ``exponent_milli``, the repetition count times 1000. Ties are broken by the smallest start,
    then the smallest period.
    """

    def with_sort_key(run: Column) -> Column:
        return struct((-run["length"]).alias("rank"), run.alias("run"))

    longest = array_min(transform(runs, with_sort_key))["run"]
    exponent_milli = call_function("div", 1000 * longest["length"], longest["period"])
    return longest.withField("exponent_milli", exponent_milli)
