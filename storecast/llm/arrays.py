"""Vectorized text helpers on flat NumPy arrays, for processing megabyte batches instead of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SLICE_BYTES = 1024**2
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

IS_NON_WHITESPACE = np.ones(256, dtype=bool)
IS_NON_WHITESPACE[list(b" \t\n\v\f\r")] = False

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def bounds_of(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, then the end of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = bounds_of(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum 64-bit integers by group, returning 0 for empty groups."""
    prefix_sums = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    padded = np.zeros(len(mask) + 2, dtype=bool)
    padded[1:-1] = mask
    (transitions,) = (padded[1:] != padded[:-1]).nonzero()
    return transitions[::2], transitions[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, max_gap: int = 0
) -> np.ndarray:
    """Merge half-open intervals at most ``max_gap`` apart, returning (start, end) rows."""
    if not len(starts):
        return np.empty((0, 2), dtype=np.int64)
    starts, ends = np.sort(starts), np.sort(ends)
    is_break = starts[1:] > ends[:-1] + max_gap
    return np.column_stack(
        [starts[np.append(True, is_break)], ends[np.append(is_break, True)]]
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Nulls are treated as empty."""
    utf32 = str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), bounds_of(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, stored as byte ranges into ``data``.

    Text ``i`` starts at byte offset ``byte_bounds[i]`` and word offset ``bounds[i]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: np.ndarray = IS_NON_WHITESPACE,
        fold: bool = True,
    ) -> Words:
        """Tokenize, splitting on bytes where ``is_word_byte`` is false. ``fold`` lowercases A-Z."""
        data, byte_bounds = utf8_bytes(pc.ascii_lower(texts) if fold else texts)
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offset = 8 * concat_ranges(1, n_tail_blocks)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        tails = (blocks[self.starts[word_idx] + offset] & masks) + offset.view(
            "u8"
        ) * GOLDEN_GAMMA
        hashes[long_words] += group_sums(mix64(tails), bounds_of(n_tail_blocks))
        return hashes + lengths.view("u8") * GOLDEN_GAMMA

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``shingle_size``-word shingles and their per-text offsets.

        A text with at least one but fewer than ``shingle_size`` words yields a single shingle.
        """
        counts = self.counts
        padded_offsets = bounds_of(np.maximum(counts, shingle_size))
        padded = np.zeros(padded_offsets[-1], dtype=np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        n_shingles = np.maximum(counts - shingle_size + 1, counts > 0)
        return rolling_hashes(padded, shingle_size)[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ], bounds_of(n_shingles)

    def character_spans(self, text_idx: int, word_spans: np.ndarray) -> np.ndarray:
        """Convert one text's half-open (start, end) word spans to character spans."""
        start, end = self.byte_bounds[text_idx : text_idx + 2]
        word_idx = word_spans + self.bounds[text_idx]
        byte_spans = (
            np.column_stack(
                [self.starts[word_idx[:, 0]], self.ends[word_idx[:, 1] - 1]]
            )
            - start
        )
        continuation_bytes = np.flatnonzero(self.data[start:end] & 0xC0 == 0x80)
        return byte_spans - np.searchsorted(continuation_bytes, byte_spans)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into slices by bucketing their start offsets into ranges of ``target_size``.

    Rows are never split. A row larger than ``target_size`` ends its slice.
    """
    split_points = (
        np.flatnonzero(np.diff(bounds_of(sizes)[:-1] // target_size)) + 1
    ).tolist()
    return map(slice, [0, *split_points], [*split_points, len(sizes)])


def _slice_texts(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of ``text`` to bound task memory use."""
    for batch in batches:
        yield from (batch[rows] for rows in _slice_texts(batch["text"], slice_bytes))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on size-bounded slices.

    Invalid UTF-8 bytes in the text are converted to replacement characters first.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = _slice_texts(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Mark as nondeterministic so Catalyst does not copy the UDF into a pushed-down filter and
    # evaluate it twice.
    udf = arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda text, *other_columns: udf(make_valid_utf8(text), *other_columns)
