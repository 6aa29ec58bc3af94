"""Text metrics for quality rules. Each measure is computed on an Arrow batch of full texts.

Words are split on ASCII whitespace and are case-sensitive. Lines are split on line feeds, and
blank lines are ignored. Characters are counted as Unicode code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storecast.llm import arrays

_IS_SYMBOL = np.array([chr(byte) in "#*$%&|<>" for byte in range(256)])
# Treat every non-ASCII character as a letter to avoid penalising non-Latin scripts.
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])

BULLET_LINE = r"^[\x20\x09-\x0D]*[-*•‣◦]"
ELLIPSIS_LINE = r"(\.\.\.|…)[\x20\x09-\x0D]*$"

Computation = Callable[[pa.Array], pa.Array | np.ndarray]


@dataclass(frozen=True)
class Measure:
    """A per-document value that ``compute`` derives from the text or from a ``source`` measure.

    A source shared by several measures is computed only once.
    """

    name: str
    compute: Computation
    source: Measure | None = None

    @property
    def steps(self) -> tuple[str, ...]:
        """The names of this measure's dependencies in evaluation order, followed by its own."""
        return (*(self.source.steps if self.source else ()), self.name)


def measure(source: Measure | None = None) -> Callable[[Computation], Measure]:
    """Return a decorator that wraps an Arrow array function in a ``Measure`` of the same name."""
    return lambda compute: Measure(compute.__name__, compute, source)


def _list_bounds(lists: pa.ListArray) -> np.ndarray:
    return arrays.bounds_of(lists.value_lengths().to_numpy())


def _sum_by_group(values: pa.Array | np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.group_sums(np.asarray(values).astype(np.int64), offsets)


def _count_marked_bytes(texts: pa.Array, byte_mask: np.ndarray) -> np.ndarray:
    data, offsets = arrays.utf8_bytes(texts)
    is_match = np.frombuffer(data.tobytes().translate(byte_mask.tobytes()), bool)
    return np.diff(np.flatnonzero(is_match).searchsorted(offsets))


@measure()
def word_chars(texts: pa.Array) -> np.ndarray:
    """Count the non-whitespace characters in each text."""
    return pc.utf8_length(texts).to_numpy() - _count_marked_bytes(
        texts, ~arrays.IS_NON_WHITESPACE
    )


@measure()
def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count the symbol characters that are typical of markup and code."""
    return _count_marked_bytes(texts, _IS_SYMBOL)


@measure()
def n_letter_words(texts: pa.Array) -> np.ndarray:
    """Count the words that contain at least one letter."""
    words = arrays.Words.of(texts, fold=False)
    return _sum_by_group(
        np.logical_or.reduceat(_IS_LETTER[words.data], words.starts), words.bounds
    )


@measure()
def word_hashes(texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit hash of each word."""
    words = arrays.Words.of(texts, fold=False)
    return pa.ListArray.from_arrays(words.bounds.astype(np.int32), words.hashes())


@measure(word_hashes)
def n_words(hashes: pa.ListArray) -> np.ndarray:
    """Count the words in each text."""
    return np.diff(_list_bounds(hashes))


@measure(word_hashes)
def n_repeat_words(hashes: pa.ListArray) -> np.ndarray:
    """Count the words covered by a word trigram that occurs more than once in the same text."""
    offsets = _list_bounds(hashes)
    rows = arrays.get_group_indices(offsets)
    pos = np.flatnonzero(rows[2:] == rows[:-2])
    keys = arrays.rolling_hashes(hashes.flatten().to_numpy(), 3)[pos] + rows[pos].view(
        np.uint64
    )
    order = np.argsort(keys)
    dups = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(rows), dtype=bool)
    for shift in range(3):
        is_repeated[pos[order[dups]] + shift] = is_repeated[
            pos[order[dups + 1]] + shift
        ] = True
    return _sum_by_group(is_repeated, offsets)


@measure()
def lines(texts: pa.Array) -> pa.ListArray:
    """Return the non-blank lines of each text, untrimmed."""
    split = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(split.flatten())), 0
    )
    offsets = arrays.bounds_of(_sum_by_group(has_word, _list_bounds(split)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), split.flatten().filter(has_word)
    )


@measure(lines)
def n_lines(own: pa.ListArray) -> np.ndarray:
    """Count the non-blank lines in each text."""
    return np.diff(_list_bounds(own))


@measure(lines)
def n_dup_lines(own: pa.ListArray) -> np.ndarray:
    """Count the lines that duplicate an earlier line of the same text."""
    offsets = _list_bounds(own)
    line_codes = own.flatten().dictionary_encode().indices.to_numpy()
    distinct_keys = np.unique(arrays.get_group_indices(offsets) << 32 | line_codes)
    return np.diff(offsets) - np.bincount(distinct_keys >> 32, minlength=len(own))


@measure(lines)
def n_bullet_lines(own: pa.ListArray) -> np.ndarray:
    """Count the lines that start with a bullet marker."""
    return _sum_by_group(
        pc.match_substring_regex(own.flatten(), BULLET_LINE), _list_bounds(own)
    )


@measure(lines)
def n_ellipsis_lines(own: pa.ListArray) -> np.ndarray:
    """Count the lines that end with an ellipsis, which is typical of truncated previews."""
    return _sum_by_group(
        pc.match_substring_regex(own.flatten(), ELLIPSIS_LINE), _list_bounds(own)
    )
