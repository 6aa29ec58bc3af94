"""Detect benchmark contamination (questions and answers) in training documents.

All benchmark texts are indexed in one Aho-Corasick automaton, with one symbol per word. Each text
is split into consecutive chunks of half a window (word n-gram), since every window fully contains
at least one chunk. This needs one state per benchmark word, whereas indexing every window would
need one per word per window. For each chunk match, the surrounding candidate windows are verified
against the benchmark's window hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    make_valid_utf8,
    octet_length,
)

from storecast.llm import arrays
from storecast.llm.arrays import Words
from storecast.llm.frames import with_struct_fields

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_HITS_SCHEMA = (
    "struct<n_words:bigint, n_hit:bigint, hit_items:array<string>, "
    "hit_spans:array<struct<first_word:int, end_word:int, start:int, end:int>>>"
)
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_items": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int32()))),
    }
)


def _hashes_to_symbols(hashes: np.ndarray) -> str:
    """Map each word hash to one of 2**20 characters. Collisions are resolved later."""
    return str(((hashes >> 44) + 2**16).astype("<u4").data, "utf-32-le")


def _hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash for each n-gram, given its start index and length in words."""
    combined = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > offset)
        combined[active] = arrays.mix64(
            combined[active] + hashes[starts[active] + offset]
        )
    return combined


class WindowMatcher:
    """Match texts against a benchmark using an automaton and a window-hash-to-item index."""

    def __init__(self, benchmark: pa.Table, window_words: int) -> None:
        """Build the index from ``benchmark``, a table with ``item`` and ``text`` columns."""
        self._window = window_words
        self._piece = (window_words + 1) // 2
        self._names = benchmark["item"].unique().sort()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        windows = [np.empty(0, np.uint64)]
        items = [np.empty(0, np.int32)]
        for batch in arrays.split_batches(benchmark.to_batches()):
            words = Words.of(batch["text"], _IS_WORD_BYTE)
            hashes, word_counts = words.hashes(), words.counts
            self._enter(_hashes_to_symbols(hashes), words.bounds.tolist())
            window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
            starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
            lengths = np.minimum(word_counts, window_words).repeat(window_counts)
            windows.append(_hash_ngrams(hashes, starts, lengths))
            items.append(
                pc.index_in(batch["item"], self._names).to_numpy().repeat(window_counts)
            )
        self._automaton.make_automaton()
        windows = np.concatenate(windows)
        self._windows = np.sort(windows)
        self._items = np.concatenate(items)[np.argsort(windows)]

    def _enter(self, symbols: str, bounds: list[int]) -> None:
        """Add each text's chunks to the automaton. A text shorter than a window is one chunk."""
        for start, end in zip(bounds, bounds[1:]):
            size = self._piece if end - start >= self._window else end - start
            for chunk_start in range(start, end - size + 1, size) if size else ():
                self._automaton.add_word(
                    symbols[chunk_start : chunk_start + size], size
                )

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return (text index, first word, end word, window index) per match, sorted by text."""
        if not len(self._windows):
            return np.empty((0, 4), dtype=np.int64)
        hashes = words.hashes()
        chunk_matches = self._automaton.iter(_hashes_to_symbols(hashes))
        last_words, sizes = np.fromiter(chunk_matches, np.dtype((np.int64, 2))).T
        window_starts = last_words[sizes == self._piece, np.newaxis] - np.arange(
            self._piece - 1, self._window
        )
        starts = np.concatenate(
            [last_words - sizes + 1, np.unique(window_starts[window_starts >= 0])]
        )
        ends = starts + np.pad(
            sizes, (0, len(starts) - len(sizes)), constant_values=self._window
        )

        text_ids = words.bounds.searchsorted(starts, side="right") - 1
        matches = np.column_stack([text_ids, starts, ends])[
            ends <= words.bounds[text_ids + 1]
        ]
        ngram_hashes = _hash_ngrams(
            hashes, matches[:, 1], matches[:, 2] - matches[:, 1]
        )
        window_ids = self._windows.searchsorted(ngram_hashes) % len(self._windows)
        matches[:, 1:] -= words.bounds[matches[:, :1]]
        matches = np.column_stack([matches, window_ids])[
            self._windows[window_ids] == ngram_hashes
        ]
        return matches[np.argsort(matches[:, 0])]

    def _items_of(self, window_ids: np.ndarray) -> list[str]:
        counts = (
            self._windows.searchsorted(self._windows[window_ids], side="right")
            - window_ids
        )
        items = np.unique(self._items[arrays.concat_ranges(window_ids, counts)])
        return self._names.take(items).drop_null().to_pylist()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched word count, matched items and matched spans."""
        words = Words.of(texts, _IS_WORD_BYTE)
        hits = [(count, 0, [], []) for count in words.counts.tolist()]
        matches = self._occurrences(words)
        text_ids, starts = np.unique(matches[:, 0], return_index=True)
        for text_id, text_matches in zip(text_ids, np.split(matches, starts[1:])):
            spans = arrays.merge_intervals(text_matches[:, 1], text_matches[:, 2])
            span_rows = np.hstack(
                [spans, words.character_spans(text_id, spans)]
            ).tolist()
            items = self._items_of(np.unique(text_matches[:, 3]))
            hits[text_id] = (
                hits[text_id][0],
                np.diff(spans).sum(),
                items,
                list(map(tuple, span_rows)),
            )
        return pa.array(hits, _HITS_ARROW_TYPE)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    benchmark_columns: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Flag every document word that is part of a matching benchmark window (word n-gram).

    Windows are built separately for each of ``benchmark_columns``, such as a question and its
    answer. A non-empty text shorter than ``window_words`` is treated as a single window.

    Adds ``n_words``, ``n_hit``, ``hit_items`` (the ``item_id`` values, sorted as strings),
    ``contaminated`` and ``hit_spans``. A span has zero-based, half-open ranges of words
    (``first_word``, ``end_word``) and of characters in the original text (``start``, ``end``).

    The corpus is scanned once, without truncation, shuffling or persisting. The automaton is
    broadcast to every worker and takes about 15 times the benchmark's size in memory, so the size
    is checked first and ``ValueError`` is raised if it exceeds ``max_benchmark_bytes``.

    Null and empty texts in either table have no words, and an empty benchmark matches nothing. An
    item with a null id still matches but is omitted from ``hit_items``. Rows are processed
    independently, so null ids and duplicate rows are preserved. Existing columns with the same
    names as the output columns are replaced.
    """
    texts = array(
        *(make_valid_utf8(col(name).cast("string")) for name in benchmark_columns)
    )
    items_df = benchmark.select(col("item_id").cast("string"), explode(texts)).toDF(
        "item", "text"
    )
    size = (
        items_df.agg(F.sum(octet_length(concat_ws("", "item", "text")) + 1)).first()[0]
        or 0
    )
    if size > max_benchmark_bytes:
        raise ValueError(
            f"The benchmark has {size} bytes; split it or raise max_benchmark_bytes"
        )
    matcher = docs.sparkSession.sparkContext.broadcast(
        WindowMatcher(items_df.toArrow(), window_words)
    )
    scan_udf = arrays.make_text_udf(
        lambda batch: matcher.value.scan(batch), _HITS_SCHEMA
    )
    return with_struct_fields(docs, scan_udf("text")).withColumn(
        "contaminated", col("n_hit") > 0
    )
