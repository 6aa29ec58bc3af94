"""Vectorised token counting from unigram forward scores, without tokenizing each word.

Each batch of a few megabytes of text is split into pre-tokens, which are deduplicated and inserted
into a trie. The best segmentation of a prefix does not depend on what follows it, so each node is
scored once for all words that share the prefix. A word's count is stored at its terminal node.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from storecast.llm import arrays
from storecast.llm.frames import with_struct_fields
from storecast.llm.merge_order import NO_PIECE, BpeMerger

# To limit trie depth, longer runs without a space are split at roughly this interval, at positions
# that no token can span.
MAX_PRE_TOKEN_BYTES = 16 * 1024
TEXT_BYTES_PER_TRIE = 4 * 1024**2
# As in SentencePiece, an unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0

_SPACE_SYMBOL = "▁"
_CHARACTER_BITS = 21


@dataclass(frozen=True)
class Trie:
    """An array-backed trie in breadth-first order, with the root at index 0.

    ``levels`` holds the node offsets of each depth. A node's key packs its parent index and its
    character. Keys are sorted, so children are looked up by binary search.
    """

    keys: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Trie:
        """Build a trie by inserting all strings together, one level at a time."""
        characters, offsets = arrays.code_points(strings)
        lengths = np.diff(offsets)
        nodes = np.zeros(len(lengths), dtype=np.int64)
        active = np.flatnonzero(lengths)
        keys, levels = [np.array([-1])], [1]
        while len(active):
            depth = len(levels) - 1
            edge_keys = (
                nodes[active] << _CHARACTER_BITS | characters[offsets[active] + depth]
            )
            child_keys, child_idx = np.unique(edge_keys, return_inverse=True)
            nodes[active] = levels[-1] + child_idx
            keys.append(child_keys)
            levels.append(levels[-1] + len(child_keys))
            active = active[lengths[active] > depth + 1]
        return cls(np.concatenate(keys), np.array(levels), nodes)

    def children(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding character, or 0 if there is none."""
        lookup_keys = nodes << _CHARACTER_BITS | characters
        indices = np.searchsorted(self.keys, lookup_keys, side="right") - 1
        return np.where(self.keys[indices] == lookup_keys, indices, 0)


def pre_tokenize(
    texts: pa.Array,
    find_split: Callable[[str, str], int | None] = lambda left, right: 0,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading spaces; return the words and per-text offsets.

    ``find_split`` receives the chunks on either side of a candidate split in a long word. It
    returns the number of characters to shift the split right, or None if the right chunk has no
    valid split point.
    """
    data, byte_offsets = arrays.utf8_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[byte_offsets] = True
    cuts = np.flatnonzero(is_boundary)
    n_cuts = (np.diff(cuts) - 1) // MAX_PRE_TOKEN_BYTES
    if n_cuts.any():
        inner = np.repeat(
            cuts[:-1], n_cuts
        ) + MAX_PRE_TOKEN_BYTES * arrays.concat_ranges(1, n_cuts)
        while (is_continuation_byte := data[inner] & 0xC0 == 0x80).any():
            inner -= is_continuation_byte
        edges, extra_cuts = np.union1d(cuts, inner), []
        for i in np.searchsorted(edges, inner):
            left, right = (
                str(data[a:b], "utf-8") for a, b in pairwise(edges[i - 1 : i + 2])
            )
            if (shift := find_split(left, right)) is not None:
                extra_cuts.append(edges[i] + len(right[:shift].encode()))
        cuts = np.union1d(cuts, np.array(extra_cuts, dtype=np.int64))
    words = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return words, np.searchsorted(cuts, byte_offsets)


class _SuffixMatches(NamedTuple):
    """Pieces that end at trie nodes. ``before`` is the ancestor node preceding each piece."""

    node: np.ndarray
    before: np.ndarray
    piece: np.ndarray
    tokens: np.ndarray


class Vocabulary:
    """The pieces, unigram scores and text normalisation of a SentencePiece model file.

    BPE models store merge ranks instead of log-probabilities, so their unigram scores are derived
    from the ranks using Zipf's law.
    """

    def __init__(self, model_file: str) -> None:
        model = self._model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        self.pieces: list[str] = model.id_to_piece(normal_ids)
        self.scores = np.array(model.get_score(normal_ids))
        self._merges = None
        if np.array_equal(self.scores, self.scores.round()):
            self._merges = BpeMerger(self.pieces, self.scores.tolist())
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            self.scores = np.log(frequencies / frequencies.sum())
        self._has_byte_pieces = any(map(model.is_byte, ids))
        reversed_pieces = [
            piece.replace(_SPACE_SYMBOL, " ")[::-1] for piece in self.pieces
        ]
        self._suffixes = Trie.of(pa.array(reversed_pieces))
        self._piece_at = np.full(len(self._suffixes.keys), NO_PIECE)
        self._piece_at[self._suffixes.terminals] = np.arange(len(normal_ids))
        self._neighbours = {
            pair for piece in reversed_pieces for pair in pairwise(piece[::-1])
        }
        self._characters = {piece for piece in reversed_pieces if len(piece) == 1}

    def _first_break(self, left: str, right: str) -> int | None:
        """Return the first split position in ``right`` that no token can span, or None."""
        for i, pair in enumerate(pairwise(left[-1] + right)):
            is_unknown_run = not self._has_byte_pieces and self._characters.isdisjoint(
                pair
            )
            if pair not in self._neighbours and not is_unknown_run:
                return i
        return None

    def _endings(self, trie: Trie) -> _SuffixMatches:
        """Find every piece that is a suffix of a trie prefix, sorted by node, then longest first.

        An out-of-vocabulary character counts as one token per byte. If the model has no byte
        fallback, each run of unknown characters counts as a single token instead.
        """
        parents, characters = np.divmod(trie.keys, 1 << _CHARACTER_BITS)
        suffix = self._suffixes.children(np.zeros_like(parents), characters)
        is_known = self._piece_at[suffix] != NO_PIECE
        utf8_size = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], characters, side="right"
        )
        unk_tokens = (
            utf8_size if self._has_byte_pieces else is_known[parents] | (parents == 0)
        )
        node = np.arange(1, len(parents))
        prev = parents[1:]
        suffix = suffix[1:]
        matches = [
            (node, prev, self._piece_at[suffix], np.where(is_known, 1, unk_tokens)[1:])
        ]
        while (is_active := (suffix > 0) & (prev > 0)).any():
            node, prev = node[is_active], prev[is_active]
            suffix = self._suffixes.children(suffix[is_active], characters[prev])
            prev = parents[prev]
            piece = self._piece_at[suffix]
            matched = np.flatnonzero(piece != NO_PIECE)
            matches.append(
                (node[matched], prev[matched], piece[matched], np.ones_like(matched))
            )
        columns = [np.concatenate(column) for column in zip(*reversed(matches))]
        order = np.argsort(columns[0], kind="stable")
        return _SuffixMatches(*(column[order] for column in columns))

    def forward(self, trie: Trie) -> dict[str, np.ndarray]:
        """Compute the ``count_tokens`` outputs for every node's prefix, one level at a time."""
        matches = self._endings(trie)
        n_nodes = len(trie.keys)
        scores = np.append(self.scores, self.scores.min() - UNKNOWN_PENALTY)
        offsets = arrays.bounds_of(np.bincount(matches.node, minlength=n_nodes))
        best_score, log_prob = np.zeros((2, n_nodes))
        counts, bpe_counts = np.zeros((2, n_nodes), dtype=np.int64)
        last_bpe_piece = np.full(n_nodes, NO_PIECE)
        for first, end in pairwise(trie.levels):
            node, prev, piece, tokens = (
                field[offsets[first] : offsets[end]] for field in matches
            )
            starts = offsets[first:end] - offsets[first]
            path_scores = best_score[prev] + scores[piece]
            best_score[first:end] = np.maximum.reduceat(path_scores, starts)
            log_prob[first:end] = np.logaddexp.reduceat(
                log_prob[prev] + scores[piece], starts
            )
            selected = _find_next_true(path_scores == best_score[node], starts)
            counts[first:end] = counts[prev[selected]] + tokens[selected]
            if self._merges:
                selected = _find_next_true(
                    self._merges.allows(last_bpe_piece[prev], piece), starts
                )
                last_bpe_piece[first:end] = piece[selected]
                bpe_counts[first:end] = bpe_counts[prev[selected]] + tokens[selected]
        encoder_counts = bpe_counts if self._merges else counts
        return {
            "n_tokens": encoder_counts,
            "n_unigram_tokens": counts,
            "log_likelihood": log_prob,
        }

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``count_tokens`` outputs for a batch of texts."""
        normalised = pa.array(
            self._model.normalize(texts.fill_null("").to_pylist()), pa.string()
        )
        with_spaces = pc.replace_substring(normalised, _SPACE_SYMBOL, " ")
        words, offsets = pre_tokenize(with_spaces, self._first_break)
        encoded = words.dictionary_encode()
        trie = Trie.of(encoded.dictionary)
        rows = arrays.get_group_indices(offsets)
        nodes = trie.terminals[encoded.indices.to_numpy()]
        sums = {
            name: np.bincount(rows, values[nodes], minlength=len(texts)).astype(
                values.dtype
            )
            for name, values in self.forward(trie).items()
        }
        return pa.record_batch(sums).to_struct_array()


def _find_next_true(mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first true value at or after each start index."""
    true_indices = np.flatnonzero(mask)
    return true_indices[np.searchsorted(true_indices, starts)]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token counts for each full text, excluding BOS and EOS tokens.

    ``n_unigram_tokens`` is the length of the most likely segmentation, with ties broken by the
    longer last piece. ``log_likelihood`` marginalises over all segmentations. ``n_tokens`` matches
    the model's encoder: it equals ``n_unigram_tokens`` for a unigram model, and for a BPE model it
    is the length of the only segmentation that the merge rules allow.

    Null and empty texts get zeros. Tokens never span the start of a word, and a run without spaces
    is counted as one word regardless of length. Rows are processed independently, with no shuffle.
    Null ids, duplicate rows and existing columns are preserved, except that columns with the same
    names as the outputs are replaced.
    """
    schema = "n_tokens bigint, n_unigram_tokens bigint, log_likelihood double"
    count_udf = arrays.make_text_udf(vocabulary.count, schema, TEXT_BYTES_PER_TRIE)
    return with_struct_fields(docs, count_udf("text"))
