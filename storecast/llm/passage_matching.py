"""Verify which passages of a token sequence match part of another by Jaccard similarity."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from storecast.llm import arrays

# Floating-point tolerance, so that rounding does not decide ties at the threshold.
_EPSILON = 1e-6


def _all_distinct(values: np.ndarray) -> bool:
    values = np.sort(values)
    return bool((values[1:] != values[:-1]).all())


def min_shared_tokens(length: int, threshold: float) -> int:
    """Return the minimum number of tokens, out of ``length``, that a similar passage must share."""
    return math.ceil(threshold * length - _EPSILON)


def find_dense_spans(
    flags: np.ndarray, min_length: int, min_density: float, max_gap: int
) -> np.ndarray:
    """Return merged (start, end) spans of at least ``min_length`` with ``min_density`` flagged.

    A span starts and ends on a flagged position and has at most ``max_gap`` unflagged ones in a row.
    """
    (flagged,), spans = flags.nonzero(), []
    (breaks,) = (flagged[1:] - flagged[:-1] > max_gap + 1).nonzero()
    for start, end in pairwise([0, *(breaks + 1).tolist(), len(flagged)]):
        positions = flagged[start:end]
        if (
            not len(positions)
            or (extent := positions[-1] + 1 - positions[0]) < min_length
        ):
            continue
        if len(positions) + _EPSILON >= min_density * extent:
            spans.append((positions[0], positions[-1] + 1))
            continue
        surplus = np.arange(len(positions)) - min_density * positions
        suffix_max = (
            np.maximum.accumulate(surplus[::-1])[::-1] + 1 - min_density + _EPSILON
        )
        ends = positions[np.searchsorted(-suffix_max, -surplus, side="right") - 1] + 1
        is_long = ends - positions >= min_length
        spans += arrays.merge_intervals(positions[is_long], ends[is_long]).tolist()
    return np.array(spans, dtype=np.int64).reshape(-1, 2)


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    is_repeat = values[order[1:]] == values[order[:-1]]
    previous = np.full(len(values), -1)
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def count_occurrences(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Count how many times each value occurs in ``reference``."""
    reference = np.sort(reference)
    return reference.searchsorted(values, side="right") - reference.searchsorted(values)


def _max_left_extensions(previous: np.ndarray, min_length: int) -> np.ndarray:
    """Return the leftmost index each start can extend to without changing the span's value set.

    Applies to spans of at least ``min_length`` values.
    """
    starts = np.arange(len(previous))
    starts[previous[(previous >= 0) & (starts - previous <= min_length)] + 1] = 0
    return np.maximum.accumulate(starts)


class _SourceIndex:
    """Index over a source token sequence for finding matches of at least ``min_tokens`` tokens."""

    def __init__(self, tokens: np.ndarray, min_tokens: int) -> None:
        self.tokens = tokens
        self.fewest = min_tokens
        self.previous = _find_previous_occurrences(tokens)
        self.heads = _max_left_extensions(self.previous, min_tokens)
        self.values, self.ids = np.unique(tokens, return_inverse=True)
        positions = np.arange(len(tokens))
        counted_from = np.maximum(self.previous, positions - min_tokens) + 1
        self.least_sizes = (
            np.bincount(counted_from, minlength=len(positions)).cumsum() - positions
        )

    def longest_similar(
        self,
        query_ids: np.ndarray,
        is_new: np.ndarray,
        n_leading: int,
        min_length: int,
        threshold: float,
    ) -> int:
        """Return the length of the longest matching query prefix, or 0 if below ``min_length``.

        ``query_ids`` holds indices into ``values``, with -1 for tokens not in the source. The match
        starts with one of the query's first ``n_leading`` tokens or, if parts were reordered, with
        a later one.
        """
        min_tokens = self.fewest
        best_length = min_length - 1
        query_sizes = is_new.cumsum()
        in_query, is_leading = np.zeros((2, len(self.values) + 1), dtype=bool)
        in_query[query_ids], is_leading[query_ids[:n_leading]] = True, True
        first_positions = self._places(query_ids, 0)
        reordered_starts = np.minimum.accumulate(first_positions[first_positions >= 0])
        is_start = np.zeros(len(self.ids), dtype=bool)
        is_start[self.heads[reordered_starts]] = is_start[
            self.heads[is_leading[self.ids]]
        ] = True
        is_start &= threshold * self.least_sizes <= in_query[:-1].sum() + _EPSILON
        for start in np.flatnonzero(is_start).tolist():
            if best_length == len(query_ids) or len(self.ids) - start < min_tokens:
                break
            offsets = self._places(query_ids, start)
            is_first = self.previous[start:] < start
            query_hits = (is_new & (offsets >= 0)).cumsum()
            source_sizes = is_first.cumsum()
            source_hits = (is_first & in_query[self.ids[start:]]).cumsum()
            for source_ends in (np.maximum.accumulate(offsets), offsets):
                source_ends = np.maximum(source_ends, min_tokens - 1)
                min_overlap = (
                    threshold
                    * (query_sizes + source_sizes[source_ends])
                    / (1 + threshold)
                    - _EPSILON
                )
                could_match = (
                    np.minimum(query_hits, source_hits[source_ends]) >= min_overlap
                ) & (offsets >= 0)
                for last in (
                    best_length + np.flatnonzero(could_match[best_length:])[::-1]
                ):
                    prefix_offsets = offsets[: last + 1][is_new[: last + 1]]
                    if (
                        np.count_nonzero(
                            (prefix_offsets >= 0)
                            & (prefix_offsets <= source_ends[last])
                        )
                        >= min_overlap[last]
                    ):
                        best_length = last + 1
                        break
        return best_length if best_length >= min_length else 0

    def _places(self, query_ids: np.ndarray, start: int) -> np.ndarray:
        """Return the offset from ``start`` of each token's first occurrence, or -1 if absent."""
        first_offsets = np.flatnonzero(self.previous[start:] < start)
        offset_by_id = np.full(len(self.ids) + 1, -1)
        offset_by_id[self.ids[start + first_offsets]] = first_offsets
        return offset_by_id[query_ids]


def _longest_matching_prefix(
    is_new: np.ndarray, is_shared: np.ndarray, threshold: float
) -> int:
    """Return the longest prefix length that ends on a shared token and has enough set overlap."""
    meets_threshold = (
        is_new & is_shared
    ).cumsum() + _EPSILON >= threshold * is_new.cumsum()
    return np.flatnonzero(meets_threshold & is_shared)[-1] + 1


def _flag_by_sets(
    query: np.ndarray,
    source: _SourceIndex,
    min_length: int,
    threshold: float,
    flags: np.ndarray,
) -> None:
    """Flag similar passages in place, for texts whose tokens may be repeated or reordered."""
    source_counts = count_occurrences(query, source.tokens)
    previous = _find_previous_occurrences(query)
    is_shared = source_counts > 0
    leftmost_starts = _max_left_extensions(previous, min_length)
    query_ids = np.where(is_shared, source.values.searchsorted(query), -1)
    # Skip starts preceded by the same token in both texts, as the passage can start there instead.
    bigram_counts = count_occurrences(
        arrays.rolling_hashes(query, 2), arrays.rolling_hashes(source.tokens, 2)
    )
    (positions,) = is_shared.nonzero()
    for start in np.unique(
        positions[
            positions.searchsorted(
                leftmost_starts[source_counts > np.append(0, bigram_counts)]
            )
        ]
    ).tolist():
        if len(query) - start < min_length or flags[start:].all():
            break
        min_prefix = max(min_length, flags[start:].argmin() + 1)
        is_new = previous[start:] < start
        max_prefix = _longest_matching_prefix(is_new, is_shared[start:], threshold)
        if max_prefix >= min_prefix:
            n_leading = (
                leftmost_starts.searchsorted(leftmost_starts[start], side="right")
                - start
            )
            match_length = source.longest_similar(
                query_ids[start : start + max_prefix],
                is_new[:max_prefix],
                n_leading,
                min_prefix,
                threshold,
            )
            flags[start : start + match_length] = True


def _flag_by_counts(
    positions: np.ndarray,
    source_positions: np.ndarray,
    min_length: int,
    threshold: float,
    flags: np.ndarray,
) -> None:
    """Flag similar passages in place, for texts without repeated tokens.

    The tokens at ``positions`` occur in the source at ``source_positions``, which must be ascending.
    """
    (breaks,) = (
        (positions[1:] - positions[:-1] > 1)
        | (source_positions[1:] - source_positions[:-1] > 1)
    ).nonzero()
    run_starts = np.append(0, breaks + 1)
    # From the first to the last token of a similar passage, this drops by at most 1 - threshold.
    surplus = (1 + threshold) * np.arange(len(positions)) - threshold * (
        positions + source_positions
    )
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1] + 1 - threshold + _EPSILON
    ends = (
        positions[np.searchsorted(-suffix_max, -surplus[run_starts], side="right") - 1]
        + 1
    )
    for start, end in zip(positions[run_starts].tolist(), ends.tolist()):
        if end - start >= min_length:
            flags[start:end] = True


def similar_passages(
    tokens: np.ndarray, source: np.ndarray, min_length: int, threshold: float
) -> np.ndarray:
    """Flag the tokens of passages that are similar to some part of ``source``.

    A passage has at least ``min_length`` tokens, starts and ends with shared tokens, and never spans
    an unshared run of half that length. Its token set has a Jaccard similarity of at least
    ``threshold`` with its match, so shifts caused by insertions and deletions do not matter.
    """
    order = source.argsort()
    flags = np.zeros(len(tokens), dtype=bool)
    source_index = None
    sorted_source = source[order]
    ranks = sorted_source.searchsorted(tokens) % len(source)
    is_shared = sorted_source[ranks] == tokens
    is_repeated = sorted_source[(ranks + 1) % len(source)] == tokens
    for low, high in find_dense_spans(
        is_shared, min_length, threshold, (min_length - 1) // 2
    ).tolist():
        query = tokens[low:high]
        span_flags = flags[low:high]
        positions = np.flatnonzero(is_shared[low:high])
        source_positions = order[ranks[low + positions]]
        in_order = (
            not is_repeated[low:high].any()
            and (source_positions[1:] > source_positions[:-1]).all()
        )
        if (
            in_order
            and _all_distinct(query)
            and _all_distinct(source[source_positions[0] : source_positions[-1]])
        ):
            _flag_by_counts(
                positions, source_positions, min_length, threshold, span_flags
            )
        elif query.tobytes() in source.tobytes():
            span_flags[:] = True
        else:
            ngram_counts = count_occurrences(
                arrays.rolling_hashes(query, min_length),
                arrays.rolling_hashes(source, min_length),
            )
            for start, end in zip(*arrays.find_true_runs(ngram_counts > 0)):
                span_flags[start : end + min_length - 1] = True
            source_index = source_index or _SourceIndex(
                source, min_shared_tokens(min_length, threshold)
            )
            _flag_by_sets(query, source_index, min_length, threshold, span_flags)
    return flags


def flag_candidate_passages(
    tokens: np.ndarray,
    is_shared: np.ndarray,
    min_length: int,
    threshold: float,
    gap_penalty: int,
) -> np.ndarray:
    """Flag the passages that would match a best-case source containing all the shared tokens.

    At each gap between shared tokens, the source is assumed to have ``gap_penalty`` unshared tokens,
    capped at the gap length. If tokens repeat, those source tokens may be repeats too, so only this
    text's unshared tokens are counted.
    """
    flags = np.zeros(len(is_shared), dtype=bool)
    for low, high in find_dense_spans(
        is_shared, min_length, threshold, (min_length - 1) // 2
    ).tolist():
        if _all_distinct(tokens[low:high]):
            positions = low + np.flatnonzero(is_shared[low:high])
            source_positions = np.minimum(
                np.diff(positions, prepend=low), gap_penalty + 1
            ).cumsum()
            _flag_by_counts(positions, source_positions, min_length, threshold, flags)
            continue
        previous = low + _find_previous_occurrences(tokens[low:high])
        for start in low + arrays.find_true_runs(is_shared[low:high])[0]:
            match_length = _longest_matching_prefix(
                previous[start - low :] < start, is_shared[start:high], threshold
            )
            flags[start : start + match_length] |= match_length >= min_length
            if flags[high - 1]:
                break
    return flags


class InvertedIndex:
    """Sorted index over the values of several texts, for batch lookup of all occurrences."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        values = np.concatenate(texts)
        self._places = np.argsort(values, kind="stable")
        self._values = values[self._places]
        self._owners = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        text_ids = self._owners[self._places]
        is_repeat = (np.diff(self._values) == 0) & (np.diff(text_ids) == 0)
        repeats = np.bincount(self._places[1:][is_repeat], minlength=len(values))
        self.texts = len(texts)
        self.repeats_before = arrays.bounds_of(repeats)

    def has(self, query: np.ndarray) -> np.ndarray:
        """Return whether each query value occurs in any indexed text."""
        return self._values.take(self._values.searchsorted(query), mode="clip") == query

    def matches(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, text index and global position of each query value occurrence."""
        starts = self._values.searchsorted(query)
        counts = self._values.searchsorted(query, side="right") - starts
        positions = self._places[arrays.concat_ranges(starts, counts)]
        return np.arange(len(query)).repeat(counts), self._owners[positions], positions


def _surplus_recovers(
    surplus: np.ndarray, positions: np.ndarray, min_length: int, threshold: float
) -> np.ndarray:
    """Return whether the surplus regains each point's level over at least ``min_length`` positions."""
    suffix_max = np.append(np.maximum.accumulate(surplus[::-1])[::-1], -np.inf)
    return (
        suffix_max[positions.searchsorted(positions + min_length - 1)]
        + 1
        - threshold
        + _EPSILON
        >= surplus
    )


def promising(
    tokens: np.ndarray, index: InvertedIndex, min_length: int, threshold: float
) -> np.ndarray:
    """Flag the indexed texts that may match a passage of ``tokens``, in one vectorized pass.

    A text that has the shared tokens in order, with no repeats among or between them, is checked
    using token counts on both sides. Any other text only needs a long enough span that is dense in
    shared tokens.
    """
    values, first_positions, counts = np.unique(
        tokens, return_index=True, return_counts=True
    )
    value_ids, text_ids, source_positions = index.matches(values)
    min_tokens = min_shared_tokens(min_length, threshold)
    is_first = np.diff(value_ids * index.texts + text_ids, prepend=-1) > 0
    has_min_overlap = np.bincount(text_ids, is_first * counts[value_ids]) >= min_tokens
    order = np.flatnonzero(has_min_overlap[text_ids])
    order = order[np.argsort(source_positions[order])]
    positions = first_positions[value_ids[order]]
    text_ids = text_ids[order]
    source_positions = source_positions[order]
    # Repeats of an unshared token do not increase the size of a text's token set.
    gap_repeats = (
        index.repeats_before[source_positions[1:]]
        - index.repeats_before[source_positions[:-1] + 1]
    )
    cumulative_repeats = arrays.bounds_of(gap_repeats)[: len(source_positions)]
    is_irregular = np.full(index.texts, len(values) < len(tokens))
    is_irregular[
        text_ids[1:][
            (np.diff(text_ids) == 0) & ((np.diff(positions) <= 0) | (gap_repeats > 0))
        ]
    ] = True

    # Offset the texts far enough apart that no passage can qualify by extending into the next one.
    source_positions += text_ids * math.ceil(
        (len(tokens) + 2 * len(source_positions) + min_length) / threshold
    )
    shared_counts = np.arange(len(source_positions))
    is_dense = _surplus_recovers(
        shared_counts - threshold * (source_positions - cumulative_repeats),
        source_positions,
        min_tokens,
        threshold,
    )
    surplus = (1 + threshold) * shared_counts - threshold * (
        positions + source_positions
    )
    monotonic_positions = np.maximum.accumulate(
        positions + text_ids * (len(tokens) + min_length)
    )
    is_candidate = np.where(
        is_irregular[text_ids],
        is_dense,
        _surplus_recovers(surplus, monotonic_positions, min_length, threshold),
    )
    return np.bincount(text_ids[is_candidate], minlength=len(is_irregular)) > 0
