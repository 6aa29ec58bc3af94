"""Filter a corpus down to the text segments that can be part of a repeated passage.

The min-hashes of all compact windows are shuffled once to find those that occur in multiple
documents. Only *regions* where such windows overlap for enough hash functions are kept, and their
shingles are counted. A *suspect* is a segment with enough shingles seen in earlier documents, and a
*source* is one with enough shingles found in any other document. A line or phrase shared by
millions of documents is neither, so it is never compared.

A segment is stored as one 32-bit token per shingle. Tokens that can match are odd.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    when,
    xxhash64,
)

from storecast.llm import arrays
from storecast.llm.frames import settle
from storecast.llm.passage_matching import (
    flag_candidate_passages,
    find_dense_spans,
    count_occurrences,
)
from storecast.llm.passage_settings import PassageSettings

_MIN_HASHES_SCHEMA = "route long, doc_id long, is_salted boolean"
_REGIONS_SCHEMA = "doc_id long, text_hash long, spans array<long>, tokens array<long>"
_SEGMENTS_SCHEMA = (
    "doc_id long, text_hash long, offset long, is_source boolean, tokens binary"
)

Batches = Iterable[pa.RecordBatch]


class SuspectPart(NamedTuple):
    """A slice of a suspect, with the similarity a source must reach for a passage to be cut."""

    offset: int
    tokens: np.ndarray
    threshold: float

    def reach(self, is_matched: np.ndarray, settings: PassageSettings) -> np.ndarray:
        """Flag an upper bound on the tokens that a source with the matched tokens could cut."""
        # Even an insertion invalidates this many of the source's shingles.
        gap_penalty = settings.shingle_words - 1
        return flag_candidate_passages(
            self.tokens, is_matched, settings.length, self.threshold, gap_penalty
        )

    def left_open(
        self, is_cut: np.ndarray, settings: PassageSettings
    ) -> list[SuspectPart]:
        """Return the parts that can contain an uncut near-duplicate or a partly cut exact one."""
        is_seen, length, spans = self.tokens % 2 == 1, settings.length, []
        is_remaining = is_seen & ~is_cut
        if is_remaining.all():
            return [self]
        if np.count_nonzero(is_remaining) >= settings.fewest:
            candidate_runs = arrays.find_true_runs(self.reach(is_remaining, settings))
            spans += [(*span, self.threshold) for span in zip(*candidate_runs)]
        if is_remaining.any() and is_cut.any():
            is_near = (
                np.convolve(is_remaining, np.ones(2 * length - 1))[length - 1 :][
                    : len(is_seen)
                ]
                > 0
            )
            for start, end in zip(*arrays.find_true_runs(is_seen & is_near)):
                if end - start >= length and is_cut[start:end].any():
                    spans.append((start, end, 1.0))
        return [
            SuspectPart(self.offset + start, self.tokens[start:end], threshold)
            for start, end, threshold in spans
        ]


def _compute_min_hashes(
    settings: PassageSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each min-hash once per batch, plus id-salted copies if several documents share it."""
    for batch in arrays.split_batches(batches, 8 * arrays.SLICE_BYTES):
        keys, doc_ids = [], []
        for chunk in arrays.split_batches([batch]):
            shingles = arrays.Words.of(chunk["text"]).shingles(settings.shingle_words)
            for chunk_keys, counts in settings.signatures.keys(*shingles):
                keys.append(chunk_keys)
                doc_ids.append(chunk["doc_id"].to_numpy().repeat(counts))
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys = keys[order]
        doc_ids = np.concatenate(doc_ids)[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        is_shared = np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
            doc_ids, group_starts
        )
        shared_idx = np.flatnonzero(
            is_shared.repeat(np.diff(group_starts, append=len(keys)))
        )
        for indices, shuffle_keys, is_salted in (
            (group_starts, keys, False),
            (shared_idx, keys ^ doc_ids, True),
        ):
            columns = [
                shuffle_keys[indices],
                doc_ids[indices],
                np.full(len(indices), is_salted),
            ]
            yield pa.record_batch(columns, ["route", "doc_id", "is_salted"])


def _find_shared_min_hashes(
    texts_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the min-hashes that each document shares with another document.

    A hot key sends only one unsalted row per batch to its partition, which limits skew.
    """
    hashes_df = texts_df.mapInArrow(
        partial(_compute_min_hashes, settings), _MIN_HASHES_SCHEMA
    )
    counted_df = hashes_df.withColumn(
        "holders", count("*").over(Window.partitionBy("route"))
    )
    shared_df = counted_df.where("is_salted OR holders > 1")
    keys_df = shared_df.selectExpr(
        "doc_id", "if(is_salted, route ^ doc_id, route) AS key"
    )
    grouped_by_doc = keys_df.repartition("doc_id").groupBy("doc_id")
    return settle(grouped_by_doc.agg(collect_list("key").alias("keys")))


def _find_candidate_regions(
    settings: PassageSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each text's spans and tokens around subsequences with enough shared min-hashes."""
    hasher = settings.signatures
    padding = settings.length - settings.run
    for batch in arrays.split_batches(batches):
        tokens, bounds = arrays.Words.of(batch["text"]).shingles(settings.shingle_words)
        windows, window_bounds = hasher.windows(tokens, bounds)
        is_shared = (
            count_occurrences(windows["key"], batch["keys"].flatten().to_numpy()) > 0
        )
        window_text_idx = arrays.get_group_indices(window_bounds)[is_shared]
        text_idx, starts, ends = hasher.agreeing(
            windows[is_shared], window_text_idx, settings.min_votes
        ).T

        # Leave a one-position gap after each text so that spans of adjacent texts do not merge.
        spaced_bounds = bounds + np.arange(len(bounds))
        spans = arrays.merge_intervals(
            spaced_bounds[text_idx] + np.maximum(starts - padding, 0),
            np.minimum(
                spaced_bounds[text_idx] + ends + padding,
                spaced_bounds[text_idx + 1] - 1,
            ),
        )
        span_bounds = spans[:, 0].searchsorted(spaced_bounds)
        sizes = spans[:, 1] - spans[:, 0]
        text_idx = arrays.get_group_indices(span_bounds)
        region_tokens = tokens[
            arrays.concat_ranges(spans[:, 0] - text_idx, sizes)
        ].view(np.int64)
        list_columns = {
            "spans": (
                2 * span_bounds,
                (spans - spaced_bounds[text_idx, np.newaxis]).ravel(),
            ),
            "tokens": (arrays.bounds_of(sizes)[span_bounds], region_tokens),
        }
        result = batch.select(["doc_id", "text_hash"])
        for name, (offsets, values) in list_columns.items():
            result = result.append_column(
                name, pa.ListArray.from_arrays(np.int32(offsets), values)
            )
        yield result.filter(np.diff(span_bounds) > 0)


def _extract_segments(
    record: pa.StructScalar, settings: PassageSettings
) -> Iterator[tuple]:
    """Yield one text's suspect and source segments, each with its offset in the text."""
    spans, tokens, private_tokens, first_seen_tokens = (
        record[name].values.to_numpy()
        for name in ("spans", "tokens", "private", "firsts")
    )
    is_shared = count_occurrences(tokens, private_tokens) == 0
    if np.count_nonzero(is_shared) < settings.fewest:
        return
    is_seen = is_shared & (count_occurrences(tokens, first_seen_tokens) == 0)
    # A private shingle (unique to this document) penalizes a source only on its first occurrence.
    is_unpenalized = np.ones(len(tokens), dtype=bool)
    is_unpenalized[
        np.flatnonzero(~is_shared)[np.unique(tokens[~is_shared], True)[1]]
    ] = False
    even_tokens = tokens.astype(np.uint32) << 1
    threshold = settings.threshold
    ids = record["doc_id"].as_py(), record["text_hash"].as_py()
    region_bounds = arrays.bounds_of(spans[1::2] - spans[::2]).tolist()
    for low, high, offset in zip(region_bounds, region_bounds[1:], spans[::2].tolist()):
        source_spans = low + find_dense_spans(
            is_unpenalized[low:high], settings.fewest, threshold, high
        )
        for start, end in source_spans:
            # Private shingles never match, so renumbering them lets more sources be deduplicated.
            source_tokens = even_tokens[start:end] + 1
            is_private = ~is_shared[start:end]
            _, first_indices, inverse = np.unique(source_tokens[is_private], True, True)
            source_tokens[is_private] = 2 * first_indices[inverse]
            yield *ids, offset + start - low, True, source_tokens.tobytes()
        max_gap = (settings.length - 1) // 2
        for start, end in low + find_dense_spans(
            is_seen[low:high], settings.length, threshold, max_gap
        ):
            dense_part = SuspectPart(
                offset + start - low,
                even_tokens[start:end] + is_seen[start:end],
                threshold,
            )
            for suspect in dense_part.left_open(
                np.zeros(end - start, dtype=bool), settings
            ):
                yield *ids, suspect.offset, False, suspect.tokens.tobytes()


def _build_segment_batches(
    settings: PassageSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    column_names = ["doc_id", "text_hash", "offset", "is_source", "tokens"]
    for batch in batches:
        records = batch.to_struct_array()
        if rows := [
            row for record in records for row in _extract_segments(record, settings)
        ]:
            yield pa.record_batch(list(map(pa.array, zip(*rows))), column_names)


def find_candidate_segments(
    texts_df: DataFrame, distinct_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the suspect and source segments of ``distinct_df``, the deduplicated ``texts_df``.

    Each row has its ``doc_id``, ``text_hash``, ``offset`` in the text and ``tokens``. Segments with
    the same tokens and role share a ``variant``.
    """
    candidates_df = texts_df.join(
        _find_shared_min_hashes(distinct_df, settings).hint("shuffle_hash"), "doc_id"
    )
    regions_df = settle(
        candidates_df.mapInArrow(
            partial(_find_candidate_regions, settings), _REGIONS_SCHEMA
        )
    )
    shingles_df = regions_df.select("doc_id", explode("tokens").alias("token"))
    # Join each shingle back to its first document only. The others can infer it was seen earlier.
    first_seen = shingles_df.groupBy("token").agg(
        F.min("doc_id").alias("doc_id"),
        (F.min("doc_id") == F.max("doc_id")).alias("alone"),
    )
    first_seen = first_seen.repartition("doc_id").groupBy("doc_id")
    first_seen = first_seen.agg(
        collect_list(when(col("alone"), col("token"))).alias("private"),
        collect_list(when(~col("alone"), col("token"))).alias("firsts"),
    )
    empty_array = array().cast("array<long>")
    annotated_df = regions_df.join(first_seen, "doc_id", "left")
    annotated_df = annotated_df.withColumns(
        {name: coalesce(name, empty_array) for name in ("private", "firsts")}
    )
    segments_df = annotated_df.mapInArrow(
        partial(_build_segment_batches, settings), _SEGMENTS_SCHEMA
    )
    return settle(segments_df.withColumn("variant", xxhash64("tokens", "is_source")))
