"""Deduplicate blocks of lines across a corpus, such as menus, footers and licence texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct
from xxhash import xxh3_64_intdigest

from storecast.llm.arrays import split_batches, make_text_udf
from storecast.llm.frames import select_texts_with_id, settle, join_doc_results

_CLEANED_SCHEMA = "text string, n_removed_chunks bigint, n_removed_lines bigint"


def chunk_lines(lines: list[bytes], window: int = 2) -> list[tuple[int, int]]:
    """Split lines into content-defined chunks and return their half-open (start, end) ranges.

    A chunk ends at a local minimum of a rolling hash over the last ``window`` line hashes.
    Boundaries therefore depend only on nearby lines and do not move when text is added elsewhere.
    Blank lines are skipped. A chunk has at least two non-blank lines (three on average), so a
    single-line text has no chunks. A run of identical lines splits into identical two-line chunks.
    """
    non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
    if len(non_blank) < 2:
        return []
    shift, state, hashes = -(-64 // window), 0, []
    for line_no in non_blank:
        state = ((state << shift) + xxh3_64_intdigest(lines[line_no])) % 2**64
        hashes.append(state)
    boundaries = [0]
    for i in range(1, len(non_blank) - 2):
        if i > boundaries[-1] and hashes[i - 1] >= hashes[i] <= hashes[i + 1]:
            boundaries.append(i + 1)
    return [
        (non_blank[a], non_blank[b - 1] + 1)
        for a, b in pairwise([*boundaries, len(non_blank)])
    ]


def _encoded(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.large_binary()).to_pylist()


def _build_chunk_batches(
    window: int, columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fields = {
        "doc_id": pa.int64(),
        "line": pa.int32(),
        "digest": pa.int64(),
        "chunk": pa.binary(),
    }
    for batch in split_batches(batches):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), _encoded(batch["text"])):
            lines = (text or b"").split(b"\n")
            for start, end in chunk_lines(lines, window):
                chunk = b"\n".join(lines[start:end])
                rows.append((doc_id, start, xxh3_64_intdigest(chunk) >> 1, chunk))
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(fields))
        ).select(columns)


def _remove_duplicate_chunks(
    text: bytes | None, repeats: list[dict] | None
) -> tuple[bytes | None, int, int]:
    """Drop candidate chunks that exactly match the retained copy, and their trailing blank lines."""
    if not text or not repeats:
        return text, 0, 0
    lines = text.split(b"\n")
    removed_lines: set[int] = set()
    num_removed_chunks = 0
    for candidate in repeats:
        start = candidate["line"]
        expected_lines = candidate["chunk"].split(b"\n")
        end = start + len(expected_lines)
        if lines[start:end] == expected_lines:
            while end < len(lines) and not lines[end].strip():
                end += 1
            removed_lines.update(range(start, end))
            num_removed_chunks += 1
    remaining = (
        line for line_no, line in enumerate(lines) if line_no not in removed_lines
    )
    return b"\n".join(remaining), num_removed_chunks, len(removed_lines)


def _clean_texts(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    fields = {
        "text": pa.string(),
        "n_removed_chunks": pa.int64(),
        "n_removed_lines": pa.int64(),
    }
    return pa.array(
        map(_remove_duplicate_chunks, _encoded(texts), repeats.to_pylist()),
        pa.struct(fields),
    )


def remove_repeated_chunks(
    docs: DataFrame, min_copies: int = 2, window: int = 2
) -> DataFrame:
    """Deduplicate chunks of lines in ``text`` that occur ``min_copies`` or more times in the corpus.

    The first occurrence, ordered by ``doc_id`` and then line, is kept. The others are matched by
    digest and removed only if byte-identical to it. A single repeated line is not a chunk, and the
    first and last lines of a repeated block are kept if they share a chunk with other text (see
    ``chunk_lines``). Adds or replaces ``n_removed_chunks`` and ``n_removed_lines``; other columns
    are preserved.

    No rows are dropped, even if their text becomes empty. Null and empty texts are unchanged. Rows
    with a null id are unchanged and not counted. Duplicate rows count as copies and get identical
    results. Chunk counts are partially aggregated within each task before the shuffle.
    """
    texts = select_texts_with_id(docs)
    base_columns = {"doc_id": "bigint", "line": "int", "digest": "bigint"}

    def extract_chunks(columns: dict[str, str]) -> DataFrame:
        schema = ", ".join(map(" ".join, columns.items()))
        return texts.mapInArrow(
            partial(_build_chunk_batches, window, list(columns)), schema
        )

    location = struct("doc_id", "line")
    chunk_counts = (
        extract_chunks(base_columns | {"chunk": "binary"})
        .groupBy("digest", "chunk")
        .agg(count("*").alias("copies"), F.min(location).alias("first"))
    )
    repeated_chunks = settle(chunk_counts.where(col("copies") >= max(min_copies, 2)))
    candidates = (
        extract_chunks(base_columns)
        .join(repeated_chunks, "digest")
        .where(location != col("first"))
    )
    repeats = collect_set(struct("line", "chunk")).alias("repeats")
    repeats_by_doc = candidates.groupBy("doc_id").agg(repeats)
    clean_udf = make_text_udf(_clean_texts, _CLEANED_SCHEMA)
    return join_doc_results(
        docs, repeats_by_doc, lambda result: clean_udf("text", result["repeats"])
    )
