"""Remove passages that exactly or nearly duplicate a passage in an earlier document.

Identical texts are detected by digest. The rest are reduced to candidate segments using compact
windows (``passage_stretches``), which are matched against earlier sources (``passage_search``).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, flatten, when, xxhash64

from storecast.llm import arrays
from storecast.llm.frames import (
    select_texts_with_id,
    materialize_lookup,
    settle,
    join_doc_results,
)
from storecast.llm.passage_search import find_cuts
from storecast.llm.passage_settings import PassageSettings
from storecast.llm.passage_stretches import find_candidate_segments

# Sentinel end offset for a span that covers the entire text.
_MAX_TEXT_LENGTH = 2**31

_CLEANED_SCHEMA = (
    "text string, n_words long, n_removed_words long, "
    "removed_spans array<struct<start:int, end:int>>, source_ids array<long>"
)
_CLEANED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "source_ids": pa.list_(pa.int64()),
    }
)


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string"))


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return (``doc_id``, ``text_hash``, ``source_id``) for exact copies of an earlier document."""
    digest_cols = ["text_hash", "second_hash"]
    digests = settle(
        texts.withColumn("second_hash", xxhash64("text_hash", "text")).drop("text")
    )
    sources = digests.groupBy(digest_cols).agg(
        when(F.min("doc_id") < F.max("doc_id"), F.min("doc_id")).alias("source_id")
    )
    duplicates = digests.join(materialize_lookup(sources.dropna()), digest_cols).where(
        "source_id < doc_id"
    )
    return materialize_lookup(duplicates.drop("second_hash"))


def _find_duplicate_spans(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return ``repeats`` per document: flattened (text hash, source id, start, end) shingle spans."""
    texts = select_texts_with_id(docs).withColumn("text_hash", _text_hash())
    exact_duplicates = _find_exact_duplicates(texts)
    distinct_texts = texts.join(
        exact_duplicates, ["doc_id", "text_hash"], "left_anti"
    ).drop("text_hash")
    segments = find_candidate_segments(texts, distinct_texts, settings)
    occurrences = segments.where("not is_source").select(
        "doc_id", "text_hash", "offset", "variant"
    )
    matches = occurrences.join(find_cuts(segments, settings), "variant").where(
        "source_id < doc_id"
    )

    def select_spans(df: DataFrame, bounds_sql: str) -> DataFrame:
        return df.selectExpr(
            "doc_id", f"array(text_hash, source_id, {bounds_sql}) AS cut"
        )

    full_text_spans = select_spans(exact_duplicates, f"0, {_MAX_TEXT_LENGTH}")
    all_spans = select_spans(matches, "offset + start, offset + end").union(
        full_text_spans
    )
    return settle(
        all_spans.groupBy("doc_id").agg(flatten(collect_set("cut")).alias("repeats"))
    )


def _remove_duplicate_spans(
    settings: PassageSettings, texts: pa.Array, hashes: pa.Array, repeats: pa.Array
) -> pa.Array:
    tokenized = arrays.Words.of(texts)
    rows = [
        (text, n_words, 0, [], [])
        for text, n_words in zip(texts.to_pylist(), tokenized.counts)
    ]
    for i in pc.indices_nonzero(repeats.is_valid()).to_pylist():
        text, n_words, *_ = rows[i]
        matches = repeats[i].values.to_numpy().reshape(-1, 4)
        # Rows that share an id receive the spans of all its texts, so filter by text hash.
        _, source_ids, starts, ends = matches[matches[:, 0] == hashes[i].as_py()].T
        word_spans = arrays.merge_intervals(
            starts, np.minimum(ends + settings.shingle_words - 1, n_words)
        )
        source_ids = np.unique(source_ids).tolist()
        if len(word_spans) and n_words >= settings.min_words:
            removed_spans = tokenized.character_spans(i, word_spans)
            kept_spans = np.concatenate(
                [[0], removed_spans.ravel(), [len(text)]]
            ).reshape(-1, 2)
            cleaned = "".join(text[start:end] for start, end in kept_spans)
            rows[i] = (
                cleaned,
                n_words,
                np.diff(word_spans).sum(),
                list(map(tuple, removed_spans)),
                source_ids,
            )
    return pa.array(rows, _CLEANED_ARROW_TYPE)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Text is tokenized on ASCII whitespace with A-Z lowercased. Exact duplicates of at least
    ``min_words`` words are removed in full. Near duplicates of any earlier version are removed too,
    until the remaining text contains no such passage. If a passage has many versions, words at the
    edge of a removed span may remain even though another version would have matched them.
    Duplicates within a single document are kept.

    Adds or replaces ``n_words`` (before removal), ``n_removed_words``, ``removed_spans``
    (zero-based, half-open character ranges in the original text) and ``source_ids`` (the documents
    that passages were verified against).

    All rows and other columns are preserved. Null, empty and short texts are unchanged, as are rows
    with a null id, which are excluded from matching. Very long texts are searched in full. Rows
    that share an id are never compared with each other.
    """
    clean_udf = arrays.make_text_udf(
        partial(_remove_duplicate_spans, settings), _CLEANED_SCHEMA
    )
    duplicate_spans = _find_duplicate_spans(docs, settings)
    text_hash = _text_hash()
    return join_doc_results(
        docs,
        duplicate_spans,
        lambda result: clean_udf("text", text_hash, result["repeats"]),
    )
