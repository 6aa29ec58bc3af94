"""Batch BM25 ranking of all documents for many search items, without an inverted index.

The terms of all items are compiled into one Aho-Corasick automaton, each padded with a space on
both sides so that only whole terms match. Tasks run it over their texts and count the matches. The
first scan aggregates corpus statistics. The second scores every document against the items that
share its terms and keeps the top k per item. Texts and postings are never shuffled or stored; only
per-term counts and each task's top k are.

Scores are integers, so neither scores nor ties depend on summation order.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)

from storecast.llm import arrays
from storecast.llm.frames import select_texts_with_id
from storecast.runtime import checkpoint

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALISED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# Approximate number of scores and per-term contributions a task holds in memory at a time.
_CELLS_AT_ONCE = 2**20

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SearchSettings:
    """The number of results per item, and BM25's k1 (in tenths) and b (in percent).

    ``block_bytes`` limits the size of the terms in one broadcast. The automaton needs up to fifty
    times as much memory. Larger item sets are searched in several blocks, with the same result.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    block_bytes: int = 8 * 1024**2

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1 not negative, and b from 0 to 100 percent"
            )


@dataclass(frozen=True)
class _TermCounts:
    """Text ``lengths`` in terms, and (text, term, count) rows sorted by text."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


class TermAutomaton:
    """An Aho-Corasick automaton over item terms, with a mapping from each term to its items."""

    def __init__(self, terms: pa.Table) -> None:
        """Build the automaton from a table of distinct (``item_id``, ``term``) pairs."""
        encoded_items = (
            terms["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        encoded_terms = terms["term"].combine_chunks().dictionary_encode()
        term_ids = encoded_terms.indices.to_numpy()
        self.item_ids = encoded_items.dictionary
        self.size = len(encoded_terms.dictionary)
        self.items = encoded_items.indices.to_numpy()[np.argsort(term_ids)]
        self.item_bounds = arrays.bounds_of(np.bincount(term_ids))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(encoded_terms.dictionary.to_pylist()):
            # Decode as Latin-1 to get one symbol per UTF-8 byte.
            self._automaton.add_word(f" {term} ".encode().decode("latin-1"), term_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> _TermCounts:
        """Count occurrences of the item terms in each text, in a single pass over all texts."""
        data, bounds = arrays.utf8_bytes(texts)
        padded = np.insert(data, bounds, _SPACE).tobytes().translate(_NORMALISED)
        separators = bounds + np.arange(len(bounds))
        is_space = np.frombuffer(padded, np.uint8) == _SPACE
        lengths = np.diff(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]).searchsorted(separators)
        )

        matches = chain.from_iterable(self._automaton.iter(padded.decode("latin-1")))
        match_ends, term_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        text_indices = arrays.get_group_indices(
            match_ends.searchsorted(separators, side="right")
        )
        pair_keys, counts = np.unique(
            text_indices * self.size + term_ids, return_counts=True
        )
        return _TermCounts(lengths, *np.divmod(pair_keys, self.size), counts)


@dataclass(frozen=True)
class _CorpusStats:
    """The number of documents with terms, the total term count, and each item term's IDF weight."""

    documents: int
    terms: int
    weights: np.ndarray


def _count_doc_frequencies(
    shared: Broadcast[TermAutomaton], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, plus two slots for its document and term totals."""
    automaton = shared.value
    totals = np.zeros(automaton.size + 2, dtype=np.int64)
    for batch in arrays.split_batches(batches):
        term_counts = automaton.scan(batch["text"])
        np.add.at(totals, term_counts.term, 1)
        totals[-2:] += np.count_nonzero(term_counts.lengths), term_counts.lengths.sum()
    yield pa.record_batch({"slot": np.flatnonzero(totals), "count": totals[totals > 0]})


def _compute_corpus_stats(
    texts: DataFrame, shared: Broadcast[TermAutomaton], size: int
) -> _CorpusStats:
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_doc_frequencies, shared), "slot bigint, count bigint"
    )
    slots, counts = partial_counts.groupBy("slot").agg(F.sum("count")).toArrow().columns
    totals = np.zeros(size + 2, dtype=np.int64)
    totals[slots.to_numpy()] = counts.to_numpy()
    num_docs, num_terms = totals[-2:].tolist()
    idf_weights = np.floor(1000 * np.log((2 * num_docs + 2) / (2 * totals[:-2] + 1)))
    return _CorpusStats(num_docs, num_terms, idf_weights.astype(np.int64))


def _compute_term_scores(
    counts: _TermCounts, corpus: _CorpusStats, settings: SearchSettings
) -> np.ndarray:
    """Return each (text, term) pair's BM25 contribution for any item that contains the term."""
    # Use Python integers: a long text in a very large corpus would overflow int64 here.
    scaled_lengths = counts.lengths.astype(object) * (
        settings.b_percent * corpus.documents
    )
    norms = (
        100
        - settings.b_percent
        + (scaled_lengths // max(corpus.terms, 1)).astype(np.int64)
    )
    saturated_tf = (
        10**9
        * counts.count
        // (1000 * counts.count + settings.k1_tenths * norms[counts.text])
    )
    return corpus.weights[counts.term] * saturated_tf


class _TopKAccumulator:
    """A task's running top-k documents per item, stored as (item, score, doc_id) rows."""

    def __init__(self, num_items: int, top: int) -> None:
        self.rows = np.empty((0, 3), dtype=np.int64)
        self._top = top
        self._least = np.ones(num_items, dtype=np.int64)

    def admit(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a document-by-item score matrix. Per-item thresholds prune most scores up front."""
        docs, items = np.nonzero(scores >= self._least)
        if not len(docs):
            return
        needs_rerank = np.isin(self.rows[:, 0], items)
        candidates = np.column_stack([items, scores[docs, items], doc_ids[docs]])
        rows = np.concatenate([self.rows[needs_rerank], candidates])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        ranks = np.arange(len(rows)) - rows[:, 0].searchsorted(rows[:, 0]) + 1
        self._least[rows[ranks == self._top, 0]] = rows[ranks == self._top, 1]
        self.rows = np.concatenate([self.rows[~needs_rerank], rows[ranks <= self._top]])


def _search_partition(
    shared: Broadcast[TermAutomaton],
    corpus: _CorpusStats,
    settings: SearchSettings,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    automaton = shared.value
    num_items = len(automaton.item_ids)
    items_per_term = np.diff(automaton.item_bounds)
    top_k = _TopKAccumulator(num_items, settings.top)
    for batch in arrays.split_batches(batches):
        counts = automaton.scan(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        term_scores = _compute_term_scores(counts, corpus, settings)
        fanout = items_per_term[counts.term]
        bounds = counts.text.searchsorted(np.arange(len(batch) + 1))
        for docs in arrays.slice_by_size(
            arrays.group_sums(fanout, bounds) + num_items, _CELLS_AT_ONCE
        ):
            span = slice(bounds[docs.start], bounds[docs.stop])
            item_positions = arrays.concat_ranges(
                automaton.item_bounds[counts.term[span]], fanout[span]
            )
            row_offsets = np.repeat(
                (counts.text[span] - docs.start) * num_items, fanout[span]
            )
            scores = np.zeros((docs.stop - docs.start, num_items), dtype=np.int64)
            np.add.at(
                scores.ravel(),
                row_offsets + automaton.items[item_positions],
                term_scores[span].repeat(fanout[span]),
            )
            top_k.admit(doc_ids[docs], scores)
    items, scores, doc_ids = top_k.rows.T
    item_ids = automaton.item_ids.take(items)
    yield pa.record_batch({"item_id": item_ids, "doc_id": doc_ids, "score": scores})


def extract_item_terms(items: DataFrame) -> DataFrame:
    """Tokenize the items' texts into distinct (``item_id``, ``term``) rows."""
    lowered = translate(
        make_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = explode(regexp_extract_all(lowered, lit(_TERM), 0))
    return items.select("item_id", terms.alias("term")).distinct()


def _split_into_blocks(terms: DataFrame, limit: int) -> list[DataFrame]:
    """Hash-partition terms by item into blocks that fit ``limit``, excluding their largest item."""
    sizes = terms.groupBy("item_id").agg(F.sum(octet_length("term") + 2).alias("bytes"))

    def block_id(num_blocks: int) -> Column:
        return pmod(xxhash64("item_id"), lit(num_blocks))

    num_blocks = 1
    while True:
        block_sizes = dict(
            sizes.groupBy(block_id(num_blocks))
            .agg(F.sum("bytes") - F.max("bytes"))
            .collect()
        )
        if (max_size := max(block_sizes.values(), default=0)) <= limit:
            return [
                terms.where(block_id(num_blocks) == block)
                for block in sorted(block_sizes)
            ]
        num_blocks = -(-num_blocks * max_size // limit)


def _search_block(
    texts: DataFrame, terms: DataFrame, settings: SearchSettings
) -> DataFrame:
    automaton = TermAutomaton(terms.toArrow())
    automaton_bc = texts.sparkSession.sparkContext.broadcast(automaton)
    corpus = _compute_corpus_stats(texts, automaton_bc, automaton.size)
    schema = _empty_results(terms).drop("rank").schema.toNullable()
    candidates = texts.mapInArrow(
        partial(_search_partition, automaton_bc, corpus, settings), schema
    )
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    ranked = checkpoint(
        candidates.withColumn("rank", rank).where(col("rank") <= settings.top)
    )
    # The broadcast is unused after the checkpoint. Release it so executors hold one block at a time.
    automaton_bc.unpersist()
    return ranked


def _empty_results(terms: DataFrame) -> DataFrame:
    return terms.limit(0).selectExpr(
        "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
    )


def search(
    docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each item's top documents as (``item_id``, ``rank``, ``doc_id``, ``score``) rows.

    ASCII letters are lower-cased, and an item's terms are deduplicated. A score is about 10**9
    times the BM25 score with Lucene's IDF weights. Only positive scores are returned, and ties go
    to the smaller ``doc_id``. The ranking is exact: every document is scored without truncation.

    Null and empty texts in either table have no terms, and such documents are excluded from corpus
    statistics. An empty table yields no rows. Documents with a null id are ignored, and rows with a
    duplicate id are scored as separate documents. Rows that share an ``item_id``, including null,
    form one item with the union of their terms. No other columns are read.
    """
    texts = select_texts_with_id(docs).withColumn("text", make_valid_utf8("text"))
    terms = checkpoint(extract_item_terms(items))
    hits = (
        _search_block(texts, block, settings)
        for block in _split_into_blocks(terms, settings.block_bytes)
    )
    return reduce(DataFrame.unionByName, hits, _empty_results(terms))
