import math
import random
from collections import Counter, defaultdict

import pytest

from storecast.llm import lexical_search, queries
from storecast.llm.lexical_search import SearchSettings, search
from storecast.operators.frames import literal_table
from tests.compare import assert_matches_sql
from tests.llm.corpus import documents, random_text, split_words

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def brute_force_search(docs, items, settings):
    doc_terms = [
        (doc_id, Counter(split_words(text, TERM_PATTERN))) for doc_id, text in docs
    ]
    doc_terms = [
        (doc_id, counts)
        for doc_id, counts in doc_terms
        if counts and doc_id is not None
    ]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    n_docs = len(doc_terms)
    n_terms = sum(counts.total() for _, counts in doc_terms)

    def bm25(terms, counts):
        norm = (
            100
            - settings.b_percent
            + settings.b_percent * counts.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + settings.k1_tenths * norm)
            )
            for term in terms & counts.keys()
        )

    terms_by_item, rows = defaultdict(set), []
    for item_id, text in items:
        terms_by_item[item_id].update(split_words(text, TERM_PATTERN))
    for item_id, terms in terms_by_item.items():
        top_k = sorted((-bm25(terms, counts), doc_id) for doc_id, counts in doc_terms)[
            : settings.top
        ]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return Counter(rows)


def search_and_verify(spark, docs, items, settings=SearchSettings(), id_type="bigint"):
    """Run the search, assert that it matches brute force, and return the result rows.

    Both inputs get extra columns with conflicting names, which must not affect the result.
    """
    input_dfs = (
        literal_table(spark, rows, f"{id_field}, text string").selectExpr(
            "*", "7 score", "'x' term"
        )
        for rows, id_field in ((docs, "doc_id bigint"), (items, f"item_id {id_type}"))
    )
    rows = search(*input_dfs, settings).orderBy("item_id", "rank").collect()
    assert Counter(map(tuple, rows)) == brute_force_search(docs, items, settings)
    return rows


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(3, 12, 100, block_bytes=60),
        SearchSettings(1, 0, 0),
    ],
)
def test_rankings_match_brute_force_when_terms_are_substrings_of_each_other(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(lexical_search, "_CELLS_AT_ONCE", 500)
    rng = random.Random(1)

    def make_rows(ids, max_length):
        lengths = {n: rng.randrange(max_length) for n in ids}
        return [
            (n, "".join(rng.choices("aaAbéÉ7 -_", k=length)))
            for n, length in lengths.items()
        ]

    docs = make_rows(rng.sample(range(-500, 500), 400), 90)
    assert search_and_verify(spark, docs, make_rows(range(25), 15), settings)


def test_matches_only_whole_terms_within_one_document(spark):
    docs = [
        (1, "cat"),
        (2, "nip"),
        (3, "concat cats"),
        (4, "CAT,cat_cat"),
        (5, "catnip"),
    ]
    rows = search_and_verify(
        spark, docs, [("first", "Cat cat"), ("second", "catnip")], id_type="string"
    )
    assert [row[:3] for row in rows] == [
        ("first", 1, 4),
        ("first", 2, 1),
        ("second", 1, 5),
    ]


def test_breaks_ties_by_smallest_doc_id(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_CELLS_AT_ONCE", 100)
    docs = [(n, "same words" if n % 3 else "other") for n in reversed(range(3000))]
    rows = search_and_verify(spark, docs, [(0, "words")])
    assert [row.doc_id for row in rows] == [1, 2, 4, 5, 7, 8, 10, 11, 13, 14]


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    assert (
        search_and_verify(spark, [(n, "the") for n in range(600)], [(0, "the")]) == []
    )


def test_handles_nulls_duplicates_and_very_long_text(spark):
    long_text = f"{random_text(random.Random(2), 400_000)} needle"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, "hay"),
        (5, "hay"),
        (None, "needle"),
    ]
    items = [
        (1, None),
        (2, "needle"),
        (2, "hay"),
        (None, "hay"),
        (None, "hay"),
        (3, "absent"),
    ]
    rows = search_and_verify(spark, docs, items)
    assert [row[::2] for row in rows] == [(None, 5), (None, 5), (2, 5), (2, 5), (2, 4)]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([], [])]
)
def test_empty_input_returns_no_rows(spark, docs, items):
    assert search_and_verify(spark, docs, items) == []


def test_blocks_have_bounded_size_and_do_not_split_items(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 10) for _ in range(60)] + [random_text(rng, 900)]
    terms_df = lexical_search.extract_item_terms(
        documents(spark, texts).toDF("item_id", "text")
    )
    item_ids = []
    for block_df in lexical_search._split_into_blocks(terms_df, limit=1000):
        bytes_by_item = Counter()
        for item_id, term in block_df.collect():
            bytes_by_item[item_id] += len(term.encode()) + 2
        assert bytes_by_item.total() - max(bytes_by_item.values()) <= 1000
        item_ids += bytes_by_item
    assert sorted(item_ids) == list(range(61))


def test_benchmark_search_matches_reference_sql_on_supplied_data(spark, supplied_dir):
    result_df = queries.benchmark_search(spark, supplied_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_SEARCH_SQL, supplied_dir)
