"""Edge-case tests for every operator and stage.

Covers nulls, empty and very long texts, duplicates, conflicting column names and empty inputs.
"""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit

import corpus_pipeline
from storecast.llm import mixing, simhash
from storecast.llm.__main__ import QUERIES
from storecast.llm.decontamination import find_benchmark_overlap
from storecast.llm.line_dedup import remove_repeated_chunks
from storecast.llm.near_duplicates import find_duplicate_groups
from storecast.llm.passage_dedup import remove_repeated_passages
from storecast.llm.periodic_runs import collapse_runs
from storecast.llm.quality import train_quality
from storecast.llm.quality_rules import RuleCascade
from storecast.llm.token_counts import count_tokens
from storecast.llm.toxicity import train_toxicity
from storecast.llm.training import TrainingSettings
from storecast.operators.frames import literal_table
from tests.llm.corpus import random_text

RNG = random.Random(9)
SHORT_TEXT = f"{random_text(RNG, 30)}\n{random_text(RNG, 30)}"
LONG_TEXT = f"{random_text(RNG, 200_000)} {'la ' * 30_000}{'x' * 100_000}"
ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n ", "a"),
    (4, LONG_TEXT, "b"),
    (5, SHORT_TEXT, "b"),
    (6, SHORT_TEXT, None),
    (6, SHORT_TEXT, None),
    (7, "one id", "a"),
    (7, "two texts under it", "a"),
    (None, SHORT_TEXT, "a"),
    (None, None, None),
]
CONFLICTING_COLUMNS = (
    "fields found row hits outcome label size count pattern ticket range key_0 digest pool root "
    "score n_words n_tokens n_hit n_removed_chunks draws taken kept contaminated epoch runs"
).split() + ["dotted.name"]


def train_and_score(train_fn, docs):
    labels_df = docs.select("doc_id", (col("doc_id") % 2).alias("label"))
    return train_fn(docs, labels_df, "label", TrainingSettings(steps=3)).score(docs)


def mixed(docs):
    columns = array("source"), mixing.word_count("text")
    plan = mixing.plan_mix(
        mixing.pattern_sizes(docs, *columns), {"a": 1, None: 1}, budget=10**6
    )
    return mixing.select_documents(docs, plan, *columns)


def ruled(docs):
    return RuleCascade.plan(docs).apply(docs)


def decontaminated(docs):
    benchmark_df = literal_table(
        docs.sparkSession, [(1, SHORT_TEXT)], "item_id bigint, text string"
    )
    return find_benchmark_overlap(docs, benchmark_df)


@pytest.fixture(scope="module")
def odd(spark):
    df = literal_table(spark, ROWS, "doc_id bigint, text string, source string")
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def empty(odd, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "empty")
    odd.limit(0).write.parquet(path)
    return odd.sparkSession.read.parquet(path)


@pytest.mark.parametrize(
    ("operator", "column", "values"),
    [
        (remove_repeated_chunks, "n_removed_chunks", [0, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0]),
        (
            remove_repeated_passages,
            "n_removed_words",
            [0, 0, 0, 0, 0, 60, 60, 0, 0, 0, 0],
        ),
        (decontaminated, "n_hit", [0, 0, 0, 0, 60, 60, 60, 0, 0, 60, 0]),
        (collapse_runs, "n_dropped_words", [0, 0, 0, 29_999, 0, 0, 0, 0, 0, 0, 0]),
        (ruled, "kept", [0, 0, 0, 0, 1, 1, 1, 0, 0, 1, 0]),
        (mixed, "taken", [0, 0, 0, 0, 0, 120, 120, 4, 8, 120, 0]),
    ],
)
def test_operator_returns_expected_value_for_every_row(
    odd, empty, operator, column, values
):
    rows = operator(odd).drop("text").collect()
    assert Counter((row.doc_id, row[column]) for row in rows) == Counter(
        (row[0], value) for row, value in zip(ROWS, values, strict=True)
    )
    assert {
        row[name] for row in rows for name in (*CONFLICTING_COLUMNS[:15], "dotted.name")
    } == {"mine"}
    assert operator(empty).collect() == []


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_scores_every_row_and_treats_null_text_as_empty(odd, empty, train):
    scores = [row.score for row in train_and_score(train, odd).drop("text").collect()]
    assert len(scores) == len(ROWS) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[10] and scores[4] == scores[5] == scores[9]
    assert train_and_score(train, empty).collect() == []


def test_counts_tokens_for_every_row(odd, empty, vocabulary):
    counts = [
        row.n_tokens for row in count_tokens(odd, vocabulary).drop("text").collect()
    ]
    assert (
        counts[0] == counts[1] == counts[10] == 0 < counts[2] < counts[4] == counts[9]
    )
    assert counts[3] > 230_000 and count_tokens(empty, vocabulary).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabulary):
    """The first text intentionally contains invalid UTF-8."""
    rows = [(1, b"a\xff b"), (2, "a\N{REPLACEMENT CHARACTER} b".encode())]
    docs = literal_table(spark, rows, "doc_id bigint, text binary").selectExpr(
        "string(text)"
    )
    invalid_row, valid_row = count_tokens(docs, vocabulary).drop("text").collect()
    assert invalid_row == valid_row


def test_rows_with_same_doc_id_share_one_fingerprint(odd, empty):
    rows = simhash.with_neighbours(simhash.compute_fingerprints(odd)).collect()
    expected = {
        1: (2, 1),
        2: (2, 1),
        3: (2, 1),
        4: (0, 4),
        5: (2, 5),
        6: (2, 5),
        7: (0, 7),
    }
    assert {row.doc_id: row[-2:] for row in rows} == expected | {None: (2, 5)}
    assert simhash.with_neighbours(simhash.compute_fingerprints(empty)).collect() == []


def test_rows_with_same_doc_id_count_as_one_group_member(odd, empty):
    rows = sorted(find_duplicate_groups(odd).collect())
    assert [row.component_id for row in rows] == [1, 2, 3, 4, 5, 5, 7]
    assert [row.n_shingles for row in rows if row.doc_id != 4] == [0, 0, 0, 56, 56, 1]
    assert find_duplicate_groups(empty).collect() == []


@pytest.fixture(scope="module")
def unlabelled_dir(spark, empty, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unlabelled")
    empty.write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = literal_table(
        spark, [(1, "texts under")], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("line_dedup", [5, 6]),
        ("near_dedup", [5, 6, 7]),
        ("decontamination", [8]),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_schema(
    spark, odd, empty, unlabelled_dir, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd, unlabelled_dir)
    assert result_df.dtypes == odd.dtypes
    expected = [row for i, row in enumerate(odd.collect()) if i not in dropped]
    assert Counter(map(hash, result_df.collect())) == Counter(map(hash, expected))
    assert stage(spark, empty, unlabelled_dir).collect() == []


def test_mixing_stage_samples_only_texts_with_words(spark, odd, empty, unlabelled_dir):
    rows = (
        corpus_pipeline.mix_sources(spark, odd, unlabelled_dir).drop("text").collect()
    )
    counts = Counter(row.doc_id for row in rows)
    assert (counts[1], counts[2], counts[3], counts[6], counts[7], counts[None]) == (
        0,
        0,
        0,
        4,
        4,
        2,
    )
    assert {row.epoch for row in rows} == {0, 1}
    assert all(row.taken == row.row == "mine" for row in rows)
    assert corpus_pipeline.mix_sources(spark, empty, unlabelled_dir).collect() == []


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "only ids"])
def bare(spark, tmp_path_factory, request):
    """Write tables whose non-ID columns are all null, and return (data_dir, rows per table)."""
    data_dir = tmp_path_factory.mktemp("bare")
    for name, schema in {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string",
        "pages": "page_id bigint, url string, html string",
    }.items():
        rows = [
            (row_id, *[None] * schema.count(",")) for row_id in range(request.param)
        ]
        literal_table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize("name", QUERIES)
def test_query_preserves_row_count_on_empty_and_id_only_tables(spark, bare, name):
    """`benchmark_search` is the exception: it returns matches, and texts without terms have none."""
    data_dir, row_count = bare
    assert len(QUERIES[name](spark, data_dir).collect()) == row_count * (
        name != "benchmark_search"
    )
