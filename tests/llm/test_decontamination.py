"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import random

import pytest

from storecast.llm import queries
from storecast.llm.decontamination import find_benchmark_overlap
from storecast.operators.frames import literal_table
from tests.compare import assert_matches_sql
from tests.llm.corpus import rows_by_doc_id, documents, random_words, split_words

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def items(spark, rows):
    return literal_table(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("width", [1, 3, 4, 5])
def test_overlap_matches_brute_force_ngram_search(spark, width):
    rng = random.Random(1)

    def make_text(count):
        words = rng.choices(["a", "A", "ab", "b", "é", "É", "7", "b𝄞"], k=count)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "-\0"]) for word in words
        )

    benchmark = [(n, make_text(rng.randint(2, 8))) for n in range(25)] + [
        (30, None),
        (31, "?!"),
    ]
    texts = [make_text(rng.randrange(25)) for _ in range(200)]
    docs_df = documents(spark, texts)
    benchmark_df = items(spark, benchmark + benchmark[:3])
    rows = rows_by_doc_id(find_benchmark_overlap(docs_df, benchmark_df, width))
    for doc_id, words in enumerate(split_words(text, WORD_PATTERN) for text in texts):
        hit_positions, hit_ids = set(), set()
        for item_id, item in benchmark:
            item = split_words(item, WORD_PATTERN)
            starts = range(max(len(item) - width + 1, 1))
            for ngram in filter(None, (item[i : i + width] for i in starts)):
                for i in range(len(words)):
                    if words[i : i + len(ngram)] == ngram:
                        hit_positions.update(range(i, i + len(ngram)))
                        hit_ids.add(str(item_id))
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row.hit_items) == (
            len(words),
            len(hit_positions),
            sorted(hit_ids),
        )
        matched_text = " ".join(
            texts[doc_id][span.start : span.end] for span in row.hit_spans
        )
        assert split_words(matched_text, WORD_PATTERN) == [
            words[i] for i in sorted(hit_positions)
        ]
    assert 20 < sum(row.contaminated for row in rows.values()) < 190 or width == 1


def test_10mb_benchmark_uses_single_scan_without_materializing_text(spark, capsys):
    rng = random.Random(2)
    word_pool = random_words(rng, 50_000)
    questions = [rng.choices(word_pool, k=60) for _ in range(31_000)]
    benchmark_df = items(
        spark, [(n, " ".join(words)) for n, words in enumerate(questions)]
    )
    excerpts = [questions[600 * i][i : i + 10 - i % 2] for i in range(51)]
    docs_df = documents(
        spark, [f"As 1 put it: {' '.join(words)} 2" for words in excerpts]
    )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_benchmark_overlap(docs_df, benchmark_df, max_benchmark_bytes=10**7)

    overlap_df = find_benchmark_overlap(docs_df, benchmark_df)
    overlap_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "ExistingRDD" not in plan
    for doc_id, row in rows_by_doc_id(overlap_df).items():
        assert (row.n_hit, row.hit_items) == (
            (0, []) if doc_id % 2 else (10, [str(600 * doc_id)])
        )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = literal_table(
        spark,
        [(1, "How far is Zürich?", "Nine leagues"), (None, "nameless item", None)],
        "item_id bigint, question string, answer string",
    )
    texts = [
        "𝄞é — HOW far,\nis  Zürich? Well: nine leagues.",
        "canine leagues",
        "Nameless item",
    ]
    docs_df = documents(spark, texts)
    rows = rows_by_doc_id(
        find_benchmark_overlap(
            docs_df, benchmark_df, benchmark_columns=["question", "answer"]
        )
    )
    spans = [texts[0][span.start : span.end] for span in rows[0].hit_spans]
    assert spans == ["HOW far,\nis  Zürich", "nine leagues"]
    assert [(rows[n].n_hit, rows[n].hit_items) for n in range(3)] == [
        (6, ["1"]),
        (0, []),
        (2, []),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    row = find_benchmark_overlap(
        documents(spark, ["some words"]), items(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_benchmark_overlap_matches_reference_sql(spark, supplied_dir):
    result_df = queries.benchmark_overlap(spark, supplied_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, supplied_dir)
    assert result_df.where("contaminated").count()
