import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm import arrays, periodic_runs, queries
from storecast.llm.periodic_runs import collapse_runs, longest_run
from tests.llm.corpus import (
    rows_by_doc_id,
    documents,
    random_words,
    random_text,
    brute_force_periodic_runs,
    remove_repeats,
)


def collect_runs(texts, min_words):
    word_hashes = arrays.mix64(np.array(sum(texts, []), dtype=np.uint64))
    bounds = arrays.bounds_of([len(text) for text in texts])
    runs = periodic_runs.find_runs(word_hashes, bounds, min_words).tolist()
    return [
        [tuple(run) for text_index, *run in runs if text_index == n]
        for n in range(len(texts))
    ]


def assert_runs_match_brute_force(texts, min_words):
    assert collect_runs(texts, min_words) == [
        brute_force_periodic_runs(t, min_words) for t in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9), min_size=8, max_size=40), st.sampled_from([1, 2, 4, 8])
)
def test_minimizers_match_sliding_window_minima(values, window):
    spans = [range(i, i + window) for i in range(len(values) - window + 1)]
    expected = {
        i for span in spans for i in span if values[i] == min(values[n] for n in span)
    }
    assert periodic_runs.find_minimizers(np.uint64(values), window).tolist() == sorted(
        expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=80), max_size=4), st.integers(1, 14)
)
def test_runs_match_brute_force_and_respect_text_boundaries(texts, min_words):
    assert_runs_match_brute_force(texts, min_words)


def generate_nested_repeats(rng, depth):
    """Generate periods made of shorter runs, with a partial last period and some noise words."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    period = generate_nested_repeats(rng, depth - 1) + rng.choices(
        range(4), k=rng.randrange(2)
    )
    return (period * 30)[: min(int(len(period) * rng.choice([1, 2, 2.5, 9, 30])), 700)]


def test_finds_nested_runs_at_every_scale():
    rng = random.Random(1)
    assert_runs_match_brute_force(
        [generate_nested_repeats(rng, depth) for depth in [2, 3, 4, 5] * 40], 12
    )


def test_run_dense_sequences_and_scale_boundaries_match_brute_force():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 900:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(2048)]
    squares = [
        list(range(boundary + offset)) * 2
        for boundary in (8, 32, 128, 512)
        for offset in (-1, 0, 1)
    ]
    truncated_squares = [square[1:] for square in squares]
    assert_runs_match_brute_force(
        [fibonacci, thue_morse, *squares, *truncated_squares], 2
    )


def test_phase_shift_in_long_run_yields_run_for_every_odd_period():
    n_pairs = 50_000
    (runs,) = collect_runs([([0, 1] * n_pairs + [0]) * 2], 12)
    midpoint = 2 * n_pairs + 1
    centered_runs = {
        (midpoint - period, 2 * period, period) for period in range(7, midpoint + 1, 2)
    }
    assert set(runs) == centered_runs | {(0, midpoint, 2), (midpoint, midpoint, 2)}


def test_collapse_runs_removes_repeats_and_preserves_whitespace(spark):
    texts = [
        " Früher:\n\n" + "tick\ttock " * 6 + "tick\nspäter. ",
        "la " * 11,
        "La la " * 6,
        None,
        "",
    ]
    rows = rows_by_doc_id(collapse_runs(documents(spark, texts)))
    expected = [" Früher:\n\ntick\ttock\nspäter. ", texts[1], "La la ", None, ""]
    assert [rows[n].text for n in range(5)] == expected
    assert (rows[0].n_words, rows[0].n_dropped_words, rows[0].runs) == (
        15,
        11,
        [(1, 13, 2)],
    )
    assert rows[3].runs == rows[4].runs == []
    ignore_case_rows = rows_by_doc_id(
        collapse_runs(documents(spark, texts), min_words=11, ignore_case=True)
    )
    assert (ignore_case_rows[1].text, ignore_case_rows[2].text) == ("la ", "La ")


def test_collapses_long_duplicated_text_to_single_copy(spark):
    text = random_text(random.Random(2), 300_000)
    row = collapse_runs(documents(spark, [f"{text}\n{text}"])).first()
    assert row.runs == [(0, 600_000, 300_000)] and row.text == text


def test_longest_run_breaks_ties_by_earliest_start(spark):
    texts = ["x " + "a b c d e " * 2 + "a b c " + "la " * 13, "no run"]
    rows = rows_by_doc_id(
        collapse_runs(documents(spark, texts)).withColumn("best", longest_run())
    )
    assert (rows[0].best, rows[1].best) == ((1, 13, 5, 2600), None)


@pytest.mark.parametrize("source", ["supplied", "built"])
def test_collapsed_runs_query_matches_brute_force(
    spark, supplied_dir, tmp_path, source
):
    rng, data_dir = random.Random(3), supplied_dir
    if source == "built":
        vocab = random_words(rng, 4)
        data_dir = str(tmp_path)
        synthetic_texts = [
            " ".join(vocab[n] for n in generate_nested_repeats(rng, 3))
            for _ in range(40)
        ]
        documents(spark, synthetic_texts).write.parquet(f"{data_dir}/documents.parquet")
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    for doc_id, row in rows_by_doc_id(queries.collapsed_runs(spark, data_dir)).items():
        words = texts.pop(doc_id).encode().split()
        assert row.runs == brute_force_periodic_runs(words)
        assert row.text.encode().split() == remove_repeats(words, row.runs)
    assert not texts
