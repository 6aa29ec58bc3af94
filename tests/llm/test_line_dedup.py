import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from storecast.llm import line_dedup
from storecast.llm.line_dedup import chunk_lines, remove_repeated_chunks
from tests.llm.corpus import rows_by_doc_id, documents, random_text


def chunk_and_verify(lines):
    """Return the expected chunks, asserting that `chunk_lines` finds the same boundaries.

    This reference implementation hashes every window from scratch.
    """
    nonblank_indices = [line_idx for line_idx, line in enumerate(lines) if line.strip()]
    hashes = [
        0,
        *(xxh3_64_intdigest(lines[line_idx].encode()) for line_idx in nonblank_indices),
    ]
    window_hashes = [
        (previous * 2**32 + current) % 2**64 for previous, current in pairwise(hashes)
    ]
    spans = [[]] if len(nonblank_indices) > 1 else []
    for pos, line_idx in enumerate(nonblank_indices if spans else ()):
        spans[-1].append(line_idx)
        can_split = len(spans[-1]) >= 2 and len(nonblank_indices) - pos > 2
        if can_split and window_hashes[pos] == min(window_hashes[pos - 1 : pos + 2]):
            spans.append([])
    spans = [(span[0], span[-1] + 1) for span in spans]
    assert chunk_lines([line.encode() for line in lines]) == spans
    return [tuple(lines[start:end]) for start, end in spans]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(["", " ", "a", "b", "c", "d e"]), max_size=40))
def test_chunk_boundaries_match_reference_with_ties_and_blank_lines(lines):
    assert all(
        sum(bool(line.strip()) for line in chunk) >= 2
        for chunk in chunk_and_verify(lines)
    )


def test_chunks_cover_all_lines_and_insertions_shift_only_nearby_boundaries():
    rng = random.Random(1)
    lines = [random_text(rng, 5) for _ in range(600)]
    before = chunk_and_verify(lines)
    after = chunk_and_verify(["new", *lines[:300], "new too", *lines[300:]])
    assert list(sum(before, ())) == lines and min(map(len, before)) == 2
    assert len(before) > 170 and len(set(before) - set(after)) <= 5


def test_chunk_requires_two_nonblank_lines():
    assert chunk_and_verify(["", "only", " ", ""]) == []
    assert chunk_and_verify(["", "one", "", "two", ""]) == [("one", "", "two")]


@pytest.mark.parametrize("min_copies", [2, 5])
def test_keeps_only_first_occurrence_of_repeated_chunks(spark, min_copies):
    rng = random.Random(2)
    blocks = [
        [random_text(rng, 4) for _ in range(rng.randint(1, 14))] for _ in range(25)
    ]
    docs = [sum(rng.choices(blocks, k=rng.randint(1, 4)), []) for _ in range(80)]
    docs += [docs[5]] * 40
    chunk_counts = Counter(chunk for lines in docs for chunk in chunk_and_verify(lines))
    rows = rows_by_doc_id(
        remove_repeated_chunks(documents(spark, map("\n".join, docs)), min_copies)
    )

    seen = set()
    for doc_id, lines in enumerate(docs):
        expected_lines = [] if len(lines) > 1 else lines
        for chunk in chunk_and_verify(lines):
            expected_lines += (
                chunk if chunk not in seen or chunk_counts[chunk] < min_copies else ()
            )
            seen.add(chunk)
        assert rows[doc_id].text == "\n".join(expected_lines)
        assert rows[doc_id].n_removed_lines == len(lines) - len(expected_lines)


def test_removes_shifted_duplicate_block_but_keeps_unique_lines_and_single_shared_line(
    spark,
):
    rng = random.Random(3)
    licence = [random_text(rng, 8) for _ in range(40)]
    unique_lines = [[random_text(rng, 8) for _ in range(count)] for count in (2, 3, 8)]
    texts = [
        "\n\n".join(["Menu", *lines[1:], *licence, lines[0]]) for lines in unique_lines
    ]
    rows = rows_by_doc_id(remove_repeated_chunks(documents(spark, texts)))
    assert rows[0].text == texts[0]
    for doc_id in (1, 2):
        remaining_lines = rows[doc_id].text.split("\n\n")
        assert set(remaining_lines) - set(licence) == {"Menu", *unique_lines[doc_id]}
        assert len(set(remaining_lines) & set(licence)) <= 10


def test_hash_collision_does_not_remove_chunk():
    candidates = [{"line": 0, "chunk": b"a\nB"}, {"line": 2, "chunk": b"c\nd"}]
    assert line_dedup._remove_duplicate_chunks(b"a\nb\nc\nd\n\ne", candidates) == (
        b"a\nb\ne",
        1,
        3,
    )


def test_collapses_long_runs_of_identical_lines_to_bounded_length(spark):
    runs = {doc_id: ["BUY NOW"] * length for doc_id, length in enumerate((500, 31, 64))}
    texts = [
        "\n".join([f"top {doc_id}", *run, f"end {doc_id}"])
        for doc_id, run in runs.items()
    ]
    for doc_id, row in rows_by_doc_id(
        remove_repeated_chunks(documents(spark, texts))
    ).items():
        first_line, *remaining_lines, last_line = row.text.split("\n")
        assert (first_line, last_line) == (f"top {doc_id}", f"end {doc_id}")
        assert set(remaining_lines) == {"BUY NOW"} and len(remaining_lines) <= 8
