import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm import arrays
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("aAbé𝄞\0  \n\t", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, length):
    sliced = pa.array(["not part of it", *texts], pa.string())[1:]
    hashes, offsets = arrays.Words.of(sliced).shingles(length)
    shingles = [
        [
            tuple(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        ]
        for words in map(split_words, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingles))
    pairs = set(zip(sum(shingles, []), hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len(set(hashes.tolist()))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["x" * i + "y" + "x" * (70 - i) for i in range(71)]
    words += ["x" * length for length in range(1, 72)]
    assert len(set(arrays.Words.of(pa.array([" ".join(words)])).hashes())) == len(words)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merge_intervals_preserves_coverage_and_merges_adjacent_intervals(intervals):
    starts, sizes = np.array(intervals, dtype=int).reshape(-1, 2).T
    merged = arrays.merge_intervals(starts, starts + sizes)
    covered = {
        point for start, size in intervals for point in range(start, start + size)
    }
    assert [point for span in merged for point in range(*span)] == sorted(covered)
    assert (merged[1:, 0] > merged[:-1, 1]).all()


def test_split_batches_splits_on_row_boundaries_and_preserves_all_rows():
    texts = ["a" * 700_000, None, "b" * 700_000, "c" * 3_000_000, "", "d"]
    batches = list(arrays.split_batches([pa.record_batch({"text": texts})]))
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]
