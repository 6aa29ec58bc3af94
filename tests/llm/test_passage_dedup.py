import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm import (
    arrays,
    compact_windows,
    passage_matching,
    passage_search,
    queries,
)
from storecast.llm.passage_dedup import remove_repeated_passages
from storecast.llm.passage_settings import PassageSettings
from tests.llm.corpus import (
    rows_by_doc_id,
    documents,
    replace_random_words,
    random_words,
    random_text,
    split_words,
)


def reference_cartesian_tree(values, start, end, min_length):
    """Recursively list the Cartesian tree nodes that span at least ``min_length`` values."""
    if end - start < min_length:
        return []
    root = min(range(start, end), key=values.__getitem__)
    left = reference_cartesian_tree(values, start, root, min_length)
    return [
        *left,
        [start, root, end],
        *reference_cartesian_tree(values, root + 1, end, min_length),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-3, 9), max_size=30), max_size=4), st.integers(1, 6)
)
def test_compact_windows_match_reference_cartesian_tree(texts, min_length):
    values = sum(texts, [])
    bounds = np.cumsum([0, *map(len, texts)])
    actual = compact_windows.find_compact_windows(np.array(values), bounds, min_length)
    trees = (
        reference_cartesian_tree(values, a, b, min_length)
        for a, b in zip(bounds, bounds[1:])
    )
    assert sorted(actual.tolist()) == sorted(sum(trees, []))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 8)), max_size=8),
    st.integers(1, 4),
)
def test_find_overlaps_returns_points_with_min_coverage(intervals, min_coverage):
    starts, sizes = np.array(intervals, dtype=int).reshape(-1, 2).T
    coverage = Counter(
        point for start, size in intervals for point in range(start, start + size)
    )
    actual = compact_windows.find_overlaps(starts, starts + sizes, min_coverage)
    expected = sorted(point for point in coverage if coverage[point] >= min_coverage)
    assert [point for span in actual for point in range(*span)] == expected


def test_interval_join_finds_all_subsequences_above_minhash_threshold():
    rng = np.random.default_rng(1)
    hasher = compact_windows.SubsequenceMinHasher(5, 1, 6, 12)
    seeds = arrays.mix64(np.arange(5, dtype=np.uint64))

    def compute_signature(tokens):
        return set(
            enumerate(arrays.mix64(tokens ^ seeds[:, None]).view(np.int64).min(axis=1))
        )

    spans = [
        (start, start + size) for size in range(6, 13) for start in range(41 - size)
    ]
    n_matched_pairs = 0
    for vocab_size in [60, 150, 2000] * 10:
        target, source = rng.integers(vocab_size, size=(2, 40), dtype=np.uint64)
        windows, (_, split, _) = hasher.windows(
            np.append(target, source), np.array([0, 40, 80])
        )
        matched = windows[:split][
            np.isin(windows["key"][:split], windows["key"][split:])
        ]
        candidates = hasher.agreeing(
            matched, np.full(len(matched), 7), votes=3
        ).tolist()
        target, source = arrays.mix64(target), arrays.mix64(source)
        source_hashes = set().union(
            *(compute_signature(source[start:end]) for start, end in spans)
        )
        for start, end in spans:
            if len(compute_signature(target[start:end]) & source_hashes) >= 3:
                assert any(
                    n == 7 and low <= start and end <= high
                    for n, low, high in candidates
                )
        n_matched_pairs += bool(candidates)
    assert 10 <= n_matched_pairs <= 22


def test_matching_uses_jaccard_similarity_with_repeated_and_shifted_tokens():
    rng = random.Random(5)
    for vocab_size in [3, 6, 12, 200] * 150:
        source = rng.choices(range(vocab_size), k=18)
        target = list(source)
        for pos in rng.sample(range(14), 3):
            target[pos : pos + rng.randrange(2)] = rng.choices(
                range(vocab_size + 3), k=pos % 2
            )
        required, allowed = set(), set()
        for a, b in combinations(range(len(target)), 2):
            for c, d in combinations(range(len(source)), 2) if b - a >= 7 else ():
                left = set(target[a : b + 1])
                right = set(source[c : d + 1])
                if d - c >= 6 and 5 * len(left & right) >= 4 * len(left | right):
                    allowed.update(range(a, b + 1))
                    if (target[a], target[b]) == (source[c], source[d]):
                        required.update(range(a, b + 1))
        flags = passage_matching.similar_passages(
            np.uint64(target), np.uint64(source), 8, 0.8
        )
        assert required <= set(np.flatnonzero(flags)) <= allowed, (target, source)


def find_repeated_words(texts, ngram_size):
    """Return each document's word positions covered by an n-gram seen under a lower doc ID."""
    first_doc_ids, repeated = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, repeated[doc_id] = split_words(text), set()
        for i in range(len(words) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(tuple(words[i : i + ngram_size]), doc_id)
                < doc_id
            ):
                repeated[doc_id].update(range(i, i + ngram_size))
    return repeated


def get_removed_words(text, row):
    removed, remaining = set(), text
    for start, end in reversed(row.removed_spans):
        removed.update(
            range(len(split_words(text[:start])), len(split_words(text[:end])))
        )
        remaining = remaining[:start] + remaining[end:]
    assert (remaining, len(removed)) == (row.text, row.n_removed_words)
    return removed


def assert_exact_duplicates_removed(texts, result_df, min_words, shingle_words):
    rows = rows_by_doc_id(result_df)
    candidates = find_repeated_words(texts, shingle_words)
    for doc_id, repeated in find_repeated_words(texts, min_words).items():
        removed = get_removed_words(texts[doc_id], rows[doc_id])
        assert repeated <= removed
        assert len(removed - candidates[doc_id]) <= 0.2 * len(removed)


def find_near_duplicate_words(text, earlier_texts):
    """Return word positions in near-duplicate passages, trying every pair of shared shingles."""

    def build_shingles(text):
        words = split_words(text)
        return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]

    target, positions = build_shingles(text), set()
    for source in map(build_shingles, earlier_texts):
        matches = [
            (a, c)
            for a, left in enumerate(target)
            for c, right in enumerate(source)
            if left == right
        ]
        for (a, c), (b, d) in combinations(matches, 2):
            if b - a >= 45:
                left, right = set(target[a : b + 1]), set(source[c : d + 1])
                if 5 * len(left & right) >= 4 * len(left | right):
                    positions.update(range(a, b + 5))
    return positions


def assert_removals_match_brute_force(spark, groups):
    """Check removals against brute force and return the number of texts with duplicates.

    Assumes that texts in different groups have no words in common.
    """
    texts = sum(groups, [])
    expected = [
        find_near_duplicate_words(text, group[:n])
        for group in groups
        for n, text in enumerate(group)
    ]
    rows = rows_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    n_mismatches = sum(
        get_removed_words(text, rows[n]) != expected[n] for n, text in enumerate(texts)
    )
    n_with_duplicates = sum(map(bool, expected))
    assert (
        not n_mismatches
    ), f"{n_mismatches} texts are cut wrongly; {n_with_duplicates} have repeats"
    return n_with_duplicates


def test_removes_short_passages_with_one_inserted_or_deleted_word(spark):
    rng, groups = random.Random(3), []
    for size, order in product([50, 55, 60, 70] * 50, [1, -1]):
        words = random_words(rng, size)
        pos = rng.randint(21, size - 21)
        pair = [words, [*words[:pos], "added", *words[pos:]]][::order]
        groups.append(
            [" ".join([random_text(rng, 30), *w, random_text(rng, 30)]) for w in pair]
        )
    assert assert_removals_match_brute_force(spark, groups) == 400


def test_removals_match_brute_force_for_chained_edits(spark, monkeypatch):
    """Each version is a near-duplicate of the previous one, but usually not of the original."""
    monkeypatch.setattr(passage_search, "_BLOCK_VARIANTS", 2)
    rng, groups = random.Random(4), []
    for edit_positions in [(15, 40), (15, 40, 25, 33), (45, 12, 30, 20, 38, 12)] * 20:
        versions = [random_words(rng, 60)]
        for i, pos in enumerate(edit_positions):
            versions.append([*versions[-1][:pos], f"edit{i}", *versions[-1][pos + 1 :]])
        groups.append(
            [" ".join([random_text(rng, 9), *w, random_text(rng, 9)]) for w in versions]
        )
    assert assert_removals_match_brute_force(spark, groups) == 240


def compute_recall(spark, groups):
    """Return document-level and word-level recall against the brute-force reference."""
    texts = sum(groups, [])
    expected = [
        find_near_duplicate_words(text, group[:n])
        for group in groups
        for n, text in enumerate(group)
    ]
    rows = rows_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    true_positives = [
        get_removed_words(text, rows[n]) & expected[n] for n, text in enumerate(texts)
    ]
    assert sum(map(bool, expected)) > 40
    return [
        sum(map(count_fn, true_positives)) / sum(map(count_fn, expected))
        for count_fn in (bool, len)
    ]


def test_recall_on_reordered_phrases(spark, record_property):
    """The pairs have similar shingle sets, although most share no long contiguous sequence."""
    rng, groups = random.Random(6), []
    while len(groups) < 150:
        n_phrases, size = rng.choice(
            [(2, 6), (3, 4), (3, 6), (3, 8), (2, 9), (3, 12), (4, 2)]
        )
        phrases = [random_words(rng, size) for _ in range(n_phrases)]
        pair = [sum(rng.choices(phrases, k=72 // size), []) for _ in range(2)]
        left, right = ({tuple(words[i : i + 5]) for i in range(68)} for words in pair)
        if 5 * len(left & right) >= 4 * len(left | right):
            groups.append(list(map(" ".join, pair)))
    doc_recall, word_recall = compute_recall(spark, groups)
    record_property("recall", (doc_recall, word_recall))
    assert doc_recall >= 0.97 and word_recall >= 0.95


def generate_text_variants(rng, count, edits):
    template = random_words(rng, 120)
    return [
        " ".join(replace_random_words(rng, template, rng.choice(edits)))
        for _ in range(count)
    ]


def test_recall_on_template_variants(spark, monkeypatch, record_property):
    monkeypatch.setattr(passage_search, "_BLOCK_VARIANTS", 4)
    rng = random.Random(7)
    doc_recall, word_recall = compute_recall(
        spark, [generate_text_variants(rng, 14, edits=[1, 2, 3, 5]) for _ in range(6)]
    )
    record_property("recall", (doc_recall, word_recall))
    assert doc_recall == 1 and word_recall >= 0.9


def test_cost_scales_linearly_with_template_variants(spark, monkeypatch):
    """Cost is the number of candidate-to-block checks plus pairwise passage comparisons."""
    calls = spark.sparkContext.accumulator(0)

    def count_calls(name):
        original = getattr(passage_search, name)
        monkeypatch.setattr(
            passage_search, name, lambda *args: calls.add(1) or original(*args)
        )

    def measure_cost(n_variants):
        calls_before = calls.value
        texts = generate_text_variants(random.Random(8), n_variants, edits=[2, 3, 5])
        remove_repeated_passages(documents(spark, texts))
        return calls.value - calls_before

    count_calls("promising")
    count_calls("similar_passages")
    assert 4000 < measure_cost(4000) < 2.4 * measure_cost(2000)


def test_removes_exact_duplicates_and_still_searches_first_occurrence(spark):
    rng = random.Random(9)
    passage = random_text(rng, 60)
    short_text = random_text(rng, 20)
    texts = [passage, *[f" {short_text} {passage}\n"] * 300, short_text, short_text]
    rows = rows_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert [rows[n].text for n in (0, 1, 301, 302)] == [
        passage,
        f" {short_text} \n",
        short_text,
        short_text,
    ]
    assert all(
        (rows[n].text, rows[n].source_ids) == (" \n", [1]) for n in range(2, 301)
    )


def test_removes_50_word_duplicate_but_keeps_49_word_duplicate(spark):
    rng = random.Random(1)
    passage = random_words(rng, 50)
    intra_doc_repeat = random_text(rng, 80)
    texts = [
        f"{random_text(rng, 30)} {' '.join(passage)} {random_text(rng, 30)}",
        "Früher. " + "\n\t".join(passage).replace("a", "A") + " 𝄞 later.",
        " ".join(passage[1:]) + " end",
        f"{intra_doc_repeat} {intra_doc_repeat}",
    ]
    rows = rows_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert [rows[n].text for n in range(4)] == [
        texts[0],
        "Früher.  𝄞 later.",
        *texts[2:],
    ]
    assert (rows[1].n_words, rows[1].n_removed_words, rows[1].source_ids) == (
        53,
        50,
        [0],
    )


def test_removes_near_duplicates_and_keeps_low_similarity_passages(spark):
    """No 50 consecutive words are unchanged, so only fuzzy matching can find the duplicates."""
    rng, texts = random.Random(2), {}
    for doc_id in range(60):
        words = random_words(rng, 143)
        near_duplicate = [*words[:47], "changed", *words[48:95], "added", *words[95:]]
        variant = (
            near_duplicate if doc_id < 40 else replace_random_words(rng, words, 35)
        )
        texts[doc_id] = " ".join(words)
        texts[100 + doc_id] = (
            f"{random_text(rng, 70)} | {' '.join(variant)} | {random_text(rng, 70)}"
        )
    rows = rows_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    modified = {n: row for n, row in rows.items() if row.n_removed_words}
    assert set(modified) <= set(range(100, 140)) and len(modified) >= 38
    assert all(
        row.source_ids == [n - 100] and row.text.count("|") == 2
        for n, row in modified.items()
    )
    assert sum(row.n_removed_words for row in modified.values()) > 0.95 * 40 * 144


@pytest.mark.parametrize("stock", [6, 40, 400])
def test_removes_duplicates_in_texts_built_from_common_phrases(spark, stock):
    rng = random.Random(stock)
    phrases = [random_text(rng, rng.randint(3, 9)) for _ in range(stock)] + ["la " * 30]
    texts = {n: " ".join(rng.choices(phrases, k=rng.randrange(12))) for n in range(250)}
    passage_settings = PassageSettings(min_words=12, shingle_words=3)
    result_df = remove_repeated_passages(documents(spark, texts), passage_settings)
    assert_exact_duplicates_removed(texts, result_df, 12, 3)


def test_removes_all_50_word_duplicates_from_supplied_documents(spark, supplied_dir):
    texts = dict(
        queries.read(spark, supplied_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_exact_duplicates_removed(
        texts, queries.repeated_passages(spark, supplied_dir), 50, 5
    )
