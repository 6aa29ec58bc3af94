import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from storecast.llm import arrays, near_duplicates, queries, superminhash
from storecast.llm.components import connected_components
from storecast.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_duplicate_groups,
)
from storecast.operators.frames import literal_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_words,
    random_text,
    split_words,
)


def smallest_connected(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = smallest_connected(shingles, edges)
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def test_signatures_with_early_termination_match_full_permutations():
    size, counts = 16, [0, 1, 2, 7, 40, 300]
    elements = (
        np.random.default_rng(1).integers(0, 2**63, sum(counts)).astype(np.uint64)
    )
    bounds = arrays.bounds_of(counts)
    expected = np.full((len(counts), size), superminhash.EMPTY_SLOT)
    for set_idx, element in zip(arrays.get_group_indices(bounds), elements):
        slots = list(range(size))
        for rank in range(size):
            (swap_idx,), (value,) = superminhash.draw_slots_and_values(
                np.array([element]), rank, size
            )
            slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
            expected[set_idx, slots[rank]] = min(expected[set_idx, slots[rank]], value)
    assert np.array_equal(superminhash.signatures(elements, bounds, size), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**63, (1500, 40)).astype(np.uint64)
    bounds = np.arange(len(unions) + 1) * 36
    left_sigs, right_sigs = (
        superminhash.signatures(subset.ravel(), bounds)
        for subset in (unions[:, :36], unions[:, 4:])
    )
    estimates = (left_sigs == right_sigs).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * (0.8 * 0.2 / superminhash.SIGNATURE_SIZE)
    rows_per_band = superminhash.choose_rows_per_band(0.8, max_miss=1e-5)
    band_matches = superminhash.band_keys(
        left_sigs, rows_per_band
    ) == superminhash.band_keys(right_sigs, rows_per_band)
    assert band_matches.any(axis=1).all()


def test_connected_components_handles_chain_star_self_loops_duplicates_and_nulls(spark):
    chain = random.Random(3).sample(range(-960, 40), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    edges_df = literal_table(
        spark, [*edges, *edges[:9], (None, 3)], "a bigint, b bigint"
    )
    roots = smallest_connected({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize("block_documents", [128, 6])
def test_duplicate_groups_match_brute_force(spark, block_documents):
    rng = random.Random(4)
    template = random_words(rng, 100)
    mutated_words = random_words(rng, 100)
    texts = [
        " ".join(replace_random_words(rng, template, rng.randint(1, 4)))
        for _ in range(90)
    ]
    for _ in range(40):
        texts.append(
            " ".join(mutated_words := replace_random_words(rng, mutated_words, 2))
        )
    texts += [f"{' '.join(template[:70])} {random_text(rng, 20)}" for _ in range(20)]
    texts += [texts[0]] * 60 + [
        "Two Words",
        "two\nwords",
        "two",
        "É",
        "é",
        "",
        "",
        " ",
        None,
        None,
    ]
    texts = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    settings = NearDuplicateSettings(3, 0.85, block_documents=block_documents)
    groups_df = find_duplicate_groups(documents(spark, texts), settings)
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 3, 85)


def test_documents_sharing_only_a_long_passage_skip_second_pass(spark, monkeypatch):
    rng, second_pass_counts = random.Random(5), []
    passage = random_text(rng, 100)
    original_second_tiles = near_duplicates._second_tiles
    texts = [f"{passage} {random_text(rng, 30)}" for _ in range(1000)]

    def spy_second_tiles(members_df, candidates_df):
        second_pass_counts.append(candidates_df.count())
        return original_second_tiles(members_df, candidates_df)

    monkeypatch.setattr(near_duplicates, "_second_tiles", spy_second_tiles)
    groups_df = find_duplicate_groups(
        documents(spark, texts + [f"{text} more" for text in texts[:20]])
    )
    assert second_pass_counts[0] <= 40
    assert sorted(groups_df.where("NOT kept")["doc_id", "component_id"].collect()) == [
        (1000 + doc_id, doc_id) for doc_id in range(20)
    ]


def test_pair_exactly_at_threshold_is_deduplicated_to_one_row(spark):
    words_a, words_b = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    texts = list(map(" ".join, [words_a, words_a[:84], words_b, words_b[:83]]))
    docs_df = documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert sorted(deduplicated_df.collect()) == [(n, texts[n]) for n in (0, 2, 3)]


def test_duplicate_groups_match_brute_force_on_supplied_data(spark, supplied_dir):
    texts = dict(
        queries.read(spark, supplied_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = sorted(queries.near_duplicate_groups(spark, supplied_dir).collect())
    assert rows == brute_force_duplicate_groups(texts, 3, 85) and not all(
        row.kept for row in rows
    )


def test_routes_each_block_of_large_group_to_singletons_in_same_bucket(spark):
    group_rows = [(doc_id, 0, 0, 8, doc_id % 8, 0) for doc_id in range(1000)]
    singleton_rows = [(doc_id, 0, doc_id, 1, 0, doc_id) for doc_id in range(1000, 1005)]
    schema = (
        "doc_id long, bucket long, pool long, blocks long, block long, component long"
    )
    routes_df = near_duplicates._route_to_pools(
        literal_table(spark, group_rows + singleton_rows, schema)
    )
    assert sorted(
        routes_df.where("component = 0").select("block", "other_pool").collect()
    ) == [(block, pool) for block in range(8) for pool in range(1000, 1005)]


def test_documents_with_multiple_texts_appear_once_per_tile_with_one_row_per_block(
    spark, monkeypatch
):
    rng = random.Random(8)
    tile_rows = []
    original_second_tiles = near_duplicates._second_tiles
    template = random_words(rng, 100)
    texts = [
        " ".join(replace_random_words(rng, template, rng.randint(1, 3)))
        for _ in range(120)
    ]

    def spy_second_tiles(members_df, candidates_df):
        tiles_df = original_second_tiles(members_df, candidates_df)
        tile_rows.extend(tiles_df.collect())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_second_tiles", spy_second_tiles)
    docs_df = documents(spark, texts[:60]).union(documents(spark, texts[60:]))
    groups_df = find_duplicate_groups(
        docs_df, NearDuplicateSettings(3, 0.85, block_documents=16)
    )
    assert max(Counter(row.tile for row in tile_rows).values()) == 2
    assert (
        max(
            Counter(
                (row.tile, *member) for row in tile_rows for member in row.party
            ).values()
        )
        == 1
    )

    text_groups = brute_force_duplicate_groups(dict(enumerate(texts)), 3, 85)
    expected = smallest_connected(
        range(60), [(row[0] % 60, row[2] % 60) for row in text_groups]
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
