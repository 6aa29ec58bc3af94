import random
from collections import Counter
from itertools import combinations

import pytest
import regex
from xxhash import xxh64_intdigest

from storecast.llm import simhash
from storecast.llm.__main__ import main
from storecast.operators.frames import literal_table
from tests.llm.corpus import (
    rows_by_doc_id,
    documents,
    replace_random_words,
    random_words,
    random_text,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def voted_by_hand(text):
    bit_weights = [0] * 64
    for term in set(
        regex.findall(r"[\p{L}\p{M}\p{N}]+|[^ \t-\r]", (text or "").lower())
    ):
        term_hash = xxh64_intdigest(term.encode(), seed=42)
        for bit in range(64):
            bit_weights[bit] += min(len(term), 16) * (1 if term_hash >> bit & 1 else -1)
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "tie two",
        "Été, été!",
        "x" * 40 + " y",
        random_text(rng, 9000),
    ]
    rows = rows_by_doc_id(simhash.compute_fingerprints(documents(spark, texts)))
    assert [rows[n].fingerprint for n in range(len(texts))] == list(
        map(voted_by_hand, texts)
    )


def test_hamming_distance_increases_with_edit_rate(spark):
    rng = random.Random(2)
    originals = [random_words(rng, 1000) for _ in range(20)]
    texts = [
        replace_random_words(rng, words, n_edits)
        for words in originals
        for n_edits in (0, 0, 3, 30, 1000)
    ]
    rows = rows_by_doc_id(
        simhash.compute_fingerprints(documents(spark, map(" ".join, texts)))
    )
    identical, few_edits, many_edits, unrelated = (
        sum(
            hamming_distance(rows[n][1], rows[n + variant][1]) for n in range(0, 100, 5)
        )
        / 20
        for variant in range(1, 5)
    )
    assert (
        identical == 0
        and few_edits < 5 < many_edits < 16
        and unrelated == pytest.approx(32, abs=3)
    )


@pytest.mark.parametrize(("radius", "key_blocks"), [(0, 1), (3, 3), (6, 1)])
def test_block_index_matches_all_pairs_comparison(
    spark, monkeypatch, radius, key_blocks
):
    monkeypatch.setattr(simhash, "CELL_SIZE", 7)
    rng = random.Random(radius)
    centroids = [rng.getrandbits(64) for _ in range(4)]
    values = [
        to_signed_int64(
            rng.choice(centroids)
            ^ sum(1 << bit for bit in rng.sample(range(64), n % 6))
        )
        for n in range(300)
    ]
    rows = [*enumerate(values), (999, None)]
    fingerprints_df = literal_table(spark, rows, "doc_id bigint, fingerprint bigint")

    actual = rows_by_doc_id(
        simhash.with_neighbours(fingerprints_df, radius, key_blocks)
    )
    assert (actual[999].n_near, actual[999].first_near_id) == (None, None)
    for doc_id, value in enumerate(values):
        near_ids = [
            n
            for n, other in enumerate(values)
            if hamming_distance(value, other) <= radius
        ]
        assert (actual[doc_id].n_near, actual[doc_id].first_near_id) == (
            len(near_ids) - 1,
            near_ids[0],
        )

    assert sorted(
        simhash.find_near_pairs(fingerprints_df, radius, key_blocks).collect()
    ) == sorted(
        (values.index(a), a, values.index(b), b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(values)), 2)
        if hamming_distance(a, b) <= radius
    )


def test_fingerprint_plan_has_one_shuffle_and_no_python_udfs(
    spark, supplied_dir, capsys
):
    simhash.compute_fingerprints(
        spark.read.parquet(f"{supplied_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_cli_writes_fingerprint_for_every_document(spark, supplied_dir, tmp_path):
    main(["document_fingerprints", "--data", supplied_dir, "--output", str(tmp_path)])
    docs = rows_by_doc_id(spark.read.parquet(f"{supplied_dir}/documents.parquet"))
    rows = rows_by_doc_id(spark.read.parquet(f"{tmp_path}/document_fingerprints"))
    text_counts = Counter(doc.text for doc in docs.values())
    assert all(rows[n].n_near >= text_counts[doc.text] - 1 for n, doc in docs.items())
