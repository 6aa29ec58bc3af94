import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm import queries, text_measures
from storecast.llm.quality_rules import (
    STANDARD_RULES,
    RuleCascade,
    Rule,
    RuleProfile,
    profile_rules,
)
from storecast.llm.text_measures import Measure
from tests.compare import assert_matches_sql
from tests.llm.corpus import rows_by_doc_id, documents, random_text


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_letter_words": sum(
            any(c.isalpha() or not c.isascii() for c in w) for w in words
        ),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(line.lstrip(" \t\r")[0] in "-*•" for line in lines),
        "n_ellipsis_lines": sum(
            line.rstrip(" \t\r").endswith(("...", "…")) for line in lines
        ),
    }


TEXT_FRAGMENTS = st.sampled_from([*"aA7 \n\t\r*•…<é𝄞\xa0", "a b ", "a b\n", "..."])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=5)
)
def test_measures_match_reference_counts(texts):
    measures = [getattr(text_measures, name) for name in reference_counts("")]
    results = (
        RuleCascade(STANDARD_RULES, measures)
        .judge(pa.array(texts, pa.string()))
        .to_pylist()
    )
    for text, row in zip(texts, results, strict=True):
        assert reference_counts(text or "").items() <= row.items()


@pytest.fixture(scope="module")
def one_fault_each():
    """Synthetic texts keyed by the one rule they violate; ``None`` maps to a valid text."""
    rng = random.Random(1)

    def random_lines(count):
        return [random_text(rng, 20) for _ in range(count)]

    return {
        None: random_text(rng, 50),
        "too_short": random_text(rng, 49),
        "too_long": random_text(rng, 100_001),
        "odd_word_length": random_text(rng, 60).replace(" ", "ificationally "),
        "many_symbols": random_text(rng, 60).replace(" ", "> ", 7),
        "few_letters": f"{random_text(rng, 60)} {' '.join(map(str, range(100, 116)))}",
        "only_bullets": "\n".join(f"• {line}" for line in random_lines(5)),
        "many_ellipses": "…\n".join(random_lines(5)),
        "repeated_lines": "\nmenu\n".join(random_lines(6)),
        "repeated_phrases": " ".join(
            [random_text(rng, 43), *[random_text(rng, 11)] * 4]
        ),
    }


def test_each_rule_rejects_its_violation_regardless_of_order(spark, one_fault_each):
    docs_df = documents(spark, one_fault_each.values())
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        rows = rows_by_doc_id(RuleCascade(rules).apply(docs_df).drop("text"))
        results = [(rows[n].rejected_by, rows[n].kept) for n in range(len(rows))]
        assert results == [(name, name is None) for name in one_fault_each]


def test_thresholds_are_inclusive():
    rng = random.Random(2)
    texts = [random_text(rng, 70).replace(" ", "# ", n_symbols) for n_symbols in (7, 8)]
    assert RuleCascade(STANDARD_RULES).judge(pa.array(texts)).field(
        "kept"
    ).tolist() == [True, False]


def test_cascade_short_circuits_and_computes_each_measure_once():
    calls = []

    def count_x_spy(texts):
        calls.append(texts.to_pylist())
        return pc.count_substring(texts, "x")

    length = Measure("length", pc.utf8_length)
    x_count = Measure("crosses", count_x_spy)
    rules = [
        Rule("short", length, at_least=2),
        Rule("many", x_count, at_most=2),
        Rule("dense", x_count, length, at_most=0.5),
    ]
    results = RuleCascade(rules).judge(pa.array(["x", "xxx", "xxo", "xoo", None]))
    assert results.field("rejected_by").tolist() == [
        "short",
        "many",
        "dense",
        None,
        "short",
    ]
    assert calls == [["xxx", "xxo", "xoo"]]


def test_rule_order_accounts_for_overlapping_rejections_and_shared_measures():
    split = Measure("split", len)
    measures = [Measure("a", len), Measure("b", len), Measure("c", len, split)]
    a, b, c, d = (
        Rule(measure.name, measure) for measure in [*measures, Measure("d", len, split)]
    )
    outcomes = {"ab": 400, "a": 100, "c": 300, "d": 10, "b": 4, "": 186}
    seconds = {"a": 1, "b": 1, "split": 9, "c": 1, "d": 1}
    profile = RuleProfile(
        {frozenset(names): n for names, n in outcomes.items()}, seconds
    )
    assert profile.order([d, c, b, a]) == (a, c, d, b)
    assert profile.order([d, c, b, a], reported=[c.measure])[0] == c
    min_cost = min(map(profile.expected_seconds, permutations([a, b, c, d])))
    assert profile.expected_seconds((a, c, d, b)) == pytest.approx(min_cost)


def test_plan_runs_cheaper_rule_first_when_selectivity_is_equal(spark):
    def slow_count(texts):
        np.sort(np.random.default_rng(0).random(2_000_000))
        return pc.count_substring(texts, "a")

    fast_measure = Measure("quickly", lambda texts: pc.count_substring(texts, "b"))
    rules = [
        Rule("slow", Measure("slowly", slow_count), at_most=0),
        Rule("quick", fast_measure, at_most=0),
    ]
    docs_df = documents(spark, ["a", "b", "ab", "c"] * 1000)
    profile = profile_rules(docs_df, rules, sample_size=400)
    assert len(profile.outcomes) == 4 and all(
        60 < n < 140 for n in profile.outcomes.values()
    )
    cascade = RuleCascade.plan(docs_df, rules, sample_size=400)
    assert [rule.name for rule in cascade.rules] == ["quick", "slow"]
    rejection_counts = dict(
        cascade.apply(docs_df).groupBy("rejected_by").count().collect()
    )
    assert rejection_counts == {"quick": 2000, "slow": 1000, None: 1000}


def test_rule_verdicts_match_reference_sql(
    spark, supplied_dir, one_fault_each, tmp_path
):
    texts = [*one_fault_each.values(), None, "", " \n"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (supplied_dir, str(tmp_path)):
        assert_matches_sql(
            queries.rule_verdicts(spark, data_dir), queries.RULE_VERDICTS_SQL, data_dir
        )
