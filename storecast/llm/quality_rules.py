"""Quality rules applied as a short-circuit cascade: evaluation stops at a document's first failure.

Rule order affects cost, but not which documents pass. The order is chosen by timing every measure
and evaluating every rule on a sample, then greedily picking the rule that rejects the most
remaining documents per second of additional computation (Munagala et al., 2005). Rules that are
redundant with earlier ones therefore run later, and rules whose measures are cached run sooner.
"""

from __future__ import annotations

import logging
import math
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from storecast.llm import arrays, text_measures
from storecast.llm.frames import with_struct_fields
from storecast.llm.text_measures import Measure, n_lines, n_words

log = logging.getLogger(__name__)

# Per-document cost of comparing cached measures against a rule's thresholds.
_COMPARISON_SECONDS = 1e-8


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``measure``, divided by ``per`` if given, is out of range.

    Both bounds are inclusive, and 0 / 0 passes.
    """

    name: str
    measure: Measure
    per: Measure | None = None
    at_least: float = -math.inf
    at_most: float = math.inf

    @property
    def steps(self) -> frozenset[str]:
        """The names of all computation steps this rule depends on."""
        return frozenset((*self.measure.steps, *(self.per.steps if self.per else ())))


# The thresholds for length, word length, symbols, letters and lines follow Rae et al. (2021).
# Their English stop word rule is omitted so that the rules suit any space-delimited language.
STANDARD_RULES = (
    Rule("too_short", n_words, at_least=50),
    Rule("too_long", n_words, at_most=100_000),
    Rule("odd_word_length", text_measures.word_chars, n_words, at_least=3, at_most=10),
    Rule("many_symbols", text_measures.n_symbols, n_words, at_most=0.1),
    Rule("few_letters", text_measures.n_letter_words, n_words, at_least=0.8),
    Rule("only_bullets", text_measures.n_bullet_lines, n_lines, at_most=0.9),
    Rule("many_ellipses", text_measures.n_ellipsis_lines, n_lines, at_most=0.3),
    Rule("repeated_lines", text_measures.n_dup_lines, n_lines, at_most=0.3),
    Rule("repeated_phrases", text_measures.n_repeat_words, n_words, at_most=0.5),
)


class _BatchFilterState:
    """Tracks the rows of a batch that have not been rejected, and caches their measures."""

    def __init__(self, texts: pa.Array) -> None:
        self.rows = np.arange(len(texts))
        self.seconds: dict[str, float] = {}
        self._known = {None: (self.rows, texts.fill_null(""))}

    def values(self, measure: Measure | None) -> pa.Array:
        """Return a measure for the remaining rows, or their text if None. Cached on first use."""
        name = measure and measure.name
        if name not in self._known:
            source = self.values(measure.source)
            start_time = time.thread_time()
            self._known[name] = self.rows, pa.array(measure.compute(source))
            self.seconds[name] = time.thread_time() - start_time
        cached_rows, values = self._known[name]
        return (
            values
            if len(cached_rows) == len(self.rows)
            else values.take(cached_rows.searchsorted(self.rows))
        )

    def failing(self, rule: Rule) -> np.ndarray:
        """Return a mask of the remaining rows that fail the rule."""
        values = self.values(rule.measure).to_numpy()
        if rule.per is not None:
            with np.errstate(divide="ignore", invalid="ignore"):
                values = values / self.values(rule.per).to_numpy()
        return (values < rule.at_least) | (values > rule.at_most)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: document counts by set of failed rules, and the cost of each step.

    ``seconds`` holds each step's CPU time per document, excluding the time to compute its source.
    """

    outcomes: Mapping[frozenset[str], int]
    seconds: Mapping[str, float]

    def _survivors(self, applied_rules: Sequence[Rule]) -> int:
        rule_names = {rule.name for rule in applied_rules}
        return sum(
            count
            for failed, count in self.outcomes.items()
            if rule_names.isdisjoint(failed)
        )

    def _cost(
        self, rule: Rule, applied_rules: Sequence[Rule], reported: Sequence[Measure]
    ) -> float:
        uncached_steps = rule.steps.difference(
            *(computed.steps for computed in (*applied_rules, *reported))
        )
        return _COMPARISON_SECONDS + math.fsum(
            self.seconds.get(step, 0) for step in uncached_steps
        )

    def order(
        self, rules: Sequence[Rule], reported: Sequence[Measure] = ()
    ) -> tuple[Rule, ...]:
        """Order rules greedily by marginal rejections per unit cost. Ties keep their input order."""
        ordered, remaining = [], list(rules)

        def rejections_per_second(rule: Rule) -> float:
            # The 0.5 pseudocount ranks the cheaper rule first when neither rejects anything.
            rejections = (
                self._survivors(ordered) - self._survivors([*ordered, rule]) + 0.5
            )
            return rejections / self._cost(rule, ordered, reported)

        while remaining:
            ordered.append(max(remaining, key=rejections_per_second))
            remaining.remove(ordered[-1])
        return tuple(ordered)

    def expected_seconds(
        self, rules: Sequence[Rule], reported: Sequence[Measure] = ()
    ) -> float:
        """Estimate the CPU time of this rule order on the sample, excluding reported measures."""
        return sum(
            self._survivors(rules[:i]) * self._cost(rule, rules[:i], reported)
            for i, rule in enumerate(rules)
        )


def _profile_batches(
    rules: Sequence[Rule], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document counts per set of ``failed`` rules, and CPU time per ``step``."""
    schema = pa.struct(
        {"failed": pa.list_(pa.string()), "step": pa.string(), "amount": "double"}
    )
    for batch in arrays.split_batches(batches):
        state = _BatchFilterState(batch["text"])
        outcome_counts = Counter(zip(*(state.failing(rule).tolist() for rule in rules)))
        rows = [
            ([rule.name for rule, failed in zip(rules, outcome) if failed], None, count)
            for outcome, count in outcome_counts.items()
        ]
        rows += [(None, *timing) for timing in state.seconds.items()]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 10_000, seed: int = 0
) -> RuleProfile:
    """Profile all rules on about ``sample_size`` random documents, collecting only aggregates."""
    fraction = min(sample_size / max(docs.count(), 1), 1.0)
    sample_df = docs.sample(fraction, seed).select(
        make_valid_utf8("text").alias("text")
    )
    stats_df = sample_df.mapInArrow(
        partial(_profile_batches, rules),
        "failed array<string>, step string, amount double",
    )
    totals = stats_df.groupBy("failed", "step").agg(F.sum("amount")).collect()
    outcomes = {
        frozenset(failed): int(count) for failed, step, count in totals if step is None
    }
    n_docs = sum(outcomes.values())
    seconds = {step: amount / n_docs for _, step, amount in totals if step and n_docs}
    return RuleProfile(outcomes, seconds)


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order, plus measures reported for all documents, even rejected ones."""

    rules: Sequence[Rule]
    reported: Sequence[Measure] = ()

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = STANDARD_RULES,
        reported: Sequence[Measure] = (),
        sample_size: int = 10_000,
    ) -> RuleCascade:
        """Optimize the rule order for ``docs``. If ``docs`` is empty, the given order is kept."""
        profile = profile_rules(docs, rules, sample_size)
        ordered = profile.order(rules, reported)
        log.info(
            "Rule order %s takes %.3f s on the sample, and the given order %.3f s",
            [rule.name for rule in ordered],
            *(profile.expected_seconds(order, reported) for order in (ordered, rules)),
        )
        return cls(ordered, reported)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the reported measures, ``rejected_by`` and ``kept`` for each text."""
        state = _BatchFilterState(texts)
        columns = {
            measure.name: state.values(measure).cast(pa.int64())
            for measure in self.reported
        }
        first_failed_idx = np.full(len(texts), len(self.rules))
        for i, rule in enumerate(self.rules):
            is_rejected = state.failing(rule)
            first_failed_idx[state.rows[is_rejected]] = i
            state.rows = state.rows[~is_rejected]
        reasons = pa.array([*(rule.name for rule in self.rules), None], pa.string())
        columns["rejected_by"] = reasons.take(first_failed_idx)
        columns["kept"] = columns["rejected_by"].is_null()
        return pa.record_batch(columns).to_struct_array()

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add or replace the reported measure columns, ``kept`` and ``rejected_by``.

        ``kept`` is independent of rule order. ``rejected_by`` names the first failing rule, so it
        can differ between separately profiled cascades when a document fails several rules.

        Only ``text`` is read, without truncation, and null is treated as empty. Rows are evaluated
        independently, without a shuffle, so null ids, duplicate rows and all other columns are
        preserved.
        """
        measures_ddl = "".join(f"{measure.name} bigint, " for measure in self.reported)
        rules_udf = arrays.make_text_udf(
            self.judge, f"{measures_ddl}rejected_by string, kept boolean"
        )
        return with_struct_fields(docs, rules_udf("text"))
