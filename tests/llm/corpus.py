"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from storecast.operators.frames import literal_table

_SYLLABLES = [a + b for a in "bdfgklmnprstv" for b in "aeiouéö"]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Sample words from a vocabulary large enough that two samples rarely share a phrase."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    """Return ``count`` random words separated by spaces."""
    return " ".join(random_words(rng, count))


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def documents(
    spark: SparkSession, texts: Iterable | Mapping[int, str | None]
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``. IDs default to 0, 1, 2, ..."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return literal_table(spark, rows, "doc_id bigint, text string")


def rows_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def brute_force_periodic_runs(
    words: Sequence, min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every period at every position."""
    min_periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if (length := i + period - start) >= max(min_words, 2 * period):
                    min_periods.setdefault((start, length), period)
                start = i + 1
    runs = ((*span, period) for span, period in min_periods.items())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(
    words: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    """Remove the words that follow the first period of each run."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]
