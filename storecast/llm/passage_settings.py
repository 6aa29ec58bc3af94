"""Settings for near-duplicate passage detection, and the search parameters derived from them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from storecast.llm.compact_windows import SubsequenceMinHasher
from storecast.llm.passage_matching import min_shared_tokens


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and MinHash parameters for detecting near-duplicate passages.

    Passages of at least ``min_words`` are duplicates if the Jaccard similarity of their shingles
    reaches ``threshold``. Two passages are compared if subsequences of them match on ``min_votes``
    of ``hashes`` min-hashes. The shortest subsequences are short enough that all hashes match on
    one of them, unless the passages repeat their own phrases. More hashes reduce false negatives
    only in that case.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    min_votes: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "A shingle must fit in a passage, and the threshold lie in (0, 1]"
            )
        if not 1 <= self.min_votes <= self.hashes:
            raise ValueError("The votes must lie between one and the number of hashes")

    @property
    def length(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def fewest(self) -> int:
        """The minimum number of shingles in a match for a minimum-length passage."""
        return min_shared_tokens(self.length, self.threshold)

    @cached_property
    def run(self) -> int:
        """The number of consecutive shingles similar passages share, however edits split them."""
        # Number of shared shingles needed to offset those that one edit changes in both passages.
        odds = self.threshold / max(1 - self.threshold, 1e-9)
        shared_per_edit = int(2 * (self.shingle_words - 1) * odds)
        fragment_counts = range(1, self.length + 1)
        return min(
            math.ceil(max(self.fewest, shared_per_edit * (n - 1)) / n)
            for n in fragment_counts
        )

    @property
    def signatures(self) -> SubsequenceMinHasher:
        """The min-hasher for subsequences of ``run`` to ``length`` shingles."""
        return SubsequenceMinHasher(
            self.hashes, math.ceil(self.run / 5), self.run, self.length
        )
