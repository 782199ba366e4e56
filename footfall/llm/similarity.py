"""Jaccard similarity threshold and overlap bounds for near-duplicate detection on word shingles."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` / 100.

    All bounds use integer arithmetic, so a pair exactly at the threshold always matches.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )

    def matches(self, overlap, size_a, size_b):
        """Return whether sets of these sizes sharing ``overlap`` tokens match. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def least_common(self, size):
        """Return the minimum overlap between a set of this size and any match."""
        return (self.percent * size + 99) // 100

    def least_common_with_larger(self, size):
        """Return the minimum overlap between a set of this size and a match of equal or greater size."""
        return (2 * self.percent * size + 99 + self.percent) // (100 + self.percent)

    def least_common_sql(self, size_expr: str) -> str:
        """Return the SQL equivalent of :meth:`least_common` for ``size_expr``."""
        return f"int(({self.percent}L * {size_expr} + 99) DIV 100)"
