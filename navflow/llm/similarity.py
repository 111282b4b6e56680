"""Jaccard threshold checks and bounds, using integers to avoid rounding errors at the threshold.

The predicates accept Spark columns, NumPy arrays or scalars.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", Column, np.ndarray, int)


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity (intersection over union) for two sets to count as similar."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a decimal value, such as 0.85."""
        ratio = Fraction(similarity).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"a similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(ratio.numerator, ratio.denominator)

    def is_reached(
        self, overlap: Numbers, size: Numbers, other_size: Numbers
    ) -> Numbers:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return (
            overlap * (self.numerator + self.denominator)
            >= (size + other_size) * self.numerator
        )

    def least_overlap(self, size: Numbers) -> Numbers:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-size * self.numerator // self.denominator)

    def largest_partner(self, size: Numbers, overlap: Numbers) -> Numbers:
        """Return the maximum size of a similar set that shares at most ``overlap`` elements."""
        return overlap * (self.numerator + self.denominator) // self.numerator - size
