"""Scores rounded so that they tie where they should."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared to their first 40 bits, about 12 significant digits.  Values that differ
# only by the order in which they were summed then count as ties and break by id, however
# small they are.  Adding and subtracting a multiple by 2**13 + 1 rounds off the last 13 bits.
_ROUNDING = 2.0**13 + 1


def comparable(score: str | Column) -> Column:
    """A score rounded to about 12 significant digits."""
    x = (F.col(score) if isinstance(score, str) else score).cast("double")
    return x * _ROUNDING - (x * _ROUNDING - x)


def comparable_values(score: np.ndarray) -> np.ndarray:
    """``comparable`` for an array of scores."""
    return score * _ROUNDING - (score * _ROUNDING - score)
