"""Vectors turned into whole numbers, so that scores and distances are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SQUARES_LIMIT = 2.0**61  # above this a squared distance may not fit a 64-bit number


def can_be_whole(vector: str, scale: int) -> Column:
    """Whether a vector has only finite components whose scaled squares add up to a 64-bit number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2.0)))
    return F.coalesce(finite & (F.size(vector) > 0) & (scaled < SQUARES_LIMIT), F.lit(False))


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Each component x as floor(scale * x)."""
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def exact_type(*vectors: np.ndarray) -> type:
    """Doubles where they hold every squared distance between these whole numbers exactly, else integers.

    Both give the same distances; products of doubles are much faster.
    """
    largest = max((int(np.abs(v).max()) for v in vectors if v.size), default=0)
    return np.float64 if 4 * largest**2 * vectors[0].shape[1] < 2**53 else np.int64
