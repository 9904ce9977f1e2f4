"""Quantise embeddings to integers, so that scores and distances are exact and independent of summation order."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)


def quantise(
    embeddings: DataFrame, scale: int, dimensions: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each component x of ``embedding`` to floor(scale * x).

    An embedding is dropped if it is null, contains a null or non-finite component, or does not have the given number
    of ``dimensions``. Duplicate rows and null ids are kept, and extra columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.forall(components, lambda x: F.abs(x) < math.inf)
    if dimensions is not None:
        is_valid &= F.size(components) == dimensions
    vector = F.transform(components, lambda x: F.floor(scale * x))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def largest_magnitude(values: np.ndarray) -> int:
    """Return the maximum absolute value, or 0 for an empty array."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def select_integer_dtype(bound: int) -> type:
    """Return ``np.int64`` if it can hold integers up to ``bound``, otherwise ``object`` for arbitrary precision."""
    return np.int64 if bound < 2**63 else object
