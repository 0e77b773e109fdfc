"""Validation and arithmetic for embedding columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 384


def is_vector(values: Column, dimensions: int = DIMENSIONS) -> Column:
    """Return true only for an array of exactly ``dimensions`` finite, non-null numbers."""
    # array_max treats NaN as the largest value, and array_contains returns null when there is no
    # match and the array contains a null.
    return (
        (F.size(values) == dimensions)
        & (F.array_max(values) < math.inf)
        & ~F.array_contains(values, F.lit(-math.inf).cast("float"))
    )


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether the vector has a non-zero element."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def fingerprint(vector: Column) -> Column:
    """Return a deterministic 128-bit hash of the vector."""
    return F.concat_ws(
        "-", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.lit(1), vector))
    )
