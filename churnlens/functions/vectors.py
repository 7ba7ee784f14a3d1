"""Double-precision vector arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check whether a vector has exactly ``dimension`` elements, all finite and non-null. NaN sorts above infinity."""
    infinity = float("inf")
    all_finite = (F.array_max(vector) < infinity) & ~F.array_contains(
        vector, F.lit(-infinity).cast("float")
    )
    return ((F.size(vector) == dimension) & all_finite).eqNullSafe(True)


def require_valid_vector(vector: Column, dimension: int) -> Column:
    """Return the vector unchanged if it is null or valid; otherwise fail the job."""
    validation_error = F.raise_error(f"a vector must have {dimension} finite numbers")
    return F.when(
        vector.isNull() | is_valid_vector(vector, dimension), vector
    ).otherwise(validation_error)


def dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(left: Column, right: Column) -> Column:
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two vectors, or null if either is a zero vector."""
    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )
