"""Column expressions for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    sqrt,
    when,
    zip_with,
)

EMBEDDING_SIZE = 32


def is_valid_vector(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Check whether a vector has the expected size, only finite values and a nonzero norm. Never null."""
    # Spark sorts NaN above infinity, and array_contains returns null if there is no match and an element is null.
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (F.size(vector) == size)
        & (max_abs > 0)
        & (max_abs < math.inf)
        & ~array_contains(vector, math.inf)
    )
    return coalesce(is_valid, lit(False))


def dot(a: Column, b: Column) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column) -> Column:
    """Compute the L2 norm; null if the vector is invalid."""
    return when(is_valid_vector(vector), sqrt(dot(vector, vector)))


def cosine_similarity(a: Column, b: Column) -> Column:
    """Compute the cosine similarity of two vectors; null if either is invalid."""
    return dot(a, b) / (norm(a) * norm(b))
