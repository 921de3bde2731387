"""Validation and arithmetic for ``array<double>`` vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    hypot,
    lit,
    log,
    rint,
    size,
    zip_with,
)

# Scores are rounded to nine decimal places for ranking, so floating-point noise does not affect the order.
SCORE_SCALE = 1e9


def is_valid_vector(vector: Column | str, dimension: Column | int) -> Column:
    """Return whether a vector has exactly ``dimension`` finite values, not all zero. Never null.

    The check makes three passes in generated code. ``array_contains`` returns null for an array with a null element,
    so one predicate covers both NaN and null. The logarithm is finite only for a finite, nonzero magnitude.
    """
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (size(vector) == dimension)
        & ~array_contains(vector, math.nan)
        & (log(max_abs) < math.inf)
    )
    return coalesce(is_valid, lit(False))


def length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm without intermediate overflow or underflow."""
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def quantize_score(score: Column) -> Column:
    """Scale and round a score to the precision used for ranking."""
    return rint(score * SCORE_SCALE)
