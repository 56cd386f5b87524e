"""Ratios, boolean masks, clipping and number formatting. Division by zero always returns null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    covar_pop,
    format_number,
    lit,
    rint,
    sqrt,
    translate,
    try_divide,
    var_pop,
    when,
)


def percent(
    part: Column | str, total: Column | str, digits: int | None = None
) -> Column:
    """Compute ``part / total * 100``, optionally rounded like NumPy: scale, round half to even, scale back."""
    percentage = try_divide(part, total) * 100
    return percentage if digits is None else rint(percentage * 10**digits) / 10**digits


def compare_mask(
    value: Column, op: Callable[[Column, object], Column], other: object
) -> Column:
    """Apply a comparison such as ``operator.eq``, returning false instead of null for missing values."""
    return coalesce(op(value, other), lit(False))


def clip_upper(value: Column, bound: Column | float | None) -> Column:
    """Cap values at ``bound``. Unlike ``least``, this preserves nulls."""
    return when(value > lit(bound), lit(bound)).otherwise(value)


def format_count(count: Column | str) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def format_fixed(value: Column | str, digits: int) -> Column:
    """Format a number with fixed decimals, rounding its exact binary value half to even, as Python does."""
    return translate(format_number(value, digits), ",", "")


def format_percent(value: Column | str, digits: int = 1) -> Column:
    """Format a percentage with fixed decimals and a percent sign."""
    return concat(format_fixed(value, digits), lit("%"))


def chi_square(
    hits_a: Column, size_a: Column, hits_b: Column, size_b: Column
) -> Column:
    """Compute Pearson's uncorrected chi-square statistic for two groups' hit counts; null if a marginal total is 0."""
    hits_a, size_a, hits_b, size_b = (
        count.cast("double") for count in (hits_a, size_a, hits_b, size_b)
    )
    size, hits = size_a + size_b, hits_a + hits_b
    return try_divide(
        size * (hits_a * size_b - hits_b * size_a) ** 2,
        size_a * size_b * hits * (size - hits),
    )


def correlation(a: Column | str, b: Column | str) -> Column:
    """Compute the Pearson correlation as an aggregate; null rather than an error if either column is constant."""
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(
        has_variance, try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))
    )
