"""Arithmetic expressions that avoid overflow and precision loss where results must be exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT64_LIMIT = float(2**63)


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero to a bigint; return null if non-finite or out of range."""
    return F.when(
        (value >= -_INT64_LIMIT) & (value < _INT64_LIMIT), value.cast("bigint")
    )


def widen_to_decimal(value: Column | str) -> Column:
    """Cast a bigint to decimal so that sums and small multiples cannot overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers without precision loss, rounding toward negative infinity."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers without precision loss, rounding toward positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group, treating nulls as 0."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage as a double, returning null if ``denominator`` is null or 0."""
    return safe_divide(numerator.cast("double") * 100, denominator)
