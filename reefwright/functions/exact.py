"""Exact fixed-point decimal arithmetic with the performance of doubles.

A value with a fixed number of decimal places is scaled to an integer. Doubles represent integers exactly up to
2**53, so rounding ties in a quotient are detected exactly. Sums can exceed that range, so they are accumulated
as 64-bit integers and do not depend on row order. Outliers are summed separately as doubles, so that an extreme
value from a producer cannot cause an overflow and fail the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullifzero,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

ColumnOrName = Column | str

DECIMAL_PLACES = 4

# About two trillion scaled values of up to this magnitude fit in a 64-bit sum.
_MAX_REGULAR_UNITS = 2**22


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def to_fixed_point(value: ColumnOrName, places: int = DECIMAL_PLACES) -> Column:
    """Scale a value by ``10**places`` and round it to the nearest integer."""
    return rint(as_column(value) * 10.0**places)


def from_fixed_point(scaled: ColumnOrName, places: int = DECIMAL_PLACES) -> Column:
    """Convert a fixed-point value to the nearest double, normalizing negative zero to zero."""
    return as_column(scaled) / 10.0**places + 0.0


def divide_half_even(dividend: Column, divisor: Column | float) -> Column:
    """Divide two integers and round to an integer, ties to even. Return null for a zero divisor."""
    return rint(try_divide(dividend, lit(divisor)))


def divide_half_up(dividend: Column, divisor: Column | float) -> Column:
    """Divide two integers and round to an integer, ties away from zero. Return null for a zero divisor."""
    quotient = try_divide(dividend, lit(divisor))
    rounded = rint(quotient)
    return when(
        F.abs(quotient - rounded) == 0.5, quotient + signum(quotient) / 2
    ).otherwise(rounded)


def fixed_point_sums(
    value: ColumnOrName, places: int = DECIMAL_PLACES
) -> tuple[Column, Column]:
    """Return two fixed-point sum aggregates: regular values as a bigint, and outliers as a double."""
    scaled = to_fixed_point(value, places)
    is_regular = F.abs(scaled) <= _MAX_REGULAR_UNITS
    return F.sum(when(is_regular, scaled.cast("long"))), F.sum(
        when(~is_regular, scaled)
    )


def fixed_point_mean(
    regular_sum: ColumnOrName, outlier_sum: ColumnOrName, count: ColumnOrName
) -> Column:
    """Compute the mean of ``count`` values from their ``fixed_point_sums``, rounded half-up to four places."""
    total = as_column(regular_sum)
    outlier_sum = as_column(outlier_sum)
    count = nullifzero(count)
    scaled_mean = call_function("div", total, count) + call_function(
        "div", 2 * (total % count), count
    )
    return from_fixed_point(
        when(outlier_sum.isNull(), scaled_mean).otherwise(
            divide_half_up(zeroifnull(total) + outlier_sum, count)
        )
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded half-up to four places."""
    return fixed_point_mean(*fixed_point_sums(value), F.count(value))


def exact_sum(value: ColumnOrName, places: int = DECIMAL_PLACES) -> Column:
    """Aggregate function: return the sum of values that have at most ``places`` decimal places."""
    regular_sum, outlier_sum = fixed_point_sums(value, places)
    return from_fixed_point(
        coalesce(regular_sum + outlier_sum, regular_sum, outlier_sum), places
    )


def snap_to_zero(value: Column, tolerance: float = 1e-7) -> Column:
    """Replace values smaller in magnitude than ``tolerance`` with zero, to suppress floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
