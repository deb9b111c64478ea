"""Exact money arithmetic.

The ledger stores doubles, whose sums depend on the order of addition. Totals are therefore
computed on decimals rounded to cents, and only the result is cast back to double.

Doubles can exceed the decimal range, so money is a struct of `cents` (a decimal) and `vast` (a double
for overflow). Each value is stored entirely in one field, without truncation. Overflow values have no
cent precision to lose, and a total that includes one is as precise as the double it is reported in.
"""

import functools
import math
import operator

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"
HALF_CENT = 0.005
MONEY_FIELDS = ("cents", "vast")

# Larger magnitudes go in the `vast` field. This leaves decimal sums headroom for 10^11 values at the threshold.
OVERFLOW_THRESHOLD = 1e25

# Rounding error tolerance when a few doubles cancel out, relative to the largest operand.
_RELATIVE_EPSILON = 2.0**-51


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < math.inf


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money_struct(cents: Column, overflow: Column) -> Column:
    return F.struct(cents.alias("cents"), overflow.alias("vast"))


def to_money(value: Column | str) -> Column:
    """Convert a double to a money struct, rounding half up to cents. Null input gives null `cents`."""
    value = _to_column(value)
    is_overflow = F.abs(value) > OVERFLOW_THRESHOLD
    return money_struct(
        F.when(is_overflow, 0.0).otherwise(value).cast(MONEY_TYPE),
        F.when(is_overflow, value).otherwise(0.0),
    )


def to_double(money: Column | str) -> Column:
    return _to_column(money)["cents"].cast("double") + _to_column(money)["vast"]


def round_to_cents(value: Column | str) -> Column:
    """Round half up to cents as a double. Comparisons match those of the exact decimals and are much faster."""
    return F.round(value, 2)


def sum_of(
    money: Column | str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum money structs into a money struct. An empty sum has null `cents`."""
    parts = (_to_column(money)[field] for field in MONEY_FIELDS)
    sums = (F.sum(part if where is None else F.when(where, part)) for part in parts)
    return money_struct(
        *(total if over is None else total.over(over) for total in sums)
    )


def sum_money(money: Column | str, where: Column | None = None) -> Column:
    """Sum money structs into a double. An empty sum is 0."""
    return F.coalesce(to_double(sum_of(money, where)), F.lit(0.0))


def times(money: Column | str, factor: Column | int) -> Column:
    return money_struct(*(_to_column(money)[field] * factor for field in MONEY_FIELDS))


def net(*values: Column) -> Column:
    """Sum a few doubles, rounding each to cents first. Overflow values that cancel within rounding error net to 0."""
    cents, overflow = (
        [to_money(value)[field] for value in values] for field in MONEY_FIELDS
    )
    small = functools.reduce(operator.add, cents).cast("double")
    large = functools.reduce(operator.add, overflow)
    tolerance = F.greatest(*map(F.abs, overflow)) * _RELATIVE_EPSILON
    return (
        F.when(F.abs(large) <= tolerance, small)
        .when(F.abs(small + large) <= tolerance, 0.0)
        .otherwise(small + large)
    )


def mean_money(total: Column, count: Column) -> Column:
    """Divide a non-negative money total by a count and return a double rounded half up to cents.

    Decimal division keeps only six decimal places, which can incorrectly round up a mean just below
    a half cent. This uses integer division instead, on 64-bit values unless the total is too large.
    """
    dividend = total["cents"] * 200 + count
    divisor = count * 2
    long_quotient = F.call_function("div", dividend.cast("long"), divisor)
    decimal_quotient = (dividend - dividend % divisor) / divisor
    cents = F.when(total["cents"] < 10**16, long_quotient.cast("double")).otherwise(
        decimal_quotient.cast("double")
    )
    return cents / 100 + total["vast"] / count


def money_text(value: Column) -> Column:
    """Format an amount with two decimal places and no scientific notation."""
    return F.when(
        F.abs(value) > OVERFLOW_THRESHOLD, F.format_string("%.2f", value)
    ).otherwise(value.cast(MONEY_TYPE).cast("string"))
