"""Exact integer and decimal arithmetic that avoids floating point and is independent of ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column

AVERAGE_SCALE = 6

# Plain numeric notation: no exponent, thousands separators or surrounding whitespace.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a plain decimal string, rounding half away from zero; null on invalid input or overflow."""
    text = as_column(text)
    return F.when(
        text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )


def parse_int(text: ColumnOrName) -> Column:
    """Parse a plain integer string as a 32-bit integer; null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def safe_divisor(divisor: ColumnOrName, *, strict: bool = False) -> Column:
    """Replace a zero divisor with null, or fail the job on zero if ``strict`` is set."""
    divisor = as_column(divisor)
    on_zero = F.raise_error("Division by zero") if strict else F.lit(None)
    return F.when(divisor == 0, on_zero).otherwise(divisor)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a 64-bit integer, truncated toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def high_precision_sum(values: ColumnOrName, scale: int) -> Column:
    """Sum a column with 38-digit precision, so that even a trillion extreme values don't overflow."""
    return F.sum(as_column(values).cast(f"decimal(28,{scale})"))


def integer_average(values: ColumnOrName) -> Column:
    """Average a 32-bit integer column, truncating toward zero; null if there are no non-null values."""
    return integer_divide(
        high_precision_sum(values, 0), safe_divisor(F.count(as_column(values)))
    ).cast("int")


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` rounded half away from zero to six decimal places, with up to 18 integer digits.

    Spark's division rounds to an inferred scale, so rounding its result can introduce a double-rounding error.
    Truncating the quotient to seven decimal places instead never affects the final rounding.
    """
    total = as_column(total)
    count = safe_divisor(count)
    digits = AVERAGE_SCALE + 1
    fraction = integer_divide(total % count * 10**digits, count) * F.lit(
        Decimal(1).scaleb(-digits)
    )
    return (integer_divide(total, count) + fraction).cast(
        f"decimal(38,{AVERAGE_SCALE})"
    )


def decimal_average(values: ColumnOrName, scale: int) -> Column:
    """Average decimals of the given scale exactly, to six decimal places; null if there are no non-null values."""
    return exact_mean(high_precision_sum(values, scale), F.count(as_column(values)))


def format_amount(amount: ColumnOrName, decimals: int = 2) -> Column:
    """Format an amount like ``-1,234.57`` regardless of locale, rounding half away from zero."""
    return F.format_number(F.round(as_column(amount), decimals), decimals)


def hash_bucket(value: ColumnOrName, num_buckets: int) -> Column:
    """Hash a value to a deterministic bucket in ``[0, num_buckets)``; null for null input."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(num_buckets)).cast("int")
    )
