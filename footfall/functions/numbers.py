"""Sum and division helpers that stay exact for large row counts and large values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, greatest, lit, when


def total(value: Column | str) -> Column:
    """Aggregate: sum the values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def decimal_sum(value: Column) -> Column:
    """Aggregate: sum 64-bit integers into a decimal that may exceed 64 bits, returning 0 if there are none.

    The high and low 32 bits are summed separately to avoid a decimal addition per row.
    """
    radix = lit(2**32)
    return total(call_function("div", value, radix)).cast(
        "decimal(20,0)"
    ) * radix + total(value % radix)


def try_cast_long(value: Column) -> Column:
    """Cast a high-precision total to ``bigint`` for output, returning null in the rare case that it overflows."""
    return value.try_cast("bigint")


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating toward zero. 0 / 0 returns 0."""
    return call_function("div", dividend, greatest(divisor, lit(1)))


def rounded_quotient(dividend: Column, divisor: Column, precision: int) -> Column:
    """Divide two integers into a ``decimal(precision, 2)``, rounding half away from zero.

    Floating-point and decimal division already round, and double rounding gives wrong results just
    below a midpoint. The hundredths are therefore computed from the exact remainder. 0 / 0 returns 0.
    """
    divisor = greatest(divisor, lit(1))
    remainder = (dividend % divisor).cast("bigint")
    rounding_offset = when(remainder < 0, -divisor).otherwise(divisor)
    hundredths = truncated_quotient(remainder * 200 + rounding_offset, divisor * 2)
    integer_part = truncated_quotient(dividend, divisor)
    return (integer_part + hundredths * expr("0.01BD")).cast(f"decimal({precision},2)")
