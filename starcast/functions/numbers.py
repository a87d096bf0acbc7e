"""Numeric validation, strict parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_finite(col_name: str) -> Column:
    """Check that a column is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.expr(f"{col_name} IS NOT NULL AND abs({col_name}) < double('inf')")


def finite_or(col_name: str, default: float | None = None) -> Column:
    """Return the column as a double if it is finite, otherwise ``default``."""
    default_sql = "NULL" if default is None else f"{float(default)!r}D"
    return F.expr(
        f"if(abs(double({col_name})) < double('inf'), double({col_name}), {default_sql})"
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal, or return null. A plain cast would also accept ``NaN`` or ``4d``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer written without a decimal point, or return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round9(value: Column) -> Column:
    """Round to nine decimals, half away from zero, so floating-point noise cannot affect rankings.

    Uses plain arithmetic because the built-in ``round`` allocates a BigDecimal for every row.
    """
    scaled = (value * 1e9 + F.signum(value) * 0.5).cast("long")
    return F.when(F.abs(value) < 1e9, scaled / 1e9).otherwise(value)


def floor_power_of_ten(count: Column) -> Column:
    """Round a positive integer down to the nearest power of ten."""
    return F.rpad(F.lit("1"), F.length(count.cast("string")), F.lit("0")).cast("long")
