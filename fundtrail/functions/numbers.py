"""Expressions for parsing and validating numbers in provider data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, when

# Strings treated as null in any column. A lone "-" is not one of them.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain cast would also accept "1d", "0x1p3" and "NAN", so validate against these patterns first.
_NUMBER = (
    r"\A *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf|infinity)) *+\z"
)
_NUMBER_WITH_THOUSANDS = r"\A *+[+-]?+\d{1,3}+(?:,\d{3})++(?:\.\d++)?+ *+\z"

# Round sums to this many decimal places so that summation order cannot affect ties or threshold checks.
_DECIMALS = 9


def null_if_missing(text: Column) -> Column:
    """Replace `MISSING_TOKENS` with null, leaving all other text unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_number(text: Column) -> Column:
    """Check for decimal notation, scientific notation or infinity, with an optional sign and surrounding spaces."""
    return text.rlike(_NUMBER)


def parse_number(text: Column, thousands: bool = False) -> Column:
    """Parse text as a double, returning null if invalid. Set `thousands` to allow separators, as in `1,250.00`."""
    number = when(is_number(text), text.cast("double"))
    if thousands:
        number = number.when(
            text.rlike(_NUMBER_WITH_THOUSANDS), replace(text, lit(",")).cast("double")
        )
    return number


def is_finite(number: Column | str) -> Column:
    """Check whether a value is neither infinite nor NaN. Null input returns null."""
    return F.abs(number) < float("inf")


def is_finite_positive(column: str) -> Column:
    """Check whether a value is finite and greater than zero. Null input returns null."""
    return (col(column) > 0) & (col(column) < float("inf"))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with zero, preserving the column's type."""
    return coalesce(number, lit(0))


def round_float_noise(number: Column | str) -> Column:
    """Round a sum or difference to remove floating-point noise."""
    return F.round(number, _DECIMALS)
