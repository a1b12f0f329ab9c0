"""String expressions for tickers, names and countries."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    length,
    like,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Providers use a dash for text fields that do not apply, such as the ticker of a cash position.
PLACEHOLDER = "-"


def has_value(column: str) -> Column:
    """Check whether a column is neither null nor the placeholder."""
    return col(column).isNotNull() & (col(column) != PLACEHOLDER)


def is_bond() -> Column:
    """Check whether a row has a non-placeholder ticker and a name, so it can be tracked across dates and funds."""
    return has_value("ticker") & col("name").isNotNull()


def normalized_location() -> Column:
    """Trim and uppercase `location` to remove formatting differences in provider data."""
    return upper(trim("location"))


def country() -> Column:
    """Return the normalized location, or null if it is missing or the placeholder."""
    return nullif(normalized_location(), lit(PLACEHOLDER))


def words(text: Column | str) -> Column:
    """Return the distinct alphanumeric tokens in a text, uppercased and sorted."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(transform(tokens, upper)))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: most names are pure ASCII, where `lower` gives the same result and is several times faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def contains_fragment(lowercased_text: Column, fragment: Column) -> Column:
    """Check for a substring in text normalized with `lower_ascii`. `%` and `_` are wildcards; all else is literal."""
    pattern = replace(lower_ascii(fragment), lit("\\"), lit("\\\\"))
    return like(lowercased_text, concat(lit("%"), pattern, lit("%")))
