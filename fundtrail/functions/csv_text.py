"""Expressions for parsing CSV text stored in a column.

Spark's CSV source cannot skip a preamble or handle a different column order per file, and `from_csv` silently
drops extra fields. These patterns never backtrack, so they run in linear time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    try_element_at,
    when,
)

_QUOTED_TEXT = r'(?>[^"]*)(?:""[^"]*)*+'
_PLAIN_TEXT = r"(?>[^,\r\n]*)"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
# An unclosed quote consumes the rest of the file, so it can only occur in the last record.
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_BOM_AND_BLANK_LINES = r"\G(?:\A\x{FEFF})?+(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"


def split_records(csv_text: Column | str) -> Column:
    """Split CSV text into records, dropping the byte order mark and lines containing only spaces and tabs."""
    return regexp_extract_all(
        csv_text, lit(rf"{_BOM_AND_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)"), 1
    )


def has_unclosed_quote(records: Column | str) -> Column:
    """Check whether the output of `split_records` ends inside a quoted field."""
    last_record = coalesce(try_element_at(records, lit(-1)), lit(""))
    return ~last_record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving any quotes; see `unquote`."""
    return regexp_extract_all(concat(lit(","), record), lit(rf",({_FIELD})"), 1)


def has_more_fields_than(record: Column, max_fields: Column) -> Column:
    """Check whether a record has more than `max_fields` fields, without splitting it."""
    extra_field_pattern = concat(
        lit(rf"\A(?:{_FIELD}(,)){{"), max_fields.cast("string"), lit("}+")
    )
    # Unlike `rlike`, `regexp_extract` recompiles a non-literal pattern only when it changes.
    return call_function("regexp_extract", record, extra_field_pattern, lit(1)) == ","


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
