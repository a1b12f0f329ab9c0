"""Column expressions shared by the text operators."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract_all,
    transform,
)

from fundtrail.functions.barrier import pushdown_barrier

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on whitespace. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(f"{NON_SPACE}+"), 0)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string and parsed once during query planning."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if referenced repeatedly or in an array lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each struct field as a column, overwriting any of the same name. Filters on them cause no recomputation."""
    temp_column = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_column, pushdown_barrier(struct_column))
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)
