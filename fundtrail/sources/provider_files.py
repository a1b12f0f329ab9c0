"""Parse provider CSV files with different preambles and column orders in a single job.

Each file is one row with its text in `body`. It is parsed within its partition, so work is parallelized by file
and only whole files are shuffled. Very large files are the exception: their records are repartitioned first.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    exists,
    get,
    is_valid_utf8,
    least,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    size,
    struct,
    transform,
    when,
)

from fundtrail.functions import csv_text
from fundtrail.functions.barrier import pushdown_barrier
from fundtrail.functions.numbers import null_if_missing
from fundtrail.schema import HEADERS, SNAPSHOT_KEY, raw
from fundtrail.session import max_group_rows, shuffle_partitions

FILE_KEY = ["file_id", *SNAPSHOT_KEY]
CAUSE_COLUMNS = ["cause", "record_number"]

MISSING_FILE = "missing_file"
MALFORMED_FILE = "malformed_file"
MISSING_WEIGHT_COLUMN = "missing_weight_column"
DEFERRED = "deferred"

# Deliberately low estimate, used to detect from file size when a file may have too many records for one task.
_BYTES_PER_RECORD = 16


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by `file_id`. The shuffle also distributes files from one fund or input split across all tasks."""
    return files.dropDuplicates(["file_id"])


def get_registered_files(files: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the deduplicated files of registered funds, each with its fund's `header_row`."""
    return deduplicate_files(
        files.join(funds.select("etf_code", "header_row"), "etf_code")
    )


def is_large(spark: SparkSession) -> Column:
    """Return a predicate that is true for files too large to parse in one task."""
    return (
        octet_length("body") > _BYTES_PER_RECORD * max_group_rows(spark)
    ).eqNullSafe(True)


def read_by_size(
    files: DataFrame, read_fn: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `read_fn(files, repartition)` to regular files and any large files, repartitioning only the latter."""
    is_large_file = is_large(files.sparkSession)
    if files.filter(is_large_file).isEmpty():
        return read_fn(files, False)
    return read_fn(files.filter(~is_large_file), False).unionByName(
        read_fn(files.filter(is_large_file), True)
    )


def parse_header_names(record: Column) -> Column:
    """Parse a header record into column names."""
    return transform(csv_text.split_fields(record), csv_text.unquote)


def find_header_index(records: Column) -> Column:
    """Return the zero-based index of the first record containing the weight header, or -1 if there is none."""
    weight_header = HEADERS["weight_pct"]

    def is_header(record: Column) -> Column:
        is_candidate = replace(record, lit('"')).contains(weight_header)
        return is_candidate & array_contains(parse_header_names(record), weight_header)

    return array_position(transform(records, is_header), True).cast("int") - 1


def parse_files(files: DataFrame, defer: Column | bool = False) -> DataFrame:
    """Replace `body` and `header_row` with the parsed `header`, the `data` records and the file's `fault`, if any.

    A file is malformed if it is not valid UTF-8, ends before its header, has an unclosed quote, or has a data
    record with more fields than the header. For malformed files and files without a weight column, `diagnosis`
    contains the `cause` and, where applicable, the offending `record_number` (zero-based, like `header_row`).
    Files matching `defer` are not parsed and get the fault `DEFERRED`.
    """
    records = col("records")
    header = col("header")
    header_row = col("header_row")
    defer = lit(defer)
    data_start = least(header_row, size(records)) + 2
    unclosed_quote = csv_text.has_unclosed_quote(records)

    def has_extra_fields(record: Column) -> Column:
        return csv_text.has_more_fields_than(record, size(header))

    fault = (
        when(defer, DEFERRED)
        .when(col("body").isNull(), MISSING_FILE)
        .when(
            header.isNull()
            | ~col("is_utf8")
            | unclosed_quote
            | exists("data", has_extra_fields),
            MALFORMED_FILE,
        )
        .when(~array_contains(header, HEADERS["weight_pct"]), MISSING_WEIGHT_COLUMN)
    )

    def make_diagnosis(cause: str, record_number: Column | None = None) -> Column:
        return struct(
            lit(cause).alias("cause"),
            lit(record_number).cast("int").alias("record_number"),
        )

    header_index = find_header_index(records)
    first_long_pos = array_position(transform("data", has_extra_fields), True)
    diagnosis = (
        when(size(records) == 0, make_diagnosis("empty_file"))
        .when(unclosed_quote, make_diagnosis("unclosed_quote", size(records) - 1))
        .when(
            ~header_index.isin(-1, header_row),
            make_diagnosis("header_moved", header_index),
        )
        .when(header.isNull(), make_diagnosis("no_header_record"))
        .when(
            first_long_pos > 0,
            make_diagnosis("long_record", header_row + first_long_pos),
        )
        .when(~col("is_utf8"), make_diagnosis("not_utf8"))
        .otherwise(make_diagnosis(MISSING_WEIGHT_COLUMN))
    )
    return (
        files.withColumn(
            "records",
            csv_text.split_records(coalesce(when(~defer, col("body")), lit(""))),
        )
        .withColumns(
            {
                "header": parse_header_names(get(records, header_row)),
                "is_utf8": is_valid_utf8("body"),
            }
        )
        .withColumn("data", F.slice(records, data_start, size(records)))
        .withColumn("fault", pushdown_barrier(fault))
        .withColumn(
            "diagnosis", when(~col("fault").isin(MISSING_FILE, DEFERRED), diagnosis)
        )
        .drop("body", "header_row", "records", "is_utf8")
    )


def explode_data_records(
    parsed_files: DataFrame, is_readable: Column, repartition: bool
) -> DataFrame:
    """Return one row of `raw_` columns per data record, numbered from 1 in `source_row`.

    Absent columns, fields missing from short records and missing-value tokens all become null; `columns_present`
    counts the known headers in the file. A file that fails `is_readable` or has no data produces a single row
    with a null `source_row`, to preserve its `fault`. With `repartition`, each file's records are distributed
    across all tasks before their fields are parsed.
    """
    known_headers = lit(list(HEADERS.values()))
    column_indices = transform(
        known_headers, lambda name: array_position("header", name).cast("int") - 1
    )
    raw_values = transform("places", lambda index: get("fields", index))
    cleaned_values = transform(transform(raw_values, csv_text.unquote), null_if_missing)
    records = parsed_files.withColumn("places", column_indices).select(
        *FILE_KEY,
        "fault",
        "diagnosis",
        "places",
        posexplode_outer(when(is_readable, col("data"))),
    )
    if repartition:
        records = records.repartition(
            shuffle_partitions(parsed_files.sparkSession), "file_id", "pos"
        )
    return (
        records.withColumn(
            "fields", pushdown_barrier(csv_text.split_fields(col("col")))
        )
        .withColumn("texts", pushdown_barrier(cleaned_values))
        .select(
            *FILE_KEY,
            "fault",
            "diagnosis",
            (col("pos") + 1).alias("source_row"),
            size(array_remove("places", -1)).alias("columns_present"),
            *(
                get("texts", index).alias(raw(column))
                for index, column in enumerate(HEADERS)
            ),
        )
    )


def scan_files(files: DataFrame, funds: DataFrame) -> DataFrame:
    """Read the data records of registered funds' files as strings, skipping malformed files."""
    is_well_formed = ~col("fault").eqNullSafe(MALFORMED_FILE)

    def read_records(df: DataFrame, repartition: bool) -> DataFrame:
        return explode_data_records(
            parse_files(get_registered_files(df, funds)), is_well_formed, repartition
        )

    return (
        read_by_size(files, read_records)
        .filter(col("source_row").isNotNull())
        .drop("fault", "diagnosis", "columns_present")
    )


def malformed_files(files: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the malformed files that `scan_files` skips, each with its `cause` and `record_number`."""
    parsed_files = parse_files(get_registered_files(files, funds))
    return parsed_files.filter(col("fault") == MALFORMED_FILE).select(
        *FILE_KEY, "diagnosis.*"
    )
