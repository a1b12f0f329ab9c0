"""Clean raw provider text into typed holdings rows.

The input is *records*: rows with a `source_row`, the eleven `raw_` columns, and `columns_present`, the number of
those columns in the source file. Missing-value tokens in the text columns are already null. The order of the
three filters matters: zero-weight rows do not count toward the row cap, while sparse records do.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, transform

from fundtrail.functions.barrier import pushdown_barrier
from fundtrail.functions.dates import as_date
from fundtrail.functions.numbers import null_if_missing, parse_number
from fundtrail.scaling.lineage import materialize
from fundtrail.scaling.ordering import top_n_per_group, number_rows
from fundtrail.schema import (
    HEADERS,
    HOLDINGS,
    NUMBER_HEADERS,
    SNAPSHOT_KEY,
    TEXT_HEADERS,
    VALUE_COLUMNS,
    raw,
)
from fundtrail.sources.provider_files import (
    DEFERRED,
    FILE_KEY,
    read_by_size,
    explode_data_records,
    is_large,
    parse_files,
    get_registered_files,
)

# Conventional limit on the rows kept per file. Applied only when a caller opts in.
DEFAULT_ROW_CAP = 1000


@dataclass(frozen=True)
class CleaningRules:
    """`max_rows` caps the rows kept per file (None for no cap); `thousands` parses `1,250.00` as a number."""

    max_rows: int | None = None
    thousands: bool = False


STANDARD = CleaningRules()
LOSSLESS = CleaningRules(thousands=True)


def archived_column_count() -> Column:
    """Count the columns in an archived row's source file; in the archive, null means the column was absent."""
    return sum(col(raw(column)).isNotNull().cast("int") for column in VALUE_COLUMNS)


def records_from_archive(raw_records: DataFrame) -> DataFrame:
    """Convert archived rows to records, excluding rows from files without a weight column."""
    text_columns = {
        raw(column): null_if_missing(col(raw(column))) for column in TEXT_HEADERS
    }
    return raw_records.filter(has_weight_column()).withColumns(
        {"columns_present": archived_column_count()} | text_columns
    )


def records_from_frame(df: DataFrame) -> DataFrame:
    """Convert a DataFrame with a `source_row` and the provider's column headers to records."""
    if HEADERS["weight_pct"] not in df.columns:
        raise ValueError(f"holdings need a {HEADERS['weight_pct']!r} column")
    present_columns = {
        column: col(f"`{header}`")
        for column, header in HEADERS.items()
        if header in df.columns
    }
    return df.select(
        "source_row",
        lit(len(present_columns)).alias("columns_present"),
        *(
            null_if_missing(present_columns.get(c, lit(None)).cast("string")).alias(
                raw(c)
            )
            for c in VALUE_COLUMNS
        ),
    )


def with_snapshot_keys(
    rows: DataFrame, etf_code: str, date_of_pull: date | str | None = None
) -> DataFrame:
    """Add the `etf_code` and `date_of_pull` snapshot key columns. The date defaults to today."""
    pull_date = as_date(date_of_pull or date.today())
    return rows.withColumns({"etf_code": lit(etf_code), "date_of_pull": lit(pull_date)})


def coerce_numerics(records: DataFrame, thousands: bool = False) -> DataFrame:
    """Add the six numeric columns under their schema names; unparseable values become null."""
    raw_values = array(*map(raw, NUMBER_HEADERS))
    return (
        records.withColumn(
            "numbers",
            pushdown_barrier(
                transform(raw_values, lambda text: parse_number(text, thousands))
            ),
        )
        .withColumns(
            {
                column: get("numbers", index)
                for index, column in enumerate(NUMBER_HEADERS)
            }
        )
        .drop("numbers")
    )


def rename_columns(records: DataFrame) -> DataFrame:
    """Rename the five text columns to their schema names. Values are not trimmed or otherwise changed."""
    return records.withColumnsRenamed({raw(column): column for column in TEXT_HEADERS})


def has_weight_column() -> Column:
    """Check whether an archived row's source file had the weight column, the only required column."""
    return col(raw("weight_pct")).isNotNull()


def has_zero_weight() -> Column:
    """Check whether the weight is exactly zero. A null weight is not zero."""
    return col("weight_pct").eqNullSafe(0.0)


def is_sparse() -> Column:
    """Check whether a row, such as a footer, has fewer than half of its file's columns populated.

    The fund code and pull date count as two columns that are always populated.
    """
    non_null_count = sum(
        col(column).isNotNull().cast("int") for column in VALUE_COLUMNS
    )
    return 2 * (non_null_count + len(SNAPSHOT_KEY)) < col("columns_present") + len(
        SNAPSHOT_KEY
    )


def drop_zero_weight(rows: DataFrame) -> DataFrame:
    """Drop zero-weight rows, keeping negative and null weights."""
    return rows.filter(~has_zero_weight())


def cap_rows(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Keep the first `max_rows` rows of each snapshot, in file order."""
    return (
        rows
        if max_rows is None
        else top_n_per_group(rows, SNAPSHOT_KEY, ["source_row"], max_rows).drop("place")
    )


def drop_sparse_rows(rows: DataFrame) -> DataFrame:
    """Drop footers and other rows that are mostly empty."""
    return rows.filter(~is_sparse())


def conform_schema(rows: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Select the keys, `source_row` and the eleven value columns, adding missing value columns as null."""
    missing_columns = {
        c: lit(None).cast(HOLDINGS[c].dataType)
        for c in VALUE_COLUMNS
        if c not in rows.columns
    }
    return rows.withColumns(missing_columns).select(*keys, "source_row", *VALUE_COLUMNS)


def clean_records(records: DataFrame, rules: CleaningRules = STANDARD) -> DataFrame:
    """Apply all cleaning steps to records. Each snapshot must come from a single file."""
    return conform_schema(
        drop_sparse_rows(
            cap_rows(_cast_and_drop_zero_weight(records, rules), rules.max_rows)
        )
    )


def clean_frame(
    df: DataFrame,
    etf_code: str,
    date_of_pull: date | str | None = None,
    rules: CleaningRules = STANDARD,
) -> DataFrame:
    """Clean one snapshot that is already loaded as a DataFrame; see `records_from_frame`."""
    return clean_records(
        with_snapshot_keys(records_from_frame(df), etf_code, date_of_pull), rules
    )


def clean_files_with_faults(
    files: DataFrame, funds: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Read and clean the files of registered funds, parsing each once and reporting capped rows and invalid files.

    Valid holdings satisfy `is_kept`. Rows beyond the cap are flagged `over_cap`, and each invalid file produces one
    placeholder row with its `fault` and `diagnosis`.
    """
    return read_by_size(
        files,
        lambda batch, spread: _clean_opened(
            parse_files(get_registered_files(batch, funds)), rules, spread
        ),
    )


def materialize_cleaned_files(
    files: DataFrame, funds: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Materialize the rows of `clean_files_with_faults`, scanning file contents once unless some are very large.

    There is no pre-scan for large files. The first pass emits a placeholder for each, and only those need a second.
    """
    registered_files = get_registered_files(files, funds)
    is_large_file = is_large(files.sparkSession)
    rows = materialize(
        _clean_opened(
            parse_files(registered_files, defer=is_large_file), rules, spread=False
        ),
        bulk=True,
    )
    is_deferred = col("fault").eqNullSafe(DEFERRED)
    if rows.filter(is_deferred).isEmpty():
        return rows
    large_file_rows = _clean_opened(
        parse_files(get_registered_files(files.filter(is_large_file), funds)),
        rules,
        spread=True,
    )
    return rows.filter(~is_deferred).union(materialize(large_file_rows, bulk=True))


def is_kept() -> Column:
    """Check whether a row from `clean_files_with_faults` is a valid holding within the row cap."""
    return col("source_row").isNotNull() & ~col("over_cap")


def clean_files(
    files: DataFrame, funds: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Convert each valid file of a registered fund to holdings rows."""
    return conform_schema(
        clean_files_with_faults(files, funds, rules).filter(is_kept()), FILE_KEY
    )


def _clean_opened(
    parsed_files: DataFrame, rules: CleaningRules, spread: bool
) -> DataFrame:
    is_valid_file = col("fault").isNull()
    rows = _cast_and_drop_zero_weight(
        explode_data_records(parsed_files, is_valid_file, spread), rules
    )
    if rules.max_rows is None:
        rows = rows.withColumn("over_cap", lit(False))
    else:
        # Unless a file was split across partitions, its rows are colocated and can be numbered without a shuffle.
        rows = materialize(rows, bulk=True) if spread else rows
        numbered = number_rows(
            rows, ["file_id"], ["source_row"], "place", known_to_fit=not spread
        )
        rows = numbered.withColumn("over_cap", col("place") > rules.max_rows)
    is_kept_or_capped = col("source_row").isNotNull() & (col("over_cap") | ~is_sparse())
    return conform_schema(
        rows.filter(is_kept_or_capped | ~is_valid_file),
        [*FILE_KEY, "fault", "diagnosis", "over_cap"],
    )


def _cast_and_drop_zero_weight(records: DataFrame, rules: CleaningRules) -> DataFrame:
    return drop_zero_weight(rename_columns(coerce_numerics(records, rules.thousands)))
