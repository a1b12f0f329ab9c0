"""Data quality checks on provider feeds, to detect changes and data loss that loading does not report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from fundtrail.functions import csv_text
from fundtrail.functions.barrier import pushdown_barrier
from fundtrail.functions.numbers import (
    MISSING_TOKENS,
    is_number,
    null_if_missing,
    null_to_zero,
    parse_number,
)
from fundtrail.operators import cleaning
from fundtrail.operators.cleaning import STANDARD, CleaningRules
from fundtrail.operators.snapshots import join_snapshot_rows
from fundtrail.scaling.joins import join_null_safe
from fundtrail.scaling.lineage import materialize
from fundtrail.scaling.ordering import (
    top_n_per_group,
    last_value_before,
    materialize_for_ordering,
)
from fundtrail.schema import (
    NUMBER_HEADERS,
    POSITION_KEY,
    RAW_RECORDS,
    SNAPSHOT_KEY,
    TEXT_HEADERS,
    raw,
)
from fundtrail.sources import provider_files
from fundtrail.sources.committed import CommittedTable
from fundtrail.sources.provider_files import FILE_KEY, MALFORMED_FILE

DROP_REASONS = ("no_weight_column", "zero_weight", "over_cap", "sparse")

_COMPARISON_COLUMNS = [*POSITION_KEY, "weight_pct", "ytm_pct", "price"]


def with_drop_reason(
    raw_records: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Add a `reason` column stating why cleaning drops each archived row, or null if the row is kept."""
    text_columns = {
        column: null_if_missing(col(raw(column))) for column in TEXT_HEADERS
    }
    parsed_rows = cleaning.coerce_numerics(raw_records, rules.thousands).withColumns(
        text_columns | {"columns_present": cleaning.archived_column_count()}
    )

    is_over_cap = lit(False)
    if rules.max_rows is not None:
        # Find only the cutoff row of each file that reaches the cap, to avoid sorting the wide rows.
        with_weight = raw_records.filter(cleaning.has_weight_column()).withColumn(
            "weight_pct", _parse_weight(rules)
        )
        eligible = cleaning.drop_zero_weight(with_weight)
        within_cap = top_n_per_group(
            eligible.select(*SNAPSHOT_KEY, "source_row"),
            SNAPSHOT_KEY,
            ["source_row"],
            rules.max_rows,
        )
        cutoffs = within_cap.filter(col("place") == rules.max_rows).withColumnRenamed(
            "source_row", "cut"
        )
        parsed_rows = parsed_rows.join(materialize(cutoffs), SNAPSHOT_KEY, "left")
        is_over_cap = (col("source_row") > col("cut")) | (rules.max_rows == 0)

    drop_conditions = (
        ~cleaning.has_weight_column(),
        cleaning.has_zero_weight(),
        is_over_cap,
        cleaning.is_sparse(),
    )
    reason = coalesce(
        *(
            when(condition, name)
            for condition, name in zip(drop_conditions, DROP_REASONS)
        )
    )
    return parsed_rows.select(*raw_records.columns, reason.alias("reason"))


def quarantine_table(spark: SparkSession, path: str) -> CommittedTable:
    """Open the quarantine table, which stores dropped records unchanged along with their `reason`."""
    return CommittedTable(spark, path, f"{RAW_RECORDS.toDDL()}, reason string")


def cleaning_audit(
    raw_records: DataFrame, dropped: DataFrame, rules: CleaningRules = STANDARD
) -> DataFrame:
    """Count each snapshot's records by cleaning outcome, and sum the weight dropped by the row cap.

    `dropped` contains the records that have a `reason`, as in the quarantine table. The remaining records are
    counted without being parsed.
    """
    reason = col("reason")
    return (
        dropped.unionByName(raw_records.select(*SNAPSHOT_KEY), allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count_if(reason.isNull()).alias("num_records"),
            *(count_if(reason == name).alias(name) for name in DROP_REASONS),
            (count_if(reason.isNull()) - count(reason)).alias("kept"),
            null_to_zero(F.sum(when(reason == "over_cap", _parse_weight(rules)))).alias(
                "weight_over_cap"
            ),
        )
    )


def numeric_loss_report(raw_records: DataFrame) -> DataFrame:
    """Count the absent, missing, parsed and lost (unparseable) values per fund and numeric column."""
    fields = raw_records.withColumnsRenamed(
        {raw(column): column for column in NUMBER_HEADERS}
    ).unpivot("etf_code", list(NUMBER_HEADERS), "column_name", "text")
    text = col("text")
    parse_status = (
        when(text.isNull(), "absent")
        .when(is_number(text), "parsed")
        .when(text.isin(*MISSING_TOKENS), "missing")
        .otherwise("lost")
    )
    is_unparseable = col("fate") == "lost"
    status_counts = (
        fields.withColumn("fate", parse_status)
        .groupBy(
            "etf_code",
            "column_name",
            "fate",
            when(is_unparseable, text).alias("lost_text"),
        )
        .agg(count("*").alias("fields"))
    )
    return status_counts.groupBy("etf_code", "column_name").agg(
        *(
            null_to_zero(F.sum(when(col("fate") == name, col("fields")))).alias(name)
            for name in ("absent", "missing", "parsed", "lost")
        ),
        F.min(when(is_unparseable, struct(-col("fields"), "lost_text")))[
            "lost_text"
        ].alias("commonest_lost"),
    )


def locate_header_rows(files: DataFrame, funds: DataFrame) -> DataFrame:
    """Find each file's first record with a weight header, and flag in `agrees` whether it matches the registry."""
    matches_registry = (col("found_row") == col("header_row")).eqNullSafe(True)
    detected_headers = _detect_header_row(files).join(funds, "etf_code", "left")
    return detected_headers.select(
        "file_id",
        "etf_code",
        "found_row",
        "header_row",
        matches_registry.alias("agrees"),
    )


def propose_header_fixes(
    files: DataFrame, funds: DataFrame, min_files: int = 2
) -> DataFrame:
    """Return corrected registry entries, with the `old_header_row`, for funds whose header row has moved.

    The fund's latest `min_files` files with a header must all have it on the same new row, so a single outlier
    or conflicting files produce no proposal.
    """
    detected_headers = _detect_header_row(files).filter(col("found_row").isNotNull())
    confirmed_headers = (
        top_n_per_group(
            detected_headers,
            ["etf_code"],
            [desc("landed_at"), desc("file_id")],
            min_files,
        )
        .groupBy("etf_code", "found_row")
        .count()
        .filter(col("count") == min_files)
    )
    return (
        funds.withColumnRenamed("header_row", "old_header_row")
        .join(confirmed_headers, "etf_code")
        .filter(col("found_row") != col("old_header_row"))
        .select(
            "etf_code",
            "name",
            "url",
            col("found_row").alias("header_row"),
            "old_header_row",
        )
    )


def header_drift(files: DataFrame, funds: DataFrame) -> DataFrame:
    """Detect schema drift: well-formed files whose header differs from the fund's previous well-formed file."""
    registered_files = provider_files.get_registered_files(
        files.filter(col("body").isNotNull()), funds
    )
    headers, fits_in_task = materialize_for_ordering(
        provider_files.parse_files(registered_files).select(
            "file_id", "etf_code", "landed_at", "header", "fault"
        )
    )
    well_formed = headers.filter(~col("fault").eqNullSafe(MALFORMED_FILE))
    with_previous = last_value_before(
        well_formed,
        ["etf_code"],
        ["landed_at", "file_id"],
        struct("file_id", "header"),
        "previous",
        fits_in_task,
    )
    return with_previous.filter(col("header") != col("previous.header")).select(
        "file_id",
        "etf_code",
        col("previous.file_id").alias("previous_file_id"),
        sort_array(array_except("header", "previous.header")).alias("added"),
        sort_array(array_except("previous.header", "header")).alias("removed"),
    )


def reconcile_files(
    files: DataFrame,
    funds: DataFrame,
    holdings: DataFrame,
    rules: CleaningRules = STANDARD,
) -> DataFrame:
    """Reconcile files against their stored snapshots to detect restatements that were skipped.

    Rows are compared as multisets on ticker, name, weight, yield and price. Files without a stored snapshot
    are not parsed.
    """
    stored_counts = materialize(
        join_snapshot_rows(holdings, files.select(*SNAPSHOT_KEY).distinct())
        .groupBy(*SNAPSHOT_KEY, *_COMPARISON_COLUMNS)
        .agg(count("*").alias("in_store"))
    )
    snapshot_sizes = materialize(
        stored_counts.groupBy(*SNAPSHOT_KEY).agg(F.sum("in_store").alias("store_rows"))
    )
    cleaned_rows = cleaning.clean_files(
        files.join(snapshot_sizes, SNAPSHOT_KEY, "left_semi"), funds, rules
    )
    incoming_counts = cleaned_rows.groupBy(*FILE_KEY, *_COMPARISON_COLUMNS).agg(
        count("*").alias("in_file")
    )
    file_totals = (
        join_null_safe(
            incoming_counts, stored_counts, SNAPSHOT_KEY + _COMPARISON_COLUMNS, "left"
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("in_file").alias("file_rows"),
            F.sum(least("in_file", null_to_zero("in_store"))).alias("matching_rows"),
        )
    )
    return file_totals.join(snapshot_sizes, SNAPSHOT_KEY).select(
        *FILE_KEY,
        "matching_rows",
        (col("file_rows") - col("matching_rows")).alias("only_in_file"),
        (col("store_rows") - col("matching_rows")).alias("only_in_store"),
    )


def _parse_weight(rules: CleaningRules) -> Column:
    return parse_number(col(raw("weight_pct")), rules.thousands)


def _detect_header_row(files: DataFrame) -> DataFrame:
    """Return each distinct file's header record index as `found_row`, or null if it cannot be reliably detected."""
    header_index = when(
        ~csv_text.has_unclosed_quote("records"),
        provider_files.find_header_index(col("records")),
    )
    return (
        provider_files.deduplicate_files(files.filter(col("body").isNotNull()))
        .withColumn("records", csv_text.split_records("body"))
        .withColumn("place", pushdown_barrier(header_index))
        .select(*FILE_KEY, "landed_at", nullif("place", lit(-1)).alias("found_row"))
    )
