"""Jobs that read, clean and validate provider data: landing files and the raw record archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtrail.operators import cleaning, feed_quality
from fundtrail.operators.cleaning import DEFAULT_ROW_CAP, CleaningRules
from fundtrail.session import resolve_output_folder
from fundtrail.sources import provider_files
from fundtrail.sources.landing import read_landing
from fundtrail.sources.tables import read_table


def scan_holdings_csv(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Parse provider files from the table or a landing directory into string records."""
    return provider_files.scan_files(*_read_files_and_funds(spark, data_dir, landing))


def malformed_files(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """List the files of registered funds that cannot be parsed as CSV, with the failure reason."""
    return provider_files.malformed_files(
        *_read_files_and_funds(spark, data_dir, landing)
    )


def clean_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    thousands: bool = False,
    landing: str | None = None,
) -> DataFrame:
    """Parse each file into typed holdings rows, dropping zero weights, rows beyond `max_rows`, and footers."""
    return cleaning.clean_files(
        *_read_files_and_funds(spark, data_dir, landing),
        CleaningRules(max_rows, thousands),
    )


def clean_raw_records(
    spark: SparkSession, data_dir: str, *, max_rows: int | None = DEFAULT_ROW_CAP
) -> DataFrame:
    """Clean archived raw records, already split into fields, into typed holdings rows."""
    records = cleaning.records_from_archive(read_table(spark, data_dir, "raw_records"))
    return cleaning.clean_records(records, CleaningRules(max_rows))


def clean_raw_records_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive with no row cap, keeping amounts that have thousands separators."""
    records = cleaning.records_from_archive(read_table(spark, data_dir, "raw_records"))
    return cleaning.clean_records(records, cleaning.LOSSLESS)


def cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    output: str | None = None,
) -> DataFrame:
    """Audit the archived records dropped by cleaning, and quarantine each with its drop reason."""
    archive = read_table(spark, data_dir, "raw_records")
    rules = CleaningRules(max_rows)
    quarantine = feed_quality.quarantine_table(
        spark, resolve_output_folder(spark, output, "quarantine")
    )
    quarantine.replace(
        feed_quality.with_drop_reason(archive, rules).filter(col("reason").isNotNull())
    )
    return feed_quality.cleaning_audit(archive, quarantine.read())


def numeric_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived values that fail numeric parsing, per fund and numeric column."""
    return feed_quality.numeric_loss_report(read_table(spark, data_dir, "raw_records"))


def locate_header_rows(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Detect each file's header row, for registering new funds and fixing outdated registry entries."""
    return feed_quality.locate_header_rows(
        *_read_files_and_funds(spark, data_dir, landing)
    )


def propose_header_fixes(
    spark: SparkSession, data_dir: str, *, evidence: int = 2, landing: str | None = None
) -> DataFrame:
    """Propose corrected registry entries for funds whose header row has moved in their latest files."""
    return feed_quality.propose_header_fixes(
        *_read_files_and_funds(spark, data_dir, landing), evidence
    )


def header_drift(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Detect when a provider adds, drops, renames or reorders columns."""
    return feed_quality.header_drift(*_read_files_and_funds(spark, data_dir, landing))


def reconcile_skipped_files(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    landing: str | None = None,
) -> DataFrame:
    """Reconcile provider files against stored snapshots to find restatements that ingestion skips."""
    holdings = read_table(spark, data_dir, "holdings")
    return feed_quality.reconcile_files(
        *_read_files_and_funds(spark, data_dir, landing),
        holdings,
        CleaningRules(max_rows),
    )


def _read_files_and_funds(
    spark: SparkSession, data_dir: str, landing: str | None
) -> tuple[DataFrame, DataFrame]:
    files = (
        read_landing(spark, landing)
        if landing
        else read_table(spark, data_dir, "holdings_files")
    )
    return files, read_table(spark, data_dir, "funds")
