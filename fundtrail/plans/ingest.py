"""Jobs that ingest provider files and historical holdings into a store.

`store` is the store directory; a new one is created if omitted. Unless noted otherwise, a new store is seeded
from `holdings`. `max_rows` limits the rows kept per file (None for no limit); the ingest log records how many
rows were truncated.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fundtrail.functions.dates import as_date, utc_date
from fundtrail.operators import (
    cleaning,
    coverage,
    ingest,
    loading,
    restating,
    snapshots,
)
from fundtrail.operators.cleaning import DEFAULT_ROW_CAP, CleaningRules
from fundtrail.operators.ingest import OUTCOME_COLUMNS, Ingest
from fundtrail.operators.position_master import PositionMaster
from fundtrail.scaling.lineage import materialize
from fundtrail.schema import SNAPSHOT_KEY
from fundtrail.session import new_work_folder, resolve_output_folder
from fundtrail.sources.provider_files import CAUSE_COLUMNS, FILE_KEY
from fundtrail.sources.registry import FundRegistry
from fundtrail.sources.store import HoldingsStore
from fundtrail.sources.tables import read_table, table_path
from fundtrail.streaming.ingest import IngestStream
from fundtrail.streaming.replay import Feed, replay


def ingest_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    date_of_pull: str,
    etf_codes: Sequence[str] | None = None,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Ingest one pull date for all registered funds, or only `etf_codes`, and return the outcome per fund."""
    outcomes = _create_ingest(spark, data_dir, store, max_rows).daily(
        _read_files(spark, data_dir), date_of_pull, etf_codes
    )
    return outcomes.select(*SNAPSHOT_KEY, *OUTCOME_COLUMNS)


def ingest_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    date_of_pull: str,
    etf_codes: Sequence[str] | None = None,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Run the daily ingest and return the counts and codes of successful, skipped and failed funds."""
    outcomes = _create_ingest(spark, data_dir, store, max_rows).daily(
        _read_files(spark, data_dir), date_of_pull, etf_codes
    )
    return ingest.summarize(outcomes, etf_codes)


def ingest_requested_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Execute all scheduled and manual runs against one store and return the outcome per run and fund."""
    runs = read_table(spark, data_dir, "run_requests")
    outcomes = _create_ingest(spark, data_dir, store, max_rows).requested(
        runs, _read_files(spark, data_dir)
    )
    return outcomes.select("run_id", *SNAPSHOT_KEY, *OUTCOME_COLUMNS)


def summarize_requested_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Execute all scheduled and manual runs and summarize the outcomes of each run's requested funds."""
    outcomes = ingest_requested_runs(spark, data_dir, max_rows=max_rows, store=store)
    return ingest.summarize_runs(outcomes, read_table(spark, data_dir, "run_requests"))


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    parts: int = 1,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Backfill the landed files for all funds and dates and return the outcome per file."""
    loader = replace(_create_ingest(spark, data_dir, store, max_rows), parts=parts)
    return loader.backfill(_read_files(spark, data_dir)).select(
        *FILE_KEY, *OUTCOME_COLUMNS
    )


def quarantine_failed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Run a backfill and quarantine failed files with their cause, such as a shifted header or a truncated file."""
    loader = replace(_create_ingest(spark, data_dir, store, max_rows), quarantine=True)
    outcomes = loader.backfill(_read_files(spark, data_dir))
    return outcomes.filter(col("status") == ingest.FAILED).select(
        *FILE_KEY, "reason", *CAUSE_COLUMNS
    )


def apply_restatements(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Replace stored snapshots with later restatements, retain superseded rows for audit, and list all snapshots."""
    target = _create_store(spark, data_dir, store)
    restating.apply_restatements(
        target, _read_files(spark, data_dir), read_table(spark, data_dir, "funds")
    )
    return restating.summarize_restatements(target)


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Ingest files as a stream, restarting it between deliveries, and return the rows appended to the store."""
    job = IngestStream(
        _create_ingest(spark, data_dir, store, max_rows),
        new_work_folder(spark, "ingest-stream"),
    )
    replay(
        job,
        Feed("files", _read_files(spark, data_dir), "landed_at"),
        deliveries=deliveries,
    )
    return job.result().drop("id", "created_at")


def ingest_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    parts: int = 2,
    stop_at_part: int = 1,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Simulate crash recovery: interrupt a backfill mid-write, rerun it, and list the stored snapshots.

    The failure is injected at the worst-case point, after a part's files are written but before they are committed.
    """

    def inject_failure(part: int) -> None:
        if part == stop_at_part:
            raise InterruptedError

    loader = _create_ingest(spark, data_dir, store, max_rows)
    files = _read_files(spark, data_dir)
    with suppress(InterruptedError):
        replace(loader, parts=parts, before_commit=inject_failure).backfill(files)
    loader.backfill(files)

    snapshot_stats = (
        loader.store.read()
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("num_rows"), F.sum("weight_pct").alias("total_weight"))
    )
    flagged_stats = loading.mark_stored(
        snapshot_stats, read_table(spark, data_dir, "holdings")
    )
    return flagged_stats.select(
        *snapshot_stats.columns, (~col("stored")).alias("is_new")
    )


def ingest_added_funds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Backfill before and after applying the registry edits, and return the files loaded only by the second run."""
    loader = _create_ingest(spark, data_dir, store, max_rows)
    files = _read_files(spark, data_dir)
    registry = loader.store.registry.start_with(loader.funds)
    initial_outcomes = replace(loader, funds=registry.read()).backfill(files)
    registry.apply(read_table(spark, data_dir, "fund_edits"))
    rerun_outcomes = replace(loader, funds=registry.read()).backfill(files)
    return (
        rerun_outcomes.filter(col("status") == ingest.SUCCESS)
        .join(
            initial_outcomes.select("file_id", col("reason").alias("earlier_reason")),
            "file_id",
        )
        .select(*SNAPSHOT_KEY, "file_id", "earlier_reason", "num_rows")
    )


def ingest_then_top_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = snapshots.DEFAULT_TOP_N,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Run a backfill, then read each fund's top holdings from the same store."""
    loader = _create_ingest(spark, data_dir, store, max_rows)
    loader.backfill(_read_files(spark, data_dir))
    return snapshots.top_holdings(loader.store.read(), top_n)


def failing_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run a backfill and return the funds whose latest pulls all failed, with the failure reasons."""
    return ingest.find_failing_feeds(
        ingest_backfill(spark, data_dir, max_rows=max_rows, store=store)
    )


def fund_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered funds with their header row positions and landed file counts."""
    files = read_table(spark, data_dir, "holdings_files")
    return loading.get_fund_delivery_stats(read_table(spark, data_dir, "funds"), files)


def select_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run request to its funds and flag unregistered codes, without ingesting anything."""
    funds = read_table(spark, data_dir, "funds")
    requested_funds = ingest.select_funds(
        read_table(spark, data_dir, "run_requests"), funds
    )
    return requested_funds.join(funds, "etf_code", "left").select(
        "run_id",
        *SNAPSHOT_KEY,
        col("header_row").isNotNull().alias("registered"),
        "url",
        "header_row",
    )


def skip_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed snapshots that are pending ingestion, without parsing any files."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("holdings_files", "holdings", "funds")
    )
    return loading.find_pending_snapshots(*tables)


def load_holdings_store(
    spark: SparkSession, data_dir: str, *, bulk_before: str, store: str | None = None
) -> DataFrame:
    """Migrate the history to an empty store with a bulk load followed by a catch-up load, and read it back."""
    holdings = read_table(spark, data_dir, "holdings")
    path = resolve_output_folder(spark, store, "store")
    bulk_df = holdings.filter(col("date_of_pull") < as_date(bulk_before))
    for batch_df in (bulk_df, holdings):
        loading.append_snapshots(HoldingsStore.create(spark, path), batch_df)
    return HoldingsStore(spark, path).loads.read().drop("id")


def reject_duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = DEFAULT_ROW_CAP,
    store: str | None = None,
) -> DataFrame:
    """Load the cleaned archive into an empty store and report which snapshots are rejected for duplicate bond keys."""
    target = HoldingsStore.create(spark, resolve_output_folder(spark, store, "store"))
    return loading.append_snapshots(target, _clean_archive(spark, data_dir, max_rows))


def append_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Append the cleaned archive's new, valid snapshots to the history and return each fund's updated coverage."""
    target = _create_store(spark, data_dir, store)
    loading.append_snapshots(target, _clean_archive(spark, data_dir, max_rows))
    return coverage.fund_stats(target.read())


def upsert_fund_registry(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected entries into the persisted registry and return the outcome per fund."""
    registry = FundRegistry(spark, resolve_output_folder(spark, output, "registry"))
    registry.start_with(read_table(spark, data_dir, "funds"))
    return registry.apply(read_table(spark, data_dir, "fund_edits"))


def merge_position_master(
    spark: SparkSession,
    data_dir: str,
    *,
    boundaries: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Build the master table of all positions ever held by merging batches split on the UTC date of `created_at`."""
    master = PositionMaster(
        spark, resolve_output_folder(spark, output, "position-master")
    )
    remaining = read_table(spark, data_dir, "holdings")
    for boundary in boundaries:
        in_batch = utc_date("created_at") < as_date(boundary)
        master.merge(remaining.filter(in_batch))
        remaining = remaining.filter(~in_batch)
    master.merge(remaining)
    return master.read()


def _create_store(
    spark: SparkSession, data_dir: str, store: str | None
) -> HoldingsStore:
    return HoldingsStore.create(
        spark,
        resolve_output_folder(spark, store, "store"),
        table_path(data_dir, "holdings"),
    )


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings_files")


def _create_ingest(
    spark: SparkSession, data_dir: str, store: str | None, max_rows: int | None
) -> Ingest:
    return Ingest(
        _create_store(spark, data_dir, store),
        read_table(spark, data_dir, "funds"),
        CleaningRules(max_rows),
    )


def _clean_archive(
    spark: SparkSession, data_dir: str, max_rows: int | None
) -> DataFrame:
    records = cleaning.records_from_archive(read_table(spark, data_dir, "raw_records"))
    return materialize(
        cleaning.clean_records(records, CleaningRules(max_rows)), bulk=True
    )
