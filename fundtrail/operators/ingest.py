"""Ingest landed files into the store and log the outcome of every attempt.

Every type of run is expressed as a set of *attempts*: a snapshot, its candidate file if there is one, and a
`turn` sort key that orders the attempts for that snapshot. All attempts are resolved in one query plan, without
looping over funds, files or runs. The first valid attempt stores the snapshot, and later ones are skipped as
already loaded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundtrail.functions.dates import as_date, utc_date
from fundtrail.functions.numbers import null_to_zero
from fundtrail.operators.cleaning import (
    STANDARD,
    CleaningRules,
    is_kept,
    materialize_cleaned_files,
)
from fundtrail.operators.loading import is_duplicate_key, mark_stored
from fundtrail.operators.snapshots import filter_by_dates, collect_pull_dates
from fundtrail.scaling.id_filter import IdFilter
from fundtrail.scaling.lineage import (
    materialize,
    materialize_and_measure,
    working_tables,
)
from fundtrail.scaling.ordering import last_value_before, materialize_for_ordering
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY
from fundtrail.session import shuffle_partitions
from fundtrail.sources.committed import Write
from fundtrail.sources.provider_files import (
    CAUSE_COLUMNS,
    FILE_KEY,
    MISSING_FILE,
    deduplicate_files,
)
from fundtrail.sources.store import HoldingsStore

SUCCESS, SKIPPED, FAILED = STATUSES = ("success", "skipped", "failed")

UNKNOWN_FUND = "unknown_fund"
ALREADY_LOADED = "already_loaded"
NO_ROWS = "no_rows"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
# These mean the store rejected the snapshot. Any other reason means none could be built, which is a failure.
_SKIP_REASONS = (ALREADY_LOADED, NULL_KEY, DUPLICATE_KEY)

OUTCOME_COLUMNS = ["status", "reason", "num_rows"]
_DETAILED_OUTCOME_COLUMNS = [*OUTCOME_COLUMNS, "rows_cut", *CAUSE_COLUMNS]


@dataclass(frozen=True)
class Ingest:
    """Runs ingestion for one store and fund registry. Outcomes are returned and also written to `store.log`.

    Each outcome has a `status`, a `reason` (null on success), the number of rows stored (`num_rows`) and the
    number dropped by the row cap (`rows_cut`). Failures also have a `cause`, which adds detail for unreadable files.

    Args:
        store: The target store. Existing snapshots are never overwritten.
        funds: The fund registry, with the columns of `schema.FUNDS`.
        rules: The cleaning rules applied to each file.
        parts: Number of batches per run. Each batch commits its snapshots together with their outcomes. An
            interrupted run keeps its committed batches, and the next run loads only the rest.
        quarantine: Whether to copy failed files to `store.quarantine`.
        before_commit: Hook called with the index of a batch that is staged but not yet visible, for example to
            check that a lock is still held. Raising an exception aborts the batch and ends the run.
    """

    store: HoldingsStore
    funds: DataFrame
    rules: CleaningRules = STANDARD
    parts: int = 1
    quarantine: bool = False
    before_commit: Callable[[int], None] | None = None

    def __post_init__(self) -> None:
        if self.parts < 1:
            raise ValueError("a run needs at least one part")

    def funds_due(
        self, date_of_pull: date | str, etf_codes: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the registry entries of funds with no stored snapshot for a date, optionally only `etf_codes`."""
        selected_funds = (
            self.funds
            if etf_codes is None
            else self.funds.filter(col("etf_code").isin(list(etf_codes)))
        )
        stored_codes = (
            filter_by_dates(self.store.read(), [date_of_pull])
            .select("etf_code")
            .distinct()
        )
        return selected_funds.join(stored_codes, "etf_code", "left_anti")

    def daily(
        self,
        files: DataFrame,
        date_of_pull: date | str | None = None,
        etf_codes: Sequence[str] | None = None,
    ) -> DataFrame:
        """Load each fund's latest file for a date (today by default) and return one outcome per fund.

        If `etf_codes` is None, all registered funds are loaded. An empty list loads none.
        """
        pull_date = as_date(date_of_pull or date.today())
        codes = self.funds.select("etf_code")
        if etf_codes is not None:
            requested_codes = array_distinct(
                array_compact(lit(list(etf_codes)).cast("array<string>"))
            )
            codes = self.store.spark.tvf.explode(requested_codes).toDF("etf_code")
        landed_files = filter_by_dates(files, [pull_date])
        latest_files = landed_files.groupBy("etf_code").agg(
            F.max(_landing_order())["file_id"].alias("file_id")
        )
        attempts = codes.join(latest_files, "etf_code", "left").withColumns(
            {"date_of_pull": lit(pull_date), "turn": lit(0)}
        )
        with working_tables(self.store.spark):
            return self._run(attempts, landed_files, [pull_date]).select(
                *SNAPSHOT_KEY, *_DETAILED_OUTCOME_COLUMNS
            )

    def backfill(self, files: DataFrame) -> DataFrame:
        """Attempt to load the files for all funds and dates in landing order, and return one outcome per file."""
        attempts = files.select(*FILE_KEY, _landing_order().alias("turn")).distinct()
        with working_tables(self.store.spark):
            return self._run(attempts, files, collect_pull_dates(files)).select(
                *FILE_KEY, *_DETAILED_OUTCOME_COLUMNS
            )

    def requested(self, runs: DataFrame, files: DataFrame) -> DataFrame:
        """Execute daily runs in start-time order, each using only the files that had landed when it started."""
        dates = collect_pull_dates(
            runs.select(utc_date("started_at").alias("date_of_pull"))
        )
        landed_files = filter_by_dates(files, dates)
        with working_tables(self.store.spark):
            attempts = _with_latest_file(select_funds(runs, self.funds), landed_files)
            with_sort_key = attempts.withColumn("turn", struct("started_at", "run_id"))
            return self._run(with_sort_key, landed_files, dates).select(
                "run_id", *SNAPSHOT_KEY, *_DETAILED_OUTCOME_COLUMNS
            )

    def _run(
        self, attempts: DataFrame, files: DataFrame, dates: Sequence[date]
    ) -> DataFrame:
        first_commit = self.store.next_number()
        attempts = attempts.join(
            self.funds.select("etf_code", "header_row"), "etf_code", "left"
        )
        is_pending = col("header_row").isNotNull() & ~col("stored")
        attempts, metrics = materialize_and_measure(
            mark_stored(attempts, filter_by_dates(self.store.read(), dates)),
            pending_dates=collect_set(when(is_pending, col("date_of_pull"))),
        )

        # Parse only files that can still be stored, and only once each, even if several attempts reference them.
        pending_files = prefilter_files(
            files, attempts.filter(is_pending), metrics["pending_dates"]
        )
        rows = materialize_cleaned_files(pending_files, self.funds, self.rules)
        outcomes = _resolve_outcomes(
            attempts.join(_aggregate_file_checks(rows), "file_id", "left")
        )
        log_writes = [
            self._commit(batch, first_commit + batch, outcomes, rows, files)
            for batch in range(self.parts)
        ]
        return self.store.log.read_writes(log_writes)

    def _commit(
        self,
        batch: int,
        commit_number: int,
        outcomes: DataFrame,
        rows: DataFrame,
        files: DataFrame,
    ) -> Write:
        """Publish one batch's snapshots and outcomes under a single commit marker, and return its log write."""
        store = self.store
        in_batch = pmod(xxhash64(*SNAPSHOT_KEY), lit(self.parts)) == batch
        writes = store.log.stage_append(outcomes.filter(in_batch), commit_number)
        log_write = writes[-1]
        batch_log = store.log.read_writes([log_write])
        successes = batch_log.filter(col("status") == SUCCESS)
        if not successes.isEmpty():
            writes += store.stage(
                rows.filter(is_kept()).join(successes, "file_id", "left_semi"),
                commit_number,
            )
        if self.quarantine:
            failures = batch_log.filter(col("status") == FAILED).join(
                store.quarantine.read(), "file_id", "left_anti"
            )
            writes += store.quarantine.stage_append(
                _join_failed_files(failures, files), commit_number
            )
        if self.before_commit:
            self.before_commit(batch)
        store.publish(commit_number, *writes)
        return log_write


def prefilter_files(
    files: DataFrame, attempts: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Filter to the files referenced by `attempts` without a shuffle, allowing a few false positives.

    `dates` are the pull dates of the attempts.
    """
    date_filter = col("date_of_pull").isNull() | col("date_of_pull").isin(list(dates))
    return IdFilter(attempts, "file_id").passed(files.filter(date_filter))


def explode_fund_codes(runs: DataFrame) -> DataFrame:
    """Return one row per run and distinct non-null code in its `etf_codes`, with the run's pull date."""
    return runs.select(
        "run_id",
        "started_at",
        explode(array_distinct(array_compact("etf_codes"))).alias("etf_code"),
        utc_date("started_at").alias("date_of_pull"),
    )


def select_funds(runs: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each run's requested funds: its `etf_codes`, registered or not, or all funds if the list is null."""
    # Join all-fund runs to the registry on a shard key, so neither side has to fit in one task.
    num_shards = lit(shuffle_partitions(runs.sparkSession))
    full_runs = runs.filter(col("etf_codes").isNull()).withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    registry = funds.select(
        "etf_code", pmod(F.hash("etf_code"), num_shards).alias("shard")
    )
    return explode_fund_codes(runs).union(
        full_runs.join(registry, "shard").select(
            "run_id", "started_at", "etf_code", utc_date("started_at")
        )
    )


def summarize(outcomes: DataFrame, etf_codes: Sequence[str] | None = None) -> DataFrame:
    """Return one run's fund count and codes for each of the three statuses, including those with no funds.

    Codes follow the order of `etf_codes` if provided, and are sorted otherwise.
    """
    statuses = outcomes.sparkSession.tvf.explode(lit(list(STATUSES))).toDF("status")
    code_position = array_position(
        lit(list(etf_codes or [])).cast("array<string>"), col("etf_code")
    )
    summary = _aggregate_fund_codes(
        outcomes.withColumn("place", code_position), statuses
    )
    return summary.orderBy(array_position(lit(list(STATUSES)), col("status")))


def summarize_runs(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the same summary as `summarize` for each run, from the outcomes of `Ingest.requested`."""
    code_positions = runs.select(
        "run_id", posexplode(array_distinct("etf_codes")).alias("place", "etf_code")
    )
    statuses = runs.select(
        "run_id",
        explode(lit(list(STATUSES))).alias("status"),
        utc_date("started_at").alias("date_of_pull"),
    )
    return _aggregate_fund_codes(
        outcomes.join(code_positions, ["run_id", "etf_code"], "left"), statuses
    )


def find_failing_feeds(outcomes: DataFrame) -> DataFrame:
    """Find funds for which no file could be stored after `last_good_date`, which is null if none ever was.

    Accepts outcomes from any runs, such as a store's full log, and reports the number of `failed_dates` and
    their `reasons`.
    """
    pull_date = col("date_of_pull")
    is_stored = (col("status") == SUCCESS) | (col("reason") == ALREADY_LOADED)
    reasons = sort_array(array_distinct(flatten(collect_set("reasons"))))
    return (
        outcomes.groupBy(*SNAPSHOT_KEY)
        .agg(F.max(is_stored).alias("good"), collect_set("reason").alias("reasons"))
        .withColumn(
            "last_good_date",
            F.max(when(col("good"), pull_date)).over(Window.partitionBy("etf_code")),
        )
        .filter(coalesce(pull_date > col("last_good_date"), pull_date.isNotNull()))
        .groupBy("etf_code", "last_good_date")
        .agg(count("*").alias("failed_dates"), reasons.alias("reasons"))
    )


def _landing_order() -> Column:
    return struct("landed_at", "file_id")


def _with_latest_file(requests: DataFrame, files: DataFrame) -> DataFrame:
    """As-of join each request to the latest `file_id` for its snapshot that landed at or before the run's start."""
    file_arrivals = files.select(*FILE_KEY, col("landed_at").alias("at")).distinct()
    timeline, fits_in_task = materialize_for_ordering(
        requests.withColumn("at", col("started_at")).unionByName(
            file_arrivals, allowMissingColumns=True
        )
    )
    order_by = ["at", asc_nulls_last("file_id"), "run_id"]
    return (
        last_value_before(
            timeline, SNAPSHOT_KEY, order_by, col("file_id"), "last_file", fits_in_task
        )
        .filter(col("run_id").isNotNull())
        .select(*requests.columns, col("last_file").alias("file_id"))
    )


def _aggregate_fund_codes(outcomes: DataFrame, groups: DataFrame) -> DataFrame:
    """Count and list the fund codes for each row of `groups`, sorted by `place` and then by code point."""
    sorted_codes = sort_array(
        collect_list(when(col("etf_code").isNotNull(), struct("place", "etf_code")))
    )
    return (
        outcomes.select(*groups.columns, "place", "etf_code")
        .unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(
            count("etf_code").alias("num_funds"),
            sorted_codes["etf_code"].alias("codes"),
        )
        .withColumn(
            "codes",
            when(col("num_funds") > 0, array_join("codes", ", ")).otherwise("None"),
        )
    )


def _join_failed_files(failures: DataFrame, files: DataFrame) -> DataFrame:
    """Return the deduplicated failed files with their failure reason and cause."""
    failures = materialize(
        failures.select(*FILE_KEY, "reason", *CAUSE_COLUMNS).distinct()
    )
    candidate_files = deduplicate_files(
        prefilter_files(files, failures, collect_pull_dates(failures))
    )
    return candidate_files.join(failures.drop(*SNAPSHOT_KEY), "file_id")


def _aggregate_file_checks(rows: DataFrame) -> DataFrame:
    """Aggregate the output of `materialize_cleaned_files` into the checks that determine each file's outcome."""
    file_cols = ["file_id", "fault", "diagnosis.cause", "diagnosis.record_number"]
    return (
        rows.groupBy(*file_cols, *POSITION_KEY)
        .agg(count_if(is_kept()).alias("copies"), count_if("over_cap").alias("cut"))
        .groupBy("file_id", "fault", *CAUSE_COLUMNS)
        .agg(
            F.sum("copies").alias("num_rows"),
            F.sum("cut").alias("rows_cut"),
            F.max(is_duplicate_key(col("copies"))).alias("has_duplicates"),
        )
    )


def _resolve_outcomes(attempts: DataFrame) -> DataFrame:
    """Convert attempts, already joined with their file checks, into log rows."""
    validation_reason = (
        when(col("header_row").isNull(), UNKNOWN_FUND)
        .when(col("stored"), ALREADY_LOADED)
        .when(col("file_id").isNull(), MISSING_FILE)
        .when(col("fault").isNotNull(), col("fault"))
        .when(null_to_zero("num_rows") == 0, NO_ROWS)
        .when(col("date_of_pull").isNull(), NULL_KEY)
        .when(col("has_duplicates"), DUPLICATE_KEY)
    )
    reason = col("reason")
    checked_attempts = attempts.withColumn("reason", validation_reason)
    first_successes = (
        checked_attempts.filter(reason.isNull())
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("turn").alias("won_at"))
    )
    is_after_success = col("turn") > col("won_at")
    status = (
        when(reason.isNull(), SUCCESS)
        .when(reason.isin(*_SKIP_REASONS), SKIPPED)
        .otherwise(FAILED)
    )
    return (
        checked_attempts.join(first_successes, SNAPSHOT_KEY, "left")
        .withColumn("reason", when(is_after_success, ALREADY_LOADED).otherwise(reason))
        .select(
            (
                "run_id"
                if "run_id" in attempts.columns
                else lit(None).cast("long").alias("run_id")
            ),
            *FILE_KEY,
            status.alias("status"),
            reason,
            when(status == FAILED, coalesce("cause", reason)).alias("cause"),
            when(status == FAILED, col("record_number")).alias("record_number"),
            *(
                when(reason.isNull(), col(name)).otherwise(0).alias(name)
                for name in ("num_rows", "rows_cut")
            ),
            current_timestamp().alias("logged_at"),
        )
    )
