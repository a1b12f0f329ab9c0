"""Detect requested funds whose holdings file does not arrive on time."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when

from fundtrail.functions.dates import utc_date
from fundtrail.operators.ingest import explode_fund_codes
from fundtrail.operators.snapshots import filter_by_dates, collect_pull_dates
from fundtrail.schema import SNAPSHOT_KEY
from fundtrail.sources.committed import CommittedTable, KeyedTable
from fundtrail.streaming.job import TableStreamJob

_WINDOW_BEFORE_START = timedelta(hours=24)
_WINDOW_AFTER_START = timedelta(hours=1)
_REQUEST_KEY = ["run_id", *SNAPSHOT_KEY, "started_at"]


class UnservedRequestStream(TableStreamJob):
    """Matches a stream of ingest runs with a stream of landed files, and reports each unserved request once.

    A request is a (run, fund) pair. It is served by a file with a non-null body for that fund and the run's UTC
    date that landed between 24 hours before and one hour after the run's start. Both streams may arrive out of
    order, so an unmatched request stays pending and is re-evaluated whenever a file arrives for its snapshot.
    `overdue` returns the provisionally unserved requests at any time, and `close` writes the final report.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        request_schema = "run_id bigint, etf_code string, started_at timestamp"
        landing_schema = "etf_code string, date_of_pull date, last_early timestamp, first_due timestamp"
        state_schema = f"{request_schema}, date_of_pull date, served boolean"
        self.landings = CommittedTable(
            spark, folder, landing_schema, ["date_of_pull"], name="landings"
        )
        self.table = KeyedTable(
            spark,
            folder,
            state_schema,
            ["run_id", *SNAPSHOT_KEY],
            bucket_by="date_of_pull",
            name="requests",
        )
        self.unserved = CommittedTable(spark, f"{folder}/unserved", request_schema)

    def prepare(self, runs: DataFrame, files: DataFrame) -> DataFrame:
        if not self.unserved.lacks(0):
            raise RuntimeError(f"{self.folder} was closed and takes no more input")
        landings = files.dropna(subset=["date_of_pull", "body"]).select(
            *SNAPSHOT_KEY, "landed_at"
        )
        return explode_fund_codes(runs).unionByName(landings, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.lacks(batch_id):
            return
        is_request = col("run_id").isNotNull()
        staged = self.landings.stage_append(
            _find_nearest_landings(batch_df.filter(~is_request)), batch_id
        )
        existing = self.table.read_matching(
            self.landings.read_writes(staged[-1:]).select(*SNAPSHOT_KEY)
        )
        requests = (
            existing.filter(~col("served"))
            .select(*_REQUEST_KEY)
            .union(batch_df.filter(is_request).select(*_REQUEST_KEY))
        )
        landings = filter_by_dates(
            self.landings.read_writes([*self.landings.writes(), staged[-1]]),
            collect_pull_dates(batch_df),
        )
        self.table.publish(
            batch_id,
            *staged,
            *self.table.stage_append(_mark_served(requests, landings), batch_id),
        )

    def overdue(self, now: datetime | None = None) -> DataFrame:
        """Return pending requests that are past their deadline. A matching file may still be in flight."""
        return self._open().filter(
            _offset_from_start(_WINDOW_AFTER_START)
            < (now or datetime.now(timezone.utc))
        )

    def close(self) -> None:
        """Mark both streams as ended and write the unserved requests. Call after the last `catch_up`."""
        if self.unserved.lacks(0):
            self.unserved.append(self._open(), 0)

    def result(self) -> DataFrame:
        """Read the final report, which is empty until `close` is called."""
        return self.unserved.read()

    def _open(self) -> DataFrame:
        return (
            self.table.read().filter(~col("served")).select(*self.unserved.schema.names)
        )


def _mark_served(requests: DataFrame, landings: DataFrame) -> DataFrame:
    nearest = landings.groupBy(*SNAPSHOT_KEY).agg(
        F.max("last_early").alias("last_early"), F.min("first_due").alias("first_due")
    )
    is_served = (col("last_early") >= _offset_from_start(-_WINDOW_BEFORE_START)) | (
        col("first_due") <= _offset_from_start(_WINDOW_AFTER_START)
    )
    return (
        requests.distinct()
        .join(nearest, SNAPSHOT_KEY, "left")
        .withColumn("served", is_served.eqNullSafe(True))
    )


def _offset_from_start(offset: timedelta) -> Column:
    return timestamp_micros(
        unix_micros("started_at") + offset // timedelta(microseconds=1)
    )


def _find_nearest_landings(files: DataFrame) -> DataFrame:
    """Return each snapshot's last landing time before 00:00 UTC on its pull date, and the first at or after it.

    Every request's window contains that midnight, so if any file serves the request, one of these two does.
    This avoids joining requests to individual files.
    """
    is_early = utc_date("landed_at") < col("date_of_pull")
    return files.groupBy(*SNAPSHOT_KEY).agg(
        F.max(when(is_early, col("landed_at"))).alias("last_early"),
        F.min(when(~is_early, col("landed_at"))).alias("first_due"),
    )
