"""Jobs that build a streaming job's tables by replaying the stored history through it in `deliveries` batches."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY
from fundtrail.session import resolve_output_folder
from fundtrail.sources.tables import read_holdings, read_table
from fundtrail.streaming.aggregates import (
    CountryExposureStream,
    FundStatsStream,
    LandingActivityStream,
)
from fundtrail.streaming.holdings import (
    SnapshotChangeStream,
    TopHoldingsStream,
    YieldAlertStream,
)
from fundtrail.streaming.job import StreamJob
from fundtrail.streaming.replay import Feed, replay
from fundtrail.streaming.requests import UnservedRequestStream


def stream_country_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Incrementally update country exposure from incoming holdings, including snapshots that arrive weeks late."""
    job = CountryExposureStream(
        spark, resolve_output_folder(spark, output, "country-exposure")
    )
    return _replay_holdings(
        job, data_dir, deliveries, "location", "weight_pct", "ytm_pct"
    )


def stream_fund_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Incrementally update each fund's coverage statistics without rescanning the history."""
    job = FundStatsStream(spark, resolve_output_folder(spark, output, "fund-stats"))
    return _replay_holdings(job, data_dir, deliveries)


def stream_top_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Maintain a table of each fund's current top ten holdings as snapshots arrive."""
    job = TopHoldingsStream(spark, resolve_output_folder(spark, output, "top-holdings"))
    return _replay_holdings(
        job,
        data_dir,
        deliveries,
        "name",
        "location",
        "weight_pct",
        "ytm_pct",
        "maturity",
    )


def stream_yield_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a held bond's yield moves by `threshold` percentage points."""
    job = YieldAlertStream(
        spark, resolve_output_folder(spark, output, "yield-alerts"), threshold
    )
    return _replay_holdings(job, data_dir, deliveries, "id", *POSITION_KEY, "ytm_pct")


def stream_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Maintain change counts between consecutive pulls, correcting them when a snapshot arrives late."""
    job = SnapshotChangeStream(
        spark, resolve_output_folder(spark, output, "snapshot-changes")
    )
    return _replay_holdings(job, data_dir, deliveries, *POSITION_KEY, "weight_pct")


def stream_landing_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Compute hourly feed metrics: landed file count and size, failed downloads and late arrivals."""
    job = LandingActivityStream(
        spark, resolve_output_folder(spark, output, "landing-activity")
    )
    replay(job, _create_files_feed(spark, data_dir), deliveries=deliveries)
    return job.result()


def stream_unserved_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Match ingest requests to landed files and report requested funds whose file did not arrive in time."""
    job = UnservedRequestStream(
        spark, resolve_output_folder(spark, output, "unserved-requests")
    )
    runs_feed = Feed("runs", read_table(spark, data_dir, "run_requests"), "started_at")
    replay(job, runs_feed, _create_files_feed(spark, data_dir), deliveries=deliveries)
    job.close()
    return job.result()


def _create_files_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed("files", read_table(spark, data_dir, "holdings_files"), "landed_at")


def _replay_holdings(
    job: StreamJob, data_dir: str, deliveries: int, *columns: str
) -> DataFrame:
    holdings = read_holdings(job.spark, data_dir).select(
        *SNAPSHOT_KEY, *columns, "created_at"
    )
    replay(job, Feed("holdings", holdings, "created_at"), deliveries=deliveries)
    return job.result()
