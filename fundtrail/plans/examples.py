"""Example jobs with fund, search and date arguments bound to values for the sample datasets."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.plans import analytics, history, ingest, models

FUND = "ALLBND"
OLD_DATE = "2025-09-01"
NEW_DATE = "2025-10-01"
PULL_DATE = "2025-10-06"


def ingest_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all funds for `PULL_DATE`."""
    return ingest.ingest_daily_run(spark, data_dir, date_of_pull=PULL_DATE)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all funds for `PULL_DATE` and return a run summary."""
    return ingest.ingest_summary(spark, data_dir, date_of_pull=PULL_DATE)


def load_holdings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the history before `OLD_DATE` into a store, then load the remainder."""
    return ingest.load_holdings_store(spark, data_dir, bulk_before=OLD_DATE)


def merge_position_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rows stored before, during and after August 2025 into the position master."""
    return ingest.merge_position_master(
        spark, data_dir, boundaries=("2025-08-01", "2025-09-01")
    )


def holdings_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings for `OLD_DATE`."""
    return history.holdings_on_date(spark, data_dir, date_of_pull=OLD_DATE)


def bond_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of one issuer's bonds in `FUND`."""
    return history.bond_history(spark, data_dir, name="valdorra", etf_code=FUND)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the snapshots for `OLD_DATE` and `NEW_DATE`."""
    return history.snapshot_diff(spark, data_dir, old_date=OLD_DATE, new_date=NEW_DATE)


def snapshot_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes from `OLD_DATE` to `NEW_DATE`."""
    return history.snapshot_diff_summary(
        spark, data_dir, old_date=OLD_DATE, new_date=NEW_DATE
    )


def top_weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest weight changes from `OLD_DATE` to `NEW_DATE`."""
    return history.top_weight_changes(
        spark, data_dir, old_date=OLD_DATE, new_date=NEW_DATE
    )


def fund_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates stored for `FUND`."""
    return history.fund_dates(spark, data_dir, etf_code=FUND)


def country_exposure_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country weight changes from `OLD_DATE` to `NEW_DATE`."""
    return analytics.country_exposure_shift(
        spark, data_dir, old_date=OLD_DATE, new_date=NEW_DATE
    )


def predict_position_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict position exits in the month after `OLD_DATE`."""
    return models.predict_position_exits(spark, data_dir, as_of=OLD_DATE)
