"""Master table of every position each fund has held, updated incrementally without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date

from fundtrail.schema import POSITION_KEY, POSITION_MASTER
from fundtrail.sources.committed import CommittedTable

_KEY = ["etf_code", *POSITION_KEY]
_LAST_KNOWN_COLUMNS = ["last_date", "last_id", "weight_pct", "ytm_pct", "price"]


def merge_positions(master: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of holdings into the position master.

    Each position takes its values from the row with the lowest id on its latest date. Storing that id makes
    the merge idempotent and independent of batch boundaries and order.
    """
    pull_date = col("date_of_pull")
    updates = batch.withColumns(
        {"first_date": pull_date, "last_date": pull_date, "last_id": col("id")}
    )
    columns = [*_KEY, "first_date", *_LAST_KNOWN_COLUMNS]
    recency_sort_key = struct(-unix_date("last_date"), *_LAST_KNOWN_COLUMNS)
    candidates = master.select(*columns).union(updates.select(*columns))
    positions = candidates.groupBy(*_KEY).agg(
        F.min("first_date").alias("first_date"),
        *(F.min(recency_sort_key)[c].alias(c) for c in _LAST_KNOWN_COLUMNS)
    )
    latest_fund_dates = candidates.groupBy("etf_code").agg(
        F.max("last_date").alias("fund_date")
    )
    return (
        positions.join(latest_fund_dates, "etf_code")
        .withColumn("is_held", col("last_date") == col("fund_date"))
        .select(*POSITION_MASTER.names)
    )


class PositionMaster:
    """Persisted position master. Each merge commits a new version, so a failure leaves the previous one intact."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommittedTable(spark, path, POSITION_MASTER)

    def merge(self, batch: DataFrame) -> None:
        """Upsert the batch's positions and flag positions that are no longer held."""
        commit_number = self._table.next_number()
        self._table.replace(merge_positions(self._table.read(), batch), commit_number)

    def read(self) -> DataFrame:
        """Return each position's first and last dates, last known values and `is_held` flag."""
        return self._table.read().drop("last_id")
