"""Data quality checks on stored snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from fundtrail.functions.hashing import fingerprint
from fundtrail.operators.cleaning import DEFAULT_ROW_CAP
from fundtrail.operators.snapshots import fund_window
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY, VALUE_COLUMNS

_NULL_COUNTS = {
    "no_weight": "weight_pct",
    "no_ytm": "ytm_pct",
    "no_market_value": "market_value",
}


def snapshot_quality(holdings: DataFrame, row_cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    """Count each snapshot's nulls and ambiguous rows, and flag whether the row cap may have truncated it.

    A row is ambiguous if another has the same ticker and name, treating nulls as equal. Such rows cause join
    fan-out when snapshots are compared.
    """
    positions = holdings.groupBy(*SNAPSHOT_KEY, *POSITION_KEY).agg(
        count("*").alias("rows"),
        F.sum("weight_pct").alias("weight"),
        *(
            count_if(col(column).isNull()).alias(name)
            for name, column in _NULL_COUNTS.items()
        ),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return positions.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("rows").alias("num_holdings"),
        F.sum("weight").alias("total_weight"),
        *(F.sum(name).alias(name) for name in _NULL_COUNTS),
        count_rows_where(col("ticker").isNull() | col("name").isNull()).alias(
            "no_identity"
        ),
        count_rows_where(col("rows") > 1).alias("ambiguous_rows"),
        (F.sum("rows") == row_cap).alias("at_cap"),
    )


def stale_snapshots(holdings: DataFrame) -> DataFrame:
    """Find snapshots identical to the fund's previous one, with the date on which the data last changed.

    Snapshots are compared by row count and a 128-bit fingerprint, so only one row per snapshot is shuffled.
    """
    fingerprints = holdings.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("num_holdings"), fingerprint(VALUE_COLUMNS).alias("content")
    )
    is_stale = lag("content").over(fund_window()).eqNullSafe(col("content"))
    last_change_date = F.max(when(~col("stale"), col("date_of_pull"))).over(
        fund_window()
    )
    return (
        fingerprints.withColumn("stale", is_stale)
        .withColumn("unchanged_since", last_change_date)
        .filter("stale")
        .select(*SNAPSHOT_KEY, "unchanged_since", "num_holdings")
    )
