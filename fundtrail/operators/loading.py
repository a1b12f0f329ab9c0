"""Load cleaned rows into the store, enforcing its constraints.

A snapshot must have a fund and a date, is stored at most once, and must not contain duplicate non-null
(ticker, name) keys. A snapshot that violates a constraint is rejected entirely, never partially loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from fundtrail.operators.snapshots import (
    prefilter_snapshots,
    filter_by_dates,
    collect_pull_dates,
)
from fundtrail.scaling.lineage import materialize, materialize_and_measure
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY
from fundtrail.sources.store import HoldingsStore


def is_duplicate_key(copies: Column) -> Column:
    """Check whether a position with `copies` rows in a snapshot is a duplicate. A null ticker or name is exempt."""
    return (copies > 1) & col("ticker").isNotNull() & col("name").isNotNull()


def check_unique_key(
    rows: DataFrame, place: str = "source_row", per: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Return `num_rows`, `duplicate_keys` and `first_bad_row` (ordered by `place`) per snapshot or file."""
    row_count = col("copies")
    return (
        rows.groupBy(*per, *POSITION_KEY)
        .agg(count("*").alias("copies"), F.min(place).alias("first"))
        .groupBy(*per)
        .agg(
            F.sum(row_count).alias("num_rows"),
            count_if(is_duplicate_key(row_count)).alias("duplicate_keys"),
            F.min(when(is_duplicate_key(row_count), col("first"))).alias(
                "first_bad_row"
            ),
        )
    )


def mark_stored(rows: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add a `stored` flag indicating whether each row's snapshot already exists in `holdings`."""
    stored_keys = (
        holdings.select(*SNAPSHOT_KEY).distinct().withColumn("stored", lit(True))
    )
    return rows.join(stored_keys, SNAPSHOT_KEY, "left").withColumn(
        "stored", col("stored").isNotNull()
    )


def get_fund_delivery_stats(funds: DataFrame, files: DataFrame) -> DataFrame:
    """Return the registry with each fund's file count and latest landing time, without reading file bodies."""
    deliveries = files.groupBy("etf_code").agg(
        count_distinct("file_id").alias("num_files"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return funds.join(deliveries, "etf_code", "left").fillna({"num_files": 0})


def find_pending_snapshots(
    files: DataFrame, holdings: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return the snapshots that have landed but are not yet stored, without reading file bodies."""
    landed_snapshots = (
        files.filter(col("date_of_pull").isNotNull())
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count_distinct("file_id").alias("num_files"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    return (
        landed_snapshots.join(
            holdings.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti"
        )
        .join(
            funds.select("etf_code", lit(True).alias("registered")), "etf_code", "left"
        )
        .withColumn("registered", col("registered").isNotNull())
    )


def append_snapshots(store: HoldingsStore, rows: DataFrame) -> DataFrame:
    """Append valid new snapshots, and return a report with `stored_rows` for every new snapshot, valid or not.

    `rows` must have a `source_row` column, or an `id` column to number them by. The input is scanned several
    times, so materialize it first if it is expensive to compute.
    """
    commit_number = store.next_number()
    order_col = "source_row" if "source_row" in rows.columns else "id"
    stored_keys = materialize(store.read().select(*SNAPSHOT_KEY).distinct())
    new_keys = materialize(
        rows.select(*SNAPSHOT_KEY)
        .distinct()
        .join(stored_keys, SNAPSHOT_KEY, "left_anti")
    )
    date_filtered = rows.filter(
        col("date_of_pull").isNull()
        | col("date_of_pull").isin(collect_pull_dates(new_keys))
    )
    candidates = prefilter_snapshots(date_filtered, new_keys)
    key_checks = check_unique_key(candidates, order_col).join(
        stored_keys, SNAPSHOT_KEY, "left_anti"
    )
    is_valid = (
        col("etf_code").isNotNull()
        & col("date_of_pull").isNotNull()
        & (col("duplicate_keys") == 0)
    )
    report, metrics = materialize_and_measure(
        key_checks.withColumn(
            "stored_rows", when(is_valid, col("num_rows")).otherwise(0)
        ),
        largest=F.max("stored_rows"),
        dates=collect_set("date_of_pull"),
    )
    if metrics["largest"]:
        store.publish(
            commit_number,
            *store.stage(
                filter_by_dates(candidates, metrics["dates"]),
                commit_number,
                only=report.filter(is_valid),
            )
        )
    return report
