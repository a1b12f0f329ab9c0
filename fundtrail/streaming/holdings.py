"""Streaming jobs for top holdings, yield alerts and snapshot change counts.

These jobs need ranked or ordered state, which a streaming aggregation cannot express. The state is persisted in
tables and updated with the batch operators, so it stays in the JVM and a large fund is spread over many tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, lag, lead, lit, struct

from fundtrail.functions.numbers import round_float_noise, is_finite
from fundtrail.functions.text import is_bond
from fundtrail.operators.comparison import CHANGE_COUNTS, DATE_PAIR, count_changes
from fundtrail.operators.snapshots import (
    DEFAULT_TOP_N,
    TOP_COLUMNS,
    fund_window,
    top_holdings_order,
)
from fundtrail.scaling.lineage import materialize
from fundtrail.scaling.ordering import top_n_per_group
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY
from fundtrail.sources.committed import CommittedTable, KeyedTable
from fundtrail.streaming.job import TableStreamJob

_HELD_BOND_KEY = ["etf_code", *POSITION_KEY]


class TopHoldingsStream(TableStreamJob):
    """Streaming version of `top_holdings`. Rows may arrive out of order; the output table is the only state."""

    def __init__(self, spark: SparkSession, folder: str, top_n: int = DEFAULT_TOP_N):
        super().__init__(spark, folder)
        self.top_n = top_n
        schema = (
            "etf_code string, date_of_pull date, place int, name string, location string,"
            " weight_pct double, ytm_pct double, maturity string"
        )
        self.table = KeyedTable(
            spark, f"{folder}/top_holdings", schema, ["etf_code"], bucket_by="etf_code"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.lacks(batch_id):
            return
        existing = self.table.read_matching(batch_df.select("etf_code")).drop("place")
        candidates = existing.unionByName(batch_df.select(*existing.columns))
        ranked = top_n_per_group(
            candidates,
            ["etf_code"],
            [desc("date_of_pull"), *top_holdings_order()],
            self.top_n,
        )
        latest_date = F.max("date_of_pull").over(Window.partitionBy("etf_code"))
        latest_holdings = ranked.withColumn("newest", latest_date).filter(
            col("date_of_pull") == col("newest")
        )
        self.table.append(latest_holdings.select(*TOP_COLUMNS), batch_id)


class YieldAlertStream(TableStreamJob):
    """Appends an alert when a held bond's yield moves at least `threshold` points from its baseline.

    Rows must arrive ordered by `created_at`, then `id`. The baseline is the last row that advanced the pull date
    for that fund and bond, so a late row for an old date neither triggers an alert nor resets the baseline.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0.5):
        super().__init__(spark, folder)
        self.threshold = threshold
        state_schema = "etf_code string, ticker string, name string, date_of_pull date, ytm_pct double"
        alert_schema = f"{state_schema}, previous_date date, previous_ytm double, ytm_change double"
        self.baselines = KeyedTable(
            spark,
            folder,
            state_schema,
            _HELD_BOND_KEY,
            bucket_by="etf_code",
            name="baselines",
        )
        self.table = CommittedTable(spark, folder, alert_schema, name="alerts")

    def prepare(self, holdings: DataFrame) -> DataFrame:
        return holdings.filter(is_bond() & is_finite("ytm_pct"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.lacks(batch_id):
            return
        is_alert = F.abs("ytm_change") >= self.threshold
        accepted = materialize(
            self._accepted(batch_df).filter(is_alert | col("is_last"))
        )
        staged_baselines = self.baselines.stage_append(
            accepted.filter("is_last"), batch_id
        )
        self.table.publish(
            batch_id,
            *staged_baselines,
            *self.table.stage_append(accepted.filter(is_alert), batch_id),
        )

    def _accepted(self, batch_df: DataFrame) -> DataFrame:
        # Only the first row per date can be accepted, which limits each window partition to one row per day.
        first_rows = (
            batch_df.groupBy(*_HELD_BOND_KEY, "date_of_pull")
            .agg(F.min(struct("created_at", "id", "ytm_pct")).alias("first"))
            .select(*_HELD_BOND_KEY, "date_of_pull", "first.*")
        )
        baselines = self.baselines.read_matching(batch_df.select(*_HELD_BOND_KEY))
        arrival_window = Window.partitionBy(*_HELD_BOND_KEY).orderBy(
            asc_nulls_first("created_at"), "id", "date_of_pull"
        )
        max_prior_date = F.max("date_of_pull").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            baselines.unionByName(first_rows, allowMissingColumns=True)
            .withColumn("reached", max_prior_date)
            .filter(col("reached").isNull() | (col("date_of_pull") > col("reached")))
            .withColumns(
                {
                    "previous_date": col("reached"),
                    "previous_ytm": lag("ytm_pct").over(arrival_window),
                    "is_last": lead("id").over(arrival_window).isNull(),
                }
            )
            .filter(col("id").isNotNull())
            .withColumn(
                "ytm_change", round_float_noise(col("ytm_pct") - col("previous_ytm"))
            )
        )


class SnapshotChangeStream(TableStreamJob):
    """Incrementally updates the counts of new, removed and changed holdings between consecutive snapshots.

    Rows may arrive out of order. Their weights are stored partitioned by pull date. Each batch recomputes only
    the snapshots it updates and their immediate successors, reading only the dates involved.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        weights_schema = "etf_code string, date_of_pull date, ticker string, name string, weight_pct double"
        count_fields = ", ".join(f"{name} bigint" for name in CHANGE_COUNTS)
        changes_schema = (
            f"etf_code string, date_of_pull date, previous_date date, {count_fields}"
        )
        self.weights = CommittedTable(
            spark, folder, weights_schema, ["date_of_pull"], name="weights"
        )
        # A fund's first snapshot also gets a row, so this table can serve as the index of all pull dates.
        self.table = KeyedTable(
            spark,
            folder,
            changes_schema,
            SNAPSHOT_KEY,
            bucket_by="etf_code",
            name="changes",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.lacks(batch_id):
            return
        staged_weights = self.weights.stage_append(batch_df, batch_id)
        weights = self.weights.read_writes([*self.weights.writes(), staged_weights[-1]])
        counts = count_changes(weights, self._outdated_pairs(batch_df))
        updates = counts.withColumnsRenamed(
            {"new_date": "date_of_pull", "old_date": "previous_date"}
        )
        self.table.publish(
            batch_id, *staged_weights, *self.table.stage_append(updates, batch_id)
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(col("previous_date").isNotNull())

    def _outdated_pairs(self, batch_df: DataFrame) -> DataFrame:
        updated_snapshots = batch_df.select(*SNAPSHOT_KEY).distinct()
        existing_snapshots = self.table.read_matching(
            updated_snapshots.select("etf_code")
        )
        all_snapshots = (
            existing_snapshots.select(*SNAPSHOT_KEY, lit(False).alias("touched"))
            .union(updated_snapshots.withColumn("touched", lit(True)))
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.max("touched").alias("touched"))
        )
        date_pairs = all_snapshots.withColumns(
            {
                "old_date": lag("date_of_pull").over(fund_window()),
                "new_date": col("date_of_pull"),
                "outdated": col("touched") | lag("touched").over(fund_window()),
            }
        )
        return date_pairs.filter("outdated").select(*DATE_PAIR)
