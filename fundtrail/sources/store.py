"""The holdings store: a history in which each snapshot is committed atomically and appears exactly once."""

import json
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, when

from fundtrail import filesystem, schema
from fundtrail.functions.dates import as_date
from fundtrail.scaling.joins import join_in_shuffle
from fundtrail.scaling.lineage import materialize, materialize_and_measure
from fundtrail.scaling.ordering import number_rows, running_sum
from fundtrail.schema import HOLDINGS, SNAPSHOT_KEY
from fundtrail.session import max_group_rows, num_partitions_for
from fundtrail.sources.committed import CommitLog, CommittedTable, KeyedTable, Write
from fundtrail.sources.registry import FundRegistry

# Each commit reserves an id range of this size, so there is no counter to read or maintain.
_IDS_PER_COMMIT = 10**12


class _HoldingsTable(CommittedTable):
    """Holdings partitioned by pull date.

    Partitioning by fund as well would create a small file per snapshot. Rows are sorted by fund and ticker
    instead, so Parquet statistics enable data skipping on both.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path, schema.STORED_HOLDINGS, ["date_of_pull"], name)

    def _sort(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("date_of_pull", "etf_code", "ticker")


class HoldingsStore(CommitLog):
    """Tables that are updated atomically through a shared commit log, plus a fund registry.

    Attributes:
        loads: Append-only table of snapshots as originally loaded.
        log: The outcome of every snapshot load attempt.
        quarantine: Failed files, unmodified, with the cause of failure.
        restatements: Restated snapshots, each replaced by its rows in `corrections` with `id >= first_id`.
        superseded: The rows replaced by restatements.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing store."""
        if not self.exists(spark, path):
            raise FileNotFoundError(f"there is no holdings store at {path}")
        super().__init__(spark, path)
        metadata = json.loads(filesystem.read_file(spark, _origin_file_path(path)))
        self.history = metadata["history"]
        self._last_adopted_id = metadata["last_id"]
        self.loads = _HoldingsTable(spark, path, "holdings")
        self.log = CommittedTable(spark, path, schema.INGEST_LOG, name="ingest_log")
        self.quarantine = CommittedTable(
            spark, path, schema.QUARANTINED_FILES, name="quarantine"
        )
        self.restatements = KeyedTable(
            spark, path, schema.RESTATEMENTS, SNAPSHOT_KEY, name="restatements"
        )
        self.corrections = _HoldingsTable(spark, path, "corrections")
        self.superseded = CommittedTable(
            spark, path, schema.SUPERSEDED_HOLDINGS, name="superseded"
        )
        self.registry = FundRegistry(spark, f"{path}/registry")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return True if a store exists at `path`."""
        return filesystem.exists(spark, _origin_file_path(path))

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, history_path: str | None = None
    ) -> "HoldingsStore":
        """Create the store if it does not exist, then open it.

        `history_path` is a Parquet table of `schema.HOLDINGS` that seeds the store. It is read in place
        and never modified, so even a large history requires no copying.
        """
        resolved_path = (
            filesystem.to_absolute_path(spark, history_path) if history_path else None
        )
        if not cls.exists(spark, path):
            last_id = (
                resolved_path
                and spark.read.schema(HOLDINGS)
                .parquet(resolved_path)
                .agg(F.max("id"))
                .first()[0]
            )
            with suppress(FileExistsError):
                metadata = {"history": resolved_path, "last_id": last_id or 0}
                filesystem.create_file(
                    spark, _origin_file_path(path), json.dumps(metadata)
                )
        store = cls(spark, path)
        if resolved_path and resolved_path != store.history:
            raise ValueError(f"the store at {path} was not created from {history_path}")
        return store

    def read(self) -> DataFrame:
        """Read all holdings as `schema.HOLDINGS`, with restatements applied."""
        writes = self.in_force()
        holdings = self.loads.read_writes(writes).select(*HOLDINGS.names)
        if self.history:
            holdings = holdings.unionByName(
                self.spark.read.schema(HOLDINGS).parquet(self.history)
            )
        if not any(write.table == self.restatements.name for write in writes):
            return holdings
        restatements = self.restatements.read_writes(writes)
        corrected_df = (
            self.corrections.read_writes(writes)
            .join(restatements, SNAPSHOT_KEY)
            .filter("id >= first_id")
        )
        unchanged_df = holdings.join(restatements, SNAPSHOT_KEY, "left_anti")
        return unchanged_df.select(*HOLDINGS.names).union(
            corrected_df.select(*HOLDINGS.names)
        )

    def read_stream(self) -> DataFrame:
        """Stream rows as originally loaded, excluding the seed history, for incremental jobs run after each ingest."""
        return self.loads.read_stream().select(*HOLDINGS.names)

    def has_snapshot(self, etf_code: str, date_of_pull: date | str) -> bool:
        """Return True if the store has any rows for this fund and date."""
        predicate = (col("etf_code") == etf_code) & (
            col("date_of_pull") == as_date(date_of_pull)
        )
        return not self.read().filter(predicate).isEmpty()

    def stage(
        self, df: DataFrame, number: int, only: DataFrame | None = None
    ) -> list[Write]:
        """Stage complete, validated snapshots for commit `number`. They stay invisible until it is published.

        Get the commit number before determining which snapshots are new, so that publishing fails on a concurrent
        commit. If given, `only` holds the keys of the snapshots to load from `df`.
        """
        return self.loads.stage_append(
            self.stamp(df, number, only), number, arranged=True
        )

    def stamp(
        self, df: DataFrame, number: int, only: DataFrame | None = None
    ) -> DataFrame:
        """Assign an `id` to each row of a commit, and add `created_at` if absent. Evaluates `df` several times.

        Ids are unique within the store and increase by commit, pull date, fund and `source_row`. If there is no
        `source_row` column, rows are numbered by their existing `id`. A single shuffle filters to the snapshots in
        `only`, numbers their rows and partitions them for writing, except for snapshots too large for one task.
        """
        max_rows = max_group_rows(self.spark)
        has_source_row = "source_row" in df.columns
        sort_keys = SNAPSHOT_KEY[::-1]
        low, high = (
            (F.min("source_row"), F.max("source_row").cast("long"))
            if has_source_row
            else (lit(1), count("*"))
        )
        is_large = col("size") > max_rows
        snapshot_stats, metrics = materialize_and_measure(
            df.groupBy(*SNAPSHOT_KEY).agg(
                low.alias("low"), high.alias("high"), count("*").alias("size")
            ),
            snapshots=count("*"),
            large=count_if(is_large),
            ordinary_rows=F.sum(when(~is_large, col("size"))),
        )
        selected_stats = (
            snapshot_stats
            if only is None
            else snapshot_stats.join(only, SNAPSHOT_KEY, "left_semi")
        )
        num_ids = col("high") - col("low") + 1
        stats_fit = metrics["snapshots"] <= max_rows
        id_ranges = running_sum(
            selected_stats.withColumn("all", lit(0)),
            ["all"],
            sort_keys,
            num_ids,
            "end",
            stats_fit,
        )
        offset = (self.first_id(number) + col("end") - 1 - col("high")).alias(
            "id_offset"
        )

        def range_partition(input_df: DataFrame) -> DataFrame:
            return input_df.repartitionByRange(
                num_partitions_for(self.spark, metrics["ordinary_rows"]), *sort_keys
            )

        def with_source_row(input_df: DataFrame, fits_in_task: bool) -> DataFrame:
            return (
                input_df
                if has_source_row
                else number_rows(
                    input_df, SNAPSHOT_KEY, ["id"], "source_row", fits_in_task
                )
            )

        regular_df = (
            df.join(
                materialize(snapshot_stats.filter(is_large)), SNAPSHOT_KEY, "left_anti"
            )
            if metrics["large"]
            else df
        )
        numbered_df = with_source_row(
            join_in_shuffle(
                regular_df,
                id_ranges.select(*SNAPSHOT_KEY, offset),
                SNAPSHOT_KEY,
                range_partition,
            ),
            True,
        )
        if metrics["large"]:
            large_df = df.join(
                materialize(id_ranges.filter(is_large).select(*SNAPSHOT_KEY, offset)),
                SNAPSHOT_KEY,
            )
            numbered_df = numbered_df.unionByName(
                with_source_row(large_df, False).hint("rebalance", "date_of_pull")
            )
        result_df = numbered_df.withColumn("id", col("id_offset") + col("source_row"))
        return (
            result_df
            if "created_at" in df.columns
            else result_df.withColumn("created_at", current_timestamp())
        )

    def first_id(self, number: int) -> int:
        """Return the first id in the range reserved for commit `number`."""
        return self._last_adopted_id + number * _IDS_PER_COMMIT + 1


def _origin_file_path(path: str) -> str:
    return f"{path}/holdings_store"
