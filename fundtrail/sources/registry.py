"""The fund registry: tracked funds with their download URLs and header row positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from fundtrail.schema import FUNDS
from fundtrail.sources.committed import CommittedTable

_ENTRY_COLUMNS = ["name", "url", "header_row"]


def merge_edits(funds: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest edit per fund code, replacing the whole entry; `action` is inserted, updated or unchanged."""
    current_entries = funds.select("etf_code", struct(*_ENTRY_COLUMNS).alias("current"))
    latest_edits = edits.groupBy("etf_code").agg(
        max_by(struct(*_ENTRY_COLUMNS), struct("edited_at", "edit_id")).alias("edited")
    )
    action = (
        when(col("current").isNull(), "inserted")
        .when(col("entry") == col("current"), "unchanged")
        .otherwise("updated")
    )
    return (
        current_entries.join(latest_edits, "etf_code", "full")
        .withColumn("entry", coalesce("edited", "current"))
        .select("etf_code", "entry.*", action.alias("action"))
    )


class FundRegistry:
    """A persistent table with one entry per fund code. Each change creates a new version, read by the next run."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommittedTable(
            spark, path, StructType([*FUNDS, StructField("action", StringType())])
        )

    def start_with(self, funds: DataFrame) -> "FundRegistry":
        """Seed the registry with `funds` if it has never been written; otherwise do nothing."""
        if self._table.lacks(0):
            self._table.replace(funds.withColumn("action", lit("inserted")), 0)
        return self

    def read(self) -> DataFrame:
        """Read the current entries."""
        return self._table.read().drop("action")

    def apply(self, edits: DataFrame) -> DataFrame:
        """Upsert `edits` into the registry, commit, and return every entry with its `action`."""
        commit_number = self._table.next_number()
        self._table.replace(merge_edits(self.read(), edits), commit_number)
        return self._table.read()
