"""Tables with atomic commits, backed by plain Parquet files.

Each write goes to a new directory and becomes visible once a commit marker references it::

    <path>/<table>/commit=3/write=<id>/part-*.parquet
    <path>/_commits/3

A marker lists all active writes, so readers only open the latest one. Its file name is just the commit number,
so only one concurrent writer can create it. Tables at the same path share a commit log and can commit together.
Files are never overwritten or deleted, so a DataFrame stays pinned to the table version it was read from.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    lit,
    pmod,
    rank,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fundtrail import filesystem
from fundtrail.scaling.lineage import materialize_and_measure

# Once a table has this many writes, the next append compacts the most recent ones.
_MAX_WRITES = 16
_NUM_BUCKETS = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. No data from the failed write is visible."""


class Write(NamedTuple):
    """A directory of data files and the ids of the writes it replaces."""

    table: str
    number: int
    write_id: str
    replaces: Sequence[str] = ()

    @property
    def subfolder(self) -> str:
        return f"commit={self.number}/write={self.write_id}"


class CommitLog:
    """The commit markers under a path, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._markers_seen = 0

    def next_number(self) -> int:
        """Return the next commit number, using exponential search to avoid listing all markers."""
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._marker(self._markers_seen + step - 1)
            ):
                self._markers_seen, step = self._markers_seen + step, step * 2
            else:
                step //= 2
        return self._markers_seen

    def lacks(self, number: int) -> bool:
        """Return True if commit `number` does not exist yet."""
        return number >= self.next_number()

    def in_force(self, before: int | None = None) -> list[Write]:
        """List the active writes of all tables, oldest first, as of now or just prior to commit `before`."""
        before = self.next_number() if before is None else before
        entries = (
            json.loads(filesystem.read_file(self.spark, self._marker(before - 1)))[
                "in_force"
            ]
            if before
            else []
        )
        return [Write(*entry) for entry in entries]

    def publish(self, number: int, *writes: Write) -> None:
        """Commit staged writes atomically, failing if another writer has already committed `number`."""
        replaced_ids = {write_id for write in writes for write_id in write.replaces}
        marker = {
            "in_force": [
                write[:3]
                for write in (*self.in_force(number), *writes)
                if write.write_id not in replaced_ids
            ],
            "appended": {
                write.table: write.subfolder for write in writes if not write.replaces
            },
        }
        try:
            filesystem.create_file(self.spark, self._marker(number), json.dumps(marker))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} already has commit {number}; run again"
            ) from exc

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number}"


class CommittedTable(CommitLog):
    """A fixed-schema table that supports atomic appends and overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        name: str = "data",
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.name = name

    def writes(self) -> list[Write]:
        """List the table's active writes, oldest first."""
        return [write for write in self.in_force() if write.table == self.name]

    def read(self) -> DataFrame:
        """Read the current version. A table with no writes returns an empty DataFrame with the full schema."""
        return self.read_writes(self.in_force())

    def read_writes(self, writes: Sequence[Write]) -> DataFrame:
        """Read this table's rows from the given writes, whether committed or only staged."""
        return self._resolve(self._load(writes))

    def read_stream(self) -> DataFrame:
        """Stream each row appended so far once. Call again and restart the query to pick up new rows."""
        table_dir = f"{self.path}/{self.name}"
        appended_dirs = []
        filesystem.create_folder(self.spark, table_dir)
        if num_commits := self.next_number():
            markers = self.spark.read.json(
                list(map(self._marker, range(num_commits))),
                "appended map<string, string>",
            )
            appended_dirs = markers.agg(
                collect_list(try_element_at("appended", lit(self.name)))
            ).first()[0]
        schema = StructType(
            [
                *self.schema,
                StructField("commit", LongType()),
                StructField("write", StringType()),
            ]
        )
        # A write may be committed long after its files were created, so never skip files based on age.
        reader = self.spark.readStream.schema(schema).options(
            basePath=table_dir, maxFileAge="36500d"
        )
        return reader.parquet(
            f"{table_dir}/{{{','.join(appended_dirs) or 'none'}}}"
        ).select(*self.schema.names)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows to the table."""
        number = self.next_number() if number is None else number
        self.publish(number, *self.stage_append(rows, number))

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        number = self.next_number() if number is None else number
        self.publish(number, self.stage(rows, number, self.writes()))

    def stage(
        self,
        rows: DataFrame,
        number: int,
        replaces: Sequence[Write] = (),
        arranged: bool = False,
    ) -> Write:
        """Stage rows, which stay invisible to readers until the returned write is committed.

        Set `arranged` to skip the shuffle if tasks are already well sized and each covers few table partitions.
        """
        write = Write(
            self.name,
            number,
            uuid.uuid4().hex,
            [old_write.write_id for old_write in replaces],
        )
        conformed_df = rows.select(*self.schema.names).to(self.schema.toNullable())
        sorted_df = self._sort(
            conformed_df if arranged else self._arrange(conformed_df)
        )
        sorted_df.write.parquet(self._folder(write), partitionBy=self.partition_by)
        return write

    def stage_append(
        self, rows: DataFrame, number: int, arranged: bool = False
    ) -> list[Write]:
        """Stage an append and return its write, preceded by a compaction write if one is due."""
        return [*self._stage_fold(), self.stage(rows, number, arranged=arranged)]

    def _stage_fold(self) -> list[Write]:
        """Stage a compaction of the most recent writes if the table has reached `_MAX_WRITES`.

        Compaction starts at the oldest write that is no larger than all later writes combined, falling back to
        the last two. Each row is rewritten a logarithmic number of times, and large old writes are left untouched.
        """
        writes = self.writes()
        if len(writes) < _MAX_WRITES:
            return []
        sizes = [
            filesystem.get_folder_size(self.spark, self._folder(write))
            for write in writes
        ]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return [
            self.stage(
                self.read_writes(writes[start:]), writes[-1].number, writes[start:]
            )
        ]

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to produce well-sized files even when partitions are skewed."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _sort(self, rows: DataFrame) -> DataFrame:
        return rows

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _folder(self, write: Write) -> str:
        return f"{self.path}/{self.name}/{write.subfolder}"

    def _load(self, writes: Sequence[Write]) -> DataFrame:
        """Read the given writes, including the `commit` number and partition columns."""
        extra_columns = [
            "commit",
            *(
                column
                for column in self.partition_by
                if column not in self.schema.names
            ),
        ]
        schema = StructType(
            [
                *self.schema,
                *(StructField(column, LongType()) for column in extra_columns),
            ]
        )
        if not (
            write_dirs := [
                self._folder(write) for write in writes if write.table == self.name
            ]
        ):
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/{self.name}")
            .parquet(*write_dirs)
        )


class KeyedTable(CommittedTable):
    """An upsert table with a few rows per key: appending a key replaces all of its earlier rows.

    For lookup tables, set `bucket_by` to a key column so that lookups scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket_by: str | None = None,
        name: str = "data",
    ):
        super().__init__(spark, path, schema, ["bucket"] if bucket_by else [], name)
        self.keys = list(keys)
        self.bucket_by = bucket_by

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the latest rows matching `lookup_df`, which has the `bucket_by` column and optionally other keys."""
        lookup_df, metrics = materialize_and_measure(
            lookup_df.distinct(), buckets=collect_set(self._bucket())
        )
        pruned_df = self._load(self.in_force()).filter(
            col("bucket").isin(metrics["buckets"])
        )
        return self._resolve(pruned_df.join(lookup_df, lookup_df.columns, "left_semi"))

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(_NUM_BUCKETS))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return (
            super()._arrange(rows.withColumn("bucket", self._bucket()))
            if self.bucket_by
            else rows
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        commit_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit"))
        )
        return (
            df.withColumn("_age", commit_rank)
            .filter(col("_age") == 1)
            .select(*self.schema.names)
        )
