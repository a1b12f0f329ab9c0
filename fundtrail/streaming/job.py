"""Base classes for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundtrail import filesystem
from fundtrail.scaling.lineage import working_tables
from fundtrail.session import set_conf_defaults
from fundtrail.sources.committed import CommittedTable, KeyedTable

# State is retained for arbitrarily late rows, so it must be stored off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint under `folder` and resumes from it on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.progress = f"{folder}/progress"

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, passing `trigger_options` to `DataStreamWriter.trigger` (default: `availableNow`)."""
        set_conf_defaults(self.spark, _STATE_SETTINGS)
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress)
            .foreachBatch(self._process_and_tidy)
            .trigger(**(trigger_options or {"availableNow": True}))
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(*streams).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones, that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of `prepare`'s output. The same batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table as of the last completed batch."""

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(self.spark):
            self.process(batch_df, batch_id)


class TableStreamJob(StreamJob):
    """A streaming job that commits to its tables once per micro-batch, using the batch id as the commit number.

    The tables share commit markers, so a batch updates them atomically and an already committed batch is skipped.
    """

    table: CommittedTable

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        if self.table.next_number() and not filesystem.exists(
            self.spark, self.progress
        ):
            raise RuntimeError(
                f"{self.folder} has results but lost its progress; rebuild it in a new folder"
            )
        return super().start(*streams, **trigger_options)

    def result(self) -> DataFrame:
        return self.table.read()


class AggregateStreamJob(TableStreamJob):
    """A streaming aggregation that upserts changed groups into a `KeyedTable`.

    There is no watermark, because snapshots stored weeks late must still be included. The state holds one
    entry per group, in RocksDB unless the session configures another state store provider.
    """

    output_mode = "update"
    table: KeyedTable

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.lacks(batch_id):
            self.table.append(batch_df, batch_id)
        else:
            # The batch is already committed, but Spark updates the aggregation state only if it is executed.
            batch_df.write.format("noop").mode("append").save()
