"""Streaming ingestion of landed files into the store."""

from pyspark.sql import DataFrame

from fundtrail.operators.ingest import Ingest
from fundtrail.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Runs a backfill on each micro-batch of landed files, however late they arrive.

    Ingestion is idempotent because the store, not the checkpoint, tracks what is loaded. Replaying a batch or
    starting without a checkpoint costs only the already-loaded check and writes no duplicates.
    """

    def __init__(self, ingest: Ingest, folder: str):
        super().__init__(ingest.store.spark, folder)
        self.ingest = ingest

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest.backfill(batch_df)

    def result(self) -> DataFrame:
        """Read the ingested rows, excluding the store's initial history."""
        return self.ingest.store.loads.read()
