"""Replay historical tables through a streaming job to bootstrap its output tables and state."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros

from fundtrail import filesystem
from fundtrail.streaming.job import StreamJob


class Feed(NamedTuple):
    """Historical rows to replay and the name of their arrival timestamp column."""

    name: str
    rows: DataFrame
    arrived_at: str


def replay(job: StreamJob, *feeds: Feed, deliveries: int = 3) -> None:
    """Split the feeds by arrival time into deliveries of similar size, and run the job on each in order.

    Each feed is written once, partitioned by delivery, and each run reads one more partition. The job stops
    after every delivery and resumes from its checkpoint, as it would under a scheduler.
    """
    input_dir = f"{job.folder}/inbox"
    if filesystem.exists(job.spark, input_dir):
        raise FileExistsError(
            f"{job.folder} was fed before, and would count the same rows again"
        )
    for feed in feeds:
        indexed_rows = feed.rows.withColumn(
            "delivery", _assign_delivery_index(feed, deliveries)
        )
        indexed_rows.write.parquet(f"{input_dir}/{feed.name}", partitionBy="delivery")
    for num_delivered in range(1, deliveries + 1):
        job.catch_up(
            *(
                _read_delivered(f"{input_dir}/{feed.name}", feed, num_delivered)
                for feed in feeds
            )
        )


def _assign_delivery_index(feed: Feed, deliveries: int) -> Column:
    micros = unix_micros(feed.arrived_at).alias("micros")
    boundaries = feed.rows.select(micros).approxQuantile(
        "micros", [i / deliveries for i in range(1, deliveries)], 0.01
    )
    return sum(
        ((micros > int(boundary)).cast("int") for boundary in boundaries), lit(0)
    )


def _read_delivered(folder: str, feed: Feed, num_delivered: int) -> DataFrame:
    reader = feed.rows.sparkSession.readStream.schema(
        f"{feed.rows.schema.toDDL()}, delivery int"
    )
    partition_values = ",".join(map(str, range(num_delivered)))
    return (
        reader.option("basePath", folder)
        .parquet(f"{folder}/delivery={{{partition_values}}}")
        .drop("delivery")
    )
