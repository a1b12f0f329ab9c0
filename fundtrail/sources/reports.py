"""The published monthly fund report: `<path>/month=<first day>/edition=<number>-<id>/*.csv`."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundtrail import filesystem
from fundtrail.schema import MONTHLY_REPORT
from fundtrail.sources.committed import CommitLog, Write
from fundtrail.sources.csv_export import csv_reader, csv_writer


class MonthlyReports:
    """Versioned CSV reports partitioned by month. Republishing a month replaces only that partition.

    A new version becomes current only once it is complete. Previous versions are retained as an audit trail.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._editions = CommitLog(spark, path)

    def publish(self, report: DataFrame) -> None:
        """Publish all months in `report` atomically."""
        write = Write("report", self._editions.next_number(), uuid.uuid4().hex)
        versioned_df = report.hint("rebalance", "month").withColumn(
            "edition", lit(_format_version(write))
        )
        sorted_df = versioned_df.sortWithinPartitions("month", "edition", "etf_code")
        csv_writer(sorted_df).mode("append").partitionBy("month", "edition").save(
            self.path
        )
        self._editions.publish(write.number, write)

    def folders(self) -> dict[str, str]:
        """Map the first day of each month, as `YYYY-MM-DD`, to the directory of its current version."""
        published = {
            f"edition={_format_version(write)}": write.number
            for write in self._editions.in_force()
        }
        latest_dirs = {}
        for month in filesystem.list_names(self.spark, self.path):
            if versions := published.keys() & filesystem.list_names(
                self.spark, f"{self.path}/{month}"
            ):
                latest_dirs[month.removeprefix("month=")] = (
                    f"{self.path}/{month}/{max(versions, key=published.get)}"
                )
        return latest_dirs

    def read(self) -> DataFrame:
        """Read the current version of every month."""
        reader = (
            csv_reader(self.spark).schema(MONTHLY_REPORT).option("basePath", self.path)
        )
        return reader.load(list(self.folders().values())).select(*MONTHLY_REPORT.names)


def _format_version(write: Write) -> str:
    return f"{write.number}-{write.write_id}"
