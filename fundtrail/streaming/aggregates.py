"""Streaming aggregations over holdings rows and landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, octet_length, size

from fundtrail.functions.dates import utc_date, utc_hour
from fundtrail.functions.numbers import null_to_zero
from fundtrail.operators.exposure import country_exposure
from fundtrail.sources.committed import KeyedTable
from fundtrail.streaming.job import AggregateStreamJob


class CountryExposureStream(AggregateStreamJob):
    """Incrementally updates `country_exposure` from a stream of holdings rows that may arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "etf_code string, location string, date_of_pull date,"
            " total_weight double, num_holdings bigint, avg_ytm double"
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/exposure",
            schema,
            ["etf_code", "location", "date_of_pull"],
        )

    def prepare(self, holdings: DataFrame) -> DataFrame:
        return country_exposure(holdings)


class FundStatsStream(AggregateStreamJob):
    """Incrementally updates per-fund coverage statistics from holdings rows that may arrive out of order.

    The distinct date count is exact: each fund's state holds its set of pull dates, at most one per calendar day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "etf_code string, records bigint, dates bigint,"
            " first_date date, last_date date, last_stored_at timestamp"
        )
        self.table = KeyedTable(spark, f"{folder}/statistics", schema, ["etf_code"])

    def prepare(self, holdings: DataFrame) -> DataFrame:
        return holdings.groupBy("etf_code").agg(
            count("*").alias("records"),
            size(collect_set("date_of_pull")).alias("dates"),
            F.min("date_of_pull").alias("first_date"),
            F.max("date_of_pull").alias("last_date"),
            F.max("created_at").alias("last_stored_at"),
        )


class LandingActivityStream(AggregateStreamJob):
    """Counts landed files, total bytes, failed downloads and late deliveries per UTC hour.

    Files are deduplicated by id, however late they are redelivered. Body sizes are computed before any shuffle,
    and the deduplication state holds only file ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "hour_start timestamp, num_files bigint, failed_downloads bigint,"
            " late_files bigint, total_bytes bigint"
        )
        self.table = KeyedTable(spark, f"{folder}/activity", schema, ["hour_start"])

    def prepare(self, files: DataFrame) -> DataFrame:
        file_metrics = files.select(
            "file_id",
            utc_hour("landed_at").alias("hour_start"),
            octet_length("body").alias("bytes"),
            (col("date_of_pull") < utc_date("landed_at")).alias("late"),
        )
        return (
            file_metrics.dropDuplicates(["file_id"])
            .groupBy("hour_start")
            .agg(
                count("*").alias("num_files"),
                count_if(col("bytes").isNull()).alias("failed_downloads"),
                count_if("late").alias("late_files"),
                F.sum(null_to_zero("bytes")).alias("total_bytes"),
            )
        )
