"""Jobs that publish reports and exports for users and downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import coverage, exposure, snapshots
from fundtrail.session import resolve_output_folder
from fundtrail.sources.csv_export import export_csv, read_exported_csv
from fundtrail.sources.reports import MonthlyReports
from fundtrail.sources.tables import read_funds, read_holdings


def store_overview_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish statistics, available dates and top holdings to a new directory and return data freshness per fund."""
    holdings = read_holdings(spark, data_dir)
    folder = resolve_output_folder(spark, output, "overview")

    def publish_section(name: str, section_df: DataFrame) -> DataFrame:
        section_df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(section_df.schema).parquet(f"{folder}/{name}")

    snapshot_sizes = publish_section("all_dates", coverage.all_dates(holdings))
    top_holdings = publish_section("top_holdings", snapshots.top_holdings(holdings, 10))
    publish_section("table_stats", coverage.table_stats_from_sizes(snapshot_sizes))
    publish_section("fund_stats", coverage.fund_stats_from_sizes(snapshot_sizes))
    return coverage.fund_overview(
        snapshot_sizes, top_holdings, read_funds(spark, data_dir)
    )


def monthly_fund_report(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish each fund's closing size, yield and top country per month, and read the report back.

    If `month` is set (to any date in that month), only that month is published; others in `output` are unchanged.
    """
    reports = MonthlyReports(
        spark, resolve_output_folder(spark, output, "monthly-report")
    )
    reports.publish(
        exposure.monthly_fund_report(
            read_holdings(spark, data_dir), read_funds(spark, data_dir), month
        )
    )
    return reports.read()


def export_holdings_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the holdings history as lossless CSV for downstream tools, and read it back."""
    holdings = read_holdings(spark, data_dir).drop("created_at")
    folder = resolve_output_folder(spark, output, "export")
    export_csv(holdings, folder)
    return read_exported_csv(spark, folder, holdings.schema)
