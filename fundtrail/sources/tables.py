"""Readers for the input tables in a data directory, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail import schema
from fundtrail.session import prepare_session
from fundtrail.sources.store import HoldingsStore

TABLE_SCHEMAS = {
    "funds": schema.FUNDS,
    "fund_edits": schema.FUND_EDITS,
    "holdings": schema.HOLDINGS,
    "holdings_files": schema.LANDED_FILES,
    "raw_records": schema.RAW_RECORDS,
    "run_requests": schema.RUN_REQUESTS,
    "holdings_requests": schema.HOLDINGS_REQUESTS,
    "compare_requests": schema.COMPARE_REQUESTS,
    "bond_lookups": schema.BOND_LOOKUPS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return (
        prepare_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdings history from `data_dir`, which may be a plain data directory or a holdings store."""
    if HoldingsStore.exists(spark, data_dir):
        return HoldingsStore(prepare_session(spark), data_dir).read()
    return read_table(spark, data_dir, "holdings")


def read_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fund registry from `data_dir`, which may be a plain data directory or a holdings store."""
    if HoldingsStore.exists(spark, data_dir):
        return HoldingsStore(spark, data_dir).registry.read()
    return read_table(spark, data_dir, "funds")
