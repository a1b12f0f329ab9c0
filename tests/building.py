"""Helpers for building small test inputs. All funds, bonds and files in the tests are synthetic."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtrail.schema import FUNDS, HOLDINGS, LANDED_FILES
from fundtrail.session import MAX_GROUP_ROWS, MAX_TILE_SIDE

TINY_LIMITS = {MAX_GROUP_ROWS: "5", MAX_TILE_SIDE: "2"}

SEP_1, OCT_1 = date(2025, 9, 1), date(2025, 10, 1)


def day(offset: int) -> date:
    """Return the date `offset` days after 2025-09-01."""
    return SEP_1 + timedelta(offset)


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after 2025-09-01 00:00 UTC."""
    return datetime(2025, 9, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_holdings_rows(columns: str, rows: Sequence[tuple]) -> list[tuple]:
    """Build full holdings rows from `columns`, filling in sequential ids, default keys and timestamp, and nulls."""
    defaults = {"etf_code": "AAA", "date_of_pull": SEP_1, "created_at": hour(0)}
    records = [
        defaults | {"id": n} | dict(zip(columns.split(), row, strict=True))
        for n, row in enumerate(rows, 1)
    ]
    return [tuple(map(record.get, HOLDINGS.names)) for record in records]


def holdings(spark: SparkSession, columns: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a holdings DataFrame using `make_holdings_rows`."""
    return make_df(spark, HOLDINGS, make_holdings_rows(columns, rows))


def funds(spark: SparkSession, **header_rows: int) -> DataFrame:
    """Create a fund registry DataFrame from fund codes and their header row positions."""
    return make_df(
        spark,
        FUNDS,
        [(code, f"Fund {code}", "unused", row) for code, row in header_rows.items()],
    )


def make_files(
    spark: SparkSession, rows: Sequence[tuple[str, date | None, str | None]]
) -> DataFrame:
    """Create a landed files DataFrame from (fund, date, body) tuples. The n-th file has id n and lands at hour n."""
    return make_df(
        spark,
        LANDED_FILES,
        [(n, *key, hour(n), body) for n, (*key, body) in enumerate(rows, 1)],
    )


def make_file_body(*tickers: str) -> str:
    """Return holdings CSV text with one row per ticker and no preamble."""
    return "Ticker,Name,Weight (%)\n" + "".join(
        f"{ticker},Bond {ticker},1.5\n" for ticker in tickers
    )


def write_landing_file(
    landing_dir: Path,
    etf_code: str,
    date_of_pull: date | str,
    body: str | bytes,
    name: str = "h.csv",
) -> None:
    """Atomically write a file to the landing directory, so readers never see a partial file."""
    partition_dir = (
        landing_dir / f"etf_code={etf_code}" / f"date_of_pull={date_of_pull}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    temp_path = partition_dir / f".{name}"
    temp_path.write_bytes(body.encode() if isinstance(body, str) else body)
    temp_path.rename(partition_dir / name)


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
