"""Download each registered fund's current file on the executors."""

import logging
from datetime import date, datetime, timezone
from http.client import HTTPException
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pandas_udf, xxhash64

from fundtrail.functions.dates import as_date
from fundtrail.scaling.lineage import materialize


def download_files(
    funds: DataFrame,
    date_of_pull: date | str,
    connections: int = 32,
    timeout_seconds: float = 60.0,
) -> DataFrame:
    """Download each fund's `url` and return the files with the `schema.LANDED_FILES` schema.

    A failed download is logged on its executor and produces a null body. `connections` limits concurrency
    to avoid overloading providers. The result is materialized because recomputing it could fetch different files.
    """

    @pandas_udf("binary")
    def fetch(urls: pd.Series) -> pd.Series:
        def fetch_body(url: str) -> bytes | None:
            try:
                with urlopen(url, timeout=timeout_seconds) as response:
                    return response.read()
            except (OSError, ValueError, HTTPException) as exc:
                logging.getLogger(__name__).warning(
                    "could not download %s: %s", url, exc
                )
                return None

        return urls.map(fetch_body)

    started_at = lit(datetime.now(timezone.utc))
    return materialize(
        funds.repartition(connections, "etf_code").select(
            xxhash64("etf_code", started_at).alias("file_id"),
            "etf_code",
            lit(as_date(date_of_pull)).alias("date_of_pull"),
            started_at.alias("landed_at"),
            fetch.asNondeterministic()("url").cast("string").alias("body"),
        )
    )
