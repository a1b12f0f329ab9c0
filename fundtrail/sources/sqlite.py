"""Read holdings history from a SQLite file, for querying or for migration into a store."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, to_date, to_timestamp

from fundtrail.schema import HOLDINGS, NUMBER_HEADERS

_IDS_PER_READ = 50_000


def read_sqlite_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Read the SQLite `holdings` table, which has the columns of `schema.HOLDINGS` and is keyed by `id`.

    Tasks read id ranges in parallel over read-only connections, so `path` must be accessible to every executor.
    Dates and `created_at` are stored as ISO strings; `created_at` is interpreted as UTC.
    """
    db_uri = f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"
    with closing(sqlite3.connect(db_uri, uri=True)) as conn:
        min_id, max_id = (
            conn.execute(f"SELECT {agg}(id) FROM holdings").fetchone()[0] or 0
            for agg in ("min", "max")
        )

    dtypes = (
        dict.fromkeys(HOLDINGS.names, "string")
        | dict.fromkeys(NUMBER_HEADERS, "double")
        | {"id": "long"}
    )
    arrow_types = {"string": pa.string(), "double": pa.float64(), "long": pa.int64()}
    arrow_schema = pa.schema(
        {name: arrow_types[dtype] for name, dtype in dtypes.items()}
    )
    query = f"SELECT {', '.join(dtypes)} FROM holdings WHERE id >= :start AND id < :start + {_IDS_PER_READ}"

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as conn:
            for batch in batches:
                for start in batch["id"].to_pylist():
                    if rows := conn.execute(query, {"start": start}).fetchall():
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    df = spark.range(min_id, max_id + 1, _IDS_PER_READ).mapInArrow(
        read_ranges, ", ".join(map(" ".join, dtypes.items()))
    )
    return df.withColumns(
        {
            "date_of_pull": to_date("date_of_pull"),
            "created_at": to_timestamp(concat("created_at", lit("Z"))),
        }
    )
