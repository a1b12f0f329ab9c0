"""Temporary tables for intermediate results that are reused or must not be recomputed.

Tables are written as Parquet to shared storage, so they survive executor loss. This also gives Spark accurate
size statistics, so it only broadcasts tables below `spark.sql.autoBroadcastJoinThreshold`. A table is deleted
when its enclosing `working_tables` block exits or, if there is none, when the application ends.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from fundtrail import filesystem
from fundtrail.session import new_work_folder

# Sorted keys compress about 100x, which could put a table far too large to broadcast under the threshold.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_scoped_temp_tables: ContextVar[list[str] | None] = ContextVar(
    "working_tables", default=None
)


def materialize(frame: DataFrame, bulk: bool = False) -> DataFrame:
    """Eagerly write a DataFrame to a temporary table and read it back. Set `bulk` to enable compression."""
    return _write_and_reload(frame, _allocate_temp_folder(frame.sparkSession), bulk)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], bulk: bool = False
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate temporary tables it created."""
    folder = _allocate_temp_folder(spark)
    with working_tables(spark):
        return _write_and_reload(build_fn(), folder, bulk)


def materialize_and_measure(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregates over it to the driver. Each must be of bounded size."""
    materialized_df = materialize(frame)
    (metrics,) = materialized_df.agg(
        *(column.alias(name) for name, column in aggregates.items())
    ).collect()
    return materialized_df, metrics.asDict()


def materialize_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_and_measure(frame, rows=count("*"))
    return materialized_df, metrics["rows"]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created in this block on exit. Write or collect results before then."""
    temp_folders: list[str] = []
    token = _scoped_temp_tables.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_tables.reset(token)
        for folder in temp_folders:
            filesystem.remove_folder(spark, folder)


def _allocate_temp_folder(spark: SparkSession) -> str:
    folder = new_work_folder(spark, "work")
    if (temp_folders := _scoped_temp_tables.get()) is not None:
        temp_folders.append(folder)
    else:
        filesystem.create_temp_folder(spark, folder)
    return folder


def _write_and_reload(frame: DataFrame, folder: str, bulk: bool) -> DataFrame:
    frame.write.mode("append").options(
        **({} if bulk else _UNCOMPRESSED_WRITE_OPTIONS)
    ).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
