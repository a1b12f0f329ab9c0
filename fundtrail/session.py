"""Spark session configuration and the shared directory for intermediate tables."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Without this, AQE skips skew join optimization whenever the next operator could reuse the join's partitioning.
_JOB_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_SESSION_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

MAX_GROUP_ROWS = "spark.fundtrail.maxGroupRows"
MAX_TILE_SIDE = "spark.fundtrail.maxTileSide"


def get_session(
    app_name: str = "fundtrail", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session that uses the library defaults for any config not set by the cluster or `settings`."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=settings or {}).getOrCreate()
    )
    set_conf_defaults(spark, _SESSION_SETTINGS)
    return prepare_session(spark)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Enable the skew join optimization that the jobs rely on, unless it is already configured."""
    set_conf_defaults(spark, _JOB_SETTINGS)
    return spark


def set_conf_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Set each config key that the cluster or the caller has not already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that one task may sort; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def num_partitions_for(spark: SparkSession, row_count: int | None) -> int:
    """Return the number of partitions needed to keep each at roughly `max_group_rows` rows or fewer."""
    return (row_count or 0) // max_group_rows(spark) + 1


def max_tile_side(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per key, on each side, that one task may join."""
    return int(spark.conf.get(MAX_TILE_SIDE, "256"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as the measure of job parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder that every executor can reach, below the cluster's `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/fundtrail/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return `output_dir` if given, otherwise a new working directory path."""
    return output_dir or new_work_folder(spark, prefix)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundtrail-"))
    return sc.getCheckpointDir()
