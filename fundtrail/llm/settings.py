"""Spark session configuration required by the text operators."""

from pyspark.sql import SparkSession

from fundtrail.session import prepare_session, set_conf_defaults

_TEXT_SPARK_CONF = {
    # Keep batches small: a Python task needs about 20x its text batch size in memory, outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Each step materializes its result, so executors can delete shuffle files without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Enable skew join handling and reduce executor memory and disk usage, without overriding existing settings."""
    set_conf_defaults(spark, _TEXT_SPARK_CONF)
    return prepare_session(spark)
