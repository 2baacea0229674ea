"""SparkSession setup for the CLI, and temporary config overrides."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # Jobs checkpoint intermediate results, which must not accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, more than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "tallycast") -> SparkSession:
    """Get or create the SparkSession. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=SPARK_SETTINGS).getOrCreate()
    )


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark config value for actions run inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
