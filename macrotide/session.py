"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Allow reading the nanosecond timestamps that pandas writes.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "macrotide", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    options = {**_DEFAULT_CONFIG, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
