"""Domain defaults and size limits that can be tuned through the Spark configuration."""

from datetime import date

from pyspark.sql import SparkSession

# Publishers date their files in this time zone, so loads use it to determine the current date.
LOCAL_TIMEZONE = "Asia/Kuala_Lumpur"

# Default as-of date. Reports never read the system clock, so reruns are reproducible.
REPORTING_DATE = date(2025, 6, 20)

MAX_GROUP_ROWS_KEY = "spark.macrotide.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.macrotide.maxBroadcastBytes"
TASK_ROWS_KEY = "spark.macrotide.taskRows"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "250000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the uncompressed size above which a lookup table is shuffled instead of broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task for shuffles that are sized from their input."""
    return int(spark.conf.get(TASK_ROWS_KEY, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
