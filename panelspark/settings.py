"""Size thresholds for partitioning, broadcasting and compression, read from the Spark conf.

None of these settings affects exact results.
"""

from pyspark.sql import SparkSession

GROUP_ROWS_KEY = "spark.panelspark.groupRows"
TASK_ROWS_KEY = "spark.panelspark.taskRows"
BROADCAST_BYTES_KEY = "spark.panelspark.broadcastBytes"
PLAIN_CSV_ROWS_KEY = "spark.panelspark.plainCsvRows"


def group_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task; larger groups are split into chunks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target rows per task, used to partition a table with a known row count."""
    return int(spark.conf.get(TASK_ROWS_KEY, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def plain_csv_rows(spark: SparkSession) -> int:
    """Return the row count above which a cleaning stage's CSV output is gzipped."""
    return int(spark.conf.get(PLAIN_CSV_ROWS_KEY, "1000000"))
