"""The text archive of received logs: JSON lines in one folder per day and batch.

Each batch writes folders of its own (``log_date=.../batch_id=...``), one line
per request, and never reads or rewrites what other batches stored. Writing a
batch again under its number replaces its lines, so a replay adds no second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.keyed import KeyedTable

ARCHIVE_SCHEMA = "value STRING, log_date DATE, batch_id BIGINT"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines: ``line, log_date``."""
    if not KeyedTable.path_exists(spark, path):
        return spark.createDataFrame([], "line string, log_date date")
    return spark.read.schema(ARCHIVE_SCHEMA).text(path).selectExpr("value AS line", "log_date")


def archive_logs(lines: DataFrame, path: str, batch_id: int) -> None:
    """Writes the ``(log_date, line)`` rows of one batch; equal lines of different requests all stay."""
    (
        lines.selectExpr("line AS value", "log_date", f"CAST({batch_id} AS BIGINT) AS batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date", "batch_id")
        .text(path)
    )
