"""Readers of the three raw inputs, batch and streaming, always with a declared schema.

A table folder holds one Parquet dataset per input: ``app_logs``,
``db_changes`` and ``search_requests``. A dataset may be one file or a folder
of files; the streaming readers pick up files in the order they land.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas


def table_path(root: str, name: str) -> str:
    """Path of the ``name`` dataset under a table folder."""
    return os.path.join(root, f"{name}.parquet")


def read_app_logs(spark: SparkSession, path: str) -> DataFrame:
    """Received app logs: ``recv_id, received_at, body``."""
    return spark.read.schema(schemas.APP_LOGS).parquet(path)


def read_db_changes(spark: SparkSession, path: str) -> DataFrame:
    """Change-feed entries of the shop database."""
    return spark.read.schema(schemas.DB_CHANGES).parquet(path)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's request log."""
    return spark.read.schema(schemas.SEARCH_REQUESTS).parquet(path)


def stream_path(path: str) -> str:
    """The path a file-stream source watches for a dataset.

    A folder is watched as it is. A dataset that is one local file becomes a
    glob naming just that file, since a stream source needs a folder or a
    pattern.
    """
    if "://" not in path and os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def _stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_app_logs(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """App logs as a stream of landed Parquet files."""
    return _stream(spark, schemas.APP_LOGS, path, max_files_per_trigger)


def stream_db_changes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change-feed entries as a stream of landed Parquet files."""
    return _stream(spark, schemas.DB_CHANGES, path, max_files_per_trigger)


def read_log_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Landed log files with one JSON body per line: ``body, received_at, source_file``.

    For logs landed as text rather than as a table: a line's receive time is
    its file's modification time, the closest record of when it arrived.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.format("text").load(path)
    return lines.selectExpr(
        "value AS body",
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_path AS source_file",
    )
