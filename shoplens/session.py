"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage; a session that names no such folder cannot run them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every session of the library should carry.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoplens", **conf) -> SparkSession:
    """A session with the library's recommended settings (used by tests and the command line)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, as the session names it.

    Taken from ``spark.checkpoint.dir`` or, where only ``setCheckpointDir`` was
    called, from the context. Raises ``RuntimeError`` when neither names one: a
    folder made up here would be local to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "This job stores intermediate tables: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder that the driver and all executors share."
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one run of a job (Spark's writers create it)."""
    return f"{checkpoint_root(spark).rstrip('/')}/shoplens/{name}-{uuid.uuid4().hex[:12]}"
