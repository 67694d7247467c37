"""Keyed tables on plain Parquet: batches are appended, and a read keeps one row per key.

An upsert only adds files, so it never rewrites or deletes stored rows: a job
that dies half-way loses nothing, and replaying its batch changes nothing,
because the winner among a key's rows depends on the rows alone. A key whose
partition value changes still has one winner, since rows are compared over all
partitions. ``compact`` writes the winners as a new table when many batches
have piled up.

Winner rules:

* ``"max"``      - the row with the largest ``order_by`` tuple (latest version).
* ``"min"``      - the row with the smallest ``order_by`` tuple (first seen).
* ``"incoming"`` - the row of the latest upsert; among several of its rows the
  largest ``order_by`` tuple wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPSERT = "_upsert"
_RULES = ("max", "min", "incoming")


def hash_bucket(cols: Sequence[str], buckets: int) -> Column:
    """A stable bucket number in ``[0, buckets)`` for partitioning a table by key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


class KeyedTable:
    """A Parquet table that reads as one row per key, chosen by a winner rule."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        partition_by: str,
        order_by: Sequence[str] = (),
        rule: str = "max",
    ) -> None:
        if rule not in _RULES:
            raise ValueError(f"rule must be one of {_RULES}, got {rule!r}")
        if partition_by not in schema.fieldNames():
            raise ValueError(f"partition column {partition_by!r} is not in the schema")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = tuple(keys)
        self.partition_by = partition_by
        self.order_by = tuple(order_by)
        self.rule = rule

    # -- reading -----------------------------------------------------------
    @staticmethod
    def path_exists(spark: SparkSession, path: str) -> bool:
        """True when something is stored at ``path`` (any Hadoop file system)."""
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def exists(self) -> bool:
        return self.path_exists(self.spark, self.path)

    def _stored(self) -> DataFrame:
        """All appended rows with the number of the upsert that wrote each."""
        schema = T.StructType([*self.schema.fields, T.StructField(_UPSERT, T.LongType())])
        if not self.exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.fieldNames())

    def read(self, where: str | None = None) -> DataFrame:
        """One row per key, in schema column order (empty when nothing was written yet).

        ``where`` limits the appended rows before they are compared; use it on
        columns that all rows of a key share. A later filter on a key column
        reaches the files as well.
        """
        stored = self._stored()
        return self._winners(stored.where(where) if where else stored)

    def versions(self) -> DataFrame:
        """All stored rows, replaced ones included."""
        return self._stored().select(*self.schema.fieldNames())

    def _winners(self, rows: DataFrame) -> DataFrame:
        payload = F.struct(*[F.col(c) for c in self.schema.fieldNames()])
        order = F.struct(*([_UPSERT] if self.rule == "incoming" else []), *(self.order_by or [_UPSERT]))
        pick = (F.min_by if self.rule == "min" else F.max_by)(payload, order)
        # Keys come from the grouping, so that a filter on them reaches the files.
        columns = [F.col(c if c in self.keys else f"_row.{c}") for c in self.schema.fieldNames()]
        return rows.groupBy(*self.keys).agg(pick.alias("_row")).select(*columns)

    # -- writing -----------------------------------------------------------
    def upsert(self, batch: DataFrame, number: int | None = None) -> None:
        """Add a batch; replaying the same batch changes nothing that a read returns.

        Where the latest upsert wins, a caller that numbers its batches, from 1
        upwards, passes ``number`` and spares a look through the table for the last one.
        """
        if number is None and self.rule == "incoming":
            number = (self._stored().agg(F.max(_UPSERT)).first()[0] or 0) + 1
        self._append(batch, self.path, number or 1)

    def _append(self, rows: DataFrame, path: str, number: int) -> None:
        numbered = rows.select(*self.schema.fieldNames()).withColumn(_UPSERT, F.lit(number).cast("long"))
        numbered.write.mode("append").partitionBy(self.partition_by).parquet(path)

    def files(self) -> DataFrame:
        """Rows and data files stored in each partition, replaced rows included: what tells when to compact."""
        stored = self._stored().selectExpr(self.partition_by, "_metadata.file_path AS file") if self.exists() else (
            self._stored().selectExpr(self.partition_by, "'' AS file"))
        return stored.groupBy(self.partition_by).agg(F.count("*").alias("stored_rows"), F.countDistinct("file").alias("files"))

    def compact(self, path: str) -> KeyedTable:
        """The same table at a new ``path``, holding the winners only, in few files for each partition.

        The old files stay untouched, so readers use them until they are given
        the new table, also when the job stops half-way. Later upserts go to the new one.
        """
        last = self._stored().agg(F.max(_UPSERT)).first()[0] if self.rule == "incoming" else None
        self._append(self.read().hint("rebalance", self.partition_by), path, last or 0)
        return KeyedTable(self.spark, path, self.schema, self.keys, self.partition_by, self.order_by, self.rule)
