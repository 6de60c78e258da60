"""Stored results of streaming aggregations, kept exactly-once across stops and restarts.

A streaming aggregation in update mode emits, for every micro-batch, the full
current value of each key that changed. :class:`KeyedLog` appends those rows to
a Parquet folder tagged with the micro-batch id; a key's current value is its
row from the highest batch id. Replaying a micro-batch after a failure appends
the same rows with the same batch id again, which changes no current value, so
the log is idempotent without deleting or overwriting anything.

:class:`FirstSeenLog` keeps the smallest row per key (alerts): a micro-batch
appends keys that are not stored yet or have a smaller row now.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from funnelspark.streaming.buckets import MergedTable

BATCH_COLUMN = "__batch_id"
_SNAPSHOTS = "upto bigint, folder string"


class KeyedLog:
    """Latest value per key of a streaming aggregate, stored as an append-only log."""

    def __init__(self, path: str, keys: list[str], dedupe: bool = False):
        self.path = path
        self.keys = list(keys)
        self.dedupe = dedupe

    def prepare(self, spark: SparkSession, schema: T.StructType) -> None:
        """Create the folder with an empty file, so reads work before the first batch."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        spark.createDataFrame([], full).write.mode("append").parquet(self.path)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch; with ``dedupe``, rows repeating a key within it are kept once."""
        if self.dedupe:
            batch = batch.dropDuplicates(self.keys)
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.path)

    @property
    def snapshots(self) -> str:
        """The list of finished snapshots: ``upto`` and ``folder``."""
        return self.path.rstrip("/") + "__snapshots"

    def _latest_snapshot(self, spark: SparkSession) -> tuple[DataFrame, int] | None:
        try:
            newest = spark.read.schema(_SNAPSHOTS).parquet(self.snapshots).agg(
                F.max(F.struct("upto", "folder")).alias("s")).first()["s"]
        except AnalysisException:  # no snapshot has been listed yet
            return None
        return None if newest is None else (spark.read.parquet(newest["folder"]), newest["upto"])

    def _entries(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        latest = self._latest_snapshot(spark)
        if latest is None:
            return log
        snapshot, upto = latest
        return log.where(F.col(BATCH_COLUMN) > upto).unionByName(snapshot)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key: its values from the newest micro-batch that emitted it."""
        log = self._entries(spark)
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COLUMN]
        newest = F.max_by(F.struct(*values), BATCH_COLUMN).alias("__newest")
        return log.groupBy(*self.keys).agg(newest).select(*self.keys, "__newest.*")

    def compact(self, spark: SparkSession) -> None:
        """Store the current values as a snapshot, so reads skip the log entries it covers.

        The snapshot is tagged with the highest batch id it includes; entries of
        later batches still win over it. Each snapshot has a folder of its own, which
        is listed after it has been written as a whole: a stop before that leaves files
        that nothing reads, and the next run makes a new snapshot. Nothing is deleted: old
        log files and snapshots are left for the storage retention policy.
        """
        upto = self._entries(spark).agg(F.max(BATCH_COLUMN)).first()[0]
        if upto is None:
            return
        latest = self._latest_snapshot(spark)
        if latest is not None and latest[1] >= upto:
            return
        folder = f"{self.path.rstrip('/')}__snapshot-{upto}-{uuid.uuid4().hex}"
        self.current(spark).withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")).write.parquet(folder)
        spark.createDataFrame([(upto, folder)], _SNAPSHOTS).coalesce(1).write.mode("append").parquet(self.snapshots)


class FirstSeenLog:
    """The smallest row of each key; what arrives later counts only if it is smaller."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = list(keys)

    def prepare(self, spark: SparkSession, schema: T.StructType) -> None:
        spark.createDataFrame([], schema).write.mode("append").parquet(self.path)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        values = F.struct(*[c for c in batch.columns if c not in self.keys])
        stored = self._smallest(batch.sparkSession)
        fresh = batch.join(stored, self.keys, "left").where(F.col("__first").isNull() | (values < F.col("__first")))
        fresh.select(*batch.columns).write.mode("append").parquet(self.path)

    def _smallest(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys]
        return log.groupBy(*self.keys).agg(F.min(F.struct(*values)).alias("__first"))

    def current(self, spark: SparkSession) -> DataFrame:
        return self._smallest(spark).select(*self.keys, "__first.*")


def start(df: DataFrame, log: KeyedLog | FirstSeenLog | MergedTable, checkpoint: str, output_mode: str = "update",
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate into ``log`` with progress kept under ``checkpoint``.

    By default the query processes everything that has arrived and stops
    (``availableNow``); pass ``processing_time`` to keep it running.
    """
    log.prepare(df.sparkSession, df.schema)
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_sink(log)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def _sink(log: KeyedLog | FirstSeenLog | MergedTable) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
    return write


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish; raise the first failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
