"""A stored table in buckets, each of which is replaced on its own.

New rows of some buckets are written as a folder, and then an index entry for each bucket names that folder. Readers take
the newest entry of each bucket. So a small arrival rewrites the buckets that it touches and nothing else, a stop
before the entries are written changes nothing for readers, and repeating a replacement gives the same table. Nothing
is deleted: replaced folders are left for the storage retention policy.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "__bucket"
# Merging deals the rows of a bucket to this many shares, each for one task.
SHARES = 8
_SHARE, _ARRIVED, _PLACE = "__share", "__arrived", "__place"
_INDEX = "version bigint, bucket bigint, folder string, rows bigint"


class BucketTable:
    """Rows with the given ``schema``, dealt to buckets by the column expression ``bucket``."""

    def __init__(self, path: str, schema: T.StructType, bucket: Column):
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket = bucket.cast("bigint")

    def entries(self, spark: SparkSession) -> list:
        """The newest index entry of each bucket."""
        try:
            index = spark.read.schema(_INDEX).parquet(f"{self.path}/index")
            return index.groupBy("bucket").agg(F.max(F.struct("version", "folder", "rows")).alias("e")).select("bucket", "e.*").collect()
        except AnalysisException:  # nothing has been stored yet
            return []

    def read(self, spark: SparkSession, buckets: set[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders = [f"{e.folder}/{BUCKET}={e.bucket}" for e in self.entries(spark)
                   if e.rows and (buckets is None or e.bucket in buckets)]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, buckets: set[int]) -> None:
        """Let ``rows`` be all rows of ``buckets``; a bucket without rows becomes empty."""
        # Rebalancing splits a large bucket over many tasks and puts small ones together.
        self._write(rows.withColumn(BUCKET, self.bucket).hint("rebalance", BUCKET), buckets)

    def _write(self, dealt: DataFrame, buckets: set[int]) -> None:
        spark = dealt.sparkSession
        folder = f"{self.path}/rows-{uuid.uuid4().hex}"
        dealt.select(*self.schema.names, BUCKET).write.partitionBy(BUCKET).parquet(folder)
        written = spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.LongType())])).parquet(folder)
        counts = {r[BUCKET]: r["count"] for r in written.groupBy(BUCKET).count().collect()}
        version = 1 + max((e.version for e in self.entries(spark)), default=0)
        spark.createDataFrame([(version, b, folder, counts.get(b, 0)) for b in sorted(buckets)], _INDEX).coalesce(1).write.mode(
            "append").parquet(f"{self.path}/index")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self.bucket).distinct().collect()}

    def count(self, spark: SparkSession) -> int:
        return sum(e.rows for e in self.entries(spark))


class MergedTable(BucketTable):
    """A bucket table with one row for each ``key``; rows of a micro-batch replace stored ones."""

    def __init__(self, path: str, schema: T.StructType, bucket: Column, key: str):
        super().__init__(path, schema, bucket)
        self.key = key

    def prepare(self, spark: SparkSession, schema: T.StructType) -> None:
        """Nothing to prepare: a table without entries reads as empty."""

    def append(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.DISK_ONLY)  # each use would otherwise read and clean all its rows again
        try:
            touched = self.buckets_of(batch)
            if touched:
                rows = self.read(spark, touched).withColumn(_ARRIVED, F.lit(False)).unionByName(
                    batch.select(*self.schema.names, F.lit(True).alias(_ARRIVED)))
                # One shuffle brings the rows of a key together and those of a bucket to few tasks, so to few files.
                dealt = rows.withColumn(BUCKET, self.bucket).withColumn(
                    _SHARE, F.pmod(F.xxhash64(self.key), F.lit(SHARES))).repartition(BUCKET, _SHARE)
                newest_first = Window.partitionBy(BUCKET, _SHARE, self.key).orderBy(F.desc(_ARRIVED))
                self._write(dealt.withColumn(_PLACE, F.row_number().over(newest_first)).filter(F.col(_PLACE) == 1), touched)
        finally:
            batch.unpersist()
