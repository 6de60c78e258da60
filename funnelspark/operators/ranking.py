"""Consecutive positions over large groups without pulling a group into one task.

``Window.partitionBy(g).orderBy(k)`` sends every row of a group to one task; a
window without ``partitionBy`` sends the whole table there. For small groups
(a workbook's platforms or lead sources) that is fine and the operators use
plain windows. For row-level numbering, where one workbook may hold a third of
all rows, :func:`positions` numbers rows in parallel instead:

1. range-partition on the full sort key, so a large group spans many
   partitions, and sort within partitions;
2. checkpoint the result to the shared checkpoint folder, which fixes both the
   partition boundaries and the order inside each partition (a lost executor
   re-reads the files instead of re-sampling a different range split);
3. count rows per partition and turn the counts into starting offsets, a table
   with one row per partition that is joined back;
4. a row's global position is its partition's offset plus its index within the
   partition, taken from ``monotonically_increasing_id``;
5. for grouped numbering, subtract the smallest global position of the group
   (one aggregate row per group, joined back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.operators.joins import MeasuredSide
from funnelspark.session import checkpoint_dir

# ``monotonically_increasing_id`` puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def positions(df: DataFrame, order: list[Column], by: tuple[str, ...] = (), name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``by`` group (or overall) in ``order``.

    ``order`` must make the order total (end it with a unique column) so the
    numbering is deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [F.col(c).asc() for c in by] + list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)

    pid = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_SHIFT)
    placed = ordered.select("*", pid.alias("_pid"), index.alias("_index"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    starts = ordered.groupBy(pid.alias("_pid")).count().select(
        "_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = placed.join(F.broadcast(starts), "_pid").withColumn(
        "_global", F.col("_start") + F.col("_index") + 1).drop("_pid", "_index", "_start")
    if not by:
        return numbered.withColumnRenamed("_global", name)
    firsts = MeasuredSide(numbered.groupBy(*by).agg(F.min("_global").alias("_first")))
    return (
        firsts.join(numbered, list(by))
        .withColumn(name, F.col("_global") - F.col("_first") + 1)
        .drop("_global", "_first")
    )


def rank_within(df: DataFrame, by: str | list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Row number inside small groups (one workbook's platforms, sources or sheets)."""
    window = Window.partitionBy(by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("bigint"))
