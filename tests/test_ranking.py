"""Distributed numbering against a one-partition window, and join fallbacks past the broadcast limit."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from funnelspark.operators.joins import MeasuredSide
from funnelspark.operators.ranking import positions
from funnelspark.plans.model import MarketingModel
from funnelspark.sources.sheets import read_sheet_tables


def _skewed(spark, n=3000):
    # One group holds a third of the rows; sort values repeat so the row id decides ties.
    rows = [(("hot" if i % 3 == 0 else f"g{i % 37}"), (i * 7919) % 50, i) for i in range(n)]
    rows += [("hot", None, n + 1), ("nulls", None, n + 2)]
    return spark.createDataFrame(rows, "grp string, value int, id long")


def test_grouped_positions_match_a_window(spark):
    df = _skewed(spark)
    order = [F.col("value").asc_nulls_last(), F.col("id").asc()]
    got = positions(df, order, by=("grp",), partitions=7).select("grp", "id", "position")
    window = Window.partitionBy("grp").orderBy(*order)
    want = df.select("grp", "id", F.row_number().over(window).cast("bigint").alias("position"))
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []


def test_global_positions_are_consecutive(spark):
    df = _skewed(spark)
    order = [F.col("value").desc_nulls_last(), F.col("id").asc()]
    got = positions(df, order, name="rank", partitions=5)
    want = df.select("grp", "value", "id", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"))
    assert diff([tuple(r) for r in got.select("grp", "value", "id", "rank").collect()],
                [tuple(r) for r in want.collect()]) == []


def test_shuffle_fallback_past_the_broadcast_limit(spark, data_root):
    sheets = read_sheet_tables(spark, os.path.join(data_root, "odd"))
    broadcast, shuffled = MarketingModel(sheets), MarketingModel(sheets, broadcast_rows=0)
    for name in ("clean_website_traffic", "deals_due_by", "website_trend", "kpi_summary"):
        left = [tuple(r) for r in getattr(broadcast, name).collect()]
        right = [tuple(r) for r in getattr(shuffled, name).collect()]
        assert diff(left, right) == [], name


def test_a_large_key_goes_to_many_tasks_past_the_broadcast_limit(spark):
    df = spark.range(4000).select(F.lit("hot").alias("grp"), "id", F.create_map(F.lit("a"), "id").alias("fields"))
    keys = spark.createDataFrame([("hot", 1), ("other", 2)], "grp string, first int").groupBy("grp").agg(
        F.max("first").alias("first"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = MeasuredSide(keys, limit=0).join(df, "grp")
        assert joined.columns == ["grp", "id", "fields", "first"]
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(t.rows for t in tasks) == 4000
    assert len(tasks) > 3 and max(t.rows for t in tasks) < 2000
    assert MeasuredSide(keys, limit=0).anti_join(df, "grp").isEmpty()
    assert MeasuredSide(keys.where("grp = 'other'"), limit=0).anti_join(df, "grp").count() == 4000
