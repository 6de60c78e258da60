"""Keyed logs: newest value per key, idempotent replays, compaction that changes no value."""

import tempfile

import pytest

from funnelspark.streaming.state import FirstSeenLog, KeyedLog


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keyed_log_replay_and_compaction(spark):
    path = tempfile.mkdtemp(prefix="keyed-log-") + "/log"
    log = KeyedLog(path, ["workbook"])
    first = spark.createDataFrame([("a.xlsx", 1), ("b.xlsx", 2)], "workbook string, deals bigint")
    log.prepare(spark, first.schema)
    log.append(first, 0)
    log.append(spark.createDataFrame([("a.xlsx", 5)], first.schema), 1)
    log.append(spark.createDataFrame([("a.xlsx", 5)], first.schema), 1)  # a replayed micro-batch
    assert _rows(log.current(spark)) == [("a.xlsx", 5), ("b.xlsx", 2)]
    log.compact(spark)
    assert _rows(log.current(spark)) == [("a.xlsx", 5), ("b.xlsx", 2)]
    log.append(spark.createDataFrame([("b.xlsx", 7), ("c.xlsx", 1)], first.schema), 2)
    log.append(spark.createDataFrame([("a.xlsx", 9)], first.schema), 1)  # covered by the snapshot: ignored
    assert _rows(log.current(spark)) == [("a.xlsx", 5), ("b.xlsx", 7), ("c.xlsx", 1)]
    log.compact(spark)
    log.compact(spark)
    assert _rows(log.current(spark)) == [("a.xlsx", 5), ("b.xlsx", 7), ("c.xlsx", 1)]


def test_first_seen_log_keeps_the_first_row(spark):
    path = tempfile.mkdtemp(prefix="first-seen-") + "/alerts"
    log = FirstSeenLog(path, ["workbook"])
    schema = "workbook string, seen int"
    log.prepare(spark, spark.createDataFrame([], schema).schema)
    log.append(spark.createDataFrame([("a.xlsx", 1)], schema), 0)
    log.append(spark.createDataFrame([("a.xlsx", 2), ("b.xlsx", 3)], schema), 1)
    log.append(spark.createDataFrame([("a.xlsx", 2), ("b.xlsx", 3)], schema), 1)
    assert _rows(log.current(spark)) == [("a.xlsx", 1), ("b.xlsx", 3)]
    log.append(spark.createDataFrame([("b.xlsx", 2)], schema), 2)  # late, but earlier than what is stored
    assert _rows(log.current(spark)) == [("a.xlsx", 1), ("b.xlsx", 2)]


def test_a_stop_while_a_snapshot_is_written_loses_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="keyed-log-") + "/log"
    log = KeyedLog(path, ["workbook"])
    rows = spark.createDataFrame([("a.xlsx", 1), ("b.xlsx", 2)], "workbook string, deals bigint")
    log.prepare(spark, rows.schema)
    log.append(rows, 0)
    with monkeypatch.context() as stopped:  # the snapshot is written, but the run ends before it is listed
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            log.compact(spark)
    assert _rows(log.current(spark)) == [("a.xlsx", 1), ("b.xlsx", 2)]
    log.compact(spark)
    log.append(spark.createDataFrame([("b.xlsx", 5)], rows.schema), 1)
    assert _rows(log.current(spark)) == [("a.xlsx", 1), ("b.xlsx", 5)]
