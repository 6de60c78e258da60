"""Small arrivals rewrite only the parts of stored tables that they touch. All rows are made up for the test."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import diff
from funnelspark.plans.bundle import BUNDLE_TABLES, read_model_bundle, write_model_bundle
from funnelspark.plans.model import MarketingModel
from funnelspark.sources.sheets import SHEET_SCHEMAS, SheetTables, conform
from funnelspark.streaming import reports
from funnelspark.streaming.buckets import MergedTable


def land(spark, landing, number, **tables):
    """One arrival; each row is a dictionary of raw cells."""
    for name, schema in SHEET_SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        frame = spark.createDataFrame(rows, schema).selectExpr("* except (loaded_at)", f"timestamp_ntz'2026-01-0{number} 08:00:00' as loaded_at")
        conform(frame, name).coalesce(1).write.parquet(os.path.join(landing, name, f"arrival-{number}"))


def rewritten(path):
    """The newest folder of rows for each bucket of a stored table."""
    folders = {}
    for folder in sorted((f for f in os.listdir(path) if f.startswith("rows-")), key=lambda f: os.path.getmtime(os.path.join(path, f))):
        for part in os.listdir(os.path.join(path, folder)):
            if part.startswith("__bucket="):
                folders.setdefault(part, []).append(folder)
    return folders


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_a_refresh_rewrites_only_workbooks_with_new_rows(spark, tmp_path):
    landing, state, out = (str(tmp_path / name) for name in ("landing", "state", "out"))
    web = [{"row_id": k, "workbook": f"w{k % 9}.xlsx", "week_starting": "2026-01-05", "sessions": 10 * k} for k in range(30)]
    deals = [{"row_id": k, "workbook": f"w{k % 9}.xlsx", "deal_stage": "Closed Won", "deal_value": "100.10"} for k in range(30)]
    land(spark, landing, 1, web_traffic=web, crm_deals=deals)
    reports.run_bundle_refresh(spark, landing, state, out)
    land(spark, landing, 2, web_traffic=[{"row_id": 90, "workbook": "w3.xlsx", "week_starting": "2026-01-12", "sessions": 5},
                                         {"row_id": 91, "workbook": "w5.xlsx", "week_starting": "TBD", "sessions": 5}],
         ad_spend=[{"row_id": 1, "workbook": "new.xlsx", "month_label": "Jan 2026", "platform": "Ads", "spend": "7", "conversions": "2"}])
    counts = {r.table_name: r.rows for r in reports.run_bundle_refresh(spark, landing, state, out).collect()}
    again = {r.table_name: r.rows for r in reports.run_bundle_refresh(spark, landing, state, out).collect()}
    assert counts == again

    twice = [part for part, folders in rewritten(os.path.join(out, "clean_sales_deals")).items() if len(folders) > 1]
    assert 1 <= len(twice) <= 2  # the one of w3, and that of w5 only if another workbook shares it

    arrived = SheetTables(**{name: spark.read.schema(schema).parquet(os.path.join(landing, name, "*")) for name, schema in SHEET_SCHEMAS.items()})
    write_model_bundle(MarketingModel(arrived), str(tmp_path / "batch"))
    expected, tables = read_model_bundle(spark, str(tmp_path / "batch")), reports.refreshed_tables(spark, out)
    for name in BUNDLE_TABLES:
        assert diff(rows_of(tables[name].select(*expected[name].columns)), rows_of(expected[name])) == [], name
        assert counts[name] == expected[name].count()


def test_merging_deals_rewrites_only_touched_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "DEAL_IDS", 10)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first = [{"row_id": k, "workbook": "a.xlsx", "deal_value": str(k)} for k in range(40)]
    land(spark, landing, 1, crm_deals=[*first, first[3]])
    assert reports.run_deal_upsert(spark, landing, state).count() == 40
    land(spark, landing, 2, crm_deals=[{"row_id": 12, "workbook": "a.xlsx", "deal_value": "900"}, {"row_id": 45, "workbook": "b.xlsx"}])
    found = {r.row_id: r.deal_value for r in reports.run_deal_upsert(spark, landing, state).collect()}
    assert found == {k: float(k) for k in range(40)} | {12: 900.0, 45: None}
    stored = rewritten(os.path.join(state, "deal_upsert", "deals"))
    assert {part: len(folders) for part, folders in stored.items()} == {
        "__bucket=0": 1, "__bucket=1": 2, "__bucket=2": 1, "__bucket=3": 1, "__bucket=4": 1}


def test_merging_computes_each_arriving_row_once_and_keeps_the_newest(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def passed_on(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    table = MergedTable(str(tmp_path / "merged"), StructType.fromDDL("id bigint, value string"), F.floor(F.col("id") / 10), "id")
    arrivals = [[(k, "old") for k in range(30)], [(5, "new"), (5, "new"), (31, "new")]]
    for number, rows in enumerate(arrivals):
        table.append(spark.createDataFrame(rows, table.schema).mapInArrow(passed_on, table.schema), number)
    assert computed.value == 33
    found = sorted((r.id, r.value) for r in table.read(spark).collect())
    assert found == [(k, "new" if k == 5 else "old") for k in range(30)] + [(31, "new")]
