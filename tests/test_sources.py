"""Sheet tables from other sources: conforming to the declared schemas."""

import datetime as dt

from funnelspark.plans.model import MarketingModel
from funnelspark.sources.sheets import SHEET_SCHEMAS, SheetTables, conform


def test_conform_casts_orders_and_fills_missing_columns(spark):
    # A made-up export with columns in another order, one extra column and one missing.
    raw = spark.createDataFrame(
        [("Oct 2025", "wb.xlsx", 1, "Meta Ads", "400", "8", "note")],
        "month_label string, workbook string, row_id int, platform string, spend string, conversions string, "
        "owner string")
    conformed = conform(raw, "ad_spend")
    assert conformed.schema == SHEET_SCHEMAS["ad_spend"]
    row = conformed.first()
    assert (row.row_id, row.workbook, row.spend, row.clicks, row.loaded_at) == (1, "wb.xlsx", "400", None, None)


def test_model_runs_on_conformed_frames(spark):
    loaded = dt.datetime(2026, 1, 5)
    web = spark.createDataFrame([(1, "wb.xlsx", "2025-10-06", 100, 4, loaded)],
                                "row_id long, workbook string, week_starting string, sessions long, "
                                "ticket_inquiries long, loaded_at timestamp_ntz")
    empty = {name: spark.createDataFrame([], schema) for name, schema in SHEET_SCHEMAS.items()}
    tables = SheetTables(**{**empty, "web_traffic": conform(web, "web_traffic")})
    kpis = {r.metric: r.value for r in MarketingModel(tables).kpi_summary.collect() if r.area == "Website"}
    assert kpis == {"Sessions": 100.0, "Ticket inquiries": 4.0, "CVR (weighted)": 0.04}
