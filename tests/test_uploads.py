"""Raw uploads in cell form: validation, binding and the upload job, on cells the test builds.

All workbooks here are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from funnelspark.plans.bundle import read_model_bundle, write_model_bundle
from funnelspark.plans.model import MarketingModel
from funnelspark.sources import cells as C

LOADED = dt.datetime(2026, 2, 1, 8, 0)


def _cells(spark, workbook, sheets):
    """Cells of one upload: ``sheets`` maps sheet name to (headers, rows of texts or None)."""
    rows, cell_id = [], 0
    for pos, (sheet, (headers, data)) in enumerate(sheets.items()):
        for r, values in enumerate([headers] + data):
            for c, value in enumerate(values):
                if value is None:
                    continue
                cell_id += 1
                text, is_num = value if isinstance(value, tuple) else (value, False)
                rows.append((cell_id, workbook, sheet, pos, r, c, text, is_num, LOADED))
    return spark.createDataFrame(rows, C.CELLS_SCHEMA)


def _full_upload():
    sheets = {name: (list(headers), []) for name, headers in C.SHEET_HEADERS.items()}
    sheets["Website Traffic"][1].extend([
        ["2025-10-06", "1000", "40", "0.4", "2.07"],
        [None, None, None, None, None],
        ["2025-10-13", "3000", "30.5", "n/a", None],
    ])
    sheets["Social Media"][1].append(["2025-10-06", "LinkedIn", "4000", "200", "50", ("0.05", True)])
    sheets["Email Campaigns"][1].append(["2025-10-07", "1000", "400", "60", "6", "5000", "40%", "6%"])
    sheets["Sales Pipeline"][1].append(["LinkedIn", "Delegate Pass", "Closed Won", "€2,500", None, None,
                                        "2026-01-10"])
    sheets["Ad Spend"][1].append(["Oct 2025", "Meta Ads", "500", "400", "30000", "200", "1", "2", "8", "50"])
    sheets["Notes"] = (["anything"], [["free text"]])
    return sheets


def test_validation_reports_missing_sheets_and_headers(spark):
    good = _cells(spark, "good.xlsx", _full_upload())
    partial = _full_upload()
    del partial["Ad Spend"]
    partial["Website Traffic"] = (["Week Starting", "Sessions"], [])
    bad = _cells(spark, "bad.xlsx", partial)
    rows = {(r.workbook, r.sheet, r.header) for r in C.workbook_validation(good.unionByName(bad)).collect()}
    assert rows == {("bad.xlsx", "Ad Spend", None),
                    ("bad.xlsx", "Website Traffic", "Ticket Inquiry Conversions"),
                    ("bad.xlsx", "Website Traffic", "Bounce Rate"),
                    ("bad.xlsx", "Website Traffic", "Conversion Rate")}


def test_binding_keeps_inner_empty_rows_and_drops_missing_tokens(spark):
    cells = _cells(spark, "good.xlsx", _full_upload())
    records = C.bind_workbook_rows(cells, C.workbook_validation(cells))
    web = {r.row_num: r.fields for r in records.where(F.col("sheet") == "Website Traffic").collect()}
    assert sorted(web) == [1, 2, 3]
    assert web[2] == {}
    assert "Bounce Rate" not in web[3] and "Conversion Rate" not in web[3]
    assert web[1]["Sessions"].text == "1000"
    assert records.where(F.col("sheet") == "Notes").count() == 0


def test_catalog_lists_every_sheet_in_order(spark):
    cells = _cells(spark, "good.xlsx", _full_upload())
    catalog = sorted((r.position, r.sheet, r.sheet_count) for r in C.sheet_catalog(cells).collect())
    assert [c[1] for c in catalog] == list(C.SHEET_HEADERS) + ["Notes"]
    assert {c[2] for c in catalog} == {6}


def test_upload_job_round_trip(spark):
    cells = _cells(spark, "good.xlsx", _full_upload())
    records = C.bind_workbook_rows(cells, C.workbook_validation(cells))
    sheets = C.bound_sheet_tables(records, cells)
    web = {r.row_id: r for r in sheets.web_traffic.collect()}
    assert web[3].ticket_inquiries is None and web[3].sessions == 3000
    assert web[2].loaded_at == LOADED
    social = sheets.social_weekly.first()
    assert social.engagement_rate_is_num is True
    model = MarketingModel(sheets)
    kpis = {r.metric: r.value for r in model.kpi_summary.where(F.col("area") == "Website").collect()}
    assert kpis == {"Sessions": 4000.0, "Ticket inquiries": 40.0, "CVR (weighted)": pytest.approx(0.01)}
    out = tempfile.mkdtemp(prefix="bundle-test-")
    first = {r.table_name: r.rows for r in write_model_bundle(model, out).collect()}
    second = {r.table_name: r.rows for r in write_model_bundle(model, out).collect()}
    assert first == second
    assert first["kpi_summary"] == 19 and first["clean_website_traffic"] == 3
    tables = read_model_bundle(spark, out)
    assert sorted(tables) == sorted(first)
    assert tables["ads_by_platform"].first().cpa == 50.0
    assert len(os.listdir(os.path.join(out, "manifests"))) == 2


def test_repeated_headers_get_free_names(spark):
    sheets = _full_upload()
    headers, rows = sheets["Ad Spend"]
    sheets["Ad Spend"] = (headers + ["Note", "Month", "Note", "Note.1", "Note", "Note.1"], [rows[0] + list("abcdef")])
    cells = _cells(spark, "good.xlsx", sheets)
    records = C.bind_workbook_rows(cells, C.workbook_validation(cells))
    fields = records.where("sheet = 'Ad Spend'").first().fields
    assert {k: v.text for k, v in fields.items() if k not in headers} == {
        "Note": "a", "Month.1": "b", "Note.2": "c", "Note.1": "d", "Note.3": "e", "Note.1.1": "f"}
    assert fields["Month"].text == "Oct 2025"


def test_revenue_keeps_its_decimals(spark):
    sheets = _full_upload()
    for text in ("1250.50", "1e3", "5 EUR"):
        sheets["Email Campaigns"][1].append(["2025-10-07", "1000.5", "400", "60", "6", text, "40%", "6%"])
    cells = _cells(spark, "good.xlsx", sheets)
    emails = C.bound_sheet_tables(C.bind_workbook_rows(cells, C.workbook_validation(cells)), cells).email_sends.collect()
    assert {r.row_id: r.revenue_attributed and float(r.revenue_attributed) for r in emails} == {1: 5000.0, 2: 1250.5, 3: 1000.0, 4: None}
    assert {r.row_id: r.delivered for r in emails} == {1: 1000, 2: None, 3: None, 4: None}
