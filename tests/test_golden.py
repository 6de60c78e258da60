"""A small hand-worked workbook whose every report figure was computed by hand.

All rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelspark.plans.model import MarketingModel
from funnelspark.sources.sheets import SHEET_SCHEMAS, SheetTables

WB = "golden.xlsx"
LOADED = dt.datetime(2026, 2, 1)


def _frame(spark, name, rows):
    schema = SHEET_SCHEMAS[name]
    full = []
    for row in rows:
        values = {f.name: None for f in schema.fields}
        values.update(row)
        values["workbook"] = values["workbook"] or WB
        values["loaded_at"] = values["loaded_at"] or LOADED
        full.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def golden_tables(spark, sales_rows=None, ad_rows=None) -> SheetTables:
    web = [
        {"row_id": 1, "week_starting": "2025-10-13", "sessions": 3000, "ticket_inquiries": 30},
        {"row_id": 2, "week_starting": "2025-10-06", "sessions": 1000, "ticket_inquiries": 40},
        {"row_id": 3, "week_starting": "2025-10-06", "sessions": 1000, "ticket_inquiries": None},
    ]
    social = [
        {"row_id": 1, "week_starting": "2025-10-06", "platform": "LinkedIn", "impressions": 4000,
         "engagements": 200, "link_clicks": 50},
        {"row_id": 2, "week_starting": "2025-10-06", "platform": "LinkedIn", "impressions": 1000,
         "engagements": 50, "link_clicks": None},
        {"row_id": 3, "week_starting": "2025-10-13", "platform": "X", "impressions": 3000,
         "engagements": 100, "link_clicks": 20},
        {"row_id": 4, "week_starting": "2025-10-13", "platform": None, "impressions": 2000,
         "engagements": 50, "link_clicks": 5},
    ]
    from decimal import Decimal
    email = [
        {"row_id": 1, "send_date": "2025-10-07", "delivered": 1000, "opens": 400, "clicks": 60,
         "ticket_inquiries": 6, "revenue_attributed": Decimal("5000"), "open_rate_is_num": False,
         "ctr_is_num": False},
        {"row_id": 2, "send_date": "2025-11-04", "delivered": 3000, "opens": 600, "clicks": 40,
         "ticket_inquiries": 2, "revenue_attributed": None, "open_rate_is_num": False, "ctr_is_num": False},
    ]
    ads = ad_rows if ad_rows is not None else [
        {"row_id": 1, "month_label": "Oct 2025", "platform": "Google Ads", "spend": "1000",
         "impressions": "50000", "clicks": "500", "conversions": "20"},
        {"row_id": 2, "month_label": "November 2025", "platform": "Google Ads", "spend": "500",
         "impressions": "25000", "clicks": "250", "conversions": "tbc"},
        {"row_id": 3, "month_label": "Oct 2025", "platform": "LinkedIn Ads", "spend": "3000",
         "impressions": "40000", "clicks": "300", "conversions": "10"},
        {"row_id": 4, "month_label": "2025-12", "platform": "Meta Ads", "spend": "400",
         "impressions": "30000", "clicks": "200", "conversions": "8"},
        {"row_id": 5, "month_label": "unknown", "platform": "X Ads", "spend": "100",
         "impressions": "5000", "clicks": "50", "conversions": "0"},
        {"row_id": 6, "month_label": None, "platform": "Print"},
        {"row_id": 7, "month_label": "Jan 2026", "platform": None, "spend": "200", "impressions": "1000",
         "clicks": "0", "conversions": "2"},
    ]
    sales = sales_rows if sales_rows is not None else GOLDEN_SALES
    return SheetTables(
        web_traffic=_frame(spark, "web_traffic", web),
        social_weekly=_frame(spark, "social_weekly", social),
        email_sends=_frame(spark, "email_sends", email),
        crm_deals=_frame(spark, "crm_deals", sales),
        ad_spend=_frame(spark, "ad_spend", ads),
    )


def _deal(row_id, source, ticket, stage, value, close):
    return {"row_id": row_id, "lead_source": source, "ticket_type": ticket, "deal_stage": stage,
            "deal_value": value, "expected_close_date": close}


GOLDEN_SALES = [
    _deal(1, "LinkedIn Outreach", "Delegate Pass", "Closed Won", "€2,500", "2026-01-10"),
    _deal(2, " linkedin ", "Gold Sponsor", " Closed Won ", "30000", "2026-01-20"),
    _deal(3, "Google Ads", "VIP delegate", "closed won", "EUR 4,000", "2026-01-25"),
    _deal(4, "google", "Delegate Pass", "Closed Lost", "2500", None),
    _deal(5, "Referral", "Speaker", "Closed - No Decision", "TBD", "2026-02-01"),
    _deal(6, "Conference", "Sponsor + Delegate", "Negotiating", "12.500,00", "2026-06-02"),
    _deal(7, "Website Inquiry", "Silver Sponsor", "Unqualified", "15k", "2025-12-01"),
    _deal(8, "Podcast", "Delegate Pass", "New Lead", None, "2026-06-03"),
    _deal(9, None, None, None, "(500)", "2026-03-01"),
    _deal(10, "LinkedIn Ads", "Delegate Pass", "follow-up", "5000-7000", "TBD"),
    _deal(11, "event", "Delegate Pass", "Initial Contact", "2500", "2026-05-01"),
    _deal(12, "Referral", "Press", "Closed Won", None, "2026-01-05"),
]


@pytest.fixture(scope="module")
def model(spark):
    return MarketingModel(golden_tables(spark))


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_channel_kpis(model):
    assert _one(model.website_kpis) == {"workbook": WB, "sessions": 5000, "ticket_inquiries": 70,
                                        "cvr": pytest.approx(0.014)}
    s = _one(model.social_kpis)
    assert (s["impressions"], s["link_clicks"], s["engagement_rate"]) == (10000, 75, pytest.approx(0.04))
    e = _one(model.email_kpis)
    assert (e["delivered"], e["ticket_inquiries"], e["revenue_attributed"]) == (4000, 8, 5000.0)
    assert (e["open_rate"], e["ctr"]) == (pytest.approx(0.25), pytest.approx(0.025))
    a = _one(model.ad_kpis)
    assert (a["spend"], a["conversions"], a["cpc"], a["cpa"]) == (5200.0, 40, pytest.approx(4.0), 130.0)


def test_sales_kpis(model):
    d = _one(model.sales_kpis)
    assert (d["won"], d["lost"], d["closed"], d["revenue_won"]) == (4, 1, 6, 36500.0)
    assert d["win_rate"] == pytest.approx(4 / 6)


def test_kpi_summary_has_nineteen_rows_in_order(model):
    rows = model.kpi_summary.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 20))
    assert rows[0].metric == "Sessions" and rows[0].value == 5000.0
    assert rows[17].metric == "Win rate (closed)" and rows[17].value == pytest.approx(4 / 6)
    portfolio = model.portfolio_kpi_summary.orderBy("position").collect()
    assert [r.value for r in portfolio] == pytest.approx([r.value for r in rows])


def test_ads_ranking(model):
    rows = model.ads_by_platform.orderBy("rank").collect()
    assert [(r.platform, r.cpa) for r in rows] == [
        ("Meta Ads", 50.0), ("Google Ads", 75.0), ("LinkedIn Ads", 300.0), ("X Ads", None), ("Print", None)]
    assert sum(r.spend for r in rows) == 5000.0
    bw = _one(model.best_worst_platform)
    assert (bw["best_platform"], bw["worst_platform"]) == ("Meta Ads", "Print")
    cmp_ = _one(model.platform_cpa_comparison)
    assert (cmp_["lowest_cpa"], cmp_["match_platform"], cmp_["match_cpa"]) == (50.0, "LinkedIn Ads", 300.0)


def test_lead_sources(model):
    rows = model.sales_by_lead_source.orderBy("rank").collect()
    got = [(r.lead_source_std, r.leads, r.closed_won, r.closed_lost, r.lead_to_won_rate, r.revenue_won)
           for r in rows]
    assert got == [
        ("linkedin", 2, 2, 0, 1.0, 32500.0), ("event", 2, 0, 0, 0.0, 0.0),
        ("paid google", 2, 0, 1, 0.0, 0.0), ("referral", 2, 1, 0, 0.5, 0.0),
        ("nan", 1, 0, 0, 0.0, 0.0), ("paid linkedin", 1, 0, 0, 0.0, 0.0),
        ("podcast", 1, 0, 0, 0.0, 0.0), ("website", 1, 0, 0, 0.0, 0.0),
    ]
    assert [r.lead_source_std for r in model.top_lead_sources.orderBy("rank").collect()] == [
        "linkedin", "event", "paid google", "referral", "nan"]
    assert _one(model.overall_lead_to_won)["rate"] == pytest.approx(3 / 12)
    assert _one(model.lead_to_won_rollup)["rate"] == pytest.approx(3 / 12)


def test_outcomes_and_open_deals(model):
    outcomes = {r.row_id: r.outcome for r in model.deals_by_outcome.collect()}
    assert outcomes == {1: "won", 2: "won", 3: "won", 4: "lost", 5: "other", 12: "won"}
    assert sorted(r.row_id for r in model.open_deals.collect()) == [6, 7, 8, 9, 10, 11]
    assert sorted(r.row_id for r in model.deals_due_by.collect()) == [6, 7, 9, 11]


def test_forecast(model):
    won = {r.ticket_category: r.won for r in model.won_by_category.collect()}
    assert won == {"Delegate": 2, "Sponsor": 1, "Other": 1}
    exp = {r.ticket_category: (r.deals, r.expected_wins) for r in model.expected_wins.collect()}
    assert exp == {"Delegate": (2, pytest.approx(4 / 3)), "Sponsor": (1, pytest.approx(2 / 3)),
                   "Other": (1, pytest.approx(2 / 3))}
    fc = {r.ticket_category: r for r in model.forecast_vs_targets.collect()}
    assert (fc["Delegate"].target, fc["Delegate"].won_so_far) == (300, 2)
    assert fc["Delegate"].gap == pytest.approx(300 - 2 - 4 / 3)
    assert (fc["Sponsor"].target, fc["Sponsor"].won_so_far) == (25, 1)
    assert fc["Sponsor"].projected == pytest.approx(1 + 2 / 3)


def test_funnel_and_weekly_views(model):
    funnel = {r.stage: (r.position, r.deals) for r in model.sales_funnel.collect()}
    assert funnel == {"Lead": (1, 1), "Contacted": (2, 1), "Qualified": (3, 1), "Negotiation": (4, 1),
                      "Closed Won": (5, 4), "Closed Lost": (6, 1)}
    weekly = sorted((r.week_starting, r.platform, r.impressions) for r in model.social_weekly_impressions.collect())
    assert weekly == [(dt.datetime(2025, 10, 6), "LinkedIn", 5000), (dt.datetime(2025, 10, 13), "X", 3000)]
    trend = [r.row_id for r in model.website_trend.orderBy("position").collect()]
    assert trend == [2, 3, 1]


def test_open_deals_only(spark):
    m = MarketingModel(golden_tables(spark, sales_rows=GOLDEN_SALES[5:11]))
    assert _one(m.sales_kpis)["win_rate"] == 0.0
    assert m.won_by_category.count() == 0
    assert m.forecast_vs_targets.count() == 2
    assert m.sales_funnel.count() == 4


def test_single_platform_is_best_and_worst(spark):
    ads = [{"row_id": 1, "month_label": "Oct 2025", "platform": "Google Ads", "spend": "100",
            "clicks": "10", "conversions": "4"}]
    m = MarketingModel(golden_tables(spark, ad_rows=ads))
    bw = _one(m.best_worst_platform)
    assert bw["best_platform"] == bw["worst_platform"] == "Google Ads"
    assert _one(m.platform_cpa_comparison)["match_cpa"] is None


def test_close_time_on_cutoff_day_is_excluded(spark):
    sales = [_deal(1, "x", "Delegate", "Lead", "1", "2026-06-02 09:00"),
             _deal(2, "x", "Delegate", "Lead", "1", "2026-06-02 00:00")]
    m = MarketingModel(golden_tables(spark, sales_rows=sales))
    assert [r.row_id for r in m.deals_due_by.collect()] == [2]


def test_rejected_workbook_leaves_every_output(spark):
    tables = golden_tables(spark)
    # A second, made-up workbook with an unreadable week.
    bad = _frame(spark, "web_traffic", [{"row_id": 9, "workbook": "bad.xlsx", "week_starting": "TBD",
                                         "sessions": 5}])
    tables = SheetTables(tables.web_traffic.unionByName(bad), tables.social_weekly, tables.email_sends,
                         tables.crm_deals, tables.ad_spend)
    m = MarketingModel(tables)
    assert [(r.workbook, r.bad_values, r.example) for r in m.rejected_workbooks.collect()] == [
        ("bad.xlsx", 1, "TBD")]
    assert {r.workbook for r in m.kpi_summary.collect()} == {WB}
    assert m.clean_website_traffic.where(F.col("workbook") == "bad.xlsx").count() == 0
    inventory = {r.workbook: r.valid for r in m.workbook_inventory.collect()}
    assert inventory == {WB: True, "bad.xlsx": False}


def test_empty_tables(spark):
    empty = SheetTables(**{name: spark.createDataFrame([], schema) for name, schema in SHEET_SCHEMAS.items()})
    m = MarketingModel(empty)
    assert m.kpi_summary.count() == 0
    assert m.portfolio_kpi_summary.count() == 19
    assert m.ads_by_platform.count() == 0


def test_kpi_tiles_text(model):
    tiles = {r.position: (r.label, r.text) for r in model.kpi_tiles.collect()}
    assert tiles == {
        1: ("Website sessions", "5,000"), 2: ("Website inquiries", "70"), 3: ("Website CVR", "1.40%"),
        4: ("Social impressions", "10,000"), 5: ("Email delivered", "4,000"), 6: ("Email open rate", "25.0%"),
        7: ("Ad spend", "€5,200"), 8: ("Ad CPA (blended)", "€130.00"),
    }


def test_number_formats_round_half_to_even(spark):
    from funnelspark.operators.reports import euros, percent, whole
    df = spark.createDataFrame([(2.5, 2.675, 0.014265, 1234.565)], "a double, b double, c double, d double")
    row = df.select(whole(F.col("a")), euros(F.col("b"), 2), percent(F.col("c"), 2), euros(F.col("d"), 2)).first()
    assert tuple(row) == ("2", "€2.67", "1.43%", f"€{1234.565:,.2f}")


def test_memo_and_report_lines(model):
    memo = {r.label: r.text for r in model.ceo_memo.collect()}
    assert memo["website"] == "sessions 5,000, ticket inquiries 70, inquiries per session 1.40%"
    assert memo["cheapest platform"] == "cheapest platform: Meta Ads, €50.00"
    report = {r.label: (r.section, r.value, r.text) for r in model.insights_report.collect()}
    assert report["best cost per conversion"] == ("platforms", 50.0, "best cost per conversion: Meta Ads, €50.00")
    assert report["worst cost per conversion"] == ("platforms", None, "worst cost per conversion: Print, n/a")
    assert report["leads won"] == ("sales", 0.25, "leads won: 25.0%")
    assert report["delegate deals won"][1] == 2 and report["sponsor deals won"][1] == 1
    assert report["delegate target"][1] == 300


def test_money_sums_are_exact_in_any_order(spark):
    """Three amounts whose double sum depends on their order, and three that add up to nothing."""
    from funnelspark.functions.parsing import exact_sum
    for amounts in ([0.1, 0.2, 0.3], [0.3, 0.2, 0.1], [0.2, 0.3, 0.1]):
        assert spark.createDataFrame([(x,) for x in amounts], "x double").agg(exact_sum("x")).first()[0] == 0.6
    assert spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "x double").agg(exact_sum("x")).first()[0] == 0.0
    assert spark.createDataFrame([(1e30,), (1.0,), (None,)], "x double").agg(exact_sum("x")).first()[0] == 1e30
    assert spark.createDataFrame([], "x double").agg(exact_sum("x")).first()[0] == 0.0
