"""Laws the reports obey on the shared test tables, and the shape of their plans."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from funnelspark.plans.model import MarketingModel
from funnelspark.sources.sheets import SheetTables, read_sheet_tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def model(spark, tables_dir):
    return MarketingModel(read_sheet_tables(spark, tables_dir))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_keeps_every_row_of_valid_workbooks(model):
    rejected = {r.workbook for r in model.rejected_workbooks.collect()}
    raw = model.sheets.crm_deals
    expected = raw.where(~F.col("workbook").isin(*rejected)).count() if rejected else raw.count()
    assert model.clean_sales_deals.count() == expected
    assert model.web_rows.count() == model.sheets.web_traffic.count()


def test_open_and_closed_deals_partition_the_pipeline(model):
    assert model.open_deals.count() + model.deals_by_outcome.count() == model.clean_sales_deals.count()


def test_overall_rate_equals_rollup_of_sources(model):
    overall = [(r.workbook, r.deals, r.exact_won, r.rate) for r in model.overall_lead_to_won.collect()]
    rollup = [(r.workbook, r.leads, r.closed_won, r.rate) for r in model.lead_to_won_rollup.collect()]
    assert diff(overall, rollup) == []


def test_win_rate_is_a_fraction(model):
    rates = [r.win_rate for r in model.sales_kpis.collect()]
    assert rates and all(0.0 <= r <= 1.0 for r in rates)


def test_funnel_by_source_adds_up_to_funnel(model):
    by_source = (model.funnel_by_lead_source.groupBy("workbook", "stage", "position")
                 .agg(F.sum("deals").alias("deals")))
    assert diff([tuple(r) for r in by_source.collect()], [tuple(r) for r in model.sales_funnel.collect()]) == []


def test_platform_shares_add_up_to_one(model):
    sums = model.platform_spend_share.groupBy("workbook").agg(F.sum("share").alias("s")).collect()
    assert all(r.s is None or abs(r.s - 1.0) < 1e-9 for r in sums)


def test_results_do_not_depend_on_partitioning(spark, model):
    shuffled = SheetTables(**{name: df.repartition(7) for name, df in model.sheets.items()})
    again = MarketingModel(shuffled)
    for name in ("kpi_summary", "ads_by_platform", "sales_by_lead_source", "website_trend"):
        left = [tuple(r) for r in getattr(model, name).collect()]
        right = [tuple(r) for r in getattr(again, name).collect()]
        assert diff(left, right) == [], name


def test_cleaning_runs_without_python_or_shuffle(model):
    for name in ("web_rows", "social_rows", "email_rows", "deal_rows", "ad_rows"):
        plan = _plan(getattr(model, name))
        assert "EvalPython" not in plan
        assert "Exchange" not in plan
    for name in ("clean_website_traffic", "clean_sales_deals", "clean_ad_spend"):
        plan = _plan(getattr(model, name))
        assert "BroadcastHashJoin" in plan or "Join" not in plan


def test_kpi_summary_reads_only_needed_columns(model):
    plan = _plan(model.kpi_summary)
    assert "notes" not in plan and "company" not in plan and "campaign" not in plan


def test_reports_do_not_depend_on_the_session_time_zone(spark, tables_dir):
    names = ("weekly_channel_rollup", "monthly_channel_rollup", "deals_due_by_month", "ads_monthly_by_platform",
             "forecast_vs_targets", "clean_sales_deals")
    utc = MarketingModel(read_sheet_tables(spark, tables_dir))
    expected = {name: [tuple(r) for r in getattr(utc, name).collect()] for name in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        other = MarketingModel(read_sheet_tables(spark, tables_dir))
        for name in names:
            assert diff([tuple(r) for r in getattr(other, name).collect()], expected[name]) == [], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_kpi_summary_scans_each_table_once(model):
    plan = model.kpi_summary._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 5
    assert "Join" not in plan


@pytest.mark.parametrize("report, most", [("expected_wins", 1), ("forecast_vs_targets", 1), ("target_gap_plan", 1),
                                          ("ceo_memo", 2), ("insights_report", 2)])
def test_forecasts_and_reports_scan_no_table_more_than_twice(model, report, most):
    plan = getattr(model, report)._jdf.queryExecution().sparkPlan().toString()
    scans = {name: plan.count(f"/{name}.parquet") for name, _ in model.sheets.items()}
    assert all(1 <= n <= most for n in scans.values()), scans
