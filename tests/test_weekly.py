"""The weekly report and the win scores on small workbooks worked out by hand. All rows are made up for the test."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from funnelspark import jobs
from funnelspark.operators import forecast
from funnelspark.plans.bundle import read_model_bundle
from funnelspark.plans.model import MarketingModel
from funnelspark.sources.sheets import SHEET_SCHEMAS, SheetTables

MONDAY = dt.datetime(2026, 1, 19)


def tables(spark, **rows):
    frames = {}
    for name, schema in SHEET_SCHEMAS.items():
        values = [{"row_id": k, "workbook": "a.xlsx", "loaded_at": MONDAY, **row} for k, row in enumerate(rows.get(name, []))]
        frames[name] = spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)
    return SheetTables(**frames)


@pytest.fixture(scope="module")
def model(spark):
    def deals(stage, count, **more):
        return [{"deal_stage": stage, "ticket_type": "Delegate", "first_contact_date": "2026-01-21", **more}] * count

    return MarketingModel(tables(
        spark,
        web_traffic=[
            {"week_starting": "2026-01-19", "sessions": 100, "ticket_inquiries": 4, "bounce_rate": "0.5"},
            {"week_starting": "2026-01-21", "sessions": 300, "ticket_inquiries": None, "bounce_rate": "30"},
            {"week_starting": "2026-01-12", "sessions": 50, "ticket_inquiries": 1, "bounce_rate": "45%"},
            {"week_starting": "2026-01-26", "sessions": 900, "ticket_inquiries": 9},
            {"week_starting": "2026-01-05", "workbook": "bad.xlsx"}, {"week_starting": "TBD", "workbook": "bad.xlsx"}],
        crm_deals=[*deals("Lead", 2), *deals("Negotiation", 3, expected_close_date="2026-05-01"), *deals("closed won", 1), *deals("Closed Lost", 4),
                   *deals("Undisclosed", 5), *deals("Lead", 1, first_contact_date=None)],
        ad_spend=[{"month_label": "Jan 2026", "spend": "10", "conversions": "0"}, {"month_label": "Feb 2026", "spend": "99"},
                  {"workbook": "ads only.xlsx", "month_label": "2025-12", "spend": "5"}]))


def test_monday_report(model):
    rows = {(r.workbook, r.period): r for r in model.monday_report.collect()}
    assert set(rows) == {(w, p) for w in ("a.xlsx", "ads only.xlsx") for p in ("last_week", "month_to_date")}
    week, month = rows["a.xlsx", "last_week"], rows["a.xlsx", "month_to_date"]
    assert (week.web_sessions, week.web_inquiries, week.conversion_rate) == (400, 4, 0.01)
    assert (month.web_sessions, month.web_inquiries) == (450, 5)
    assert week.bounce_rate == pytest.approx((0.5 * 100 + 0.3 * 300) / 400) == month.bounce_rate
    assert (week.ad_spend, week.ad_conversions, week.cpa) == (None, None, None)
    assert (month.ad_spend, month.ad_conversions, month.cpa) == (10.0, 0, None)
    assert (week.new_deals, week.deals_due, month.deals_due, week.open_rate) == (15, 3, 3, None)
    assert rows["ads only.xlsx", "month_to_date"].web_sessions == 0


def test_monday_report_scans_each_table_once(model):
    plan = model.monday_report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") + plan.count("Relation [") <= 5 and "Join" not in plan


def test_funnel_dropoff(model):
    rows = sorted((r.position, r.stage, r.reached, r.dropped, r.drop_off_rate) for r in model.weekly_funnel_dropoff.collect())
    assert rows == [(1, "Lead", 10, None, None), (2, "Contacted", 4, 6, 0.6), (3, "Qualified", 4, 0, 0.0),
                    (4, "Negotiation", 4, 0, 0.0), (5, "Closed Won", 1, 3, 0.75)]


def test_unusual_weeks(model):
    rows = [r for r in model.weekly_anomaly_scores.collect() if r.measure == "web_sessions"]
    assert {r.week.day: r.value for r in rows} == {12: 50, 19: 400, 26: 900}
    deviation = math.sqrt(sum((v - 450) ** 2 for v in (50, 400, 900)) / 2)
    assert {r.week.day: r.score for r in rows} == pytest.approx({12: -400 / deviation, 19: -50 / deviation, 26: 450 / deviation})
    assert all(r.score is None for r in model.weekly_anomaly_scores.where("measure = 'email_delivered'").collect())


def test_pipeline_velocity_of_an_even_number_of_deals(spark):
    days = [("2026-01-01 23:00", "2026-01-02 01:00"), ("2026-01-10", "2026-01-05"), ("2026-01-01", "2026-01-11"), ("2026-01-01", "2026-01-05"),
            (None, "2026-01-05")]
    deals = [{"deal_stage": "Lead", "first_contact_date": a, "expected_close_date": b} for a, b in days]
    row = MarketingModel(tables(spark, crm_deals=deals)).pipeline_velocity.first()
    assert (row.deals, row.timed_deals, row.mean_days, row.median_days) == (5, 4, 2.5, 2.5)


def test_win_scores_follow_the_outcomes_of_closed_deals(spark, tmp_path):
    rng, rows = random.Random(1), []
    chances = {"google": 0.8, "linkedin": 0.3, "email": 0.5}
    for _ in range(3000):
        source = rng.choice([*chances, "fair %d" % rng.randrange(40)])
        stage = rng.choice(["Lead", *["Closed Won" if rng.random() < chances.get(source, 0.4) else "Closed Lost"] * 3])
        rows.append({"lead_source": source, "deal_stage": stage, "deal_value": rng.choice(["100", "9000", None]),
                     "ticket_type": rng.choice(["Delegate", "Sponsor"]), "first_contact_date": "2026-01-05",
                     "expected_close_date": "2026-05-01"})
    sheets = tables(spark, crm_deals=[*rows, ])
    for name, df in sheets.items():
        (df.unionAll(df.limit(50)) if name == "crm_deals" else df).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.row_id: r for r in jobs.deal_win_scores(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert len(found) == 3000 and all(0 <= r.win_probability <= 1 for r in found.values())
    for source, chance in chances.items():
        closed = [found[k] for k, row in enumerate(rows) if row["lead_source"] == source and found[k].won is not None]
        assert sum(r.win_probability - r.won for r in closed) / len(closed) == pytest.approx(0, abs=0.05)
        assert sum(r.win_probability for r in closed) / len(closed) == pytest.approx(chance, abs=0.1)
    written = read_model_bundle(spark, f"{tmp_path}/out")
    quality = written["model_quality"].where("held_out").first()
    assert quality.log_loss < quality.log_loss_of_share and 300 < quality.deals < 600
    due = sum(r.win_probability for k, r in found.items() if rows[k]["deal_stage"] == "Lead")
    assert written["expected_wins"].agg(F.sum("expected_wins")).first()[0] == pytest.approx(due)


def test_no_closed_deals_give_no_scores(spark, tmp_path):
    for name, df in tables(spark, crm_deals=[{"deal_stage": "Lead"}]).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in jobs.deal_win_scores(spark, str(tmp_path), f"{tmp_path}/out").collect()] == [(0, "a.xlsx", None, None)]


def test_target_gap_plan(model):
    rows = {r.ticket_category: r for r in model.target_gap_plan.where("workbook = 'a.xlsx'").collect()}
    delegate, sponsor = rows["Delegate"], rows["Sponsor"]
    assert (delegate.wins_needed, delegate.due_deals, delegate.win_rate, delegate.chance) == (299, 3, 0.1, 0.0)
    assert (delegate.extra_deals, delegate.needed_win_rate) == (2987, None)
    assert (sponsor.wins_needed, sponsor.due_deals, sponsor.extra_deals) == (25, 0, 250)
    nothing_won = model.target_gap_plan.where("workbook = 'ads only.xlsx'").first()
    assert (nothing_won.win_rate, nothing_won.chance, nothing_won.extra_deals) == (0.0, 0.0, None)


def test_chance_of_enough_wins(spark):
    cases = [(0, 0, 0.0), (0, 5, 0.3), (1, 1, 0.3), (3, 10, 0.3), (10, 10, 0.9), (11, 10, 0.9), (2, 10, 0.0), (2, 10, 1.0), (290, 1000, 0.3), (300, 100_000, 0.003)]
    rows = spark.createDataFrame(cases, "k long, n long, p double").select(
        "k", "n", "p", forecast.chance_of_wins(F.col("k"), F.col("n"), F.col("p")).alias("chance")).collect()
    for k, n, p, chance in rows:
        fewer = sum(math.comb(n, j) * Fraction(p) ** j * Fraction(1 - p) ** (n - j) for j in range(min(k, n + 1))) if n < 2000 else None
        assert 0 <= chance <= 1 and (fewer is None or chance == pytest.approx(float(1 - fewer), abs=1e-9)), (k, n, p)
    assert rows[-1].chance == pytest.approx(0.5077, abs=1e-3)


def test_kpis_are_rebuilt_for_every_monday(spark):
    day = dt.timedelta(days=1)
    history = MarketingModel(tables(
        spark,
        web_traffic=[{"week_starting": "2026-01-05", "sessions": 10, "loaded_at": MONDAY - day}, {"week_starting": "2026-01-05", "sessions": 5},
                     {"sessions": 7, "loaded_at": MONDAY + 20 * day}, {"workbook": "bad.xlsx", "sessions": 1, "loaded_at": MONDAY},
                     {"workbook": "bad.xlsx", "week_starting": "TBD", "loaded_at": MONDAY + 7 * day}],
        crm_deals=[{"deal_stage": "Closed Won", "deal_value": "9", "loaded_at": MONDAY + day}])).kpi_history
    assert history.groupBy("workbook", "as_of").count().where("count <> 19").count() == 0
    found = {(r.workbook, (r.as_of - MONDAY).days // 7, r.position): r.value for r in history.where("position in (1, 19)").collect()}
    assert {k[1]: v for k, v in found.items() if k[0] == "a.xlsx" and k[2] == 1} == {0: 10, 1: 15, 2: 15, 3: 22}
    assert {k[1]: v for k, v in found.items() if k[0] == "a.xlsx" and k[2] == 19} == {0: 0, 1: 9, 2: 9, 3: 9}
    assert {k[1] for k in found if k[0] == "bad.xlsx"} == {1}


def test_completeness_counts_from_each_week(spark):
    day = dt.timedelta(days=1)
    rows = MarketingModel(tables(
        spark, web_traffic=[{"week_starting": "2026-01-19", "sessions": 10, "loaded_at": MONDAY + 6 * day},
                            {"week_starting": "2026-01-12", "sessions": 30, "loaded_at": MONDAY + 7 * day}],
        email_sends=[{"send_date": "2026-01-20", "delivered": None, "loaded_at": MONDAY + 28 * day}])).weekly_figure_completeness
    found = {(r.measure, r.refresh): (r.arrived_value, r.final_value, r.arrived_share) for r in rows.collect()}
    assert [found["web_sessions", n] for n in range(1, 6)] == [(10, 40, 0.25), (10, 40, 0.25), (40, 40, 1.0), (40, 40, 1.0), (40, 40, 1.0)]
    assert found["email_delivered", 5] == (0, 0, None) and len(found) == 30
