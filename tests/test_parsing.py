"""Cell-by-cell cases of the cleaning rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelspark.functions.parsing import (
    parse_count, parse_date, parse_money, parse_month, parse_number, parse_percent, parse_points,
)
from funnelspark.functions.text import (
    clean_label, normalize_stage, standard_lead_source, ticket_category, title_case,
)


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


D = dt.datetime


def test_number_rule(spark):
    values = ["12", "-0.5", ".5", "1e3", "12.0", " 7 ", "45%", "1,200", "€5", "1d", "n/a", "", "inf",
              "NaN", "1e400", None, "12.", "+3"]
    assert _apply(spark, values, parse_number) == [
        12.0, -0.5, 0.5, 1000.0, 12.0, 7.0, None, None, None, None, None, None, None,
        None, None, None, 12.0, 3.0]


def test_points_rule(spark):
    out = _apply(spark, ["2.07", "3", "2.07%", "—", None], parse_points)
    assert out[0] == pytest.approx(0.0207) and out[1] == pytest.approx(0.03)
    assert out[2:] == [None, None, None]


def test_count_rule(spark):
    assert _apply(spark, ["12.0", "1e3", "tbc", "7.9", "-2.5", None], parse_count) == [12, 1000, None, 7, -2, None]


def test_percent_rule(spark):
    rows = [("40.6%", False), (" 40.6 % ", False), ("40.6", False), ("0.406", True), ("40.6", True),
            ("0.4", False), ("40,6%", False), (None, False), ("4.12%", None), ("tbc", True)]
    df = spark.createDataFrame([(i, t, f) for i, (t, f) in enumerate(rows)], "i int, t string, f boolean")
    out = [r[0] for r in df.orderBy("i").select(parse_percent("t", "f")).collect()]
    expected = [0.406, 0.406, 0.406, 0.406, 40.6, 0.004, None, None, 0.0412, None]
    for got, want in zip(out, expected):
        assert (got is None and want is None) or got == pytest.approx(want)


def test_money_rule(spark):
    values = ["€2,500", "-€40.50", "12.500,00", "15k", "(500)", "5000-7000", "TBD", None, "EUR 4,000",
              "2.500 EUR", "-", ""]
    assert _apply(spark, values, parse_money) == [
        2500.0, -40.5, 12.5, 15.0, 500.0, None, None, None, 4000.0, 2.5, None, None]


def test_date_rule(spark):
    values = ["2025-10-06", "2025-10-06 00:00:00", "10/6/2025", "Oct 6, 2025", "6 Oct 2025", "6 OCT 2025",
              "13/10/2025", "2026-06-02 09:00", "2025-13-01", "TBD", "Week 3", "2025-02-29", "Q2 2026",
              " 2025-10-06 ", None, "2025-1-5", "Sept 5, 2025", "2/30/2025"]
    assert _apply(spark, values, parse_date) == [
        D(2025, 10, 6), D(2025, 10, 6), D(2025, 10, 6), D(2025, 10, 6), D(2025, 10, 6), D(2025, 10, 6),
        D(2025, 10, 13), D(2026, 6, 2, 9, 0), None, None, None, None, None,
        D(2025, 10, 6), None, None, None, None]


def test_month_rule(spark):
    values = ["Oct 2025", "October 2025", "Sept 2025", "2025-12", "2025-12-15", "unknown", "Q4", "",
              None, "SEPTEMBER 2025", "may 2026", "2025-13"]
    assert _apply(spark, values, parse_month) == [
        D(2025, 10, 1), D(2025, 10, 1), D(2025, 9, 1), D(2025, 12, 1), D(2025, 12, 15), None, None, None,
        None, D(2025, 9, 1), D(2026, 5, 1), None]


def test_lead_source_labels(spark):
    values = [" LinkedIn Outreach ", "GOOGLE", "Podcast", None, "nan", "Conference", "Événement"]
    out = _apply(spark, values, lambda c: standard_lead_source(clean_label(c, lower=True)))
    assert out == ["linkedin", "paid google", "podcast", "nan", "nan", "event", "événement"]


def test_ticket_categories(spark):
    values = ["Sponsor + Delegate", "GOLD SPONSOR", "speaker", "Press", None, "Délégué"]
    assert _apply(spark, values, ticket_category) == ["Delegate", "Sponsor", "Speaker", "Other", "Other", "Other"]


def test_stage_normalization(spark):
    values = ["CLOSED WON (paid)", "closed-won", "Inbound Lead", "hot lead", "Not contacted", "Unqualified",
              "2nd call", None, "follow-up", "Négociation", " Closed Lost "]
    out = _apply(spark, values, lambda c: normalize_stage(clean_label(c)))
    assert out == ["Closed Won", "Closed-Won", "Lead", "Hot Lead", "Contacted", "Qualified", "2Nd Call",
                   "Nan", "Follow-Up", "Négociation", "Closed Lost"]


def test_title_case_splits_at_every_non_letter(spark):
    assert _apply(spark, ["o'neil-smith x2y", "ÉTÉ àla"], title_case) == ["O'Neil-Smith X2Y", "Été Àla"]


def test_date_rule_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # 02:30 on this day does not exist in Berlin (clocks jump forward).
        assert _apply(spark, ["2026-03-29 02:30", "3/29/2026"], parse_date) == [
            D(2026, 3, 29, 2, 30), D(2026, 3, 29)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
