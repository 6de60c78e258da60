"""The weekly report: rates, unusual weeks, funnel drop-offs, and the figures of the Monday refresh.

Rates are ratios of sums, never means of row rates. All channels are projected onto one set of summed
columns and read in one pass, as in :mod:`funnelspark.operators.rollups`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import with_prelude
from funnelspark.functions.parsing import exact_sum, period_start, ratio, sum0, timestamp_literal
from funnelspark.functions.text import FUNNEL_STAGES, is_closed
from funnelspark.operators.forecast import EVENT_DATE
from funnelspark.operators.kpis import RAW_DATE
from funnelspark.operators.rollups import WEEKLY_MEASURES, WEEKLY_CHANNEL_ROLLUP_SQL

# The Monday whose report is drawn up unless another one is asked for.
REPORT_DATE = dt.datetime(2026, 1, 26)

COUNTS = ("web_sessions", "web_inquiries", "bounce_sessions", "social_impressions", "social_engagements", "social_link_clicks",
          "email_delivered", "email_opens", "email_clicks", "email_inquiries", "ad_conversions", "new_deals")
AMOUNTS = ("email_revenue", "ad_spend")

RATES = {
    "conversion_rate": ("web_inquiries", "web_sessions"),
    "bounce_rate": ("bounced", "bounce_sessions"),
    "engagement_rate": ("social_engagements", "social_impressions"),
    "open_rate": ("email_opens", "email_delivered"),
    "click_rate": ("email_clicks", "email_delivered"),
}


def dated_measures(web: DataFrame, social: DataFrame, email: DataFrame, ads: DataFrame | None = None,
                   deals: DataFrame | None = None, cutoff: dt.datetime = EVENT_DATE) -> DataFrame:
    """Every clean row with its own ``date`` and what it adds to the sums of the report.

    ``bounced`` is the bounce rate times the sessions; the sheets mix fractions and percent points, so
    a rate above 1 counts as points. ``unreadable`` marks a strict date that was given but not read, where the raw
    dates are kept beside the clean ones. ``deals_due`` marks open deals that should close by ``cutoff``.
    """
    bounce = F.when(F.col("bounce_rate") > 1, F.col("bounce_rate") / 100).otherwise(F.col("bounce_rate"))
    known = bounce.isNotNull() & F.col("sessions").isNotNull()
    parts = [
        (web, "week_starting", {"web_sessions": "sessions", "web_inquiries": "ticket_inquiries", "bounced": bounce * F.col("sessions"),
                                "bounce_sessions": F.when(known, F.col("sessions"))}),
        (social, "week_starting", {"social_impressions": "impressions", "social_engagements": "engagements",
                                   "social_link_clicks": "link_clicks"}),
        (email, "send_date", {"email_delivered": "delivered", "email_opens": "opens", "email_clicks": "clicks",
                              "email_inquiries": "ticket_inquiries", "email_revenue": "revenue_attributed"}),
    ]
    if ads is not None:
        parts.append((ads, "month_dt", {"ad_spend": "spend", "ad_conversions": "conversions"}))
    if deals is not None:
        due = ~is_closed(F.col("deal_stage")) & (F.col("expected_close_date") <= timestamp_literal(cutoff))
        parts.append((deals, "first_contact_date", {"new_deals": F.lit(1), "deals_due": F.when(due, 1)}))

    def measured(rows: DataFrame, date: str, values: dict[str, Column | str]) -> DataFrame:
        if RAW_DATE in rows.columns:
            values = {**values, "unreadable": F.when(F.col(RAW_DATE).isNotNull() & F.col(date).isNull(), 1)}
        columns = {name: F.col(v) if isinstance(v, str) else v for name, v in values.items()}
        kinds = dict.fromkeys((*COUNTS, "deals_due", "unreadable"), "bigint") | dict.fromkeys((*AMOUNTS, "bounced"), "double")
        return rows.select("workbook", F.col(date).alias("date"), *[
            columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])

    return reduce(DataFrame.unionAll, [measured(*part) for part in parts])


def with_rates(sums: DataFrame) -> DataFrame:
    """The five rates beside their sums; null where there is nothing to divide by."""
    return sums.withColumns({name: ratio(*of) for name, of in RATES.items()})


def weekly_channel_rates(measures: DataFrame) -> DataFrame:
    """Conversion, bounce, engagement, open and click rate of each workbook and ISO week."""
    sums = measures.where(F.col("date").isNotNull()).groupBy("workbook", period_start("date", "week").alias("week")).agg(
        *[sum0(name).alias(name) for name in dict.fromkeys(n for of in RATES.values() for n in of)])
    return with_rates(sums).select("workbook", "week", *RATES)


def weekly_anomaly_scores(weeks: DataFrame) -> DataFrame:
    """How many standard deviations each week's measures lie from their mean over the workbook's weeks.

    ``weeks`` has a row for each workbook and week, so a window holds no more than the weeks of a workbook.
    The score is null where a workbook has one week or all its values are equal.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in WEEKLY_MEASURES])
    rows = weeks.select("workbook", "week", F.inline(entries))
    series = Window.partitionBy("workbook", "measure")
    mean, varies = F.avg("value").over(series), F.min("value").over(series) < F.max("value").over(series)
    return rows.select("workbook", "week", "measure", "value", mean.alias("mean_value"),
                       F.when(varies, (F.col("value") - mean) / F.stddev_samp("value").over(series)).alias("score"))


def weekly_funnel_dropoff(deals: DataFrame) -> DataFrame:
    """How many deals first contacted in a week reached each stage, and how many dropped off before it.

    A deal has reached its own stage and all before it; a lost one counts for the first stage only, as
    the sheet doesn't say how far it came. Deals in other stages, or without a first contact, take no part.
    """
    *stages, lost = FUNNEL_STAGES
    sums = deals.where(F.col("first_contact_date").isNotNull() & F.col("stage_norm").isin(*FUNNEL_STAGES)).groupBy(
        "workbook", "ticket_category", period_start("first_contact_date", "week").alias("week")).agg(*[
            F.count_if(F.col("stage_norm").isin(*stages[k:], *([] if k else [lost]))).alias(f"reached_{k}") for k in range(len(stages))])
    rows = F.array(*[F.struct(
        F.lit(k + 1).cast("bigint").alias("position"), F.lit(stage).alias("stage"), F.col(f"reached_{k}").alias("reached"),
        (F.col(f"reached_{k - 1}") if k else F.lit(None).cast("bigint")).alias("before")) for k, stage in enumerate(stages)])
    dropped = F.col("before") - F.col("reached")
    return sums.select("workbook", "ticket_category", "week", F.inline(rows)).select(
        "workbook", "ticket_category", "week", "position", "stage", "reached", dropped.alias("dropped"),
        ratio(dropped, "before").alias("drop_off_rate"))


def monday_report(measures: DataFrame, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Figures and rates of the last full week and of the month to date, both before the Monday ``as_of``.

    Two rows for each workbook without an unreadable strict date. The periods overlap, so both are summed side by
    side in one pass. Ads are reported by month and have no figures for the week.
    """
    starts = {"last_week": as_of - dt.timedelta(days=7), "month_to_date": (as_of - dt.timedelta(days=1)).replace(day=1)}
    sums = [sum0("unreadable").alias("unreadable"), sum0("deals_due").alias("deals_due")]
    for period, start in starts.items():
        inside = (F.col("date") >= timestamp_literal(start)) & (F.col("date") < timestamp_literal(as_of))
        for name in (*COUNTS, *AMOUNTS, "bounced"):
            add = exact_sum if name in AMOUNTS else sum0
            sums.append(add(F.when(inside, F.col(name))).alias(f"{period}_{name}"))
    totals = measures.groupBy("workbook").agg(*sums).where("unreadable = 0")

    def row(period: str) -> Column:
        by_month = ("ad_spend", "ad_conversions")
        return F.struct(F.lit(period).alias("period"), *[
            (F.col(f"{period}_{name}") if period == "month_to_date" or name not in by_month else
             F.lit(None).cast("double" if name in AMOUNTS else "bigint")).alias(name) for name in (*COUNTS, *AMOUNTS, "bounced")])

    rows = with_rates(totals.select("workbook", "deals_due", F.inline(F.array(*map(row, starts)))))
    return rows.select(
        "workbook", "period", "web_sessions", "web_inquiries", "conversion_rate", "bounce_rate", "social_impressions",
        "social_link_clicks", "engagement_rate", "email_delivered", "open_rate", "click_rate", "email_inquiries", "email_revenue",
        "ad_spend", "ad_conversions", ratio("ad_spend", "ad_conversions").alias("cpa"), "new_deals", "deals_due")


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
_DATED_CTE = """
, dated AS (
  SELECT workbook, week_starting AS day, sessions, ticket_inquiries AS inquiries,
         CASE WHEN bounce_rate > 1 THEN bounce_rate / 100 ELSE bounce_rate END AS bounce FROM clean_web
  UNION ALL BY NAME
  SELECT workbook, week_starting AS day, impressions, engagements, link_clicks FROM clean_social
  UNION ALL BY NAME
  SELECT workbook, send_date AS day, delivered, opens, clicks, ticket_inquiries AS email_inquiries, revenue_attributed FROM clean_email
  UNION ALL BY NAME
  SELECT workbook, month_dt AS day, spend, conversions FROM clean_ads
  UNION ALL BY NAME
  SELECT workbook, first_contact_date AS day, 1 AS new_deal FROM clean_deals
)
"""

_RATE_SQL = {
    "conversion_rate": "CAST(coalesce(sum(inquiries), 0) AS DOUBLE) / nullif(sum(sessions), 0)",
    "bounce_rate": "CAST(sum(bounce * sessions) AS DOUBLE) / nullif(sum(sessions) FILTER (WHERE bounce IS NOT NULL), 0)",
    "engagement_rate": "CAST(coalesce(sum(engagements), 0) AS DOUBLE) / nullif(sum(impressions), 0)",
    "open_rate": "CAST(coalesce(sum(opens), 0) AS DOUBLE) / nullif(sum(delivered), 0)",
    "click_rate": "CAST(coalesce(sum(clicks), 0) AS DOUBLE) / nullif(sum(delivered), 0)",
}

WEEKLY_CHANNEL_RATES_SQL = with_prelude(_DATED_CTE + f"""
SELECT workbook, date_trunc('week', day) AS week, {', '.join(f'{rate} AS {name}' for name, rate in _RATE_SQL.items())}
FROM dated WHERE (workbook, date_trunc('week', day)) IN (SELECT (workbook, date_trunc('week', d)) FROM (
    SELECT workbook, week_starting AS d FROM clean_web UNION ALL SELECT workbook, week_starting FROM clean_social
    UNION ALL SELECT workbook, send_date FROM clean_email) WHERE d IS NOT NULL)
GROUP BY workbook, date_trunc('week', day)
""")

WEEKLY_ANOMALY_SCORES_SQL = f"""
WITH series AS (
  UNPIVOT ({WEEKLY_CHANNEL_ROLLUP_SQL}) ON {', '.join(WEEKLY_MEASURES)} INTO NAME measure VALUE value
)
SELECT workbook, week, measure, value, avg(value) OVER w AS mean_value,
       CASE WHEN min(value) OVER w < max(value) OVER w
            THEN (value - avg(value) OVER w) / stddev_samp(value) OVER w END AS score
FROM series WINDOW w AS (PARTITION BY workbook, measure)
"""

WEEKLY_FUNNEL_DROPOFF_SQL = with_prelude("""
, placed AS (
  SELECT workbook, ticket_category, date_trunc('week', first_contact_date) AS week,
         CASE stage_norm WHEN 'Contacted' THEN 2 WHEN 'Qualified' THEN 3 WHEN 'Negotiation' THEN 4 WHEN 'Closed Won' THEN 5 ELSE 1 END AS furthest
  FROM clean_deals WHERE first_contact_date IS NOT NULL
    AND stage_norm IN ('Lead', 'Contacted', 'Qualified', 'Negotiation', 'Closed Won', 'Closed Lost')
), counted AS (
  SELECT workbook, ticket_category, week, CAST(position AS BIGINT) AS position, stage, count(*) FILTER (WHERE furthest >= position) AS reached
  FROM placed CROSS JOIN (VALUES (1, 'Lead'), (2, 'Contacted'), (3, 'Qualified'), (4, 'Negotiation'), (5, 'Closed Won')) AS s(position, stage)
  GROUP BY ALL
), compared AS (
  SELECT *, lag(reached) OVER (PARTITION BY workbook, ticket_category, week ORDER BY position) AS before FROM counted
)
SELECT workbook, ticket_category, week, position, stage, reached, before - reached AS dropped,
       CAST(before - reached AS DOUBLE) / nullif(before, 0) AS drop_off_rate FROM compared
""")

MONDAY_REPORT_SQL = with_prelude(_DATED_CTE + f"""
, periods AS (SELECT * FROM (VALUES ('last_week', TIMESTAMP '2026-01-19'), ('month_to_date', TIMESTAMP '2026-01-01')) AS p(period, start)),
due AS (
  SELECT workbook, count(*) AS deals_due FROM clean_deals
  WHERE NOT (deal_stage ILIKE '%closed%') AND expected_close_date <= TIMESTAMP '2026-06-02 00:00:00' GROUP BY workbook
)
SELECT v.workbook, p.period, CAST(coalesce(sum(sessions), 0) AS BIGINT) AS web_sessions, CAST(coalesce(sum(inquiries), 0) AS BIGINT) AS web_inquiries,
  {_RATE_SQL['conversion_rate']} AS conversion_rate, {_RATE_SQL['bounce_rate']} AS bounce_rate,
  CAST(coalesce(sum(impressions), 0) AS BIGINT) AS social_impressions, CAST(coalesce(sum(link_clicks), 0) AS BIGINT) AS social_link_clicks,
  {_RATE_SQL['engagement_rate']} AS engagement_rate, CAST(coalesce(sum(delivered), 0) AS BIGINT) AS email_delivered,
  {_RATE_SQL['open_rate']} AS open_rate, {_RATE_SQL['click_rate']} AS click_rate,
  CAST(coalesce(sum(email_inquiries), 0) AS BIGINT) AS email_inquiries, coalesce(sum(revenue_attributed), 0) AS email_revenue,
  CASE WHEN p.period = 'month_to_date' THEN coalesce(sum(spend), 0) END AS ad_spend,
  CASE WHEN p.period = 'month_to_date' THEN CAST(coalesce(sum(conversions), 0) AS BIGINT) END AS ad_conversions,
  CASE WHEN p.period = 'month_to_date' THEN coalesce(sum(spend), 0) / nullif(sum(conversions), 0) END AS cpa,
  count(new_deal) AS new_deals, coalesce(any_value(deals_due), 0) AS deals_due
FROM valid_workbooks v CROSS JOIN periods p
LEFT JOIN dated d ON d.workbook = v.workbook AND d.day >= p.start AND d.day < TIMESTAMP '2026-01-26'
LEFT JOIN due ON due.workbook = v.workbook
GROUP BY v.workbook, p.period
""")
