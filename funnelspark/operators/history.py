"""What was known when: reports rebuilt from the load times of their rows.

Sheet rows arrive over weeks, and the report is drawn up every Monday. Rows are first summed by the
refresh at which they were there for the first time; running sums over these few rows then
give every refresh, so the tables are read once however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import safe_div, with_prelude
from funnelspark.functions.parsing import period_start, ratio, sum0
from funnelspark.operators import kpis
from funnelspark.operators.rollups import WEEKLY_MEASURES

_WEEK = "INTERVAL 7 DAYS"


def next_monday(time: str) -> Column:
    """The first Monday, 00:00, later than ``time``."""
    return period_start(time, "week") + F.expr(_WEEK)


def kpi_history(measures: DataFrame) -> DataFrame:
    """The nineteen KPIs of each workbook as they stood at every Monday of its loading.

    ``measures`` are the channel measures with the strict-date check and ``loaded_at``. A row counts from its arrival on.
    A workbook has no rows from the Monday on that first sees an unreadable strict date of it. A
    Monday before which nothing new arrived repeats the one before.
    """
    arrived = measures.groupBy("workbook", next_monday("loaded_at").alias("as_of")).agg(
        *[F.sum(name).alias(name) for name in kpis.MEASURES])
    so_far = Window.partitionBy("workbook").orderBy("as_of")
    totals = arrived.select("workbook", "as_of", F.lead("as_of").over(so_far).alias("next"), *[
        F.sum(name).over(so_far).alias(name) for name in kpis.MEASURES])
    last = F.coalesce(F.col("next") - F.expr(_WEEK), F.col("as_of"))
    every = kpis.valid_totals(totals).withColumn("as_of", F.explode(F.sequence("as_of", last, F.expr(_WEEK))))
    keys = ("workbook", "as_of")
    return kpis.unpivot_kpis(kpis.figures_from_totals(every, keys=keys), keys)


def weekly_figure_completeness(measures: DataFrame) -> DataFrame:
    """Which share of a week's figures has arrived at the first, second, ... Monday after it.

    ``measures`` are the weekly measures with ``loaded_at``; all weeks of a workbook are summed. The
    refreshes end with the first at which all rows of the workbook were there.
    """
    refresh = F.greatest(F.lit(1), F.floor(F.datediff("loaded_at", "period") / 7) + 1).cast("bigint")
    sums = measures.groupBy("workbook", refresh.alias("refresh")).agg(*[sum0(name).alias(name) for name in WEEKLY_MEASURES])
    workbook = Window.partitionBy("workbook")
    so_far = workbook.orderBy("refresh")
    entries = F.array(*[F.struct(
        F.lit(name).alias("measure"), F.col(name).alias("new"), F.sum(name).over(so_far).alias("arrived"),
        F.sum(name).over(workbook).alias("final_value")) for name in WEEKLY_MEASURES])
    rows = sums.select("workbook", F.col("refresh").alias("upto"), F.lag("refresh", 1, 0).over(so_far).alias("before"), entries.alias("all"))
    each = rows.select("workbook", "upto", "before", F.inline("all")).withColumn(
        "refresh", F.explode(F.sequence(F.col("before") + 1, F.col("upto"))))
    value = F.when(F.col("refresh") == F.col("upto"), F.col("arrived")).otherwise(F.col("arrived") - F.col("new"))
    return each.select("workbook", "measure", "refresh", value.alias("arrived_value"), "final_value",
                       ratio(value, "final_value").alias("arrived_share"))


# Reference SQL (DuckDB, raw tables as views) for tests: each refresh is counted anew from the rows that were there.
_HISTORY_CTES = f"""
, loads AS (
  SELECT workbook, loaded_at FROM web_traffic UNION ALL SELECT workbook, loaded_at FROM social_weekly
  UNION ALL SELECT workbook, loaded_at FROM email_sends UNION ALL SELECT workbook, loaded_at FROM crm_deals
  UNION ALL SELECT workbook, loaded_at FROM ad_spend
), mondays AS (
  SELECT workbook, CAST(unnest(generate_series(date_trunc('week', first_load) + INTERVAL 7 DAY,
                                               date_trunc('week', last_load) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS TIMESTAMP) AS as_of
  FROM (SELECT workbook, CAST(min(loaded_at) AS TIMESTAMP) AS first_load, CAST(max(loaded_at) AS TIMESTAMP) AS last_load
        FROM loads GROUP BY workbook)
), valid AS (
  SELECT * FROM mondays m WHERE NOT EXISTS (
    SELECT 1 FROM bad_dates b WHERE b.workbook = m.workbook AND b.loaded_at < m.as_of)
), w AS (
  SELECT v.workbook, v.as_of, sum(sessions) AS s, sum(ticket_inquiries) AS i
  FROM valid v LEFT JOIN web_all r ON r.workbook = v.workbook AND r.loaded_at < v.as_of GROUP BY ALL
), so AS (
  SELECT v.workbook, v.as_of, sum(impressions) AS i, sum(engagements) AS e, sum(link_clicks) AS l
  FROM valid v LEFT JOIN social_all r ON r.workbook = v.workbook AND r.loaded_at < v.as_of GROUP BY ALL
), em AS (
  SELECT v.workbook, v.as_of, sum(delivered) AS d, sum(opens) AS o, sum(clicks) AS c, sum(ticket_inquiries) AS i, sum(revenue_attributed) AS r
  FROM valid v LEFT JOIN email_all r ON r.workbook = v.workbook AND r.loaded_at < v.as_of GROUP BY ALL
), ad AS (
  SELECT v.workbook, v.as_of, sum(spend) AS s, sum(clicks) AS c, sum(conversions) AS n
  FROM valid v LEFT JOIN ads_all r ON r.workbook = v.workbook AND r.loaded_at < v.as_of GROUP BY ALL
), de AS (
  SELECT v.workbook, v.as_of, count(*) FILTER (WHERE deal_stage ILIKE '%closed won%') AS w,
         count(*) FILTER (WHERE deal_stage ILIKE '%closed lost%') AS l, count(*) FILTER (WHERE deal_stage ILIKE '%closed%') AS c,
         sum(deal_value) FILTER (WHERE deal_stage ILIKE '%closed won%') AS r
  FROM valid v LEFT JOIN deals_all r ON r.workbook = v.workbook AND r.loaded_at < v.as_of GROUP BY ALL
), stood AS (
  SELECT workbook, as_of, coalesce(w.s, 0) AS web_sessions, coalesce(w.i, 0) AS web_ticket_inquiries, {safe_div('coalesce(w.i, 0)', 'w.s')} AS web_cvr,
         coalesce(so.i, 0) AS social_impressions, coalesce(so.l, 0) AS social_link_clicks, {safe_div('coalesce(so.e, 0)', 'so.i')} AS social_engagement_rate,
         coalesce(em.d, 0) AS email_delivered, {safe_div('coalesce(em.o, 0)', 'em.d')} AS email_open_rate, {safe_div('coalesce(em.c, 0)', 'em.d')} AS email_ctr,
         coalesce(em.i, 0) AS email_ticket_inquiries, coalesce(em.r, 0) AS email_revenue_attributed, coalesce(ad.s, 0) AS ad_spend,
         coalesce(ad.n, 0) AS ad_conversions, {safe_div('coalesce(ad.s, 0)', 'ad.c')} AS ad_cpc, {safe_div('coalesce(ad.s, 0)', 'ad.n')} AS ad_cpa,
         de.w AS sales_won, de.l AS sales_lost, CAST(de.w AS DOUBLE) / greatest(de.c, 1) AS sales_win_rate, coalesce(de.r, 0) AS sales_revenue_won
  FROM w JOIN so USING (workbook, as_of) JOIN em USING (workbook, as_of) JOIN ad USING (workbook, as_of) JOIN de USING (workbook, as_of)
)
"""

KPI_HISTORY_SQL = with_prelude(_HISTORY_CTES + "\nUNION ALL\n".join(
    f"SELECT workbook, as_of, CAST({pos} AS BIGINT) AS position, '{area}' AS area, '{metric}' AS metric, CAST({column} AS DOUBLE) AS value FROM stood"
    for pos, (area, metric, column) in enumerate(kpis.KPI_ROWS, start=1)))

WEEKLY_FIGURE_COMPLETENESS_SQL = with_prelude("""
, figures AS (
  SELECT workbook, week_starting AS day, loaded_at, unnest(['web_sessions', 'web_inquiries']) AS measure,
         unnest([sessions, ticket_inquiries]) AS value FROM clean_web
  UNION ALL SELECT workbook, week_starting, loaded_at, unnest(['social_impressions', 'social_link_clicks']),
         unnest([impressions, link_clicks]) FROM clean_social
  UNION ALL SELECT workbook, send_date, loaded_at, unnest(['email_delivered', 'email_inquiries']),
         unnest([delivered, ticket_inquiries]) FROM clean_email
), dated AS (
  SELECT *, CAST(date_trunc('week', day) AS TIMESTAMP) AS monday FROM figures WHERE day IS NOT NULL
), refreshes AS (
  SELECT workbook, unnest(generate_series(1, greatest(1, 1 + max(date_diff('day', monday, CAST(date_trunc('week', loaded_at) AS TIMESTAMP)) // 7)))) AS refresh
  FROM dated GROUP BY workbook
), measures AS (
  SELECT unnest(['web_sessions', 'web_inquiries', 'social_impressions', 'social_link_clicks', 'email_delivered', 'email_inquiries']) AS measure
)
SELECT r.workbook, m.measure, r.refresh,
       CAST(coalesce(sum(d.value) FILTER (WHERE d.loaded_at < d.monday + r.refresh * INTERVAL 7 DAY), 0) AS BIGINT) AS arrived_value,
       CAST(coalesce(sum(d.value), 0) AS BIGINT) AS final_value,
       CAST(coalesce(sum(d.value) FILTER (WHERE d.loaded_at < d.monday + r.refresh * INTERVAL 7 DAY), 0) AS DOUBLE) / nullif(sum(d.value), 0) AS arrived_share
FROM refreshes r CROSS JOIN measures m LEFT JOIN dated d ON d.workbook = r.workbook AND d.measure = m.measure
GROUP BY r.workbook, m.measure, r.refresh
""")
