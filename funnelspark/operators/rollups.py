"""Cross-channel rollups of the weekly report and comparisons across workbooks.

Channels with different grains are combined by projecting each onto the same
measure columns, unioning them and aggregating once per workbook and period:
one shuffle, no joins between channel tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import safe_div, with_prelude
from funnelspark.functions.parsing import period_start
from funnelspark.functions.text import is_won
from funnelspark.operators.ranking import positions


def _project(df: DataFrame, when: str, period: str, measures: dict[str, str],
             values: dict[str, Column], keep: tuple[str, ...] = ()) -> DataFrame:
    start = period_start(when, period)
    return df.where(F.col(when).isNotNull()).select(
        "workbook", start.alias("period"),
        *[(values[name] if name in values else F.lit(None)).cast(dtype).alias(name)
          for name, dtype in measures.items()], *keep,
    )


def _rollup(parts: list[DataFrame], period_name: str, measures: dict[str, str]) -> DataFrame:
    unioned = reduce(DataFrame.union, parts)
    return (
        unioned.groupBy("workbook", "period")
        .agg(*[F.coalesce(F.sum(name), F.lit(0).cast(dtype)).alias(name)
               for name, dtype in measures.items()])
        .withColumnRenamed("period", period_name)
    )


WEEKLY_MEASURES = {
    "web_sessions": "bigint", "web_inquiries": "bigint", "social_impressions": "bigint",
    "social_link_clicks": "bigint", "email_delivered": "bigint", "email_inquiries": "bigint",
}


def weekly_measures(web: DataFrame, social: DataFrame, email: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every dated row with its ISO week as ``period``, what it adds to the weekly measures, and the columns ``keep``."""
    m = WEEKLY_MEASURES
    return reduce(DataFrame.union, [
        _project(web, "week_starting", "week", m, {"web_sessions": F.col("sessions"),
                                                  "web_inquiries": F.col("ticket_inquiries")}, keep),
        _project(social, "week_starting", "week", m, {"social_impressions": F.col("impressions"),
                                                     "social_link_clicks": F.col("link_clicks")}, keep),
        _project(email, "send_date", "week", m, {"email_delivered": F.col("delivered"),
                                                "email_inquiries": F.col("ticket_inquiries")}, keep),
    ])


def weekly_channel_rollup(web: DataFrame, social: DataFrame, email: DataFrame) -> DataFrame:
    """One line per workbook and ISO week (Monday 00:00) across website, social and email."""
    return _rollup([weekly_measures(web, social, email)], "week", WEEKLY_MEASURES)


MONTHLY_MEASURES = {
    "web_sessions": "bigint", "web_inquiries": "bigint", "social_impressions": "bigint",
    "email_delivered": "bigint", "email_inquiries": "bigint", "email_revenue": "double",
    "ad_spend": "double", "ad_conversions": "bigint",
}


def monthly_channel_rollup(web: DataFrame, social: DataFrame, email: DataFrame,
                           ads: DataFrame) -> DataFrame:
    """One line per workbook and calendar month across website, social, email and paid ads.

    A week counts in the month of its own start date; it is not split.
    """
    m = MONTHLY_MEASURES
    parts = [
        _project(web, "week_starting", "month", m, {"web_sessions": F.col("sessions"),
                                                   "web_inquiries": F.col("ticket_inquiries")}),
        _project(social, "week_starting", "month", m, {"social_impressions": F.col("impressions")}),
        _project(email, "send_date", "month", m, {"email_delivered": F.col("delivered"),
                                                 "email_inquiries": F.col("ticket_inquiries"),
                                                 "email_revenue": F.col("revenue_attributed")}),
        _project(ads, "month_dt", "month", m, {"ad_spend": F.col("spend"),
                                              "ad_conversions": F.col("conversions")}),
    ]
    return _rollup(parts, "month", m)


BRIDGE_MEASURES = {
    "web_inquiries": "bigint", "email_inquiries": "bigint", "new_deals": "bigint",
    "new_deals_won": "bigint",
}


def inquiry_to_deal_bridge(web: DataFrame, email: DataFrame, deals: DataFrame) -> DataFrame:
    """Weekly website and email inquiries beside new CRM deals (by first contact) and their wins."""
    m = BRIDGE_MEASURES
    parts = [
        _project(web, "week_starting", "week", m, {"web_inquiries": F.col("ticket_inquiries")}),
        _project(email, "send_date", "week", m, {"email_inquiries": F.col("ticket_inquiries")}),
        _project(deals, "first_contact_date", "week", m, {
            "new_deals": F.lit(1),
            "new_deals_won": F.when(is_won(F.col("deal_stage")), 1).otherwise(0)}),
    ]
    return _rollup(parts, "week", m)


def workbook_revenue_ranking(sales: DataFrame) -> DataFrame:
    """All valid workbooks ranked by won revenue, then wins, then name.

    The ranking is global, so it is numbered by
    :func:`funnelspark.operators.ranking.positions` rather than a window over
    one partition.
    """
    rows = sales.select("workbook", "won", "revenue_won", "win_rate")
    ranked = positions(rows, [F.col("revenue_won").desc(), F.col("won").desc(),
                              F.col("workbook").asc()], name="rank")
    return ranked.select("workbook", "won", "revenue_won", "win_rate", "rank")


def linkedin_paid_vs_organic(workbooks: DataFrame, comparison: DataFrame,
                             by_source: DataFrame) -> DataFrame:
    """LinkedIn paid ads' cpa beside leads and won revenue from organic and paid LinkedIn sources."""
    sources = (
        by_source.where(F.col("lead_source_std").isin("linkedin", "paid linkedin"))
        .groupBy("workbook")
        .agg(
            F.sum(F.when(F.col("lead_source_std") == "linkedin", F.col("leads"))).alias("organic_leads"),
            F.sum(F.when(F.col("lead_source_std") == "linkedin", F.col("revenue_won"))).alias("organic_revenue_won"),
            F.sum(F.when(F.col("lead_source_std") == "paid linkedin", F.col("leads"))).alias("paid_leads"),
            F.sum(F.when(F.col("lead_source_std") == "paid linkedin", F.col("revenue_won"))).alias("paid_revenue_won"),
        )
    )
    paid = comparison.select("workbook", F.col("match_platform").alias("paid_platform"),
                             F.col("match_cpa").alias("paid_cpa"))
    return (
        workbooks.join(paid, "workbook", "left").join(sources, "workbook", "left")
        .select("workbook", "paid_platform", "paid_cpa",
                F.coalesce("organic_leads", F.lit(0)).cast("bigint").alias("organic_leads"),
                F.coalesce("organic_revenue_won", F.lit(0.0)).alias("organic_revenue_won"),
                F.coalesce("paid_leads", F.lit(0)).cast("bigint").alias("paid_leads"),
                F.coalesce("paid_revenue_won", F.lit(0.0)).alias("paid_revenue_won"))
    )


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
WEEKLY_CHANNEL_ROLLUP_SQL = with_prelude("""
SELECT workbook, week,
       CAST(coalesce(sum(ws), 0) AS BIGINT) AS web_sessions, CAST(coalesce(sum(wi), 0) AS BIGINT) AS web_inquiries,
       CAST(coalesce(sum(si), 0) AS BIGINT) AS social_impressions,
       CAST(coalesce(sum(sl), 0) AS BIGINT) AS social_link_clicks,
       CAST(coalesce(sum(ed), 0) AS BIGINT) AS email_delivered,
       CAST(coalesce(sum(ei), 0) AS BIGINT) AS email_inquiries
FROM (
  SELECT workbook, date_trunc('week', week_starting) AS week, sessions AS ws, ticket_inquiries AS wi,
         NULL AS si, NULL AS sl, NULL AS ed, NULL AS ei FROM clean_web WHERE week_starting IS NOT NULL
  UNION ALL
  SELECT workbook, date_trunc('week', week_starting), NULL, NULL, impressions, link_clicks, NULL, NULL
  FROM clean_social WHERE week_starting IS NOT NULL
  UNION ALL
  SELECT workbook, date_trunc('week', send_date), NULL, NULL, NULL, NULL, delivered, ticket_inquiries
  FROM clean_email WHERE send_date IS NOT NULL
) GROUP BY workbook, week
""")

MONTHLY_CHANNEL_ROLLUP_SQL = with_prelude("""
SELECT workbook, month,
       CAST(coalesce(sum(ws), 0) AS BIGINT) AS web_sessions, CAST(coalesce(sum(wi), 0) AS BIGINT) AS web_inquiries,
       CAST(coalesce(sum(si), 0) AS BIGINT) AS social_impressions,
       CAST(coalesce(sum(ed), 0) AS BIGINT) AS email_delivered,
       CAST(coalesce(sum(ei), 0) AS BIGINT) AS email_inquiries,
       CAST(coalesce(sum(er), 0) AS DOUBLE) AS email_revenue,
       CAST(coalesce(sum(asp), 0) AS DOUBLE) AS ad_spend,
       CAST(coalesce(sum(acv), 0) AS BIGINT) AS ad_conversions
FROM (
  SELECT workbook, date_trunc('month', week_starting) AS month, sessions AS ws, ticket_inquiries AS wi,
         NULL AS si, NULL AS ed, NULL AS ei, NULL AS er, NULL AS asp, NULL AS acv
  FROM clean_web WHERE week_starting IS NOT NULL
  UNION ALL
  SELECT workbook, date_trunc('month', week_starting), NULL, NULL, impressions, NULL, NULL, NULL, NULL, NULL
  FROM clean_social WHERE week_starting IS NOT NULL
  UNION ALL
  SELECT workbook, date_trunc('month', send_date), NULL, NULL, NULL, delivered, ticket_inquiries,
         revenue_attributed, NULL, NULL
  FROM clean_email WHERE send_date IS NOT NULL
  UNION ALL
  SELECT workbook, date_trunc('month', month_dt), NULL, NULL, NULL, NULL, NULL, NULL, spend, conversions
  FROM clean_ads WHERE month_dt IS NOT NULL
) GROUP BY workbook, month
""")

INQUIRY_TO_DEAL_BRIDGE_SQL = with_prelude("""
SELECT workbook, week,
       CAST(coalesce(sum(wi), 0) AS BIGINT) AS web_inquiries,
       CAST(coalesce(sum(ei), 0) AS BIGINT) AS email_inquiries,
       CAST(coalesce(sum(nd), 0) AS BIGINT) AS new_deals,
       CAST(coalesce(sum(nw), 0) AS BIGINT) AS new_deals_won
FROM (
  SELECT workbook, date_trunc('week', week_starting) AS week, ticket_inquiries AS wi, NULL AS ei,
         NULL AS nd, NULL AS nw FROM clean_web WHERE week_starting IS NOT NULL
  UNION ALL
  SELECT workbook, date_trunc('week', send_date), NULL, ticket_inquiries, NULL, NULL
  FROM clean_email WHERE send_date IS NOT NULL
  UNION ALL
  SELECT workbook, date_trunc('week', first_contact_date), NULL, NULL, 1,
         CASE WHEN deal_stage ILIKE '%closed won%' THEN 1 ELSE 0 END
  FROM clean_deals WHERE first_contact_date IS NOT NULL
) GROUP BY workbook, week
""")

WORKBOOK_REVENUE_RANKING_SQL = with_prelude("""
, per_workbook AS (
  SELECT v.workbook,
         CAST(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed won%') AS BIGINT) AS won,
         CAST(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed%') AS BIGINT) AS closed,
         CAST(coalesce(sum(d.deal_value) FILTER (WHERE d.deal_stage ILIKE '%closed won%'), 0) AS DOUBLE)
           AS revenue_won
  FROM valid_workbooks v LEFT JOIN clean_deals d ON d.workbook = v.workbook GROUP BY v.workbook
)
SELECT workbook, won, revenue_won, CAST(won AS DOUBLE) / greatest(closed, 1) AS win_rate,
       CAST(row_number() OVER (ORDER BY revenue_won DESC, won DESC, workbook) AS BIGINT) AS rank
FROM per_workbook
""")

LINKEDIN_PAID_VS_ORGANIC_SQL = with_prelude(f"""
, ap AS (
  SELECT workbook, platform, coalesce(sum(spend), 0) AS spend, coalesce(sum(conversions), 0) AS conversions
  FROM clean_ads WHERE platform IS NOT NULL GROUP BY workbook, platform
), ranked AS (
  SELECT workbook, platform, {safe_div('spend', 'conversions')} AS cpa,
         row_number() OVER (PARTITION BY workbook ORDER BY
           CASE WHEN conversions <> 0 THEN 1 WHEN spend <> 0 THEN 2 ELSE 3 END,
           CASE WHEN conversions <> 0 THEN spend / conversions END NULLS LAST,
           CASE WHEN conversions = 0 AND spend < 0 THEN 0 WHEN conversions = 0 AND spend > 0 THEN 1 END
             NULLS LAST, platform) AS rank
  FROM ap
), paid AS (
  SELECT workbook, arg_min(platform, rank) AS paid_platform, min(rank) AS r
  FROM ranked WHERE platform ILIKE '%linkedin%' GROUP BY workbook
), sources AS (
  SELECT workbook,
         count(*) FILTER (WHERE lead_source_std = 'linkedin') AS organic_leads,
         coalesce(sum(deal_value) FILTER (WHERE lead_source_std = 'linkedin' AND deal_stage = 'Closed Won'), 0)
           AS organic_revenue_won,
         count(*) FILTER (WHERE lead_source_std = 'paid linkedin') AS paid_leads,
         coalesce(sum(deal_value) FILTER (WHERE lead_source_std = 'paid linkedin' AND deal_stage = 'Closed Won'), 0)
           AS paid_revenue_won
  FROM clean_deals GROUP BY workbook
)
SELECT v.workbook, p.paid_platform, rk.cpa AS paid_cpa,
       CAST(coalesce(s.organic_leads, 0) AS BIGINT) AS organic_leads,
       CAST(coalesce(s.organic_revenue_won, 0) AS DOUBLE) AS organic_revenue_won,
       CAST(coalesce(s.paid_leads, 0) AS BIGINT) AS paid_leads,
       CAST(coalesce(s.paid_revenue_won, 0) AS DOUBLE) AS paid_revenue_won
FROM valid_workbooks v
LEFT JOIN paid p ON p.workbook = v.workbook
LEFT JOIN ranked rk ON rk.workbook = p.workbook AND rk.rank = p.r
LEFT JOIN sources s ON s.workbook = v.workbook
""")
