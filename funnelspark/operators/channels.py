"""Website, social and email breakdowns behind the dashboard's trend charts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import safe_div, with_prelude
from funnelspark.functions.parsing import ratio, sum0
from funnelspark.operators.ranking import positions


def social_weekly_impressions(social: DataFrame) -> DataFrame:
    """Impressions per workbook, parsed week and exact platform text; no gap filling."""
    return (
        social.where(F.col("week_starting").isNotNull() & F.col("platform").isNotNull())
        .groupBy("workbook", "week_starting", "platform")
        .agg(sum0("impressions").alias("impressions"))
    )


def social_platform_kpis(social: DataFrame) -> DataFrame:
    """Impressions, engagements, link clicks and weighted engagement rate per platform."""
    return (
        social.where(F.col("platform").isNotNull())
        .groupBy("workbook", "platform")
        .agg(sum0("impressions").alias("impressions"), sum0("engagements").alias("engagements"),
             sum0("link_clicks").alias("link_clicks"))
        .withColumn("engagement_rate", ratio("engagements", "impressions"))
    )


def email_by_campaign(email: DataFrame) -> DataFrame:
    """Sends and results per campaign subject; a missing subject is one group."""
    return (
        email.groupBy("workbook", "campaign")
        .agg(F.count(F.lit(1)).alias("sends"),
             sum0("delivered").alias("delivered"), sum0("opens").alias("opens"),
             sum0("clicks").alias("clicks"), sum0("ticket_inquiries").alias("ticket_inquiries"),
             F.coalesce(F.sum("revenue_attributed"), F.lit(0.0)).cast("double").alias("revenue_attributed"))
        .withColumns({"open_rate": ratio("opens", "delivered"), "ctr": ratio("clicks", "delivered")})
    )


def website_trend(web: DataFrame) -> DataFrame:
    """Website rows of each workbook numbered in week order, null weeks last.

    Rows are not aggregated: a week reported twice stays two rows. Numbering is
    done by :func:`funnelspark.operators.ranking.positions`, so a workbook with
    a very large share of the rows is numbered by many tasks.
    """
    rows = web.select("workbook", "row_id", "week_starting", "sessions", "ticket_inquiries")
    numbered = positions(
        rows, [F.col("week_starting").asc_nulls_last(), F.col("row_id").asc()], by=("workbook",))
    return numbered.select("workbook", "position", "row_id", "week_starting", "sessions",
                           "ticket_inquiries")


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
SOCIAL_WEEKLY_IMPRESSIONS_SQL = with_prelude("""
SELECT workbook, week_starting, platform, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
FROM clean_social WHERE week_starting IS NOT NULL AND platform IS NOT NULL
GROUP BY workbook, week_starting, platform
""")

SOCIAL_PLATFORM_KPIS_SQL = with_prelude(f"""
SELECT workbook, platform, impressions, engagements, link_clicks,
       {safe_div('engagements', 'impressions')} AS engagement_rate
FROM (
  SELECT workbook, platform, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(engagements), 0) AS BIGINT) AS engagements,
         CAST(coalesce(sum(link_clicks), 0) AS BIGINT) AS link_clicks
  FROM clean_social WHERE platform IS NOT NULL GROUP BY workbook, platform
)
""")

EMAIL_BY_CAMPAIGN_SQL = with_prelude(f"""
SELECT workbook, campaign, sends, delivered, opens, clicks, ticket_inquiries, revenue_attributed,
       {safe_div('opens', 'delivered')} AS open_rate, {safe_div('clicks', 'delivered')} AS ctr
FROM (
  SELECT workbook, campaign, CAST(count(*) AS BIGINT) AS sends,
         CAST(coalesce(sum(delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(opens), 0) AS BIGINT) AS opens, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(ticket_inquiries), 0) AS BIGINT) AS ticket_inquiries,
         CAST(coalesce(sum(revenue_attributed), 0) AS DOUBLE) AS revenue_attributed
  FROM clean_email GROUP BY workbook, campaign
)
""")

WEBSITE_TREND_SQL = with_prelude("""
SELECT workbook,
       CAST(row_number() OVER (PARTITION BY workbook ORDER BY week_starting NULLS LAST, row_id) AS BIGINT)
         AS position,
       row_id, week_starting, sessions, ticket_inquiries
FROM clean_web
""")
