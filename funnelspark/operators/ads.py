"""Paid-ads efficiency: per-platform totals, the cost-per-conversion ranking and views of it.

Platform names are taken exactly as typed (case and spaces distinguish
platforms); rows without a platform count in the workbook totals of
:func:`funnelspark.operators.kpis.ad_kpis` but not here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.functions.duckdb_rules import safe_div, with_prelude
from funnelspark.functions.parsing import exact_sum, period_start, ratio, sum0
from funnelspark.operators.ranking import rank_within


def platform_totals(ads: DataFrame, keys: tuple[str, ...] = ("workbook", "platform")) -> DataFrame:
    """Spend, clicks, impressions and conversions summed per key, with cpc and cpa."""
    rows = ads.where(F.col("platform").isNotNull())
    return (
        rows.groupBy(*keys)
        .agg(
            exact_sum("spend").alias("spend"),
            sum0("clicks").alias("clicks"),
            sum0("impressions").alias("impressions"),
            sum0("conversions").alias("conversions"),
        )
        .withColumns({"cpc": ratio("spend", "clicks"), "cpa": ratio("spend", "conversions")})
    )


def cpa_order() -> list:
    """Cheapest first: defined cpa ascending; then spend without conversions
    (negative spend before positive); then neither spend nor conversions.
    Ties break by platform name in code-point order."""
    tier = (
        F.when(F.col("conversions") != 0, 1)
        .when(F.col("spend") != 0, 2)
        .otherwise(3)
    )
    spend_sign = F.when(tier == 2, F.signum("spend"))
    return [tier.asc(), F.col("cpa").asc_nulls_last(), spend_sign.asc_nulls_last(),
            F.col("platform").asc()]


def ads_by_platform(ads: DataFrame) -> DataFrame:
    """Per workbook and platform: totals, cpc, cpa and the cost-per-conversion rank."""
    return rank_platforms(platform_totals(ads))


def rank_platforms(totals: DataFrame) -> DataFrame:
    """Rank per-platform totals of each workbook by cost per conversion."""
    with_rates = totals.withColumns({"cpc": ratio("spend", "clicks"), "cpa": ratio("spend", "conversions")})
    ranked = rank_within(with_rates, "workbook", cpa_order())
    return ranked.select("workbook", "platform", "spend", "clicks", "impressions", "conversions",
                         "cpc", "cpa", "rank")


def best_worst_platform(ranked: DataFrame) -> DataFrame:
    """Platform and cpa of the first and the last rank of each workbook."""
    entry = F.struct("platform", "cpa")
    return (
        ranked.groupBy("workbook")
        .agg(F.min_by(entry, "rank").alias("best"), F.max_by(entry, "rank").alias("worst"))
        .select("workbook", F.col("best.platform").alias("best_platform"),
                F.col("best.cpa").alias("best_cpa"),
                F.col("worst.platform").alias("worst_platform"),
                F.col("worst.cpa").alias("worst_cpa"))
    )


def platform_cpa_comparison(ranked: DataFrame, name: str = "LinkedIn") -> DataFrame:
    """The cheapest platform beside the best-ranked platform whose name contains ``name``."""
    entry = F.struct("platform", "cpa")
    matches = F.lower(F.col("platform")).contains(name.lower())
    return (
        ranked.groupBy("workbook")
        .agg(F.min_by(entry, "rank").alias("lowest"),
             F.min_by(entry, F.when(matches, F.col("rank"))).alias("match"))
        .select("workbook", F.col("lowest.platform").alias("lowest_platform"),
                F.col("lowest.cpa").alias("lowest_cpa"),
                F.col("match.platform").alias("match_platform"),
                F.col("match.cpa").alias("match_cpa"))
    )


def spend_vs_conversions(ranked: DataFrame) -> DataFrame:
    """Two long series per platform, spend and conversions, in ranking order."""
    series = F.array(
        F.struct(F.lit("spend").alias("series"), F.col("spend").cast("double").alias("value")),
        F.struct(F.lit("conversions").alias("series"), F.col("conversions").cast("double").alias("value")),
    )
    return ranked.select("workbook", "rank", "platform", F.inline(series))


def platform_spend_share(ranked: DataFrame) -> DataFrame:
    """Each platform's share of its workbook's platform spend."""
    total = F.sum("spend").over(Window.partitionBy("workbook"))
    return ranked.select("workbook", "platform", "rank", "spend",
                         ratio(F.col("spend"), total).alias("share"))


def ads_monthly_by_platform(ads: DataFrame) -> DataFrame:
    """Spend, clicks, conversions, cpc and cpa per workbook, calendar month and platform."""
    rows = ads.where(F.col("month_dt").isNotNull() & F.col("platform").isNotNull()) \
        .withColumn("month", period_start("month_dt", "month"))
    return (
        rows.groupBy("workbook", "month", "platform")
        .agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
             sum0("clicks").alias("clicks"), sum0("conversions").alias("conversions"))
        .withColumns({"cpc": ratio("spend", "clicks"), "cpa": ratio("spend", "conversions")})
    )


def ad_budget_vs_spend(ads: DataFrame) -> DataFrame:
    """Planned budget against actual spend per platform; utilisation = spend / budget."""
    return (
        ads.where(F.col("platform").isNotNull())
        .groupBy("workbook", "platform")
        .agg(F.coalesce(F.sum("budget"), F.lit(0.0)).alias("budget"),
             F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
        .withColumn("utilisation", ratio("spend", "budget"))
    )


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
_RANKED_CTE = f"""
, ap AS (
  SELECT workbook, platform, CAST(coalesce(sum(spend), 0) AS DOUBLE) AS spend,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
  FROM clean_ads WHERE platform IS NOT NULL GROUP BY workbook, platform
), abp AS (
  SELECT workbook, platform, spend, clicks, impressions, conversions,
         {safe_div('spend', 'clicks')} AS cpc, {safe_div('spend', 'conversions')} AS cpa,
         CAST(row_number() OVER (PARTITION BY workbook ORDER BY
           CASE WHEN conversions <> 0 THEN 1 WHEN spend <> 0 THEN 2 ELSE 3 END,
           CASE WHEN conversions <> 0 THEN spend / conversions END NULLS LAST,
           CASE WHEN conversions = 0 AND spend < 0 THEN 0 WHEN conversions = 0 AND spend > 0 THEN 1 END
             NULLS LAST,
           platform) AS BIGINT) AS rank
  FROM ap
)
"""

ADS_BY_PLATFORM_SQL = with_prelude(_RANKED_CTE + "SELECT * FROM abp")

BEST_WORST_PLATFORM_SQL = with_prelude(_RANKED_CTE + """
SELECT b.workbook, b.platform AS best_platform, b.cpa AS best_cpa,
       w.platform AS worst_platform, w.cpa AS worst_cpa
FROM (SELECT workbook, max(rank) AS last_rank FROM abp GROUP BY workbook) m
JOIN abp b ON b.workbook = m.workbook AND b.rank = 1
JOIN abp w ON w.workbook = m.workbook AND w.rank = m.last_rank
""")

PLATFORM_CPA_COMPARISON_SQL = with_prelude(_RANKED_CTE + """
, best_match AS (
  SELECT workbook, min(rank) AS match_rank FROM abp WHERE platform ILIKE '%linkedin%' GROUP BY workbook
)
SELECT l.workbook, l.platform AS lowest_platform, l.cpa AS lowest_cpa,
       m.platform AS match_platform, m.cpa AS match_cpa
FROM abp l
LEFT JOIN best_match bm ON bm.workbook = l.workbook
LEFT JOIN abp m ON m.workbook = bm.workbook AND m.rank = bm.match_rank
WHERE l.rank = 1
""")

SPEND_VS_CONVERSIONS_SQL = with_prelude(_RANKED_CTE + """
SELECT workbook, rank, platform, 'spend' AS series, spend AS value FROM abp
UNION ALL
SELECT workbook, rank, platform, 'conversions', CAST(conversions AS DOUBLE) FROM abp
""")

PLATFORM_SPEND_SHARE_SQL = with_prelude(_RANKED_CTE + """
SELECT workbook, platform, rank, spend,
       spend / NULLIF(sum(spend) OVER (PARTITION BY workbook), 0) AS share
FROM abp
""")

ADS_MONTHLY_BY_PLATFORM_SQL = with_prelude(f"""
SELECT workbook, month, platform, spend, clicks, conversions,
       {safe_div('spend', 'clicks')} AS cpc, {safe_div('spend', 'conversions')} AS cpa
FROM (
  SELECT workbook, date_trunc('month', month_dt) AS month, platform,
         CAST(coalesce(sum(spend), 0) AS DOUBLE) AS spend, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
  FROM clean_ads WHERE month_dt IS NOT NULL AND platform IS NOT NULL
  GROUP BY workbook, date_trunc('month', month_dt), platform
)
""")

AD_BUDGET_VS_SPEND_SQL = with_prelude(f"""
SELECT workbook, platform, budget, spend, {safe_div('spend', 'budget')} AS utilisation
FROM (
  SELECT workbook, platform, CAST(coalesce(sum(budget), 0) AS DOUBLE) AS budget,
         CAST(coalesce(sum(spend), 0) AS DOUBLE) AS spend
  FROM clean_ads WHERE platform IS NOT NULL GROUP BY workbook, platform
)
""")
