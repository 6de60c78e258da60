"""Headline KPIs per workbook: sums per channel and rates as ratios of sums.

Every operator aggregates the cleaned rows by workbook first (partial
aggregation on the map side absorbs a hot workbook), then attaches the result
to the list of valid workbooks, so a workbook without rows in a channel still
gets its row with zero totals. Rates are never means of per-row rates.

The nineteen-figure summary reads all five channels in one pass: each table is
projected onto a shared set of measure columns, the projections are unioned
and one aggregation sums them, so the whole summary costs one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import safe_div, with_prelude
from funnelspark.functions.parsing import exact_sum, ratio, sum0
from funnelspark.functions.text import is_closed, is_lost, is_won

# The nineteen headline KPIs in report order: (area, metric, figure column).
KPI_ROWS = (
    ("Website", "Sessions", "web_sessions"),
    ("Website", "Ticket inquiries", "web_ticket_inquiries"),
    ("Website", "CVR (weighted)", "web_cvr"),
    ("Social", "Impressions", "social_impressions"),
    ("Social", "Link clicks", "social_link_clicks"),
    ("Social", "Engagement rate (weighted)", "social_engagement_rate"),
    ("Email", "Delivered", "email_delivered"),
    ("Email", "Open rate (weighted)", "email_open_rate"),
    ("Email", "CTR (weighted)", "email_ctr"),
    ("Email", "Ticket inquiries", "email_ticket_inquiries"),
    ("Email", "Revenue attributed (EUR)", "email_revenue_attributed"),
    ("Paid Ads", "Spend (EUR)", "ad_spend"),
    ("Paid Ads", "Conversions", "ad_conversions"),
    ("Paid Ads", "CPC (blended)", "ad_cpc"),
    ("Paid Ads", "CPA (blended)", "ad_cpa"),
    ("Sales", "Closed won deals", "sales_won"),
    ("Sales", "Closed lost deals", "sales_lost"),
    ("Sales", "Win rate (closed)", "sales_win_rate"),
    ("Sales", "Closed won revenue (EUR)", "sales_revenue_won"),
)

# Summed measures of the five channels and their types.
MEASURES = {
    "web_sessions": "bigint", "web_ticket_inquiries": "bigint",
    "social_impressions": "bigint", "social_engagements": "bigint", "social_link_clicks": "bigint",
    "email_delivered": "bigint", "email_opens": "bigint", "email_clicks": "bigint",
    "email_ticket_inquiries": "bigint", "email_revenue_attributed": "double",
    "ad_spend": "double", "ad_clicks": "bigint", "ad_conversions": "bigint",
    "sales_won": "bigint", "sales_lost": "bigint", "sales_closed": "bigint",
    "sales_revenue_won": "double",
    "unreadable_dates": "bigint",
}

# Column holding the raw strict date beside a cleaned row, when the caller keeps it.
RAW_DATE = "__raw_strict_date"


def _per_workbook(rows: DataFrame, workbooks: DataFrame, *aggs) -> DataFrame:
    """Aggregate ``rows`` by workbook, keeping every workbook of ``workbooks``."""
    totals = rows.groupBy("workbook").agg(*aggs)
    return workbooks.join(totals, "workbook", "left")


def _zero(name: str, zero=0) -> Column:
    return F.coalesce(F.col(name), F.lit(zero)).alias(name)


def website_kpis(web: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Sessions, ticket inquiries and cvr = inquiries / sessions per workbook."""
    t = _per_workbook(web, workbooks, sum0("sessions").alias("sessions"),
                      sum0("ticket_inquiries").alias("ticket_inquiries"))
    return t.select("workbook", _zero("sessions"), _zero("ticket_inquiries")) \
        .withColumn("cvr", ratio("ticket_inquiries", "sessions"))


def social_kpis(social: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Impressions, engagements, link clicks and engagement_rate = engagements / impressions."""
    t = _per_workbook(
        social, workbooks,
        sum0("impressions").alias("impressions"), sum0("engagements").alias("engagements"),
        sum0("link_clicks").alias("link_clicks"),
    )
    return t.select("workbook", _zero("impressions"), _zero("engagements"), _zero("link_clicks")) \
        .withColumn("engagement_rate", ratio("engagements", "impressions"))


def email_kpis(email: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Delivered, opens, clicks, inquiries, revenue; open rate and CTR over delivered."""
    t = _per_workbook(
        email, workbooks,
        sum0("delivered").alias("delivered"), sum0("opens").alias("opens"),
        sum0("clicks").alias("clicks"), sum0("ticket_inquiries").alias("ticket_inquiries"),
        sum0("revenue_attributed").alias("revenue_attributed"),
    )
    return t.select(
        "workbook", _zero("delivered"), _zero("opens"), _zero("clicks"), _zero("ticket_inquiries"),
        F.coalesce(F.col("revenue_attributed"), F.lit(0.0)).cast("double").alias("revenue_attributed"),
    ).withColumns({"open_rate": ratio("opens", "delivered"), "ctr": ratio("clicks", "delivered")})


def ad_kpis(ads: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Spend, clicks, conversions over all ad rows; blended cpc and cpa."""
    t = _per_workbook(
        ads, workbooks,
        sum0("spend").alias("spend"), sum0("clicks").alias("clicks"),
        sum0("conversions").alias("conversions"),
    )
    return t.select(
        "workbook", F.coalesce(F.col("spend"), F.lit(0.0)).cast("double").alias("spend"),
        _zero("clicks"), _zero("conversions"),
    ).withColumns({"cpc": ratio("spend", "clicks"), "cpa": ratio("spend", "conversions")})


def win_rate(won: str = "won", closed: str = "closed") -> Column:
    """won / max(1, closed), so 0 when nothing has closed."""
    return F.col(won).cast("double") / F.greatest(F.col(closed), F.lit(1)).cast("double")


def sales_kpis(deals: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Won, lost and closed deals, win rate over closed deals, won revenue.

    The tests are substrings of the cleaned stage, ignoring case, so closed may
    exceed won + lost ('Closed - No Decision', 'Undisclosed').
    """
    stage = F.col("deal_stage")
    t = _per_workbook(
        deals, workbooks,
        F.count_if(is_won(stage)).alias("won"),
        F.count_if(is_lost(stage)).alias("lost"),
        F.count_if(is_closed(stage)).alias("closed"),
        exact_sum(F.when(is_won(stage), F.col("deal_value"))).alias("revenue_won"),
    )
    return t.select(
        "workbook", _zero("won"), _zero("lost"), _zero("closed"),
        F.coalesce(F.col("revenue_won"), F.lit(0.0)).cast("double").alias("revenue_won"),
    ).select("workbook", "won", "lost", "closed", win_rate().alias("win_rate"), "revenue_won")


def _measures(df: DataFrame, values: dict[str, Column], keys: tuple[str, ...]) -> DataFrame:
    return df.select(*keys, *[
        (values[name] if name in values else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in MEASURES.items()
    ])


def channel_measures(web: DataFrame, social: DataFrame, email: DataFrame, ads: DataFrame,
                     deals: DataFrame, keys: tuple[str, ...] = ("workbook",)) -> DataFrame:
    """All cleaned rows of the five channels projected onto ``keys`` and one set of measure columns."""
    stage = F.col("deal_stage")

    def one_if(test: Column) -> Column:
        return F.when(test, 1).otherwise(0)

    def unreadable(df: DataFrame, parsed: str) -> dict[str, Column]:
        """Rows whose kept raw strict date is present but was not read (rejects the workbook)."""
        if RAW_DATE not in df.columns:
            return {}
        return {"unreadable_dates": one_if(F.col(RAW_DATE).isNotNull() & F.col(parsed).isNull())}

    parts = [
        _measures(web, {"web_sessions": F.col("sessions"),
                        "web_ticket_inquiries": F.col("ticket_inquiries"),
                        **unreadable(web, "week_starting")}, keys),
        _measures(social, {"social_impressions": F.col("impressions"),
                           "social_engagements": F.col("engagements"),
                           "social_link_clicks": F.col("link_clicks"),
                           **unreadable(social, "week_starting")}, keys),
        _measures(email, {"email_delivered": F.col("delivered"), "email_opens": F.col("opens"),
                          "email_clicks": F.col("clicks"),
                          "email_ticket_inquiries": F.col("ticket_inquiries"),
                          "email_revenue_attributed": F.col("revenue_attributed"),
                          **unreadable(email, "send_date")}, keys),
        _measures(ads, {"ad_spend": F.col("spend"), "ad_clicks": F.col("clicks"),
                        "ad_conversions": F.col("conversions")}, keys),
        _measures(deals, {"sales_won": one_if(is_won(stage)), "sales_lost": one_if(is_lost(stage)),
                          "sales_closed": one_if(is_closed(stage)),
                          "sales_revenue_won": F.when(is_won(stage), F.col("deal_value"))}, keys),
    ]
    return reduce(DataFrame.union, parts)


def with_rates(totals: DataFrame) -> DataFrame:
    return totals.withColumns({
        "web_cvr": ratio("web_ticket_inquiries", "web_sessions"),
        "social_engagement_rate": ratio("social_engagements", "social_impressions"),
        "email_open_rate": ratio("email_opens", "email_delivered"),
        "email_ctr": ratio("email_clicks", "email_delivered"),
        "ad_cpc": ratio("ad_spend", "ad_clicks"),
        "ad_cpa": ratio("ad_spend", "ad_conversions"),
        "sales_win_rate": win_rate("sales_won", "sales_closed"),
    })


def measure_totals(measures: DataFrame) -> DataFrame:
    """Sums of every channel measure per workbook (NULL when nothing was summed)."""
    return measures.groupBy("workbook").agg(*[F.sum(name).alias(name) for name in MEASURES])


def valid_totals(totals: DataFrame) -> DataFrame:
    """Totals of workbooks without an unreadable strict date (needs the raw dates kept)."""
    return totals.where(F.coalesce(F.col("unreadable_dates"), F.lit(0)) == 0)


def figures_from_totals(totals: DataFrame, workbooks: DataFrame | None = None,
                        keys: tuple[str, ...] = ("workbook",)) -> DataFrame:
    """The nineteen figures from measure totals; with ``workbooks``, one row for each of them."""
    rows = workbooks.join(totals, "workbook", "left") if workbooks is not None else totals
    filled = rows.select(*keys, *[F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name)
                                       for name, dtype in MEASURES.items()])
    return with_rates(filled)


def kpi_figures(measures: DataFrame, workbooks: DataFrame | None = None) -> DataFrame:
    """All nineteen figures per workbook side by side, one row per workbook.

    ``measures`` holds every row of the five tables, so every workbook that has
    any row gets a figure row; ``workbooks`` restricts (and completes) the list.
    """
    return figures_from_totals(measure_totals(measures), workbooks)


def unpivot_kpis(figures: DataFrame, keys: tuple[str, ...] = ("workbook",)) -> DataFrame:
    """Turn the wide figures into nineteen rows of position, area, metric, value."""
    entries = F.array(*[
        F.struct(F.lit(pos).cast("bigint").alias("position"), F.lit(area).alias("area"),
                 F.lit(metric).alias("metric"), F.col(column).cast("double").alias("value"))
        for pos, (area, metric, column) in enumerate(KPI_ROWS, start=1)
    ])
    return figures.select(*keys, F.inline(entries))


def kpi_summary(measures: DataFrame, workbooks: DataFrame | None = None) -> DataFrame:
    """The nineteen headline KPIs of each valid workbook as a long table in fixed order."""
    return unpivot_kpis(kpi_figures(measures, workbooks))


def portfolio_kpi_summary(measures: DataFrame, workbooks: DataFrame | None = None) -> DataFrame:
    """The nineteen KPIs over all valid workbooks at once, as if they were one workbook.

    Sums are taken per workbook first, restricted to valid workbooks, then summed
    again; rates are ratios of the grand totals, never averages of workbook rates.
    """
    return portfolio_from_figures(kpi_figures(measures, workbooks))


def portfolio_from_figures(figures: DataFrame) -> DataFrame:
    """Re-aggregate per-workbook figures into the nineteen portfolio KPIs."""
    grand = figures.agg(*[F.coalesce(F.sum(name), F.lit(0).cast(dtype)).alias(name)
                          for name, dtype in MEASURES.items()])
    return unpivot_kpis(with_rates(grand), keys=())


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
KPI_FIGURES_CTES = f"""
, wk AS (
  SELECT workbook, sessions, ticket_inquiries, {safe_div('ticket_inquiries', 'sessions')} AS cvr FROM (
    SELECT v.workbook, CAST(coalesce(sum(w.sessions), 0) AS BIGINT) AS sessions,
           CAST(coalesce(sum(w.ticket_inquiries), 0) AS BIGINT) AS ticket_inquiries
    FROM valid_workbooks v LEFT JOIN clean_web w ON w.workbook = v.workbook GROUP BY v.workbook)
), sk AS (
  SELECT workbook, impressions, engagements, link_clicks,
         {safe_div('engagements', 'impressions')} AS engagement_rate FROM (
    SELECT v.workbook, CAST(coalesce(sum(s.impressions), 0) AS BIGINT) AS impressions,
           CAST(coalesce(sum(s.engagements), 0) AS BIGINT) AS engagements,
           CAST(coalesce(sum(s.link_clicks), 0) AS BIGINT) AS link_clicks
    FROM valid_workbooks v LEFT JOIN clean_social s ON s.workbook = v.workbook GROUP BY v.workbook)
), ek AS (
  SELECT workbook, delivered, opens, clicks, ticket_inquiries, revenue_attributed,
         {safe_div('opens', 'delivered')} AS open_rate, {safe_div('clicks', 'delivered')} AS ctr FROM (
    SELECT v.workbook, CAST(coalesce(sum(e.delivered), 0) AS BIGINT) AS delivered,
           CAST(coalesce(sum(e.opens), 0) AS BIGINT) AS opens,
           CAST(coalesce(sum(e.clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(e.ticket_inquiries), 0) AS BIGINT) AS ticket_inquiries,
           CAST(coalesce(sum(e.revenue_attributed), 0) AS DOUBLE) AS revenue_attributed
    FROM valid_workbooks v LEFT JOIN clean_email e ON e.workbook = v.workbook GROUP BY v.workbook)
), ak AS (
  SELECT workbook, spend, clicks, conversions, {safe_div('spend', 'clicks')} AS cpc,
         {safe_div('spend', 'conversions')} AS cpa FROM (
    SELECT v.workbook, CAST(coalesce(sum(a.spend), 0) AS DOUBLE) AS spend,
           CAST(coalesce(sum(a.clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(a.conversions), 0) AS BIGINT) AS conversions
    FROM valid_workbooks v LEFT JOIN clean_ads a ON a.workbook = v.workbook GROUP BY v.workbook)
), dk AS (
  SELECT workbook, won, lost, closed, CAST(won AS DOUBLE) / greatest(closed, 1) AS win_rate,
         revenue_won FROM (
    SELECT v.workbook,
           CAST(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed won%') AS BIGINT) AS won,
           CAST(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed lost%') AS BIGINT) AS lost,
           CAST(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed%') AS BIGINT) AS closed,
           CAST(coalesce(sum(d.deal_value) FILTER (WHERE d.deal_stage ILIKE '%closed won%'), 0) AS DOUBLE)
             AS revenue_won
    FROM valid_workbooks v LEFT JOIN clean_deals d ON d.workbook = v.workbook GROUP BY v.workbook)
), figures AS (
  SELECT wk.workbook, wk.sessions AS web_sessions, wk.ticket_inquiries AS web_ticket_inquiries,
         wk.cvr AS web_cvr, sk.impressions AS social_impressions, sk.link_clicks AS social_link_clicks,
         sk.engagement_rate AS social_engagement_rate, ek.delivered AS email_delivered,
         ek.open_rate AS email_open_rate, ek.ctr AS email_ctr,
         ek.ticket_inquiries AS email_ticket_inquiries, ek.revenue_attributed AS email_revenue_attributed,
         ak.spend AS ad_spend, ak.conversions AS ad_conversions, ak.cpc AS ad_cpc, ak.cpa AS ad_cpa,
         dk.won AS sales_won, dk.lost AS sales_lost, dk.win_rate AS sales_win_rate,
         dk.revenue_won AS sales_revenue_won
  FROM wk JOIN sk USING (workbook) JOIN ek USING (workbook) JOIN ak USING (workbook) JOIN dk USING (workbook)
)
"""

WEBSITE_KPIS_SQL = with_prelude(KPI_FIGURES_CTES + "SELECT * FROM wk")
SOCIAL_KPIS_SQL = with_prelude(KPI_FIGURES_CTES + "SELECT * FROM sk")
EMAIL_KPIS_SQL = with_prelude(KPI_FIGURES_CTES + "SELECT * FROM ek")
AD_KPIS_SQL = with_prelude(KPI_FIGURES_CTES + "SELECT * FROM ak")
SALES_KPIS_SQL = with_prelude(KPI_FIGURES_CTES + "SELECT * FROM dk")

KPI_SUMMARY_SQL = with_prelude(KPI_FIGURES_CTES + "\nUNION ALL\n".join(
    f"SELECT workbook, CAST({pos} AS BIGINT) AS position, '{area}' AS area, '{metric}' AS metric, "
    f"CAST({column} AS DOUBLE) AS value FROM figures"
    for pos, (area, metric, column) in enumerate(KPI_ROWS, start=1)
))

_PORTFOLIO_TOTALS = f"""
, totals AS (
  SELECT sum(wk.sessions) AS s, sum(wk.ticket_inquiries) AS wi, sum(sk.impressions) AS si,
         sum(sk.engagements) AS se, sum(sk.link_clicks) AS sl, sum(ek.delivered) AS ed,
         sum(ek.opens) AS eo, sum(ek.clicks) AS ec, sum(ek.ticket_inquiries) AS ei,
         sum(ek.revenue_attributed) AS er, sum(ak.spend) AS asp, sum(ak.clicks) AS ac,
         sum(ak.conversions) AS acv, sum(dk.won) AS dw, sum(dk.lost) AS dl, sum(dk.closed) AS dc,
         sum(dk.revenue_won) AS dr
  FROM wk JOIN sk USING (workbook) JOIN ek USING (workbook) JOIN ak USING (workbook) JOIN dk USING (workbook)
), grand AS (
  SELECT coalesce(s, 0) AS web_sessions, coalesce(wi, 0) AS web_ticket_inquiries,
         {safe_div('wi', 's')} AS web_cvr, coalesce(si, 0) AS social_impressions,
         coalesce(sl, 0) AS social_link_clicks, {safe_div('se', 'si')} AS social_engagement_rate,
         coalesce(ed, 0) AS email_delivered, {safe_div('eo', 'ed')} AS email_open_rate,
         {safe_div('ec', 'ed')} AS email_ctr, coalesce(ei, 0) AS email_ticket_inquiries,
         coalesce(er, 0) AS email_revenue_attributed, coalesce(asp, 0) AS ad_spend,
         coalesce(acv, 0) AS ad_conversions, {safe_div('asp', 'ac')} AS ad_cpc,
         {safe_div('asp', 'acv')} AS ad_cpa, coalesce(dw, 0) AS sales_won, coalesce(dl, 0) AS sales_lost,
         CAST(coalesce(dw, 0) AS DOUBLE) / greatest(coalesce(dc, 0), 1) AS sales_win_rate,
         coalesce(dr, 0) AS sales_revenue_won
  FROM totals
)
"""

PORTFOLIO_KPI_SUMMARY_SQL = with_prelude(KPI_FIGURES_CTES + _PORTFOLIO_TOTALS + "\nUNION ALL\n".join(
    f"SELECT CAST({pos} AS BIGINT) AS position, '{area}' AS area, '{metric}' AS metric, "
    f"CAST({column} AS DOUBLE) AS value FROM grand"
    for pos, (area, metric, column) in enumerate(KPI_ROWS, start=1)
))
