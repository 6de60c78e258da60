"""Row-by-row cleaning of the five worksheet tables.

Each function is a projection over one raw table: no row is dropped, merged or
reordered, so the plans have no exchange and run map-side only. Rejection of
whole workbooks is applied separately (see :mod:`funnelspark.operators.validity`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import with_prelude
from funnelspark.functions.parsing import stage_cells, staged
from funnelspark.functions.text import (
    clean_label, normalize_stage, standard_lead_source, ticket_category,
)


# The cleaning rule of every parsed column of each sheet table.
WEB_RULES = {"week_starting": "date", "bounce_rate": "number", "conversion_rate": "points"}
SOCIAL_RULES = {"week_starting": "date", "engagement_rate": "percent"}
EMAIL_RULES = {"send_date": "date", "open_rate": "percent", "ctr": "percent"}
DEAL_RULES = {"deal_value": "money", "first_contact_date": "date", "last_activity_date": "date",
              "expected_close_date": "date"}
AD_RULES = {"month_label": "month", "budget": "number", "spend": "number", "impressions": "count",
            "clicks": "count", "cpm": "number", "cpc": "number", "conversions": "count",
            "cost_per_conversion": "number"}


# Columns of each clean table, in order.
CLEAN_COLUMNS = {
    "clean_website_traffic": ("row_id", "workbook", "week_starting", "sessions", "ticket_inquiries",
                              "bounce_rate", "conversion_rate", "loaded_at"),
    "clean_social_media": ("row_id", "workbook", "week_starting", "platform", "impressions", "engagements",
                           "link_clicks", "engagement_rate", "loaded_at"),
    "clean_email_campaigns": ("row_id", "workbook", "send_date", "campaign", "delivered", "opens", "clicks",
                              "ticket_inquiries", "revenue_attributed", "open_rate", "ctr", "loaded_at"),
    "clean_sales_deals": ("row_id", "workbook", "company", "lead_source", "lead_source_std", "ticket_type",
                          "ticket_category", "deal_stage", "stage_norm", "deal_value", "first_contact_date",
                          "last_activity_date", "expected_close_date", "notes", "loaded_at"),
    "clean_ad_spend": ("row_id", "workbook", "month_label", "month_dt", "platform", "budget", "spend",
                       "impressions", "clicks", "cpm", "cpc", "conversions", "cost_per_conversion", "loaded_at"),
}


def clean_website_traffic(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weeks parsed, bounce rate coerced unscaled, conversion-rate points made fractions."""
    return stage_cells(raw, WEB_RULES).select(
        "row_id", "workbook",
        staged("week_starting", "date").alias("week_starting"),
        "sessions", "ticket_inquiries",
        staged("bounce_rate", "number").alias("bounce_rate"),
        staged("conversion_rate", "points").alias("conversion_rate"),
        "loaded_at", *keep,
    )


def clean_social_media(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weeks parsed and engagement rates read from number cells or percent text."""
    return stage_cells(raw, SOCIAL_RULES).select(
        "row_id", "workbook",
        staged("week_starting", "date").alias("week_starting"),
        "platform", "impressions", "engagements", "link_clicks",
        staged("engagement_rate", "percent", "engagement_rate_is_num").alias("engagement_rate"),
        "loaded_at", *keep,
    )


def clean_email_campaigns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Send dates parsed, open rate and click rate read, revenue as double."""
    return stage_cells(raw, EMAIL_RULES).select(
        "row_id", "workbook",
        staged("send_date", "date").alias("send_date"),
        "campaign", "delivered", "opens", "clicks", "ticket_inquiries",
        F.col("revenue_attributed").cast("double").alias("revenue_attributed"),
        staged("open_rate", "percent", "open_rate_is_num").alias("open_rate"),
        staged("ctr", "percent", "ctr_is_num").alias("ctr"),
        "loaded_at", *keep,
    )


def clean_sales_deals(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Amounts, lenient dates, standard lead sources, ticket categories and stages.

    Unreadable dates become NULL here (the pipeline export is never rejected
    for them), and exact repeats of a deal row are kept as repeats.
    """
    labelled = stage_cells(raw, DEAL_RULES).withColumns({
        "__lead_source": clean_label("lead_source", lower=True),
        "__deal_stage": clean_label("deal_stage"),
    })
    lead_source, deal_stage = F.col("__lead_source"), F.col("__deal_stage")
    return labelled.select(
        "row_id", "workbook", "company",
        lead_source.alias("lead_source"),
        standard_lead_source(lead_source).alias("lead_source_std"),
        "ticket_type",
        ticket_category(F.col("ticket_type")).alias("ticket_category"),
        deal_stage.alias("deal_stage"),
        normalize_stage(deal_stage).alias("stage_norm"),
        staged("deal_value", "money").alias("deal_value"),
        staged("first_contact_date", "date").alias("first_contact_date"),
        staged("last_activity_date", "date").alias("last_activity_date"),
        staged("expected_close_date", "date").alias("expected_close_date"),
        "notes", "loaded_at", *keep,
    )


def clean_ad_spend(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Month labels parsed per value; money measures as double, counts truncated."""
    measures = [staged(c, rule).alias(c) for c, rule in AD_RULES.items() if c != "month_label"]
    return stage_cells(raw, AD_RULES).select(
        "row_id", "workbook", "month_label",
        staged("month_label", "month").alias("month_dt"),
        "platform", *measures, "loaded_at", *keep,
    )


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
CLEAN_WEBSITE_TRAFFIC_SQL = with_prelude("SELECT * FROM clean_web")
CLEAN_SOCIAL_MEDIA_SQL = with_prelude("SELECT * FROM clean_social")
CLEAN_EMAIL_CAMPAIGNS_SQL = with_prelude("SELECT * FROM clean_email")
CLEAN_SALES_DEALS_SQL = with_prelude("SELECT * FROM clean_deals")
CLEAN_AD_SPEND_SQL = with_prelude("SELECT * FROM clean_ads")
