"""Data-quality audits: label mappings, values lost in cleaning, repeated rows.

These read every row of every workbook, rejected ones included, because they
exist to show what cleaning does to the raw uploads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.parsing import stage_cells, staged
from funnelspark.functions.text import (
    clean_label, normalize_stage, standard_lead_source, ticket_category,
)
from funnelspark.functions import duckdb_rules as duck
from funnelspark.operators.joins import MeasuredSide
from funnelspark.sources.sheets import SheetTables


def lead_source_mapping(raw_deals: DataFrame) -> DataFrame:
    """Each cleaned lead source, its standard source and its number of deal rows."""
    cleaned = raw_deals.select(clean_label("lead_source", lower=True).alias("lead_source"))
    return (
        cleaned.groupBy("lead_source").agg(F.count(F.lit(1)).alias("deals"))
        .select("lead_source", standard_lead_source(F.col("lead_source")).alias("lead_source_std"), "deals")
    )


def stage_mapping(raw_deals: DataFrame) -> DataFrame:
    """Each cleaned deal stage, its canonical funnel stage and its number of deal rows."""
    cleaned = raw_deals.select(clean_label("deal_stage").alias("deal_stage"))
    return (
        cleaned.groupBy("deal_stage").agg(F.count(F.lit(1)).alias("deals"))
        .select("deal_stage", normalize_stage(F.col("deal_stage")).alias("stage_norm"), "deals")
    )


def ticket_category_mapping(raw_deals: DataFrame) -> DataFrame:
    """Each ticket type as given (NULL is one group), its category and its number of deal rows."""
    return (
        raw_deals.groupBy("ticket_type").agg(F.count(F.lit(1)).alias("deals"))
        .select("ticket_type", ticket_category(F.col("ticket_type")).alias("ticket_category"), "deals")
    )


# Cleaned columns audited by the unparsed-value report, in report order:
# (raw table, raw column, cleaning rule, flag column of a percent rule).
CLEANING_RULES = (
    ("web_traffic", "week_starting", "date", None),
    ("web_traffic", "bounce_rate", "number", None),
    ("web_traffic", "conversion_rate", "points", None),
    ("social_weekly", "week_starting", "date", None),
    ("social_weekly", "engagement_rate", "percent", "engagement_rate_is_num"),
    ("email_sends", "send_date", "date", None),
    ("email_sends", "open_rate", "percent", "open_rate_is_num"),
    ("email_sends", "ctr", "percent", "ctr_is_num"),
    ("crm_deals", "deal_value", "money", None),
    ("crm_deals", "first_contact_date", "date", None),
    ("crm_deals", "last_activity_date", "date", None),
    ("crm_deals", "expected_close_date", "date", None),
    ("ad_spend", "month_label", "month", None),
    ("ad_spend", "budget", "number", None),
    ("ad_spend", "spend", "number", None),
    ("ad_spend", "impressions", "count", None),
    ("ad_spend", "clicks", "count", None),
    ("ad_spend", "cpm", "number", None),
    ("ad_spend", "cpc", "number", None),
    ("ad_spend", "conversions", "count", None),
    ("ad_spend", "cost_per_conversion", "number", None),
)


def unparsed_value_report(sheets: SheetTables) -> DataFrame:
    """Per cleaned column: present raw values, and how many of them cleaning turned into NULL.

    One aggregation per table computes all of its columns in a single scan.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in CLEANING_RULES):
        rules = [(column, rule, flag) for t, column, rule, flag in CLEANING_RULES if t == table]
        raw = stage_cells(getattr(sheets, table), {column: rule for column, rule, _ in rules})
        aggs = []
        for column, rule, flag in rules:
            present = F.col(column).isNotNull()
            aggs += [F.count(column).alias(f"{column}__n"),
                     F.count_if(present & staged(column, rule, flag).isNull()).alias(f"{column}__u")]
        totals = raw.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.col(f"{column}__n").alias("non_null"), F.col(f"{column}__u").alias("unparsed"))
            for column, _, _ in rules
        ])
        parts.append(totals.select(F.inline(entries)))
    return reduce(DataFrame.union, parts)


def repeated_row_report(sheets: SheetTables) -> DataFrame:
    """Per table and workbook: groups of rows equal in all columns but ids and load times.

    NULLs are equal to NULLs (grouping treats them so) and text compares exactly.
    Rows are first grouped by a 64-bit hash of their content, which moves only
    the hash through the shuffle; rows whose hash occurs once cannot repeat
    another row. Only rows of colliding hashes are then grouped by their full
    content, so the result stays exact. The candidate list is broadcast when
    its measured size allows, so long texts then cross the network only for
    candidate repeats.
    """
    parts = []
    for table, raw in sheets.items():
        content = [c for c in raw.columns if c not in ("row_id", "loaded_at")]
        hashed = raw.select(*content, F.xxhash64(*[F.col(c) for c in content]).alias("__content_hash"))
        candidates = (hashed.groupBy("workbook", "__content_hash").agg(F.count(F.lit(1)).alias("__n"))
                      .where(F.col("__n") >= 2).select("workbook", "__content_hash"))
        repeats = (MeasuredSide(candidates).semi_join(hashed, ["workbook", "__content_hash"])
                   .groupBy(*content).agg(F.count(F.lit(1)).alias("copies"))
                   .where(F.col("copies") >= 2))
        parts.append(
            repeats.groupBy("workbook")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum(F.col("copies") - 1).alias("repeated_rows"))
            .select(F.lit(table).alias("table_name"), "workbook", "groups", "repeated_rows")
        )
    return reduce(DataFrame.union, parts)


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
LEAD_SOURCE_MAPPING_SQL = duck.with_prelude(f"""
SELECT ls_clean AS lead_source, {duck.lead_source_std('ls_clean')} AS lead_source_std,
       CAST(count(*) AS BIGINT) AS deals
FROM deals_labelled GROUP BY ls_clean
""")

STAGE_MAPPING_SQL = duck.with_prelude(f"""
SELECT stage_clean AS deal_stage, {duck.stage_norm('stage_clean')} AS stage_norm, CAST(count(*) AS BIGINT) AS deals
FROM deals_labelled GROUP BY stage_clean
""")

TICKET_CATEGORY_MAPPING_SQL = f"""
SELECT ticket_type, {duck.category('ticket_type')} AS ticket_category, CAST(count(*) AS BIGINT) AS deals
FROM crm_deals GROUP BY ticket_type
"""

_AUDITED = {
    "web_traffic": [("week_starting", duck.date("week_starting")), ("bounce_rate", duck.number("bounce_rate")),
                    ("conversion_rate", duck.number("conversion_rate"))],
    "social_weekly": [("week_starting", duck.date("week_starting")),
                      ("engagement_rate", duck.percent("engagement_rate", "engagement_rate_is_num"))],
    "email_sends": [("send_date", duck.date("send_date")),
                    ("open_rate", duck.percent("open_rate", "open_rate_is_num")),
                    ("ctr", duck.percent("ctr", "ctr_is_num"))],
    "crm_deals": [("deal_value", duck.money("deal_value"))]
                 + [(c, duck.date(c)) for c in ("first_contact_date", "last_activity_date", "expected_close_date")],
    "ad_spend": [("month_label", duck.month("month_label"))]
                + [(c, duck.count(c) if c in ("impressions", "clicks", "conversions") else duck.number(c))
                   for c in ("budget", "spend", "impressions", "clicks", "cpm", "cpc", "conversions",
                             "cost_per_conversion")],
}

UNPARSED_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count({column}) AS BIGINT) AS non_null, "
    f"CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND ({rule}) IS NULL) AS BIGINT) AS unparsed FROM {table}"
    for table, rules in _AUDITED.items() for column, rule in rules
)

_CONTENT_COLUMNS = {
    "web_traffic": "workbook, week_starting, sessions, ticket_inquiries, bounce_rate, conversion_rate",
    "social_weekly": "workbook, week_starting, platform, impressions, engagements, link_clicks, engagement_rate, "
                     "engagement_rate_is_num",
    "email_sends": "workbook, send_date, campaign, delivered, opens, clicks, ticket_inquiries, revenue_attributed, "
                   "open_rate, open_rate_is_num, ctr, ctr_is_num",
    "crm_deals": "workbook, company, lead_source, ticket_type, deal_stage, deal_value, first_contact_date, "
                 "last_activity_date, expected_close_date, notes",
    "ad_spend": "workbook, month_label, platform, budget, spend, impressions, clicks, cpm, cpc, conversions, "
                "cost_per_conversion",
}

REPEATED_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, workbook, CAST(count(*) AS BIGINT) AS groups, "
    f"CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (SELECT workbook, count(*) AS n FROM {table} "
    f"GROUP BY {columns} HAVING count(*) >= 2) GROUP BY workbook"
    for table, columns in _CONTENT_COLUMNS.items()
)
