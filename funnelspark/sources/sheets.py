"""The five worksheet tables of a campaign workbook, read with declared schemas.

Each table holds the rows of one worksheet of many uploaded workbooks, already
split into typed columns; ``workbook`` names the upload a row came from and
``loaded_at`` when the row landed. Text cells stay exactly as typed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _B, _TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


WEB_TRAFFIC_SCHEMA = _schema(
    ("row_id", _L), ("workbook", _S), ("week_starting", _S), ("sessions", _L),
    ("ticket_inquiries", _L), ("bounce_rate", _S), ("conversion_rate", _S), ("loaded_at", _TS),
)
SOCIAL_WEEKLY_SCHEMA = _schema(
    ("row_id", _L), ("workbook", _S), ("week_starting", _S), ("platform", _S),
    ("impressions", _L), ("engagements", _L), ("link_clicks", _L), ("engagement_rate", _S),
    ("engagement_rate_is_num", _B), ("loaded_at", _TS),
)
EMAIL_SENDS_SCHEMA = _schema(
    ("row_id", _L), ("workbook", _S), ("send_date", _S), ("campaign", _S), ("delivered", _L),
    ("opens", _L), ("clicks", _L), ("ticket_inquiries", _L),
    ("revenue_attributed", T.DecimalType(18, 4)), ("open_rate", _S), ("open_rate_is_num", _B),
    ("ctr", _S), ("ctr_is_num", _B), ("loaded_at", _TS),
)
CRM_DEALS_SCHEMA = _schema(
    ("row_id", _L), ("workbook", _S), ("company", _S), ("lead_source", _S), ("ticket_type", _S),
    ("deal_stage", _S), ("deal_value", _S), ("first_contact_date", _S),
    ("last_activity_date", _S), ("expected_close_date", _S), ("notes", _S), ("loaded_at", _TS),
)
AD_SPEND_SCHEMA = _schema(
    ("row_id", _L), ("workbook", _S), ("month_label", _S), ("platform", _S), ("budget", _S),
    ("spend", _S), ("impressions", _S), ("clicks", _S), ("cpm", _S), ("cpc", _S),
    ("conversions", _S), ("cost_per_conversion", _S), ("loaded_at", _TS),
)

SHEET_SCHEMAS = {
    "web_traffic": WEB_TRAFFIC_SCHEMA,
    "social_weekly": SOCIAL_WEEKLY_SCHEMA,
    "email_sends": EMAIL_SENDS_SCHEMA,
    "crm_deals": CRM_DEALS_SCHEMA,
    "ad_spend": AD_SPEND_SCHEMA,
}

# Worksheet name of each table inside an uploaded workbook.
SHEET_NAMES = {
    "web_traffic": "Website Traffic",
    "social_weekly": "Social Media",
    "email_sends": "Email Campaigns",
    "crm_deals": "Sales Pipeline",
    "ad_spend": "Ad Spend",
}


@dataclass(frozen=True)
class SheetTables:
    """The five raw worksheet tables, as DataFrames with the declared schemas."""

    web_traffic: DataFrame
    social_weekly: DataFrame
    email_sends: DataFrame
    crm_deals: DataFrame
    ad_spend: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<dir>/<name>.parquet`` (a file or a directory of parts)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_sheet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one worksheet table with its declared schema (no inference)."""
    return spark.read.schema(SHEET_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_sheet_tables(spark: SparkSession, tables_dir: str) -> SheetTables:
    """Read the five worksheet tables stored as Parquet under ``tables_dir``."""
    return SheetTables(**{name: read_sheet_table(spark, tables_dir, name) for name in SHEET_SCHEMAS})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a frame from any source to the declared schema of ``name``.

    Columns the source lacks become NULL, so a table from another system (JDBC,
    CSV, a catalog table) can feed the same operators.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SHEET_SCHEMAS[name].fields
    ])
