"""Write the marketing model as a bundle of eight tables, and read the latest bundle back.

A run writes into its own folder ``<output>/runs/<run_id>/<table>`` and then
records a manifest under ``<output>/manifests/<run_id>``. Readers take the
newest manifest, so a rerun replaces what readers see without ever removing
an earlier run's files (retention of old runs is left to the storage policy).

The five clean tables are written first; the three aggregate tables are then
computed from the written clean tables. The cleaning expressions therefore run
once per row, and the aggregates start from compact columnar files instead of
re-parsing the raw text.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions import duckdb_rules as duck
from funnelspark.functions.duckdb_rules import with_prelude
from funnelspark.operators import ads, kpis, sales
from funnelspark.operators.joins import MeasuredSide
from funnelspark.plans.model import MarketingModel
from funnelspark.sources.cells import BIND_WORKBOOK_ROWS_SQL, SHEET_HEADERS
from funnelspark.sources.sheets import SHEET_NAMES, SHEET_SCHEMAS

CLEAN_TABLES = ("clean_website_traffic", "clean_social_media", "clean_email_campaigns",
                "clean_sales_deals", "clean_ad_spend")
AGGREGATE_TABLES = ("kpi_summary", "sales_by_lead_source", "ads_by_platform")
BUNDLE_TABLES = CLEAN_TABLES + AGGREGATE_TABLES

MANIFEST_SCHEMA = "run_id string, position bigint, table_name string, rows bigint, path string, format string"


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across concurrent runs."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _write(df: DataFrame, path: str, fmt: str) -> None:
    df.write.format(fmt).mode("errorifexists").save(path)


def write_model_bundle(model: MarketingModel, output_dir: str, fmt: str = "parquet",
                       run_id: str | None = None, reports: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the eight tables of ``model``, and further ``reports``, as a new run; return ``table_name, rows``."""
    spark = model.sheets.web_traffic.sparkSession
    clean = {name: getattr(model, name) for name in CLEAN_TABLES}
    return write_bundle(spark, clean, output_dir, fmt, run_id, reports=reports)


def write_bundle(spark: SparkSession, clean: dict[str, DataFrame], output_dir: str, fmt: str = "parquet",
                 run_id: str | None = None, files: DataFrame | None = None,
                 reports: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the five clean tables of valid workbooks and the three tables computed from them.

    With ``files`` (``file_id``, ``workbook``), the ``workbook`` of the given tables is a ``file_id``, and the
    written ones hold both, so files of one name stay apart.
    """
    run_id = run_id or new_run_id()
    run_dir = os.path.join(output_dir, "runs", run_id)
    paths = {name: os.path.join(run_dir, name) for name in (*BUNDLE_TABLES, *(reports or {}))}

    names = None if files is None else MeasuredSide(files.select(
        F.col("file_id").cast("string").alias("workbook"), "file_id", F.col("workbook").alias("file_name")))

    def named(df: DataFrame) -> DataFrame:
        if names is None:
            return df
        return names.join(df, "workbook").withColumn("workbook", F.col("file_name")).select("file_id", *df.columns)

    def keyed(df: DataFrame) -> DataFrame:
        return df if names is None else df.withColumn("workbook", F.col("file_id").cast("string")).drop("file_id")

    for name in CLEAN_TABLES:
        _write(named(clean[name]), paths[name], fmt)
    written = {name: keyed(spark.read.format(fmt).load(paths[name])) for name in CLEAN_TABLES}
    aggregates = aggregate_tables(written)
    for name, df in aggregates.items():
        _write(named(df), paths[name], fmt)
    for name, df in (reports or {}).items():
        _write(df, paths[name], fmt)

    return _record_manifest(spark, output_dir, run_id, paths, fmt)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write any tables as a new run, to be read like a bundle; return ``table_name, rows``."""
    run_id = new_run_id()
    paths = {name: os.path.join(output_dir, "runs", run_id, name) for name in tables}
    for name, df in tables.items():
        _write(df, paths[name], fmt)
    return _record_manifest(spark, output_dir, run_id, paths, fmt)


def aggregate_tables(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three tables computed from the clean tables; each row depends on the rows of one workbook."""
    deals, ad_rows = clean["clean_sales_deals"], clean["clean_ad_spend"]
    valid = reduce(DataFrame.union, [df.select("workbook") for df in clean.values()]).distinct()
    measures = kpis.channel_measures(clean["clean_website_traffic"], clean["clean_social_media"],
                                     clean["clean_email_campaigns"], ad_rows, deals)
    return {
        "kpi_summary": kpis.kpi_summary(measures, valid),
        "sales_by_lead_source": sales.sales_by_lead_source(deals),
        "ads_by_platform": ads.ads_by_platform(ad_rows),
    }


def _record_manifest(spark: SparkSession, output_dir: str, run_id: str, paths: dict[str, str],
                     fmt: str) -> DataFrame:
    """Count each written table (from file metadata where the format allows) and store the manifest."""
    counts = [
        spark.read.format(fmt).load(path).select(
            F.lit(run_id).alias("run_id"), F.lit(position).cast("bigint").alias("position"),
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.lit(path).alias("path"), F.lit(fmt).alias("format"))
        for position, (name, path) in enumerate(paths.items(), start=1)
    ]
    manifest_path = os.path.join(output_dir, "manifests", run_id)
    reduce(DataFrame.union, counts).coalesce(1).write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path).select("table_name", "rows")


def latest_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Manifest rows of the newest completed run under ``output_dir``."""
    manifests = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(output_dir, "manifests", "*"))
    newest = manifests.agg(F.max("run_id").alias("run_id"))
    return manifests.join(newest, "run_id")


def read_model_bundle(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The eight tables of the newest run, by table name."""
    rows = latest_manifest(spark, output_dir).select("table_name", "path", "format").collect()
    return {r.table_name: spark.read.format(r.format).load(r.path) for r in rows}


# Reference SQL (DuckDB, raw tables as views) for the returned row counts.
MARKETING_MODEL_BUNDLE_SQL = with_prelude("""
SELECT 'clean_website_traffic' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM clean_web
UNION ALL SELECT 'clean_social_media', count(*) FROM clean_social
UNION ALL SELECT 'clean_email_campaigns', count(*) FROM clean_email
UNION ALL SELECT 'clean_sales_deals', count(*) FROM clean_deals
UNION ALL SELECT 'clean_ad_spend', count(*) FROM clean_ads
UNION ALL SELECT 'kpi_summary', 19 * count(*) FROM valid_workbooks
UNION ALL SELECT 'sales_by_lead_source', count(*) FROM (SELECT DISTINCT workbook, lead_source_std FROM clean_deals)
UNION ALL SELECT 'ads_by_platform', count(*)
  FROM (SELECT DISTINCT workbook, platform FROM clean_ads WHERE platform IS NOT NULL)
""")


def _bound_sheet_sql() -> str:
    """DuckDB CTEs that rebuild the five sheet tables from ``workbook_cells``."""
    whole = {"sessions", "ticket_inquiries", "impressions", "engagements", "link_clicks", "delivered",
             "opens", "clicks"}
    flagged = {"engagement_rate", "open_rate", "ctr"}
    bound = BIND_WORKBOOK_ROWS_SQL.replace("\nSELECT r.workbook", "\n, bound AS (SELECT r.workbook", 1) + ")"
    ctes = [bound, ", loads AS (SELECT workbook, max(loaded_at) AS loaded_at FROM workbook_cells GROUP BY workbook)"]
    for table, sheet in SHEET_NAMES.items():
        values = {"row_id": "b.row_num", "workbook": "b.workbook", "loaded_at": "l.loaded_at"}
        for header, column in SHEET_HEADERS[sheet].items():
            text = f"(b.fields['{header}']).text"
            if column in whole and table != "ad_spend":
                n = duck.number(text)
                values[column] = f"(CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS BIGINT) END)"
            elif column == "revenue_attributed":
                values[column] = duck.number(text)
            else:
                values[column] = text
            if column in flagged:
                values[f"{column}_is_num"] = f"(b.fields['{header}']).is_num"
        select = ", ".join(
            f"CAST({values.get(f.name, 'NULL')} AS {_DUCK_TYPES[f.dataType.simpleString()]}) AS {f.name}"
            for f in SHEET_SCHEMAS[table].fields)
        ctes.append(f", {table} AS (SELECT {select} FROM bound b JOIN loads l ON l.workbook = b.workbook "
                    f"WHERE b.sheet = '{sheet}')")
    return "".join(ctes)


_DUCK_TYPES = {"bigint": "BIGINT", "string": "VARCHAR", "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP",
               "decimal(18,4)": "DECIMAL(18,4)"}

# Reference SQL for the upload job: the same counts, over sheet tables rebuilt from the cells.
UPLOAD_MODEL_BUNDLE_SQL = _bound_sheet_sql() + MARKETING_MODEL_BUNDLE_SQL.replace("\nWITH\n", "\n,", 1)
