"""Keep the marketing reports current while worksheet rows keep arriving.

Rows of the five worksheet tables land as Parquet files under
``<landing>/<table>/`` (any number of files per arrival, in arrival order).
Each ``run_*`` function starts Structured Streaming queries over the landed
files, lets them process everything that has arrived, and returns the current
report; a later call with the same ``state_dir`` resumes from the checkpoints
and only reads new files. Aggregation state has no watermark: a row may arrive
any number of days after its own date and still updates its workbook, week
or platform. A workbook leaves a report as soon as one unreadable strict date
of it has arrived.

What each report keeps in state is small and keyed (per workbook, platform,
source, stage, week or category), so state grows with the number of keys,
not with the number of rows.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.functions.parsing import parse_date, timestamp_literal
from funnelspark.functions.text import is_closed, is_won
from funnelspark.operators import ads, channels, cleaning, forecast, kpis, sales, validity
from funnelspark.operators.joins import MeasuredSide
from funnelspark.plans import bundle
from funnelspark.sources.sheets import SHEET_SCHEMAS, SheetTables
from funnelspark.streaming.buckets import BUCKET, BucketTable, MergedTable
from funnelspark.streaming.state import FirstSeenLog, KeyedLog, await_all, start


def sheet_streams(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> SheetTables:
    """The five worksheet tables as file streams, at most ``files_per_trigger`` files per micro-batch if given."""
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return SheetTables(**{
        name: spark.readStream.schema(schema).options(**limit)
        .parquet(os.path.join(landing_dir, name, "*"))
        for name, schema in SHEET_SCHEMAS.items()
    })


class _Report:
    """Paths and queries of one streaming report under ``state_dir/<name>``."""

    def __init__(self, spark: SparkSession, state_dir: str, name: str):
        self.spark = spark
        self.root = os.path.join(state_dir, name)

    def log(self, part: str, keys: list[str], kind=KeyedLog):
        return kind(os.path.join(self.root, "logs", part), keys)

    def checkpoint(self, part: str) -> str:
        return os.path.join(self.root, "checkpoints", part)

    def run(self, outputs: dict[str, tuple[DataFrame, KeyedLog | FirstSeenLog, str]]) -> None:
        """Process everything that has arrived, then compact the keyed logs."""
        queries = [start(df, log, self.checkpoint(part), output_mode=mode)
                   for part, (df, log, mode) in outputs.items()]
        await_all(queries)
        for _, log, _ in outputs.values():
            if isinstance(log, KeyedLog):
                log.compact(self.spark)

    def rejections(self) -> KeyedLog:
        return self.log("rejections", ["workbook", "table_name"])

    def rejection_output(self, streams: SheetTables):
        counts = validity.bad_date_rows(streams).groupBy("workbook", "table_name").agg(
            F.count(F.lit(1)).alias("bad_values"), F.min("raw_value").alias("example"),
            F.min("loaded_at").alias("first_bad_loaded_at"))
        return counts, self.rejections(), "update"

    def drop_rejected(self, df: DataFrame) -> DataFrame:
        """Leave rejected workbooks out of an aggregated view (bounded by workbooks x keys)."""
        rejected = self.rejections().current(self.spark).select("workbook").distinct()
        return df.join(rejected, "workbook", "left_anti")


def run_kpi_summary(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The nineteen KPIs of every valid workbook, kept current as rows of all five tables arrive."""
    report = _Report(spark, state_dir, "kpi_summary")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    measures = kpis.channel_measures(
        cleaning.clean_website_traffic(streams.web_traffic), cleaning.clean_social_media(streams.social_weekly),
        cleaning.clean_email_campaigns(streams.email_sends), cleaning.clean_ad_spend(streams.ad_spend),
        cleaning.clean_sales_deals(streams.crm_deals))
    report.run({
        "totals": (kpis.measure_totals(measures), report.log("totals", ["workbook"]), "update"),
        "rejections": report.rejection_output(streams),
    })
    return kpi_summary_view(spark, state_dir)


def kpi_summary_view(spark: SparkSession, state_dir: str) -> DataFrame:
    report = _Report(spark, state_dir, "kpi_summary")
    totals = report.drop_rejected(report.log("totals", ["workbook"]).current(spark))
    return kpis.unpivot_kpis(kpis.figures_from_totals(totals))


def run_ads_by_platform(spark: SparkSession, landing_dir: str, state_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The per-platform cost-per-conversion ranking, re-ranked whenever a workbook's figures change."""
    report = _Report(spark, state_dir, "ads_by_platform")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    totals = ads.platform_totals(cleaning.clean_ad_spend(streams.ad_spend)).drop("cpc", "cpa")
    report.run({
        "totals": (totals, report.log("totals", ["workbook", "platform"]), "update"),
        "rejections": report.rejection_output(streams),
    })
    return ads_by_platform_view(spark, state_dir)


def ads_by_platform_view(spark: SparkSession, state_dir: str) -> DataFrame:
    report = _Report(spark, state_dir, "ads_by_platform")
    totals = report.drop_rejected(report.log("totals", ["workbook", "platform"]).current(spark))
    return ads.rank_platforms(totals)


def run_sales_by_lead_source(spark: SparkSession, landing_dir: str, state_dir: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Lead-source conversion and won revenue, ranked, as CRM rows arrive (repeats count again)."""
    report = _Report(spark, state_dir, "sales_by_lead_source")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    totals = sales.lead_source_totals(cleaning.clean_sales_deals(streams.crm_deals))
    report.run({
        "totals": (totals, report.log("totals", ["workbook", "lead_source_std"]), "update"),
        "rejections": report.rejection_output(streams),
    })
    return sales_by_lead_source_view(spark, state_dir)


def sales_by_lead_source_view(spark: SparkSession, state_dir: str) -> DataFrame:
    report = _Report(spark, state_dir, "sales_by_lead_source")
    totals = report.drop_rejected(report.log("totals", ["workbook", "lead_source_std"]).current(spark))
    return sales.rank_lead_sources(totals)


_WEEK_KEYS = ["workbook", "week_starting", "platform"]


def run_weekly_impressions(spark: SparkSession, landing_dir: str, state_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Weekly social impressions per platform; late rows update their own (earlier) week."""
    report = _Report(spark, state_dir, "weekly_impressions")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    weekly = channels.social_weekly_impressions(cleaning.clean_social_media(streams.social_weekly))
    report.run({
        "weekly": (weekly, report.log("weekly", _WEEK_KEYS), "update"),
        "rejections": report.rejection_output(streams),
    })
    return weekly_impressions_view(spark, state_dir)


def weekly_impressions_view(spark: SparkSession, state_dir: str) -> DataFrame:
    report = _Report(spark, state_dir, "weekly_impressions")
    weekly = report.drop_rejected(report.log("weekly", _WEEK_KEYS).current(spark))
    return weekly.select("workbook", "week_starting", "platform", "impressions")


def run_sales_funnel(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Funnel stage counts per workbook as CRM rows arrive."""
    report = _Report(spark, state_dir, "sales_funnel")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    funnel = sales.sales_funnel(cleaning.clean_sales_deals(streams.crm_deals))
    report.run({
        "funnel": (funnel, report.log("funnel", ["workbook", "stage"]), "update"),
        "rejections": report.rejection_output(streams),
    })
    return sales_funnel_view(spark, state_dir)


def sales_funnel_view(spark: SparkSession, state_dir: str) -> DataFrame:
    report = _Report(spark, state_dir, "sales_funnel")
    funnel = report.drop_rejected(report.log("funnel", ["workbook", "stage"]).current(spark))
    return funnel.select("workbook", "stage", "position", "deals")


def run_forecast_vs_targets(spark: SparkSession, landing_dir: str, state_dir: str,
                            cutoff: dt.datetime = forecast.EVENT_DATE,
                            targets: tuple[tuple[str, int], ...] = forecast.TARGETS,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Wins so far plus expected wins against targets, recomputed as CRM rows arrive.

    Every valid workbook gets its target rows, so the workbook list is kept
    from all five tables; deal outcomes and due deals are kept per category.
    """
    report = _Report(spark, state_dir, "forecast_vs_targets")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    deals = cleaning.clean_sales_deals(streams.crm_deals)
    stage = F.col("deal_stage")

    def flags(df: DataFrame, won=None, closed=None) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        return df.select("workbook", (won if won is not None else zero).cast("bigint").alias("won"),
                         (closed if closed is not None else zero).cast("bigint").alias("closed"))

    parts = [flags(streams.web_traffic), flags(streams.social_weekly), flags(streams.email_sends),
             flags(streams.ad_spend),
             flags(deals, F.when(is_won(stage), 1).otherwise(0), F.when(is_closed(stage), 1).otherwise(0))]
    outcomes = reduce(DataFrame.union, parts).groupBy("workbook").agg(
        F.sum("won").alias("won"), F.sum("closed").alias("closed"))
    due = (~is_closed(stage) & F.col("expected_close_date").isNotNull()
           & (F.col("expected_close_date") <= timestamp_literal(cutoff)))
    categories = deals.groupBy("workbook", "ticket_category").agg(
        F.count_if(is_won(stage)).alias("won"), F.count_if(due).alias("due"))
    report.run({
        "outcomes": (outcomes, report.log("outcomes", ["workbook"]), "update"),
        "categories": (categories, report.log("categories", ["workbook", "ticket_category"]), "update"),
        "rejections": report.rejection_output(streams),
    })
    return forecast_vs_targets_view(spark, state_dir, targets)


def forecast_vs_targets_view(spark: SparkSession, state_dir: str,
                             targets: tuple[tuple[str, int], ...] = forecast.TARGETS) -> DataFrame:
    report = _Report(spark, state_dir, "forecast_vs_targets")
    outcomes = report.drop_rejected(report.log("outcomes", ["workbook"]).current(spark))
    categories = report.drop_rejected(report.log("categories", ["workbook", "ticket_category"]).current(spark))
    rates = outcomes.select("workbook", kpis.win_rate().alias("win_rate"))
    won = categories.where(F.col("won") > 0).select("workbook", "ticket_category", "won")
    due = categories.where(F.col("due") > 0).select("workbook", "ticket_category", F.col("due").alias("deals"))
    expected = forecast.expected_wins(due, rates)
    return forecast.forecast_vs_targets(outcomes.select("workbook"), won, expected, targets)


def run_rejection_alerts(spark: SparkSession, landing_dir: str, state_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """One alert per workbook and table, raised when its first unreadable strict date arrives."""
    report = _Report(spark, state_dir, "rejection_alerts")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    firsts = validity.bad_date_rows(streams).groupBy("workbook", "table_name").agg(
        F.min("loaded_at").alias("first_bad_loaded_at"))
    alerts = report.log("alerts", ["workbook", "table_name"], kind=FirstSeenLog)
    report.run({"alerts": (firsts, alerts, "update")})
    return rejection_alerts_view(spark, state_dir)


def rejection_alerts_view(spark: SparkSession, state_dir: str) -> DataFrame:
    report = _Report(spark, state_dir, "rejection_alerts")
    return report.log("alerts", ["workbook", "table_name"], kind=FirstSeenLog).current(spark)


_STRICT_DATES = dict(validity.STRICT_DATE_COLUMNS)
_CLEANERS = {
    "web_traffic": ("clean_website_traffic", cleaning.clean_website_traffic),
    "social_weekly": ("clean_social_media", cleaning.clean_social_media),
    "email_sends": ("clean_email_campaigns", cleaning.clean_email_campaigns),
    "crm_deals": ("clean_sales_deals", cleaning.clean_sales_deals),
    "ad_spend": ("clean_ad_spend", cleaning.clean_ad_spend),
}
UNREADABLE = "__unreadable_strict_date"


# Workbooks are dealt to this many buckets; an arrival rewrites the buckets of its workbooks.
WORKBOOK_BUCKETS = 64
# A bucket of deals has the rows of so many consecutive ids. Ids rise with the rows' own dates, so an arrival touches few buckets.
DEAL_IDS = 1_000_000


def _workbook_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("workbook"), F.lit(buckets))


def run_bundle_refresh(spark: SparkSession, landing_dir: str, state_dir: str, output_dir: str,
                       files_per_trigger: int | None = None, buckets: int = WORKBOOK_BUCKETS) -> DataFrame:
    """Ingest arriving rows exactly once, then bring the eight model tables up to date.

    Each table's cleaned rows go to a Parquet file sink, whose commit log makes
    every arrival count once however often the job stops and restarts. The
    model tables are rewritten only for buckets of workbooks with new rows, with rejected workbooks
    left out; they equal the batch bundle over all rows that have arrived. ``buckets`` must stay
    the same for one ``state_dir``.
    """
    root = os.path.join(state_dir, "bundle_refresh")
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    queries = []
    for table, (_, clean) in _CLEANERS.items():
        raw = getattr(streams, table)
        column = _STRICT_DATES.get(table)
        flag = (F.col(column).isNotNull() & parse_date(column).isNull()) if column else F.lit(False)
        rows = clean(raw.withColumn(UNREADABLE, flag), keep=(UNREADABLE,)).withColumn(BUCKET, _workbook_bucket(buckets))
        queries.append(
            rows.writeStream.format("parquet").partitionBy(BUCKET).option("checkpointLocation", os.path.join(root, "checkpoints", table))
            .trigger(availableNow=True).start(os.path.join(root, "rows", table)))
    await_all(queries)
    return publish_bundle(spark, state_dir, output_dir, buckets)


def _clean_schema(spark: SparkSession, table: str) -> T.StructType:
    return _CLEANERS[table][1](spark.createDataFrame([], SHEET_SCHEMAS[table])).schema


def _stored_rows(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The cleaned rows that have arrived, each with its bucket and whether its strict date is unreadable."""
    schema = T.StructType([*_clean_schema(spark, table).fields, T.StructField(UNREADABLE, T.BooleanType()),
                           T.StructField(BUCKET, T.LongType())])
    try:
        return spark.read.schema(schema).parquet(os.path.join(state_dir, "bundle_refresh", "rows", table))
    except AnalysisException:  # this sheet has had no row yet
        return spark.createDataFrame([], schema)


def _model_tables(spark: SparkSession, output_dir: str, buckets: int) -> dict[str, BucketTable]:
    clean = {name: spark.createDataFrame([], _clean_schema(spark, table)) for table, (name, _) in _CLEANERS.items()}
    return {name: BucketTable(os.path.join(output_dir, name), df.schema, _workbook_bucket(buckets))
            for name, df in (clean | bundle.aggregate_tables(clean)).items()}


def refreshed_tables(spark: SparkSession, output_dir: str, buckets: int = WORKBOOK_BUCKETS) -> dict[str, DataFrame]:
    """The eight model tables as the last refresh left them."""
    return {name: table.read(spark) for name, table in _model_tables(spark, output_dir, buckets).items()}


def publish_bundle(spark: SparkSession, state_dir: str, output_dir: str, buckets: int = WORKBOOK_BUCKETS) -> DataFrame:
    """Rewrite the model tables for the buckets with new rows; return table names and counts.

    A bucket has new rows if it holds another number of them than when it was last published. That number is
    noted last, so after a stop in between the same buckets are written again.
    """
    stored = {name: _stored_rows(spark, state_dir, table) for table, (name, _) in _CLEANERS.items()}
    sizes = reduce(DataFrame.union, [df.select(BUCKET) for df in stored.values()]).groupBy(F.col(BUCKET).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"))
    now = {r.bucket: r.rows for r in sizes.collect()}  # a row for each bucket
    noted = os.path.join(state_dir, "bundle_refresh", "published")
    try:  # rows never leave a bucket, so its largest number is the last one
        before = {r.bucket: r.rows for r in spark.read.schema("bucket bigint, rows bigint").parquet(noted).groupBy("bucket").agg(
            F.max("rows").alias("rows")).collect()}
    except AnalysisException:  # nothing has been published yet
        before = {}
    touched = {b for b, rows in now.items() if rows != before.get(b)}

    tables = _model_tables(spark, output_dir, buckets)
    if touched:
        changed = {name: df.where(F.col(BUCKET).isin(*touched)) for name, df in stored.items()}
        bad = reduce(DataFrame.union, [df.where(F.col(UNREADABLE)).select("workbook") for df in changed.values()])
        rejected = MeasuredSide(bad.distinct())

        def replace(rows: dict[str, DataFrame]) -> None:
            """Tables don't wait for each other: most of these jobs are small."""
            with ThreadPoolExecutor(len(rows)) as pool:
                list(pool.map(lambda name: tables[name].replace(rows[name], touched), rows))

        replace({name: rejected.anti_join(df, "workbook") for name, df in changed.items()})
        replace(bundle.aggregate_tables({name: tables[name].read(spark, touched) for name in changed}))
        spark.createDataFrame([(b, now[b]) for b in sorted(touched)], "bucket bigint, rows bigint").coalesce(1).write.mode(
            "append").parquet(noted)
    return spark.createDataFrame([(name, table.count(spark)) for name, table in tables.items()], "table_name string, rows bigint")


def _deal_table(spark: SparkSession, state_dir: str) -> MergedTable:
    bucket = F.floor(F.col("row_id") / DEAL_IDS)
    return MergedTable(os.path.join(state_dir, "deal_upsert", "deals"), _clean_schema(spark, "crm_deals"), bucket, "row_id")


def run_deal_upsert(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving CRM rows into a clean deals table keyed by row id; re-sent rows replace, never double.

    An arrival rewrites only the buckets of its row ids. Rejection does not apply: every workbook's deals are kept.
    """
    streams = sheet_streams(spark, landing_dir, files_per_trigger)
    deals = cleaning.clean_sales_deals(streams.crm_deals)
    await_all([start(deals, _deal_table(spark, state_dir), os.path.join(state_dir, "deal_upsert", "checkpoints"), output_mode="append")])
    return deal_upsert_view(spark, state_dir)


def deal_upsert_view(spark: SparkSession, state_dir: str) -> DataFrame:
    return _deal_table(spark, state_dir).read(spark)
