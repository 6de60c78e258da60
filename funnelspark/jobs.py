"""Jobs: each report of the marketing model as a function of (spark, tables_dir).

``tables_dir`` holds the five worksheet tables as Parquet (``web_traffic``,
``social_weekly``, ``email_sends``, ``crm_deals``, ``ad_spend``). Every job reads
them with their declared schemas, builds the lazy plan and returns the result
DataFrame without running an action on the result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelspark.operators import win_scores
from funnelspark.plans import bundle, uploads
from funnelspark.plans.model import MarketingModel
from funnelspark.session import checkpoint_dir, work_dir
from funnelspark.sources import cells
from funnelspark.sources.sheets import read_sheet_tables


def model(spark: SparkSession, tables_dir: str) -> MarketingModel:
    """The marketing model over the worksheet tables stored under ``tables_dir``."""
    return MarketingModel(read_sheet_tables(spark, tables_dir))


def clean_website_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks parsed, bounce rate coerced unscaled, conversion-rate points made fractions."""
    return model(spark, tables_dir).clean_website_traffic


def clean_social_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks parsed and engagement rates read from number cells or percent text."""
    return model(spark, tables_dir).clean_social_media


def clean_email_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send dates parsed, open rate and click rate read, revenue as double."""
    return model(spark, tables_dir).clean_email_campaigns


def clean_sales_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts, lenient dates, standard lead sources, ticket categories and stages."""
    return model(spark, tables_dir).clean_sales_deals


def clean_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month labels parsed per value; money measures as double, counts truncated."""
    return model(spark, tables_dir).clean_ad_spend


def rejected_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks with unreadable website, social or email dates, with a count and the smallest bad value per table."""
    return model(spark, tables_dir).rejected_workbooks


def workbook_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook of the sheet tables with its row counts per table, first and last load time, and validity."""
    return model(spark, tables_dir).workbook_inventory


def website_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, ticket inquiries and cvr = inquiries / sessions per workbook."""
    return model(spark, tables_dir).website_kpis


def social_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, engagements, link clicks and engagement_rate = engagements / impressions."""
    return model(spark, tables_dir).social_kpis


def email_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered, opens, clicks, inquiries, revenue; open rate and CTR over delivered."""
    return model(spark, tables_dir).email_kpis


def ad_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, clicks, conversions over all ad rows; blended cpc and cpa."""
    return model(spark, tables_dir).ad_kpis


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won, lost and closed deals, win rate over closed deals, won revenue."""
    return model(spark, tables_dir).sales_kpis


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen headline KPIs of each valid workbook as a long table in fixed order."""
    return model(spark, tables_dir).kpi_summary


def portfolio_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen KPIs over all valid workbooks at once, as if they were one workbook."""
    return model(spark, tables_dir).portfolio_kpi_summary


def ads_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and platform: totals, cpc, cpa and the cost-per-conversion rank."""
    return model(spark, tables_dir).ads_by_platform


def best_worst_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform and cpa of the first and the last rank of each workbook."""
    return model(spark, tables_dir).best_worst_platform


def platform_cpa_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest platform beside the best-ranked platform whose name contains ``name``."""
    return model(spark, tables_dir).platform_cpa_comparison


def spend_vs_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two long series per platform, spend and conversions, in ranking order."""
    return model(spark, tables_dir).spend_vs_conversions


def platform_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each platform's share of its workbook's platform spend."""
    return model(spark, tables_dir).platform_spend_share


def ads_monthly_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, clicks, conversions, cpc and cpa per workbook, calendar month and platform."""
    return model(spark, tables_dir).ads_monthly_by_platform


def ad_budget_vs_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned budget against actual spend per platform; utilisation = spend / budget."""
    return model(spark, tables_dir).ad_budget_vs_spend


def social_weekly_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per workbook, parsed week and exact platform text; no gap filling."""
    return model(spark, tables_dir).social_weekly_impressions


def social_platform_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, engagements, link clicks and weighted engagement rate per platform."""
    return model(spark, tables_dir).social_platform_kpis


def email_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends and results per campaign subject; a missing subject is one group."""
    return model(spark, tables_dir).email_by_campaign


def website_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Website rows of each workbook numbered in week order, null weeks last."""
    return model(spark, tables_dir).website_trend


def sales_by_lead_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, exact wins and losses, lead-to-won rate and won revenue per standard source, ranked by won revenue, then leads, then source name."""
    return model(spark, tables_dir).sales_by_lead_source


def top_lead_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` best-ranked lead sources of each workbook."""
    return model(spark, tables_dir).top_lead_sources


def overall_lead_to_won(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all deals of each workbook whose stage is exactly Closed Won."""
    return model(spark, tables_dir).overall_lead_to_won


def lead_to_won_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overall rate re-aggregated from per-source counts."""
    return model(spark, tables_dir).lead_to_won_rollup


def deals_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed deals with their outcome: won, lost or otherwise closed."""
    return model(spark, tables_dir).deals_by_outcome


def open_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals whose stage does not mention 'closed'; a missing stage is open."""
    return model(spark, tables_dir).open_deals


def sales_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals per canonical stage in funnel order; other stages and empty stages have no row."""
    return model(spark, tables_dir).sales_funnel


def funnel_by_lead_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel stage counts for each standard lead source."""
    return model(spark, tables_dir).funnel_by_lead_source


def won_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals won so far (broad test) per ticket category; categories without wins are absent."""
    return model(spark, tables_dir).won_by_category


def lead_source_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals, broad wins and won revenue per lead source and ticket category pair."""
    return model(spark, tables_dir).lead_source_by_category


def deals_due_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open deals with a known expected close at or before the cutoff; overdue ones count."""
    return model(spark, tables_dir).deals_due_by


def open_deals_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of deals due by the cutoff per ticket category."""
    return model(spark, tables_dir).open_deals_by_category


def expected_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals due by the cutoff times the workbook's win rate (not weighted, not rounded)."""
    return model(spark, tables_dir).expected_wins


def target_gap_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of reaching each target, and the further deals or the win rate that would close its gap."""
    return model(spark, tables_dir).target_gap_plan


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen KPIs of each workbook as they stood at every Monday since its first rows arrived."""
    return model(spark, tables_dir).kpi_history


def weekly_figure_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which share of a week's channel figures has arrived at each Monday after it."""
    return model(spark, tables_dir).weekly_figure_completeness


def lead_source_monthly_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won rate and won revenue per standard lead source and month of first contact."""
    return model(spark, tables_dir).lead_source_monthly_conversion


def forecast_vs_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins so far plus expected wins against each target, for every valid workbook."""
    return model(spark, tables_dir).forecast_vs_targets


def deals_due_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals due by the cutoff and their value per ticket category and close month."""
    return model(spark, tables_dir).deals_due_by_month


def weekly_channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per workbook and ISO week (Monday 00:00) across website, social and email."""
    return model(spark, tables_dir).weekly_channel_rollup


def monthly_channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per workbook and calendar month across website, social, email and paid ads."""
    return model(spark, tables_dir).monthly_channel_rollup


def inquiry_to_deal_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly website and email inquiries beside new CRM deals (by first contact) and their wins."""
    return model(spark, tables_dir).inquiry_to_deal_bridge


def weekly_channel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion, bounce, engagement, open and click rate of each workbook and week."""
    return model(spark, tables_dir).weekly_channel_rates


def weekly_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each week's channel measures lie from the workbook's mean, in standard deviations."""
    return model(spark, tables_dir).weekly_anomaly_scores


def weekly_funnel_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many deals of each first-contact week reached each funnel stage, and how many dropped off."""
    return model(spark, tables_dir).weekly_funnel_dropoff


def pipeline_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median days from first contact to expected close per stage and ticket category."""
    return model(spark, tables_dir).pipeline_velocity


def workbook_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid workbooks ranked by won revenue, then wins, then name."""
    return model(spark, tables_dir).workbook_revenue_ranking


def linkedin_paid_vs_organic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LinkedIn paid ads' cpa beside leads and won revenue from organic and paid LinkedIn sources."""
    return model(spark, tables_dir).linkedin_paid_vs_organic


def lead_source_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned lead source, its standard source and its number of deal rows."""
    return model(spark, tables_dir).lead_source_mapping


def stage_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned deal stage, its canonical funnel stage and its number of deal rows."""
    return model(spark, tables_dir).stage_mapping


def ticket_category_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket type as given (NULL is one group), its category and its number of deal rows."""
    return model(spark, tables_dir).ticket_category_mapping


def unparsed_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned column: present raw values, and how many of them cleaning turned into NULL."""
    return model(spark, tables_dir).unparsed_value_report


def repeated_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and workbook: groups of rows equal in all columns but ids and load times."""
    return model(spark, tables_dir).repeated_row_report


def kpi_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight display tiles per workbook from its KPI figures."""
    return model(spark, tables_dir).kpi_tiles


def ceo_memo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short memo per workbook: one line per channel, the CPA comparison, next actions."""
    return model(spark, tables_dir).ceo_memo


def insights_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insights report per workbook as lines by section."""
    return model(spark, tables_dir).insights_report


# -- raw uploads in cell form --------------------------------------------------


def sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet of every upload in ``workbook_cells``, in workbook order."""
    return cells.sheet_catalog(cells.read_cells(spark, tables_dir))


def workbook_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads in ``workbook_cells`` that miss a required sheet or header."""
    return cells.workbook_validation(cells.read_cells(spark, tables_dir))


def bind_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per data row of the required sheets of each complete upload."""
    raw = cells.read_cells(spark, tables_dir)
    return cells.bind_workbook_rows(raw, cells.workbook_validation(raw))


# -- whole jobs that write the model -------------------------------------------


def marketing_model_bundle(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean, compute and write the eight model tables; return table names and row counts.

    Output goes to ``output_dir``, by default a folder under the shared
    checkpoint folder; each run adds a new run folder and manifest.
    """
    target = output_dir or work_dir(spark, "marketing_model_bundle")
    return bundle.write_model_bundle(model(spark, tables_dir), target)


def upload_model_bundle(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job for raw uploads: validate, bind, clean, compute and write the eight tables."""
    raw = cells.read_cells(spark, tables_dir)
    records = cells.bind_workbook_rows(raw, cells.workbook_validation(raw))
    sheets = cells.bound_sheet_tables(records, raw)
    target = output_dir or work_dir(spark, "upload_model_bundle")
    return bundle.write_model_bundle(MarketingModel(sheets), target)


def model_from_upload_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """From the files of ``upload_files`` to the eight model tables; every file's status and headline figures."""
    files = spark.read.parquet(f"{tables_dir}/upload_files.parquet")
    return uploads.model_from_files(files, output_dir or work_dir(spark, "model_from_upload_files"))


def monday_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The Monday refresh: write the model tables, the insights report and the memo; figures of last week and month to date."""
    source = model(spark, tables_dir)
    target = output_dir or work_dir(spark, "monday_report")
    bundle.write_model_bundle(source, target, reports={"insights_report": source.insights_report, "ceo_memo": source.ceo_memo})
    return source.monday_report


def deal_win_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How likely each deal is to be won; writes the scores, the expected wins by the event date and the model's quality."""
    source = model(spark, tables_dir)
    deals = win_scores.with_features(source.clean_sales_deals)
    checkpoint_dir(spark)
    counts = win_scores.closed_counts(deals).checkpoint()
    learned = win_scores.learn(counts)
    target = output_dir or work_dir(spark, "deal_win_scores")
    bundle.write_tables(spark, {"scored_deals": win_scores.scored(deals, learned)}, target + "/scores")
    scores = bundle.read_model_bundle(spark, target + "/scores")["scored_deals"]
    bundle.write_tables(spark, {"expected_wins": win_scores.expected_wins(scores, source.cutoff),
                                "model_quality": win_scores.model_quality(counts, learned)}, target)
    return scores.select("row_id", "workbook", "won", "win_probability")
