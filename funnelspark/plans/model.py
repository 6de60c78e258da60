"""The marketing model: cleaned tables and every derived report, built lazily.

``MarketingModel`` wires the operators together over one set of worksheet
tables. Nothing runs until a frame is used, except the size check of the
rejected-workbook list, which decides whether it is broadcast.

Where rejection is applied matters at scale:

* row-level outputs (clean tables, deal lists) drop rejected workbooks with an
  anti-join against the measured rejected list (broadcast when small);
* grouped outputs aggregate all rows first and drop rejected workbooks from the
  much smaller aggregate with a plain anti-join in the same plan, or join the
  aggregate to the valid-workbook list.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.operators import (
    ads, channels, cleaning, forecast, history, kpis, quality, reports, rollups, sales, validity, weekly,
)
from funnelspark.operators.joins import BROADCAST_ROW_LIMIT, MeasuredSide
from funnelspark.sources.sheets import SheetTables


class MarketingModel:
    """All reports of the marketing model over one set of worksheet tables."""

    def __init__(self, sheets: SheetTables, cutoff: dt.datetime = forecast.EVENT_DATE,
                 targets: tuple[tuple[str, int], ...] = forecast.TARGETS,
                 platform_name: str = "LinkedIn", broadcast_rows: int = BROADCAST_ROW_LIMIT,
                 as_of: dt.datetime = weekly.REPORT_DATE):
        self.sheets = sheets
        self.cutoff = cutoff
        self.as_of = as_of
        self.targets = targets
        self.platform_name = platform_name
        self.broadcast_rows = broadcast_rows

    # -- workbook validity ---------------------------------------------------

    @cached_property
    def rejected_workbooks(self) -> DataFrame:
        return validity.rejected_workbooks(self.sheets)

    @cached_property
    def _rejected_keys(self) -> DataFrame:
        return self.rejected_workbooks.select("workbook").distinct()

    @cached_property
    def _rejected(self) -> MeasuredSide:
        return MeasuredSide(self._rejected_keys, self.broadcast_rows)

    def drop_rejected_rows(self, df: DataFrame) -> DataFrame:
        """Leave out every row of a rejected workbook from a row-level table.

        The rejected list is measured first and broadcast when small, so the
        rows are filtered where they are read and never shuffled for it.
        """
        return self._rejected.anti_join(df, "workbook")

    def drop_rejected(self, df: DataFrame) -> DataFrame:
        """Leave out rejected workbooks from an aggregate (bounded by workbooks x keys).

        A plain anti-join inside the same plan: the aggregate is small at any
        input size, so no separate measuring job is needed.
        """
        return df.join(self._rejected_keys, "workbook", "left_anti")

    @cached_property
    def valid_workbooks(self) -> DataFrame:
        return self.drop_rejected(validity.all_workbooks(self.sheets))

    @cached_property
    def workbook_inventory(self) -> DataFrame:
        return validity.workbook_inventory(self.sheets, self.rejected_workbooks)

    # -- cleaned rows of every workbook (for aggregation before filtering) -----

    @cached_property
    def web_rows(self) -> DataFrame:
        return cleaning.clean_website_traffic(self.sheets.web_traffic)

    @cached_property
    def social_rows(self) -> DataFrame:
        return cleaning.clean_social_media(self.sheets.social_weekly)

    @cached_property
    def email_rows(self) -> DataFrame:
        return cleaning.clean_email_campaigns(self.sheets.email_sends)

    @cached_property
    def deal_rows(self) -> DataFrame:
        return cleaning.clean_sales_deals(self.sheets.crm_deals)

    @cached_property
    def ad_rows(self) -> DataFrame:
        return cleaning.clean_ad_spend(self.sheets.ad_spend)

    # -- clean tables of valid workbooks -------------------------------------

    @cached_property
    def clean_website_traffic(self) -> DataFrame:
        return self.drop_rejected_rows(self.web_rows)

    @cached_property
    def clean_social_media(self) -> DataFrame:
        return self.drop_rejected_rows(self.social_rows)

    @cached_property
    def clean_email_campaigns(self) -> DataFrame:
        return self.drop_rejected_rows(self.email_rows)

    @cached_property
    def clean_sales_deals(self) -> DataFrame:
        return self.drop_rejected_rows(self.deal_rows)

    @cached_property
    def clean_ad_spend(self) -> DataFrame:
        return self.drop_rejected_rows(self.ad_rows)

    # -- KPIs ----------------------------------------------------------------

    @cached_property
    def website_kpis(self) -> DataFrame:
        return kpis.website_kpis(self.web_rows, self.valid_workbooks)

    @cached_property
    def social_kpis(self) -> DataFrame:
        return kpis.social_kpis(self.social_rows, self.valid_workbooks)

    @cached_property
    def email_kpis(self) -> DataFrame:
        return kpis.email_kpis(self.email_rows, self.valid_workbooks)

    @cached_property
    def ad_kpis(self) -> DataFrame:
        return kpis.ad_kpis(self.ad_rows, self.valid_workbooks)

    @cached_property
    def sales_kpis(self) -> DataFrame:
        return kpis.sales_kpis(self.deal_rows, self.valid_workbooks)

    @cached_property
    def _rows_with_raw_dates(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Clean website, social and email rows beside their raw strict dates."""
        def keep_raw(raw: DataFrame, column: str) -> DataFrame:
            return raw.withColumn(kpis.RAW_DATE, F.col(column))

        keep = (kpis.RAW_DATE,)
        return (cleaning.clean_website_traffic(keep_raw(self.sheets.web_traffic, "week_starting"), keep=keep),
                cleaning.clean_social_media(keep_raw(self.sheets.social_weekly, "week_starting"), keep=keep),
                cleaning.clean_email_campaigns(keep_raw(self.sheets.email_sends, "send_date"), keep=keep))

    @cached_property
    def channel_measures(self) -> DataFrame:
        """Every row of the five tables as channel measures, with the strict-date check.

        The raw strict dates travel beside the cleaned rows, so the rejection test
        is one more summed measure: one scan per table and one aggregation give
        both the figures and the validity of each workbook.
        """
        return kpis.channel_measures(*self._rows_with_raw_dates, self.ad_rows, self.deal_rows)

    @cached_property
    def kpi_history(self) -> DataFrame:
        return history.kpi_history(kpis.channel_measures(
            *self._rows_with_raw_dates, self.ad_rows, self.deal_rows, keys=("workbook", "loaded_at")))

    @cached_property
    def kpi_figures(self) -> DataFrame:
        # The channel union holds every row of every table, so its totals list
        # every workbook; those without an unreadable strict date are the valid ones.
        return kpis.figures_from_totals(kpis.valid_totals(kpis.measure_totals(self.channel_measures)))

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return kpis.unpivot_kpis(self.kpi_figures)

    @cached_property
    def portfolio_kpi_summary(self) -> DataFrame:
        return kpis.portfolio_from_figures(self.kpi_figures)

    # -- paid ads ------------------------------------------------------------

    @cached_property
    def ads_by_platform(self) -> DataFrame:
        return self.drop_rejected(ads.ads_by_platform(self.ad_rows))

    @cached_property
    def best_worst_platform(self) -> DataFrame:
        return ads.best_worst_platform(self.ads_by_platform)

    @cached_property
    def platform_cpa_comparison(self) -> DataFrame:
        return ads.platform_cpa_comparison(self.ads_by_platform, self.platform_name)

    @cached_property
    def spend_vs_conversions(self) -> DataFrame:
        return ads.spend_vs_conversions(self.ads_by_platform)

    @cached_property
    def platform_spend_share(self) -> DataFrame:
        return ads.platform_spend_share(self.ads_by_platform)

    @cached_property
    def ads_monthly_by_platform(self) -> DataFrame:
        return self.drop_rejected(ads.ads_monthly_by_platform(self.ad_rows))

    @cached_property
    def ad_budget_vs_spend(self) -> DataFrame:
        return self.drop_rejected(ads.ad_budget_vs_spend(self.ad_rows))

    # -- website, social, email ---------------------------------------------

    @cached_property
    def social_weekly_impressions(self) -> DataFrame:
        return self.drop_rejected(channels.social_weekly_impressions(self.social_rows))

    @cached_property
    def social_platform_kpis(self) -> DataFrame:
        return self.drop_rejected(channels.social_platform_kpis(self.social_rows))

    @cached_property
    def email_by_campaign(self) -> DataFrame:
        return self.drop_rejected(channels.email_by_campaign(self.email_rows))

    @cached_property
    def website_trend(self) -> DataFrame:
        return channels.website_trend(self.clean_website_traffic)

    # -- sales -----------------------------------------------------------------

    @cached_property
    def sales_by_lead_source(self) -> DataFrame:
        return self.drop_rejected(sales.sales_by_lead_source(self.deal_rows))

    @cached_property
    def lead_source_monthly_conversion(self) -> DataFrame:
        return self.drop_rejected(sales.lead_source_monthly_conversion(self.deal_rows))

    @cached_property
    def top_lead_sources(self) -> DataFrame:
        return sales.top_lead_sources(self.sales_by_lead_source)

    @cached_property
    def overall_lead_to_won(self) -> DataFrame:
        return self.drop_rejected(sales.overall_lead_to_won(self.deal_rows))

    @cached_property
    def lead_to_won_rollup(self) -> DataFrame:
        return sales.lead_to_won_rollup(self.sales_by_lead_source)

    @cached_property
    def deals_by_outcome(self) -> DataFrame:
        return sales.deals_by_outcome(self.clean_sales_deals)

    @cached_property
    def open_deals(self) -> DataFrame:
        return sales.open_deals(self.clean_sales_deals)

    @cached_property
    def sales_funnel(self) -> DataFrame:
        return self.drop_rejected(sales.sales_funnel(self.deal_rows))

    @cached_property
    def funnel_by_lead_source(self) -> DataFrame:
        return self.drop_rejected(sales.funnel_by_lead_source(self.deal_rows))

    @cached_property
    def won_by_category(self) -> DataFrame:
        return self.drop_rejected(sales.won_by_category(self.deal_rows))

    @cached_property
    def lead_source_by_category(self) -> DataFrame:
        return self.drop_rejected(sales.lead_source_by_category(self.deal_rows))

    # -- forecast ------------------------------------------------------------

    @cached_property
    def deals_due_by(self) -> DataFrame:
        return forecast.deals_due_by(self.clean_sales_deals, self.cutoff)

    @cached_property
    def open_deals_by_category(self) -> DataFrame:
        return self.drop_rejected(forecast.open_deals_by_category(self.deal_rows, self.cutoff))

    @cached_property
    def _checked_deal_counts(self) -> DataFrame:
        """Counts of deals with the strict-date check in the same aggregate: one scan per table."""
        return forecast.deal_counts(self.deal_rows, self.cutoff, validity.date_checks(self.sheets))

    @cached_property
    def expected_wins(self) -> DataFrame:
        return forecast.expected_wins_from_counts(self._checked_deal_counts)

    @cached_property
    def forecast_vs_targets(self) -> DataFrame:
        return forecast.forecast_from_counts(self._checked_deal_counts, self.targets)

    @cached_property
    def target_gap_plan(self) -> DataFrame:
        return forecast.target_gap_plan(self._checked_deal_counts, self.targets)

    @cached_property
    def deals_due_by_month(self) -> DataFrame:
        return self.drop_rejected(forecast.deals_due_by_month(self.deal_rows, self.cutoff))

    # -- rollups and comparisons ---------------------------------------------

    @cached_property
    def weekly_channel_rollup(self) -> DataFrame:
        return self.drop_rejected(
            rollups.weekly_channel_rollup(self.web_rows, self.social_rows, self.email_rows))

    @cached_property
    def monthly_channel_rollup(self) -> DataFrame:
        return self.drop_rejected(rollups.monthly_channel_rollup(
            self.web_rows, self.social_rows, self.email_rows, self.ad_rows))

    @cached_property
    def inquiry_to_deal_bridge(self) -> DataFrame:
        return self.drop_rejected(
            rollups.inquiry_to_deal_bridge(self.web_rows, self.email_rows, self.deal_rows))

    # -- weekly report -----------------------------------------------------------

    @cached_property
    def weekly_channel_rates(self) -> DataFrame:
        return self.drop_rejected(weekly.weekly_channel_rates(
            weekly.dated_measures(self.web_rows, self.social_rows, self.email_rows)))

    @cached_property
    def weekly_figure_completeness(self) -> DataFrame:
        return self.drop_rejected(history.weekly_figure_completeness(
            rollups.weekly_measures(self.web_rows, self.social_rows, self.email_rows, keep=("loaded_at",))))

    @cached_property
    def weekly_anomaly_scores(self) -> DataFrame:
        return weekly.weekly_anomaly_scores(self.weekly_channel_rollup)

    @cached_property
    def weekly_funnel_dropoff(self) -> DataFrame:
        return self.drop_rejected(weekly.weekly_funnel_dropoff(self.deal_rows))

    @cached_property
    def monday_report(self) -> DataFrame:
        return weekly.monday_report(weekly.dated_measures(
            *self._rows_with_raw_dates, self.ad_rows, self.deal_rows, self.cutoff), self.as_of)

    @cached_property
    def pipeline_velocity(self) -> DataFrame:
        return self.drop_rejected(sales.pipeline_velocity(self.deal_rows))

    @cached_property
    def workbook_revenue_ranking(self) -> DataFrame:
        return rollups.workbook_revenue_ranking(self.sales_kpis)

    @cached_property
    def linkedin_paid_vs_organic(self) -> DataFrame:
        return rollups.linkedin_paid_vs_organic(self.valid_workbooks, self.platform_cpa_comparison,
                                                self.sales_by_lead_source)

    # -- data quality (all workbooks) ------------------------------------------

    @cached_property
    def lead_source_mapping(self) -> DataFrame:
        return quality.lead_source_mapping(self.sheets.crm_deals)

    @cached_property
    def stage_mapping(self) -> DataFrame:
        return quality.stage_mapping(self.sheets.crm_deals)

    @cached_property
    def ticket_category_mapping(self) -> DataFrame:
        return quality.ticket_category_mapping(self.sheets.crm_deals)

    @cached_property
    def unparsed_value_report(self) -> DataFrame:
        return quality.unparsed_value_report(self.sheets)

    @cached_property
    def repeated_row_report(self) -> DataFrame:
        return quality.repeated_row_report(self.sheets)

    # -- display text ----------------------------------------------------------

    @cached_property
    def kpi_tiles(self) -> DataFrame:
        return reports.kpi_tiles(self.kpi_figures)

    @cached_property
    def ceo_memo(self) -> DataFrame:
        # The figures list the valid workbooks, so what is joined to them needs no check of its own.
        comparison = ads.platform_cpa_comparison(ads.ads_by_platform(self.ad_rows), self.platform_name)
        return reports.ceo_memo(self.kpi_figures, comparison)

    @cached_property
    def insights_report(self) -> DataFrame:
        outlook = forecast.outlook(forecast.deal_counts(self.deal_rows, self.cutoff), self.targets)
        return reports.insights_report(self.kpi_figures, ads.best_worst_platform(ads.ads_by_platform(self.ad_rows)),
                                       outlook, self.targets)
