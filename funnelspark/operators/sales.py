"""Sales pipeline: lead-source conversion, outcomes, funnel counts and category views.

Two tests of a win exist on purpose. Lead-source statistics and the overall
lead-to-won rate count a deal as won only when its cleaned stage is exactly
``Closed Won``; KPI totals, category counts and outcomes use the broad,
case-insensitive substring test. Exact repeats of a deal row count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import safe_div, with_prelude
from funnelspark.functions.parsing import exact_sum, period_start, ratio, sum0
from funnelspark.functions.text import (
    FUNNEL_STAGES, is_closed, is_exact_lost, is_exact_won, is_lost, is_won,
)
from funnelspark.operators.ranking import rank_within


def lead_source_totals(deals: DataFrame, keys: tuple[str, ...] = ("workbook", "lead_source_std")) -> DataFrame:
    """Leads, exact wins and losses and exact-won revenue per key, a workbook's standard source if none is given."""
    stage = F.col("deal_stage")
    return (
        deals.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("leads"),
             F.count_if(is_exact_won(stage)).alias("closed_won"),
             F.count_if(is_exact_lost(stage)).alias("closed_lost"),
             exact_sum(F.when(is_exact_won(stage), F.col("deal_value"))).alias("revenue_won"))
    )


def rank_lead_sources(totals: DataFrame) -> DataFrame:
    """Lead-to-won rate and rank by won revenue, then leads, then source name."""
    with_rate = totals.withColumn("lead_to_won_rate", ratio("closed_won", "leads"))
    ranked = rank_within(with_rate, "workbook", [
        F.col("revenue_won").desc(), F.col("leads").desc(), F.col("lead_source_std").asc()])
    return ranked.select("workbook", "lead_source_std", "leads", "closed_won", "closed_lost",
                         "lead_to_won_rate", "revenue_won", "rank")


def sales_by_lead_source(deals: DataFrame) -> DataFrame:
    """Leads, exact wins and losses, lead-to-won rate and won revenue per standard source,
    ranked by won revenue, then leads, then source name."""
    return rank_lead_sources(lead_source_totals(deals))


def lead_source_monthly_conversion(deals: DataFrame) -> DataFrame:
    """Leads, wins, their rate and won revenue per standard source and month of first contact.

    Deals without a readable first contact are a month of their own, null, so the months add up to the source.
    """
    dated = deals.withColumn("month", period_start("first_contact_date", "month"))
    return lead_source_totals(dated, ("workbook", "lead_source_std", "month")).select(
        "workbook", "lead_source_std", "month", "leads", "closed_won",
        ratio("closed_won", "leads").alias("lead_to_won_rate"), "revenue_won")


def top_lead_sources(by_source: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-ranked lead sources of each workbook."""
    return by_source.where(F.col("rank") <= k).select(
        "workbook", "rank", "lead_source_std", "leads", "closed_won", "lead_to_won_rate", "revenue_won")


def overall_lead_to_won(deals: DataFrame) -> DataFrame:
    """Share of all deals of each workbook whose stage is exactly Closed Won."""
    return (
        deals.groupBy("workbook")
        .agg(F.count(F.lit(1)).alias("deals"),
             F.count_if(is_exact_won(F.col("deal_stage"))).alias("exact_won"))
        .withColumn("rate", ratio("exact_won", "deals"))
    )


def lead_to_won_rollup(by_source: DataFrame) -> DataFrame:
    """The overall rate re-aggregated from per-source counts."""
    return (
        by_source.groupBy("workbook")
        .agg(sum0("leads").alias("leads"), sum0("closed_won").alias("closed_won"))
        .withColumn("rate", ratio("closed_won", "leads"))
    )


def deals_by_outcome(deals: DataFrame) -> DataFrame:
    """Closed deals with their outcome: won, lost or otherwise closed."""
    stage = F.col("deal_stage")
    return deals.where(is_closed(stage)).select(
        "row_id", "workbook", "deal_stage", "ticket_category", "deal_value",
        F.when(is_won(stage), "won").when(is_lost(stage), "lost").otherwise("other").alias("outcome"),
    )


def open_deals(deals: DataFrame) -> DataFrame:
    """Deals whose stage does not mention 'closed'; a missing stage is open."""
    return deals.where(~is_closed(F.col("deal_stage"))).select(
        "row_id", "workbook", "deal_stage", "stage_norm", "ticket_category", "deal_value",
        "expected_close_date",
    )


def _funnel_position():
    return F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STAGES]), F.col("stage_norm"))


def sales_funnel(deals: DataFrame) -> DataFrame:
    """Deals per canonical stage in funnel order; other stages and empty stages have no row."""
    return (
        deals.where(F.col("stage_norm").isin(*FUNNEL_STAGES))
        .groupBy("workbook", "stage_norm")
        .agg(F.count(F.lit(1)).alias("deals"))
        .select("workbook", F.col("stage_norm").alias("stage"),
                _funnel_position().cast("bigint").alias("position"), "deals")
    )


def funnel_by_lead_source(deals: DataFrame) -> DataFrame:
    """Funnel stage counts for each standard lead source."""
    return (
        deals.where(F.col("stage_norm").isin(*FUNNEL_STAGES))
        .groupBy("workbook", "lead_source_std", "stage_norm")
        .agg(F.count(F.lit(1)).alias("deals"))
        .select("workbook", "lead_source_std", F.col("stage_norm").alias("stage"),
                _funnel_position().cast("bigint").alias("position"), "deals")
    )


def won_by_category(deals: DataFrame) -> DataFrame:
    """Deals won so far (broad test) per ticket category; categories without wins are absent."""
    return (
        deals.where(is_won(F.col("deal_stage")))
        .groupBy("workbook", "ticket_category")
        .agg(F.count(F.lit(1)).alias("won"))
    )


def pipeline_velocity(deals: DataFrame) -> DataFrame:
    """Days from first contact to expected close per canonical stage and ticket category.

    Calendar days, times of day ignored; deals without both dates only count as deals. The median is exact: tasks
    send how often each number of days occurs, so a workbook with most of the deals is no large group.
    """
    days = F.datediff(F.col("expected_close_date").cast("date"), F.col("first_contact_date").cast("date"))
    return deals.select("workbook", "stage_norm", "ticket_category", days.alias("days")).groupBy(
        "workbook", "stage_norm", "ticket_category").agg(
        F.count(F.lit(1)).alias("deals"), F.count("days").alias("timed_deals"), F.avg("days").alias("mean_days"),
        F.percentile("days", F.lit(0.5)).alias("median_days"))


def lead_source_by_category(deals: DataFrame) -> DataFrame:
    """Deals, broad wins and won revenue per lead source and ticket category pair."""
    won = is_won(F.col("deal_stage"))
    return (
        deals.groupBy("workbook", "lead_source_std", "ticket_category")
        .agg(F.count(F.lit(1)).alias("deals"), F.count_if(won).alias("won"),
             F.coalesce(F.sum(F.when(won, F.col("deal_value"))), F.lit(0.0)).alias("revenue_won"))
    )


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
_BY_SOURCE_CTE = f"""
, src AS (
  SELECT workbook, lead_source_std, CAST(count(*) AS BIGINT) AS leads,
         CAST(count(*) FILTER (WHERE deal_stage = 'Closed Won') AS BIGINT) AS closed_won,
         CAST(count(*) FILTER (WHERE deal_stage = 'Closed Lost') AS BIGINT) AS closed_lost,
         CAST(coalesce(sum(deal_value) FILTER (WHERE deal_stage = 'Closed Won'), 0) AS DOUBLE) AS revenue_won
  FROM clean_deals GROUP BY workbook, lead_source_std
), by_source AS (
  SELECT workbook, lead_source_std, leads, closed_won, closed_lost,
         {safe_div('closed_won', 'leads')} AS lead_to_won_rate, revenue_won,
         CAST(row_number() OVER (PARTITION BY workbook
              ORDER BY revenue_won DESC, leads DESC, lead_source_std) AS BIGINT) AS rank
  FROM src
)
"""

SALES_BY_LEAD_SOURCE_SQL = with_prelude(_BY_SOURCE_CTE + "SELECT * FROM by_source")

TOP_LEAD_SOURCES_SQL = with_prelude(_BY_SOURCE_CTE + """
SELECT workbook, rank, lead_source_std, leads, closed_won, lead_to_won_rate, revenue_won
FROM by_source WHERE rank <= 5
""")

OVERALL_LEAD_TO_WON_SQL = with_prelude(f"""
SELECT workbook, deals, exact_won, {safe_div('exact_won', 'deals')} AS rate FROM (
  SELECT workbook, CAST(count(*) AS BIGINT) AS deals,
         CAST(count(*) FILTER (WHERE deal_stage = 'Closed Won') AS BIGINT) AS exact_won
  FROM clean_deals GROUP BY workbook)
""")

LEAD_TO_WON_ROLLUP_SQL = with_prelude(_BY_SOURCE_CTE + f"""
SELECT workbook, leads, closed_won, {safe_div('closed_won', 'leads')} AS rate FROM (
  SELECT workbook, CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(closed_won) AS BIGINT) AS closed_won
  FROM by_source GROUP BY workbook)
""")

DEALS_BY_OUTCOME_SQL = with_prelude("""
SELECT row_id, workbook, deal_stage, ticket_category, deal_value,
       CASE WHEN deal_stage ILIKE '%closed won%' THEN 'won'
            WHEN deal_stage ILIKE '%closed lost%' THEN 'lost' ELSE 'other' END AS outcome
FROM clean_deals WHERE deal_stage ILIKE '%closed%'
""")

OPEN_DEALS_SQL = with_prelude("""
SELECT row_id, workbook, deal_stage, stage_norm, ticket_category, deal_value, expected_close_date
FROM clean_deals WHERE NOT (deal_stage ILIKE '%closed%')
""")

_FUNNEL_POSITION = ("CAST(list_position(['Lead', 'Contacted', 'Qualified', 'Negotiation', 'Closed Won', "
                    "'Closed Lost'], stage_norm) AS BIGINT)")

SALES_FUNNEL_SQL = with_prelude(f"""
SELECT workbook, stage_norm AS stage, {_FUNNEL_POSITION} AS position, CAST(count(*) AS BIGINT) AS deals
FROM clean_deals
WHERE stage_norm IN ('Lead', 'Contacted', 'Qualified', 'Negotiation', 'Closed Won', 'Closed Lost')
GROUP BY workbook, stage_norm
""")

FUNNEL_BY_LEAD_SOURCE_SQL = with_prelude(f"""
SELECT workbook, lead_source_std, stage_norm AS stage, {_FUNNEL_POSITION} AS position,
       CAST(count(*) AS BIGINT) AS deals
FROM clean_deals
WHERE stage_norm IN ('Lead', 'Contacted', 'Qualified', 'Negotiation', 'Closed Won', 'Closed Lost')
GROUP BY workbook, lead_source_std, stage_norm
""")

WON_BY_CATEGORY_SQL = with_prelude("""
SELECT workbook, ticket_category, CAST(count(*) AS BIGINT) AS won
FROM clean_deals WHERE deal_stage ILIKE '%closed won%' GROUP BY workbook, ticket_category
""")

LEAD_SOURCE_BY_CATEGORY_SQL = with_prelude("""
SELECT workbook, lead_source_std, ticket_category, CAST(count(*) AS BIGINT) AS deals,
       CAST(count(*) FILTER (WHERE deal_stage ILIKE '%closed won%') AS BIGINT) AS won,
       CAST(coalesce(sum(deal_value) FILTER (WHERE deal_stage ILIKE '%closed won%'), 0) AS DOUBLE) AS revenue_won
FROM clean_deals GROUP BY workbook, lead_source_std, ticket_category
""")

PIPELINE_VELOCITY_SQL = with_prelude("""
, timed AS (
  SELECT workbook, stage_norm, ticket_category,
         date_diff('day', CAST(first_contact_date AS DATE), CAST(expected_close_date AS DATE)) AS days FROM clean_deals
)
SELECT workbook, stage_norm, ticket_category, count(*) AS deals, count(days) AS timed_deals, avg(days) AS mean_days,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days
FROM timed GROUP BY workbook, stage_norm, ticket_category
""")

LEAD_SOURCE_MONTHLY_CONVERSION_SQL = with_prelude("""
SELECT workbook, lead_source_std, date_trunc('month', first_contact_date) AS month, count(*) AS leads,
       count(*) FILTER (WHERE deal_stage = 'Closed Won') AS closed_won,
       CAST(count(*) FILTER (WHERE deal_stage = 'Closed Won') AS DOUBLE) / count(*) AS lead_to_won_rate,
       CAST(coalesce(sum(deal_value) FILTER (WHERE deal_stage = 'Closed Won'), 0) AS DOUBLE) AS revenue_won
FROM clean_deals GROUP BY ALL
""")
