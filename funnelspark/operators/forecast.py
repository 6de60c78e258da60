"""Forecast of wins by the event date against delegate and sponsor targets.

The forecast is deliberately simple: open deals expected to close by the event
date, per ticket category, times the workbook's single overall win rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.functions.duckdb_rules import with_prelude
from funnelspark.functions.parsing import period_start, sum0, timestamp_literal
from funnelspark.functions.text import is_closed, is_exact_won, is_won
from funnelspark.operators.kpis import win_rate
from funnelspark.operators.sales import open_deals

# The event date: deals expected to close at or before 00:00 that day count.
EVENT_DATE = dt.datetime(2026, 6, 2)

# Ticket targets for the event: (ticket category, target wins).
TARGETS = (("Delegate", 300), ("Sponsor", 25))


def _is_due(cutoff: dt.datetime) -> Column:
    return F.col("expected_close_date").isNotNull() & (F.col("expected_close_date") <= timestamp_literal(cutoff))


def deals_due_by(deals: DataFrame, cutoff: dt.datetime = EVENT_DATE) -> DataFrame:
    """Open deals with a known expected close at or before the cutoff; overdue ones count."""
    return open_deals(deals).where(_is_due(cutoff))


def open_deals_by_category(deals: DataFrame, cutoff: dt.datetime = EVENT_DATE) -> DataFrame:
    """Count of deals due by the cutoff per ticket category."""
    return deals_due_by(deals, cutoff).groupBy("workbook", "ticket_category") \
        .agg(F.count(F.lit(1)).alias("deals"))


def expected_wins(due_by_category: DataFrame, sales: DataFrame) -> DataFrame:
    """Deals due by the cutoff times the workbook's win rate (not weighted, not rounded)."""
    rates = sales.select("workbook", "win_rate")
    return (
        due_by_category.join(rates, "workbook")
        .select("workbook", "ticket_category", "deals", "win_rate",
                (F.col("deals") * F.col("win_rate")).alias("expected_wins"))
    )


def forecast_vs_targets(workbooks: DataFrame, won: DataFrame, expected: DataFrame,
                        targets: tuple[tuple[str, int], ...] = TARGETS) -> DataFrame:
    """Wins so far plus expected wins against each target, for every valid workbook."""
    goals = F.array(*[
        F.struct(F.lit(category).alias("ticket_category"), F.lit(target).cast("bigint").alias("target"))
        for category, target in targets
    ])
    rows = workbooks.select("workbook", F.inline(goals))
    won = won.select("workbook", "ticket_category", F.col("won").alias("won_so_far"))
    exp = expected.select("workbook", "ticket_category", F.col("expected_wins"))
    keys = ["workbook", "ticket_category"]
    joined = rows.join(won, keys, "left").join(exp, keys, "left").select(
        "workbook", "ticket_category", "target",
        F.coalesce(F.col("won_so_far"), F.lit(0)).cast("bigint").alias("won_so_far"),
        F.coalesce(F.col("expected_wins"), F.lit(0.0)).alias("expected_wins"),
    )
    return _against_target(joined)


# What is counted of the deals of a workbook and ticket category.
COUNTS = ("deals", "exact_won", "won", "closed", "due")


def deal_counts(deals: DataFrame, cutoff: dt.datetime = EVENT_DATE, checks: DataFrame | None = None) -> DataFrame:
    """All that a forecast needs, counted per workbook and ticket category in one pass.

    ``checks`` are the rows of the other tables with ``workbook`` and ``unreadable_dates``
    (see :func:`funnelspark.operators.validity.date_checks`). They put every workbook
    on the list, those without deals under a missing category, and tell which ones are rejected.
    """
    stage = F.col("deal_stage")
    tests = {"deals": F.lit(True), "exact_won": is_exact_won(stage), "won": is_won(stage), "closed": is_closed(stage),
             "due": ~is_closed(stage) & _is_due(cutoff)}
    rows = deals.select("workbook", "ticket_category", *[
        F.when(tests[name], 1).otherwise(0).cast("bigint").alias(name) for name in COUNTS])
    names = list(COUNTS)
    if checks is not None:
        rows = rows.unionByName(checks, allowMissingColumns=True)
        names.append("unreadable_dates")
    return rows.groupBy("workbook", "ticket_category").agg(*[sum0(name).alias(name) for name in names])


def expected_wins_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`expected_wins` of the valid workbooks from :func:`deal_counts` with checks.

    The window covers a workbook's ticket categories, a handful of rows.
    """
    workbook = Window.partitionBy("workbook")
    totals = counts.select("workbook", "ticket_category", "due", *[
        F.sum(name).over(workbook).alias(name) for name in ("won", "closed", "unreadable_dates")])
    valid = totals.where((F.col("unreadable_dates") == 0) & (F.col("due") > 0))
    return valid.select("workbook", "ticket_category", F.col("due").alias("deals"), win_rate().alias("win_rate")).withColumn(
        "expected_wins", F.col("deals") * F.col("win_rate"))


def outlook(counts: DataFrame, targets: tuple[tuple[str, int], ...] = TARGETS) -> DataFrame:
    """One row per workbook with the summed counts and ``goals``, an entry for each target.

    A goal has ``ticket_category``, ``target``, ``won_so_far`` and ``due_deals``.
    """
    def of(category: str, name: str) -> Column:
        return F.sum(F.when(F.col("ticket_category") == category, F.col(name)).otherwise(0))

    goals = F.array(*[
        F.struct(F.lit(category).alias("ticket_category"), F.lit(target).cast("bigint").alias("target"),
                 of(category, "won").alias("won_so_far"), of(category, "due").alias("due_deals"))
        for category, target in targets])
    sums = [F.sum(name).alias(name) for name in counts.columns if name not in ("workbook", "ticket_category")]
    return counts.groupBy("workbook").agg(*sums, goals.alias("goals"))


def forecast_from_counts(counts: DataFrame, targets: tuple[tuple[str, int], ...] = TARGETS) -> DataFrame:
    """:func:`forecast_vs_targets` of the valid workbooks from :func:`deal_counts` with checks."""
    rows = outlook(counts, targets).where("unreadable_dates = 0").select(
        "workbook", win_rate().alias("win_rate"), F.inline("goals"))
    return _against_target(rows.select("workbook", "ticket_category", "target", "won_so_far",
                                       (F.col("due_deals") * F.col("win_rate")).alias("expected_wins")))


def _against_target(rows: DataFrame) -> DataFrame:
    projected = F.col("won_so_far") + F.col("expected_wins")
    return rows.withColumns({"projected": projected, "gap": F.col("target") - projected})


def target_gap_plan(counts: DataFrame, targets: tuple[tuple[str, int], ...] = TARGETS) -> DataFrame:
    """How likely each target is to be reached, and what would close its gap.

    Each due deal is taken to be won with the workbook's win rate, independently of the others; ``chance`` is the
    probability that enough of them are. ``extra_deals`` are the further due deals with which the expected wins reach
    the target: null if nothing has been won yet, as no number would do. ``needed_win_rate`` is the rate
    at which today's due deals suffice, null if there are too few of them.
    """
    missing = F.greatest(F.col("target") - F.col("won_so_far"), F.lit(0).cast("bigint"))
    rows = outlook(counts, targets).where("unreadable_dates = 0").select("workbook", "won", "closed", F.inline("goals")).withColumns(
        {"wins_needed": missing, "closed": F.greatest("closed", F.lit(1))})
    needed, due = F.col("wins_needed"), F.col("due_deals")
    sufficient = F.expr("(wins_needed * closed + won - 1) div nullif(won, 0)")  # rounded up, in whole numbers
    return rows.withColumn("win_rate", win_rate()).select(
        "workbook", "ticket_category", "target", "wins_needed", "due_deals", "win_rate",
        chance_of_wins(needed, due, F.col("win_rate")).alias("chance"),
        F.when(needed == 0, F.lit(0).cast("bigint")).when(F.col("won") > 0, F.greatest(sufficient - due, F.lit(0).cast("bigint"))).alias("extra_deals"),
        F.when(needed == 0, F.lit(0.0)).when(needed <= due, needed / due).alias("needed_win_rate"))


def chance_of_wins(needed: Column, deals: Column, rate: Column) -> Column:
    """The probability of at least ``needed`` wins among ``deals`` that are each won with probability ``rate``.

    The probabilities of fewer wins are added up, each from the one before and as logarithms, since that of no win
    at all can be too small for a double. There are as many steps as wins needed, however many deals there are.
    """
    odds = F.log(rate) - F.log1p(-rate)
    start = F.struct((deals * F.log1p(-rate)).alias("log"), F.lit(0.0).alias("fewer"))

    def add(state: Column, k: Column) -> Column:
        return F.struct((state["log"] + F.log((deals - k) / (k + 1)) + odds).alias("log"),
                        (state["fewer"] + F.exp(state["log"])).alias("fewer"))

    fewer = F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.greatest(needed - 1, F.lit(0))), start, add)["fewer"]
    return F.when(needed <= 0, 1.0).when((needed > deals) | (rate <= 0), 0.0).when(rate >= 1, 1.0).otherwise(
        F.greatest(F.lit(0.0), 1 - fewer))


def deals_due_by_month(deals: DataFrame, cutoff: dt.datetime = EVENT_DATE) -> DataFrame:
    """Deals due by the cutoff and their value per ticket category and close month."""
    due = deals_due_by(deals, cutoff).withColumn(
        "close_month", period_start("expected_close_date", "month"))
    return (
        due.groupBy("workbook", "ticket_category", "close_month")
        .agg(F.count(F.lit(1)).alias("deals"),
             F.coalesce(F.sum("deal_value"), F.lit(0.0)).alias("open_value"))
    )


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
_DUE_CTE = """
, due AS (
  SELECT row_id, workbook, deal_stage, stage_norm, ticket_category, deal_value, expected_close_date
  FROM clean_deals
  WHERE NOT (deal_stage ILIKE '%closed%') AND expected_close_date IS NOT NULL
    AND expected_close_date <= TIMESTAMP '2026-06-02 00:00:00'
), due_by_category AS (
  SELECT workbook, ticket_category, CAST(count(*) AS BIGINT) AS deals FROM due GROUP BY workbook, ticket_category
), win_rates AS (
  SELECT v.workbook,
         CAST(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed won%') AS DOUBLE)
           / greatest(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed%'), 1) AS win_rate
  FROM valid_workbooks v LEFT JOIN clean_deals d ON d.workbook = v.workbook GROUP BY v.workbook
), expected AS (
  SELECT c.workbook, c.ticket_category, c.deals, r.win_rate, c.deals * r.win_rate AS expected_wins
  FROM due_by_category c JOIN win_rates r ON r.workbook = c.workbook
), won AS (
  SELECT workbook, ticket_category, CAST(count(*) AS BIGINT) AS won
  FROM clean_deals WHERE deal_stage ILIKE '%closed won%' GROUP BY workbook, ticket_category
)
"""

DEALS_DUE_BY_SQL = with_prelude(_DUE_CTE + "SELECT * FROM due")
OPEN_DEALS_BY_CATEGORY_SQL = with_prelude(_DUE_CTE + "SELECT * FROM due_by_category")
EXPECTED_WINS_SQL = with_prelude(_DUE_CTE + "SELECT * FROM expected")

FORECAST_VS_TARGETS_SQL = with_prelude(_DUE_CTE + """
SELECT v.workbook, t.ticket_category, CAST(t.target AS BIGINT) AS target,
       CAST(coalesce(w.won, 0) AS BIGINT) AS won_so_far,
       CAST(coalesce(e.expected_wins, 0) AS DOUBLE) AS expected_wins,
       coalesce(w.won, 0) + coalesce(e.expected_wins, 0) AS projected,
       t.target - (coalesce(w.won, 0) + coalesce(e.expected_wins, 0)) AS gap
FROM valid_workbooks v
CROSS JOIN (VALUES ('Delegate', 300), ('Sponsor', 25)) AS t(ticket_category, target)
LEFT JOIN won w ON w.workbook = v.workbook AND w.ticket_category = t.ticket_category
LEFT JOIN expected e ON e.workbook = v.workbook AND e.ticket_category = t.ticket_category
""")

DEALS_DUE_BY_MONTH_SQL = with_prelude(_DUE_CTE + """
SELECT workbook, ticket_category, date_trunc('month', expected_close_date) AS close_month,
       CAST(count(*) AS BIGINT) AS deals, CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS open_value
FROM due GROUP BY workbook, ticket_category, date_trunc('month', expected_close_date)
""")

# The chance is the sum of the binomial probabilities of enough wins, by the gamma function.
TARGET_GAP_PLAN_SQL = with_prelude(_DUE_CTE + """
, rates AS (
  SELECT v.workbook, count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed won%') AS won,
         greatest(count(d.row_id) FILTER (WHERE d.deal_stage ILIKE '%closed%'), 1) AS closed
  FROM valid_workbooks v LEFT JOIN clean_deals d ON d.workbook = v.workbook GROUP BY v.workbook
), goals AS (
  SELECT r.workbook, t.ticket_category, CAST(t.target AS BIGINT) AS target,
         CAST(greatest(t.target - coalesce(w.won, 0), 0) AS BIGINT) AS k, CAST(coalesce(c.deals, 0) AS BIGINT) AS n,
         CAST(r.won AS DOUBLE) / r.closed AS p, r.won, r.closed
  FROM rates r CROSS JOIN (VALUES ('Delegate', 300), ('Sponsor', 25)) AS t(ticket_category, target)
  LEFT JOIN won w ON w.workbook = r.workbook AND w.ticket_category = t.ticket_category
  LEFT JOIN due_by_category c ON c.workbook = r.workbook AND c.ticket_category = t.ticket_category
)
SELECT workbook, ticket_category, target, k AS wins_needed, n AS due_deals, p AS win_rate,
       CASE WHEN k = 0 THEN 1.0::DOUBLE WHEN k > n OR p = 0 THEN 0.0::DOUBLE WHEN p = 1 THEN 1.0::DOUBLE ELSE
         list_sum(list_transform(generate_series(k, n), lambda j: exp(
           lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) + j * ln(p) + (n - j) * ln(1 - p)))) END AS chance,
       CASE WHEN k = 0 THEN 0 WHEN won > 0 THEN greatest((k * closed + won - 1) // won - n, 0) END AS extra_deals,
       CASE WHEN k = 0 THEN 0.0::DOUBLE WHEN k <= n THEN k / n END AS needed_win_rate
FROM goals
""")
