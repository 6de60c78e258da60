"""Display text per workbook: dashboard tiles, the executive memo and the insights report.

Figures are formatted on the executors with ``format_number``, which rounds
half to even on the exact binary value of a double, as Python's formatting
does; an undefined figure prints as ``n/a``. Each report is a table of lines
(workbook, position, text) that a front end can render as it likes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import with_prelude
from funnelspark.functions.parsing import ratio
from funnelspark.operators.forecast import TARGETS
from funnelspark.operators.kpis import KPI_FIGURES_CTES

NOT_AVAILABLE = "n/a"


def whole(x: Column) -> Column:
    """A whole number with comma thousands separators: 12,345."""
    return F.format_number(x.cast("double"), 0)


def decimals(x: Column, places: int, separators: bool = True) -> Column:
    text = F.format_number(x.cast("double"), places)
    return text if separators else F.regexp_replace(text, ",", "")


def percent(x: Column, places: int) -> Column:
    """A fraction as a percentage with ``places`` decimals: 0.01427 gives 1.43%."""
    return F.concat(decimals(x * F.lit(100.0), places, separators=False), F.lit("%"))


def euros(x: Column, places: int = 0, separators: bool = True) -> Column:
    return F.concat(F.lit("€"), decimals(x, places, separators))


def or_na(text: Column) -> Column:
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


# The eight dashboard tiles: (position, label, figure column, format).
TILES = (
    (1, "Website sessions", "web_sessions", "whole"),
    (2, "Website inquiries", "web_ticket_inquiries", "whole"),
    (3, "Website CVR", "web_cvr", "percent2"),
    (4, "Social impressions", "social_impressions", "whole"),
    (5, "Email delivered", "email_delivered", "whole"),
    (6, "Email open rate", "email_open_rate", "percent1"),
    (7, "Ad spend", "ad_spend", "euros0"),
    (8, "Ad CPA (blended)", "ad_cpa", "euros2"),
)

_FORMATS = {
    "whole": whole,
    "decimal1": lambda x: decimals(x, 1),
    "percent1": lambda x: percent(x, 1),
    "percent2": lambda x: percent(x, 2),
    "euros0": lambda x: euros(x, 0),
    "euros2": lambda x: euros(x, 2),
}


def kpi_tiles(figures: DataFrame) -> DataFrame:
    """Eight display tiles per workbook from its KPI figures."""
    entries = F.array(*[
        F.struct(F.lit(pos).cast("bigint").alias("position"), F.lit(label).alias("label"),
                 or_na(_FORMATS[fmt](F.col(column))).alias("text"))
        for pos, label, column, fmt in TILES
    ])
    return figures.select("workbook", F.inline(entries))


# Figures of the reports: section, label, figure column, format.
FIGURES = (
    ("website", "sessions", "web_sessions", "whole"),
    ("website", "ticket inquiries", "web_ticket_inquiries", "whole"),
    ("website", "inquiries per session", "web_cvr", "percent2"),
    ("social media", "impressions", "social_impressions", "whole"),
    ("social media", "link clicks", "social_link_clicks", "whole"),
    ("social media", "engagement rate", "social_engagement_rate", "percent2"),
    ("email", "delivered", "email_delivered", "whole"),
    ("email", "open rate", "email_open_rate", "percent1"),
    ("email", "click rate", "email_ctr", "percent1"),
    ("email", "attributed revenue", "email_revenue_attributed", "euros0"),
    ("paid ads", "spend", "ad_spend", "euros0"),
    ("paid ads", "conversions", "ad_conversions", "whole"),
    ("paid ads", "cost per conversion", "ad_cpa", "euros2"),
    ("sales", "deals won", "sales_won", "whole"),
    ("sales", "deals lost", "sales_lost", "whole"),
    ("sales", "win rate", "sales_win_rate", "percent1"),
    ("sales", "revenue won", "sales_revenue_won", "euros0"),
)

# What a reader does with the figures; callers can pass their own list.
NEXT_ACTIONS = (
    "Correct the unreadable cells that the data quality tables list, then load the workbook again.",
    "Ask the owner of each deal that is due before the event for its next step and date.",
    "Hold the spend of platforms without conversions until their tracking has been tested.",
)


def _figure(section: str, label: str, value: Column, fmt: str) -> Column:
    """One row of a report; ``text`` is the label and the formatted value."""
    return F.struct(F.lit(section).alias("section"), F.lit(label).alias("label"), value.cast("double").alias("value"),
                    F.concat(F.lit(f"{label}: "), or_na(_FORMATS[fmt](value))).alias("text"))


def _named_figure(section: str, label: str, name: Column, value: Column) -> Column:
    """A row about a platform: its name and its cost per conversion."""
    text = F.concat(F.lit(f"{label}: "), or_na(name), F.lit(", "), or_na(euros(value, 2)))
    return F.struct(F.lit(section).alias("section"), F.lit(label).alias("label"), value.cast("double").alias("value"),
                    text.alias("text"))


def _action(text: str) -> Column:
    return F.struct(F.lit("next actions").alias("section"), F.lit("action").alias("label"),
                    F.lit(None).cast("double").alias("value"), F.lit(text).alias("text"))


def _rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """The rows of each workbook's report, numbered in reading order."""
    entries = F.posexplode(F.array(*rows)).alias("at", "row")
    return df.select("workbook", entries).select("workbook", (F.col("at") + 1).cast("bigint").alias("position"), "row.*")


def ceo_memo(figures: DataFrame, comparison: DataFrame, actions: tuple[str, ...] = NEXT_ACTIONS) -> DataFrame:
    """A short memo per workbook: one line per channel, the CPA comparison, next actions.

    ``comparison`` holds the cheapest platform and the best LinkedIn platform
    of each workbook (see :func:`funnelspark.operators.ads.platform_cpa_comparison`).
    """
    channels = []
    for channel in dict.fromkeys(section for section, *_ in FIGURES):
        parts = [F.concat(F.lit(f"{label} "), or_na(_FORMATS[fmt](F.col(column))))
                 for section, label, column, fmt in FIGURES if section == channel]
        channels.append(F.struct(F.lit("channels").alias("section"), F.lit(channel).alias("label"),
                                 F.lit(None).cast("double").alias("value"), F.concat_ws(", ", *parts).alias("text")))
    platforms = [_named_figure("cost per conversion", "cheapest platform", F.col("lowest_platform"), F.col("lowest_cpa")),
                 _named_figure("cost per conversion", "best LinkedIn platform", F.col("match_platform"), F.col("match_cpa"))]
    return _rows(figures.join(comparison, "workbook", "left"), [*channels, *platforms, *map(_action, actions)])


def insights_report(figures: DataFrame, best_worst: DataFrame, outlook: DataFrame,
                    targets: tuple[tuple[str, int], ...] = TARGETS, actions: tuple[str, ...] = NEXT_ACTIONS) -> DataFrame:
    """The insights report per workbook, a row for each figure: section, label, value and text.

    It has the KPIs of all channels, the best and the worst platform, the share of leads won, and
    for each ticket category with a target the wins so far, the expected ones and the target.
    ``outlook`` has the counted deals of each workbook (see :func:`funnelspark.operators.forecast.outlook`).
    """
    counted = outlook.select("workbook", ratio("exact_won", "deals").alias("lead_to_won"), "goals")
    df = figures.join(best_worst, "workbook", "left").join(counted, "workbook", "left")
    rows = [_figure(section, label, F.col(column), fmt) for section, label, column, fmt in FIGURES]
    rows += [_named_figure("platforms", f"{rank} cost per conversion", F.col(f"{rank}_platform"), F.col(f"{rank}_cpa"))
             for rank in ("best", "worst")]
    rows.append(_figure("sales", "leads won", F.col("lead_to_won"), "percent1"))
    for at, (category, target) in enumerate(targets):
        key, goal = category.lower(), F.col("goals")[at]
        rows += [_figure("forecast", f"{key} deals won", F.coalesce(goal["won_so_far"], F.lit(0)), "whole"),
                 _figure("forecast", f"{key} deals expected",
                         F.coalesce(goal["due_deals"] * F.col("sales_win_rate"), F.lit(0.0)), "decimal1"),
                 _figure("forecast", f"{key} target", F.lit(target), "whole")]
    return _rows(df, rows + [_action(text) for text in actions])


# Reference SQL (DuckDB, raw tables as views) for tests of the tiles.
_TILE_SQL_FORMATS = {
    "whole": "format('{{:,.0f}}', CAST({} AS DOUBLE))",
    "percent1": "format('{{:.1f}}', {} * 100.0) || '%'",
    "percent2": "format('{{:.2f}}', {} * 100.0) || '%'",
    "euros0": "'€' || format('{{:,.0f}}', CAST({} AS DOUBLE))",
    "euros2": "'€' || format('{{:,.2f}}', CAST({} AS DOUBLE))",
}

KPI_TILES_SQL = with_prelude(KPI_FIGURES_CTES + "\nUNION ALL\n".join(
    f"SELECT workbook, CAST({pos} AS BIGINT) AS position, '{label}' AS label, "
    f"coalesce({_TILE_SQL_FORMATS[fmt].format(column)}, 'n/a') AS text FROM figures"
    for pos, label, column, fmt in TILES
))
