"""Which uploaded workbooks may enter the model.

A workbook is rejected as a whole when one of its strict date columns (the
website and social weeks, the email send dates) holds a value that is present
but names no readable date. Every model output leaves rejected workbooks out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.duckdb_rules import with_prelude
from funnelspark.functions.parsing import stage_cells, staged
from funnelspark.sources.sheets import SheetTables

# The date columns whose unreadable values reject a workbook.
STRICT_DATE_COLUMNS = (
    ("web_traffic", "week_starting"),
    ("social_weekly", "week_starting"),
    ("email_sends", "send_date"),
)

# Which raw table feeds each inventory count column.
INVENTORY_COLUMNS = (
    ("web_traffic", "web_rows"),
    ("social_weekly", "social_rows"),
    ("email_sends", "email_rows"),
    ("crm_deals", "deal_rows"),
    ("ad_spend", "ad_rows"),
)


def bad_date_rows(sheets: SheetTables) -> DataFrame:
    """Rows whose strict date is present but unreadable: workbook, table_name, raw value, loaded_at."""
    parts = []
    for table, column in STRICT_DATE_COLUMNS:
        raw = stage_cells(getattr(sheets, table).select("workbook", column, "loaded_at"), {column: "date"})
        parts.append(
            raw.where(F.col(column).isNotNull() & staged(column, "date").isNull())
            .select("workbook", F.lit(table).alias("table_name"),
                    F.col(column).alias("raw_value"), "loaded_at")
        )
    return reduce(DataFrame.unionByName, parts)


def date_checks(sheets: SheetTables) -> DataFrame:
    """``workbook`` and ``unreadable_dates`` (0 or 1) of every row of the tables other than the deals.

    Summed with other measures of a workbook, they tell without a join whether it is valid.
    """
    parts = [sheets.ad_spend.select("workbook", F.lit(0).cast("bigint").alias("unreadable_dates"))]
    for table, column in STRICT_DATE_COLUMNS:
        raw = stage_cells(getattr(sheets, table).select("workbook", column), {column: "date"})
        unreadable = F.col(column).isNotNull() & staged(column, "date").isNull()
        parts.append(raw.select("workbook", F.when(unreadable, 1).otherwise(0).cast("bigint").alias("unreadable_dates")))
    return reduce(DataFrame.unionByName, parts)


def rejected_workbooks(sheets: SheetTables) -> DataFrame:
    """One row per workbook and table with unreadable strict dates.

    ``bad_values`` counts such rows, repeats included; ``example`` is the
    smallest such raw value by code point.
    """
    return (
        bad_date_rows(sheets)
        .groupBy("workbook", "table_name")
        .agg(F.count(F.lit(1)).alias("bad_values"), F.min("raw_value").alias("example"))
    )


def all_workbooks(sheets: SheetTables) -> DataFrame:
    """Every workbook named in any of the five worksheet tables, once."""
    names = [df.select("workbook") for _, df in sheets.items()]
    return reduce(DataFrame.union, names).distinct()


def workbook_inventory(sheets: SheetTables, rejected: DataFrame) -> DataFrame:
    """Per workbook: rows in each table, first and last load time, and validity."""
    tagged = [
        df.select("workbook", "loaded_at", F.lit(table).alias("table_name"))
        for table, df in sheets.items()
    ]
    counts = reduce(DataFrame.union, tagged).groupBy("workbook").agg(
        *[F.count_if(F.col("table_name") == table).alias(column) for table, column in INVENTORY_COLUMNS],
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    flags = rejected.select("workbook").distinct().withColumn("rejected", F.lit(True))
    return (
        counts.join(flags, "workbook", "left")
        .select(
            "workbook", *[column for _, column in INVENTORY_COLUMNS], "first_loaded", "last_loaded",
            (~F.coalesce(F.col("rejected"), F.lit(False))).alias("valid"),
        )
    )


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
REJECTED_WORKBOOKS_SQL = with_prelude("SELECT workbook, table_name, bad_values, example FROM rejected")

WORKBOOK_INVENTORY_SQL = with_prelude("""
SELECT workbook,
  CAST(count(*) FILTER (WHERE t = 'web_traffic') AS BIGINT) AS web_rows,
  CAST(count(*) FILTER (WHERE t = 'social_weekly') AS BIGINT) AS social_rows,
  CAST(count(*) FILTER (WHERE t = 'email_sends') AS BIGINT) AS email_rows,
  CAST(count(*) FILTER (WHERE t = 'crm_deals') AS BIGINT) AS deal_rows,
  CAST(count(*) FILTER (WHERE t = 'ad_spend') AS BIGINT) AS ad_rows,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  workbook NOT IN (SELECT workbook FROM rejected) AS valid
FROM (
  SELECT workbook, loaded_at, 'web_traffic' AS t FROM web_traffic
  UNION ALL SELECT workbook, loaded_at, 'social_weekly' FROM social_weekly
  UNION ALL SELECT workbook, loaded_at, 'email_sends' FROM email_sends
  UNION ALL SELECT workbook, loaded_at, 'crm_deals' FROM crm_deals
  UNION ALL SELECT workbook, loaded_at, 'ad_spend' FROM ad_spend
) GROUP BY workbook
""")
