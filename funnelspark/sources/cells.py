"""Raw uploads in cell form: catalogue, validate and bind them into the five sheet tables.

A cell table holds one row per non-empty spreadsheet cell: ``workbook``,
``sheet``, ``sheet_pos`` (sheet order), ``row_num`` (0 is the header row),
``col_num``, ``text``, ``is_num`` (the cell held a number) and ``loaded_at``.
Binding turns the cells of each complete upload into one record per sheet row
(a map from header to cell) and then into the typed sheet tables that the
marketing model reads.
"""

from __future__ import annotations

import os
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from funnelspark.functions.parsing import parse_number, parse_whole
from funnelspark.operators.joins import MeasuredSide
from funnelspark.sources.sheets import SHEET_NAMES, SheetTables, conform

CELLS_SCHEMA = T.StructType([
    T.StructField("cell_id", T.LongType()), T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()), T.StructField("sheet_pos", T.IntegerType()),
    T.StructField("row_num", T.LongType()), T.StructField("col_num", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("is_num", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Required worksheets and their required headers, exact and case-sensitive,
# with the sheet-table column each header fills.
SHEET_HEADERS = {
    "Website Traffic": {
        "Week Starting": "week_starting", "Sessions": "sessions",
        "Ticket Inquiry Conversions": "ticket_inquiries", "Bounce Rate": "bounce_rate",
        "Conversion Rate": "conversion_rate",
    },
    "Social Media": {
        "Week Starting": "week_starting", "Platform": "platform", "Impressions": "impressions",
        "Engagements": "engagements", "Link Clicks": "link_clicks", "Engagement Rate": "engagement_rate",
    },
    "Email Campaigns": {
        "Send Date": "send_date", "Emails Delivered": "delivered", "Opens": "opens", "Clicks": "clicks",
        "Conversions (Ticket Inquiries)": "ticket_inquiries", "Revenue Attributed": "revenue_attributed",
        "Open Rate": "open_rate", "CTR": "ctr",
    },
    "Sales Pipeline": {
        "Lead Source": "lead_source", "Ticket Type": "ticket_type", "Deal Stage": "deal_stage",
        "Deal Value (EUR)": "deal_value", "First Contact Date": "first_contact_date",
        "Last Activity Date": "last_activity_date", "Expected Close Date": "expected_close_date",
    },
    "Ad Spend": {
        "Month": "month_label", "Platform": "platform", "Budget (EUR)": "budget", "Spend (EUR)": "spend",
        "Impressions": "impressions", "Clicks": "clicks", "CPM (EUR)": "cpm", "CPC (EUR)": "cpc",
        "Conversions": "conversions", "Cost per Conversion (EUR)": "cost_per_conversion",
    },
}

# Cell texts that a spreadsheet reader takes for a missing value.
MISSING_TOKENS = ("N/A", "n/a", "NA", "#N/A", "NULL", "null", "None", "NaN", "nan", "<NA>")

# Rows generated per task when filling in the empty rows of a sheet.
ROW_CHUNK = 100_000


def read_cells(spark: SparkSession, tables_dir: str, name: str = "workbook_cells") -> DataFrame:
    """Read a cell table stored as Parquet under ``tables_dir``."""
    return spark.read.schema(CELLS_SCHEMA).parquet(os.path.join(tables_dir, f"{name}.parquet"))


def sheet_catalog(cells: DataFrame) -> DataFrame:
    """Every sheet of every upload, in workbook order, unused sheets included."""
    sheets = cells.groupBy("workbook", "sheet").agg(F.min("sheet_pos").alias("sheet_pos"))
    in_workbook = Window.partitionBy("workbook")
    return sheets.select(
        "workbook", "sheet",
        F.row_number().over(in_workbook.orderBy("sheet_pos", "sheet")).cast("bigint").alias("position"),
        F.count(F.lit(1)).over(in_workbook).cast("bigint").alias("sheet_count"),
    )


def _required_sheets():
    return F.array(*[F.lit(s) for s in SHEET_HEADERS])


def _required_headers(sheet):
    lookup = F.create_map(*[x for s, headers in SHEET_HEADERS.items()
                            for x in (F.lit(s), F.array(*[F.lit(h) for h in headers]))])
    return F.try_element_at(lookup, sheet)


def workbook_validation(cells: DataFrame) -> DataFrame:
    """Uploads that miss a required sheet (header NULL) or a required header of a present sheet."""
    present = cells.select("workbook", "sheet").distinct()
    workbooks = cells.select("workbook").distinct()
    missing_sheets = (
        workbooks.select("workbook", F.explode(_required_sheets()).alias("sheet"))
        .join(present, ["workbook", "sheet"], "left_anti")
        .select("workbook", "sheet", F.lit(None).cast("string").alias("header"))
    )
    headers = cells.where(F.col("row_num") == 0).select("workbook", "sheet", F.col("text").alias("header"))
    missing_headers = (
        present.where(F.col("sheet").isin(*SHEET_HEADERS))
        .select("workbook", "sheet", F.explode(_required_headers(F.col("sheet"))).alias("header"))
        .join(headers, ["workbook", "sheet", "header"], "left_anti")
    )
    return missing_sheets.unionByName(missing_headers)


def complete_upload_cells(cells: DataFrame, validation: DataFrame) -> DataFrame:
    """Cells of the required sheets of uploads that passed validation."""
    held_back = MeasuredSide(validation.select("workbook").distinct())
    return held_back.anti_join(cells.where(F.col("sheet").isin(*SHEET_HEADERS)), "workbook")


def column_names(cells: DataFrame) -> DataFrame:
    """``header``: the name of each column of each sheet (``workbook``, ``sheet``, ``col_num``).

    A name is the text of the header cell. Where a text repeats, the leftmost column keeps it, and the
    others become ``text.1``, ``text.2`` and so on, without names that other columns have.
    """
    listed = cells.where(F.col("row_num") == 0).groupBy("workbook", "sheet").agg(
        F.sort_array(F.collect_list(F.struct("col_num", F.col("text").alias("header")))).alias("columns"))
    listed = listed.withColumn("texts", F.col("columns.header"))
    empty = F.array().cast("array<struct<col_num:int,header:string>>")

    def add(done: Column, column: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(1), F.size("texts")), lambda k: F.concat(column["header"], F.lit("."), k))
        free = F.get(F.filter(numbered, lambda name: ~F.array_contains(done["taken"], name)), F.lit(0))
        leftmost = ~F.exists(done["named"], lambda c: c["header"] == column["header"])
        name = F.when(leftmost, column["header"]).otherwise(free)
        return F.struct(F.concat(done["taken"], F.array(name)).alias("taken"), F.concat(done["named"], F.array(
            F.struct(column["col_num"].alias("col_num"), name.alias("header")))).alias("named"))

    named = F.aggregate("columns", F.struct(F.col("texts").alias("taken"), empty.alias("named")), add, lambda done: done["named"])
    repeats = F.size(F.array_distinct("texts")) < F.size("texts")
    return listed.select("workbook", "sheet", F.inline(F.when(repeats, named).otherwise(F.col("columns"))))


def bind_workbook_rows(cells: DataFrame, validation: DataFrame) -> DataFrame:
    """One record per data row of the required sheets of complete uploads.

    ``fields`` maps each header of the sheet to the (text, is_num) of the row's
    cell in that column; absent cells and missing-value tokens are left out.
    Rows without any cell, up to the last row holding one, get an empty map.
    Columns that share a header get names of their own (see :func:`column_names`).
    """
    usable = complete_upload_cells(cells, validation)
    headers = column_names(usable)
    # Header lists are small (one row per sheet column); broadcasting them keeps
    # the cells of a very large upload from meeting in one join partition.
    entries = (
        MeasuredSide(headers).join(
            usable.where((F.col("row_num") >= 1) & ~F.col("text").isin(*MISSING_TOKENS)),
            ["workbook", "sheet", "col_num"])
        .groupBy("workbook", "sheet", "row_num")
        .agg(F.map_from_entries(F.collect_list(F.struct(
            "header", F.struct("text", "is_num")))).alias("fields"))
    )
    last_rows = usable.groupBy("workbook", "sheet").agg(F.max("row_num").alias("last_row")) \
        .where(F.col("last_row") >= 1)
    chunks = (
        last_rows.select("workbook", "sheet", "last_row",
                         F.explode(F.sequence(F.lit(0).cast("bigint"),
                                              ((F.col("last_row") - 1) / ROW_CHUNK).cast("bigint")))
                         .alias("chunk"))
        .repartition("workbook", "sheet", "chunk")
    )
    all_rows = chunks.select(
        "workbook", "sheet",
        F.explode(F.sequence(F.col("chunk") * ROW_CHUNK + 1,
                             F.least(F.col("last_row"), (F.col("chunk") + 1) * ROW_CHUNK))).alias("row_num"),
    )
    empty = F.create_map().cast("map<string,struct<text:string,is_num:boolean>>")
    return (
        all_rows.join(entries, ["workbook", "sheet", "row_num"], "left")
        .select("workbook", "sheet", "row_num", F.coalesce(F.col("fields"), empty).alias("fields"))
    )


# Sheet-table columns read as whole numbers from their cell text.
_WHOLE_COLUMNS = {"sessions", "ticket_inquiries", "impressions", "engagements", "link_clicks",
                  "delivered", "opens", "clicks"}
# Rate columns whose cell type is kept beside the text.
_FLAGGED_COLUMNS = {"engagement_rate", "open_rate", "ctr"}


def bound_sheet_tables(records: DataFrame, cells: DataFrame) -> SheetTables:
    """The five raw sheet tables from bound records, typed as the worksheet tables.

    ``row_id`` is the sheet row number and ``loaded_at`` the upload's load
    time. Count cells that are not whole numbers become NULL, and so do revenue cells that are no numbers; text
    columns keep the cell text; columns the sheets lack stay NULL.
    """
    loads = MeasuredSide(cells.groupBy("workbook").agg(F.max("loaded_at").alias("loaded_at")))
    with_load = loads.join(records, "workbook")
    tables = {}
    for table, sheet in SHEET_NAMES.items():
        rows = with_load.where(F.col("sheet") == sheet)
        columns = {"row_id": F.col("row_num"), "workbook": F.col("workbook"), "loaded_at": F.col("loaded_at")}
        for header, column in SHEET_HEADERS[sheet].items():
            cell = F.try_element_at(F.col("fields"), F.lit(header))
            text = cell.getField("text")
            if column in _WHOLE_COLUMNS and table != "ad_spend":
                columns[column] = parse_whole(text)
            elif column == "revenue_attributed":
                columns[column] = parse_number(text).try_cast("decimal(18,4)")
            else:
                columns[column] = text
            if column in _FLAGGED_COLUMNS:
                columns[f"{column}_is_num"] = cell.getField("is_num")
        tables[table] = conform(rows.select(*[v.alias(k) for k, v in columns.items()]), table)
    return SheetTables(**tables)


# Reference SQL (DuckDB, raw tables as views) for tests of the functions above.
SHEET_CATALOG_SQL = """
SELECT workbook, sheet,
       CAST(row_number() OVER (PARTITION BY workbook ORDER BY sheet_pos, sheet) AS BIGINT) AS position,
       CAST(count(*) OVER (PARTITION BY workbook) AS BIGINT) AS sheet_count
FROM (SELECT workbook, sheet, min(sheet_pos) AS sheet_pos FROM workbook_cells GROUP BY workbook, sheet)
"""

_REQUIRED_VALUES = ", ".join(
    f"('{sheet}', '{header}')" for sheet, headers in SHEET_HEADERS.items() for header in headers)
_SHEET_VALUES = ", ".join(f"('{sheet}')" for sheet in SHEET_HEADERS)

_VALIDATION_CTE = f"""
WITH required(sheet, header) AS (VALUES {_REQUIRED_VALUES}),
required_sheets(sheet) AS (VALUES {_SHEET_VALUES}),
present AS (SELECT DISTINCT workbook, sheet FROM workbook_cells),
workbooks AS (SELECT DISTINCT workbook FROM workbook_cells),
validation AS (
  SELECT w.workbook, r.sheet, CAST(NULL AS VARCHAR) AS header
  FROM workbooks w CROSS JOIN required_sheets r
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.workbook = w.workbook AND p.sheet = r.sheet)
  UNION ALL
  SELECT p.workbook, p.sheet, r.header
  FROM present p JOIN required r ON r.sheet = p.sheet
  WHERE NOT EXISTS (SELECT 1 FROM workbook_cells c WHERE c.workbook = p.workbook AND c.sheet = p.sheet
                    AND c.row_num = 0 AND c.text = r.header)
)
"""

WORKBOOK_VALIDATION_SQL = _VALIDATION_CTE + "SELECT * FROM validation"

_MISSING = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

BIND_WORKBOOK_ROWS_SQL = _VALIDATION_CTE + f"""
, usable AS (
  SELECT * FROM workbook_cells
  WHERE sheet IN (SELECT sheet FROM required_sheets)
    AND workbook NOT IN (SELECT workbook FROM validation)
), headers AS (
  SELECT workbook, sheet, text AS header, min(col_num) AS col_num FROM usable WHERE row_num = 0
  GROUP BY workbook, sheet, text
), entries AS (
  SELECT u.workbook, u.sheet, u.row_num,
         map_from_entries(list(struct_pack(key := h.header,
                                           value := struct_pack(text := u.text, is_num := u.is_num)))) AS fields
  FROM usable u JOIN headers h ON h.workbook = u.workbook AND h.sheet = u.sheet AND h.col_num = u.col_num
  WHERE u.row_num >= 1 AND u.text NOT IN ({_MISSING})
  GROUP BY u.workbook, u.sheet, u.row_num
), row_numbers AS (
  SELECT workbook, sheet, CAST(unnest(range(1, max(row_num) + 1)) AS BIGINT) AS row_num
  FROM usable GROUP BY workbook, sheet
)
SELECT r.workbook, r.sheet, r.row_num, coalesce(e.fields, MAP {{}}) AS fields
FROM row_numbers r LEFT JOIN entries e
  ON e.workbook = r.workbook AND e.sheet = r.sheet AND e.row_num = r.row_num
"""
