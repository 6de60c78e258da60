"""From uploaded spreadsheet files to the marketing model, one result for each file.

Every file is an upload of its own, told apart by its ``file_id``, which takes the place of the workbook's name
in all steps. So a file that is damaged, incomplete or rejected leaves the results of the others as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.operators.kpis import KPI_ROWS
from funnelspark.plans import bundle
from funnelspark.plans.model import MarketingModel
from funnelspark.session import checkpoint_dir
from funnelspark.sources import cells
from funnelspark.sources.xlsx import scan_files

# The first of these that holds is a file's status; a file for which none holds is modelled.
FAULTS = ("unreadable", "incomplete", "rejected")
MODELLED = "modelled"

# Headline figures of a file: name, type and the KPI that it shows.
FIGURES = (("sessions", "bigint", "web_sessions"), ("email_revenue", "double", "email_revenue_attributed"),
           ("ad_spend", "double", "ad_spend"), ("won", "bigint", "sales_won"), ("revenue_won", "double", "sales_revenue_won"))


def model_from_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the eight model tables of all usable ``files``; returns each file's status and headline figures.

    ``files`` has ``file_id`` (unique), ``workbook`` (the file's name, which may repeat), ``content`` and ``loaded_at``. A run
    writes a folder of its own and readers take the newest, so running again doubles nothing.
    """
    spark = files.sparkSession
    checkpoint_dir(spark)
    scanned = scan_files(files).checkpoint()  # files are unpacked once
    read = scanned.filter("problem is null").withColumn("workbook", F.col("file_id").cast("string"))
    validation = cells.workbook_validation(read)
    records = cells.bind_workbook_rows(read, validation).checkpoint()
    model = MarketingModel(cells.bound_sheet_tables(records, read))
    bundle.write_bundle(spark, {name: getattr(model, name) for name in bundle.CLEAN_TABLES}, output_dir, files=files)

    found = {"unreadable": scanned.filter("problem is not null").select("file_id"),
             "incomplete": validation.select(F.col("workbook").cast("bigint").alias("file_id")),
             "rejected": model.rejected_workbooks.select(F.col("workbook").cast("bigint").alias("file_id")),
             MODELLED: read.select("file_id")}
    ranked = reduce(DataFrame.union, [ids.withColumn("rank", F.lit(k)) for k, ids in enumerate(found.values())])
    first = ranked.groupBy("file_id").agg(F.min("rank").alias("rank"))
    # A file without any cell misses every sheet.
    status = F.coalesce(F.get(F.array(*map(F.lit, found)), F.col("rank")), F.lit("incomplete"))

    figures = bundle.read_model_bundle(spark, output_dir)["kpi_summary"].groupBy("file_id").agg(*[
        F.max(F.when(F.col("position") == 1 + [row[2] for row in KPI_ROWS].index(kpi), F.col("value"))).cast(kind).alias(name)
        for name, kind, kpi in FIGURES])
    return (
        files.select("file_id", "workbook").join(first, "file_id", "left").withColumn("status", status)
        .join(figures, "file_id", "left")
        .select("file_id", "workbook", "status", *[
            F.when(F.col("status") == MODELLED, F.coalesce(name, F.lit(0).cast(kind))).alias(name) for name, kind, _ in FIGURES])
    )
