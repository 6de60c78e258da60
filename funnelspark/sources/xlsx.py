"""Read uploaded spreadsheet workbooks (.xlsx), from a table or a folder, into one row per cell.

An .xlsx file is a zip of XML parts and can't be split, so a task unpacks one file at a time. It
takes out the parts as they stand there: raw cells, shared strings and number formats. What a cell says
follows from them in column expressions. Uploads are small, and many files spread over all tasks.

The result has the columns of the cell table that the upload
job reads (see :mod:`funnelspark.sources.cells`), with ``cell_id`` unique per
run; in a folder, ``loaded_at`` is the file's modification time.

Cell rules, as a spreadsheet reader applies them: shared, inline and formula
strings become text, without reading aids; numbers keep their stored text and ``is_num`` true;
dates, and numbers styled as dates, become ISO dates (``yyyy-MM-dd``, with `` HH:mm:ss``
when there is a time of day), honouring the 1904 date system; booleans become
``TRUE``/``FALSE``; empty cells and errors of formulas are absent.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Built-in number formats that show dates or times (ECMA-376, part 1, 18.8.30).
BUILTIN_DATE_FORMATS = (14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47)
LAST_SERIAL = 2_958_465  # 9999-12-31, the last day that a date cell can show

_FILE = ("file_id", "workbook", "content", "loaded_at")
_CELL = {"sheet": pa.string(), "sheet_pos": pa.int32(), "row_num": pa.int64(), "col_num": pa.int32(),
         "kind": pa.string(), "raw": pa.string(), "style": pa.int32()}
_PARTS = ("date1904 boolean, strings array<string>, formats array<string>, cells array<struct<sheet:string,sheet_pos:int,"
          "row_num:bigint,col_num:int,kind:string,raw:string,style:int>>, problem string")

# What damaged, encrypted or incomplete files raise.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, TypeError,
               OverflowError, EOFError, RuntimeError)


def _column_index(ref: str) -> int:
    index = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(element) -> str:
    """The text of a string, whole or in formatted runs; reading aids beside them are no part of it."""
    return "".join(t.text or "" for t in (*element.findall("{*}t"), *element.findall("{*}r/{*}t")))


def _formats(archive: zipfile.ZipFile) -> list[str]:
    """The number format of each cell style: its own code, or the number of a built-in one."""
    if "xl/styles.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    own = {f.get("numFmtId"): f.get("formatCode", "") for f in root.findall("{*}numFmts/{*}numFmt")}
    return [own.get(style.get("numFmtId", "0"), style.get("numFmtId", "0")) for style in root.findall("{*}cellXfs/{*}xf")]


def workbook_parts(content: bytes) -> tuple[bool, list[str], list[str], list[tuple]]:
    """Whether dates count from 1904, the shared strings, the number formats, and the cells as in ``_CELL``."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    settings = workbook.find("{*}workbookPr")
    date1904 = settings is not None and settings.get("date1904") in ("1", "true")
    links = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {link.get("Id"): link.get("Target") for link in links.findall("{*}Relationship")}
    strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        strings = [_text(item) for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml")).findall("{*}si")]
    sheets = workbook.findall("{*}sheets/{*}sheet")
    if not sheets:
        raise ValueError("the workbook has no sheets")
    cells = []
    for position, sheet in enumerate(sheets, start=1):
        target = targets[next(value for name, value in sheet.items() if name.endswith("}id"))]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        row_index = -1
        for row in ElementTree.fromstring(archive.read(part)).findall("{*}sheetData/{*}row"):
            # Positions are optional; without one, a row or cell follows its predecessor.
            row_index = int(row.get("r")) - 1 if row.get("r") else row_index + 1
            col_index = -1
            for cell in row.findall("{*}c"):
                col_index = _column_index(cell.get("r")) if cell.get("r") else col_index + 1
                value, inline = cell.find("{*}v"), cell.find("{*}is")
                raw = _text(inline) if inline is not None else value.text if value is not None else None
                if raw:
                    cells.append((sheet.get("name"), position, row_index, col_index, cell.get("t", "n"), raw, int(cell.get("s", "0"))))
    return date1904, strings, _formats(archive), cells


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each file, or the ``problem`` that keeps it from being read."""
    for batch in batches:
        for k in range(batch.num_rows):
            file, problem = batch.slice(k, 1), None
            try:
                date1904, strings, formats, cells = workbook_parts(file.column(2)[0].as_py())
            except _UNREADABLE as error:
                date1904, strings, formats, cells, problem = False, [], [], [], f"{type(error).__name__}: {error}"
            columns = [pa.array(values, kind) for values, kind in zip(zip(*cells) if cells else [()] * len(_CELL), _CELL.values())]
            listed = pa.ListArray.from_arrays(pa.array([0, len(cells)], pa.int32()), pa.StructArray.from_arrays(columns, list(_CELL)))
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [file.column(0), file.column(1), file.column(3), pa.array([date1904]), pa.array([strings], texts),
                 pa.array([formats], texts), listed, pa.array([problem], pa.string())],
                ["file_id", "workbook", "loaded_at", "date1904", "strings", "formats", "cells", "problem"])


def _shows_date(code: Column) -> Column:
    """Whether a number format shows a date or a time, apart from quoted text, colours and escaped letters."""
    plain = F.lower(F.regexp_replace(code, r'"[^"]*"|\[[^\]]*\]|\\.', ""))
    return code.isin(*map(str, BUILTIN_DATE_FORMATS)) | plain.rlike("[ymdhs]")


def _date_text(serial: Column) -> Column:
    """A day number with its fraction as ISO text; from 1900, day 60 is a 29 February that never was."""
    days = F.when(F.col("date1904"), serial + 1462).when(serial >= 60, serial).otherwise(serial + 1)
    seconds = F.round(days * 86_400).cast("bigint")
    day = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(seconds / 86_400).cast("int")).cast("string")
    rest = F.pmod(seconds, F.lit(86_400))
    time = F.format_string(" %02d:%02d:%02d", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.concat(day, F.when(rest == 0, "").otherwise(time))


def _resolved(cell: Column) -> Column:
    """The text of a raw cell, and whether it holds a number."""
    kind, raw = cell["kind"], cell["raw"]
    serial = raw.try_cast("double")
    is_date = F.coalesce(F.get("shows_date", cell["style"]), F.lit(False)) & serial.between(0, LAST_SERIAL)
    is_number = ~kind.isin("s", "str", "inlineStr", "b", "d", "e")
    text = (
        F.when(kind == "s", F.get("strings", raw.try_cast("int")))
        .when(kind == "b", F.when(raw == "1", "TRUE").otherwise("FALSE"))
        .when(kind == "d", F.regexp_replace(F.regexp_replace(raw, "[TZ]", " "), r"( 00:00(:00)?)?(\.\d+)? *$", ""))
        .when(is_number & is_date, _date_text(serial))
        .when(kind != "e", raw))
    return F.struct(*[cell[name].alias(name) for name in ("sheet", "sheet_pos", "row_num", "col_num")],
                    text.alias("text"), (is_number & ~F.coalesce(is_date, F.lit(False))).alias("is_num"))


def _decoded(files: DataFrame) -> DataFrame:
    kind = files.schema["file_id"].dataType.simpleString()
    parts = files.select(*_FILE).mapInArrow(_unpacked, f"file_id {kind}, workbook string, loaded_at timestamp_ntz, {_PARTS}")
    rows = parts.withColumn("shows_date", F.transform("formats", _shows_date)).select(
        "file_id", "workbook", "loaded_at", "problem", F.inline_outer(F.transform("cells", _resolved)))
    return rows.filter("text <> '' or problem is not null")


def scan_files(files: DataFrame) -> DataFrame:
    """One row per non-empty cell of every workbook in ``files`` (``file_id``, ``workbook``, ``content``, ``loaded_at``).

    Two files of one name stay apart by their ``file_id``. A file that can't be read gives one row
    without a cell that names the ``problem``.
    """
    return _decoded(files).withColumn("cell_id", F.monotonically_increasing_id()).select(
        "cell_id", "file_id", "workbook", "sheet", "sheet_pos", "row_num", "col_num", "text", "is_num", "loaded_at", "problem")


def _folder(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.col("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("workbook"), "content",
                        F.col("modificationTime").cast("timestamp_ntz").alias("loaded_at"))


def workbook_scan(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per non-empty cell of every workbook under ``path``, header rows and all sheets included.

    Files that can't be read have no cells; ``unreadable_workbooks`` lists them.
    """
    cells = _decoded(_folder(spark, path, pattern)).filter("problem is null")
    return cells.withColumn("cell_id", F.monotonically_increasing_id()).select(
        "cell_id", "workbook", "sheet", "sheet_pos", "row_num", "col_num", "text", "is_num", "loaded_at")


def unreadable_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """``path``, ``workbook``, ``loaded_at`` and ``problem`` of every file that can't be read as a workbook."""
    return _decoded(_folder(spark, path, pattern)).filter("problem is not null").select(F.col("file_id").alias("path"), "workbook", "loaded_at", "problem")
