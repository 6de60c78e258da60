"""Workbook files with optional parts left out, error cells and damage; all contents are made up for the test."""

import zipfile

from funnelspark.plans.bundle import read_model_bundle
from funnelspark.plans.uploads import model_from_files
from funnelspark.sources.cells import SHEET_HEADERS
from funnelspark.sources.xlsx import scan_files, unreadable_workbooks, workbook_scan

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_workbook(path, rows):
    with zipfile.ZipFile(path, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>'
                                         '<sheet name="Ads" sheetId="1" r:id="a"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Target="worksheets/one.xml"/></Relationships>')
        file.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')


def test_a_broken_file_is_listed_and_the_others_are_read(spark, tmp_path):
    write_workbook(tmp_path / "good.xlsx", '<row><c t="str"><v>Spend</v></c><c t="str"><v>Clicks</v></c></row>'
                                           '<row><c t="e"><v>#REF!</v></c><c><v>7</v></c></row>'
                                           '<row r="5"><c r="C5"><v>8</v></c><c><v>9</v></c></row>')
    (tmp_path / "broken.xlsx").write_bytes(b"not a workbook")
    found = workbook_scan(spark, str(tmp_path)).select("workbook", "row_num", "col_num", "text").collect()
    assert sorted(map(tuple, found)) == [
        ("good.xlsx", 0, 0, "Spend"), ("good.xlsx", 0, 1, "Clicks"), ("good.xlsx", 1, 1, "7"),
        ("good.xlsx", 4, 2, "8"), ("good.xlsx", 4, 3, "9")]
    broken = unreadable_workbooks(spark, str(tmp_path)).collect()
    assert [(r.workbook, r.problem.split(":")[0]) for r in broken] == [("broken.xlsx", "BadZipFile")]


def test_files_of_one_name_in_a_table_stay_apart(spark, tmp_path):
    write_workbook(tmp_path / "a.xlsx", '<row><c><v>7</v></c></row>')
    content = (tmp_path / "a.xlsx").read_bytes()
    files = spark.createDataFrame([(1, "a.xlsx", content), (2, "a.xlsx", content), (3, "a.xlsx", content[:90])],
                                  "file_id long, workbook string, content binary").selectExpr("*", "timestamp_ntz'2026-01-05 10:00:00' as loaded_at")
    found = {r.file_id: (r.workbook, r.text, r.problem is None) for r in scan_files(files).collect()}
    assert found == {1: ("a.xlsx", "7", True), 2: ("a.xlsx", "7", True), 3: ("a.xlsx", None, False)}


STRICT = "http://purl.oclc.org/ooxml/spreadsheetml/main"


def sheet_file(path, sheets, main=MAIN, links=LINKS, strings="", styles=""):
    """A workbook file with the given XML rows for each sheet name."""
    with zipfile.ZipFile(path, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{k}" r:id="r{k}"/>' for k, name in enumerate(sheets)) + "</sheets></workbook>")
        file.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">' + "".join(
            f'<Relationship Id="r{k}" Target="worksheets/s{k}.xml"/>' for k in range(len(sheets))) + "</Relationships>")
        file.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{strings}</sst>')
        file.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}">{styles}</styleSheet>')
        for k, rows in enumerate(sheets.values()):
            file.writestr(f"xl/worksheets/s{k}.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return path.read_bytes()


def upload_table(spark, contents):
    rows = [(k, "same name.xlsx", content) for k, content in enumerate(contents)]
    files = spark.createDataFrame(rows, "file_id long, workbook string, content binary")
    return files.selectExpr("*", "timestamp_ntz'2026-01-05 10:00:00' as loaded_at")


def test_strict_files_date_cells_and_reading_aids(spark, tmp_path):
    styles = ('<numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/><numFmt numFmtId="171" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/><xf numFmtId="22"/></cellXfs>')
    strings = "<si><t>東京</t><rPh sb='0' eb='2'><t>トウキョウ</t></rPh></si><si><r><t>two </t></r><r><t>runs</t></r></si>"
    row = ('<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="d" s="1"><v>2026-01-05T00:00:00</v></c>'
           '<c t="d"><v>2026-01-05T09:30:00Z</v></c><c s="1"><v>45936</v></c><c s="2"><v>45936</v></c><c s="3"><v>59.25</v></c>'
           '<c s="1"><v>60</v></c><c s="1"><v>61</v></c><c s="3"><v>0.999999999</v></c></row>')
    content = sheet_file(tmp_path / "a.xlsx", {"Ads": row}, STRICT, "http://purl.oclc.org/ooxml/officeDocument/relationships", strings, styles)
    found = {r.col_num: (r.text, r.is_num) for r in scan_files(upload_table(spark, [content])).collect()}
    assert found == {0: ("東京", False), 1: ("two runs", False), 2: ("2026-01-05", False), 3: ("2026-01-05 09:30:00", False),
                     4: ("2025-10-06", False), 5: ("45936", True), 6: ("1900-02-28 06:00:00", False), 7: ("1900-02-28", False),
                     8: ("1900-03-01", False), 9: ("1900-01-01", False)}


def test_each_file_gets_its_own_status_and_figures(spark, tmp_path):
    def text_rows(*rows):
        return "".join("<row>" + "".join(f'<c t="str"><v>{v}</v></c>' for v in row) + "</row>" for row in rows)

    def upload(name, week="2025-10-06", sessions="100", leave_out=""):
        data = {"Website Traffic": [[week, sessions, "4", "0.4", "2"]], "Email Campaigns": [["2025-10-07", "9", "4", "1", "1", "12.50", "4%", "1%"]],
                "Sales Pipeline": [["LinkedIn", "Delegate", "Closed Won", "250.25", "", "", ""]],
                "Ad Spend": [["Oct 2025", "Ads", "5", "40.5", "3", "2", "1", "2", "8", "5"]]}
        return sheet_file(tmp_path / name, {sheet: text_rows(list(headers), *data.get(sheet, []))
                                            for sheet, headers in SHEET_HEADERS.items() if sheet != leave_out})

    good, other = upload("good.xlsx"), upload("other.xlsx", sessions="7")
    contents = [good, good[:200], upload("part.xlsx", leave_out="Ad Spend"), upload("bad.xlsx", week="TBD"), other,
                sheet_file(tmp_path / "empty.xlsx", {"Ads": ""})]
    out = str(tmp_path / "out")
    expected = {(0, "modelled", 100, 12.5, 40.5, 1, 250.25), (1, "unreadable", *[None] * 5), (2, "incomplete", *[None] * 5),
                (3, "rejected", *[None] * 5), (4, "modelled", 7, 12.5, 40.5, 1, 250.25), (5, "incomplete", *[None] * 5)}
    for _ in range(2):  # a second run doubles nothing
        found = model_from_files(upload_table(spark, contents), out)
        assert {(r[0], *r[2:]) for r in found.collect()} == expected
        tables = read_model_bundle(spark, out)
        assert len(tables) == 8 and tables["kpi_summary"].count() == 38
        for table in tables.values():
            assert {(r.file_id, r.workbook) for r in table.select("file_id", "workbook").collect()} <= {(0, "same name.xlsx"), (4, "same name.xlsx")}
