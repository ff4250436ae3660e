"""Reading real workbook files: a minimal .xlsx package is written by the test (made-up content)."""

import os
import zipfile

from creditlens.plans import workbooks
from creditlens.sources.workbooks import UNREADABLE, read_workbook_cells, start_workbook_file_ingest

_WB = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>
<sheet name="Summary" sheetId="1" r:id="rId1"/><sheet name="Analysis" sheetId="2" r:id="rId2"/></sheets></workbook>"""
_RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>"""
_STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>"""
_STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Name of the Account Holder</t></si><si><t>Example Holder</t></si></sst>"""
_SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>"""


def write_xlsx(path, analysis_rows):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", _WB)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/styles.xml", _STYLES)
        z.writestr("xl/sharedStrings.xml", _STRINGS)
        z.writestr("xl/worksheets/sheet1.xml", _SHEET.format(rows='<row r="1"><c r="A1" t="inlineStr"><is><t>noise</t></is></c></row>'))
        z.writestr("xl/worksheets/sheet2.xml", _SHEET.format(rows=analysis_rows))


def test_reads_analysis_cells_of_kept_files_only(spark, scratch):
    folder = os.path.join(scratch, "Officer")
    os.makedirs(os.path.join(folder, "nested"))
    rows = ('<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c></row>'
            '<row r="9"><c r="C9" s="1"><v>43466</v></c><c r="D9" t="inlineStr"><is><t>TOTAL</t></is></c></row>'
            '<row r="10"><c r="C10"><v>4.5</v></c><c r="D10" t="b"><v>1</v></c></row>')
    write_xlsx(os.path.join(folder, "a.xlsx"), rows)
    write_xlsx(os.path.join(folder, "~$a.xlsx"), rows)
    write_xlsx(os.path.join(folder, "nested", "b.xlsx"), rows)
    with open(os.path.join(folder, "a_export.csv"), "w") as f:
        f.write("x\n")
    cells = read_workbook_cells(spark, [folder])
    got = sorted((r.path.rsplit("/", 2)[-2:], r.sheet, r.row, r.col, r.value) for r in cells.collect())
    assert got == [
        (["Officer", "a.xlsx"], "Analysis", 2, 2, "Name of the Account Holder"),
        (["Officer", "a.xlsx"], "Analysis", 2, 3, "Example Holder"),
        (["Officer", "a.xlsx"], "Analysis", 9, 3, "2019-01-01"),
        (["Officer", "a.xlsx"], "Analysis", 9, 4, "TOTAL"),
        (["Officer", "a.xlsx"], "Analysis", 10, 3, "4.5"),
        (["Officer", "a.xlsx"], "Analysis", 10, 4, "TRUE"),
    ]
    head = workbooks.header(cells).first()
    assert head.holder_name == "Example Holder" and head.header_ok is False


def test_files_that_arrive_are_decoded_once_and_broken_ones_set_aside(spark, scratch):
    landing, out = os.path.join(scratch, "landing", "Officer"), os.path.join(scratch, "out")
    os.makedirs(landing)
    row = '<row r="2"><c r="B2" t="s"><v>0</v></c></row>'
    for name in ("first.xlsx", "second.xlsx"):
        write_xlsx(os.path.join(landing, name), row)
        with open(os.path.join(landing, f"broken-{name}"), "wb") as f:
            f.write(b"deliberately not a workbook, made up for this test")
        start_workbook_file_ingest(spark, f"{scratch}/landing/*", checkpoint=f"{scratch}/checkpoint",
                                   output=out).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.sheet) for r in rows) == [
        ("broken-first.xlsx", UNREADABLE), ("broken-second.xlsx", UNREADABLE),
        ("first.xlsx", "Analysis"), ("second.xlsx", "Analysis")]
