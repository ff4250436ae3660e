"""Tables in spreadsheet files: written by tasks, read by column name (made-up records)."""

import os
import zipfile

import pytest

from creditlens import jobs
from creditlens.plans import grades
from creditlens.sources.sheets import column_letters, read_sheets, sheet_records, workbook, write_sheets
from creditlens.sources.tables import Lake
from creditlens.sources.workbooks import UNREADABLE, read_workbook_cells
from tests.compare import assert_same_rows, data_dir

RECORDS = [("a", " Kept  as is ", 12), ("a", " Kept  as is ", 12), ("b", None, None), ("<&>", 'x"\r\ny', -3)]


def test_records_survive_any_layout_of_files(spark, scratch):
    table = spark.createDataFrame(RECORDS, "code string, remark string, number long")
    want = sorted(((c, r, None if n is None else str(n)) for c, r, n in RECORDS), key=str)
    for i, (layout, files) in enumerate([(table.coalesce(1), 1), (table.repartition(3), None),
                                         (table.select("number", "remark", "code").coalesce(1), 1)]):
        folder = os.path.join(scratch, str(i))
        written = write_sheets(layout, folder)
        assert files is None or written == files
        got = read_sheets(spark, [folder], ["code", "remark", "number"]).collect()
        assert sorted(map(tuple, got), key=str) == want
    assert write_sheets(table.coalesce(1), os.path.join(scratch, "small"), file_rows=3) == 2
    assert read_sheets(spark, [os.path.join(scratch, "small")], ["remark"]).count() == 4


def test_a_missing_or_repeated_header_is_an_error(spark, scratch):
    columns = ["loan_code", "grade"]
    assert sheet_records("f", workbook(["grade", "more", "loan_code"], [("AA", 1, "L1")]), columns) == [("L1", "AA")]
    for header in (["loan_code", "Grade"], ["loan_code", "grade", "grade"], []):
        with pytest.raises(ValueError, match="f: no single column named .*grade"):
            sheet_records("f", workbook(header, []), columns)
    write_sheets(spark.createDataFrame([("L1",)], "loan_code string"), scratch)
    with pytest.raises(Exception, match="no single column named grade"):
        read_sheets(spark, [scratch], columns).collect()


def test_column_letters():
    assert [column_letters(n) for n in (1, 26, 27, 702, 703)] == ["A", "Z", "AA", "ZZ", "AAA"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grade_features_from_files_equal_those_from_the_table(spark, scratch, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    write_sheets(Lake(spark, root).grades.repartition(4), scratch, file_rows=50)
    got = grades.grade_features_from_sheets(spark, jobs.development_base(spark, root), [scratch])
    assert_same_rows(got.toPandas(), jobs.grade_features(spark, root).toPandas())


def test_damaged_workbooks_do_not_end_the_job(spark, scratch):
    whole = workbook(["a"], [("b",)] * 500, sheet="Analysis")
    at = whole.index(b"xl/worksheets/sheet1.xml") + 60
    # Deliberately corrupted for this test: bytes inside the compressed sheet are overwritten.
    with open(os.path.join(scratch, "damaged.xlsx"), "wb") as f:
        f.write(whole[:at] + b"\xff" * 40 + whole[at + 40:])
    with zipfile.ZipFile(os.path.join(scratch, "other.xlsx"), "w") as z:
        z.writestr("xl/workbook.xml", "<workbook/>")
    with open(os.path.join(scratch, "whole.xlsx"), "wb") as f:
        f.write(whole)
    sheets = {(r.path.rsplit("/", 1)[1], r.sheet) for r in read_workbook_cells(spark, [scratch]).collect()}
    assert sheets == {("damaged.xlsx", UNREADABLE), ("other.xlsx", UNREADABLE), ("whole.xlsx", "Analysis")}
