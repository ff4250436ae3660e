"""Tables kept in spreadsheet files: one header row with column names, and a row for each record below it.

Such files are filled in by hand, so columns are found by name wherever they
stand, and anything else in a file is ignored. Files are read and written by
tasks, each file whole by one task.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from numbers import Number
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from creditlens.sources.workbooks import decode_cells, list_workbooks, sheet_names

#: Records of one written file, at most.
FILE_ROWS = 50_000
_PACKAGE = {
    "[Content_Types].xml": (
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml"'
        ' ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>'),
    "_rels/.rels": (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1"'
        ' Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
        '</Relationships>'),
    "xl/_rels/workbook.xml.rels": (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1"'
        ' Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
        '</Relationships>'),
}
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def column_letters(number: int) -> str:
    """The letters of a 1-based column number."""
    letters = ""
    while number:
        number, rest = divmod(number - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def _cell(row: int, column: int, value: object) -> str:
    if value is None or value != value:
        return ""
    at = f'{column_letters(column)}{row}'
    if isinstance(value, Number) and not isinstance(value, bool):
        return f'<c r="{at}"><v>{value}</v></c>'
    text = escape(str(value), {"\r": "&#13;"})
    return f'<c r="{at}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook(columns: list[str], records: list[tuple], sheet: str = "Sheet1") -> bytes:
    """A workbook file with one sheet: the column names, then a row for each record; nulls are empty cells."""
    rows = [f'<row r="{i}">{"".join(_cell(i, j, v) for j, v in enumerate(r, 1))}</row>'
            for i, r in enumerate([columns, *records], 1)]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in _PACKAGE.items():
            z.writestr(name, text)
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets><sheet name={quoteattr(sheet)}'
                                      ' sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
    return out.getvalue()


def write_sheets(table: DataFrame, folder: str, *, file_rows: int = FILE_ROWS) -> int:
    """Write ``table`` as workbook files into ``folder`` on storage that all tasks reach; returns their number.

    Each partition becomes one or more files of at most ``file_rows`` records.
    A file appears under its name only once it is complete, so a task that is
    run again replaces its files instead of adding to them.
    """
    columns = table.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, files, waiting = TaskContext.get().partitionId(), 0, []
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)

        def save(records: list[tuple]) -> None:
            unfinished = f"{base}/_{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                out.write(workbook(columns, records))
            store.move(unfinished, f"{base}/part-{partition:05d}-{files:05d}.xlsx")

        for batch in batches:
            waiting += zip(*(column.to_pylist() for column in batch.columns))
            while len(waiting) >= file_rows:
                save(waiting[:file_rows])
                files, waiting = files + 1, waiting[file_rows:]
        if waiting:
            save(waiting)
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return table.mapInArrow(write, "files long").groupBy().sum("files").first()[0] or 0


def sheet_records(path: str, content: bytes, columns: list[str]) -> list[tuple]:
    """The records of a file's first sheet, as text, with the named columns; absent cells are null.

    The first row with a cell holds the names. A name that is missing or
    stands there twice is an error.
    """
    rows: dict[int, dict[int, str]] = defaultdict(dict)
    for _, _, row, column, value in decode_cells(path, content, {sheet_names(content)[0]}):
        rows[row][column] = value
    header = rows.pop(min(rows)) if rows else {}
    found = Counter(header.values())
    wrong = [c for c in columns if found[c] != 1]
    if wrong:
        raise ValueError(f"{path}: no single column named {', '.join(wrong)}")
    place = {name: column for column, name in header.items()}
    return [tuple(cells.get(place[c]) for c in columns) for _, cells in sorted(rows.items())]


def read_sheets(spark: SparkSession, folders: list[str], columns: list[str]) -> DataFrame:
    """The records of all workbook files directly inside ``folders``, with the named columns as text.

    Repeated records are kept. The job fails with the file's path if a file
    cannot be read or lacks a column.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(sheet_records(path, bytes(content), columns), columns=columns, dtype=object)

    return list_workbooks(spark, folders).mapInPandas(read, ", ".join(f"`{c}` string" for c in columns))
