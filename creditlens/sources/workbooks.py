"""Reading bank-analysis workbook files (``.xlsx``) into the long cell table.

Files are listed per officer folder with Spark's ``binaryFile`` source (no
recursion) and decoded inside executor tasks with ``mapInPandas``: each task
opens its files' zip containers and emits one row per cell of the wanted
sheets as (path, sheet, row, col, value). Only cell values are read: shared
and inline strings, numbers as text, booleans, and date-formatted numbers as
ISO dates. All later work (header, month matrix, features) is DataFrame work
on the cell table, see :mod:`creditlens.plans.workbooks`.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens import schemas

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(list(range(14, 23)) + [45, 46, 47])
_EPOCH = dt.date(1899, 12, 30)


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_code(code: str) -> bool:
    unquoted = re.sub(r'"[^"]*"|\[[^\]]*\]', "", code)
    return bool(re.search(r"[dmyDMY]", unquoted)) and "General" not in unquoted


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(n.get("numFmtId")): _is_date_code(n.get("formatCode", "")) for n in root.iter(f"{_MAIN}numFmt")}
    xfs = root.find(f"{_MAIN}cellXfs")
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or custom.get(fmt, False):
            out.add(i)
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.findall(f"{_MAIN}si")]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in wb.iter(f"{_MAIN}sheet"):
        t = target.get(sheet.get(f"{_REL}id"), "")
        out.append((sheet.get("name"), t.lstrip("/") if t.startswith("/") else f"xl/{t}"))
    return out


def sheet_names(content: bytes) -> list[str]:
    """The names of a workbook's sheets in their order."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        return [name for name, _ in _sheet_parts(z)]


def decode_cells(path: str, content: bytes, sheets: set[str] | None = None) -> Iterator[tuple]:
    """Cells (path, sheet, row, col, value) of one workbook's wanted sheets; empty cells are skipped."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        for name, part in _sheet_parts(z):
            if sheets is not None and name not in sheets:
                continue
            for c in ET.fromstring(z.read(part)).iter(f"{_MAIN}c"):
                m = re.match(r"([A-Z]+)(\d+)$", c.get("r", ""))
                if not m:
                    continue
                kind, v = c.get("t"), c.find(f"{_MAIN}v")
                if kind == "s" and v is not None:
                    value = strings[int(v.text)]
                elif kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
                elif kind == "b" and v is not None:
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif v is not None and v.text is not None:
                    value = v.text
                    if kind in (None, "n") and int(c.get("s", "0")) in dates:
                        value = (_EPOCH + dt.timedelta(days=int(float(v.text)))).isoformat()
                else:
                    continue
                yield (path, name, int(m.group(2)), _column_number(m.group(1)), value)


#: Sheet name of the one row that stands for a file which cannot be decoded; its value holds the reason.
UNREADABLE = "#unreadable"
_FILES = "path string, modificationTime timestamp, length long, content binary"


def _decoder(sheets: set[str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = list(decode_cells(path, bytes(content), sheets))
                except Exception as error:  # a damaged or encrypted file can fail in any layer of the format
                    rows = [(path, UNREADABLE, 0, 0, f"{type(error).__name__}: {error}")]
                yield pd.DataFrame(rows, columns=[f.name for f in schemas.WORKBOOK_CELLS.fields])
    return run


def _kept(files: DataFrame) -> DataFrame:
    name = F.substring_index(F.col("path"), "/", -1)
    return files.where(name.endswith("xlsx") & ~name.startswith("~$"))


def list_workbooks(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Workbook files directly inside ``folders`` (no recursion), lock files skipped: (path, content)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*xlsx")
             .option("recursiveFileLookup", "false").load(folders))
    return _kept(files.select("path", "content"))


def read_workbook_cells(spark: SparkSession, folders: list[str], sheets: tuple[str, ...] | None = ("Analysis",)
                        ) -> DataFrame:
    """Decoded cells of the workbooks in ``folders``; one Python task decodes each input split of files."""
    wanted = set(sheets) if sheets is not None else None
    return list_workbooks(spark, folders).mapInPandas(_decoder(wanted), schemas.WORKBOOK_CELLS)


def start_workbook_file_ingest(spark: SparkSession, folders_glob: str, *, checkpoint: str, output: str,
                               sheets: tuple[str, ...] | None = ("Analysis",),
                               available_now: bool = True) -> StreamingQuery:
    """Decode workbook files as they land under ``folders_glob`` (e.g. ``/landing/*``) into a Parquet sink.

    The file source records processed files in the checkpoint and the file
    sink commits atomically, so every file is decoded once across restarts.
    """
    wanted = set(sheets) if sheets is not None else None
    files = (spark.readStream.format("binaryFile").schema(_FILES).option("pathGlobFilter", "*xlsx").load(folders_glob))
    cells = _kept(files.select("path", "content")).mapInPandas(_decoder(wanted), schemas.WORKBOOK_CELLS)
    writer = (cells.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
