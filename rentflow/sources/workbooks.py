"""Fixed-asset registers read straight from spreadsheet workbooks (``.xlsx``).

Spark lists the workbooks with its ``binaryFile`` source, so a folder of many
registers is read in parallel, one workbook per task unit.  Inside a task a
small helper walks the named sheet with the standard library (a workbook is
a zip of XML parts), streaming its rows so memory stays bounded however long
the sheet is, and hands them to Spark in Arrow batches.

Cells come out as text, the way the register is kept downstream: shared and
inline strings as typed, numbers in plain notation (whole numbers without a
decimal point), date-formatted numbers as ``yyyy-MM-dd HH:mm:ss`` (in the
workbook's 1900 or 1904 date system), dates stored as text as typed, and
booleans as ``True``/``False``.  The header row is matched to register
columns by text with white space collapsed and case ignored, so headers
typed over two lines still match.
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
from pyspark.sql import types as T

from rentflow.sources.schemas import SCHEMAS

# The register's columns, in sheet order.
REGISTER_COLUMNS = tuple(f.name for f in SCHEMAS["asset_register"].fields)
# By default a sheet's headers are the register column names themselves.
DEFAULT_HEADERS = {c: c for c in REGISTER_COLUMNS}
# The header is the sheet's third row (rows counted from 0).
HEADER_ROW = 2
# Rows handed to Spark per Arrow batch.
BATCH_ROWS = 10_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show a date or time.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
# Day zero of the 1900 date system, as spreadsheets count it, and of the 1904 system.
_EPOCH = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_CELL_REF = re.compile(r"([A-Z]+)")
_SPACE = re.compile(r"\s+")


def normalize_header(text: str | None) -> str:
    """Header text with white space collapsed, trimmed and upper-cased."""
    return _SPACE.sub(" ", text or "").strip().upper()


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """All text runs under a string item, joined (rich text keeps every run)."""
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _is_date_code(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in plain for ch in "dmyh")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iter(f"{_MAIN}numFmt")}
    xfs = root.find(f"{_MAIN}cellXfs")
    out = set()
    for i, xf in enumerate([] if xfs is None else xfs.findall(f"{_MAIN}xf")):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
            out.add(i)
    return out


def _epoch(z: zipfile.ZipFile) -> dt.datetime:
    """Day zero of the workbook's date system."""
    pr = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    flag = (pr.get("date1904", "") if pr is not None else "").lower()
    return _EPOCH_1904 if flag in ("1", "true") else _EPOCH


def _sheet_part(z: zipfile.ZipFile, sheet: str | None) -> str:
    """Zip path of the named sheet (the first sheet when ``sheet`` is None)."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = list(wb.iter(f"{_MAIN}sheet"))
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise KeyError(f"no sheet named {sheet!r}")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")
                  if r.get("Id") == chosen.get(f"{_REL}id"))
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _number_text(raw: str) -> str:
    x = float(raw)
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def _cell_text(c, shared: list[str], date_styles: set[int], epoch: dt.datetime = _EPOCH) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return None if node is None else _text_of(node)
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "True" if v.text.strip() == "1" else "False"
    if kind in ("str", "e", "d"):
        return v.text
    if int(c.get("s", "0")) in date_styles:
        return (epoch + dt.timedelta(days=float(v.text))).strftime("%Y-%m-%d %H:%M:%S")
    return _number_text(v.text)


def sheet_rows(content: bytes, headers: dict[str, str], sheet: str | None = None,
               header_row: int = HEADER_ROW) -> Iterator[tuple[int, dict[str, str | None]]]:
    """(sheet row from 0, {column: text}) for every non-empty row below the header.

    ``headers`` maps header text (matched with white space collapsed and
    case ignored) to a column name.  Headers the sheet lacks give NULL
    columns; sheet columns not named in ``headers`` are ignored.
    """
    wanted = {normalize_header(h): name for h, name in headers.items()}
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        date_styles = _date_styles(z)
        epoch = _epoch(z)
        positions: dict[int, str] | None = None
        row_no = -1
        with z.open(_sheet_part(z, sheet)) as part:
            for _, el in ET.iterparse(part, events=("end",)):
                if el.tag != f"{_MAIN}row":
                    continue
                # References are optional: a row or cell without one follows the previous.
                row_no = int(el.get("r")) - 1 if el.get("r") else row_no + 1
                cells, col = {}, -1
                for c in el.iter(f"{_MAIN}c"):
                    col = column_index(c.get("r")) if c.get("r") else col + 1
                    cells[col] = _cell_text(c, shared, date_styles, epoch)
                el.clear()
                if row_no == header_row:
                    positions = {i: wanted[normalize_header(t)] for i, t in cells.items()
                                 if normalize_header(t) in wanted}
                elif row_no > header_row and positions is not None:
                    values = {name: cells.get(i) for i, name in positions.items()}
                    if any(v is not None for v in values.values()):
                        yield row_no, values


def read_register_workbooks(spark: SparkSession, path: str, headers: dict[str, str] | None = None,
                            sheet: str | None = None, header_row: int = HEADER_ROW,
                            columns: tuple[str, ...] = REGISTER_COLUMNS) -> DataFrame:
    """Every register row of every ``.xlsx`` workbook under ``path``.

    Output: ``source_file``, ``sheet_row`` (from 0) and ``columns`` as text,
    ready for :func:`rentflow.operators.register.clean_asset_register`.
    """
    headers = DEFAULT_HEADERS if headers is None else headers
    schema = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("sheet_row", T.IntegerType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    names = [f.name for f in schema.fields]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for source, content in zip(files["path"], files["content"]):
                buf = []
                for row_no, values in sheet_rows(bytes(content), headers, sheet, header_row):
                    buf.append([source, row_no, *[values.get(c) for c in columns]])
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=names)
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=names)

    files = (spark.read.format("binaryFile")
                  .option("pathGlobFilter", "*.xlsx")
                  .option("recursiveFileLookup", "true")
                  .load(path)
                  .select("path", "content"))
    return files.mapInPandas(read, schema)
