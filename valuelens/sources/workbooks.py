"""Typed invoice lines from spreadsheet workbooks (``.xlsx``) stored as binary blobs.

Spark has no workbook source, and a workbook is a zip archive that cannot be split, so each file
is decoded by one task with the standard library (``zipfile`` and streaming XML) inside
``mapInPandas``; parallelism comes from having many files. The decoder handles sheet lookup by
name, shared and inline strings, cells left out of a row, and dates stored as serial day numbers.
A requested sheet a workbook lacks is reported as its own row with status ``missing``.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header names in the workbook and the column each one fills.
HEADER_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
TEXT_COLUMNS = ("invoice", "stock_code", "description", "country")
INTEGER_COLUMNS = ("quantity", "customer_id")
# Serial day numbers count days from this date (the 1900 date system as spreadsheets store it).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)

OUTPUT_SCHEMA = ("path string, sheet string, row_number bigint, status string, invoice string, "
                 "stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
                 "price double, customer_id bigint, country string")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(element) -> str:
    """Concatenated text of all ``t`` elements below ``element`` (plain or rich text runs)."""
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _sheet_targets(archive: zipfile.ZipFile) -> dict[str, str]:
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    result = {}
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        target = target.lstrip("/")
        result[sheet.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return result


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell, strings: list[str]):
    """A cell as ('text', str) or ('number', float); None for empty or error cells."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return ("text", _text_of(node)) if node is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return ("text", strings[int(v.text)])
    if kind in ("str", "d"):
        return ("text", v.text)
    if kind == "b":
        return ("text", "TRUE" if v.text.strip() == "1" else "FALSE")
    if kind == "e":
        return None
    return ("number", float(v.text))


def _as_text(value):
    if value is None:
        return None
    kind, v = value
    if kind == "text":
        return v
    return str(int(v)) if v.is_integer() else repr(v)


def _as_integer(value):
    if value is None:
        return None
    kind, v = value
    try:
        return int(round(float(v)))
    except ValueError:
        return None


def _as_float(value):
    if value is None:
        return None
    try:
        return float(value[1])
    except ValueError:
        return None


def _as_timestamp(value):
    if value is None or value[0] != "number":
        return None
    return SERIAL_EPOCH + dt.timedelta(seconds=math.floor(value[1] * 86400.0 + 0.5))


def _convert(column: str, value):
    if column in TEXT_COLUMNS:
        return _as_text(value)
    if column in INTEGER_COLUMNS:
        return _as_integer(value)
    if column == "price":
        return _as_float(value)
    return _as_timestamp(value)


def read_sheet_rows(archive: zipfile.ZipFile, target: str, strings: list[str]):
    """Yield ``(row_number, {column: value})`` for each row after the header row."""
    positions: dict[int, str] = {}
    with archive.open(target) as stream:
        for _, element in ET.iterparse(stream, events=("end",)):
            if element.tag != f"{_MAIN}row":
                continue
            number = int(element.get("r"))
            cells = {}
            for i, cell in enumerate(element.iter(f"{_MAIN}c")):
                ref = cell.get("r")
                index = _column_index(_CELL_REF.match(ref).group(1)) if ref else i
                cells[index] = _cell_value(cell, strings)
            element.clear()
            if number == 1:
                positions = {i: HEADER_COLUMNS[_as_text(v)] for i, v in cells.items()
                             if v is not None and _as_text(v) in HEADER_COLUMNS}
                continue
            yield number, {col: _convert(col, cells.get(i)) for i, col in positions.items()}


def parse_workbook(path: str, content: bytes, sheets: list[str]) -> list[dict]:
    """Rows of the requested sheets of one workbook, and one ``missing`` row per absent sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    targets = _sheet_targets(archive)
    strings = _shared_strings(archive)
    rows = []
    for sheet in sheets:
        if sheet not in targets:
            rows.append({"path": path, "sheet": sheet, "status": "missing"})
            continue
        for number, values in read_sheet_rows(archive, targets[sheet], strings):
            rows.append({"path": path, "sheet": sheet, "row_number": number, "status": "ok", **values})
    return rows


def _frame(rows: list[dict]):
    import pandas as pd

    columns = [c.split(" ")[0] for c in OUTPUT_SCHEMA.split(", ")]
    frame = pd.DataFrame(rows, columns=columns)
    for c in ("path", "sheet", "status", *TEXT_COLUMNS):
        frame[c] = frame[c].astype(object).where(frame[c].notna(), None)
    for c in ("row_number", "quantity", "customer_id"):
        frame[c] = pd.array(frame[c], dtype="Int64")
    frame["price"] = pd.to_numeric(frame["price"], errors="coerce").astype("float64")
    frame["invoice_date"] = pd.to_datetime(frame["invoice_date"])
    return frame


def parse_workbook_blobs(files: DataFrame, sheets: list[str], path_col: str = "path",
                         content_col: str = "content") -> DataFrame:
    """Decode every workbook in ``(path, content)`` rows; one task handles whole files."""
    wanted = list(sheets)

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch[path_col], batch[content_col]):
                yield _frame(parse_workbook(path, bytes(content), wanted))

    return files.select(path_col, content_col).mapInPandas(decode, OUTPUT_SCHEMA)


def spread_files(files: DataFrame, path_col: str = "path", max_partitions: int | None = None) -> DataFrame:
    """Give each task a share of the files (hash of the path), so large landings parse in parallel."""
    spark = files.sparkSession
    count = files.select(path_col).count()
    limit = max_partitions or spark.sparkContext.defaultParallelism * 4
    return files.repartition(max(1, min(count, limit)), F.col(path_col))


def read_workbook_files(spark, paths, sheets: list[str]) -> DataFrame:
    """Decode workbooks stored as files (``binaryFile`` source); one task per file at most."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
             .select("path", "content"))
    return parse_workbook_blobs(spread_files(files), sheets)


def _ship_with_tasks() -> None:
    """Pickle this module by value, so executors need no installed copy of the library."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
