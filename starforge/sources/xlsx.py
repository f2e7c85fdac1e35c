"""Read .xlsx workbooks in parallel into the stored-cell layout.

A folder of workbooks is read with Spark's ``binaryFile`` source (one row per file) and decoded
on executors with ``mapInArrow``: each task unzips its files and streams the sheet XML, emitting
one row per stored cell in the same layout as the ``sheet_cells`` table (file, sheet, row, column,
type, text). Parallelism is per file, nothing passes through the driver, and the cells then go
through the same header normalization and typing as stored cells (``workbooks.workbook_rows``).
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import batched
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

DECODED_SCHEMA = (
    "path string, sheet_name string, sheet_index int, row_num int, col_num int, cell_ref string, "
    "cell_type string, value string"
)
CELLS_AT_ONCE = 50_000  # besides them and one sheet row, a task holds the packed file and its shared strings
_REF = re.compile(r"([A-Z]+)(\d+)")


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number (A = 1, Z = 26, AA = 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _elements(stream: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements of one name, each freed with all before it when the next is asked for."""
    parents: list[ET.Element] = []
    for event, el in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == f"{MAIN}{tag}":
            yield el
            parents[-1].clear()


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG}Relationship")}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    out = []
    for s in book.iter(f"{MAIN}sheet"):
        t = target[s.get(f"{REL}id")].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else f"xl/{t}"))
    return out


def column_letters(number: int) -> str:
    """Name of a column: 1 is A, 27 is AA."""
    name = ""
    while number:
        number, digit = divmod(number - 1, 26)
        name = chr(65 + digit) + name
    return name


def decode_workbook(path: str, content: bytes) -> Iterator[tuple]:
    """Yield one tuple per stored cell of every sheet of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in _elements(z.open("xl/sharedStrings.xml"), "si")]
        for index, (name, member) in enumerate(_sheets(z), start=1):
            row = 0
            for el in _elements(z.open(member), "row"):
                row, column = int(el.get("r") or row + 1), 0
                for cell in el.iter(f"{MAIN}c"):
                    ref = cell.get("r") or f"{column_letters(column + 1)}{row}"  # optional: the cell then follows the one before it
                    letters, number = _REF.fullmatch(ref).groups()
                    column = column_number(letters)
                    kind = cell.get("t") or "n"
                    node = cell.find(f"{MAIN}{'is' if kind == 'inlineStr' else 'v'}")
                    if node is None:
                        continue
                    value = _text(node) if kind == "inlineStr" else node.text
                    if value is not None:
                        yield (path, name, index, int(number), column, ref, kind, shared[int(value)] if kind == "s" else value)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "sheet_name", "sheet_index", "row_num", "col_num", "cell_ref", "cell_type", "value"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            for cells in batched(decode_workbook(path.as_py(), content.as_py()), CELLS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*cells), types)], names=names)


def numbered_workbook_cells(spark: SparkSession, folder: str, known: DataFrame) -> DataFrame:
    """Cells of the workbooks in ``folder`` named by their id (``4711.xlsx``), without those in ``known`` (file_id)."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    number = F.regexp_extract("path", r"(\d+)\.xlsx$", 1).try_cast("bigint")
    new = raw.withColumn("file_id", number).where("file_id IS NOT NULL").join(known, "file_id", "left_anti")
    cells = new.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)
    return cells.withColumn("file_id", number).drop("path")


def workbook_cells(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """Stored cells of every ``*.xlsx`` workbook in ``folder``.

    ``files`` (file_id, file_name) assigns workbook ids by file name; without it the id is a
    64-bit hash of the file name.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    cells = raw.mapInArrow(_decode_batches, DECODED_SCHEMA)
    cells = cells.withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    if files is not None:
        cells = cells.join(files.select("file_id", "file_name"), "file_name", "left")
    else:
        cells = cells.withColumn("file_id", F.xxhash64("file_name"))
    return cells.select("file_id", "sheet_name", "sheet_index", "row_num", "col_num", "cell_ref", "cell_type", "value")
