"""Spreadsheet workbooks (``.xlsx``) read into a cell table.

A workbook is a zip archive of XML parts.  Files are read with the
``binaryFile`` source, one row per workbook, and parsed in
``mapInPandas`` with the standard library (``zipfile``, ``xml.etree``):
each task parses whole workbooks, and many workbooks are parsed at once.
The result is one row per non-empty cell: ``file``, ``sheet``, zero-based
``row`` and ``col``, and ``value`` as text.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The parser runs in Python workers; shipping this module by value means
# executors need nothing installed beyond PySpark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "file STRING, sheet STRING, row INT, col INT, value STRING"

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """Zero-based column of a cell reference's letters (``A`` is 0, ``AA`` is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(element) -> str:
    """All text of ``<t>`` elements below ``element``, in order (rich-text runs joined)."""
    return "".join(t.text or "" for t in element.iter(f"{MAIN_NS}t"))


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{MAIN_NS}si")]


def _sheet_parts(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    parts = []
    for sheet in workbook.iter(f"{MAIN_NS}sheet"):
        target = targets[sheet.get(f"{DOC_REL_NS}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
        parts.append((sheet.get("name"), path))
    return parts


def workbook_cells(content: bytes) -> list[tuple[str, int, int, str]]:
    """(sheet, row, col, value) of every non-empty cell of one workbook."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        for name, part in _sheet_parts(archive):
            root = ElementTree.fromstring(archive.read(part))
            for cell in root.iter(f"{MAIN_NS}c"):
                match = CELL_REF.match(cell.get("r", ""))
                if not match:
                    continue
                kind = cell.get("t", "n")
                if kind == "inlineStr":
                    inline = cell.find(f"{MAIN_NS}is")
                    value = _text(inline) if inline is not None else None
                else:
                    v = cell.find(f"{MAIN_NS}v")
                    value = v.text if v is not None else None
                    if value is not None and kind == "s":
                        value = shared[int(value)]
                    elif value is not None and kind == "b":
                        value = "TRUE" if value == "1" else "FALSE"
                if value is None or value == "":
                    continue
                out.append((name, int(match.group(2)) - 1, column_index(match.group(1)), value))
    return out


def _parse_batches(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            cells = workbook_cells(bytes(content))
            name = path.rsplit("/", 1)[-1]
            yield pd.DataFrame(
                {"file": [name] * len(cells),
                 "sheet": [c[0] for c in cells],
                 "row": pd.Series([c[1] for c in cells], dtype="int32"),
                 "col": pd.Series([c[2] for c in cells], dtype="int32"),
                 "value": [c[3] for c in cells]})


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The cell table of every workbook under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInPandas(_parse_batches, CELL_SCHEMA)
