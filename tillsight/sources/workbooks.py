"""Registers delivered as folders of spreadsheet workbooks (.xlsx), read into typed tables.

Spark has no workbook source, so files are read as binary records and each
workbook is decoded on an executor by ``mapInPandas``: the first worksheet
is parsed from the Office Open XML package (a zip of XML parts) with the
standard library.  The first row is the header; cells may hold numbers,
shared strings, inline strings or booleans, and empty cells may be absent
from the XML.  A workbook cannot be split, so parallelism is one task per
file; files are spread over tasks by the binary source.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
#: Where a row comes from and why it is quarantined, if it is.
PLACE = StructType().add("_file", StringType()).add("_row", LongType()).add("_reason", StringType())
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _first_sheet_path(package: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(package.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(package.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(package: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in package.namelist():
        return []
    root = ElementTree.fromstring(package.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_value(cell: ElementTree.Element, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text == "1"
    if kind in ("str", "e"):
        return v.text
    return float(v.text)


def numbered_rows(content: bytes) -> Iterator[tuple[int, list]]:
    """The rows of the first worksheet of an .xlsx file with their numbers in it, the header first."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        shared = _shared_strings(package)
        sheet = ElementTree.fromstring(package.read(_first_sheet_path(package)))
    last = 0
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        last = int(row.get("r", last + 1))
        values: dict[int, object] = {}
        for position, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else position
            values[col] = _cell_value(cell, shared)
        yield last, [values.get(i) for i in range(max(values, default=-1) + 1)]


def _convert(value, data_type):
    """A cell's value as ``data_type``; a ``ValueError`` if it has none."""
    if value is None:
        return None
    if isinstance(data_type, (LongType, IntegerType)):
        number = float(value)
        if not number.is_integer():
            raise ValueError(value)
        return int(number)
    if isinstance(data_type, DoubleType):
        return float(value)
    if isinstance(data_type, BooleanType):
        if value not in (True, False):
            raise ValueError(value)
        return bool(value)
    if isinstance(data_type, StringType):
        return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)
    return value


def _decoder(schema: StructType):
    names = schema.fieldNames()

    def records(file: str, content: bytes) -> Iterator[tuple]:
        try:
            rows = numbered_rows(content)
            header = [str(name) if name is not None else "" for name in next(rows, (0, []))[1]]
            position = {name: header.index(name) for name in names if name in header}
            for number, row in rows:
                if all(v is None for v in row):
                    continue
                record, problems = [], []
                for field in schema.fields:
                    at = position.get(field.name, len(row))
                    value = row[at] if at < len(row) else None
                    try:
                        record.append(_convert(value, field.dataType))
                    except (ValueError, OverflowError):
                        record.append(None)
                        problems.append(f"{field.name}: {value}")
                yield (*record, file, number, "; ".join(problems) or None)
        except (zipfile.BadZipFile, ElementTree.ParseError, KeyError) as damage:
            yield (*[None] * len(names), file, None, f"not a readable workbook: {damage}")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                frame = pd.DataFrame([*records(path, bytes(content))], columns=[*names, *PLACE.fieldNames()])
                for field in (*schema.fields, *PLACE.fields):
                    if isinstance(field.dataType, (LongType, IntegerType)):
                        frame[field.name] = frame[field.name].astype("Int64")
                yield frame
    return decode


def split_workbooks(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """All .xlsx workbooks under ``path``, first sheet each: the rows that fit ``schema``, and a quarantine of the rest.

    Columns are matched to the header by name; a column missing from a workbook
    is NULL.  A row with a cell that has no value of its column's type is
    quarantined whole, with its ``file``, ``row`` number in the sheet and, as
    ``reason``, the cells concerned.  A file that is no workbook has one row there.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    rows = files.mapInPandas(_decoder(schema), StructType([*schema.fields, *PLACE.fields]))
    return rows.where("_reason is null").select(*schema.fieldNames()), rows.where("_reason is not null").select(
        F.col("_file").alias("file"), F.col("_row").alias("row"), F.col("_reason").alias("reason"))


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all workbooks under ``path`` that fit ``schema``, as ``split_workbooks`` tells them."""
    return split_workbooks(spark, path, schema)[0]
