"""Spreadsheet workbooks (``.xlsx``) as a table, read in parallel on the executors.

Stop reports are published as workbooks, some of them far larger than others.
A workbook is a zip of XML parts, which Spark can't split, so a large one is
handed to several tasks. Each unzips the sheet but parses only its own range
of rows; no workbook passes through the driver.

Only cell values are read: shared and inline strings, numbers, booleans and
formula results. Blank and error cells become NULL. The first row of the
sheet is the header; columns are matched to the declared schema by header
name. Dates and times may be text or numbers (days since 1899-12-30). In a
text column, a number with a date or time format becomes the text it stands
for, such as ``07:27:00``.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_EPOCH = dt.datetime(1899, 12, 30)

# Zipped bytes of a workbook for each task that parses it, and the bytes unzipped at once.
RANGE_BYTES = 8 << 20
_UNZIPPED = 1 << 20

_ROW_END = re.compile(rb"</(?:\w+:)?row>")

# Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def _sheet_part(zf: zipfile.ZipFile, sheet: int) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = list(book.iter(f"{_NS}sheet"))
    rel_id = sheets[sheet].get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError(f"sheet {sheet} not found")


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """The cell styles that show a number as a date or a time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for own in styles.iter(f"{_NS}numFmt"):
        # Letters of dates and times, outside quoted text, colours and escaped letters.
        if re.search("[dmyhs]", re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", own.get("formatCode", "")), re.I):
            dates.add(int(own.get("numFmtId")))
    cells = styles.find(f"{_NS}cellXfs")
    return {str(k) for k, cell in enumerate(cells if cells is not None else ()) if int(cell.get("numFmtId", 0)) in dates}


def _row_range(sheet: IO[bytes], size: int, part: int, parts: int) -> Iterator[bytes]:
    """The sheet's XML up to the end of its first row, and then only the rows that end in one of equal parts."""
    begin, end = size * part // parts, size * (part + 1) // parts
    rest, offset, header = b"", 0, True
    while block := sheet.read(_UNZIPPED):
        rest, start = rest + block, 0
        for found in _ROW_END.finditer(rest):
            if header or begin <= offset + found.start() < end:
                yield rest[start : found.end()]
            header, start = False, found.end()
        rest, offset = rest[start:], offset + start


def iter_sheet(content: bytes, sheet: int = 0, part: int = 0, parts: int = 1) -> Iterator[list[object]]:
    """The header and then one of ``parts`` ranges of a sheet's rows, as lists of Python values.

    Values are str, float, bool, datetime (a number formatted as a date or time) or None.
    The XML is parsed incrementally and each finished row is released, so
    memory stays bounded by one row plus the shared-string table.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_NS}si")]
    dates = _date_styles(zf)
    name = _sheet_part(zf, sheet)
    parser = ET.XMLPullParser()
    with zf.open(name) as rows:
        for piece in _row_range(rows, zf.getinfo(name).file_size, part, parts):
            parser.feed(piece)
            for _, elem in parser.read_events():
                if elem.tag == f"{_NS}row":
                    yield _row_values(elem, shared, dates)
                    elem.clear()


def _row_values(row: ET.Element, shared: list[str], dates: set[str]) -> list[object]:
    values: dict[int, object] = {}
    for pos, cell in enumerate(row.iter(f"{_NS}c")):
        ref = cell.get("r")
        idx = _column_index(ref) if ref else pos
        kind = cell.get("t", "n")
        v = cell.find(f"{_NS}v")
        if kind == "inlineStr":
            values[idx] = _text(cell)
        elif v is None or v.text is None or kind == "e":
            values[idx] = None
        elif kind == "s":
            values[idx] = shared[int(v.text)]
        elif kind in ("str", "d"):
            values[idx] = v.text
        elif kind == "b":
            values[idx] = v.text == "1"
        else:
            values[idx] = _moment(float(v.text)) if cell.get("s") in dates else float(v.text)
    width = max(values) + 1 if values else 0
    return [values.get(i) for i in range(width)]


def _moment(days: float) -> dt.datetime | float:
    """A number of days as a date and time to the second; as it is if there is no such date."""
    try:
        return _EPOCH + dt.timedelta(seconds=round(days * 86_400))
    except OverflowError:
        return days


def read_sheet(content: bytes, sheet: int = 0) -> list[list[object]]:
    """All rows of one sheet (see :func:`iter_sheet`)."""
    return list(iter_sheet(content, sheet))


def _shown(moment: dt.datetime) -> str:
    """The text of a date, a time, or both."""
    if moment.date() == _EPOCH.date():
        return f"{moment:%H:%M:%S}"
    return f"{moment:%Y-%m-%d}" if moment.time() == dt.time() else f"{moment:%Y-%m-%d %H:%M:%S}"


def _convert(value, dtype):
    """A cell's value in a column's type; NULL if it has none there."""
    if value is None:
        return None
    try:
        if isinstance(dtype, T.StringType):
            if isinstance(value, dt.datetime):
                return _shown(value)
            return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)
        if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            if isinstance(value, str):
                value = dt.datetime.fromisoformat(value.strip())
            elif not isinstance(value, dt.datetime):
                value = _moment(float(value))
            if not isinstance(value, dt.datetime):
                return None
            return value.date() if isinstance(dtype, T.DateType) else value
        if isinstance(value, dt.datetime):
            value = (value - _EPOCH) / dt.timedelta(days=1)
        if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
            return int(float(value))
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return float(value)
        return bool(value) if isinstance(dtype, T.BooleanType) else value
    except (AttributeError, OverflowError, TypeError, ValueError):
        return None


def _parser(schema: T.StructType, sheet: int, chunk_rows: int):
    import pandas as pd

    names = [f.name for f in schema.fields]

    def frame(rows, positions):
        cols = {}
        for field, i in zip(schema.fields, positions):
            values = [_convert(r[i] if i is not None and i < len(r) else None, field.dataType) for r in rows]
            cols[field.name] = pd.Series(values, dtype=object)
        return pd.DataFrame(cols, columns=names)

    def parse(batches):
        for pdf in batches:
            for content, part, parts in zip(pdf["content"], pdf["part"], pdf["parts"]):
                rows = iter_sheet(bytes(content), sheet, part, parts)
                header = next(rows, None)
                if header is None:
                    continue
                position = {str(h).lower(): i for i, h in enumerate(header) if h is not None}
                positions = [position.get(f.name.lower()) for f in schema.fields]
                chunk = []
                for row in rows:
                    chunk.append(row)
                    if len(chunk) >= chunk_rows:
                        yield frame(chunk, positions)
                        chunk = []
                if chunk:
                    yield frame(chunk, positions)

    return parse


def parse_workbooks(
    workbooks: DataFrame, schema: T.StructType | str, content: str = "content", sheet: int = 0, chunk_rows: int = 5_000
) -> DataFrame:
    """The rows of all workbooks held in the binary column ``content``, as one table of ``schema``.

    A workbook without rows below its header gives none, and neither does a
    NULL. Rows leave the parser in chunks of ``chunk_rows``, so a large sheet
    is streamed to Spark rather than held whole in one task's memory.
    """
    if isinstance(schema, str):
        schema = workbooks.sparkSession.createDataFrame([], schema).schema
    held = workbooks.where(F.col(content).isNotNull()).select(F.col(content).alias("content"))
    parts = F.ceil(F.greatest(F.octet_length("content"), F.lit(1)) / RANGE_BYTES).cast("int")
    ranges = held.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # A task for each large range, or for several small workbooks.
    handed = ranges.agg(F.sum(F.octet_length("content")).alias("bytes"), F.count("*").alias("ranges")).first()
    slots = workbooks.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(handed["ranges"], max(slots, math.ceil((handed["bytes"] or 0) / RANGE_BYTES))))
    return ranges.repartition(tasks).mapInPandas(_parser(schema, sheet, chunk_rows), schema)


def workbook_scan(
    spark: SparkSession, path: str, schema: T.StructType | str, sheet: int = 0, chunk_rows: int = 5_000
) -> DataFrame:
    """All workbooks matching ``path`` (a file, folder or glob), first sheet by default, as one table."""
    return parse_workbooks(spark.read.format("binaryFile").load(path), schema, sheet=sheet, chunk_rows=chunk_rows)
