"""Workbooks of stop reports against a plain reading of their XML."""

import datetime as dt
import io
import zipfile
from xml.etree import ElementTree as ET

import pytest

from blotter.jobs.stops import stops_workbook_load
from blotter.plans.stops import clean_stops
from blotter.sources import workbook
from blotter.sources.files import read_raw
from blotter.sources.schemas import STOP_REPORTS

NUMBERS = {c.split()[0] for c in STOP_REPORTS.split(", ") if c.endswith("bigint")}
COLUMNS = [c.split()[0] for c in STOP_REPORTS.split(", ")]


def plain_rows(content: bytes) -> list[tuple]:
    """Every row of a stop workbook as a tuple of stop report columns, read whole and cell by cell."""
    book = zipfile.ZipFile(io.BytesIO(content))
    local = lambda node: node.tag.split("}")[1]
    strings = []
    if "xl/sharedStrings.xml" in book.namelist():
        strings = ["".join(x.text or "" for x in si.iter() if local(x) == "t") for si in ET.fromstring(book.read("xl/sharedStrings.xml"))]
    table = []
    for row in (x for x in ET.fromstring(book.read("xl/worksheets/sheet1.xml")).iter() if local(x) == "row"):
        cells = {}
        for cell in row:
            text = "".join(x.text or "" for x in cell.iter() if local(x) in ("t", "v"))
            if cell.get("t") != "e":
                cells["".join(filter(str.isalpha, cell.get("r")))] = strings[int(text)] if cell.get("t") == "s" else text
        table.append(cells)
    header, *rows = table
    found = []
    for row in rows:
        named = {name: row.get(column) for column, name in header.items()}
        day, time = named["STOP_FRISK_DATE"], named["STOP_FRISK_TIME"]
        if day is not None:
            named["STOP_FRISK_DATE"] = dt.date(1899, 12, 30) + dt.timedelta(int(day)) if day.isdigit() else dt.date.fromisoformat(day)
        if time is not None and ":" not in time:
            seconds = round(float(time) * 86400)
            named["STOP_FRISK_TIME"] = f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        found.append(tuple(int(v) if (v := named.get(c)) is not None and c in NUMBERS else v for c in COLUMNS))
    return found


@pytest.mark.parametrize("range_bytes", [workbook.RANGE_BYTES, 10_000])
def test_every_row_of_uneven_workbooks_is_read_once(spark, sf001, monkeypatch, range_bytes):
    # With small ranges, each workbook is parsed by several tasks.
    monkeypatch.setattr(workbook, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(workbook, "_UNZIPPED", 5_000)
    books = read_raw(spark, sf001, "stop_workbooks")
    expected = [row for r in books.collect() for row in plain_rows(bytes(r["content"]))]
    parsed = [tuple(r) for r in workbook.parse_workbooks(books, STOP_REPORTS).collect()]
    assert len(parsed) > 500 and sorted(parsed, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_workbook_load_cleans_like_the_stop_table(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [row for r in read_raw(spark, folder, "stop_workbooks").collect() for row in plain_rows(bytes(r["content"]))]
    expected = clean_stops(spark.createDataFrame(rows, STOP_REPORTS))
    for _ in range(2):  # A second run replaces the load.
        loaded = stops_workbook_load(spark, folder)
        assert loaded.columns == expected.columns and loaded.count() == len(rows)
        assert loaded.exceptAll(expected).count() == 0


def test_workbooks_without_rows_and_null_contents_give_none(spark, sf001):
    books = read_raw(spark, sf001, "stop_workbooks")
    empty = books.where("octet_length(content) < 5000").selectExpr("content").union(spark.sql("SELECT CAST(NULL AS binary)"))
    assert empty.count() == 2 and workbook.parse_workbooks(empty, STOP_REPORTS).count() == 0
    assert workbook.parse_workbooks(books.limit(0), STOP_REPORTS).count() == 0


@pytest.mark.parametrize("value, kind, expected", [
    (dt.datetime(2023, 3, 4), "string", "2023-03-04"),
    (dt.datetime(1899, 12, 30, 7, 5, 9), "string", "07:05:09"),
    (dt.datetime(2023, 3, 4, 5, 6), "string", "2023-03-04 05:06:00"),
    (44927.0, "date", dt.date(2023, 1, 1)),
    ("2023-02-30", "date", None),
    ("n/a", "bigint", None),
    (1e300, "timestamp_ntz", None),
    (dt.datetime(2023, 1, 1), "bigint", 44927),
])
def test_cells_take_the_type_of_their_column(spark, value, kind, expected):
    assert workbook._convert(value, spark.createDataFrame([], f"x {kind}").schema[0].dataType) == expected


def test_custom_formats_show_dates():
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        z.writestr("xl/styles.xml", f"""<styleSheet xmlns="{workbook._NS[1:-1]}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm"/><numFmt numFmtId="165" formatCode='0.0 "days"'/><numFmt numFmtId="166" formatCode="[Red]0"/>
</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/><xf numFmtId="21"/></cellXfs></styleSheet>""")
    assert workbook._date_styles(zipfile.ZipFile(book)) == {"1", "4"}
