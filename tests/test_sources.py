import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from blotter.session import workspace
from blotter.sources import tables
from blotter.sources.files import csv_scan, csv_sink, read_raw
from blotter.sources.jdbc import jdbc_write
from blotter.sources.workbook import workbook_scan

_WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>"""
_RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
 Target="worksheets/sheet1.xml"/></Relationships>"""
_SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>STOP_ID</t></si><si><t>MONTH2</t></si><si><t>STOP_FRISK_DATE</t></si><si><t>January</t></si>
</sst>"""
# Made-up stop rows: a shared string, an inline string, a skipped cell and a date serial.
_SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>44927</v></c></row>
<row r="3"><c r="A3"><v>8</v></c><c r="B3" t="inlineStr"><is><t>March</t></is></c></row>
<row r="4"><c r="A4"><v>9</v></c><c r="C4" t="e"><v>#N/A</v></c></row>
</sheetData></worksheet>"""


def _xlsx(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml", _SHARED)
        z.writestr("xl/worksheets/sheet1.xml", _SHEET)


def test_workbook_scan_reads_cells_by_header(spark, tmp_path):
    for i in range(3):
        _xlsx(tmp_path / f"book{i}.xlsx")
    df = workbook_scan(spark, str(tmp_path / "*.xlsx"), "STOP_ID bigint, MONTH2 string, STOP_FRISK_DATE date, MISSING string")
    rows = sorted(tuple(r) for r in df.collect())
    want = sorted([(7, "January", dt.date(2023, 1, 1), None), (8, "March", None, None), (9, None, None, None)] * 3)
    assert rows == want
    # Chunks of one row give the same table.
    small = workbook_scan(spark, str(tmp_path / "*.xlsx"), df.schema, chunk_rows=1)
    assert sorted(tuple(r) for r in small.collect()) == want


def test_csv_round_trip_keeps_values_and_nulls(spark, sf001, tmp_path):
    incidents = read_raw(spark, sf001, "force_incidents").drop("ingested_at")
    out = str(tmp_path / "csv")
    csv_sink(incidents, out)
    csv_sink(incidents, out)  # replaces, not appends
    back = csv_scan(spark, out, schema=", ".join(f"{f.name} {f.dataType.simpleString()}" for f in incidents.schema))
    assert back.exceptAll(incidents).count() == 0 and incidents.exceptAll(back).count() == 0


def test_versioned_table_ignores_unfinished_versions(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.replace_versioned(spark.range(3), path)
    # An attempt that died before committing leaves a folder without _SUCCESS.
    spark.range(100).write.parquet(f"{path}/v=7")
    (tmp_path / "t" / "v=7" / "_SUCCESS").unlink()
    assert tables.read_current(spark, path).count() == 3
    tables.replace_versioned(spark.range(5), path)
    assert tables.current_version_path(spark, path).endswith("v=8")
    assert tables.read_current(spark, path).count() == 5


def test_append_batch_is_idempotent_per_load(spark, tmp_path):
    path = str(tmp_path / "a")
    tables.append_batch(spark.range(4), path, "Lone")
    tables.append_batch(spark.range(4), path, "Lone")
    tables.append_batch(spark.range(2), path, "Ltwo")
    assert spark.read.parquet(path).count() == 6
    assert spark.read.parquet(path).where(F.col("load_id") == "Lone").count() == 4


def test_jdbc_write_requires_an_explicit_mode(spark):
    with pytest.raises(ValueError):
        jdbc_write(spark.range(1), "jdbc:none", "t", {}, mode="ignore")


def _cell(ref, value):
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def test_stop_workbooks_load_cleaned(spark, tmp_path):
    from blotter.jobs.stops import stops_workbook_load

    def col_ref(i):
        name = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            name = chr(65 + r) + name
        return name

    header = ["STOP_ID", "STOP_FRISK_DATE", "MONTH2", "SUSPECT_RACE_DESCRIPTION",
              "STOP_LOCATION_PATROL_BORO_NAME", "FRISKED_FLAG", "SUSPECT_ARRESTED_FLAG"]
    # Made-up stop rows: a race spelling to unify, a patrol code, a placeholder flag.
    rows = [[1, 44927, "January", "ASIAN/PAC.ISL", "PBMS", "Y", "N"],
            [2, 44958, "February", "(null)", "STATEN IS", "(null)", "Y"]]
    xml_rows = []
    for r, values in enumerate([header] + rows, start=1):
        cells = "".join(_cell(f"{col_ref(i)}{r}", v) for i, v in enumerate(values))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
             'spreadsheetml/2006/main"><sheetData>' + "".join(xml_rows) + "</sheetData></worksheet>")
    book = tmp_path / "books"
    book.mkdir()
    with zipfile.ZipFile(book / "stops.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    spark.read.format("binaryFile").load(str(book)).selectExpr(
        "1L AS workbook_id", "'stops.xlsx' AS file_name", "content"
    ).write.parquet(str(book / "stop_workbooks.parquet"))
    out = stops_workbook_load(spark, str(book))
    got = {r["STOP_ID"]: r for r in out.collect()}
    assert got[1]["SUSPECT_RACE_DESCRIPTION"] == "ASIAN/PACIFIC ISLANDER"
    assert got[1]["STOP_LOCATION_PATROL_BORO_NAME"] == "MANHATTAN" and got[1]["FRISKED_FLAG"] == 1
    assert got[1]["STOP_FRISK_DATE"] == dt.date(2023, 1, 1)
    assert got[2]["SUSPECT_RACE_DESCRIPTION"] is None and got[2]["FRISKED_FLAG"] == 0
    assert got[2]["STOP_LOCATION_PATROL_BORO_NAME"] == "STATEN ISLAND"
    stops_workbook_load(spark, str(book))
    assert spark.read.parquet(f"{workspace(spark, str(book))}/stops_from_workbooks").count() == 2


def test_fingerprint_follows_the_files_of_a_delivery(spark, tmp_path):
    path = str(tmp_path / "delivery.parquet")
    spark.range(3).write.parquet(path)
    first = tables.source_fingerprint(spark, path)
    assert tables.source_fingerprint(spark, path) == first
    assert tables.source_fingerprint(spark, str(tmp_path / "deliv*")) == first
    spark.range(3).write.mode("append").parquet(path)
    assert tables.source_fingerprint(spark, path) != first


def test_a_delivery_without_rows_loads_as_an_empty_batch(spark, tmp_path):
    assert tables.append_batch(spark.range(0), str(tmp_path / "t"), "Lnone").count() == 0


def test_csv_files_keep_every_text(spark, tmp_path):
    # Made-up texts that a careless dialect would alter.
    texts = [None, "", " ", "  lead", "trail ", 'q"uote', '"', '""', '"x"', "back\\slash", "\\", '\\"', "a,b", "line\nbreak", "cr\rx",
             "crlf\r\nx", "\n", "#c", "null", "NaN", "007", "1e5", "é中🙂", "\ufeffbom", "\tx", 'a"\n"b', '","', "x" * 50_000]
    rows = [(i, a, b, value) for i, (a, b, value) in enumerate((x, y, v) for x in texts for y in (None, "", x) for v in (None, 0.1 + 0.2))]
    schema = "k bigint, a string, b string, d double"
    out = str(tmp_path / "csv")
    csv_sink(spark.createDataFrame(rows, schema).repartition(4), out)
    assert sorted(map(tuple, csv_scan(spark, out, schema).collect()), key=lambda r: r[0]) == rows
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, out, "k bigint, a string, other string, d double").collect()


def test_a_new_file_adds_only_its_own_rows(spark, tmp_path):
    source, table, read = str(tmp_path / "delivery"), str(tmp_path / "table"), []

    def rows(files):
        read.append(len(files))
        return spark.read.schema("id bigint").parquet(*files)

    def load():
        return sorted(r["id"] for r in tables.append_new_files(spark, source, rows, table).collect())

    spark.range(3).coalesce(1).write.parquet(source)
    assert load() == load() == [0, 1, 2] and spark.read.parquet(table).count() == 3
    spark.range(5, 7).coalesce(1).write.mode("append").parquet(source)
    read.clear()
    assert load() == [0, 1, 2, 5, 6] and spark.read.parquet(table).count() == 5
    assert read[0] == 1
    # A load that died before its files were noted is replaced, not added to.
    spark.range(9, 10).coalesce(1).write.mode("append").parquet(source)
    new = sorted(tables.source_files(spark, source).keys() - {r["file"] for r in spark.read.parquet(f"{table}_files").collect()})
    tables.append_batch(spark.range(9, 10), table, tables._id_of(new))
    assert load() == [0, 1, 2, 5, 6, 9] and spark.read.parquet(table).count() == 6


def test_report_inputs_stay_as_they_were_when_tables_are_replaced(spark, tmp_path):
    first = tables.replace_versioned(spark.range(3), str(tmp_path / "t"))
    tables.replace_versioned(spark.range(5), str(tmp_path / "t"))
    assert first.count() == 3


def test_merging_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k bigint, v int, at int"

    def merge(rows):
        settle = lambda df: df.groupBy("k").agg(F.max_by("v", "at").alias("v"), F.max("at").alias("at"))
        return tables.merge_by_range(spark.createDataFrame(rows, schema), path, "k", settle, keys=10)

    def files(df):
        return {*df.inputFiles()}

    assert merge([]).count() == 0
    first = merge([(k, 0, 1) for k in (-5, 1, 2, 15, 27)] + [(None, 7, 1)])
    second = merge([(15, 1, 2), (1, 9, 0), (16, 2, 1), (15, 5, 1)])
    assert sorted(map(tuple, second.collect()), key=str) == sorted(
        [(-5, 0, 1), (1, 0, 1), (2, 0, 1), (15, 1, 2), (16, 2, 1), (27, 0, 1), (None, 7, 1)], key=str
    )
    assert len(files(first) & files(second)) == len(files(first)) - 2
    assert merge([(15, 1, 2)]).count() == 7 and first.count() == 6


def test_a_repeated_merge_step_starts_from_the_same_state(spark, tmp_path):
    path, settle = str(tmp_path / "t"), lambda df: df.groupBy("k").agg(F.max("v").alias("v"))

    def step(rows, version):
        sides = tables.merge_ranges(spark.createDataFrame(rows, "k bigint, v int"), path, "k", settle, 10, version)
        return [sorted(map(tuple, side.collect())) for side in sides]

    assert step([(1, 1), (20, 1)], 1) == [[], [(1, 1), (20, 1)]]
    for _ in range(2):
        assert step([(1, 5), (2, 1)], 2) == [[(1, 1)], [(1, 5), (2, 1)]]
    assert step([(20, 7)], 3) == [[(20, 1)], [(20, 7)]]
