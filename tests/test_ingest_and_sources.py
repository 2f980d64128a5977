"""Ingest with quarantine, CSV and workbook readers, on rows built by the tests."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile
from contextlib import contextmanager
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tillsight.plans import publishing, tables
from tillsight.sources import ingest
from tillsight.sources.csv import has_line_breaks, read_export_csv
from tillsight.sources.tables import CUSTOMERS_SCHEMA, SALES_SCHEMA, SPEND_SCHEMA, TAX_SCHEMA
from tillsight.sources.workbooks import numbered_rows, read_workbooks, split_workbooks

# Made-up export rows with the kinds of faults real exports have.
ODD_SALES = [
    (1, 10, "1/5/2019", "A-1", "Tee ", "Apparel", 1, 5.0, 6.0, "Used"),
    (1, 10, "1/5/2019", "A-1", "Tee ", "Apparel", 1, 5.0, 6.0, "Used"),
    (2, 11, "01/05/2019", "A-2", "Café", "Apparel", 2, None, None, None),
    (3, 12, "2/30/2020", "A-1", "Tee", "Apparel", 1, 5.0, 6.0, "Used"),
    (3, 13, "2019-01-05", "A-1", "Tee", "Apparel", 1, 5.0, 6.0, "Used"),
    (4, 14, None, "A-1", "Tee", "Apparel", 1, 5.0, 6.0, "Used"),
    (4, 15, "", "A-1", "Tee", "Apparel", 1, 5.0, 6.0, "Used"),
    (4, 16, "N/A", "A-1", "Tee", "Apparel", 1, 5.0, 6.0, "Used"),
]


def test_sales_split_keeps_every_row(spark):
    raw = spark.createDataFrame(ODD_SALES, SALES_SCHEMA)
    clean, quarantine = ingest.split_sales(raw)
    assert clean.count() + quarantine.count() == len(ODD_SALES)
    assert clean.count() == 3
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["empty date", "missing date", "not a calendar day", "not month/day/year text",
                       "not month/day/year text"]
    assert {r.Product_Description for r in clean.collect()} == {"Tee ", "Café"}


def test_written_sales_round_trip_and_rerun(spark):
    raw = spark.createDataFrame(ODD_SALES, SALES_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.write_sales(raw, f"{folder}/first")
    ingest.write_sales(raw, f"{folder}/second")
    first = ingest.read_typed_sales(spark, f"{folder}/first")
    second = ingest.read_typed_sales(spark, f"{folder}/second")
    assert sorted(first.collect()) == sorted(second.collect()) == sorted(ingest.valid_sales(raw).collect())
    kept = ingest.read_sales_quarantine(spark, f"{folder}/first")
    assert sorted(r.Transaction_ID for r in kept.collect()) == [12, 13, 14, 15, 16]
    assert kept.filter(F.col("Transaction_ID") == 15).first().Transaction_Date == ""


def test_spend_repeated_day_quarantines_both(spark):
    raw = spark.createDataFrame([("1/1/2019", 10, 1.0), ("01/01/2019", 20, 2.0), ("1/2/2019", 5, None),
                                 ("13/1/2019", 1, 1.0)], SPEND_SCHEMA)
    clean, quarantine = ingest.split_spend(raw)
    assert [(str(r.Date), r.Marketing_Spend_Total) for r in clean.collect()] == [("2019-01-02", None)]
    assert sorted(r.reason for r in quarantine.collect()) == [
        "date appears more than once", "date appears more than once", "not a calendar day"]


def test_customer_key_check(spark):
    raw = spark.createDataFrame([(1, "F", "Boston ", 3), (2, "M", "boston", None), (2, "M", "Boston", 1),
                                 (None, "F", "Denver", 2)], CUSTOMERS_SCHEMA)
    clean, quarantine = ingest.split_customers(raw)
    assert [(r.CustomerID, r.Location) for r in clean.collect()] == [(1, "Boston ")]
    assert sorted(r.reason for r in quarantine.collect()) == ["missing CustomerID", "repeated CustomerID",
                                                              "repeated CustomerID"]


def test_enrich_job_writes_a_new_version_each_run(spark, small_dir):
    first = tables.enrich_sales(spark, small_dir)
    second = tables.enrich_sales(spark, small_dir)
    assert first.count() == second.count()
    assert first.inputFiles()[0] != second.inputFiles()[0]
    assert sorted(tables.current_priced_lines(spark).inputFiles()) == sorted(second.inputFiles())


def test_csv_round_trip_keeps_text(spark):
    raw = spark.createDataFrame(ODD_SALES, SALES_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales.csv"
    (raw.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "\\N").csv(folder))
    back = read_export_csv(spark, folder, "online_sales", null_value="\\N")
    assert sorted(back.collect(), key=str) == sorted(raw.collect(), key=str)


def _sheet(cells_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId7" '
                                                 f'Type="{rel}/worksheet" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{main}"><sheetData>{cells_xml}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' +
                   "".join(f"<si><r><t>{escape(s[:2])}</t></r><r><t>{escape(s[2:])}</t></r></si>" for s in shared) + "</sst>")
    return buffer.getvalue()


def test_workbook_cells_shared_inline_and_skipped(spark):
    xml = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
           '<row r="2"><c r="A2" t="inlineStr"><is><t>Books</t></is></c><c r="B2"><v>0.05</v></c></row>'
           '<row r="3"><c r="B3"><v>0.18</v></c></row>'
           '<row r="4"><c r="A4" t="s"><v>2</v></c></row>')
    content = _sheet(xml, ["Product_Category", "GST", "Toys & Games"])
    assert [*numbered_rows(content)] == [(1, ["Product_Category", "GST"]), (2, ["Books", 0.05]), (3, [None, 0.18]), (4, ["Toys & Games"])]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(2):
        with open(os.path.join(folder, f"tax-{i}.xlsx"), "wb") as out:
            out.write(content)
    table = read_workbooks(spark, folder, TAX_SCHEMA)
    assert sorted(table.collect(), key=str) == sorted(
        [("Books", 0.05), (None, 0.18), ("Toys & Games", None)] * 2, key=str)


def test_workbook_integer_columns(spark):
    xml = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
           '<row r="2"><c r="A2"><v>17</v></c><c r="D2"><v>4</v></c></row>')
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "c.xlsx"), "wb") as out:
        out.write(_sheet(xml, ["CustomerID", "Gender", "Tenure_Months"]))
    row = read_workbooks(spark, folder, CUSTOMERS_SCHEMA).first()
    assert (row.CustomerID, row.Gender, row.Location, row.Tenure_Months) == (17, None, None, 4)


def test_bad_cells_are_quarantined_with_their_place(spark):
    xml = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
           '<row r="2"><c r="A2"><v>17</v></c><c r="B2"><v>4</v></c></row>'
           '<row r="5"><c r="A5" t="str"><v>N/A</v></c><c r="B5"><v>4.5</v></c></row>'
           '<row r="6"><c r="A6" t="str"><v>18</v></c></row>')
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, content in (("good.xlsx", _sheet(xml, ["CustomerID", "Tenure_Months"])), ("bad.xlsx", b"made up for the test: no workbook")):
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
    rows, quarantine = split_workbooks(spark, folder, CUSTOMERS_SCHEMA)
    assert sorted((r.CustomerID, r.Tenure_Months) for r in rows.collect()) == [(17, 4), (18, None)]
    got = {(os.path.basename(r.file), r.row): r.reason for r in quarantine.collect()}
    assert got.pop(("good.xlsx", 5)) == "CustomerID: N/A; Tenure_Months: 4.5"
    assert [*got] == [("bad.xlsx", None)]


def test_exports_without_line_breaks_in_fields_can_be_split(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(20_000).selectExpr("id as CustomerID", "'F' as Gender", "'a, \"b\"' as Location", "id as Tenure_Months").coalesce(1).write.option(
        "header", "true").option("escape", '"').csv(f"{folder}/customer_data.csv")
    whole, split = (read_export_csv(spark, f"{folder}/customer_data.csv", "customer_data", line_breaks=breaks) for breaks in (True, False))
    assert sorted(whole.collect()) == sorted(split.collect()) and split.count() == 20_000
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert whole.rdd.getNumPartitions() == 1 < read_export_csv(
            spark, f"{folder}/customer_data.csv", "customer_data", line_breaks=False).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_reader_splits_files_unless_a_field_holds_a_line_break(spark, tmp_path):
    # Made-up registers: doubled quotes and commas in one, line breaks in the other.
    texts = {"plain": ("concat('a, \"b\" ', id)", "\n"), "windows": ("concat('a, ', id)", "\r\n"), "broken": ("concat('two\\nlines ', id)", "\n")}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        for name, (text, end) in texts.items():
            rows = spark.range(20_000).selectExpr("id", "'F'", text, "id").collect()
            with open(tmp_path / f"{name}.csv", "w", newline="") as out:
                csv.writer(out, lineterminator=end).writerows([CUSTOMERS_SCHEMA.names, *rows])
            back = read_export_csv(spark, f"{tmp_path}/{name}.csv", "customer_data")
            assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))
            assert (back.rdd.getNumPartitions() == 1) == (name == "broken")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("line, broken", [
    ('1,"a ""b"", c"', False), ('"",""', False), ('"""a""","""", ', False), ('1,"a', True), ('1,"a""', True), ('b",2', True), ('5" pipe,"a', True),
    ("  ", True), ("", False), ("a\rb,1", True)])
def test_lines_that_are_not_whole_are_found(spark, tmp_path, line, broken):
    (tmp_path / "made-up.csv").write_bytes(f"id,text\n{line}\n".encode())
    assert has_line_breaks(spark, f"{tmp_path}/made-up.csv") == broken


def test_sides_are_written_without_a_sort(spark, tmp_path):
    spark.sql(f"CREATE TABLE flagged_sides (id BIGINT, status STRING) USING parquet PARTITIONED BY (status) LOCATION '{tmp_path}/sides'")
    try:
        def plan() -> str:
            return spark.sql("EXPLAIN INSERT INTO flagged_sides SELECT id, if(id % 2 = 0, 'valid', 'quarantined') FROM range(9)").first()[0]

        assert "Sort" in plan()
        with ingest.unsorted_writes(spark):
            assert "Sort" not in plan()
        assert "Sort" in plan()
    finally:
        spark.sql("DROP TABLE flagged_sides")


@pytest.mark.parametrize("job", [tables.enrich_sales, tables.ingest_online_sales, publishing.publish_report_grids])
def test_jobs_write_their_sides_unsorted(spark, small_dir, monkeypatch, job):
    inside = []

    @contextmanager
    def watched(session):
        with unsorted_writes(session):
            yield inside.append(session.conf.get("spark.sql.maxConcurrentOutputFileWriters"))

    unsorted_writes = ingest.unsorted_writes
    monkeypatch.setattr(ingest, "unsorted_writes", watched)
    assert job(spark, small_dir).count() > 0
    assert inside and int(inside[0]) > 2
