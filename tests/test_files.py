"""Reading files straight from a folder: lines with provenance, per-file
headers, glob patterns and XML records. All file contents are made up for
the test."""

import os
import tempfile

import pytest
from voltlake.sources.files import files_as_lines, xml_document_records, xml_records, xml_rows, xml_shapes


@pytest.fixture(scope="module")
def landing():
    folder = tempfile.mkdtemp(prefix="run-landing-")
    with open(os.path.join(folder, "drop_1.csv"), "w", encoding="utf-8") as f:
        f.write("﻿Customer ID,Customer Name,Created Date,Updated Timestamp,Balance-Due\n")
        f.write('007,"Lee, Ann",2026-04-17,2026-05-10T08:49:48Z,74.64\n')
        f.write("\n")
        f.write("008,Bo,05/30/2026,7/6/2026 9:33:37 PM\n")
    with open(os.path.join(folder, "drop_2.csv"), "w", encoding="utf-8") as f:
        f.write("Customer Name ,Customer ID,Customer Name\n")
        f.write("Cy,009,Dup\n")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not a drop\n")
    with open(os.path.join(folder, "t.xml"), "w", encoding="utf-8") as f:
        f.write('<tariffs>\n<tariff account="0012">\n  <rate>A1</rate>\n</tariff>\n<tariff account="0013"><rate>B2</rate></tariff>\n</tariffs>\n')
    return folder


def test_lines_carry_numbers_and_provenance(spark, landing):
    lines = files_as_lines(spark, landing, "csv", pattern="*.csv").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert sorted(by_file) == ["drop_1.csv", "drop_2.csv"]
    assert [n for n, _ in sorted(by_file["drop_1.csv"])] == [1, 2, 3, 4]
    assert all(r.file_size > 0 and r.modified_at is not None for r in lines)


def test_xml_records(spark, landing):
    rows = xml_rows(xml_records(files_as_lines(spark, landing, "xml", pattern="*.xml"), "tariff"), "tariff").collect()
    assert sorted((r.account, r.rate) for r in rows) == [("0012", "A1"), ("0013", "B2")]


def test_whole_xml_documents_keep_complete_records(spark):
    # Made-up document with a commented-out record, CDATA and a record that breaks off.
    content = ('<Rows><Row id="01"><Name>a &amp; b</Name></Row><!-- <Row id="02"/> -->\n<Row id="03">'
               "<Name><![CDATA[x <!-- y --> z]]></Name></Row><Row id='04'><Na")
    files = spark.createDataFrame([("/in/a.xml", "a.xml", 9, None, content), ("/in/b.xml", "b.xml", 0, None, None)],
                                  "file_path string, file_name string, file_size long, modified_at timestamp, content string")
    rows = xml_rows(xml_document_records(files, "Row"), "Row").collect()
    assert [(r.id, r.name) for r in rows] == [("01", "a & b"), ("03", "x <!-- y --> z")]


def test_texts_in_cdata_do_not_make_shapes(spark):
    remarks = [(f'<Row id="{i}"><Remark><![CDATA[a < {i} & <b>]]></Remark></Row>',) for i in range(20)]
    records = spark.createDataFrame(remarks, "record_xml string")
    assert [r["shape"] for r in xml_shapes(records).collect()] == ['<Row id="v"><Remark>v</Remark></Row>']
    assert {(r["id"], r["remark"]) for r in xml_rows(records, "Row").collect()} == {(str(i), f"a < {i} & <b>") for i in range(20)}
