"""Decoding raw report files. The file contents are made up for the test."""

import datetime
import zipfile

from pyspark.sql import functions as F

from indimart.plans.delivery import Delivery
from indimart.sources.files import decode_report_files, decoded_tables

CONTENT = """<?xml version="1.0" encoding="UTF-8"?>
<office:document-content xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0"
 xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0"
 xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"><office:body><office:spreadsheet>
<table:table table:name="Dados">
<table:table-row><table:table-cell office:value-type="string"><text:p>T&#237;tulo</text:p></table:table-cell></table:table-row>
<table:table-row table:number-rows-repeated="2"><table:table-cell table:number-columns-repeated="5"/></table:table-row>
<table:table-row><table:table-cell office:value-type="string"><text:p>GRUPO</text:p></table:table-cell>
<table:table-cell office:value-type="string"><text:p>A<text:s text:c="2"/>B</text:p></table:table-cell>
<table:table-cell office:value-type="date" office:date-value="2019-03-01"><text:p>mar/19</text:p></table:table-cell></table:table-row>
<table:table-row><table:table-cell office:value-type="string" table:number-rows-spanned="2"><text:p>VIVO</text:p></table:table-cell>
<table:table-cell office:value-type="percentage" office:value="0.95"><text:p>95%</text:p></table:table-cell>
<table:table-cell office:value-type="float" office:value="1.5" table:number-columns-repeated="2"><text:p>1,5</text:p></table:table-cell>
<table:table-cell table:number-columns-repeated="1000"/></table:table-row>
<table:table-row><table:covered-table-cell/><table:table-cell office:value-type="float" office:value="7"><text:p>7</text:p></table:table-cell></table:table-row>
<table:table-row table:number-rows-repeated="1048570"><table:table-cell table:number-columns-repeated="1024"/></table:table-row>
</table:table>
<table:table table:name="Outra"><table:table-row><table:table-cell office:value-type="string"><text:p>x</text:p></table:table-cell></table:table-row></table:table>
</office:spreadsheet></office:body></office:document-content>"""


def test_decode_files(spark, tmp_path):
    ods = tmp_path / "R2019.ODS"
    with zipfile.ZipFile(ods, "w") as z:
        z.writestr("mimetype", "application/vnd.oasis.opendocument.spreadsheet")
        z.writestr("content.xml", CONTENT)
    (tmp_path / "r.csv").write_bytes("GRUPO ECONÔMICO;VARIÁVEL;2019-01\nOI;x;\"1;2\"\n;;\n".encode())
    (tmp_path / "bad.csv").write_bytes(b"A;B\n\xe9;1\n")
    (tmp_path / "broken.ods").write_bytes(b"not a zip")
    rows = {
        (r.path.rsplit("/", 1)[1], r.row_idx): (r.cells, r.decode_error)
        for r in decode_report_files(spark, str(tmp_path)).collect()
    }
    assert rows[("R2019.ODS", 0)] == (["Título"], None)
    assert rows[("R2019.ODS", 1)] == ([], None) and rows[("R2019.ODS", 2)] == ([], None)
    assert rows[("R2019.ODS", 3)] == (["GRUPO", "A  B", "2019-03"], None)
    assert rows[("R2019.ODS", 4)] == (["VIVO", "0.95", "1.5", "1.5"], None)
    assert rows[("R2019.ODS", 5)] == ([None, "7"], None)
    assert not any(p == "R2019.ODS" and i > 5 for p, i in rows)
    assert rows[("r.csv", 1)] == (["OI", "x", "1;2"], None)
    assert rows[("r.csv", 2)] == (["", "", ""], None)
    assert rows[("bad.csv", 1)] == (["�", "1"], None)
    assert rows[("broken.ods", None)][1] is not None


def test_decoded_files_feed_the_scans(spark, tmp_path):
    body = "GRUPO ECONÔMICO;VARIÁVEL;2019-01\nOI;Indicador de Desempenho no Atendimento (IDA);90\n"
    (tmp_path / "SMP.csv").write_bytes(body.encode())
    files = spark.createDataFrame(
        [(1, "SMP", f"{tmp_path}/SMP.csv", datetime.datetime(2019, 2, 1), 10, None)],
        "file_id long, service string, path string, received_at timestamp_ntz, byte_size long, scan_error string",
    )
    report_files, report_rows = decoded_tables(decode_report_files(spark, str(tmp_path)), files)
    tidy = Delivery(report_files, report_rows).tidy
    row = tidy.select("grupo_economico", "ano", "mes", F.col("indicador_desempenho_atendimento")).first()
    assert tuple(row) == ("OI", 2019, 1, 90.0)
