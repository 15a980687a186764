"""Landed-file readers: CSV exports with awkward quoting and line ends, and small workbooks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from valuelens.sources.sinks import write_csv

HEADER = ("master_id,order_channel,last_order_channel,first_order_date,last_order_date,"
          "last_order_date_online,last_order_date_offline,order_num_total_ever_online,"
          "order_num_total_ever_offline,customer_value_total_ever_online,"
          "customer_value_total_ever_offline,interested_in_categories_12")

# Invented shopper exports: a byte order mark, CR LF line ends, quoted commas and quotes, empty
# fields, a short line and a line whose number field is text.
FILE_A = ("﻿" + HEADER + "\r\n"
          'a1,Mobile,Offline,2023-01-02,2023-05-06,,2023-05-06,2,1,10.5,,"[KADIN, ERKEK]"\r\n'
          'a2,"Desk, top",Mobile,2023-01-02 10:00:00,2023-05-07,2023-05-07,,1,0,"3",0,"say ""hi"""\r\n'
          'a3,Mobile,Offline,2023-01-02\r\n'
          'a4,Mobile,Offline,2023-01-02,2023-05-06,,,x,1,1.0,2.0,[]\r\n')
FILE_B = HEADER + "\n" + "b1,Ios App,Ios App,2022-12-01,2023-01-01,2023-01-01,,5,0,99.9,,\n"


def _sheet(rows: list[str]) -> str:
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            'spreadsheetml/2006/main"><sheetData>' + "".join(rows) + "</sheetData></worksheet>")


def _workbook(sheets: dict[str, str], strings: list[str]) -> bytes:
    """A minimal workbook made up for the test (shared strings, inline strings, numbers)."""
    buffer = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buffer, "w") as z:
        entries = "".join(f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, name in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", body)
        items = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buffer.getvalue()


def test_csv_round_trip(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv") / "out")
    rows = [("a,1", "say \"x\"", 1, 2.5), (None, "", 2, None)]
    df = spark.createDataFrame(rows, "a string, b string, n long, x double")
    back = sorted(write_csv(df, folder).collect(), key=lambda r: r["n"])
    assert (back[0]["a"], back[0]["b"], back[0]["x"]) == ("a,1", 'say "x"', 2.5)
    assert back[1]["a"] is None and back[1]["x"] is None


def _cell(ref: str, value, strings: list[str]) -> str:
    """One cell as the test's writer stores it: numbers, shared strings or inline strings."""
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if len(value) % 2:
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_escape(value)}</t></is></c>'
    strings.append(value)
    return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'


def _escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
