"""Reading register rows from spreadsheet workbooks built in the test."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from rentflow.sources.workbooks import column_index, normalize_header, read_register_workbooks, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG_NS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def workbook(sheet_xml: str, shared: list[str], sheet_name: str = "Ativos", date1904: bool = False) -> bytes:
    """A minimal workbook: an empty first sheet, then ``sheet_name`` with ``sheet_xml``.

    Style 1 shows numbers as dates (built-in format 14), style 2 as plain numbers.
    """
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared[:-1])
    # The last shared string is rich text in two runs.
    sst += "<si><r><t>Note </t></r><r><t>two</t></r></si>"
    styles = (f'<styleSheet {NS}><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/>'
              '<xf numFmtId="4"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL_NS}>{pr}<sheets>'
                   '<sheet name="Capa" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="{sheet_name}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {PKG_NS}>'
                   f'<Relationship Id="rId1" Type="{WS_TYPE}" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{WS_TYPE}" Target="/xl/worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{sst}</sst>')
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


# A made-up register sheet: a title row, a blank row, a header typed over two
# lines (in shared strings), then rows of every cell kind.
SHARED = ["CODIGO \nDO ATIVO", "DATA DA\nCOMPRA", "VALOR", "NOTA", "Registro de ativos", "  A-1 ", ""]
SHEET = (
    '<row r="1"><c r="A1" t="s"><v>4</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c>'
    '<c r="C3" t="s"><v>2</v></c><c r="E3" t="s"><v>3</v></c></row>'
    # Shared-string code with spaces, a date cell, a decimal and rich text.
    '<row r="4"><c r="A4" t="s"><v>5</v></c><c r="B4" s="1"><v>45474.5</v></c>'
    '<c r="C4" s="2"><v>1234.5</v></c><c r="E4" t="s"><v>6</v></c></row>'
    # No code; inline text date; whole number; boolean in a column with no header.
    '<row r="5"><c r="B5" t="inlineStr"><is><t>01/02/2024</t></is></c><c r="C5"><v>1890</v></c>'
    '<c r="D5" t="b"><v>1</v></c></row>'
    # A row with no cells at all is not a register row.
    '<row r="6"></row>'
    # A formula text result and an error value.
    '<row r="7"><c r="A7" t="str"><f>A4</f><v>A-2</v></c><c r="C7" t="e"><v>#N/A</v></c></row>'
)
HEADERS = {"CODIGO DO ATIVO": "asset_id", "data da compra": "purchased_on", "VALOR": "total_cost",
           "NOTA": "note"}


def test_cell_references_and_headers():
    assert [column_index(r) for r in ("A1", "Z9", "AA10", "AB2")] == [0, 25, 26, 27]
    assert normalize_header("CODIGO \nDO  ATIVO\n") == "CODIGO DO ATIVO"


def test_sheet_rows_by_header_and_kind():
    rows = list(sheet_rows(workbook(SHEET, SHARED), HEADERS, sheet="Ativos"))
    assert [r for r, _ in rows] == [3, 4, 6]
    first, second, third = (v for _, v in rows)
    assert first == {"asset_id": "  A-1 ", "purchased_on": "2024-07-01 12:00:00", "total_cost": "1234.5",
                     "note": "Note two"}
    assert second == {"asset_id": None, "purchased_on": "01/02/2024", "total_cost": "1890", "note": None}
    assert third == {"asset_id": "A-2", "purchased_on": None, "total_cost": "#N/A", "note": None}


def test_reader_over_a_folder_of_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for i in range(3):
        with open(os.path.join(folder, f"reg-{i}.xlsx"), "wb") as f:
            f.write(workbook(SHEET, SHARED))
    # A file of another kind in the folder is not read.
    with open(os.path.join(folder, "readme.txt"), "w") as f:
        f.write("not a workbook")
    df = read_register_workbooks(spark, folder, HEADERS, sheet="Ativos")
    assert df.count() == 9
    assert df.select("source_file").distinct().count() == 3
    # Columns the sheet lacks come out NULL.
    assert df.where("serial is not null or contract_id is not null").count() == 0
    assert sorted(r.sheet_row for r in df.where("source_file like '%reg-0.xlsx'").collect()) == [3, 4, 6]


def test_dates_in_the_1904_system_and_as_text():
    sheet = ('<row r="3"><c r="A3" t="inlineStr"><is><t>DATA DA COMPRA</t></is></c></row>'
             '<row r="4"><c r="A4" s="1"><v>0</v></c></row>'
             '<row r="5"><c r="A5" t="d"><v>2024-07-01T00:00:00</v></c></row>')
    headers = {"data da compra": "purchased_on"}
    got = [v["purchased_on"] for _, v in sheet_rows(workbook(sheet, SHARED, date1904=True), headers, "Ativos")]
    assert got == ["1904-01-01 00:00:00", "2024-07-01T00:00:00"]
    plain = [v["purchased_on"] for _, v in sheet_rows(workbook(sheet, SHARED), headers, "Ativos")]
    assert plain[0] == "1899-12-30 00:00:00"


def test_rows_and_cells_without_references_follow_the_previous():
    sheet = ('<row r="3"><c t="inlineStr"><is><t>CODIGO DO ATIVO</t></is></c>'
             '<c t="inlineStr"><is><t>NOTA</t></is></c></row>'
             '<row><c t="inlineStr"><is><t>A-9</t></is></c><c t="inlineStr"><is><t>n</t></is></c></row>')
    rows = list(sheet_rows(workbook(sheet, SHARED), HEADERS, "Ativos"))
    assert rows == [(3, {"asset_id": "A-9", "note": "n"})]
