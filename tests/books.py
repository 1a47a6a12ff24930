"""Builders for test workbooks and ZIP archives, and a workbook reader independent of the library's."""

import io
import os
import re
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

EXPORT_HEADER = [
    "record",
    "uuid",
    "date",
    "id_temp",
    "ID",
    "status",
    "EndPartCode",
    "markers",
]
SAMPLE_HEADER = ["ID", "SampleSource", "PPRespID", "IsTest"]

# Cell style 1 is a built-in date format, 2 a custom date format, and 3 a number format that resembles a date format.
STYLES_XML = f"""<styleSheet xmlns="{SHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
    <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
    </styleSheet>"""


def make_zip(members: Mapping[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(
    sheets: Mapping[str, str | Iterable[Iterable]],
    shared: str = "",
    properties: str = "",
) -> bytes:
    """Build a workbook from sheets in tab order, each as rows or raw XML. Sheet parts are numbered in reverse."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="s{n}"/>'
        for name, n in sheet_ids.items()
    )
    rels = [
        (f"s{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids.values()
    ]
    rels += [
        ("t", "sharedStrings", "/xl/sharedStrings.xml"),
        ("y", "styles", "styles.xml"),
    ]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="{SHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">
            {properties}<sheets>{sheets_xml}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NS}">{shared}</sst>',
        "xl/styles.xml": STYLES_XML,
    }
    for name, rows in sheets.items():
        content = f"<sheetData>{rows if isinstance(rows, str) else rows_xml(rows)}</sheetData>"
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = (
            f'<worksheet xmlns="{SHEET_NS}">{content}</worksheet>'
        )
    return make_zip(parts)


def rows_xml(rows: Iterable[Iterable]) -> str:
    markup = []
    for row_no, values in enumerate(rows, 1):
        markup.append(f'<row r="{row_no}">')
        for letter, value in zip("ABCDEFGHIJKLMNOP", values):
            if isinstance(value, str):
                markup.append(
                    f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                markup.append(f'<c r="{letter}{row_no}"><v>{value}</v></c>')
        markup.append("</row>")
    return "".join(markup)


def make_export_workbook(*responses: tuple) -> bytes:
    """Build an export workbook from (id_temp, id, status, end_part_code, date_text) tuples."""
    rows = [
        [
            record,
            f"u{record}",
            date_text,
            id_temp,
            link_id,
            status,
            end_part_code,
            "qualified",
        ]
        for record, (id_temp, link_id, status, end_part_code, date_text) in enumerate(
            responses, 1
        )
    ]
    return make_workbook({"Data": [EXPORT_HEADER, *rows]})


def make_sample_workbook(
    online: Iterable[Iterable], offline: Iterable[Iterable]
) -> bytes:
    return make_workbook(
        {"Offline": [SAMPLE_HEADER, *offline], "Online": [SAMPLE_HEADER, *online]}
    )


def write_file_with_mtime(path: Path, content: bytes, mtime: datetime) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime.replace(tzinfo=UTC).timestamp(),) * 2)


def read_workbook(content: bytes) -> dict[str, dict[int, dict]]:
    """Return ``{sheet: {row number: {header: value}}}``, including the header row. Values are str, float or datetime."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )

    def parse_cell(cell: minidom.Element) -> str | float | datetime:
        if cell.getAttribute("t") == "inlineStr":
            return get_text(cell, "t")
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        number = float(get_text(cell, "v"))
        return (
            datetime(1899, 12, 30) + timedelta(days=number)
            if cell.getAttribute("s")
            else number
        )

    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = {
            int(row.getAttribute("r")): {
                re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
                for cell in row.childNodes
            }
            for row in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "row")
        }
        sheets[sheet.getAttribute("name")] = {
            row_no: {header: cells.get(letter) for letter, header in rows[1].items()}
            for row_no, cells in rows.items()
        }
    return sheets
