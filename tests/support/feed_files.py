"""Builders for synthetic feed files, and a reference reader that shares no code with the library."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

# XML namespaces used in XLSX workbooks.
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def delimited(
    rows: Sequence[Sequence], line_terminator: str = "\n", quote_all: bool = False
) -> bytes:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(
        buffer, delimiter=";", lineterminator=line_terminator, quoting=quoting
    ).writerows(rows)
    return buffer.getvalue().encode()


def workbook(rows: Sequence[Sequence], shared: bool = True) -> bytes:
    """Build an XLSX workbook of text and numeric cells, omitting cells whose value is None."""
    shared_strings = []

    def render_cell(cell_ref: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_xml = "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )
    return workbook_from_xml(sheet_xml, "".join(shared_strings))


def workbook_from_xml(sheet_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook that lists the given sheet first but stores it as sheet2.xml."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships_xml = "".join(
            f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'

    def render_worksheet(rows: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_worksheet(
            '<row r="1"><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_worksheet(sheet_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_feed_file(
    file_name: str, content: bytes, fields: Sequence[str]
) -> list[tuple] | None:
    """Return the requested fields of each row, or None if the file is unreadable."""
    try:
        header, *rows = (
            _parse_sheet_rows(content)
            if file_name.endswith(".xlsx")
            else _parse_delimited_rows(content)
        )
        column_indices = [header.index(field) for field in fields]
    except (ValueError, LookupError, zipfile.BadZipFile, ExpatError):
        return None
    return [
        tuple(
            _format_cell(row[i] if i < len(row) else None, header[i])
            for i in column_indices
        )
        for row in rows
    ]


def _parse_delimited_rows(content: bytes) -> list[list[str]]:
    # Append a sentinel line to detect an unterminated quoted field, which would consume it.
    lines = io.StringIO(content.decode("utf-8-sig") + "\nEND", newline="\n")
    *rows, last_row = filter(None, csv.reader(lines, delimiter=";"))
    if last_row != ["END"] or max(map(len, rows)) > len(rows[0]):
        raise ValueError("an open quote or too many fields")
    return rows


class _NumericCell(str):
    """The raw text of a numeric cell."""


def _parse_sheet_rows(content: bytes) -> list[list]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(node, tag: str) -> list:
        node = (
            minidom.parseString(archive.read(node)) if isinstance(node, str) else node
        )
        return node.getElementsByTagNameNS("*", tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in find_elements(node, tag)
            for child in element.childNodes
        )

    relationships = {
        n.getAttribute("Id"): n
        for n in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    first_sheet_rel = relationships[
        find_elements("xl/workbook.xml", "sheet")[0].getAttributeNS(
            DOCUMENT_RELS_NS, "id"
        )
    ]
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )

    rows = []
    for row in find_elements(
        "xl/" + first_sheet_rel.getAttribute("Target").removeprefix("/xl/"), "row"
    ):
        values = [None] * 26
        for cell in find_elements(row, "c"):
            cell_type = cell.getAttribute("t") or "n"
            value = get_text(cell, "v") or get_text(cell, "t")
            if cell_type == "s":
                value = shared_strings[int(value)]
            column = re.fullmatch(r"([A-Z])\d+", cell.getAttribute("r"))[1]
            values[ord(column) - ord("A")] = (
                _NumericCell(value) if cell_type == "n" else value
            )
        rows.append(values)
    return rows[:1] + [row for row in rows[1:] if any(row)]


def _format_cell(value: str | None, field: str) -> str | None:
    if (
        value
        and isinstance(value, _NumericCell)
        and field in ("date", "transaction_date")
    ):
        days = Fraction(value)
        seconds = (
            int(days) * 86_400
            if field == "date"
            else int(days * 86_400 + Fraction(1, 2))
        )
        timestamp = datetime(1899, 12, 30) + timedelta(seconds=seconds)
        return str(timestamp.date() if field == "date" else timestamp)
    return str(value) if value else None
