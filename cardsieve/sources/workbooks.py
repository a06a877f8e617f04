"""Read Excel feed workbooks in parallel on the executors.

A workbook is a zip archive and is not splittable, but a sheet holds at most 1,048,576 rows, so
each file fits in a single task.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from cardsieve.schemas import FEED_FILE, FILE_ROW, to_ddl
from cardsieve.sources.remote_files import for_each_file

# Excel stores dates and timestamps as the number of days since this epoch.
EXCEL_EPOCH = datetime(1899, 12, 30)

# Columns whose numeric cells are converted to dates and timestamps, respectively.
DATE_FIELD = "date"
TIMESTAMP_FIELD = "transaction_date"

# Exceptions raised by the zip and XML readers on corrupt content.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# A cell's text, and whether it is stored as a number.
Cell = tuple[str, bool]


def read_workbooks(files_df: DataFrame, root: str) -> DataFrame:
    """Read the first sheet of each workbook into rows with the `schemas.FILE_ROW` schema.

    `files_df` is a file catalog with two extra columns: `directory` and `fields` (the headers to read).
    A workbook that is corrupt or missing a field produces only row 0, with null cells.
    """
    read_args_df = files_df.select(
        "directory", "fields", struct(*FEED_FILE).alias("file")
    )
    return for_each_file(read_args_df, root, _read_workbook, to_ddl(FILE_ROW))


def _read_workbook(
    filesystem: FileSystem, base: str, directory: str, fields: list[str], file: dict
) -> list[tuple]:
    # A fetch error does not mean the file is corrupt, so let it fail the task and trigger a retry.
    with filesystem.open_input_file(
        posixpath.join(base, directory, file["file_name"])
    ) as stream:
        content = stream.read()
    try:
        rows = enumerate(_parse_feed_rows(content, fields), start=1)
        return [(*file.values(), row_no, cells) for row_no, cells in rows]
    except CORRUPT_WORKBOOK_ERRORS:
        return [(*file.values(), 0, None)]


def _parse_feed_rows(
    content: bytes, fields: Sequence[str]
) -> Iterator[list[str | None]]:
    rows = _read_first_sheet(zipfile.ZipFile(io.BytesIO(content)))
    header = {text: column for column, (text, _) in reversed(next(rows, {}).items())}
    field_columns = [(field, header[field]) for field in fields]
    for row in filter(None, rows):
        yield [
            _format_cell(field, row[column]) if column in row else None
            for field, column in field_columns
        ]


def _read_first_sheet(workbook: zipfile.ZipFile) -> Iterator[dict[int, Cell]]:
    """Yield the non-empty cells of each row, keyed by column number."""
    main_part = dict(_read_relationships(workbook, "").values())["officeDocument"]
    relationships = _read_relationships(workbook, main_part)
    first_sheet = ElementTree.fromstring(workbook.read(main_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    _, sheet_part = relationships[
        {name.rpartition("}")[2]: value for name, value in first_sheet.items()}["id"]
    ]
    strings_part = dict(relationships.values()).get("sharedStrings")
    strings = (
        [_extract_text(item) for item in _iter_elements(workbook, strings_part, "si")]
        if strings_part
        else []
    )

    for row in _iter_elements(workbook, sheet_part, "row"):
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext("{*}v")
            if cell_type == "inlineStr":
                text = "".join(map(_extract_text, cell.iterfind("{*}is")))
            elif cell_type == "s" and text:
                text = strings[int(text)]
            if text:
                cells[column] = (text, cell_type == "n")
        yield cells


def _read_relationships(
    workbook: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of `part`, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        workbook.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in relationships
    }


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a string element, whether plain or split into rich text runs."""
    return "".join(
        t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _format_cell(field: str, cell: Cell) -> str:
    """Return the cell's text, converting Excel serial dates and timestamps to ISO format.

    An invalid serial number is returned unchanged, and its row is quarantined downstream.
    """
    text, is_number = cell
    try:
        if is_number and field == DATE_FIELD:
            days = Decimal(text).quantize(1, ROUND_FLOOR)
            return (EXCEL_EPOCH + timedelta(days=int(days))).date().isoformat()
        if is_number and field == TIMESTAMP_FIELD:
            seconds = (Decimal(text) * 86_400).quantize(1, ROUND_HALF_UP)
            return (EXCEL_EPOCH + timedelta(seconds=int(seconds))).isoformat(" ")
    except (ArithmeticError, ValueError):
        pass
    return text
