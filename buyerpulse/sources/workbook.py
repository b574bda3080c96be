"""Read the cells of a workbook's first sheet. Used on executors because Spark has no .xlsx reader."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions raised when reading an archive that is corrupt or is not a workbook.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)

# Workbooks escape characters that XML cannot represent, e.g. _x000D_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class NumericCell(str):
    """The raw text of a numeric cell."""


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements matching `tag` in an XML part, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _text(item: ElementTree.Element) -> str:
    """Extract and unescape plain or rich text, excluding phonetic hints."""
    text = "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _first_sheet_and_strings(archive: ZipFile) -> tuple[str, list[str]]:
    parts, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings") and part in archive.namelist():
            shared_strings = [
                _text(item) for item in _iter_elements(archive, part, "si")
            ]
    sheets = _iter_elements(archive, "xl/workbook.xml", "sheet")
    rel_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return parts[rel_ids[0]], shared_strings


def _column_index(address: str) -> int:
    """Return the 0-based column index of a cell address, e.g. 0 for 'A7' and 26 for 'AA7'."""
    column_no = 0
    for letter in address.rstrip("0123456789").upper():
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_text, cell.findall("{*}is")))
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return NumericCell(raw_value) if cell_type == "n" else raw_value


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's 1-based number and its non-empty cells, keyed by 0-based column index."""
    with ZipFile(io.BytesIO(content)) as archive:
        sheet, shared_strings = _first_sheet_and_strings(archive)
        row_no = 0
        for row in _iter_elements(archive, sheet, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, column_index = {}, -1
            for cell in row.findall("{*}c"):
                column_index = (
                    _column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else column_index + 1
                )
                if value := _parse_cell_value(cell, shared_strings):
                    cells[column_index] = value
            yield row_no, cells
