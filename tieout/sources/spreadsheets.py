"""Extract cell text from a single .xlsx or .csv file.

This is the only ingestion step that runs in Python. Sheet selection, column mapping, type casting
and validation all run downstream, as DataFrame operations over the rows of all files.
"""

import csv
import io
import posixpath
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from string import ascii_uppercase, digits
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

Cells = list[str | None]
Sheet = tuple[str, Iterator[tuple[int, Cells]]]

# Exceptions raised when reading a corrupt or unsupported file.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
    csv.Error,
    struct.error,
    zlib.error,
)

# A CSV file is treated as a workbook with a single sheet of this name.
CSV_SHEET_NAME = "b2b"

# IDs of the built-in XLSX date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Matches quoted text, bracketed colours and escaped characters, whose letters are not date tokens.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_MAX_COLUMNS = 16_384
_COLUMN_NUMBERS_BY_LETTER = {
    letter: number for number, letter in enumerate(ascii_uppercase, start=1)
}
_BYTES_PER_READ = 16 * 1024


def sheet_rows(file: BinaryIO, file_name: str) -> Iterator[tuple[int, str, int, Cells]]:
    """Yield ``(sheet_index, sheet_name, src_row, cells)`` for each row with a non-empty cell.

    Trailing empty cells are dropped and other empty cells are None. An empty sheet yields one
    sentinel row with ``src_row`` 0. A corrupt file raises, possibly after yielding some rows.
    """
    if file_name.endswith(".xlsx"):
        sheets = _Workbook(ZipFile(io.BytesIO(file.read()))).sheets()
    elif file_name.endswith(".csv"):
        sheets = [(CSV_SHEET_NAME, _iter_csv_rows(file))]
    elif file_name.endswith(".xls"):
        raise ValueError(
            "legacy .xls cannot be read; convert the file to .xlsx or .csv"
        )
    else:
        raise ValueError("only .xlsx and .csv files can be read")

    for sheet_index, (sheet_name, rows) in enumerate(sheets):
        is_empty = True
        for row_number, cells in rows:
            while cells and cells[-1] is None:
                cells.pop()
            if cells:
                is_empty = False
                yield sheet_index, sheet_name, row_number, cells
        if is_empty:
            yield sheet_index, sheet_name, 0, []


def _iter_csv_rows(file: BinaryIO) -> Iterator[tuple[int, Cells]]:
    csv.field_size_limit(2**31 - 1)
    text_stream = io.TextIOWrapper(file, encoding="utf-8-sig", newline="")
    for row_number, record in enumerate(csv.reader(text_stream, strict=True), start=1):
        yield row_number, [cell or None for cell in record]


class _Workbook:
    """Reader for an .xlsx archive, including the shared strings and styles its cells reference."""

    def __init__(self, archive: ZipFile) -> None:
        if {member.compress_type for member in archive.infolist()} - {
            ZIP_STORED,
            ZIP_DEFLATED,
        }:
            raise ValueError(
                "the archive is compressed in a way that workbooks are not"
            )
        self.archive = archive
        # Archive member paths, keyed by both relationship ID and type (e.g. 'styles').
        self.members = {}
        for rel in self._part("xl/_rels/workbook.xml.rels"):
            member = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            self.members[rel.attrib["Id"]] = member
            self.members[posixpath.basename(rel.attrib["Type"])] = member

        self.strings = list(self._shared_strings())
        styles_path = self._optional("styles")
        self.date_styles = _get_date_style_ids(
            self._part(styles_path) if styles_path else Element("styles")
        )
        workbook_root = self._part("xl/workbook.xml")
        self.tabs = workbook_root.findall("{*}sheets/{*}sheet")
        properties = workbook_root.find("{*}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def sheets(self) -> Iterator[Sheet]:
        """Yield the sheets in tab order, which may differ from the archive member order."""
        if not self.tabs:
            raise ValueError("the workbook has no sheets")
        for tab in self.tabs:
            [rel_id] = [
                value for key, value in tab.attrib.items() if key.endswith("}id")
            ]
            yield tab.attrib["name"], self._rows(self.members[rel_id])

    def _rows(self, member: str) -> Iterator[tuple[int, Cells]]:
        """Yield each row's number and cells. Rows and cells with no reference are sequential."""
        row_number = 0
        for row in self._elements(member, "row"):
            row_number = int(row.get("r", row_number + 1))
            cell_texts = self._texts(row)
            width = max(cell_texts, default=0)
            if not 0 < row_number < 2**31 or width > _MAX_COLUMNS:
                raise ValueError(f"row {row_number} has a cell outside the sheet")
            yield row_number, list(map(cell_texts.get, range(1, width + 1)))

    def _texts(self, row: Element) -> dict[int, str | None]:
        """Return a row's cell text keyed by column number, with None for empty cells."""
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        inline_tag = namespace + "is"
        column, cell_texts = 0, {}
        for cell in row.findall(namespace + "c"):
            letters = cell.get("r", "").rstrip(digits)
            column = (
                _COLUMN_NUMBERS_BY_LETTER.get(letters)
                or _column_letters_to_number(letters)
                or column + 1
            )
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr":
                text = "".join(map(_extract_string_text, cell.findall(inline_tag)))
            else:
                text = cell.findtext(value_tag)
                if text and cell_type == "s":
                    text = self.strings[int(text)]
                elif (
                    text and cell_type == "n" and cell.get("s", "0") in self.date_styles
                ):
                    text = _serial_date_to_iso(text, self.from_1904)
            cell_texts[column] = text or None
        return cell_texts

    def _elements(self, member: str, tag_suffix: str) -> Iterable[Element]:
        """Return a part's elements whose tag ends with ``tag_suffix``, in closing-tag order.

        Large parts are streamed because the parsed tree needs many times the memory of the XML.
        Streaming costs one Python event per cell and value, so a part that fits in a single read is
        parsed whole, unless it is corrupt or the matching elements are not contiguous siblings.
        """
        if self.archive.getinfo(member).file_size <= _BYTES_PER_READ:
            with suppress(*CORRUPT_FILE_ERRORS):
                root = self._part(member)
                matches = [
                    element
                    for element in root.iter()
                    if element.tag.endswith(tag_suffix)
                ]
                if any(matches == parent[:] for parent in (root, *root)):
                    return matches
        return _stream_elements(self.archive.open(member), tag_suffix)

    def _part(self, member: str) -> Element:
        return ElementTree.fromstring(self.archive.read(member))

    def _optional(self, rel_type: str) -> str | None:
        member = self.members.get(rel_type, f"xl/{rel_type}.xml")
        return member if member in self.archive.namelist() else None

    def _shared_strings(self) -> Iterator[str]:
        if member := self._optional("sharedStrings"):
            for item in self._elements(member, "si"):
                if item.tag.rpartition("}")[2] == "si":
                    yield _extract_string_text(item)


def _stream_elements(source: BinaryIO, tag_suffix: str) -> Iterator[Element]:
    """Yield each XML element whose tag ends with ``tag_suffix``, clearing it once consumed.

    ``iterparse`` wraps the same parser but adds overhead: it defines a new class on every call and
    passes every event through two extra iterators.
    """
    parser = ElementTree.XMLPullParser()
    is_open = True
    while is_open:
        if chunk := source.read(_BYTES_PER_READ):
            parser.feed(chunk)
        else:
            parser.close()
            is_open = False
        for _, element in parser.read_events():
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_string_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(namespace + "t", "")
    if text and len(item) == 1:
        return text
    runs = item.findall(namespace + "r")
    return text + "".join(run.findtext(namespace + "t", "") for run in runs)


def _get_date_style_ids(styles: Element) -> set[str]:
    """Return the IDs of the cell styles that format a number as a date or time."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        tokens = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", tokens, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(style_id)
        for style_id, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _serial_date_to_iso(serial: str, is_1904_system: bool) -> str:
    """Convert a serial date to ISO format, to the nearest second. Return invalid values as is."""
    try:
        days = float(serial)
        # The 1900 date system treats 1900 as a leap year, so its first 59 days are off by one.
        epoch = (
            datetime(1904, 1, 1)
            if is_1904_system
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        timestamp = epoch + timedelta(seconds=round(days * 86_400))
    except (ValueError, OverflowError):
        return serial
    return timestamp.isoformat(" ").removesuffix(" 00:00:00")
