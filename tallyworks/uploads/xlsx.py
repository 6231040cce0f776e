"""Read cell values from an Office Open XML workbook (ECMA-376), for which Spark has no reader.

``sheet_parts`` locates the sheets through the zip directory without decompressing them, so that each can be sent to a
separate task. ``sheet_cells`` then streams each sheet in a single pass.
"""

import gzip
import io
import json
import posixpath
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

from tallyworks.session import register_module_by_value

MAX_COLUMNS = 16_384

# Exceptions the zip and XML readers raise for truncated, encrypted or otherwise malformed files.
_READ_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    zlib.error,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

# Control characters, which are invalid in XML, and a literal underscore before an x are escaped as _xHHHH_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

# A zip entry's header ends with the lengths of its name and extra field. The gzip header specifies DEFLATE with no flags.
_ZIP_HEADER_FORMAT = "<26xHH"
_GZIP_HEADER = b"\x1f\x8b\x08" + bytes(7)

register_module_by_value(__name__)


def _elements(part: BinaryIO, tag: str) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the given tag from a part, freeing each after use."""
    with part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _related_parts(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in _elements(
        archive.open(posixpath.join(folder, "_rels", f"{name}.rels")), "Relationship"
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic hints."""
    text = "".join(
        element.text or ""
        for element in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    children = {child.tag.rpartition("}")[2]: child for child in cell}
    if "is" in children:
        return _extract_text(children["is"])
    raw_value = children["v"].text if "v" in children else None
    if not raw_value:
        return ""
    if cell.get("t") == "s":
        return shared_strings[int(raw_value)]
    if cell.get("t") == "b":
        return "true" if raw_value.strip() in ("1", "true") else "false"
    return raw_value


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_non_empty_rows(
    part: BinaryIO, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and values by column. A row or cell with no explicit position follows the previous one."""
    row_no = 0
    for row in _elements(part, "row"):
        previous_row_no = row_no
        row_no = int(row.get("r", row_no + 1))
        values, column_no = {}, 0
        for cell in row:
            column_no = (
                _column_number(cell.attrib["r"])
                if "r" in cell.attrib
                else column_no + 1
            )
            if value := _parse_cell_value(cell, shared_strings):
                values[column_no] = value
        if not previous_row_no < row_no < 2**31 or not all(
            0 < number <= MAX_COLUMNS for number in values
        ):
            raise ValueError(
                f"Row {row_no} is out of order or reaches outside the sheet"
            )
        yield row_no, values


def _as_gzip(archive: ZipFile, content: bytes, part: str) -> bytes:
    """Return a part as a standalone gzip stream with its checksum. Deflated data is wrapped without decompressing it."""
    entry = archive.getinfo(part)
    with archive.open(entry) as validated_stream:
        if entry.compress_type == ZIP_STORED:
            return gzip.compress(validated_stream.read(), 1, mtime=0)
    lengths = struct.unpack_from(_ZIP_HEADER_FORMAT, content, entry.header_offset)
    start = entry.header_offset + struct.calcsize(_ZIP_HEADER_FORMAT) + sum(lengths)
    trailer = struct.pack("<II", entry.CRC, entry.file_size % 2**32)
    return b"".join(
        [
            _GZIP_HEADER,
            memoryview(content)[start : start + entry.compress_size],
            trailer,
        ]
    )


def _sheet_parts(content: bytes) -> list[tuple[str, bytes, bytes]]:
    with ZipFile(io.BytesIO(content)) as archive:
        if any(
            part.compress_type not in (ZIP_STORED, ZIP_DEFLATED)
            for part in archive.infolist()
        ):
            raise ValueError("The parts of a workbook are either stored or deflated")
        workbook = _related_parts(archive, "")["officeDocument"]
        parts = _related_parts(archive, workbook)
        strings = []
        if parts.get("sharedStrings") in archive.namelist():
            strings = [
                _extract_text(item)
                for item in _elements(archive.open(parts["sharedStrings"]), "si")
            ]
        rel_ids = {
            sheet.attrib["name"]: rel_id
            for sheet in _elements(archive.open(workbook), "sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        compressed_strings = zlib.compress(json.dumps(strings).encode(), 1)
        return [
            (name, _as_gzip(archive, content, parts[rel_id]), compressed_strings)
            for name, rel_id in rel_ids.items()
        ]


def sheet_parts(content: bytes) -> list[tuple]:
    """Return ``(sheet, part, strings)`` for each sheet: its name, compressed XML and compressed shared strings.

    An invalid workbook, such as a truncated file, returns one row of nulls.
    """
    try:
        sheets = _sheet_parts(content)
    except _READ_ERRORS:
        sheets = []
    return sheets or [(None, None, None)]


def sheet_cells(part: bytes | None, strings: bytes | None) -> Iterator[tuple]:
    """Yield ``(row_no, column_no, header, value, None)`` for each non-empty cell below the header row.

    A final status row sets only the fifth field, which indicates whether the entire sheet was read successfully.
    """
    readable, headers = part is not None, {}
    try:
        rows = (
            _iter_non_empty_rows(
                gzip.open(io.BytesIO(part)), json.loads(zlib.decompress(strings))
            )
            if readable
            else ()
        )
        for row_no, values in rows:
            if row_no == 1:
                headers = values
            else:
                yield from (
                    (row_no, column_no, headers.get(column_no), value, None)
                    for column_no, value in values.items()
                )
    except _READ_ERRORS:
        readable = False
    yield None, None, None, None, readable
