"""Executor-side XLSX reader that parses a file's bytes into cell text.

Trimming, type casting and all later steps are left to Spark. This module imports nothing from the
library, so it can be serialized with a task and run on executors that do not have the library installed.
"""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pyarrow as pa

EMPTY_FILE = "the file is empty"
HEADER_ROW = 1
MAX_COLUMNS = 2**14
_MAX_ROWS = 2**20

# Fields that ``decode_files`` appends to the file metadata columns.
DECODED_FIELDS = pa.schema(
    {
        "sheet": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

# Exceptions raised when opening a corrupt or non-XLSX file.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
)
_CORRUPT_CONTENT_ERRORS = (
    ElementTree.ParseError,
    LookupError,
    OverflowError,
    ValueError,
)

# Characters that XML cannot represent are escaped, e.g. _x000D_. Surrogates are excluded as invalid characters.
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

# Columns to read per sheet. A None value reads column A through the last header; None alone does so for all sheets.
SheetColumns = Mapping[str, Sequence[str] | None] | None


def decode_files(
    batches: Iterator[pa.RecordBatch], wanted: SheetColumns
) -> Iterator[pa.RecordBatch]:
    """Replace the file bytes in the last column of ``batches`` with each file's decoded rows."""
    for batch in batches:
        *file_columns, contents = batch.columns
        for index, content in enumerate(contents):
            rows = decode_file(content.as_py(), wanted)
            metadata = [pa.repeat(column[index], len(rows)) for column in file_columns]
            decoded = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), DECODED_FIELDS)
            ]
            yield pa.record_batch(
                metadata + decoded, names=batch.schema.names[:-1] + DECODED_FIELDS.names
            )


def decode_file(content: bytes | None, wanted: SheetColumns) -> list[tuple]:
    """Decode a workbook into (sheet, sheet_row, cells, problem) tuples.

    The first is a file-level status row with no sheet. If it reports a problem, no other rows follow. Each
    ``wanted`` sheet that is present adds its data rows with the requested columns, and its headers as row 1.
    """
    if not content:
        return [(None, None, None, EMPTY_FILE)]
    rows = [(None, None, None, None)]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_parts, strings_part = find_workbook_parts(archive)
            shared_strings = (
                [
                    _extract_rich_text(item)
                    for item in _iter_elements(archive, strings_part, "si")
                ]
                if strings_part
                else []
            )
            for sheet, columns in (
                dict.fromkeys(sheet_parts) if wanted is None else wanted
            ).items():
                if sheet in sheet_parts:
                    sheet_rows = _select_columns(
                        _iter_sheet_rows(archive, sheet_parts[sheet], shared_strings),
                        columns,
                    )
                    rows += [
                        (sheet, row_number, cells, None)
                        for row_number, cells in sheet_rows
                    ]
    except _CORRUPT_ARCHIVE_ERRORS + _CORRUPT_CONTENT_ERRORS as error:
        return [(None, None, None, f"not a readable workbook: {error!r}")]
    return rows


def _select_columns(
    rows: Iterator[tuple[int, dict]], columns: Sequence[str] | None
) -> Iterator[tuple[int, list]]:
    """Select ``columns`` by full header, falling back to the text after the header's last slash."""
    headers, selected = {}, [None] * len(columns or ())
    for row_number, cells in rows:
        if row_number == HEADER_ROW:
            headers = {
                position: header
                for position, text in cells.items()
                if (header := text.strip(" \t"))
            }
            reversed_headers = list(reversed(headers.items()))
            positions = {
                header.rpartition("/")[2]: position
                for position, header in reversed_headers
            }
            positions |= {header: position for position, header in reversed_headers}
            all_positions = range(1, max(headers, default=0) + 1)
            selected = (
                all_positions
                if columns is None
                else [positions.get(name) for name in columns]
            )
        elif cells:
            yield row_number, [cells.get(position) for position in selected]
    yield HEADER_ROW, [
        headers.get(position) for position in (selected if columns is None else headers)
    ]


def find_workbook_parts(archive: zipfile.ZipFile) -> tuple[dict[str, str], str | None]:
    """Return each sheet's archive path by sheet name, and the path of the shared strings table, if any."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    sheets = ElementTree.fromstring(archive.read(workbook_part)).find("{*}sheets")
    if sheets is None:
        raise ValueError("it is another kind of document")
    sheet_parts = {}
    for sheet in sheets:
        attributes = {
            key.rpartition("}")[2]: value for key, value in sheet.attrib.items()
        }
        sheet_parts[attributes["name"]] = relationships[attributes["id"]][1]
    return sheet_parts, dict(relationships.values()).get("sharedStrings")


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target archive path of each relationship of ``part``, keyed by relationship id."""
    folder, name = posixpath.split(part)
    relationships = {}
    for element in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, element.attrib["Target"])
        ).lstrip("/")
        relationships[element.attrib["Id"]] = (
            posixpath.basename(element.attrib["Type"]),
            target,
        )
    return relationships


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Yield (row number, cell text by column number). A row or cell without an address follows the previous one."""
    row_number = 0
    for row in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r") or row_number + 1)
        if not HEADER_ROW <= row_number <= _MAX_ROWS:
            raise ValueError(f"a sheet has no row {row_number}")
        namespace = row.tag.removesuffix("row")
        cells, column_number = {}, 0
        for cell in row:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            if not 1 <= column_number <= MAX_COLUMNS:
                raise ValueError(f"a sheet has no column {column_number}")
            cell_type = cell.get("t")
            value = cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                cells[column_number] = "".join(
                    map(_extract_rich_text, cell.findall(namespace + "is"))
                )
            elif cell_type == "s" and value:
                cells[column_number] = shared_strings[int(value)]
            elif cell_type == "b" and value:
                cells[column_number] = "TRUE" if value == "1" else "FALSE"
            elif value is not None:
                cells[column_number] = value
        yield row_number, cells


def _parse_column_number(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, including rich text runs and excluding phonetic hints."""
    elements = [
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join(
        element.text or "" for element in elements if element.tag.endswith("}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
