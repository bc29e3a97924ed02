"""Executor-side XLSX writer that deletes rows from a workbook's bytes."""

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa

from formsieve.sources.xlsx_reader import find_workbook_parts

# Match a row element in the sheet XML, and the row number in a row or cell address.
_ROW_PATTERN = re.compile(
    rb"<((?:\w+:)?row)(?=[\s/>])[^>]*?(?:/>|>.*?</\1\s*>)", re.DOTALL
)
_ADDRESS_PATTERN = re.compile(
    rb"""(<(?:\w+:)?(?:row|c)(?=\s)[^>]*?\sr\s*=\s*["'][A-Z]*)([0-9]+)"""
)


def shorten_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the (``sheet``, ``sheet_row``) rows listed in the last column from the file in the preceding column."""
    for batch in batches:
        *_, contents, deletions = batch.columns
        for index, (content, rows) in enumerate(zip(contents, deletions)):
            rewritten = delete_workbook_rows(
                content.as_py(),
                [(row["sheet"], row["sheet_row"]) for row in rows.as_py() or ()],
            )
            columns = [
                *batch.slice(index, 1).columns[:-2],
                pa.array([rewritten], contents.type),
            ]
            yield pa.record_batch(columns, names=batch.schema.names[:-1])


def delete_workbook_rows(
    content: bytes, rows_to_delete: Iterable[tuple[str, int]]
) -> bytes:
    """Delete rows by (sheet, row number), shifting later rows up and leaving the rest of the workbook unchanged."""
    buffer, deletions = io.BytesIO(), defaultdict(set)
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        sheet_parts, _ = find_workbook_parts(source)
        for sheet, row_number in rows_to_delete:
            deletions[sheet_parts[sheet]].add(row_number)
        if not deletions:
            return content
        for name in source.namelist():
            part = (
                _delete_and_shift_rows(source.read(name), deletions[name])
                if name in deletions
                else source.read(name)
            )
            target.writestr(zipfile.ZipInfo(name), part, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _delete_and_shift_rows(sheet_xml: bytes, rows_to_delete: set[int]) -> bytes:
    row_number = deleted_count = 0

    def rewrite_row(row_match: re.Match) -> bytes:
        nonlocal row_number, deleted_count
        address = _ADDRESS_PATTERN.match(row_match[0])
        row_number = int(address[2]) if address else row_number + 1
        if row_number in rows_to_delete:
            deleted_count += 1
            return b""
        return _ADDRESS_PATTERN.sub(
            rb"\g<1>%d" % (row_number - deleted_count), row_match[0]
        )

    return _ROW_PATTERN.sub(rewrite_row, sheet_xml)
