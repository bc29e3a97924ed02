"""Build small .xlsx files covering the format variations that real exporters produce."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(sheets: dict[str, list[list]], text_style: str = "shared") -> bytes:
    """Build an .xlsx file from rows, header first. None omits a cell; ``text_style`` is shared, inline or rich."""
    shared_strings, parts = [], {}
    for sheet_index, rows in enumerate(sheets.values()):
        body = "".join(
            _render_row(row_number, row, text_style, shared_strings)
            for row_number, row in enumerate(rows, start=1)
        )
        parts[f"xl/worksheets/s{sheet_index}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="9{n}" r:id="id{n}"/>'
        for n, name in enumerate(sheets)
    )
    relationships = [
        ("worksheet", f"{'/xl/' * (n % 2)}worksheets/s{n}.xml")
        for n in range(len(sheets))
    ]
    parts["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/texts.xml"] = f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    parts["xl/_rels/workbook.xml.rels"] = _render_relationships(
        [*relationships, ("sharedStrings", "texts.xml")]
    )
    parts["_rels/.rels"] = _render_relationships(
        [("officeDocument", "xl/workbook.xml")]
    )
    return build_zip(parts)


def build_zip(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _render_relationships(relationships: list[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="id{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="urn:relationships">{"".join(elements)}</Relationships>'
    )


def _render_row(
    row_number: int, values: list, text_style: str, shared_strings: list[str]
) -> str:
    cells = (
        f'<c r="{_to_column_letters(col_index)}{row_number}"{_render_cell_content(value, text_style, shared_strings)}</c>'
        for col_index, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _to_column_letters(col_index: int) -> str:
    return (_to_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )


def _render_cell_content(value, text_style: str, shared_strings: list[str]) -> str:
    if isinstance(value, bool):
        return f' t="b"><v>{int(value)}</v>'
    if isinstance(value, datetime):
        return f"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)!r}</v>"
    if not isinstance(value, str):
        return f"><v>{value!r}</v>"
    if text_style == "inline":
        return f' t="inlineStr"><is>{_render_text(value)}</is>'
    runs = f"<r><rPr/>{_render_text(value[:1])}</r><r>{_render_text(value[1:])}</r><rPh>{_render_text('hint')}</rPh>"
    shared_strings.append(
        f"<si>{runs if text_style == 'rich' else _render_text(value)}</si>"
    )
    return f' t="s"><v>{len(shared_strings) - 1}</v>'


def _render_text(value: str) -> str:
    encoded = re.sub(
        r"\r|_(?=x[0-9A-F]{4}_)", lambda match: f"_x{ord(match[0]):04X}_", value
    )
    return f'<t xml:space="preserve">{escape(encoded)}</t>'
