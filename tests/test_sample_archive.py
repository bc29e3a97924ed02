"""Tests for export consolidation and schema discovery against a plain Python reference on the sample archive."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from formsieve.checklist import CHECKLIST, EXPORT_SCHEMAS, HOSPITAL, UNIT
from formsieve.plans import shared_sql
from formsieve.plans.consolidation import consolidate_export_archive
from formsieve.plans.workbooks import clean_undeclared_workbooks
from formsieve.sources.xlsx_reader import decode_file
from tests.compare import read_stored_rows, collect_tuples

ROOM_SHEETS = {sheet.name: sheet for sheet in CHECKLIST.room_sheets}


def cast_cell(cell: str | None, dtype: str):
    text = (cell or "").strip(" \t")
    is_number = re.fullmatch(shared_sql.NUMBER_PATTERN, text)
    if dtype == "string":
        return text or None
    if dtype != "timestamp_ntz":
        return (
            int(Decimal(text))
            if is_number and abs(Decimal(text)) < 2 ** (31 if dtype == "int" else 63)
            else None
        )
    if is_number and 1 <= float(text) <= 2958465:
        return datetime(1899, 12, 30) + timedelta(
            milliseconds=round(float(text) * 86_400_000)
        )
    try:
        return (
            datetime(*map(int, re.split("[-/ T:]", text)))
            if re.fullmatch(shared_sql.TIMESTAMP_PATTERN, text)
            else None
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def archive(larger_sample_dir):
    """Return the column names by sheet and the typed rows for each readable file."""
    files = {}
    for export in read_stored_rows(larger_sample_dir, "workbooks.parquet"):
        decoded = decode_file(export.pop("file_bytes"), dict.fromkeys(EXPORT_SCHEMAS))[
            1:
        ]
        headers = {
            sheet: [cell and cell.split("/")[-1] for cell in cells]
            for sheet, n, cells, _ in decoded
            if n == 1
        }
        files[export["file_id"]] = headers, (rows := [])
        for sheet, row_number, cells, _ in decoded:
            dtypes = {
                field.name: field.dataType.simpleString()
                for field in EXPORT_SCHEMAS[sheet]
            }
            values = {
                name: cast_cell(cell, dtypes.get(name, "string"))
                for name, cell in zip(headers[sheet], cells)
            }
            rows += [
                defaultdict(
                    type(None), values | export, sheet=sheet, sheet_row=row_number
                )
            ] * (row_number > 1)
    return files


def group_rows(rows, key_fn) -> list[list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return list(groups.values())


def visit_key(row) -> tuple:
    visit_date = row["visit_time"] and row["visit_time"].date()
    return (
        row["site_id"],
        HOSPITAL.codes.get(row["hospital_code"]),
        UNIT.codes.get(row["unit_code"]),
        visit_date,
    )


def get_room_key(row) -> tuple:
    sheet = ROOM_SHEETS[row["sheet"]]
    column = next((name for name in sheet.branches if row[name] is not None), None)
    labels = {**sheet.branches.get(column, {}), **sheet.constants}
    return labels.get("hospital"), labels.get("unit"), row[column] if column else None


def find_superseded_visits(visits, id_column: str) -> list:
    def sort_key(row):
        return row["_submission_time"] or datetime.min, -row[id_column]

    return [
        row
        for group in group_rows(visits, visit_key)
        for row in sorted(group, key=sort_key)[:-1]
    ]


def build_expected_reconciliation(headers: dict, rows: list) -> list[tuple]:
    visits = {row["_index"]: row for row in rows if row["sheet"] == "checklists"}
    superseded_ids = {
        row["_index"] for row in find_superseded_visits(visits.values(), "_index")
    }
    rooms = [
        row
        for row in rows
        if row["sheet"] in ROOM_SHEETS and row["_parent_index"] not in superseded_ids
    ]

    def get_audit_key(row):
        parent = visits.get(row["_parent_index"])
        matches_parent = parent and (parent["_uuid"], *visit_key(parent)[1:3]) == (
            row["_submission__uuid"],
            *get_room_key(row)[:2],
        )
        return *get_room_key(row), visit_key(parent)[3] if matches_parent else None

    def get_dedup_key(row):
        return row["_parent_index"], get_room_key(row)[2]

    duplicate_groups = [
        group for group in group_rows(rooms, get_audit_key) if len(group) > 1
    ]
    duplicate_keys = {
        get_dedup_key(group[0])
        for group in duplicate_groups
        if len(set(map(get_dedup_key, group))) == 1
        and get_dedup_key(group[0])[0] is not None
    }
    cleaned_rows = [row for row in rows if row["sheet"] == "cleanliness_rooms"] + [
        visits[index] for index in visits.keys() - superseded_ids
    ]
    for group in group_rows(rooms, lambda row: (row["sheet"], get_dedup_key(row))):
        cleaned_rows += sorted(group, key=lambda row: row["_index"])[
            get_dedup_key(group[0]) in duplicate_keys :
        ]
    audited_groups = group_rows(visits.values(), visit_key) + [
        group for group in duplicate_groups if get_dedup_key(group[0])[1] is not None
    ]

    column_stats = []
    for sheet, position, name in (
        (sheet, *column)
        for sheet in headers
        for column in enumerate(headers[sheet], 1)
        if column[1]
    ):
        non_null_count = sum(
            row["sheet"] == sheet and row[name] is not None for row in cleaned_rows
        )
        discrepancy_count = sum(
            group[0]["sheet"] == sheet and len({row[name] for row in group}) > 1
            for group in audited_groups
        )
        is_exempt = sheet == "cleanliness_rooms" or re.match(
            "_index|_uuid|visit_time|room_|_parent|_submission__", name
        )
        column_stats.append(
            (
                sheet,
                position,
                name,
                non_null_count,
                None if is_exempt else discrepancy_count,
            )
        )
    return column_stats


def test_reconciliation_covers_every_column_of_every_file(
    spark, larger_sample_dir, archive
):
    expected = []
    for file_id, (headers, rows) in archive.items():
        if len(
            {(row["sheet"], row["_index"]) for row in rows if row["_index"] is not None}
        ) == len(rows):
            expected += [
                (file_id, *stats)
                for stats in build_expected_reconciliation(headers, rows)
            ]
    assert collect_tuples(
        clean_undeclared_workbooks(spark, larger_sample_dir)
    ) == sorted(expected)


def test_consolidated_dataset_matches_reference(spark, larger_sample_dir, archive):
    def get_submission_key(row):
        return (
            row["site_id"],
            row["_id" if row["sheet"] == "checklists" else "_submission__id"],
        )

    def get_dedup_key(row):
        if row["sheet"] == "checklists":
            return None
        return (
            get_room_key(row)
            if row["sheet"] in ROOM_SHEETS and get_room_key(row)[2] is not None
            else row["sheet_row"]
        )

    rows, latest_rows = [
        row
        for _, rows in archive.values()
        for row in rows
        if get_submission_key(row)[1] is not None
    ], []
    for versions in group_rows(
        rows, lambda row: (row["sheet"], get_submission_key(row))
    ):
        _, latest_file_id = max(
            (row["exported_at"] or datetime.min, row["file_id"]) for row in versions
        )
        latest_rows += [
            group[-1]
            for group in group_rows(
                (row for row in versions if row["file_id"] == latest_file_id),
                get_dedup_key,
            )
        ]
    superseded_keys = set(
        map(
            get_submission_key,
            find_superseded_visits(
                [row for row in latest_rows if row["sheet"] == "checklists"], "_id"
            ),
        )
    )
    cleaned_rows = [
        row
        for row in latest_rows
        if row["sheet"] == "cleanliness_rooms"
        or get_submission_key(row) not in superseded_keys
    ]
    expected = sorted(
        (row["file_id"], row["sheet"], row["sheet_row"], *get_submission_key(row))
        for row in cleaned_rows
    )
    assert (
        superseded_keys
        and collect_tuples(consolidate_export_archive(spark, larger_sample_dir))
        == expected
    )
