"""Tests for the workbook jobs: known rows must round-trip through XLSX and be cleaned the same way as table input."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from formsieve.checklist import ANSWER_COLUMNS, CHECKLIST, ROOM_ANSWER_COLUMNS
from formsieve.plans import shared_sql, workbooks, workflow_sql
from formsieve.plans.consolidation import consolidate_export_archive
from formsieve.plans.rooms_sql import COMBINED_ROOMS
from formsieve.plans.steps.cleaning_sql import VISIT_AUDIT
from formsieve.sources import xlsx_reader, xlsx_writer
from formsieve.sources.export_folder import ExportFolder
from formsieve.streaming.exports import stream_ingest_workbooks
from tests import messy
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    query_rows,
    read_stored_rows,
    collect_tuples,
)
from tests.spreadsheets import build_workbook, build_zip

SITE_ID = 5

# Synthetic files that cannot be opened as workbooks.
CORRUPT_FILES = {
    10: None,
    11: b"",
    12: build_workbook({"checklists": [["_index"], [1]]})[:-40],
    13: build_zip({"letter.txt": "hello"}),
}


def trim_to_none(value):
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    return value.strip(" \t") or None if isinstance(value, str) else value


def to_sheet_rows(sheet_name: str, rows: list[dict], reverse: bool) -> list[list]:
    columns = [
        column
        for column in messy.ARROW_SCHEMAS[sheet_name].names
        if column != "site_id"
    ][:: -1 if reverse else 1]
    return [
        [f"form/{column}" for column in columns],
        *([row.get(column) for column in columns] for row in rows),
    ]


class SampleExports:
    """Test workbooks: three valid (the third duplicates the first), one invalid, one with no known sheet, four corrupt."""

    def __init__(self, folder):
        self.rows, self.folders, contents = {}, {}, {}
        for file_id, seed, style in [(1, 2, "rich"), (2, 3, "inline"), (3, 2, "rich")]:
            tables = {
                name: messy.make_tables(seed)[name][:246]
                for name in CHECKLIST.all_sheets
            }
            sheets = {
                name: to_sheet_rows(name, rows, reverse=file_id == 2)
                for name, rows in tables.items()
            }
            contents[file_id] = (
                contents[1] if file_id == 3 else build_workbook(sheets, style)
            )
            self.rows[file_id] = {
                name: [
                    {key: trim_to_none(value) for key, value in row.items()}
                    | {"site_id": SITE_ID}
                    for row in rows
                ]
                for name, rows in tables.items()
            }
            self.folders[file_id] = messy.write_tables(
                self.rows[file_id], folder / str(file_id)
            )
        invalid_sheet = to_sheet_rows(
            "cleanliness_rooms", [{"_index": 1}, {"_index": 1}], reverse=False
        )
        invalid_sheet[0][1:3] = ["zebra", "a/Room_vc"]
        contents[4] = build_workbook(
            {
                "cleanliness_rooms": invalid_sheet,
                "kmc_rooms": to_sheet_rows("kmc_rooms", [], reverse=True),
            }
        )
        contents[5] = build_workbook({"Checklists": [["_index"], [1]]})
        export_times = {1: datetime(2024, 5, 1), 2: datetime(2024, 5, 1)}
        archive = [
            {"file_id": file_id, "site_id": SITE_ID, "file_name": "export.xlsx"}
            | {"exported_at": export_times.get(file_id), "file_bytes": file_bytes}
            for file_id, file_bytes in (contents | CORRUPT_FILES).items()
        ]
        self.data_dir = messy.write_tables({"workbooks": archive}, folder / "archive")

    def per_file(self, query: str) -> list[dict]:
        """Run ``query`` on each valid file's rows separately and tag the results with ``file_id``."""
        return [
            row | {"file_id": file_id}
            for file_id, folder in self.folders.items()
            for row in query_rows(folder, query)
        ]

    def placed(self, rows: list[dict]) -> list[dict]:
        """Add ``sheet_row``, each record's row number in its source worksheet."""
        row_numbers = {
            (file_id, name, row["_index"]): row_number
            for file_id, tables in self.rows.items()
            for name, table in tables.items()
            for row_number, row in enumerate(table, start=2)
        }
        return [
            row
            | {
                "sheet_row": row_numbers[
                    row["file_id"], row.get("sheet", "checklists"), row["_index"]
                ]
            }
            for row in rows
        ]

    def checklists(self) -> list[dict]:
        timestamp_expr = shared_sql.parse_timestamp("_submission_time")
        return self.placed(
            self.per_file(
                f"SELECT * REPLACE ({timestamp_expr} AS _submission_time) FROM checklists"
            )
        )


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return SampleExports(tmp_path_factory.mktemp("exports"))


def rejected(output_dir: str, file_name: str = "export.xlsx") -> dict[int, str]:
    rows = read_stored_rows(output_dir, "rejected_files")
    assert {row["file_name"] for row in rows} == {file_name}
    assert all(row["reason"] for row in rows) and len(
        {row["file_id"] for row in rows}
    ) == len(rows)
    return {row["file_id"]: row["reason"] for row in rows}


def test_validation_reports_schema_mismatches_duplicates_and_corrupt_files(
    spark, exports, output_dir
):
    sheets = sorted(CHECKLIST.all_sheets)
    missing_columns = ["cleanliness_rooms.floors_clean_vc", "cleanliness_rooms.room_vc"]
    extra_columns = ["cleanliness_rooms.Room_vc", "cleanliness_rooms.zebra"]
    assert collect_tuples(
        workbooks.validate_workbooks(spark, exports.data_dir, output_dir)
    ) == [
        (1, True, [], [], [], 246, 738, None),
        (2, True, [], [], [], 246, 738, None),
        (3, True, [], [], [], 246, 738, 1),
        (
            4,
            True,
            ["checklists", "hygiene_rooms"],
            missing_columns,
            extra_columns,
            0,
            2,
            None,
        ),
        (5, True, sheets, [], [], 0, 0, None),
        *((file_id, False, *[None] * 6) for file_id in CORRUPT_FILES),
    ]
    assert set(rejected(output_dir)) == set(CORRUPT_FILES)


def test_column_discovery_reports_file_counts_and_inferred_types(spark, exports):
    result_df = workbooks.discover_workbook_columns(spark, exports.data_dir)
    columns = {
        (row["sheet"], row["header"]): (row["files"], row["data_type"])
        for row in collect_dicts(result_df)
    }
    assert (
        len(columns)
        == sum(len(messy.ARROW_SCHEMAS[name]) - 1 for name in CHECKLIST.all_sheets) + 3
    )
    assert columns["Checklists", "_index"] == (1, "bigint")
    assert columns["checklists", "form/_id"] == (3, "bigint")
    assert columns["checklists", "form/visit_time"] == (3, "double")
    assert columns["kmc_rooms", "form/remark_kmc"] == (4, "string")
    assert columns["cleanliness_rooms", "zebra"][0] == 1


def test_checklists_round_trip_through_workbooks(spark, exports, output_dir):
    assert_same_rows(
        workbooks.ingest_workbooks(spark, exports.data_dir, output_dir),
        exports.checklists(),
    )
    reasons = rejected(output_dir)
    assert (
        set(reasons) == {4, 5, *CORRUPT_FILES}
        and "no sheet named checklists" in reasons[5]
    )


def test_rooms_get_visit_date_from_parent_in_same_file(spark, exports, output_dir):
    columns = ", ".join(
        ["sheet", "_index", "_parent_index", *CHECKLIST.room_key, *ROOM_ANSWER_COLUMNS]
    )
    expected = exports.placed(
        exports.per_file(f"SELECT {columns} FROM ({COMBINED_ROOMS})")
    )
    assert_same_rows(
        workbooks.ingest_workbook_rooms(spark, exports.data_dir, output_dir), expected
    )
    assert set(rejected(output_dir)) == set(CORRUPT_FILES)


def test_room_visit_date_uses_first_parent_on_duplicate_join_key(spark, tmp_path):
    parent_rows = [
        ["_index", "unit_code", "visit_time"],
        [7, 3, None],
        [7, 3, 45292],
        [None, 3, 45300],
        [None, 3, 9],
    ]
    content = build_workbook(
        {
            "checklists": parent_rows,
            "kmc_rooms": [["_parent_index", "remark_kmc"], [7], [None, "x"]],
        }
    )
    folder = messy.write_tables(
        {"workbooks": [{"file_id": 1, "site_id": 1, "file_bytes": content}]}, tmp_path
    )
    rooms_df = workbooks.ingest_workbook_rooms(spark, folder)
    assert collect_tuples(rooms_df, "sheet_row", "date_visit") == [
        (2, None),
        (3, datetime(2024, 1, 9).date()),
    ]


def test_each_file_is_audited_independently(spark, exports):
    expected = exports.per_file(f"SELECT * EXCLUDE (site_id) FROM ({VISIT_AUDIT})")
    rows_by_group = defaultdict(list)
    for row in exports.placed(
        exports.per_file(f"{shared_sql.LABELLED_CTE} SELECT * FROM labelled")
    ):
        rows_by_group[
            row["file_id"], row["hospital"], row["unit"], row["date_visit"]
        ].append(row)
    for group in expected:
        rows = rows_by_group[
            group["file_id"], group["hospital"], group["unit"], group["date_visit"]
        ]
        rows.sort(key=lambda row: row["sheet_row"])
        group["uuids"] = ", ".join(
            uuid or "NA" for uuid in dict.fromkeys(row["_uuid"] for row in rows)
        )
        group["indexes"] = ", ".join(str(row["_index"]) for row in rows)
    assert_same_rows(workbooks.audit_workbooks(spark, exports.data_dir), expected)


def test_each_file_is_cleaned_independently(spark, exports, output_dir):
    query = (
        f"SELECT sheet, _index, _parent_index FROM ({workflow_sql.FINAL_DATASET_IDS})"
    )
    expected = exports.placed(exports.per_file(query))
    assert_same_rows(
        workbooks.clean_workbooks(spark, exports.data_dir, output_dir), expected
    )
    reasons = rejected(output_dir)
    assert (
        set(reasons) == {4, *CORRUPT_FILES}
        and reasons[4] == "_index is missing or repeated in cleanliness_rooms"
    )
    for report in ("submission_report", "room_report"):
        assert {
            row["file_id"] for row in read_stored_rows(output_dir, "reports", report)
        } == {1, 2, 3}


def decode_all_cells(content: bytes) -> list[tuple]:
    return sorted(row[:3] for row in xlsx_reader.decode_file(content, None)[1:])


def test_cleaned_workbooks_match_sources_except_for_deleted_rows(
    spark, exports, larger_sample_dir, output_dir
):
    workbooks.export_cleaned_workbooks(spark, exports.data_dir, output_dir)
    manifest = collect_dicts(
        workbooks.export_cleaned_workbooks(spark, larger_sample_dir, output_dir)
    )
    assert {str(path) for path in Path(manifest[0]["path"]).parents[1].glob("*/*")} == {
        row["path"] for row in manifest
    }

    source_files = {
        row["file_id"]: row["file_bytes"]
        for row in read_stored_rows(larger_sample_dir, "workbooks.parquet")
    }
    assert {
        row["file_id"]
        for row in [*manifest, *read_stored_rows(output_dir, "rejected_files")]
    } == set(source_files)
    final_tables = {
        name: read_stored_rows(output_dir, "final", name)
        for name in CHECKLIST.all_sheets
    }
    retained_keys = {
        (row["file_id"], name, row["sheet_row"])
        for name, rows in final_tables.items()
        for row in rows
    }
    exported_sheets, deleted_count = set(), 0
    for row in manifest:
        source_rows, exported_rows = decode_all_cells(
            source_files[row["file_id"]]
        ), decode_all_cells(Path(row["path"]).read_bytes())
        expected = [
            record
            for record in source_rows
            if record[0] not in final_tables
            or record[1] == 1
            or (row["file_id"], *record[:2]) in retained_keys
        ]
        assert [record[::2] for record in exported_rows] == [
            record[::2] for record in expected
        ]
        exported_sheets |= {record[0] for record in exported_rows}
        deleted_count += len(source_rows) - len(exported_rows)
    assert deleted_count and exported_sheets > set(final_tables)


@pytest.mark.parametrize("style", ["shared", "inline"])
def test_delete_workbook_rows_renumbers_rows_and_preserves_cells(style):
    cell_values = ["\r\n", "_x0041_", '<row r="3"></row>', " ", 1.5, True]
    content = build_workbook(
        {
            "a & b": [
                ["g/n", None, "t"],
                *([None, n, value] for n, value in enumerate(cell_values)),
            ]
        },
        style,
    )
    updated_content = xlsx_writer.delete_workbook_rows(
        content, [("a & b", 2), ("a & b", 5)]
    )
    expected = [
        ["g/n", None, "t"],
        [None, "1", cell_values[1]],
        [None, "2", cell_values[2]],
        [None, "4", "1.5"],
        [None, "5", "TRUE"],
    ]
    assert decode_all_cells(updated_content) == [
        ("a & b", row_number, row) for row_number, row in enumerate(expected, start=1)
    ]


def test_undeclared_columns_are_compared_and_preserved_without_merging_similarly_named_files(
    spark, tmp_path, output_dir
):
    site1_checklists = [
        [
            "_index",
            "visit_time",
            None,
            "a/mould",
            "b/mould",
            "Remark",
            "hospital",
            "running_water",
            "_submission_time",
        ],
        [1, 45292, "x", " yes ", "p", "r", "h", "bad", 45292.1],
        [2, 45292, "x", "no", "p", None, "h", None, 45292.2],
        [3, 45293, "x", "no", "q", "r", " ", 1, 45293.1],
    ]
    site1_rooms = [
        ["_index", "room_a", "_parent_index", "lamps"],
        [1, 7, 1, "a"],
        [2, 7, 2, "b"],
        [3, 7, 2, "c"],
    ]
    site1_rooms.append([4, 8, 3, "c"])
    site2_sheets = {"checklists": [["_index"], [1]], "kmc_rooms": [["x"]]}
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "site1-file1.xlsx").write_bytes(
        build_workbook({"checklists": site1_checklists, "kmc_rooms": site1_rooms})
    )
    (tmp_path / "in" / "site2-file1.xlsx").write_bytes(build_workbook(site2_sheets))
    result_df = workbooks.clean_undeclared_workbooks(
        spark, str(tmp_path / "in"), output_dir
    )
    assert collect_tuples(result_df.drop("file_id")) == [
        ("checklists", 1, "_index", 1, None),
        ("checklists", 1, "_index", 2, None),
        ("checklists", 2, "visit_time", 2, None),
        ("checklists", 4, "mould", 2, 1),
        ("checklists", 5, "mould", 2, 0),
        ("checklists", 6, "Remark", 1, 1),
        ("checklists", 7, "hospital", 1, 0),
        ("checklists", 8, "running_water", 1, 0),
        ("checklists", 9, "_submission_time", 2, 1),
        ("kmc_rooms", 1, "_index", 2, None),
        ("kmc_rooms", 1, "x", 0, 0),
        ("kmc_rooms", 2, "room_a", 2, None),
        ("kmc_rooms", 3, "_parent_index", 2, None),
        ("kmc_rooms", 4, "lamps", 2, 1),
    ]
    for report, differing_columns in (
        ("submission_report", "mould, Remark_2"),
        ("room_report", "lamps"),
    ):
        assert {
            row["col_discrep"]
            for row in read_stored_rows(output_dir, "reports", report)
        } == {differing_columns, None}
    final_rows = read_stored_rows(output_dir, "final", "checklists")
    answers = {(row["site_id"], row["mould"], row["mould_2"]) for row in final_rows}
    assert answers == {(1, "no", "p"), (1, "no", "q"), (2, None, None)}


def test_overlapping_exports_are_consolidated(spark, tmp_path, output_dir):
    checklist_header = ["_id", "visit_time", "_submission_time"]
    room_header = ["_submission__id", "room_a"]
    older_export = {
        "checklists": [
            checklist_header,
            [10, 45292, 45292.9],
            [11, 45293, None],
            [None, 45294, None],
        ],
        "kmc_rooms": [
            room_header,
            [10, 1],
            [11, 1],
            [11, 1],
            [11, None],
            [11, None],
            [12, 5],
            [99, 1],
            [None, 1],
        ],
        "cleanliness_rooms": [room_header[:1], [10], [10]],
    }
    newer_export = {
        "checklists": [
            checklist_header,
            [10, 45292, 45292.9],
            [10, 45292, 45292.1],
            [12, 45292, 45292.5],
            [13, 45292, 45292.5],
        ],
        "kmc_rooms": [room_header, [12, 2]],
    }
    archive = [
        {
            "file_id": 1,
            "site_id": 1,
            "exported_at": datetime(2024, 1, 5),
            "file_bytes": build_workbook(newer_export),
        },
        {"file_id": 2, "site_id": 1, "file_bytes": build_workbook(older_export)},
        {
            "file_id": 3,
            "site_id": 2,
            "file_bytes": build_workbook({"kmc_rooms": [room_header, [10, 1]]}),
        },
        {"file_id": 4, "site_id": 2, "file_name": "export.xlsx"},
    ]
    result_df = consolidate_export_archive(
        spark, messy.write_tables({"workbooks": archive}, tmp_path / "in"), output_dir
    )
    assert collect_tuples(result_df) == [
        (1, "checklists", 4, 1, 12),
        (1, "kmc_rooms", 2, 1, 12),
        (2, "checklists", 3, 1, 11),
        *[(2, "cleanliness_rooms", row_number, 1, 10) for row_number in (2, 3)],
        *[(2, "kmc_rooms", row_number, 1, 11) for row_number in (4, 5, 6)],
        (2, "kmc_rooms", 8, 1, 99),
        (3, "kmc_rooms", 2, 2, 10),
    ]
    reasons = sorted(
        row["reason"] for row in read_stored_rows(output_dir, "rows_without_id")
    )
    assert reasons == ["no _id", "no _submission__id"]
    assert set(rejected(output_dir)) == {4}


def test_merge_keeps_latest_version_of_each_submission(spark, exports, output_dir):
    versions_by_id = defaultdict(list)
    for row in exports.checklists():
        versions_by_id[row["_id"]].append(row)
    null_id_rows = versions_by_id.pop(None)
    expected = []
    for rows in versions_by_id.values():
        latest = max(rows, key=lambda row: [3, 1, 2].index(row["file_id"]))
        columns = [
            "site_id",
            "_id",
            "file_id",
            "sheet_row",
            "_uuid",
            "visit_time",
            *ANSWER_COLUMNS,
        ]
        changed = any(
            row[name] != latest[name] for row in rows for name in ANSWER_COLUMNS
        )
        expected.append(
            {name: latest[name] for name in columns}
            | {"file_count": len(rows), "changed": changed}
        )
    assert_same_rows(
        workbooks.merge_workbook_exports(spark, exports.data_dir, output_dir), expected
    )
    assert len(read_stored_rows(output_dir, "rows_without_id")) == len(null_id_rows)


def test_streaming_ingest_loads_each_file_once(spark, exports, output_dir):
    select_template = "SELECT '{0}' AS sheet, site_id, count(*) AS rows_loaded, count(DISTINCT {1}) AS uuid_count, max({2})"
    parent_exprs = "_uuid", shared_sql.parse_timestamp("_submission_time")
    child_exprs = "_submission__uuid", shared_sql.excel_serial_to_timestamp(
        "_submission__submission_time"
    )
    query = " UNION ALL ".join(
        select_template.format(
            name, *(parent_exprs if name == "checklists" else child_exprs)
        )
        + f" AS last_upload FROM {name} GROUP BY ALL"
        for name in CHECKLIST.all_sheets
    )
    invalid_file_summary = {
        "file_id": 4,
        "sheet": "cleanliness_rooms",
        "site_id": SITE_ID,
        "rows_loaded": 2,
        "uuid_count": 0,
    }
    expected = [*exports.per_file(query), invalid_file_summary | {"last_upload": None}]
    assert_same_rows(
        stream_ingest_workbooks(spark, exports.data_dir, output_dir), expected
    )
    assert_same_rows(read_stored_rows(output_dir, "checklists"), exports.checklists())
    assert set(rejected(output_dir)) == set(CORRUPT_FILES)


def test_ingest_folder_applies_custom_schema(spark, tmp_path, output_dir):
    folder = tmp_path / "my exports" / "march"
    folder.mkdir(parents=True)
    rows = [
        ["ok", " b/n ", "a/n", "day"],
        [True, 1.5, "x", 45292.5],
        [],
        ["maybe", "1e2", None, "2024/2/3"],
    ]
    (folder / "one.XLSX").write_bytes(build_workbook({"visits": rows}))
    (folder / "empty.xlsx").write_bytes(b"")
    (folder / "notes.txt").write_text("not an export")
    schema = StructType.fromDDL(
        "ok boolean, n double, `a/n` string, day date, absent int"
    )
    loaded_df = workbooks.ingest_folder(
        ExportFolder(spark, str(folder.parent)), output_dir, "visits", schema
    )
    dates = datetime(2024, 1, 1).date(), datetime(2024, 2, 3).date()
    assert collect_tuples(loaded_df.drop("file_id")) == [
        (2, True, 1.5, "x", dates[0], None),
        (4, None, 100.0, None, dates[1], None),
    ]
    assert list(rejected(output_dir, f"file:{folder}/empty.xlsx").values()) == [
        "the file is empty"
    ]


@pytest.mark.parametrize("style", ["shared", "inline", "rich"])
def test_text_round_trips_in_every_string_storage_style(style):
    texts = [
        " padded\t",
        "<a & b>",
        "one\r\ntwo",
        "literal _x0041_",
        "\u12a5\u1295\u130d\u12f3",
        "",
    ]
    content = build_workbook(
        {"s": [[None] * 30 + ["far"], *([None] * 30 + [text] for text in texts)]}, style
    )
    decoded = xlsx_reader.decode_file(content, {"s": ["far"]})
    assert [
        cells for _, row_number, cells, _ in decoded if row_number and row_number > 1
    ] == [[text] for text in texts]


def test_decode_file_does_not_raise_on_corrupt_input():
    content = build_workbook({"s": [["a"], ["text"], [1]]})
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :],
        ):
            (_, _, _, error), *rows = xlsx_reader.decode_file(corrupted, {"s": ["a"]})
            assert not (error and rows)
