"""Tests for ingesting reviewed reports from CSV or XLSX files. All edits and errors are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import IntegerType

from formsieve import cli
from formsieve.checklist import CHECKLIST
from formsieve.functions.columns import SchemaError
from formsieve.plans.edited_reports import EditableWorkflow
from formsieve.plans.report_workbooks import clean_by_report_workbooks
from formsieve.sources.returned_reports import read_report, cast_key_columns
from tests import messy
from tests.compare import read_stored_rows, collect_tuples, values
from tests.spreadsheets import build_workbook

REVIEW_LIST_ROWS = [
    ["note", "index_list"],
    ["overlaps", "1, 2"],
    [None, "#2; 3.0"],
    [None, "4,5"],
    [None, "5;6"],
    ["alone", 7],
]
ROOM_FLAG_ROWS = [
    ["index_list", "submissions", "room_number"],
    [2, 2.0, 3.0],
    [" 2e0", "3", None],
    [2, 1, 4],
    ["7", 2, " 5.0 "],
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_rooms(column: str, *entries: tuple) -> list[dict]:
        return [
            dict(zip(["_index", "_parent_index", column], entry), site_id=1)
            for entry in entries
        ]

    upload_times = {
        1: "2024-01-01",
        2: "2024-01-05",
        3: None,
        4: "2024-01-01",
        5: "2024-01-01",
        6: "junk",
        7: None,
    }
    hygiene_rows = [
        (1, 1, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, None),
        (5, 2, 4),
        (6, 5, 1),
        (7, 7, 5),
        (8, 99, 3),
    ]
    tables = {
        "checklists": [
            {"_index": index, "site_id": 1, "_submission_time": time}
            for index, time in upload_times.items()
        ],
        "hygiene_rooms": make_rooms("room_a_nicu", *hygiene_rows),
        "kmc_rooms": make_rooms("room_b", (1, 2, 3), (2, 4, 3)),
        "cleanliness_rooms": make_rooms("room_vc", (1, 1, 3)),
    }
    return messy.write_tables(tables, tmp_path_factory.mktemp("reviewed"))


def save(directory: Path, **reports: bytes) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in reports.items():
        (directory / f"{name}.xlsx").write_bytes(content)
    return str(directory)


def test_cleaning_applies_review_lists_and_room_flags_from_multiple_workbooks(
    spark, data_dir, output_dir
):
    first_workbook = build_workbook(
        {
            "room_flags": ROOM_FLAG_ROWS[:3],
            "notes": [["x"]],
            "review_lists": REVIEW_LIST_ROWS[:2],
        }
    )
    second_workbook = build_workbook(
        {
            "review_lists": [
                row[::-1] for row in REVIEW_LIST_ROWS[:1] + REVIEW_LIST_ROWS[2:]
            ],
            "room_flags": ROOM_FLAG_ROWS,
        },
        "inline",
    )
    reports_dir = save(
        Path(output_dir, "reports"), one=first_workbook, other=second_workbook
    )
    assert (
        cli.main(
            [
                "clean-by-reports",
                "--input",
                data_dir,
                "--output",
                output_dir,
                "--reports",
                reports_dir,
            ]
        )
        == 0
    )
    output_tables = {
        name: read_stored_rows(output_dir, name) for name in CHECKLIST.all_sheets
    }
    assert {
        name: Counter(row["_index"] for row in rows)
        for name, rows in output_tables.items()
    } == {
        "checklists": {2: 2, 4: 1, 5: 1, 7: 1},
        "hygiene_rooms": {3: 1, 5: 1, 8: 1},
        "kmc_rooms": {2: 1},
        "cleanliness_rooms": {1: 1},
    }
    assert all(
        list(rows[0]) == messy.ARROW_SCHEMAS[name].names
        for name, rows in output_tables.items()
    )
    assert Path(reports_dir, "one.xlsx").read_bytes() == first_workbook


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"", "cannot be read: the file is empty"),
        (b"no spreadsheet", "cannot be read"),
        ({"review_lists": REVIEW_LIST_ROWS}, "lacks the sheet room_flags"),
        (
            {"review_lists": [["index list"]], "room_flags": ROOM_FLAG_ROWS},
            r"lacks the column\(s\) index_list .* review_lists",
        ),
        (
            {
                "review_lists": REVIEW_LIST_ROWS,
                "room_flags": [*ROOM_FLAG_ROWS, [2, 1, "3a"]],
            },
            "has '3a' in the column room_number",
        ),
    ],
    ids=["empty", "foreign", "sheet", "column", "room"],
)
def test_invalid_report_raises_with_filename_and_writes_nothing(
    spark, data_dir, tmp_path, output_dir, content, complaint
):
    valid = build_workbook(
        {"review_lists": REVIEW_LIST_ROWS, "room_flags": ROOM_FLAG_ROWS}
    )
    invalid = content
    reports_dir = save(
        tmp_path / "reports",
        good=valid,
        bad=invalid if isinstance(invalid, bytes) else build_workbook(invalid),
    )
    with pytest.raises(SchemaError, match=f"bad.xlsx {complaint}"):
        clean_by_report_workbooks(spark, data_dir, reports_dir, output_dir)
    assert not Path(output_dir).exists()


def test_rejects_output_path_that_would_overwrite_reports(spark, data_dir, output_dir):
    with pytest.raises(ValueError, match="holds the input"):
        clean_by_report_workbooks(
            spark, data_dir, save(Path(output_dir, "kmc_rooms", "reports")), output_dir
        )


def test_room_cleaning_matches_for_csv_with_decimals_and_xlsx(
    spark, data_dir, tmp_path, output_dir
):
    workflow = EditableWorkflow(spark, data_dir, output_dir)
    submissions_dir = save(
        tmp_path / "one",
        report=build_workbook({"Sheet1": [["indexes"], ["1, 2"], [7]]}),
    )
    assert values(
        workflow.clean_submissions(f"{submissions_dir}/report.xlsx")["checklists"],
        "_index",
    ) == [*range(2, 8)]
    (tmp_path / "edited.csv").write_text(
        "room_number,submissions,indexes\r\n3.0,2.0,2\r\n"
    )
    rows = [["indexes", "room_number", "submissions"], [2, 3.0, 2]]
    workbook_dir = save(
        tmp_path / "two",
        report=build_workbook({"room_duplicates": rows[:1], "room_report": rows}),
    )
    for report_path in (str(tmp_path / "edited.csv"), workbook_dir):
        assert values(workflow.clean_rooms(report_path)["hygiene_rooms"], "_index") == [
            3,
            4,
            5,
            6,
            7,
            8,
        ]


@pytest.mark.parametrize("junk", ["three", "1e20"])
def test_invalid_room_number_raises_instead_of_casting_to_null(spark, tmp_path, junk):
    (tmp_path / "edited.csv").write_text(f"room_number,indexes\n ,1\n+3,2\n{junk},3\n")
    report_df = read_report(
        spark, str(tmp_path), "room_report", ["room_number", "indexes"]
    )
    key_types = {"room_number": IntegerType()}
    assert collect_tuples(
        cast_key_columns(report_df.filter("indexes != '3'"), key_types), "room_number"
    ) == [(3,), (None,)]
    with pytest.raises(
        SchemaError, match=f"edited.csv has '{junk}' in the column room_number"
    ):
        cast_key_columns(report_df, key_types)
