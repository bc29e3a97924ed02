"""End-to-end tests of the four stages on a custom form, using ten submissions with hand-computed results."""

import csv
import json
from datetime import date, datetime

import pyarrow as pa
import pytest

from formsieve import cli
from formsieve.functions.columns import SchemaError
from formsieve.plans.stages import run_workflow
from formsieve.sources.tables import read_table, write_bundle
from formsieve.spec import FormSpec
from tests.compare import read_stored_rows, values
from tests.spreadsheets import build_workbook

FORM_CONFIG = {
    "sheet": "Ward check",
    "labels": [
        {"name": "clinic", "column": "Clinic No.", "codes": {"1": "Lake", "2": "Hill"}},
        {
            "name": "ward",
            "column": "Ward No.",
            "codes": {"1": "L & D", "2": "NICU", "3": "KMC"},
        },
    ],
    "visit_time": "seen at",
    "compared": {"first": "Clinic No.", "last": "drains/puddles"},
    "room_sheets": [
        {
            "name": "hands",
            "branches": {
                "hands/lake_nicu": {"clinic": "Lake", "ward": "NICU"},
                "hands/hill_nicu": {"clinic": "Hill", "ward": "NICU"},
                "hands/lake_ld": {"clinic": "Lake", "ward": "L & D"},
                "hands/hill_ld": {"clinic": "Hill", "ward": "L & D"},
            },
        },
        {
            "name": "care",
            "branches": {
                "care/lake": {"clinic": "Lake"},
                "care/hill": {"clinic": "Hill"},
            },
            "constants": {"ward": "KMC"},
        },
    ],
    "room_compared": {"first": "hands/water", "last": "care/soap"},
    "other_sheets": ["notes"],
}
FORM_SPEC = FormSpec.from_dict(FORM_CONFIG)

_ = None
LINK_COLUMNS = ["_index", "_parent_index", "_submission__uuid"]
SHEETS = {
    "Ward check": [
        [
            "Clinic No.",
            "Ward No.",
            "seen at",
            "soap",
            "drains/puddles",
            "_id",
            "_uuid",
            "_submission_time",
            "_index",
        ],
        [1, 2, datetime(2024, 3, 1, 8), 1, 0, 101, "u1", "2024-03-01 09:00:00", 1],
        [1, 2, datetime(2024, 3, 1, 14), 0, 0, 102, "u2", "2024/03/02 10:00:00", 2],
        [1, 2, datetime(2024, 3, 1, 15), 1, _, 103, "u3", "2024-03-01", 3],
        [2, 1, datetime(2024, 3, 1, 8), 1, 1, 104, "u4", "2024-03-01 12:00:00", 4],
        [2, 1, datetime(2024, 3, 1, 9), 1, 1, 105, "u4", "2024-03-01 12:00:00", 5],
        [1, 3, datetime(2023, 12, 31, 8), 1, 0, 106, "u6", _, 6],
        [1, 3, datetime(2023, 12, 31, 10), 1, 0, 107, "u7", "2024/01/01", 7],
        [2, 2, datetime(2025, 2, 18, 8), 0, 0, 108, "u8", "2025-02-18 09:00:00", 8],
        [9, 2, _, 1, 0, 109, "u9", "2024-03-05 09:00:00", 9],
        [_, 2, _, 1, 0, 110, "u10", "2024-03-06 09:00:00", 10],
    ],
    "hands": [
        [
            "hands/lake_nicu",
            "hands/hill_nicu",
            "hands/lake_ld",
            "hands/hill_ld",
            "hands/water",
            *LINK_COLUMNS,
        ],
        [1, _, _, _, 1, 1, 1, "u1"],
        [1, _, _, _, 1, 2, 2, "u2"],
        [1, _, _, _, 0, 3, 2, "u2"],
        [1, _, _, _, 1, 4, 2, "u2"],
        [_, _, _, 2, 1, 5, 4, "u4"],
        [_, _, _, 2, 1, 6, 4, "u4"],
        [_, _, _, _, 1, 7, 2, "u2"],
        [_, _, _, _, 0, 8, 4, "u4"],
        [5, _, _, _, 1, 9, 7, "u7"],
        [_, 3, _, _, 1, 10, 8, "u8"],
    ],
    "care": [
        ["care/lake", "care/hill", "care/soap", *LINK_COLUMNS],
        [5, _, 1, 1, 6, "u6"],
        [5, _, 1, 2, 7, "u7"],
        [5, _, _, 3, 7, "u7"],
        [_, _, 1, 4, 7, "u7"],
        [_, _, 0, 5, 7, "u7"],
    ],
    "notes": [["note", "weight"], ["kept as it is", 2.5]],
}

MARCH = date(2024, 3, 1)
DECEMBER = date(2023, 12, 31)
FEBRUARY = date(2025, 2, 18)
EXPECTED_SUBMISSION_REPORT = [
    (
        "Lake",
        "NICU",
        MARCH,
        3,
        3,
        "u1, u2, u3",
        3,
        "1, 2, 3",
        2,
        "soap, drains/puddles",
        1,
    ),
    (_, "NICU", _, 2, 2, "u9, u10", 2, "9, 10", 1, "Clinic No.", 2),
    ("Lake", "KMC", DECEMBER, 2, 2, "u6, u7", 2, "6, 7", _, _, 3),
    ("Hill", "L & D", MARCH, 2, 1, "u4", 2, "4, 5", _, _, 4),
    ("Hill", "NICU", FEBRUARY, 1, 1, "u8", 1, "8", _, _, 5),
]
EXPECTED_ROOM_REPORT = [
    ("Lake", "KMC", DECEMBER, 5, 2, 1, "u7", 1, "7", 1, "care/soap", 1),
    ("Lake", "NICU", MARCH, 1, 3, 1, "u2", 1, "2", 1, "hands/water", 2),
    (_, _, _, _, 2, 2, "u2, u4", 2, "2, 4", _, _, 3),
    (_, "KMC", _, _, 2, 1, "u7", 1, "7", _, _, 4),
    ("Hill", "L & D", MARCH, 2, 2, 1, "u4", 1, "4", _, _, 5),
    ("Hill", "NICU", FEBRUARY, 3, 1, 1, "u8", 1, "8", _, _, 6),
    ("Lake", "NICU", _, 5, 1, 1, "u7", 1, "7", _, _, 7),
]
RETAINED_SUBMISSION_INDEXES = [2, 4, 7, 8, 10]

# In "hands", drop_oldest retains rows 3 and 4 of three duplicates, retains 7 and 8 because their group
# spans two submissions, and drops the unique row 9 because "care" has duplicates for its submission and room.
EXPECTED_RETAINED_INDEXES = {
    "drop_oldest": {
        "Ward check": RETAINED_SUBMISSION_INDEXES,
        "hands": [3, 4, 6, 7, 8, 10],
        "care": [3, 5],
    },
    "keep_latest": {
        "Ward check": RETAINED_SUBMISSION_INDEXES,
        "hands": [4, 6, 7, 8, 9, 10],
        "care": [3, 4, 5],
    },
}


@pytest.fixture(scope="module")
def tables(spark):
    def create_dataframe(header, *rows):
        columns = (
            pa.array(cells, None if any(cells) else pa.int64()) for cells in zip(*rows)
        )
        return spark.createDataFrame(pa.table(dict(zip(header, columns))))

    return {name: create_dataframe(*rows) for name, rows in SHEETS.items()}


def read_retained_indexes(spark, directory, suffix=""):
    return {
        name: values(read_table(spark, directory, name + suffix), "_index")
        for name in FORM_SPEC.linked_sheets
    }


def test_workflow_writes_expected_output_for_each_stage(spark, tables, output_dir):
    final_tables = run_workflow(tables, FORM_SPEC, output_dir)

    def read_report(name):
        return [
            tuple(row.values()) for row in read_stored_rows(output_dir, "reports", name)
        ]

    assert read_report("submission_report") == EXPECTED_SUBMISSION_REPORT
    assert read_report("submission_duplicates") == [
        EXPECTED_SUBMISSION_REPORT[i][:8] for i in (0, 2, 3, 1, 4)
    ]
    assert read_report("room_report") == EXPECTED_ROOM_REPORT
    assert read_report("room_duplicates") == [
        EXPECTED_ROOM_REPORT[i][:9] for i in (2, 0, 3, 4, 5, 1, 6)
    ]
    assert [
        row["_index"] for row in read_stored_rows(output_dir, "cleaned", "Ward check")
    ] == RETAINED_SUBMISSION_INDEXES
    expected_after_cascade = {
        "Ward check": RETAINED_SUBMISSION_INDEXES,
        "hands": list(range(2, 11)),
        "care": [2, 3, 4, 5],
    }
    assert (
        read_retained_indexes(spark, f"{output_dir}/cleaned") == expected_after_cascade
    )
    assert (
        read_retained_indexes(spark, f"{output_dir}/final")
        == EXPECTED_RETAINED_INDEXES["drop_oldest"]
    )
    assert {name: df.dtypes for name, df in final_tables.items()} == {
        name: tables[name].dtypes for name in tables
    }


def test_nothing_is_written_if_a_column_or_table_is_missing(tables, tmp_path):
    with pytest.raises(SchemaError, match="care lacks the column.* _parent_index"):
        run_workflow(
            tables | {"care": tables["care"].drop("_parent_index")},
            FORM_SPEC,
            str(tmp_path),
        )
    with pytest.raises(SchemaError, match="lacks the column.* care/soap"):
        run_workflow(
            tables | {"care": tables["care"].drop("care/soap")},
            FORM_SPEC,
            str(tmp_path),
        )
    with pytest.raises(SchemaError, match="lacks the table.* notes"):
        run_workflow(
            {name: tables[name] for name in FORM_SPEC.linked_sheets},
            FORM_SPEC,
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


@pytest.fixture
def options(tmp_path, output_dir):
    (tmp_path / "input").mkdir()
    (tmp_path / "form.json").write_text(json.dumps(FORM_CONFIG))
    return [
        "--input",
        str(tmp_path / "input"),
        "--output",
        output_dir,
        "--form",
        str(tmp_path / "form.json"),
    ]


def test_cli_cleans_tables(spark, tables, options, tmp_path, output_dir):
    assert cli.main(["clean", *options]) == 1
    write_bundle(tables, str(tmp_path / "input"))
    assert cli.main(["clean", *options, "--policy", "keep_latest"]) == 0
    assert (
        read_retained_indexes(spark, f"{output_dir}/final")
        == EXPECTED_RETAINED_INDEXES["keep_latest"]
    )


def test_cli_runs_individual_stages_with_edited_reports(
    spark, tables, options, tmp_path, output_dir
):
    def run_remaining_stages(submission_report_path):
        assert (
            cli.main(
                ["clean-submissions", *options, "--report", str(submission_report_path)]
            )
            == 0
        )
        assert cli.main(["audit-rooms", *options]) == 0
        assert (
            cli.main(
                [
                    "clean-rooms",
                    *options,
                    "--report",
                    f"{output_dir}/handouts/room_report",
                ]
            )
            == 0
        )
        return read_retained_indexes(spark, f"{output_dir}/final")

    def overwrite_report(rows):
        with report_path.open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows(rows)

    write_bundle(tables, str(tmp_path / "input"))
    assert cli.main(["audit-submissions", *options]) == 0
    (report_path,) = tmp_path.glob("output/handouts/submission_report/*.csv")
    header, *rows = csv.reader(report_path.read_text().splitlines())
    assert [row[header.index("indexes")] for row in rows] == [
        row[7] for row in EXPECTED_SUBMISSION_REPORT
    ]
    assert (
        run_remaining_stages(report_path.parent)
        == EXPECTED_RETAINED_INDEXES["drop_oldest"]
    )

    overwrite_report([header, *rows[1:]])
    exempt_indexes = set(map(int, EXPECTED_SUBMISSION_REPORT[0][7].split(", ")))
    assert (
        run_remaining_stages(report_path)["Ward check"]
        == sorted({*RETAINED_SUBMISSION_INDEXES, *exempt_indexes})
        != RETAINED_SUBMISSION_INDEXES
    )
    assert cli.main(["audit-submissions", *options]) == 1 and report_path.exists()
    overwrite_report(row[:3] for row in [header, *rows])
    assert cli.main(["clean-submissions", *options, "--report", str(report_path)]) == 1


def test_cli_cleans_workbook_with_undeclared_columns(
    spark, options, tmp_path, output_dir
):
    (tmp_path / "input" / "ward export (2).xlsx").write_bytes(build_workbook(SHEETS))
    assert cli.main(["clean-workbooks", *options, "--write-workbooks"]) == 0
    assert (
        len(
            list(
                tmp_path.glob(
                    "output/cleaned_workbooks/*/*/site-file*-ward-export-2-.xlsx"
                )
            )
        )
        == 1
    )
    assert (
        read_retained_indexes(spark, f"{output_dir}/final")
        == EXPECTED_RETAINED_INDEXES["drop_oldest"]
    )
    assert [
        tuple(row.values())[1:]
        for row in read_stored_rows(output_dir, "reports", "room_report")
    ] == EXPECTED_ROOM_REPORT
    assert [
        row["weight"] for row in read_stored_rows(output_dir, "final", "notes")
    ] == [2.5]


def test_cli_lists_and_runs_individual_jobs(spark, messy_dir, output_dir, capsys):
    assert cli.main(["jobs"]) == 0
    assert {"clean_dataset", "stream_keep_latest", "predict_rejection"} <= set(
        capsys.readouterr().out.split()
    )
    assert (
        cli.main(
            ["run", "clean_submissions", "--input", messy_dir, "--output", output_dir]
        )
        == 0
    )
    assert (
        len(read_stored_rows(output_dir, "result"))
        == len(read_stored_rows(output_dir, "checklists"))
        > 0
    )
