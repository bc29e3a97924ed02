"""Generate small, low-cardinality tables of dirty test data. All content, including malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formsieve.checklist import (
    ANSWER_COLUMNS,
    CHECKLIST,
    CLEANLINESS_ROOMS,
    EDIT_SCHEMA,
    TABLE_SCHEMAS,
)

# In the test session's time zone (New York), DST skips from 02:00 to 03:00 on 2024-03-10.
DAYS = [datetime(2024, 3, day) for day in range(8, 13)] + [
    datetime(2023, 12, 31),
    datetime(2010, 1, 1),
]
TIME_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 30, 150, 600, 1290, 1410)]
TIME_OFFSETS += [timedelta(hours=23, microseconds=7)]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "ok",
    "OK",
    "ok ",
    "\tok",
    'a "b", c\\',
    "two\nlines\r\n",
    "\u00e9",
    "e\u0301",
    "\u12a5",
]
UPLOAD_TIMES = [
    *[
        None,
        "",
        "junk",
        "2024-02-30",
        "10/03/2024",
        "2024-03-10 25:00:00",
        "2024-03-10 02:30:00.5",
        "2024-03-10\n",
    ],
    *[
        "2024-03-10",
        "2024/3/9",
        " 2024-3-10T2:30:0\t",
        "2024-03-10 02:30:00",
        "2024/03/10 02:40:00",
    ],
    *[
        "2024-03-10 02:50:01",
        "2024-03-10 03:00:01",
        "2024-03/12 23:59:59",
        "2024-03-13 0:9:59",
    ],
]
CELLS = [
    *[
        None,
        "",
        " ",
        "1",
        " 2\t",
        "1.0",
        "2.7",
        "-1.5",
        "+.5",
        "1e+01",
        "5.",
        "1, 2",
        "TRUE",
        "true",
        "two",
        "\uff13",
    ],
    *[
        "2147483647.9",
        "2147483648",
        "1e400",
        "45361.1041666667",
        "0.5",
        "2958465",
        "2958465.5",
        "NaN",
        "1\n",
    ],
    *UPLOAD_TIMES,
]
ITEM_TEMPLATES = [
    "{}",
    " {} ",
    "#{}",
    "{}.7",
    "{}e+00",
    "row {} (2nd)",
    "{} and 3",
    "-{}",
    "NA",
    "",
]

CHECKS = "dust stains litter odour mould pests leaks rust cracks clutter spills puddles".split()
AREAS = "entry corridor station bedside nursery theatre store kitchen laundry sluice toilet shower".split()
GRID_COLUMNS = [f"{check}_{area}" for check in CHECKS for area in AREAS]
ROOM_SHEET_COLUMNS = "hospital_code unit_code visit_time running_water soap_available staff_observed remark".split()

NUM_SUBMISSIONS = 240

ARROW_SCHEMAS = {
    name: to_arrow_schema(schema)
    for name, schema in (TABLE_SCHEMAS | {"checklist_edits": EDIT_SCHEMA}).items()
}
_BIG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_VISIT_COLUMNS = {
    "_index": _BIG,
    "site_id": _BIG,
    "hospital_code": _INT,
    "unit_code": _INT,
    "visit_time": _TIME,
}
_TRAILING_COLUMNS = dict.fromkeys(["remark", "_uuid", "_submission_time"], _TEXT)
_OTHER_COLUMNS = {
    "review_lists": {"list_id": _BIG, "site_id": _BIG, "index_list": _TEXT},
    "room_flags": {
        "flag_id": _BIG,
        "site_id": _BIG,
        "room_number": _INT,
        "submissions": _INT,
        "index_list": _TEXT,
    },
    "long_forms": _VISIT_COLUMNS
    | dict.fromkeys(GRID_COLUMNS, _INT)
    | _TRAILING_COLUMNS,
    "sheet_rows": {"row_id": _BIG, "site_id": _BIG, "file_name": _TEXT}
    | dict.fromkeys(ROOM_SHEET_COLUMNS, _TEXT)
    | _TRAILING_COLUMNS,
    "sites": {
        "site_id": _BIG,
        "zone_name": _TEXT,
        "hospital_a_name": _TEXT,
        "hospital_b_name": _TEXT,
    },
    "form_choices": {"choice_id": _BIG, "sheet_name": _TEXT, "question": _TEXT}
    | {"answer_code": _INT, "answer_label": _TEXT},
    "workbooks": {"file_id": _BIG, "site_id": _BIG, "file_name": _TEXT}
    | {"exported_at": _TIME, "file_bytes": pa.binary()},
    "events": {"event_id": _BIG, "ts": _TIME, "user_id": _BIG, "event_type": _TEXT}
    | {"value": pa.float64(), "props": _TEXT},
    "orders": {"o_orderkey": _BIG, "o_custkey": _BIG, "o_orderdate": _TIME},
    "lineitem": {
        "l_orderkey": _BIG,
        "l_partkey": _BIG,
        "l_suppkey": _BIG,
        "l_linenumber": _INT,
    },
}
ARROW_SCHEMAS |= {name: pa.schema(columns) for name, columns in _OTHER_COLUMNS.items()}


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write each table to ``<output_dir>/<name>.parquet``. Columns missing from a row are written as null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, ARROW_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate every table except ``workbooks``, with rows in random order."""
    rng = random.Random(seed)
    choice = rng.choice
    checklists = [
        _make_checklist_row(rng, index) for index in range(1, NUM_SUBMISSIONS + 1)
    ] + _make_copied_checklists()
    edits = [_make_edit_row(rng, edit_id, checklists) for edit_id in range(1, 90)]
    tables = {
        "checklists": checklists,
        "checklist_edits": edits + rng.sample(edits, 15),
        "long_forms": [
            row | {name: choice([0] * 30 + [1, 99, None]) for name in GRID_COLUMNS[:-2]}
            for row in checklists[:90]
        ],
        "review_lists": [
            {
                "list_id": n,
                "index_list": _format_id_list(rng, choice([0, 1, 2, 2, 3, 5])),
            }
            for n in range(30)
        ],
        "room_flags": [
            {
                "flag_id": n,
                "room_number": choice([1, 2, None]),
                "submissions": choice([None, 1, 2, 2, 3]),
            }
            | {"index_list": _format_id_list(rng, choice([0, 1, 1, 1, 2]))}
            for n in range(200)
        ],
        "sheet_rows": [
            {
                "row_id": n,
                "site_id": choice([1, None]),
                "file_name": f"sheet {rng.randrange(80)}",
            }
            | {
                name: choice(CELLS)
                for name in [*ROOM_SHEET_COLUMNS, *_TRAILING_COLUMNS]
            }
            for n in range(150)
        ],
        "sites": [
            {
                "site_id": 1,
                "zone_name": "North",
                "hospital_a_name": " Hill ",
                "hospital_b_name": None,
            },
            {
                "site_id": 2,
                "zone_name": None,
                "hospital_a_name": "Lake",
                "hospital_b_name": "Lake",
            },
            {"site_id": 7, "zone_name": "north"},
        ],
        "form_choices": [
            {
                "choice_id": n,
                "sheet_name": sheet,
                "question": question,
                "answer_code": code,
                "answer_label": f"#{n}",
            }
            for n, (sheet, question, code) in enumerate(
                [
                    ("checklists", name, code)
                    for name in ("hospital_code", "running_water")
                    for code in (0, 1, 2)
                ]
                + [("kmc_rooms", "soap_available", 1)]
            )
        ],
        "events": [
            {
                "event_id": rng.randrange(60),
                "ts": _random_timestamp(rng),
                "user_id": choice([1, 2, None]),
            }
            | {
                "event_type": choice(["a", "A", None]),
                "props": choice(["{}", "{}", "{}", "{ }", None]),
            }
            | {
                "value": choice(
                    [0.0, -0.0, 0.0, -0.0, float("nan"), float("nan"), None]
                )
            }
            for _ in range(170)
        ],
        "orders": [
            {
                "o_orderkey": n,
                "o_custkey": choice([1, 2, None]),
                "o_orderdate": _random_timestamp(rng),
            }
            for n in range(40)
        ],
        "lineitem": [
            {"l_orderkey": rng.randrange(45), "l_linenumber": choice([1, None])}
            for _ in range(120)
        ],
    }
    for sheet in [*CHECKLIST.room_sheets, CLEANLINESS_ROOMS]:
        tables[sheet.name] = [
            _make_room_row(rng, sheet, index, checklists) for index in range(1, 700)
        ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> datetime | None:
    return rng.choice(DAYS) + rng.choice(TIME_OFFSETS) if rng.random() < 0.9 else None


def _make_checklist_row(rng: random.Random, index: int) -> dict:
    choice = rng.choice
    return {
        name: choice([1] * 8 + [0, 0, 0, 99, -1, None]) for name in ANSWER_COLUMNS
    } | {
        "_index": index,
        "site_id": choice([1, 1, 1, 2, 3]),
        "form_start": _random_timestamp(rng),
        "form_end": _random_timestamp(rng),
        "observer_id": choice([1, 2, 3, 4, None]),
        "hospital_code": choice([1, 1, 1, 1, 2, 9, None]),
        "unit_code": choice([1, 2, 2, 3, 3, None]),
        "visit_time": _random_timestamp(rng),
        "supplies_missing": choice(["none", "none", "soap bags", None]),
        "remark": choice(TEXTS) if index % 50 else "long " * 3000,
        "_id": choice([2**62 + index, None]),
        "_uuid": choice([f"u{index}"] * 9 + [f"u{rng.randrange(9)}", None, "NA"]),
        "_submission_time": choice(UPLOAD_TIMES),
        "_validation_status": choice(["approved", "not_approved", "on_hold", None]),
    }


def _make_copied_checklists() -> list[dict]:
    """Build daily checklists with identical answers for one ward, with a gap after the fourth day."""
    ward = {"site_id": 4, "hospital_code": 1, "unit_code": 1, "running_water": 1}
    return [
        ward
        | {
            "_index": 2**53 + day,
            "visit_time": datetime(2024, 1, day),
            "observer_id": day // 2 or None,
        }
        for day in (1, 2, 3, 4, 6, 7)
    ]


def _make_edit_row(rng: random.Random, edit_id: int, checklists: list[dict]) -> dict:
    index = rng.choice(
        [
            rng.randrange(1, 6),
            rng.randrange(1, 70),
            NUM_SUBMISSIONS + rng.randrange(-3, 8),
        ]
    )
    metadata = {
        "edit_id": edit_id,
        "edited_at": _random_timestamp(rng),
        "is_deleted": rng.random() < 0.25,
    }
    if metadata["is_deleted"]:
        return metadata | {"_index": index, "site_id": 1}
    if index > NUM_SUBMISSIONS or rng.random() < 0.4:
        return metadata | _make_checklist_row(rng, index)
    return (
        metadata
        | checklists[index - 1]
        | rng.choice([{}, {"remark": None}, {"_uuid": "new"}, {"_tags": "seen"}])
    )


def _make_room_row(
    rng: random.Random, sheet, index: int, checklists: list[dict]
) -> dict:
    choice = rng.choice
    missing_parent = {
        "_index": choice([None, NUM_SUBMISSIONS + 1, NUM_SUBMISSIONS + 2]),
        "site_id": 1,
        "_uuid": None,
    }
    parent = choice([choice(checklists[:70])] * 12 + [missing_parent])
    row = {
        field.name: choice([1, 1, 1, 0, 99, None])
        for field in ARROW_SCHEMAS[sheet.name]
        if field.type == _INT
    }
    row |= {
        field.name: choice([None, *TEXTS[:5]])
        for field in ARROW_SCHEMAS[sheet.name]
        if field.type == _TEXT
    }
    columns = list(sheet.branches)
    populated_columns = choice(
        [columns[:1]] * 5 + [[choice(columns)], [choice(columns), choice(columns)], []]
    )
    return (
        row
        | {
            name: choice([1, 1, 2]) if name in populated_columns else None
            for name in columns
        }
        | {
            "_index": index,
            "site_id": choice([parent["site_id"]] * 15 + [2]),
            "_parent_index": parent["_index"],
            "_submission__uuid": choice([parent["_uuid"]] * 10 + [None, "other"]),
            "_submission__submission_time": choice(
                [45361.104166666664, 45292.5, 45292.00000579, 0.9, float("nan"), None]
            ),
        }
    )


def _format_id_list(rng: random.Random, num_items: int) -> str | None:
    formatted_ids = (
        rng.choice(ITEM_TEMPLATES).format(
            rng.choice([rng.randrange(1, 70)] * 9 + [999])
        )
        for _ in range(num_items)
    )
    return rng.choice([", ", ";", " ,"]).join(formatted_ids) if num_items else None
