"""Form specs and schemas for the daily hospital hygiene checklist used by the bundled jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from formsieve.spec import ColumnRange, FormSpec, Label, RoomSheet

HOSPITAL = Label("hospital", "hospital_code", {1: "Hospital A", 2: "Hospital B"})
UNIT = Label("unit", "unit_code", {1: "L & D", 2: "NICU", 3: "KMC"})

HYGIENE_ROOMS = RoomSheet(
    "hygiene_rooms",
    {
        "room_a_nicu": {"hospital": "Hospital A", "unit": "NICU"},
        "room_b_nicu": {"hospital": "Hospital B", "unit": "NICU"},
        "room_a_ld": {"hospital": "Hospital A", "unit": "L & D"},
        "room_b_ld": {"hospital": "Hospital B", "unit": "L & D"},
    },
)
KMC_ROOMS = RoomSheet(
    "kmc_rooms",
    {"room_a": {"hospital": "Hospital A"}, "room_b": {"hospital": "Hospital B"}},
    constants={"unit": "KMC"},
)
CLEANLINESS_ROOMS = RoomSheet("cleanliness_rooms", {"room_vc": {}})

LINK_COLUMNS = [
    "_parent_table_name",
    "_parent_index",
    "_submission__id",
    "_submission__uuid",
]

CHECKLIST = FormSpec(
    sheet="checklists",
    account=["site_id"],
    labels=[HOSPITAL, UNIT],
    visit_time="visit_time",
    compared=ColumnRange(
        "hospital_code", "standing_water_shower", ignore=["visit_time"]
    ),
    room_sheets=[HYGIENE_ROOMS, KMC_ROOMS],
    room_compared=ColumnRange(
        "running_water_phh", "soap_available_kmc", ignore=LINK_COLUMNS
    ),
    room_metadata=ColumnRange("_submission__submission_time", "_submission__tags"),
    other_sheets=[CLEANLINESS_ROOMS.name],
)

# The same form for spreadsheet exports, where ids restart in each file.
EXPORTED_CHECKLIST = CHECKLIST.within("file_id")

# The wide version of the form, with a grid of columns named <check>_<area> and no room sheets.
GRID_COLUMNS = ColumnRange("dust_entry", "puddles_shower")
LONG_FORM = FormSpec(
    sheet="long_forms",
    account=["site_id"],
    labels=[HOSPITAL, UNIT],
    visit_time="visit_time",
    compared=ColumnRange("hospital_code", GRID_COLUMNS.last, ignore=["visit_time"]),
)

WARD_COLUMNS = CHECKLIST.ward
VISIT_KEY = CHECKLIST.visit_key
PLOTTED_YEARS = (2023, 2024)

_SUPPLY_QUESTIONS = [
    "running_water",
    "soap_available",
    "hand_rub_available",
    "gloves_available",
    "sharps_box_usable",
    "waste_sorted",
]
_COUNT_QUESTIONS = ["staff_observed", "staff_cleaned_hands", "chlorine_ppm"]
_TEXT_QUESTIONS = ["supplies_missing", "remark"]
_WATER_QUESTIONS = ["standing_water_toilet", "standing_water_shower"]

ANSWER_COLUMNS = [
    *_SUPPLY_QUESTIONS,
    *_COUNT_QUESTIONS,
    *_TEXT_QUESTIONS,
    *_WATER_QUESTIONS,
]
YES_NO_QUESTIONS = [*_SUPPLY_QUESTIONS, *_WATER_QUESTIONS]

HYGIENE_QUESTIONS = [
    "running_water_phh",
    "soap_available_phh",
    "hand_rub_phh",
    "poster_shown_phh",
]
_HYGIENE_NUMERIC_COLUMNS = [
    *HYGIENE_QUESTIONS,
    "caregivers_observed_phh",
    "caregivers_cleaned_phh",
]
_KMC_NUMERIC_COLUMNS = [
    "running_water_kmc",
    "hand_rub_kmc",
    "mothers_present_kmc",
    "soap_available_kmc",
    "floors_clean_kmc",
    "beds_clean_kmc",
]
_CLEANLINESS_NUMERIC_COLUMNS = [
    "floors_clean_vc",
    "surfaces_clean_vc",
    "bins_emptied_vc",
]

ROOM_ANSWER_COLUMNS = [
    *_HYGIENE_NUMERIC_COLUMNS,
    "remark_phh",
    *_KMC_NUMERIC_COLUMNS,
    "remark_kmc",
]
CLEANLINESS_ANSWER_COLUMNS = [*_CLEANLINESS_NUMERIC_COLUMNS, "remark_vc"]


def _build_fields(data_type: DataType, names: Iterable[str]) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _build_checklist_schema(submission_time_type: DataType) -> StructType:
    return StructType(
        _build_fields(LongType(), ["_index", "site_id"])
        + _build_fields(TimestampNTZType(), ["form_start", "form_end"])
        + _build_fields(LongType(), ["observer_id"])
        + _build_fields(IntegerType(), ["hospital_code", "unit_code"])
        + _build_fields(TimestampNTZType(), ["visit_time"])
        + _build_fields(IntegerType(), [*_SUPPLY_QUESTIONS, *_COUNT_QUESTIONS])
        + _build_fields(StringType(), _TEXT_QUESTIONS)
        + _build_fields(IntegerType(), _WATER_QUESTIONS)
        + _build_fields(LongType(), ["_id"])
        + _build_fields(StringType(), ["_uuid"])
        + _build_fields(submission_time_type, ["_submission_time"])
        + _build_fields(StringType(), ["_validation_status", "_tags"])
    )


def _build_room_schema(
    sheet: RoomSheet,
    numeric_columns: list[str],
    remark_column: str,
    submission_time_type: DataType,
) -> StructType:
    return StructType(
        _build_fields(LongType(), ["_index", "site_id"])
        + _build_fields(IntegerType(), [*sheet.branches, *numeric_columns])
        + _build_fields(StringType(), [remark_column, "_parent_table_name"])
        + _build_fields(LongType(), ["_parent_index", "_submission__id"])
        + _build_fields(StringType(), ["_submission__uuid"])
        + _build_fields(submission_time_type, ["_submission__submission_time"])
        + _build_fields(StringType(), ["_submission__tags"])
    )


def _build_sheet_schemas(
    checklist_time_type: DataType, room_time_type: DataType
) -> dict[str, StructType]:
    return {
        CHECKLIST.sheet: _build_checklist_schema(checklist_time_type),
        HYGIENE_ROOMS.name: _build_room_schema(
            HYGIENE_ROOMS, _HYGIENE_NUMERIC_COLUMNS, "remark_phh", room_time_type
        ),
        KMC_ROOMS.name: _build_room_schema(
            KMC_ROOMS, _KMC_NUMERIC_COLUMNS, "remark_kmc", room_time_type
        ),
        CLEANLINESS_ROOMS.name: _build_room_schema(
            CLEANLINESS_ROOMS, _CLEANLINESS_NUMERIC_COLUMNS, "remark_vc", room_time_type
        ),
    }


# The submission time is a string or a serial date in stored tables, and a timestamp in loaded exports.
TABLE_SCHEMAS = _build_sheet_schemas(StringType(), DoubleType())
EXPORT_SCHEMAS = _build_sheet_schemas(TimestampNTZType(), TimestampNTZType())

EDIT_SCHEMA = StructType(
    _build_fields(LongType(), ["edit_id"])
    + _build_fields(TimestampNTZType(), ["edited_at"])
    + _build_fields(BooleanType(), ["is_deleted"])
    + TABLE_SCHEMAS[CHECKLIST.sheet].fields
)
