"""DuckDB reference queries for the date and number parsing steps."""

from formsieve.plans import shared_sql as sql

VISIT_DAYS = f"{sql.LABELLED_CTE} SELECT _index, date_visit FROM labelled"
VISIT_YEARS = (
    "SELECT _index, CAST(year(visit_time) AS INTEGER) AS visit_year FROM checklists"
)
VISIT_WEEKS = f"{sql.LABELLED_CTE} SELECT _index, CAST({sql.WEEK} AS INTEGER) AS visit_week FROM labelled"
WEEK_MIDPOINTS = f"{sql.LABELLED_CTE} SELECT _index, {sql.WEEK_MIDPOINT} AS week_visit_mid FROM labelled"
EDIT_UPLOAD_TIMES = (
    f"SELECT edit_id, _index, upload_time FROM {sql.labelled('checklist_edits')}"
)
FLAGGED_PARENTS = f"SELECT flag_id, {sql.parse_integer('index_list')} AS _parent_index FROM room_flags"
NUMBERS_IN_FLAGS = r"""
SELECT flag_id,
    TRY_CAST(replace(regexp_extract(index_list, '-?(\d[\d,]*(\.\d+)?|\.\d+)([eE][+-]?\d+)?'), ',', '') AS DOUBLE)
        AS first_number
FROM room_flags"""
LISTS_WITH_SEVERAL_ITEMS = "SELECT list_id, regexp_matches(index_list, '[,;]') AS has_several_items FROM review_lists"
ROOM_NUMBERS = (
    f"SELECT _index, room_number FROM {sql.UNIONED_ROOMS} WHERE sheet = 'hygiene_rooms'"
)
ROOMS_WITH_REAL_TIMES = f"""
SELECT * REPLACE ({sql.excel_serial_to_timestamp("_submission__submission_time")} AS _submission__submission_time)
FROM hygiene_rooms"""
