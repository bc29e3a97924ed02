"""DuckDB reference queries for the audit and deduplication steps."""

from formsieve.plans import shared_sql as sql

_ROOM_ENTRY_COLUMNS = (
    f"sheet, _index, _parent_index, {sql.WARD}, room_number, {sql.ROOM_ANSWERS}"
)

VISIT_DUPLICATES = f"{sql.LABELLED_CTE} SELECT {sql.VISIT_KEY}, {sql.id_aggregates()} FROM labelled GROUP BY {sql.VISIT_KEY}"

VISIT_AUDIT = f"""{sql.LABELLED_CTE}
SELECT {sql.VISIT_KEY}, {sql.id_aggregates()}, {sql.discrepancy_aggregates()} FROM labelled GROUP BY {sql.VISIT_KEY}"""

DISCREPANT_VISITS = f"""
SELECT {sql.VISIT_KEY}, submissions, col_discrep_count, col_discrep FROM ({VISIT_AUDIT}) WHERE col_discrep_count > 0"""

FLAGGED_SUBMISSIONS = f"""{sql.LABELLED_CTE}
SELECT flag_id, room_number, _index, item_no, {sql.VISIT_KEY}, upload_time
FROM {sql.explode_list_items("room_flags")} JOIN labelled USING (_index)"""

SUPERSEDED_CHECKLISTS = f"{sql.SUPERSEDED_FLAG_CTE} SELECT {sql.CHECKLIST_COLUMNS} FROM judged WHERE superseded"

COLLAPSED_ROOMS = f"SELECT {_ROOM_ENTRY_COLUMNS} FROM {sql.UNIONED_ROOMS}"

CASCADED_ROOMS = f"{sql.ROOMS_CTE} SELECT {_ROOM_ENTRY_COLUMNS} FROM remaining"

DATED_REMAINING_ROOMS = f"{sql.ROOMS_CTE} SELECT sheet, _index, _parent_index, {sql.ROOM_KEY} FROM remaining"

REMAINING_ROOM_DUPLICATES = f"""{sql.ROOMS_CTE}
SELECT {sql.ROOM_KEY}, {sql.PARENT_ID_AGGREGATES} FROM remaining GROUP BY {sql.ROOM_KEY}"""

RAW_ROOM_AUDIT = f"""{sql.ROOMS_CTE}
SELECT {sql.ROOM_KEY}, {sql.PARENT_ID_AGGREGATES}, {sql.ROOM_DISCREPANCIES} FROM rooms GROUP BY {sql.ROOM_KEY}"""

REPEATED_ROOM_ENTRIES = f"""{sql.ROOMS_CTE},
repeated AS (
    SELECT room_number, min(_parent_index) AS parent FROM remaining
    GROUP BY {sql.ROOM_KEY} HAVING count(*) > 1 AND {sql.value_count("_parent_index")} = 1)
SELECT sheet, _index, _parent_index, room_number, _index = min(_index) OVER entries AS is_oldest,
    _index = max(_index) OVER entries AS is_latest
FROM rooms r SEMI JOIN repeated k ON r._parent_index = k.parent AND {sql.same("r", "k", "room_number")}
WINDOW entries AS (PARTITION BY sheet, _parent_index, room_number)"""

RAW_ROOMS_WITHOUT_OLDEST = (
    f"{sql.ROOMS_CTE} SELECT {_ROOM_ENTRY_COLUMNS} FROM {sql.without_oldest('rooms')}"
)

RAW_ROOMS_LATEST_ONLY = f"{sql.ROOMS_CTE} SELECT {_ROOM_ENTRY_COLUMNS} FROM {sql.keep_latest_rooms('rooms')}"
