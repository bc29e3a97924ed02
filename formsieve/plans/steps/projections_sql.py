"""DuckDB reference queries for the projection steps."""

from formsieve.plans import shared_sql as sql

COMPARED_ANSWERS = (
    f"SELECT _index, _uuid, hospital_code, unit_code, {sql.ANSWERS} FROM checklists"
)
ROOMS_WITHOUT_METADATA = "SELECT * EXCLUDE (_submission__submission_time, _submission__tags) FROM hygiene_rooms"
EDITED_VERSIONS = (
    f"SELECT {sql.CHECKLIST_COLUMNS} FROM checklist_edits WHERE NOT is_deleted"
)
CHECKLISTS_WITHOUT_IDS = (
    "SELECT * EXCLUDE (_index, _id, _uuid, observer_id) FROM checklists"
)
FOREIGN_KEYS = "SELECT _index AS _parent_index, _id AS _submission__id, _uuid AS _submission__uuid FROM checklists"
CODES_WITH_LABELS = f"""{sql.LABELLED_CTE}
SELECT _index, site_id, form_start, form_end, observer_id, hospital_code, hospital, unit_code, unit, visit_time,
    {sql.ANSWERS}, _id, _uuid, _submission_time, _validation_status, _tags
FROM labelled"""
WARD_LABELS = f"{sql.LABELLED_CTE} SELECT _index, hospital, unit FROM labelled"
BRANCH_LABELS = f"SELECT _index, hospital, unit FROM {sql.UNIONED_ROOMS} WHERE sheet = 'hygiene_rooms'"
DUPLICATE_ROOM_FLAGS = (
    "SELECT * FROM room_flags WHERE submissions >= 2 AND index_list IS NOT NULL"
)
NUMBERED_ROOMS = f"SELECT sheet, _index, {sql.WARD}, room_number FROM {sql.UNIONED_ROOMS} WHERE room_number IS NOT NULL"
