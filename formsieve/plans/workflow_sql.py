"""DuckDB SQL reference queries for the workflow jobs."""

from formsieve.plans import shared_sql as sql

SUBMISSION_REPORT = f"""{sql.LABELLED_CTE}
SELECT *, row_number() OVER (
    ORDER BY col_discrep_count DESC NULLS LAST, submissions DESC, date_visit, {sql.WARD}) AS group_id
FROM (SELECT {sql.VISIT_KEY}, {sql.id_aggregates()}, {sql.discrepancy_aggregates()} FROM labelled GROUP BY {sql.VISIT_KEY})"""

KEPT_CHECKLISTS = f"{sql.SUPERSEDED_FLAG_CTE} SELECT {sql.CHECKLIST_COLUMNS} FROM judged WHERE NOT superseded"

CASCADED_ROOM_LINKS = f"""{sql.ROOMS_CTE}
SELECT sheet, _index, site_id, _parent_index, _submission__id, _submission__uuid FROM remaining"""

_ORIGINAL_ROW_IDS = sql.expand_template(
    "SELECT '@', site_id, _index, NULL FROM @",
    ["checklists", "hygiene_rooms", "kmc_rooms", "cleanliness_rooms"],
    " UNION ALL ",
)
EXTENDED_BUNDLE_INVENTORY = f"""{sql.ROOMS_CTE}
SELECT table_name, site_id, count(*) AS row_count, min(_index) AS first_index, max(_index) AS last_index,
    max(upload_time) AS last_upload
FROM (
    SELECT 'checklists_cleaned' AS table_name, site_id, _index, upload_time FROM judged WHERE NOT superseded
    UNION ALL
    SELECT sheet || '_cleaned', site_id, _index, {sql.excel_serial_to_timestamp("_submission__submission_time")} FROM remaining
    UNION ALL {_ORIGINAL_ROW_IDS})
GROUP BY table_name, site_id"""

ROOM_REPORT = f"""{sql.ROOMS_CTE}
SELECT *, row_number() OVER (ORDER BY col_discrep_count DESC NULLS LAST, uuid_count DESC,
    unit, site_id, hospital, date_visit, room_number) AS group_id
FROM (SELECT {sql.ROOM_KEY}, {sql.PARENT_ID_AGGREGATES}, {sql.ROOM_DISCREPANCIES} FROM remaining GROUP BY {sql.ROOM_KEY})"""

_ROOM_LIST_COLUMNS = (
    "sheet, _index, site_id, _parent_index, hospital, unit, room_number"
)
ROOMS_WITHOUT_OLDEST = f"{sql.ROOMS_CTE} SELECT {_ROOM_LIST_COLUMNS} FROM {sql.without_oldest('remaining')}"
LATEST_ROOMS = f"{sql.ROOMS_CTE} SELECT {_ROOM_LIST_COLUMNS} FROM {sql.keep_latest_rooms('remaining')}"

FINAL_DATASET_IDS = f"""{sql.ROOMS_CTE}
SELECT sheet, _index, site_id, _parent_index, _submission__uuid AS uuid FROM {sql.without_oldest("remaining")}
UNION ALL SELECT 'checklists', _index, site_id, NULL, _uuid FROM judged WHERE NOT superseded
UNION ALL SELECT 'cleanliness_rooms', _index, site_id, _parent_index, _submission__uuid FROM cleanliness_rooms"""
