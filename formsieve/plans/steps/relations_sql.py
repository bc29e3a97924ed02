"""DuckDB reference queries for the steps that join, group, rank and reshape."""

from formsieve.plans import shared_sql as sql

_VISIT_COLUMNS = f"_index, {sql.VISIT_KEY}, visit_time, observer_id"

SUBMISSIONS_PER_VISIT = f"{sql.LABELLED_CTE} SELECT {sql.VISIT_KEY}, count(*) AS submissions FROM labelled GROUP BY ALL"

VISITS_WITH_ROOM_COUNTS = f"""{sql.ROOMS_CTE}
SELECT v.*, r.room_rows FROM ({SUBMISSIONS_PER_VISIT}) v
LEFT JOIN (SELECT {sql.VISIT_KEY}, count(*) AS room_rows FROM rooms GROUP BY ALL) r
    ON {sql.same("v", "r", sql.VISIT_KEY)}"""

VISITS_WITH_ROOMS = f"""{sql.ROOMS_CTE}
SELECT v.*, sheet, _index, room_number FROM ({SUBMISSIONS_PER_VISIT}) v
LEFT JOIN rooms r ON {sql.same("v", "r", sql.VISIT_KEY)}"""

ROOMS_WITH_OBSERVER = f"""
SELECT sheet, r._index, _parent_index, _submission__uuid, room_number, observer_id
FROM {sql.UNIONED_ROOMS} r JOIN checklists c ON _parent_index = c._index AND _submission__uuid IS NOT DISTINCT FROM _uuid"""

CHECKLISTS_WITHOUT_ROOMS = f"""{sql.LABELLED_CTE}
SELECT {_VISIT_COLUMNS} FROM labelled c ANTI JOIN {sql.UNIONED_ROOMS} r ON r._parent_index = c._index"""

ROOMS_OF_UNEDITED_CHECKLISTS = f"""
SELECT sheet, _index, _parent_index FROM {sql.UNIONED_ROOMS} r ANTI JOIN checklist_edits e ON r._parent_index = e._index"""

FORMS_PER_VISIT = f"""{sql.LABELLED_CTE}
SELECT {sql.VISIT_KEY}, {sql.value_count("_uuid")} AS uuid_count FROM labelled GROUP BY {sql.VISIT_KEY}"""

OBSERVERS_PER_VISIT = f"""{sql.LABELLED_CTE}
SELECT {sql.VISIT_KEY}, {sql.value_count("observer_id")} AS observer_count, {sql.value_list("observer_id")} AS observers
FROM labelled GROUP BY {sql.VISIT_KEY}"""

FIRST_SUBMISSION_PER_UUID = (
    "SELECT * FROM checklists QUALIFY _index = min(_index) OVER (PARTITION BY _uuid)"
)

UPLOAD_SEQUENCE = f"""{sql.LABELLED_CTE}
SELECT _index, upload_time, row_number() OVER (ORDER BY upload_time NULLS LAST, _index) AS upload_no FROM labelled"""

REPEATED_ROOM_ROWS = f"""{sql.ROOMS_CTE}
SELECT sheet, _index, {sql.ROOM_KEY}, count(*) OVER (PARTITION BY {sql.ROOM_KEY}) AS submissions
FROM rooms QUALIFY submissions > 1"""

LAST_VISITS = f"""{sql.LABELLED_CTE} SELECT {_VISIT_COLUMNS} FROM labelled
QUALIFY row_number() OVER (PARTITION BY {sql.WARD} ORDER BY visit_time DESC NULLS LAST, _index) = 1"""

FIRST_VISITS = f"""{sql.LABELLED_CTE} SELECT {_VISIT_COLUMNS} FROM labelled
QUALIFY row_number() OVER (PARTITION BY {sql.WARD} ORDER BY visit_time NULLS LAST, _index) = 1"""

VISITS_BY_SIZE = f"""
SELECT *, row_number() OVER (ORDER BY submissions DESC, date_visit, {sql.WARD}) AS sort_position
FROM ({SUBMISSIONS_PER_VISIT})"""

APPENDED_ROOM_SHEETS = (
    "SELECT * FROM hygiene_rooms UNION ALL BY NAME SELECT * FROM kmc_rooms"
)

DISCREPANCIES_BY_COLUMN = f"""{sql.LABELLED_CTE}
SELECT {sql.VISIT_KEY}, column_name, {sql.value_count("content")} > 1 AS is_discrepant
FROM {sql.unpivot("labelled", sql.COMPARED_NAMES, "column_name", "content")}
GROUP BY {sql.VISIT_KEY}, column_name HAVING count(*) > 1"""

REVIEW_LIST_ITEMS = r"""
SELECT list_id, unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no
FROM (SELECT list_id, regexp_split_to_array(index_list, '[,;]\s*') AS items FROM review_lists)
UNION ALL SELECT list_id, NULL, NULL FROM review_lists WHERE index_list IS NULL"""
