"""DuckDB SQL reference queries for the validation jobs."""

from formsieve.plans import shared_sql as sql

_CHECKLIST_NAMES = sql.CHECKLIST_COLUMNS.replace(",", " ").split()
_LINK_COLUMNS = """_parent_table_name _parent_index _submission__id _submission__uuid _submission__submission_time
    _submission__tags""".split()
_ROOM_NAMES = {
    "hygiene_rooms": [
        "room_a_nicu",
        "room_b_nicu",
        "room_a_ld",
        "room_b_ld",
        *sql.HYGIENE_NAMES,
    ],
    "kmc_rooms": ["room_a", "room_b", *sql.KMC_NAMES],
    "cleanliness_rooms": [
        "room_vc",
        "floors_clean_vc",
        "surfaces_clean_vc",
        "bins_emptied_vc",
        "remark_vc",
    ],
}
_SHEET_COLUMNS = {"checklists": _CHECKLIST_NAMES} | {
    sheet: ["_index", "site_id", *names, *_LINK_COLUMNS]
    for sheet, names in _ROOM_NAMES.items()
}

CHECKLIST_ERRORS = f"""{sql.LABELLED_CTE},
choices AS (SELECT question, CAST(answer_code AS VARCHAR) AS code FROM form_choices WHERE sheet_name = 'checklists')
SELECT _index, column_name, site_id, fault, CASE WHEN fault <> 'after_upload' THEN content END AS raw_value FROM (
    SELECT *, CASE
        WHEN column_name IN ('hospital_code', 'unit_code', 'visit_time', '_uuid') AND content IS NULL THEN 'missing'
        WHEN content IS NOT NULL AND column_name IN (SELECT question FROM choices)
            AND NOT EXISTS (SELECT 1 FROM choices WHERE question = column_name AND code = content) THEN 'unknown_code'
        WHEN column_name = 'site_id' AND site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown_site'
        WHEN column_name = '_submission_time' AND upload_time IS NULL THEN 'bad_time'
        WHEN column_name = 'visit_time' AND date_visit > CAST(upload_time AS DATE) THEN 'after_upload' END AS fault
    FROM {sql.unpivot("labelled", _CHECKLIST_NAMES, "column_name", "content")})
WHERE fault IS NOT NULL"""

ROOM_LINK_ERRORS = f"""{sql.LABELLED_CTE}
SELECT r.sheet, r._index, r.site_id, r._parent_index,
    CASE WHEN r._parent_index IS NULL THEN 'no_parent'
         WHEN c._index IS NULL THEN 'unknown_parent'
         WHEN r._submission__uuid IS DISTINCT FROM c._uuid THEN 'wrong_uuid'
         WHEN r.room_number IS NULL THEN 'no_room'
         WHEN list_count([room_a_nicu, room_b_nicu, room_a_ld, room_b_ld, room_a, room_b]) > 1 THEN 'several_rooms'
         WHEN NOT ({sql.same("r", "c", "hospital, unit")}) THEN 'wrong_ward' END AS fault
FROM {sql.UNIONED_ROOMS} r LEFT JOIN labelled c ON r._parent_index = c._index WHERE fault IS NOT NULL"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{sheet}' AS sheet, '{name}' AS column_name, {position} AS column_no,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, coalesce(max(n) FILTER (WHERE v IS NULL), 0) AS null_count,
        count(*) AS distinct_count, coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS v, count(*) AS n FROM {sheet} GROUP BY {name})"""
    for sheet, names in _SHEET_COLUMNS.items()
    for position, name in enumerate(names, start=1)
)
