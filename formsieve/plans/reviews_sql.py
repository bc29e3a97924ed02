"""DuckDB SQL reference queries for the manual review jobs."""

from formsieve.plans import shared_sql as sql

LISTED_SUBMISSIONS = f"""{sql.LABELLED_CTE}
SELECT list_id, item_no, _index, _uuid, {sql.VISIT_KEY}, upload_time
FROM {sql.LIST_ITEMS} JOIN labelled USING (_index)"""

LIST_SURVIVORS = f"""WITH members AS (
    SELECT list_id, _index,
        first_value(_index) OVER (PARTITION BY list_id ORDER BY upload_time DESC NULLS LAST, item_no) AS winner
    FROM ({LISTED_SUBMISSIONS})),
rooms AS (SELECT r.* FROM {sql.UNIONED_ROOMS} r ANTI JOIN members m ON r._parent_index = m._index AND m._index <> m.winner)
SELECT _index, list_id, site_id, _uuid, (SELECT count(*) FROM rooms WHERE _parent_index = c._index) AS rooms_left
FROM checklists c JOIN (
    SELECT DISTINCT winner AS _index, list_id FROM members
    UNION ALL SELECT _index, NULL FROM checklists ANTI JOIN members USING (_index)
) USING (_index)"""

FLAG_CANDIDATES = f"""
SELECT flag_id, sheet, _index, _parent_index, r.room_number,
    _index = min(_index) OVER flag AS is_oldest, _index = max(_index) OVER flag AS is_latest
FROM room_flags f JOIN {sql.UNIONED_ROOMS} r
    ON r._parent_index = {sql.parse_integer("f.index_list")} AND {sql.same("r", "f", "room_number")}
WHERE f.submissions >= 2 WINDOW flag AS (PARTITION BY flag_id, sheet)"""

FLAG_SURVIVORS = f"""
SELECT sheet, _index, site_id, _parent_index, room_number
FROM {sql.UNIONED_ROOMS} ANTI JOIN (SELECT * FROM ({FLAG_CANDIDATES}) WHERE is_oldest) USING (sheet, _index)"""
