"""DuckDB SQL reference queries for the room sheet jobs."""

from formsieve.plans import shared_sql as sql

COMBINED_ROOMS = f"""{sql.ROOMS_CTE}
SELECT sheet, _index, {sql.ROOM_KEY}, {sql.ROOM_ANSWERS},
    _parent_table_name, _parent_index, _submission__id, _submission__uuid
FROM rooms"""

RAW_ROOM_DUPLICATES = f"""{sql.ROOMS_CTE}
SELECT {sql.ROOM_KEY}, {sql.PARENT_ID_AGGREGATES} FROM rooms WHERE room_number IS NOT NULL GROUP BY {sql.ROOM_KEY}"""

CLEANING_COUNTS = f"""{sql.ROOMS_CTE}
SELECT sheet, site_id, {sql.count_where("stage = 0")} AS rows_in,
    rows_in - {sql.count_where("stage = 2")} AS removed_stage_two,
    {sql.count_where("stage = 2")} - {sql.count_where("stage = 4")} AS removed_stage_four,
    {sql.count_where("stage = 4")} AS rows_out
FROM (
    SELECT sheet, site_id, 0 AS stage FROM rooms
    UNION ALL SELECT sheet, site_id, 2 FROM remaining
    UNION ALL SELECT sheet, site_id, 4 FROM {sql.without_oldest("remaining")}
    UNION ALL SELECT 'checklists', site_id, unnest(CASE WHEN superseded THEN [0] ELSE [0, 2, 4] END) FROM judged
    UNION ALL SELECT 'cleanliness_rooms', site_id, unnest([0, 2, 4]) FROM cleanliness_rooms)
GROUP BY sheet, site_id"""

UNNUMBERED_ROOMS = f"""{sql.ROOMS_CTE}
SELECT r.sheet, r._index, r.site_id, r._parent_index, c.hospital AS parent_hospital, c.unit AS parent_unit,
    c.date_visit AS parent_date_visit, c.observer_id
FROM {sql.without_oldest("remaining")} r LEFT JOIN judged c ON r._parent_index = c._index
WHERE r.room_number IS NULL"""

POLICY_DIFFERENCES = f"""{sql.ROOMS_CTE}
SELECT sheet, _index, site_id, _parent_index, room_number, min(policy) AS kept_by
FROM (SELECT *, 'drop_oldest' AS policy FROM {sql.without_oldest("remaining")}
      UNION ALL SELECT *, 'keep_latest' FROM {sql.keep_latest_rooms("remaining")})
GROUP BY ALL HAVING count(*) = 1"""

CLEANED_SPOT_CHECKS = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT _index, site_id, _parent_index, room_vc, floors_clean_vc, surfaces_clean_vc, bins_emptied_vc, remark_vc,
    CASE WHEN _parent_index IS NULL OR room_vc IS NULL THEN 0 ELSE count(*) OVER room - 1 END AS replaced
FROM cleanliness_rooms r ANTI JOIN judged c ON r._parent_index = c._index AND c.superseded
WINDOW room AS (PARTITION BY _parent_index, room_vc)
QUALIFY replaced = 0 OR _index = max(_index) OVER room"""

LOST_ROOMS = f"""{sql.ROOMS_CTE}
SELECT c.kept_index, r.sheet, r.room_number, c.site_id, c.hospital, c.unit, c.date_visit,
    count(*) AS lost_rows, max(r._index) AS last_lost_index
FROM rooms r JOIN judged c ON r._parent_index = c._index
WHERE c.superseded AND r.room_number IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM rooms k WHERE k._parent_index = c.kept_index AND k.sheet = r.sheet AND k.room_number = r.room_number)
GROUP BY ALL"""

REPARENTED_ROOMS = f"""{sql.ROOMS_CTE},
moved AS (
    SELECT r.sheet, r._index, coalesce(c.kept_index, r._parent_index) AS _parent_index,
        CASE WHEN c.superseded THEN kept._uuid ELSE r._submission__uuid END AS _submission__uuid,
        r._parent_index AS old_parent_index, r.hospital, r.unit, r.room_number, c.superseded
    FROM rooms r LEFT JOIN judged c ON r._parent_index = c._index LEFT JOIN judged kept ON kept._index = c.kept_index)
SELECT * EXCLUDE (superseded) FROM {sql.keep_latest_rooms("moved", "superseded, _index DESC", "superseded IS NULL")}"""

NESTED_SUBMISSIONS = f"""{sql.ROOMS_CTE}
SELECT c._index, c._uuid, c.site_id, c.hospital, c.unit, c.date_visit, coalesce(nested.entries, []) AS rooms
FROM judged c LEFT JOIN (
    SELECT _parent_index, list(struct_pack(sheet, _index, room_number,
        running_water := coalesce(running_water_phh, running_water_kmc),
        soap_available := coalesce(soap_available_phh, soap_available_kmc)) ORDER BY sheet, _index) AS entries
    FROM {sql.keep_latest_rooms("rooms")} GROUP BY _parent_index
) nested ON nested._parent_index = c._index
WHERE NOT c.superseded"""
