"""DuckDB SQL for the expected final output of the room row streaming jobs."""

from formsieve.plans import shared_sql as sql

DATED_ROOMS = f"""{sql.LABELLED_CTE}
SELECT sheet, r._index, r.site_id, r.hospital, r.unit, c.date_visit, room_number, _parent_index, c.observer_id
FROM {sql.UNIONED_ROOMS} r JOIN labelled c ON {sql.PARENT_JOIN_CONDITION}"""

CLEANED_ROOMS = f"""{sql.ROOMS_CTE}
SELECT sheet, _index, site_id, _parent_index, room_number FROM {sql.keep_latest_rooms("remaining")}"""
