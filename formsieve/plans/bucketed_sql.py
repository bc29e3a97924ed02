"""DuckDB reference queries for the bucketed room jobs. Bucketing does not affect the results."""

from formsieve.plans import shared_sql as sql

DATED_ROOM_KEYS = (
    f"{sql.ROOMS_CTE} SELECT sheet, _index, _parent_index, {sql.ROOM_KEY} FROM rooms"
)
