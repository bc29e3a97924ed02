"""DuckDB SQL reference query for the workflow recovery job."""

from formsieve.plans import shared_sql as sql

_ROOM_TABLES = sql.expand_template(
    """SELECT '@_cleaned', 2, count(*), 1 FROM remaining WHERE sheet = '@'
    UNION ALL SELECT '@_final', 4, count(*), 2 FROM latest WHERE sheet = '@'""",
    ["hygiene_rooms", "kmc_rooms"],
    " UNION ALL ",
)

RESUMED_RUN_INVENTORY = f"""{sql.ROOMS_CTE}, latest AS {sql.keep_latest_rooms("remaining")}
SELECT 'submission_report' AS table_name, 1 AS stage, count(*) AS row_count, 1 AS written_by_run
FROM (SELECT DISTINCT {sql.VISIT_KEY} FROM judged)
UNION ALL SELECT 'checklists_cleaned', 2, count(*), 1 FROM judged WHERE NOT superseded
UNION ALL SELECT 'room_report', 3, count(*), 2 FROM (SELECT DISTINCT {sql.ROOM_KEY} FROM remaining)
UNION ALL SELECT 'cleanliness_rooms_final', 4, count(*), 2 FROM cleanliness_rooms
UNION ALL {_ROOM_TABLES}"""
