"""DuckDB reference queries for the steps that write tables."""

from formsieve.plans import shared_sql as sql

LABELLED_CHECKLISTS = f"{sql.LABELLED_CTE} SELECT * FROM labelled"

SHEET_ROW_COUNTS = sql.expand_template(
    "SELECT '@' AS table_name, site_id, count(*) AS row_count FROM @ GROUP BY site_id",
    ["checklists", "hygiene_rooms", "kmc_rooms", "cleanliness_rooms"],
    " UNION ALL ",
)

EXTENDED_ROW_COUNTS = f"""{SHEET_ROW_COUNTS}
UNION ALL SELECT 'rooms', site_id, count(*) FROM {sql.UNIONED_ROOMS} GROUP BY site_id"""
