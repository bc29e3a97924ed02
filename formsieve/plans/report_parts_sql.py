"""DuckDB SQL reference query for the reports with continuation rows. Builds each full list, then slices it."""

from formsieve.plans import shared_sql as sql


def _distinct_values(column: str) -> str:
    values = f"list(CAST({column} AS VARCHAR) ORDER BY _index)"
    distinct = f"list_filter({values}, lambda value, place: list_position({values}, value) = place)"
    return f"list_transform({distinct}, lambda value: coalesce(value, 'NA'))"


def _concat_part_values(values: str) -> str:
    return f"CASE WHEN len({values}) > 5 * part - 5 THEN array_to_string({values}[5 * part - 4:5 * part], ', ') END"


REPORT_PARTS = f"""{sql.ROOMS_CTE},
whole AS (
    SELECT 'submissions' AS report, {sql.VISIT_KEY}, CAST(NULL AS INTEGER) AS room_number, count(*) AS submissions,
        {_distinct_values("_uuid")} AS all_uuids, {_distinct_values("_index")} AS all_indexes, {sql.discrepancy_aggregates()}
    FROM judged GROUP BY {sql.VISIT_KEY}
    UNION ALL SELECT 'rooms', {sql.ROOM_KEY}, count(*),
        {_distinct_values("_submission__uuid")}, {_distinct_values("_parent_index")}, {sql.ROOM_DISCREPANCIES}
    FROM remaining GROUP BY {sql.ROOM_KEY})
SELECT report, {sql.ROOM_KEY}, part, submissions, len(all_uuids) AS uuid_count, {_concat_part_values("all_uuids")} AS uuids,
    len(all_indexes) AS index_count, {_concat_part_values("all_indexes")} AS indexes, col_discrep
FROM (SELECT *, unnest(generate_series(1, (greatest(len(all_uuids), len(all_indexes)) + 4) // 5)) AS part FROM whole)"""
