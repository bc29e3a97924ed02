"""DuckDB reference queries for the final results of the submission and edit streams."""

from formsieve.plans import shared_sql as sql

DUPLICATE_GROUPS = f"""{sql.LABELLED_CTE}
SELECT {sql.VISIT_KEY}, count(*) AS submissions, min(_index) AS first_index, max(_index) AS last_index,
    {sql.discrepancy_aggregates()}
FROM labelled GROUP BY {sql.VISIT_KEY} HAVING count(*) > 1"""

LATEST_SUBMISSIONS = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT {sql.VISIT_KEY}, _index, _uuid, upload_time, {sql.ANSWERS},
    count(*) OVER (PARTITION BY kept_index) - 1 AS superseded
FROM judged QUALIFY _index = kept_index"""

CURRENT_VERSIONS = f"""
SELECT _index, edit_id AS last_edit_id,
    (SELECT count(DISTINCT edit_id) FROM checklist_edits e WHERE e._index = newest._index) AS edit_count,
    is_deleted, _uuid, {sql.VISIT_KEY}, {sql.ANSWERS}
FROM {sql.labelled(sql.LATEST_EDITS)} newest"""
