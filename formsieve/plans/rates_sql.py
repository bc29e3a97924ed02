"""DuckDB SQL reference queries for the rate jobs."""

from formsieve.plans import shared_sql as sql

_ANSWERED_COUNT = sql.count_where("answer IN (0, 1)")
_YES_COUNT = sql.count_where("answer = 1")

WEEKLY_RATES = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT {sql.WARD}, {sql.WEEK_MIDPOINT} AS week_visit_mid, question, count(*) AS visits, {_ANSWERED_COUNT} AS answered,
    {_YES_COUNT} AS yes_count, {_YES_COUNT} / nullif({_ANSWERED_COUNT}, 0) AS yes_share
FROM {sql.unpivot("judged", sql.YES_NO_NAMES, "question", "answer", "INTEGER")}
WHERE NOT superseded AND date_visit IS NOT NULL GROUP BY ALL"""

RATES_BEFORE_AND_AFTER = f"""{sql.ROOMS_CTE},
states AS (SELECT *, false AS clean FROM rooms UNION ALL SELECT *, true FROM {sql.keep_latest_rooms("remaining")})
SELECT site_id, question,
    {sql.count_where("NOT clean AND answer IN (0, 1)")} AS raw_answered,
    avg(answer) FILTER (WHERE NOT clean AND answer IN (0, 1)) AS raw_share,
    {sql.count_where("clean AND answer IN (0, 1)")} AS clean_answered,
    avg(answer) FILTER (WHERE clean AND answer IN (0, 1)) AS clean_share
FROM {sql.unpivot("states", sql.HYGIENE_NAMES[:4], "question", "answer", "INTEGER")}
WHERE sheet = 'hygiene_rooms' GROUP BY site_id, question"""

GRID_FINDINGS = f"""WITH kept AS (
    SELECT * EXCLUDE (_index, hospital_code, unit_code, visit_time, remark, _uuid, _submission_time)
    FROM long_forms SEMI JOIN (SELECT _index FROM {sql.judged("long_forms")} WHERE NOT superseded) USING (_index))
SELECT site_id, split_part(question, '_', 1) AS check_name, split_part(question, '_', 2) AS area_name,
    count(*) AS forms, {_ANSWERED_COUNT} AS answered, {_YES_COUNT} AS findings, {_YES_COUNT} / nullif({_ANSWERED_COUNT}, 0) AS finding_share
FROM kept UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS(* EXCLUDE (site_id)))) GROUP BY ALL"""
