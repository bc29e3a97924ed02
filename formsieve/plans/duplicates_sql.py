"""DuckDB SQL reference queries for the duplicate submission jobs."""

from formsieve.plans import shared_sql as sql

_CHECKS = "dust stains litter odour mould pests leaks rust cracks clutter spills puddles".split()
_AREAS = "entry corridor station bedside nursery theatre store kitchen laundry sluice toilet shower".split()
_GRID_COLUMNS = [f"{check}_{area}" for check in _CHECKS for area in _AREAS]
_CHANGED_ANSWER_COUNT = sql.expand_template(
    "CAST(c.@ IS DISTINCT FROM other.@ AS INTEGER)", sql.ANSWER_NAMES, " + "
)
_QUALIFIED_VISIT_KEY = "c.site_id, c.hospital, c.unit, c.date_visit"

LONG_FORM_REPORT = f"""
SELECT {sql.VISIT_KEY}, {sql.id_aggregates()}, {sql.discrepancy_aggregates(["hospital_code", "unit_code", *_GRID_COLUMNS])}
FROM {sql.labelled("long_forms")} GROUP BY {sql.VISIT_KEY}"""

DUPLICATE_ROWS = f"""{sql.LABELLED_CTE}
SELECT _index, _uuid, {sql.VISIT_KEY}, week_visit_mid, submissions,
    row_number() OVER (ORDER BY week_visit_mid, {sql.WARD}, _index) AS sort_position, {sql.ANSWERS}
FROM (SELECT *, {sql.PLOTTED_MIDPOINT} AS week_visit_mid, count(*) OVER (PARTITION BY {sql.VISIT_KEY}) AS submissions
      FROM labelled)
WHERE submissions > 1"""

SUPERSEDED_WITH_REASON = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT c._index, c._uuid, {_QUALIFIED_VISIT_KEY}, c.upload_time, c.kept_index, other.upload_time AS kept_upload_time,
    CASE WHEN c.upload_time IS NOT DISTINCT FROM other.upload_time THEN 'tie'
         WHEN c.upload_time IS NULL THEN 'no_time' ELSE 'older' END AS reason,
    {_CHANGED_ANSWER_COUNT} AS changed_answers
FROM judged c JOIN judged other ON other._index = c.kept_index WHERE c.superseded"""

EARLIEST_CHECKLISTS = f"""{sql.LABELLED_CTE}
SELECT {sql.CHECKLIST_COLUMNS} FROM labelled
QUALIFY row_number() OVER (PARTITION BY {sql.VISIT_KEY} ORDER BY upload_time NULLS LAST, _index) = 1"""

_LATEST_NON_NULL_ANSWER = "first(@ ORDER BY upload_time DESC NULLS LAST, _index) FILTER (WHERE @ IS NOT NULL) AS @"
MERGED_ANSWERS = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT {_QUALIFIED_VISIT_KEY}, c._index, c._uuid, other.* EXCLUDE (kept_index), {_CHANGED_ANSWER_COUNT} AS filled_answers
FROM judged c JOIN (
    SELECT kept_index, {sql.expand_template(_LATEST_NON_NULL_ANSWER, sql.ANSWER_NAMES)}, count(*) AS submissions
    FROM judged GROUP BY kept_index
) other ON c._index = other.kept_index"""

REUSED_UUIDS = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT _uuid, submissions, indexes, visit_keys, col_discrep AS key_discrep, kept_copies FROM (
    SELECT _uuid, count(*) AS submissions, {sql.value_list("_index")} AS indexes,
        count(DISTINCT ({sql.VISIT_KEY})) AS visit_keys, {sql.discrepancy_aggregates(sql.VISIT_KEY.split(", "))},
        {sql.count_where("NOT superseded")} AS kept_copies
    FROM judged WHERE _uuid IS NOT NULL GROUP BY _uuid HAVING count(*) > 1)"""

MIDNIGHT_PAIRS = f"""{sql.LABELLED_CTE}
SELECT c._index, {_QUALIFIED_VISIT_KEY}, c.previous_index,
    (epoch_us(c.visit_time) - epoch_us(other.visit_time)) // 1000000 AS gap_seconds,
    {_CHANGED_ANSWER_COUNT} AS changed_answers
FROM (SELECT *, lag(_index) OVER (PARTITION BY {sql.WARD} ORDER BY visit_time, _index) AS previous_index
      FROM labelled WHERE {sql.HAS_COMPLETE_KEY}) c
JOIN labelled other ON other._index = c.previous_index
WHERE other.date_visit < c.date_visit AND c.visit_time <= other.visit_time + INTERVAL 3 HOUR"""
