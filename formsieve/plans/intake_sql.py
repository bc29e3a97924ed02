"""DuckDB SQL reference queries for the ingestion jobs."""

from formsieve.plans import shared_sql as sql

_INTEGER = sql.parse_integer("raw.@", "INTEGER")
_TIME = f"coalesce({sql.parse_timestamp('raw.@')}, {sql.excel_serial_to_timestamp(sql.number('raw.@'))})"
_CAST_EXPRESSIONS = {
    "hospital_code": _INTEGER,
    "unit_code": _INTEGER,
    "visit_time": _TIME,
    "running_water": _INTEGER,
    "soap_available": _INTEGER,
    "staff_observed": _INTEGER,
    "remark": sql.cell("raw.@"),
    "_uuid": sql.cell("raw.@"),
    "_submission_time": _TIME,
}
_BAD_COLUMN_NAMES = sql.expand_template(
    f"CASE WHEN typed.@ IS NULL AND {sql.cell('raw.@')} IS NOT NULL THEN '@' END",
    _CAST_EXPRESSIONS,
)

TYPED_SHEET_ROWS = f"""WITH typed AS (
    SELECT row_id, site_id, file_name, {", ".join(sql.expand_template(f"{expr} AS @", [name]) for name, expr in _CAST_EXPRESSIONS.items())}
    FROM sheet_rows raw)
SELECT typed.*, list_filter([{_BAD_COLUMN_NAMES}], lambda name: name IS NOT NULL) AS bad_columns
FROM typed JOIN sheet_rows raw USING (row_id)"""

_CELL_KINDS = ["blank", "logical", "time", "number", "text"]
INFERRED_TYPES = f"""WITH kinds AS (
    SELECT file_name, column_name,
        CASE WHEN {sql.cell("content")} IS NULL THEN 'blank'
             WHEN {sql.cell("content")} IN ('TRUE', 'FALSE') THEN 'logical'
             WHEN {sql.parse_timestamp("content")} IS NOT NULL THEN 'time'
             WHEN regexp_full_match({sql.cell("content")}, '{sql.NUMBER_PATTERN}') THEN 'number' ELSE 'text' END AS kind
    FROM {sql.unpivot("sheet_rows", _CAST_EXPRESSIONS, "column_name", "content")}),
files AS (
    SELECT file_name, column_name, {sql.expand_template(sql.count_where("kind = '@'") + " AS @_cells", _CELL_KINDS)},
        arg_max(kind, list_position({_CELL_KINDS}, kind)) AS inferred_type
    FROM kinds GROUP BY file_name, column_name),
usual AS (
    SELECT column_name, inferred_type AS usual_type FROM files GROUP BY column_name, inferred_type
    QUALIFY row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, list_position({_CELL_KINDS}, inferred_type) DESC) = 1)
SELECT files.*, usual_type FROM files JOIN usual USING (column_name)"""

_TEXT_COLUMNS = [
    "supplies_missing",
    "remark",
    "_uuid",
    "_submission_time",
    "_validation_status",
    "_tags",
]
TIDY_CHECKLISTS = f"SELECT * REPLACE ({sql.expand_template(sql.cell('@') + ' AS @', _TEXT_COLUMNS)}) FROM checklists"

CHECKLIST_LABELS = f"""{sql.LABELLED_CTE}
SELECT _index, {sql.VISIT_KEY},
    CASE hospital_code WHEN 1 THEN hospital_a_name WHEN 2 THEN hospital_b_name END AS hospital_name,
    CAST(year(date_visit) AS INTEGER) AS visit_year, CAST({sql.WEEK} AS INTEGER) AS visit_week,
    {sql.PLOTTED_MIDPOINT} AS week_visit_mid
FROM labelled LEFT JOIN sites USING (site_id)"""

UPLOAD_TIMES = f"""{sql.LABELLED_CTE}
SELECT _index, upload_time,
    CASE WHEN {sql.cell("_submission_time")} IS NULL THEN 'blank' WHEN upload_time IS NULL THEN 'bad'
         WHEN length({sql.cell("_submission_time")}) > 10 THEN 'date_time' ELSE 'date_only' END AS outcome
FROM labelled"""

SERIAL_TIMES = sql.expand_template(
    f"""SELECT '@' AS sheet, _index, {sql.excel_serial_to_timestamp("_submission__submission_time")} AS submitted_at,
        strftime(submitted_at, '%Y-%m-%d %H:%M:%S') AS submitted_text FROM @""",
    ["hygiene_rooms", "kmc_rooms", "cleanliness_rooms"],
    " UNION ALL ",
)

PARENT_LOOKUP = f"""WITH deliveries AS (
    SELECT * FROM checklists UNION ALL BY NAME SELECT * FROM checklist_edits WHERE NOT is_deleted)
SELECT _index AS _parent_index, _uuid AS _submission__uuid, site_id, hospital_code, hospital, unit_code, unit,
    visit_time, date_visit
FROM {sql.labelled("deliveries")}
QUALIFY row_number() OVER (PARTITION BY _index, _uuid ORDER BY edit_id NULLS FIRST) = 1"""

LONG_ANSWERS = f"""{sql.LABELLED_CTE}
SELECT _index, a.question, list_position({sql.ANSWER_NAMES}, a.question) AS question_no, {sql.VISIT_KEY},
    answer, answer_label
FROM {sql.unpivot("labelled", sql.ANSWER_NAMES, "question", "answer")} a
LEFT JOIN form_choices f
    ON f.sheet_name = 'checklists' AND f.question = a.question AND CAST(f.answer_code AS VARCHAR) = a.answer"""
