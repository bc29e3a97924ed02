"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

They reimplement the form's rules independently of the rest of the library, favouring simple SQL over
scalability.
"""

from collections.abc import Iterable

WARD = "site_id, hospital, unit"
VISIT_KEY = f"{WARD}, date_visit"
ROOM_KEY = f"{VISIT_KEY}, room_number"
HAS_COMPLETE_KEY = (
    "hospital IS NOT NULL AND unit IS NOT NULL AND date_visit IS NOT NULL"
)

ANSWER_NAMES = """running_water soap_available hand_rub_available gloves_available sharps_box_usable waste_sorted
    staff_observed staff_cleaned_hands chlorine_ppm supplies_missing remark standing_water_toilet
    standing_water_shower""".split()
YES_NO_NAMES = ANSWER_NAMES[:6] + ANSWER_NAMES[-2:]
COMPARED_NAMES = ["hospital_code", "unit_code", *ANSWER_NAMES]
HYGIENE_NAMES = """running_water_phh soap_available_phh hand_rub_phh poster_shown_phh caregivers_observed_phh
    caregivers_cleaned_phh remark_phh""".split()
KMC_NAMES = """running_water_kmc hand_rub_kmc mothers_present_kmc soap_available_kmc floors_clean_kmc beds_clean_kmc
    remark_kmc""".split()

ANSWERS = ", ".join(ANSWER_NAMES)
ROOM_ANSWERS = ", ".join(HYGIENE_NAMES + KMC_NAMES)
CHECKLIST_COLUMNS = f"""_index, site_id, form_start, form_end, observer_id, hospital_code, unit_code, visit_time,
    {ANSWERS}, _id, _uuid, _submission_time, _validation_status, _tags"""

HOSPITAL_LABEL = (
    "CASE hospital_code WHEN 1 THEN 'Hospital A' WHEN 2 THEN 'Hospital B' END"
)
UNIT_LABEL = (
    "CASE unit_code WHEN 1 THEN 'L & D' WHEN 2 THEN 'NICU' WHEN 3 THEN 'KMC' END"
)
WEEK = "(dayofyear(date_visit) - 1) // 7 + 1"
WEEK_MIDPOINT = f"make_date(year(date_visit), 1, 4) + CAST(7 * ({WEEK} - 1) AS INTEGER)"
PLOTTED_MIDPOINT = (
    f"CASE WHEN year(date_visit) IN (2023, 2024) THEN {WEEK_MIDPOINT} END"
)
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}([ T]([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def same(left: str, right: str, columns: str) -> str:
    return expand_template(
        f"{left}.@ IS NOT DISTINCT FROM {right}.@", columns.split(", "), " AND "
    )


def cell(expr: str) -> str:
    return f"nullif(trim({expr}, ' ' || chr(9)), '')"


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({cell(expr)}, '{NUMBER_PATTERN}') THEN TRY_CAST({cell(expr)} AS DOUBLE) END"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    parsed = f"CASE WHEN regexp_full_match({cell(expr)}, '[+-]?[0-9]+') THEN TRY_CAST({cell(expr)} AS {data_type}) END"
    return f"coalesce({parsed}, TRY_CAST(trunc({number(expr)}) AS {data_type}))"


def parse_timestamp(expr: str) -> str:
    parsed = f"try_strptime(translate({cell(expr)}, '/T', '- '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])"
    return f"CASE WHEN regexp_full_match({cell(expr)}, '{TIMESTAMP_PATTERN}') AND {cell(expr)} NOT LIKE '0000%' THEN {parsed} END"


def excel_serial_to_timestamp(days: str) -> str:
    milliseconds = f"TRY_CAST(round(({days} - 25569) * 86400000) AS BIGINT)"
    return f"CASE WHEN {days} BETWEEN 1 AND 2958465 THEN epoch_ms({milliseconds}) END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def value_count(column: str) -> str:
    return f"len(list_distinct(list(struct_pack(held := {column}))))"


def value_list(column: str, order_by: str = "_index") -> str:
    values = f"list(CAST({column} AS VARCHAR) ORDER BY {order_by})"
    distinct = f"list_filter({values}, lambda value, place: list_position({values}, value) = place)"
    return f"array_to_string(list_transform({distinct}, lambda value: coalesce(value, 'NA')), ', ')"


def id_aggregates(uuid: str = "_uuid", index: str = "_index") -> str:
    return f"""count(*) AS submissions, {value_count(uuid)} AS uuid_count, {value_list(uuid)} AS uuids,
        {value_count(index)} AS index_count, {value_list(index)} AS indexes"""


def discrepancy_aggregates(
    columns: Iterable[str] = COMPARED_NAMES, condition: str = "true"
) -> str:
    case_exprs = expand_template(
        f"CASE WHEN {condition} AND {value_count('@')} > 1 THEN '@' END", columns
    )
    column_list = f"nullif(concat_ws(', ', {case_exprs}), '')"
    return f"len(string_split({column_list}, ', ')) AS col_discrep_count, {column_list} AS col_discrep"


def unpivot(
    table: str,
    columns: Iterable[str],
    name_col: str,
    value_col: str,
    data_type: str = "VARCHAR",
) -> str:
    select_template = f"SELECT *, '@' AS {name_col}, CAST(@ AS {data_type}) AS {value_col} FROM {table}"
    return f"({expand_template(select_template, columns, ' UNION ALL ')})"


def labelled(table: str) -> str:
    return f"""(SELECT *, {HOSPITAL_LABEL} AS hospital, {UNIT_LABEL} AS unit, CAST(visit_time AS DATE) AS date_visit,
        {parse_timestamp("_submission_time")} AS upload_time FROM {table})"""


def judged(table: str) -> str:
    return f"""(SELECT *, row_number() OVER visit > 1 AS superseded, first_value(_index) OVER visit AS kept_index
        FROM {labelled(table)}
        WINDOW visit AS (PARTITION BY {VISIT_KEY} ORDER BY upload_time DESC NULLS LAST, _index))"""


def without_oldest(rooms: str) -> str:
    return f"""(SELECT * FROM {rooms} ANTI JOIN (
        SELECT r.sheet, min(r._index) AS _index
        FROM {rooms} r JOIN (
            SELECT min(_parent_index) AS parent, room_number FROM {rooms} GROUP BY {ROOM_KEY}
            HAVING count(*) > 1 AND {value_count("_parent_index")} = 1
        ) repeated ON r._parent_index = repeated.parent AND {same("r", "repeated", "room_number")}
        GROUP BY r.sheet, r._parent_index, r.room_number
    ) USING (sheet, _index))"""


def keep_latest_rooms(
    rooms: str, order_by: str = "_index DESC", exempt: str = "_parent_index IS NULL"
) -> str:
    return f"""(SELECT * FROM {rooms} QUALIFY room_number IS NULL OR {exempt}
        OR row_number() OVER (PARTITION BY sheet, _parent_index, hospital, unit, room_number ORDER BY {order_by}) = 1)"""


def explode_list_items(table: str) -> str:
    parsed_index = parse_integer(f"regexp_extract(item, '{NUMBER_PATTERN}')")
    return f"""(SELECT * EXCLUDE (site_id), {parsed_index} AS _index FROM (
        SELECT *, unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no
        FROM (SELECT *, regexp_split_to_array(index_list, '[,;]') AS items FROM {table}) WHERE len(items) > 1))"""


LABELLED_CTE = f"WITH labelled AS {labelled('checklists')}"
SUPERSEDED_FLAG_CTE = f"WITH judged AS {judged('checklists')}"

UNIONED_ROOMS = """(
    SELECT 'hygiene_rooms' AS sheet, *, coalesce(room_a_nicu, room_b_nicu, room_a_ld, room_b_ld) AS room_number,
        CASE WHEN room_a_nicu IS NOT NULL THEN 'Hospital A' WHEN room_b_nicu IS NOT NULL THEN 'Hospital B'
             WHEN room_a_ld IS NOT NULL THEN 'Hospital A' WHEN room_b_ld IS NOT NULL THEN 'Hospital B' END AS hospital,
        CASE WHEN coalesce(room_a_nicu, room_b_nicu) IS NOT NULL THEN 'NICU'
             WHEN coalesce(room_a_ld, room_b_ld) IS NOT NULL THEN 'L & D' END AS unit
    FROM hygiene_rooms
    UNION ALL BY NAME
    SELECT 'kmc_rooms' AS sheet, *, coalesce(room_a, room_b) AS room_number, 'KMC' AS unit,
        CASE WHEN room_a IS NOT NULL THEN 'Hospital A' WHEN room_b IS NOT NULL THEN 'Hospital B' END AS hospital
    FROM kmc_rooms)"""

PARENT_JOIN_CONDITION = f"""r._parent_index = c._index AND r._submission__uuid IS NOT DISTINCT FROM c._uuid
    AND {same("r", "c", "hospital, unit")}"""

# CTEs: checklists with the superseded flag, room rows with their visit date, and rooms left after the cascade delete.
ROOMS_CTE = f"""{SUPERSEDED_FLAG_CTE},
rooms AS (SELECT r.*, c.date_visit FROM {UNIONED_ROOMS} r LEFT JOIN judged c ON {PARENT_JOIN_CONDITION}),
remaining AS (SELECT r.* FROM rooms r ANTI JOIN judged c ON r._parent_index = c._index AND c.superseded)"""

PARENT_ID_AGGREGATES = id_aggregates("_submission__uuid", "_parent_index")
ROOM_DISCREPANCIES = discrepancy_aggregates(
    HYGIENE_NAMES + KMC_NAMES[:4], "room_number IS NOT NULL"
)

LIST_ITEMS = explode_list_items("review_lists")

LATEST_EDITS = """(SELECT * FROM checklist_edits
    QUALIFY row_number() OVER (PARTITION BY _index ORDER BY edit_id DESC) = 1)"""
