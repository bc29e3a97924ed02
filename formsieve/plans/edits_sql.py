"""DuckDB SQL reference queries for the edit jobs. Each fully recomputes the before and after states."""

from formsieve.plans import shared_sql as sql

_EDITED_CTE = f"""WITH edited AS (
    SELECT *, CAST(NULL AS BIGINT) AS last_edit_id FROM checklists ANTI JOIN checklist_edits USING (_index)
    UNION ALL SELECT {sql.CHECKLIST_COLUMNS}, edit_id FROM {sql.LATEST_EDITS} WHERE NOT is_deleted)"""
_BEFORE_AFTER_CTES = f"{_EDITED_CTE}, earlier AS {sql.judged('checklists')}, later AS {sql.judged('edited')}"

EDITED_CHECKLISTS = f"{_EDITED_CTE} SELECT * FROM edited"

_LAST_KNOWN_KEY = sql.expand_template(
    "CASE WHEN a._index IS NULL THEN b.@ ELSE a.@ END AS @", sql.VISIT_KEY.split(", ")
)
_ROW_CHANGED = sql.expand_template(
    "a.@ IS DISTINCT FROM b.@", sql.CHECKLIST_COLUMNS.replace(",", " ").split(), " OR "
)
CLEANED_CHANGES = f"""{_BEFORE_AFTER_CTES}
SELECT coalesce(a._index, b._index) AS _index,
    CASE WHEN b._index IS NULL AND NOT a.superseded THEN 'added'
         WHEN b.superseded AND NOT a.superseded THEN 'restored'
         WHEN NOT b.superseded AND a._index IS NULL THEN 'deleted'
         WHEN NOT b.superseded AND a.superseded THEN 'superseded'
         WHEN NOT b.superseded AND ({_ROW_CHANGED}) THEN 'updated' END AS change_kind,
    {_LAST_KNOWN_KEY}
FROM earlier b FULL JOIN later a ON a._index = b._index WHERE change_kind IS NOT NULL"""

_REPORT = f"SELECT {sql.VISIT_KEY}, {sql.id_aggregates()}, {sql.discrepancy_aggregates()} FROM @ GROUP BY {sql.VISIT_KEY}"
REPORT_CHANGES = f"""{_BEFORE_AFTER_CTES}
SELECT {sql.expand_template("coalesce(a.@, b.@) AS @", sql.VISIT_KEY.split(", "))},
    coalesce(b.submissions, 0) AS submissions_before, coalesce(a.submissions, 0) AS submissions_after,
    b.indexes AS indexes_before, a.indexes AS indexes_after,
    b.col_discrep AS col_discrep_before, a.col_discrep AS col_discrep_after
FROM ({sql.expand_template(_REPORT, ["earlier"])}) b
FULL JOIN ({sql.expand_template(_REPORT, ["later"])}) a ON {sql.same("a", "b", sql.VISIT_KEY)}
WHERE NOT ({sql.same("a", "b", "submissions, indexes, col_discrep")})"""

CASCADE_CHANGES = f"""{_BEFORE_AFTER_CTES}
SELECT sheet, r._index, r.site_id, _parent_index,
    CASE WHEN b.superseded THEN 'restored' ELSE 'removed' END AS change_kind
FROM {sql.UNIONED_ROOMS} r
LEFT JOIN earlier b ON b._index = r._parent_index
LEFT JOIN later a ON a._index = r._parent_index
LEFT JOIN {sql.LATEST_EDITS} e ON e._index = r._parent_index
WHERE (b.superseded IS TRUE) <> (a.superseded IS TRUE OR e.is_deleted IS TRUE)"""

CHANGE_LOG = f"""WITH versions AS (
    SELECT DISTINCT * FROM checklist_edits UNION ALL BY NAME SELECT *, false AS is_deleted FROM checklists)
SELECT edit_id, column_name, _index, edited_at,
    CASE WHEN is_deleted THEN 'delete' WHEN NOT lag(is_deleted) OVER history THEN 'update' ELSE 'insert' END
        AS change_kind,
    lag(new_value) OVER history AS old_value, new_value
FROM (SELECT *, CASE WHEN NOT is_deleted THEN content END AS new_value
      FROM {sql.unpivot("versions", sql.COMPARED_NAMES, "column_name", "content")})
WINDOW history AS (PARTITION BY _index, column_name ORDER BY edit_id NULLS FIRST)
QUALIFY edit_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
