"""DuckDB SQL reference query for the diff after republishing with edits. Cleans both versions in full."""

from formsieve.plans import shared_sql as sql
from formsieve.plans.edits_sql import EDITED_CHECKLISTS


def _published_dataset_sql(submissions: str, rooms: str) -> str:
    remaining_rooms = f"(FROM {rooms} r ANTI JOIN {submissions} c ON r._parent_index = c._index AND c.superseded)"
    return f"""(SELECT 'checklists' AS sheet, {sql.CHECKLIST_COLUMNS} FROM {submissions} WHERE NOT superseded
        UNION ALL BY NAME SELECT sheet, _index FROM {sql.keep_latest_rooms(remaining_rooms)})"""


_UNDELETED_ROOMS = f"(FROM {sql.UNIONED_ROOMS} s ANTI JOIN {sql.LATEST_EDITS} e ON s._parent_index = e._index AND e.is_deleted)"
_CHANGED_COLUMN_NAMES = sql.expand_template(
    "CASE WHEN a.@ IS DISTINCT FROM b.@ THEN '@' END",
    sql.CHECKLIST_COLUMNS.replace(",", " ").split(),
)

REPUBLISHED_CHANGES = f"""WITH earlier AS {sql.judged("checklists")}, later AS {sql.judged(f"({EDITED_CHECKLISTS})")}
SELECT coalesce(a.sheet, b.sheet) AS sheet, coalesce(a._index, b._index) AS _index,
    CASE WHEN b._index IS NULL THEN 'added' WHEN a._index IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(', ', {_CHANGED_COLUMN_NAMES}) END AS changed_columns
FROM {_published_dataset_sql("earlier", sql.UNIONED_ROOMS)} b
FULL JOIN {_published_dataset_sql("later", _UNDELETED_ROOMS)} a ON a.sheet = b.sheet AND a._index = b._index
WHERE changed_columns IS DISTINCT FROM ''"""
