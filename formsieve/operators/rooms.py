"""Duplicate auditing and cleaning for a form's room sheets, configured by its :class:`FormSpec`.

``sheets`` maps sheet names to DataFrames. ``rooms`` is the union of the room sheets, with the branch
columns collapsed into labels and a room number.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import (
    col,
    columns_except,
    quote_columns,
    quoted,
    require_no_column_collisions,
)
from formsieve.functions.labels import label_first_present, recode
from formsieve.operators.audit import (
    DISCREPANCY_COLUMNS,
    AuditFunction,
    audit_duplicates,
    index_list,
    uuid_list,
)
from formsieve.operators.groups import (
    distinct_keep_last,
    prefiltered_keep_last,
    with_group_aggregates,
)
from formsieve.operators.joins import bloom_anti_joins, left_join, semi_join
from formsieve.operators.lists import ValueList
from formsieve.operators.reshape import union_by_name
from formsieve.operators.resolve import KEPT, SUPERSEDED, cascade_deletes
from formsieve.operators.submissions import (
    mark_superseded_submissions,
    build_parent_lookup,
)
from formsieve.sources.scratch import checkpoint, stash
from formsieve.sources.tables import Bundle
from formsieve.spec import (
    ROOM_NUMBER,
    SHEET,
    UPLOAD_TIME,
    VISIT_DAY,
    FormSpec,
    RoomSheet,
)

Sheets = Mapping[str, DataFrame]

# A drop-in replacement for :func:`with_parent`.
ParentJoin = Callable[[DataFrame, DataFrame, FormSpec, Sequence[str]], DataFrame]

OLD_PARENT = "old_parent_index"


def room_number(sheet: RoomSheet) -> Column:
    """Return the first non-null value among the sheet's branch columns."""
    return F.coalesce(*quote_columns(sheet.branches))


def room_labels(sheet: RoomSheet, spec: FormSpec) -> dict[str, Column]:
    """Derive each label from the sheet's constants or its first non-null branch column."""
    labels = {}
    for name in spec.label_names:
        inferred = label_first_present(
            {column: branch.get(name) for column, branch in sheet.branches.items()}
        )
        labels[name] = (
            F.lit(sheet.constants[name])
            if name in sheet.constants
            else inferred.cast("string")
        )
    return labels


def collapse_branches(df: DataFrame, sheet: RoomSheet, spec: FormSpec) -> DataFrame:
    """Replace the branch columns with the sheet name, labels and room number, and drop metadata columns."""
    derived = {
        SHEET: F.lit(sheet.name),
        **room_labels(sheet, spec),
        ROOM_NUMBER: room_number(sheet),
    }
    metadata_cols = spec.room_metadata.resolve(df.columns) if spec.room_metadata else []
    other_cols = columns_except(df.columns, [*sheet.branches, *metadata_cols])
    require_no_column_collisions(other_cols, derived, sheet.name)
    return df.select(
        *(expr.alias(name) for name, expr in derived.items()),
        *quote_columns(other_cols),
    )


def stack_rooms(sheets: Sheets, spec: FormSpec) -> DataFrame:
    """Union all room sheets by column name, filling missing answer columns with null."""
    return union_by_name(
        collapse_branches(sheets[sheet.name], sheet, spec) for sheet in spec.room_sheets
    )


def visit_date_join_key(spec: FormSpec) -> list[str]:
    """Return the join key (ids and labels) used to look up a room row's visit date from its submission."""
    return [*spec.parent_id, spec.parent_uuid, *spec.label_names]


def with_visit_date(rooms: DataFrame, parents: DataFrame, spec: FormSpec) -> DataFrame:
    """Add the visit date from ``parents``, a lookup table that must be unique on :func:`visit_date_join_key`.

    Orphans and rows whose uuid or labels differ from their parent's are kept with a null date.
    """
    return left_join(
        rooms,
        parents.select(*quote_columns(visit_date_join_key(spec)), VISIT_DAY),
        visit_date_join_key(spec),
    )


def combine_children(tables: Sheets, spec: FormSpec) -> DataFrame:
    """Union a dataset's room sheets and add visit dates from its submissions."""
    return with_visit_date(
        stack_rooms(tables, spec), build_parent_lookup(tables[spec.sheet], spec), spec
    )


def with_parent(
    rooms: DataFrame, submissions: DataFrame, spec: FormSpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from each row's submission as a ``parent`` struct, which is null for orphans."""
    parents = submissions.select(
        *quote_columns(spec.row_id), F.struct(*quote_columns(columns)).alias("parent")
    )
    return left_join(rooms, parents, spec.parent_link)


def compute_parent_status(
    tables: Sheets, spec: FormSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute and checkpoint each submission's dedup status, with ``columns`` and the fields room joins need."""
    return checkpoint(
        mark_superseded_submissions(
            tables[spec.sheet], spec, [spec.uuid, *columns]
        ).drop(UPLOAD_TIME, KEPT)
    )


def mark_superseded_rooms(
    sheets: Sheets, parent_status: DataFrame, spec: FormSpec
) -> DataFrame:
    """Union the room sheets, adding the visit date and a ``superseded`` flag for rows to cascade-delete.

    A single join supplies both columns. ``parent_status`` comes from :func:`compute_parent_status`.
    """
    return _join_parent_status(
        stack_rooms(sheets, spec),
        {name: col(name) for name in spec.label_names},
        parent_status,
        spec,
    )


def get_remaining_sheets(
    sheets: Sheets,
    parent_status: DataFrame,
    spec: FormSpec,
    join: ParentJoin = with_parent,
) -> Bundle:
    """Apply cascade deletes and add visit dates per sheet. The union of the results equals :func:`get_remaining_rooms`."""
    flagged_sheets = {
        sheet.name: _join_parent_status(
            sheets[sheet.name],
            room_labels(sheet, spec),
            _prune_status_for_sheet(sheet, parent_status, spec),
            spec,
            join,
        )
        for sheet in spec.room_sheets
    }
    return {
        name: rooms.filter(f"NOT {SUPERSEDED}").drop(SUPERSEDED)
        for name, rooms in flagged_sheets.items()
    }


def _prune_status_for_sheet(
    sheet: RoomSheet, parent_status: DataFrame, spec: FormSpec
) -> DataFrame:
    """Null out the uuid, which dominates row size, for parents that cannot supply a visit date to ``sheet``."""
    can_supply_date = ~col(SUPERSEDED).eqNullSafe(True)
    for name in spec.label_names:
        labels = [
            label_map.get(name)
            for label_map in (sheet.constants, *sheet.branches.values())
        ]
        can_supply_date &= F.isnull(col(name)) | col(name).isin(labels)
    return parent_status.withColumn(spec.uuid, F.when(can_supply_date, col(spec.uuid)))


def _join_parent_status(
    rooms: DataFrame,
    labels: Mapping[str, Column],
    parent_status: DataFrame,
    spec: FormSpec,
    join: ParentJoin = with_parent,
) -> DataFrame:
    require_no_column_collisions(rooms.columns, [VISIT_DAY, SUPERSEDED], "a room sheet")
    match_cols = {spec.uuid: col(spec.parent_uuid), **labels}
    parent = col("parent")
    matches_parent = reduce(
        and_,
        (room_col.eqNullSafe(parent[name]) for name, room_col in match_cols.items()),
    )
    status_cols = {
        VISIT_DAY: F.when(matches_parent, parent[VISIT_DAY]),
        SUPERSEDED: parent[SUPERSEDED].eqNullSafe(True),
    }
    return (
        join(rooms, parent_status, spec, [*match_cols, *status_cols])
        .withColumns(status_cols)
        .drop("parent")
    )


def get_remaining_rooms(
    sheets: Sheets, parent_status: DataFrame, spec: FormSpec
) -> DataFrame:
    """Return the unioned room rows that remain after cascade deletes, with their visit dates."""
    return (
        mark_superseded_rooms(sheets, parent_status, spec)
        .filter(f"NOT {SUPERSEDED}")
        .drop(SUPERSEDED)
    )


def stack_remaining_rooms(tables: Sheets, spec: FormSpec) -> DataFrame:
    """Run :func:`get_remaining_rooms` without checkpointing the parent status. Intended for a single consumer."""
    return get_remaining_rooms(
        tables, mark_superseded_submissions(tables[spec.sheet], spec, [spec.uuid]), spec
    )


def cascade_delete_rooms(
    sheets: Sheets, deleted_ids: DataFrame, spec: FormSpec
) -> Bundle:
    """Remove rows whose parent submission is in ``deleted_ids`` from each room sheet. Orphans are kept."""
    return cascade_deletes(
        {name: sheets[name] for name in spec.room_sheet_names},
        deleted_ids,
        spec.parent_link,
    )


def build_room_duplicate_report(rooms: DataFrame, spec: FormSpec) -> DataFrame:
    """Return one row per room key with its parent submission ids. ``rooms`` must include the visit date."""
    return room_report(rooms, replace(spec, room_compared=None)).drop(
        *DISCREPANCY_COLUMNS
    )


def room_report(
    rooms: DataFrame,
    spec: FormSpec,
    *,
    stored: bool = False,
    audit: AuditFunction = audit_duplicates,
) -> DataFrame:
    """Extend :func:`build_room_duplicate_report` with the answer columns that differ between a room's entries.

    Rows with a null room number may describe different rooms, so they are never compared. The audit scans
    its input up to three times. Unless ``stored`` indicates that ``rooms`` is already materialized, the required
    columns are materialized first so the visit date join runs only once. Rooms from one visit share submission
    ids, so they are co-located to improve compression when the report is shuffled or written.
    """
    candidate_cols = (
        spec.room_compared.resolve(rooms.columns) if spec.room_compared else []
    )
    id_cols = [*spec.room_key, spec.index, spec.parent_index, spec.parent_uuid]
    compare_cols = columns_except(candidate_cols, id_cols)
    if not stored:
        rooms = stash(rooms.select(SHEET, *quote_columns([*id_cols, *compare_cols])))
    answers = {
        name: F.expr(f"IF({ROOM_NUMBER} IS NULL, NULL, {quoted(name)})")
        for name in compare_cols
    }
    audit_input, order_by = _with_sheet_order(rooms.withColumns(answers), spec)
    return audit(
        audit_input,
        spec.room_key,
        _parent_id_lists(spec),
        compare_cols,
        order_by,
        family=spec.visit_key,
    )


def find_duplicate_slots(rooms: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the slot (parent id and room number) of each duplicate room key whose entries all share one parent."""
    parent_col = quoted(spec.parent_index)
    is_duplicate = f"count(*) > 1 AND count({parent_col}) = count(*) AND min({parent_col}) = max({parent_col})"
    per_room = rooms.groupBy(*quote_columns(spec.room_key)).agg(
        F.expr(f"IF({is_duplicate}, min({parent_col}), NULL) AS {parent_col}")
    )
    return per_room.filter(f"{parent_col} IS NOT NULL").select(
        *quote_columns(spec.room_slot)
    )


def find_oldest_entries(
    rooms: DataFrame, slots: DataFrame, spec: FormSpec
) -> DataFrame:
    """Return the id of the earliest entry per sheet for each slot in ``slots``.

    A slot is only a parent id and a room number, so a duplicate in one sheet also matches a row with the
    same slot in another sheet, even if that row is not a duplicate.
    """
    grouped = semi_join(rooms, slots, spec.room_slot).groupBy(
        SHEET, *quote_columns(spec.room_slot)
    )
    return grouped.agg(F.min(col(spec.index)).alias(spec.index)).select(
        *quote_columns(spec.room_id)
    )


def find_oldest_duplicates(
    sheets: Sheets, parent_status: DataFrame, spec: FormSpec
) -> DataFrame:
    """Return the ids of the rows that the drop-oldest policy removes after cascade deletes.

    The slots all belong to submissions unaffected by cascade deletes, so entries are looked up in the raw sheets.
    """
    slots = find_duplicate_slots(get_remaining_rooms(sheets, parent_status, spec), spec)
    return find_oldest_entries(stack_rooms(sheets, spec), slots, spec)


def find_entries_to_delete(
    sheets: Sheets, parent_status: DataFrame, spec: FormSpec
) -> DataFrame:
    """Return the row ids removed by cascade deletes and then the drop-oldest policy, using one column-pruned scan."""
    required_cols = dict.fromkeys(
        [*spec.room_id, *spec.room_key, spec.parent_index, SUPERSEDED]
    )
    flagged = stash(
        mark_superseded_rooms(sheets, parent_status, spec).select(
            *quote_columns(required_cols)
        )
    )
    remaining = flagged.filter(f"NOT {SUPERSEDED}")
    oldest_ids = find_oldest_entries(
        remaining, find_duplicate_slots(remaining, spec), spec
    )
    return oldest_ids.unionByName(
        flagged.filter(SUPERSEDED).select(*quote_columns(spec.room_id))
    )


def remove_entries(sheets: Sheets, entry_ids: DataFrame, spec: FormSpec) -> Bundle:
    """Remove the rows that match ``entry_ids`` on sheet name and row id from each room sheet."""
    return {
        name: bloom_anti_joins(
            [sheets[name]], entry_ids.filter(col(SHEET) == name), spec.row_id
        )[0]
        for name in spec.room_sheet_names
    }


def keep_entries(sheets: Sheets, entry_ids: DataFrame, spec: FormSpec) -> Bundle:
    """Filter each room sheet to the rows that match ``entry_ids`` on sheet name and row id."""
    return {
        name: semi_join(sheets[name], entry_ids.filter(col(SHEET) == name), spec.row_id)
        for name in spec.room_sheet_names
    }


def entry_key(spec: FormSpec, sheet: RoomSheet | None = None) -> dict[str, Column]:
    """Build the dedup key for a room within a submission, for ``sheet`` or, if omitted, the unioned sheets.

    Rows with a null parent index or room number get a unique key. Key expressions get temporary column names.
    """
    room_number_col = room_number(sheet) if sheet else col(ROOM_NUMBER)
    location_cols = (
        room_labels(sheet, spec).values() if sheet else [SHEET, *spec.label_names]
    )
    fallback_id = F.when(
        F.isnull(room_number_col) | F.isnull(col(spec.parent_index)), col(spec.index)
    )
    return {
        f"__entry_{i}": col(value)
        for i, value in enumerate(
            [*spec.parent_id, room_number_col, fallback_id, *location_cols]
        )
    }


def keep_latest_entry(
    df: DataFrame, sheet: RoomSheet, spec: FormSpec, **extra_aggs: Column
) -> DataFrame:
    """Keep the latest entry per room and submission, plus all rows with a null room number or parent index."""
    return distinct_keep_last(
        df, list(entry_key(spec, sheet).values()), spec.index, **extra_aggs
    )


def keep_latest_entries(sheets: Sheets, spec: FormSpec) -> Bundle:
    """Deduplicate each room sheet independently, with the same result as :func:`keep_latest_entry`.

    Answer columns are not shuffled for rooms known to have a single entry.
    """
    return {
        sheet.name: prefiltered_keep_last(
            sheets[sheet.name], list(entry_key(spec, sheet).values()), spec.index
        )
        for sheet in spec.room_sheets
    }


def mark_latest(rooms: DataFrame, spec: FormSpec, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the unioned room rows that :func:`keep_latest_entries` would keep."""
    index, key = col(spec.index), entry_key(spec)
    with_max_index = with_group_aggregates(
        rooms.withColumns(key), list(key), {flag_col: F.max(index)}, row_id=[spec.index]
    )
    return with_max_index.withColumn(flag_col, col(flag_col) == index).drop(*key)


def reparent(
    df: DataFrame, parent_mapping: DataFrame, sheet: RoomSheet, spec: FormSpec
) -> DataFrame:
    """Reassign rooms to other submissions, then deduplicate, preferring entries not reassigned and then the latest.

    ``parent_mapping`` contains every submission id and a ``links`` struct with the new foreign key values for
    its rooms, or null if they are unchanged. All orphans are kept. Adds ``old_parent_index``.
    """
    links = col("parent")["links"]
    updated_links = {
        name: F.when(F.isnull(links), col(name)).otherwise(links[name])
        for name in parent_mapping.schema["links"].dataType.names
    }
    reparented = with_parent(df, parent_mapping, spec, ["links"]).withColumns(
        {
            **updated_links,
            OLD_PARENT: col(spec.parent_index),
            "__orphan": F.when(F.isnull("parent"), col(spec.index)),
        }
    )
    precedence = F.struct(
        col(OLD_PARENT).eqNullSafe(col(spec.parent_index)), col(spec.index)
    )
    dedup_key = [*entry_key(spec, sheet).values(), "__orphan"]
    return distinct_keep_last(reparented.drop("parent"), dedup_key, precedence).drop(
        "__orphan"
    )


def _parent_id_lists(spec: FormSpec) -> list[ValueList]:
    return [uuid_list(spec.parent_uuid), index_list(spec.parent_index)]


def _with_sheet_order(rooms: DataFrame, spec: FormSpec) -> tuple[DataFrame, list[str]]:
    """Add the sheet's position in the form as the leading sort key, since an index only orders rows within a sheet."""
    sheet_positions = {
        name: position for position, name in enumerate(spec.room_sheet_names)
    }
    return rooms.withColumn("__sheet_no", recode(SHEET, sheet_positions)), [
        "__sheet_no",
        spec.index,
    ]
