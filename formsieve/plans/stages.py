"""The four workflow stages for any form: audit, deduplicate and cascade delete, audit rooms, deduplicate rooms.

Each stage maps DataFrames to a bundle of DataFrames. :func:`run_workflow` chains the stages and writes their output.
"""

from collections.abc import Mapping
from contextlib import ExitStack
from enum import StrEnum

from pyspark.sql import DataFrame

from formsieve.functions.columns import ColumnOrName, SchemaError, require_columns
from formsieve.operators import rooms as room_ops
from formsieve.operators.audit import (
    DISCREPANCY_COLUMNS,
    SORT_AGGREGATE_CONF,
    filtered_audit,
)
from formsieve.operators.bucketed_rooms import BUCKETED_JOIN_CONF, BucketedRooms
from formsieve.operators.joins import bloom_anti_joins
from formsieve.operators.resolve import SUPERSEDED
from formsieve.operators.review import get_flagged_slots
from formsieve.operators.sorting import (
    descending,
    number_sorted,
    sort_by_bytes,
    sort_rows,
)
from formsieve.operators.submissions import (
    keep_latest,
    submission_report,
    get_superseded_ids,
)
from formsieve.session import unless_configured
from formsieve.sources import files
from formsieve.sources.scratch import new_scratch_dir, stash
from formsieve.sources.tables import (
    Bundle,
    draft_bundle,
    run_concurrently,
    write_bundle,
)
from formsieve.spec import VISIT_DAY, FormSpec

RoomSheets = Mapping[str, DataFrame] | BucketedRooms

GROUP_ID = "group_id"

# The report columns that hold id lists, and the approximate number of bytes each submission adds to them.
_LISTS, _BYTES_PER_ID = ["uuids", "indexes"], 48


class RoomPolicy(StrEnum):
    """Deduplication policy for a room that appears more than once in a submission."""

    DROP_OLDEST = "drop_oldest"
    KEEP_LATEST = "keep_latest"


def validate_dataset(tables: Mapping[str, DataFrame], spec: FormSpec) -> None:
    """Raise a :class:`SchemaError` if any table or column required by the four stages is missing."""
    missing = [name for name in spec.all_sheets if name not in tables]
    if missing:
        raise SchemaError(f"the dataset lacks the table(s) {', '.join(missing)}")
    for name in spec.all_sheets:
        require_columns(tables[name].columns, spec.needed_columns(name), name)
    require_columns(
        tables[spec.sheet].columns,
        [spec.compared.first, spec.compared.last],
        spec.sheet,
    )
    if spec.room_sheets:
        range_bounds = (
            [spec.room_compared.first, spec.room_compared.last]
            if spec.room_compared
            else []
        )
        require_columns(
            room_ops.stack_rooms(tables, spec).columns,
            range_bounds,
            "the stack of room sheets",
        )


def submission_reports(submissions: DataFrame, spec: FormSpec) -> Bundle:
    """Stage one: report duplicates (largest group first) and their discrepancies (highest count first)."""
    report = _materialize_report(
        submission_report(submissions, spec, audit=filtered_audit)
    )
    return _build_sorted_reports(
        report, [descending("submissions"), VISIT_DAY, *spec.ward], "submission"
    )


def deduplicate_submissions(submissions: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the latest submission for each visit key, in sheet order."""
    return sort_rows(keep_latest(submissions, spec), spec.row_id)


def cascaded_rooms(tables: Mapping[str, DataFrame], spec: FormSpec) -> Bundle:
    """Remove the child rows of superseded submissions from the room sheets."""
    if not spec.room_sheets:
        return {}
    return room_ops.cascade_delete_rooms(
        tables, stash(get_superseded_ids(tables[spec.sheet], spec)), spec
    )


def clean_sheets(
    tables: Mapping[str, DataFrame], spec: FormSpec, delete_ids: DataFrame | None = None
) -> Bundle:
    """Stage two: remove the submissions in ``delete_ids`` (by default the superseded ones) and their room rows."""
    delete_ids = stash(
        get_superseded_ids(tables[spec.sheet], spec)
        if delete_ids is None
        else delete_ids
    )
    return {
        spec.sheet: _exclude_submissions(tables[spec.sheet], delete_ids, spec),
        **room_ops.cascade_delete_rooms(tables, delete_ids, spec),
    }


def room_reports(rooms: DataFrame, spec: FormSpec) -> Bundle:
    """Stage three: report duplicates and discrepancies in ``rooms``, which must include the visit date.

    Ties are sorted by the most granular label first.
    """
    return _build_sorted_room_reports(
        _materialize_report(room_ops.room_report(rooms, spec, audit=filtered_audit)),
        spec,
    )


def deduplicate_room_sheets(
    sheets: RoomSheets, report: DataFrame, spec: FormSpec, policy: RoomPolicy
) -> Bundle:
    """Stage four: after the cascade delete, apply ``policy`` to the duplicates listed in the room ``report``."""
    is_bucketed = isinstance(sheets, BucketedRooms)
    single_parent_groups = report.filter("index_count = 1")
    if policy == RoomPolicy.KEEP_LATEST:
        return (
            sheets.latest_entries()
            if is_bucketed
            else room_ops.keep_latest_entries(sheets, spec)
        )
    if is_bucketed:
        return sheets.without_oldest(
            get_flagged_slots(single_parent_groups, "indexes", spec)
        )
    return without_oldest(sheets, single_parent_groups, spec)


def without_oldest(
    sheets: Mapping[str, DataFrame], report: DataFrame, spec: FormSpec
) -> Bundle:
    """Drop the oldest room entry of each duplicate group in ``report`` that comes from a single submission."""
    oldest = room_ops.find_oldest_entries(
        room_ops.stack_rooms(sheets, spec),
        get_flagged_slots(report, "indexes", spec),
        spec,
    )
    return room_ops.remove_entries(sheets, stash(oldest), spec)


def run_workflow(
    tables: Mapping[str, DataFrame],
    spec: FormSpec,
    output_dir: str,
    policy: str = RoomPolicy.DROP_OLDEST,
    bucketed: BucketedRooms | None = None,
) -> Bundle:
    """Run all four stages, overwriting existing output, and return the final tables as written.

    Three bundles are written to ``output_dir``: ``reports``, ``cleaned`` (after stage two) and ``final``. None is
    replaced until every table in all three is written. Each stage reads the previous stage's materialized output,
    so losing an executor recomputes at most one stage. Submissions are ranked once, and a single join per room sheet
    both applies the cascade delete and adds the visit date. Steps with no downstream dependents run concurrently
    with the rest.

    If ``bucketed`` room sheets are provided, the cascade delete, date lookup and deduplication run within each bucket.
    """
    policy = RoomPolicy(policy)
    validate_dataset(tables, spec)
    spark = tables[spec.sheet].sparkSession

    def clean_tables() -> None:
        parent_status = room_ops.compute_parent_status(tables, spec)
        latest_submissions = _exclude_submissions(
            tables[spec.sheet], parent_status.filter(SUPERSEDED), spec
        )
        steps = {
            "submissions": lambda: final.write(
                cleaned.write({spec.sheet: latest_submissions})
            ),
            "rooms": lambda: clean_rooms(parent_status) if spec.room_sheets else None,
            "others": lambda: final.write(
                {name: tables[name] for name in spec.other_sheets}
            ),
        }
        run_concurrently(spark, steps)

    def clean_rooms(parent_status: DataFrame) -> None:
        dated_sheets, sheets_to_clean = _materialize_cascaded_sheets(
            bucketed or tables, parent_status, spec
        )
        cascaded_sheets = {
            name: rooms.drop(VISIT_DAY) for name, rooms in dated_sheets.items()
        }
        unioned_rooms = room_ops.stack_rooms(dated_sheets, spec)
        report = _materialize_report(
            room_ops.room_report(unioned_rooms, spec, stored=True, audit=filtered_audit)
        )
        steps = {
            "reports": lambda: reports.write(_build_sorted_room_reports(report, spec)),
            "final": lambda: final.write(
                deduplicate_room_sheets(sheets_to_clean, report, spec, policy)
            ),
            "cascaded": lambda: cleaned.write(cascaded_sheets),
        }
        run_concurrently(spark, steps)

    # The audits run concurrently, so their Spark config must stay in effect until both have finished.
    conf = SORT_AGGREGATE_CONF | (BUCKETED_JOIN_CONF if bucketed else {})
    with ExitStack() as stack, unless_configured(spark, conf):
        bundle_dirs = (
            files.join(output_dir, name) for name in ("final", "cleaned", "reports")
        )
        final, cleaned, reports = (
            stack.enter_context(draft_bundle(spark, path)) for path in bundle_dirs
        )
        steps = {
            "audit": lambda: reports.write(
                submission_reports(tables[spec.sheet], spec)
            ),
            "clean": clean_tables,
        }
        run_concurrently(spark, steps)
    final_tables = final.published()
    return {name: final_tables[name] for name in spec.all_sheets}


def _materialize_cascaded_sheets(
    sheets: RoomSheets, parent_status: DataFrame, spec: FormSpec
) -> tuple[Bundle, RoomSheets]:
    """Apply the cascade delete and materialize the remaining room rows.

    Return the sheets both as a plain bundle with the visit date and in their input layout without it.
    """
    scratch_dir = new_scratch_dir(parent_status.sparkSession, "rooms")
    if isinstance(sheets, BucketedRooms):
        bucketed = sheets.remaining(parent_status).stored_in(scratch_dir)
        return bucketed.plain(), bucketed.without(VISIT_DAY)
    dated_sheets = write_bundle(
        room_ops.get_remaining_sheets(sheets, parent_status, spec), scratch_dir
    )
    return dated_sheets, {
        name: rooms.drop(VISIT_DAY) for name, rooms in dated_sheets.items()
    }


def _materialize_report(report: DataFrame) -> DataFrame:
    with unless_configured(report.sparkSession, SORT_AGGREGATE_CONF):
        return stash(report)


def _exclude_submissions(
    submissions: DataFrame, delete_ids: DataFrame, spec: FormSpec
) -> DataFrame:
    return sort_rows(
        bloom_anti_joins([submissions], delete_ids, spec.row_id)[0], spec.row_id
    )


def _build_sorted_room_reports(report: DataFrame, spec: FormSpec) -> Bundle:
    order_by = [
        descending("uuid_count"),
        *dict.fromkeys([*spec.label_names[-1:], *spec.room_key]),
    ]
    return _build_sorted_reports(report, order_by, "room")


def _build_sorted_reports(
    report: DataFrame, order_by: list[ColumnOrName], prefix: str
) -> Bundle:
    """Build the sorted duplicate and discrepancy reports from a materialized ``report``.

    Both put the largest groups first, so the sort partitions are balanced by byte size to avoid skew.
    """
    duplicates = sort_by_bytes(
        report.drop(*DISCREPANCY_COLUMNS), order_by, _LISTS, _BYTES_PER_ID
    )
    discrepancies = sort_by_bytes(
        report, [descending("col_discrep_count"), *order_by], _LISTS, _BYTES_PER_ID
    )
    return {
        f"{prefix}_duplicates": duplicates,
        f"{prefix}_report": number_sorted(discrepancies, GROUP_ID),
    }
