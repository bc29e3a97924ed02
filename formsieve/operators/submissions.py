"""Duplicate auditing and cleaning for a form's submissions, configured by its :class:`FormSpec`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from formsieve.functions.columns import (
    ColumnOrName,
    columns_except,
    quote_columns,
    require_no_column_collisions,
)
from formsieve.functions.labels import recode
from formsieve.functions.parsing import as_timestamp
from formsieve.operators.audit import (
    AuditFunction,
    audit_duplicates,
    index_list,
    uuid_list,
)
from formsieve.operators.groups import (
    distinct_keep_first,
    earliest_per_group,
    latest_per_group,
)
from formsieve.operators.resolve import SUPERSEDED, with_dedup_status
from formsieve.spec import UPLOAD_TIME, VISIT_DAY, FormSpec


def derived_columns(submissions: DataFrame, spec: FormSpec) -> dict[str, Column]:
    """Return the label, visit date and upload time expressions, keyed by output column name."""
    schema = submissions.schema
    return {
        **{label.name: recode(label.column, label.codes) for label in spec.labels},
        VISIT_DAY: as_timestamp(schema[spec.visit_time]).cast("date"),
        UPLOAD_TIME: as_timestamp(schema[spec.submission_time]),
    }


def label_submissions(submissions: DataFrame, spec: FormSpec) -> DataFrame:
    """Add the labels, visit date and upload time. Unknown codes and unparseable values become null."""
    derived = derived_columns(submissions, spec)
    require_no_column_collisions(submissions.columns, derived, spec.sheet)
    return submissions.withColumns(derived)


def compared_columns(submissions: DataFrame, spec: FormSpec) -> list[str]:
    """Return the columns to compare across duplicate submissions, always excluding ids and the visit time."""
    return columns_except(
        spec.compared.resolve(submissions.columns),
        [spec.index, spec.uuid, spec.visit_time],
    )


def submission_report(
    submissions: DataFrame,
    spec: FormSpec,
    order_by: str | None = None,
    audit: AuditFunction = audit_duplicates,
) -> DataFrame:
    """Return one row per visit key, with its submission ids and the columns that have conflicting values."""
    return audit(
        label_submissions(submissions, spec),
        spec.visit_key,
        [uuid_list(spec.uuid), index_list(spec.index)],
        compared_columns(submissions, spec),
        [order_by or spec.index],
    )


def keep_latest(submissions: DataFrame, spec: FormSpec) -> DataFrame:
    """Keep the latest upload per visit key, returning exactly the input columns."""
    return latest_per_group(submissions, *_key_and_time(submissions, spec), spec.index)


def keep_earliest(submissions: DataFrame, spec: FormSpec) -> DataFrame:
    """Keep the earliest upload per visit key, returning exactly the input columns."""
    return earliest_per_group(
        submissions, *_key_and_time(submissions, spec), spec.index
    )


def get_latest_visits(
    submissions: DataFrame,
    spec: FormSpec,
    columns: Sequence[str] = (),
    **extra_aggs: Column
) -> DataFrame:
    """Return the id, upload time and ``columns`` of the latest upload per visit key, plus ``extra_aggs``."""
    return latest_per_group(
        _select_dedup_columns(submissions, spec, columns),
        spec.visit_key,
        UPLOAD_TIME,
        spec.index,
        **extra_aggs
    )


def mark_superseded_submissions(
    submissions: DataFrame,
    spec: FormSpec,
    columns: Sequence[str] = (),
    kept_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each submission's id, visit key, upload time and ``columns``, with its dedup status.

    See :func:`formsieve.operators.resolve.with_dedup_status` for the added ``superseded`` and ``kept`` columns.
    """
    projected = _select_dedup_columns(submissions, spec, [*columns, *kept_columns])
    return with_dedup_status(
        projected, spec.visit_key, UPLOAD_TIME, spec.index, kept_columns
    )


def get_superseded_ids(submissions: DataFrame, spec: FormSpec) -> DataFrame:
    """Return the ids of the submissions that :func:`keep_latest` removes."""
    return (
        mark_superseded_submissions(submissions, spec)
        .filter(SUPERSEDED)
        .select(*quote_columns(spec.row_id))
    )


def build_parent_lookup(
    submissions: DataFrame, spec: FormSpec, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Label submissions and rename their id columns to match the room sheets' foreign keys.

    If (index, uuid) pairs may be duplicated, pass ``order_by`` to keep the first row for each pair.
    """
    if order_by:
        submissions = distinct_keep_first(
            submissions, [*spec.row_id, spec.uuid], order_by
        )
    renames = {spec.index: spec.parent_index, spec.uuid: spec.parent_uuid}
    return label_submissions(submissions, spec).withColumnsRenamed(renames)


def _key_and_time(
    submissions: DataFrame, spec: FormSpec
) -> tuple[list[ColumnOrName], Column]:
    derived = derived_columns(submissions, spec)
    return [derived.get(name, name) for name in spec.visit_key], derived[UPLOAD_TIME]


def _select_dedup_columns(
    submissions: DataFrame, spec: FormSpec, columns: Sequence[str]
) -> DataFrame:
    required_cols = dict.fromkeys([*spec.visit_key, spec.index, UPLOAD_TIME, *columns])
    return label_submissions(submissions, spec).select(*quote_columns(required_cols))
