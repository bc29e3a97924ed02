"""Submission and room audit reports, split into continuation rows to support duplicate groups of any size."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST
from formsieve.operators import rooms as room_ops
from formsieve.operators.report_parts import PART, audit_in_parts
from formsieve.operators.reshape import stack_tables
from formsieve.operators.sorting import sort_rows
from formsieve.operators.submissions import submission_report
from formsieve.sources.scratch import resolve_output_dir
from formsieve.sources.tables import Bundle, read_sheets, run_concurrently, write_bundle
from formsieve.spec import FormSpec


def build_reports_in_parts(
    tables: Mapping[str, DataFrame], spec: FormSpec, values_per_part: int
) -> Bundle:
    """Build the ``submissions`` report and the post-cascade ``rooms`` report, each sorted by key and part."""
    audit = partial(audit_in_parts, values_per_part=values_per_part)

    def audit_submissions() -> DataFrame:
        return sort_rows(
            submission_report(tables[spec.sheet], spec, audit=audit),
            [*spec.visit_key, PART],
        )

    def audit_rooms() -> DataFrame:
        report = room_ops.room_report(
            room_ops.stack_remaining_rooms(tables, spec), spec, audit=audit
        )
        return sort_rows(report, [*spec.room_key, PART])

    tasks = (
        {"submissions": audit_submissions, "rooms": audit_rooms}
        if spec.room_sheets
        else {"submissions": audit_submissions}
    )
    return run_concurrently(tables[spec.sheet].sparkSession, tasks)


def store_reports_in_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    values_per_part: int = 5,
) -> DataFrame:
    """Write both audit reports with a limited number of IDs per row, so that no list exceeds the cell size limit.

    Writes ``submissions`` and ``rooms``, reads them back, and returns their union with the name in ``report``.
    """
    target_dir = resolve_output_dir(
        spark, "store_reports_in_parts", data_dir, output_dir
    )
    outputs = write_bundle(
        build_reports_in_parts(
            read_sheets(spark, data_dir, CHECKLIST), CHECKLIST, values_per_part
        ),
        target_dir,
    )
    return (
        stack_tables(outputs, "report")
        .select("report", *outputs["rooms"].columns)
        .drop("col_discrep_count")
    )
