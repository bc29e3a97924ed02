"""Clean a dataset using workbooks in which reviewers list duplicate submissions and flag duplicate rooms.

Every report has two sheets. ``review_lists`` has one ``index_list`` per duplicate group. ``room_flags`` has the
``room_number`` of a duplicated room, its entry count in ``submissions``, and its parent submission in ``index_list``.
Both also include the form's scope columns, if any. Other sheets and columns are ignored.
"""

from pyspark.sql import SparkSession

from formsieve.checklist import CHECKLIST
from formsieve.functions.parsing import to_integer
from formsieve.operators import rooms as room_ops
from formsieve.operators.review import deduplicate_by_lists
from formsieve.plans import stages
from formsieve.sources import files
from formsieve.sources.returned_reports import (
    LINE_ID,
    read_report_workbooks,
    cast_key_columns,
)
from formsieve.sources.scratch import require_disjoint_dirs, stash
from formsieve.sources.tables import Bundle, read_sheets, write_bundle
from formsieve.spec import ROOM_NUMBER, FormSpec

LISTS, FLAGS = "review_lists", "room_flags"


def clean_by_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    reports_dir: str,
    output_dir: str,
    spec: FormSpec = CHECKLIST,
) -> Bundle:
    """Apply the reports in ``reports_dir``, write the cleaned dataset to ``output_dir``, and return it.

    Keeps the latest upload in each list and deletes the rooms of the superseded submissions. Each flag that reports
    multiple entries then deletes the oldest remaining one from each room sheet. Output columns match the input.

    Nothing is written if a report is unreadable, lacks a sheet or column, or has a room number that is neither
    blank nor numeric. Reports are never modified, and ``reports_dir`` must not overlap any output table path.
    """
    require_disjoint_dirs(spark, data_dir, output_dir)
    for name in spec.all_sheets:
        require_disjoint_dirs(spark, reports_dir, files.join(output_dir, name))
    tables = read_sheets(spark, data_dir, spec, spec.all_sheets)
    scope_types = {
        name: tables[spec.sheet].schema[name].dataType for name in spec.scope
    }
    room_key_types = scope_types | {
        ROOM_NUMBER: room_ops.stack_rooms(tables, spec).schema[ROOM_NUMBER].dataType
    }
    required_columns = {
        LISTS: [*scope_types, "index_list"],
        FLAGS: [*room_key_types, "submissions", "index_list"],
    }
    reports = read_report_workbooks(spark, reports_dir, required_columns)
    lists_df = cast_key_columns(reports[LISTS], scope_types)
    flags_df = cast_key_columns(reports[FLAGS], room_key_types)

    deduped_df, superseded_ids = deduplicate_by_lists(
        lists_df, LINE_ID, "index_list", tables[spec.sheet], spec
    )
    flags_df = flags_df.withColumn(
        "submissions", to_integer("submissions")
    ).withColumnRenamed("index_list", "indexes")
    rooms = stages.without_oldest(
        room_ops.cascade_delete_rooms(tables, superseded_ids, spec),
        stash(flags_df),
        spec,
    )
    return write_bundle(
        tables | {spec.sheet: deduped_df.drop(LINE_ID)} | rooms, output_dir
    )
