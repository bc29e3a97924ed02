"""Jobs that read spreadsheet exports.

Unusable files are recorded in the ``rejected_files`` table with a reason. Jobs that take a folder
also write ``source_files``, which maps each ``file_id`` to its source file.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formsieve.checklist import (
    ANSWER_COLUMNS,
    EXPORT_SCHEMAS,
    EXPORTED_CHECKLIST,
    LINK_COLUMNS,
    ROOM_ANSWER_COLUMNS,
)
from formsieve.functions.columns import col, columns_except, quoted, require_columns
from formsieve.functions.comparing import name_array
from formsieve.functions.labels import recode
from formsieve.operators.audit import compare_groups
from formsieve.operators.groups import with_group_aggregates
from formsieve.operators.joins import anti_join, inner_join, left_join
from formsieve.operators.reshape import stack_tables, unpivot_array
from formsieve.operators.resolve import SUPERSEDED
from formsieve.operators.rooms import (
    combine_children,
    with_visit_date,
    visit_date_join_key,
    stack_rooms,
)
from formsieve.operators.skew import spread
from formsieve.operators.submissions import (
    label_submissions,
    build_parent_lookup,
    submission_report,
)
from formsieve.plans.stages import RoomPolicy, run_workflow
from formsieve.sources import files
from formsieve.sources.export_folder import (
    ExportFolder,
    write_folder,
    write_files_lazily,
)
from formsieve.sources.scratch import new_scratch_dir, resolve_output_dir, stash
from formsieve.sources.tables import (
    Bundle,
    find_table,
    read_bundle,
    read_table,
    write_bundle,
    write_table,
)
from formsieve.sources.workbooks import (
    FILE_BYTES,
    FILE_ID,
    FILE_NAME,
    SHEET_ROW,
    LoadedExports,
    describe_columns,
    infer_schemas,
    load_every_column,
    load_exports,
    remove_rows,
)
from formsieve.spec import ROOM_NUMBER, SHEET, UPLOAD_TIME, VISIT_DAY, FormSpec

ARCHIVE_TABLE = "workbooks"
REJECTED_FILES = "rejected_files"
SOURCE_FILES = "source_files"

_CHECKLISTS = EXPORTED_CHECKLIST.sheet


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived exports, distributed across all cores for parallel decoding."""
    return spread(read_table(spark, data_dir, ARCHIVE_TABLE))


def validate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the exports before ingestion for unreadable files, missing sheets, column mismatches and duplicates."""
    output_path = resolve_output_dir(spark, "validate_workbooks", data_dir, output_dir)
    exports = read_archive(spark, data_dir)
    loaded = load_exports(exports, EXPORT_SCHEMAS)
    write_table(loaded.rejected(), output_path, REJECTED_FILES)

    empty_array = name_array([])
    checks = {
        "missing_sheets": F.array_except(
            name_array(sorted(EXPORT_SCHEMAS)), F.coalesce("sheets", empty_array)
        ),
        "missing_columns": F.coalesce("missing_columns", empty_array),
        "extra_columns": F.coalesce("extra_columns", empty_array),
        "checklist_rows": F.zeroifnull("checklist_rows"),
        "child_rows": F.zeroifnull("child_rows"),
    }
    is_readable = F.isnull("problem")
    file_summaries = left_join(loaded.files(), _describe_sheets(loaded), [FILE_ID])
    return left_join(file_summaries, _find_duplicate_files(exports), [FILE_ID]).select(
        FILE_ID,
        is_readable.alias("readable"),
        *(F.when(is_readable, check).alias(name) for name, check in checks.items()),
        "copy_of",
    )


def _describe_sheets(loaded: LoadedExports) -> DataFrame:
    """Summarize the sheets, missing and extra columns, and row counts of each file that has an expected sheet."""

    def collect_qualified_names(names: Column) -> Column:
        qualified = F.transform(names, lambda name: F.concat_ws(".", SHEET, name))
        return F.sort_array(F.flatten(F.collect_list(qualified)))

    expected = recode(
        SHEET, {sheet: name_array(loaded.columns(sheet)) for sheet in loaded.schemas}
    )
    sheets = left_join(
        loaded.headers(),
        loaded.data_rows().groupBy(FILE_ID, SHEET).count(),
        [FILE_ID, SHEET],
    )
    return sheets.groupBy(FILE_ID).agg(
        F.collect_list(SHEET).alias("sheets"),
        collect_qualified_names(F.array_except(expected, "names")).alias(
            "missing_columns"
        ),
        collect_qualified_names(F.array_except("names", expected)).alias(
            "extra_columns"
        ),
        F.sum(F.when(col(SHEET) == _CHECKLISTS, col("count"))).alias("checklist_rows"),
        F.sum(F.when(col(SHEET) != _CHECKLISTS, col("count"))).alias("child_rows"),
    )


def _find_duplicate_files(exports: DataFrame) -> DataFrame:
    """Find files that are byte-identical to an earlier file. Shuffles digests rather than file contents."""
    digests = exports.filter(F.isnotnull(FILE_BYTES)).select(
        FILE_ID, F.sha2(FILE_BYTES, 256).alias("digest")
    )
    with_original_id = with_group_aggregates(
        digests, ["digest"], {"copy_of": F.min(FILE_ID)}, row_id=[FILE_ID]
    )
    return with_original_id.filter(f"copy_of < {FILE_ID}").select(FILE_ID, "copy_of")


def discover_workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column header in the exports with its file count and type, to detect schema drift."""
    return describe_columns(read_archive(spark, data_dir))


def ingest_folder(
    folder: ExportFolder, output_dir: str, sheet: str, schema: StructType
) -> DataFrame:
    """Load one sheet of all workbooks in ``folder`` into the table ``<output_dir>/<sheet>``, and return it."""
    loaded = load_exports(folder.read(), {sheet: schema}, folder.archive)
    tables = {
        sheet: loaded.sheet(sheet),
        SOURCE_FILES: loaded.files(),
        REJECTED_FILES: loaded.rejected(sheet),
    }
    return write_bundle(tables, output_dir)[sheet]


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the checklist sheet of every export into one typed table with row-level lineage."""
    output_path = resolve_output_dir(spark, "ingest_workbooks", data_dir, output_dir)
    return ingest_folder(
        _resolve_export_folder(spark, data_dir),
        output_path,
        _CHECKLISTS,
        EXPORT_SCHEMAS[_CHECKLISTS],
    )


def ingest_workbook_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both room sheets of every export into one table, joining visit dates from the same file's submissions."""
    spec = EXPORTED_CHECKLIST
    output_path = resolve_output_dir(
        spark, "ingest_workbook_rooms", data_dir, output_dir
    )
    loaded = _load_archive(spark, data_dir, *spec.linked_sheets)
    parents = build_parent_lookup(loaded.sheet(_CHECKLISTS), spec)
    visit_dates = parents.groupBy(*visit_date_join_key(spec)).agg(
        F.min_by(VISIT_DAY, SHEET_ROW).alias(VISIT_DAY)
    )
    rooms = stack_rooms(
        {name: loaded.sheet(name) for name in spec.room_sheet_names}, spec
    )
    columns = dict.fromkeys(
        [
            FILE_ID,
            SHEET,
            SHEET_ROW,
            "_index",
            "_parent_index",
            *spec.room_key,
            *ROOM_ANSWER_COLUMNS,
        ]
    )
    rooms_with_date = with_visit_date(rooms, visit_dates, spec).select(*columns)
    return write_bundle(
        {"rooms": rooms_with_date, REJECTED_FILES: loaded.rejected()}, output_path
    )["rooms"]


def audit_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage one directly on the exports, reporting duplicates and discrepancies within each file."""
    output_path = resolve_output_dir(spark, "audit_workbooks", data_dir, output_dir)
    loaded = _load_archive(spark, data_dir, _CHECKLISTS)
    report = submission_report(
        loaded.sheet(_CHECKLISTS), EXPORTED_CHECKLIST, SHEET_ROW
    ).drop("site_id")
    tables = {"submission_report": report, REJECTED_FILES: loaded.rejected(_CHECKLISTS)}
    return write_bundle(tables, output_path)["submission_report"]


@dataclass(frozen=True)
class CleanedExports:
    """Cleaning results: the ``loaded`` sheets and ``final`` tables of the valid files, plus the ``rejected`` files.

    ``columns`` lists each file's columns, as in :func:`~formsieve.sources.workbooks.load_every_column`,
    or is ``None`` if all schemas were inferred.
    """

    loaded: Bundle
    final: Bundle
    rejected: DataFrame
    columns: DataFrame | None


def clean_exports(
    exports: DataFrame,
    output_dir: str,
    spec: FormSpec = EXPORTED_CHECKLIST,
    schemas: Mapping[str, StructType] | None = EXPORT_SCHEMAS,
    policy: str = RoomPolicy.DROP_OLDEST,
    archive: DataFrame | None = None,
) -> CleanedExports:
    """Run the full workflow on each file in ``exports``.

    All files are processed together, isolated by including ``file_id`` in every key. A file with missing or
    duplicate row ids cannot be joined safely and is rejected. A column not declared in ``schemas`` is treated
    as a new question: it is loaded as a string and included in comparisons. With ``schemas=None``, all columns
    and types are inferred in an extra pass over the files.
    """
    spec, columns = spec.within(FILE_ID), None
    if schemas is None:
        time_columns = [
            spec.visit_time,
            spec.submission_time,
            spec.parent_submission_time,
        ]
        loaded = load_exports(
            exports, infer_schemas(exports, spec.all_sheets, time_columns), archive
        )
    else:
        derived_columns = [
            *spec.label_names,
            VISIT_DAY,
            UPLOAD_TIME,
            ROOM_NUMBER,
            SHEET,
            SUPERSEDED,
            "parent",
        ]
        loaded, columns = load_every_column(exports, schemas, derived_columns, archive)
        spec = _add_compared_columns(
            spec,
            {
                name: schema.names[len(schemas[name]) :]
                for name, schema in loaded.schemas.items()
            },
        )
    for name in spec.all_sheets:
        require_columns(
            [FILE_ID, *loaded.schemas[name].names],
            spec.needed_columns(name),
            f"the sheet {name}",
        )

    typed_sheets = {name: loaded.sheet(name) for name in spec.all_sheets}
    sheets = write_bundle(typed_sheets, new_scratch_dir(exports.sparkSession, "sheets"))
    invalid_files = stash(_find_files_with_invalid_ids(sheets, spec.index))
    rejected = loaded.rejected().unionByName(
        inner_join(loaded.files().select(FILE_ID, FILE_NAME), invalid_files, [FILE_ID])
    )
    rejected = write_bundle(
        {SOURCE_FILES: loaded.files(), REJECTED_FILES: rejected}, output_dir
    )[REJECTED_FILES]
    valid_sheets = {
        name: anti_join(table, invalid_files, [FILE_ID])
        for name, table in sheets.items()
    }
    return CleanedExports(
        valid_sheets,
        run_workflow(valid_sheets, spec, output_dir, policy),
        rejected,
        columns,
    )


def _add_compared_columns(
    spec: FormSpec, new_columns: Mapping[str, list[str]]
) -> FormSpec:
    room_columns = [
        name for sheet in spec.room_sheet_names for name in new_columns[sheet]
    ]
    return replace(
        spec,
        compared=replace(
            spec.compared, also=[*spec.compared.also, *new_columns[spec.sheet]]
        ),
        room_compared=spec.room_compared
        and replace(spec.room_compared, also=[*spec.room_compared.also, *room_columns]),
    )


def _find_files_with_invalid_ids(sheets: Bundle, id_column: str) -> DataFrame:
    ids = {
        name: df.select(FILE_ID, col(id_column).alias("id"))
        for name, df in sheets.items()
        if id_column in df.columns
    }
    invalid_ids = (
        stack_tables(ids, SHEET)
        .groupBy(FILE_ID, SHEET, "id")
        .count()
        .filter("id IS NULL OR count > 1")
    )
    reason = F.concat(F.lit(f"{id_column} is missing or repeated in "), F.min(SHEET))
    return invalid_ids.groupBy(FILE_ID).agg(reason.alias("reason"))


def clean_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: str = RoomPolicy.DROP_OLDEST,
) -> DataFrame:
    """Run the full workflow from spreadsheet files to final tables, cleaning each export independently."""
    output_path = resolve_output_dir(spark, "clean_workbooks", data_dir, output_dir)
    source = _resolve_export_folder(spark, data_dir)
    final_tables = clean_exports(
        source.read(), output_path, policy=policy, archive=source.archive
    ).final
    return stack_tables(final_tables, SHEET).select(
        FILE_ID, SHEET, SHEET_ROW, "_index", "_parent_index"
    )


def clean_undeclared_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean exports with schema drift and return statistics per file and column, including undeclared columns.

    ``kept_cells`` counts a column's non-null values in the final tables. ``discrepant_groups`` counts the visits
    or rooms whose duplicates differ in that column, and is null for ids, link columns and unaudited sheets.
    """
    output_path = resolve_output_dir(
        spark, "clean_undeclared_workbooks", data_dir, output_dir
    )
    source = _resolve_export_folder(spark, data_dir)
    cleaned = clean_exports(source.read(), output_path, archive=source.archive)
    cascaded = read_bundle(
        spark, files.join(output_path, "cleaned"), EXPORTED_CHECKLIST.linked_sheets
    )

    non_null_counts = {}
    discrepancy_counts = {}
    compared_columns = {}
    for name, table in cleaned.final.items():
        non_null_counts[name] = _aggregate_per_file(
            table,
            {column: f"count({quoted(column)})" for column in table.columns},
            "kept",
        )
    for name, df, key, value_columns in _iter_audited_sheets(
        cleaned.loaded, cascaded, EXPORTED_CHECKLIST
    ):
        agg_exprs = {
            column: f"count_if(flags[{position}])"
            for position, column in enumerate(value_columns)
        }
        discrepancy_counts[name] = _aggregate_per_file(
            compare_groups(df, key, value_columns), agg_exprs, "discrepant"
        )
        compared_columns[name] = name_array(value_columns)

    column_stats = anti_join(cleaned.columns, cleaned.rejected, [FILE_ID])
    for counts in (non_null_counts, discrepancy_counts):
        column_stats = left_join(
            column_stats, stack_tables(counts, SHEET), [FILE_ID, SHEET, "stored_as"]
        )
    is_compared = F.array_contains(recode(SHEET, compared_columns), col("stored_as"))
    return column_stats.select(
        FILE_ID,
        SHEET,
        "column_no",
        "column_name",
        F.zeroifnull("kept").alias("kept_cells"),
        F.when(is_compared, F.zeroifnull("discrepant")).alias("discrepant_groups"),
    )


def _iter_audited_sheets(
    loaded: Bundle, cascaded: Bundle, spec: FormSpec
) -> Iterator[tuple[str, DataFrame, list, list]]:
    """Yield each audited sheet's name, audit input, grouping key and columns, excluding id and link columns."""
    excluded = [
        *spec.room_key,
        SHEET_ROW,
        spec.index,
        spec.uuid,
        spec.visit_time,
        *LINK_COLUMNS,
    ]
    submissions = loaded[spec.sheet]
    rooms = combine_children(cascaded, spec).filter(F.isnotnull(ROOM_NUMBER))
    yield spec.sheet, label_submissions(
        submissions, spec
    ), spec.visit_key, columns_except(submissions.columns, excluded)
    for name in spec.room_sheet_names:
        sheet_columns = [
            column for column in loaded[name].columns if column in rooms.columns
        ]
        yield name, rooms.filter(col(SHEET) == name), spec.room_key, columns_except(
            sheet_columns, excluded
        )


def _aggregate_per_file(
    df: DataFrame, agg_exprs: Mapping[str, str], value_column: str
) -> DataFrame:
    """Evaluate ``agg_exprs`` (column name to SQL aggregate) into ``value_column``, one row per file and column."""
    totals = df.groupBy(FILE_ID).agg(
        F.expr(f"array({', '.join(agg_exprs.values())}) AS totals")
    )
    return unpivot_array(
        totals, [FILE_ID], "totals", list(agg_exprs), "stored_as", value_column
    )


def write_cleaned_workbooks(
    exports: DataFrame, cleaned: CleanedExports, output_dir: str
) -> DataFrame:
    """Write a copy of each cleaned export without its deleted rows, and list the files in ``cleaned_files``.

    Each run writes to a new folder under ``<output_dir>/cleaned_workbooks``, so its output has no stale files.
    """
    row_key = [FILE_ID, SHEET, SHEET_ROW]
    before, after = (
        stack_tables(
            {name: table.select(FILE_ID, SHEET_ROW) for name, table in tables.items()},
            SHEET,
        )
        for tables in (cleaned.loaded, cleaned.final)
    )
    valid_files = anti_join(
        exports.select(FILE_ID, "site_id", FILE_NAME, FILE_BYTES),
        cleaned.rejected,
        [FILE_ID],
    )
    rewritten = remove_rows(valid_files, anti_join(before, after, row_key)).withColumn(
        "size_bytes", F.octet_length(FILE_BYTES)
    )
    run_dir = files.join(
        output_dir,
        "cleaned_workbooks",
        f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
    )
    manifest = write_files_lazily(rewritten, run_dir).withColumn(
        "path", F.concat_ws("/", F.lit(run_dir), "path")
    )
    return write_table(manifest, output_dir, "cleaned_files")


def export_cleaned_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: str = RoomPolicy.DROP_OLDEST,
) -> DataFrame:
    """Export each site's workbooks, unchanged except for the deleted rows, and list the files written."""
    output_path = resolve_output_dir(
        spark, "export_cleaned_workbooks", data_dir, output_dir
    )
    exports = read_archive(spark, data_dir)
    return write_cleaned_workbooks(
        exports, clean_exports(exports, output_path, policy=policy), output_path
    )


def merge_workbook_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each site's overlapping exports into one table with the latest version of every submission.

    Submissions are identified by the server-assigned ``_id``; rows without one are written to ``rows_without_id``.
    """
    output_path = resolve_output_dir(
        spark, "merge_workbook_exports", data_dir, output_dir
    )
    loaded = _load_archive(spark, data_dir, _CHECKLISTS)
    submissions = stash(loaded.sheet(_CHECKLISTS, file_columns=["exported_at"]))

    # Structs compare field by field with nulls first, so the maximum is the latest version.
    version = F.struct(
        "exported_at", FILE_ID, SHEET_ROW, "_uuid", "visit_time", *ANSWER_COLUMNS
    )
    merged = (
        submissions.filter("_id IS NOT NULL")
        .groupBy("site_id", "_id")
        .agg(
            F.max(version).alias("newest"),
            F.count_distinct(FILE_ID).alias("file_count"),
            (
                F.min(F.struct(*ANSWER_COLUMNS)) != F.max(F.struct(*ANSWER_COLUMNS))
            ).alias("changed"),
        )
        .select("site_id", "_id", "newest.*", "file_count", "changed")
        .drop("exported_at")
    )
    rejects = {
        "rows_without_id": submissions.filter("_id IS NULL"),
        REJECTED_FILES: loaded.rejected(_CHECKLISTS),
    }
    return write_bundle({"merged": merged, **rejects}, output_path)["merged"]


def _load_archive(spark: SparkSession, data_dir: str, *sheets: str) -> LoadedExports:
    return load_exports(
        read_archive(spark, data_dir), {name: EXPORT_SCHEMAS[name] for name in sheets}
    )


def _resolve_export_folder(spark: SparkSession, data_dir: str) -> ExportFolder:
    """Return ``data_dir`` as the export folder or, if it has an archive table, extract that to a scratch folder."""
    if find_table(spark, data_dir, ARCHIVE_TABLE) is None:
        return ExportFolder(spark, data_dir)
    folder = ExportFolder(
        spark,
        new_scratch_dir(spark, "exports"),
        read_table(spark, data_dir, ARCHIVE_TABLE),
    )
    write_folder(folder.archive, folder.path)
    return folder
