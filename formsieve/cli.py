"""Command-line interface: clean a dataset or a folder of spreadsheets, or run a single stage or job."""

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from formsieve import models, plans, streaming
from formsieve.checklist import CHECKLIST, EXPORT_SCHEMAS
from formsieve.functions.columns import SchemaError
from formsieve.operators.bucketed_rooms import BucketedRooms
from formsieve.plans.bucketed import write_bucketed_rooms
from formsieve.plans.edited_reports import EditableWorkflow
from formsieve.plans.evolving import clean_evolving_table
from formsieve.plans.report_parts import build_reports_in_parts
from formsieve.plans.report_workbooks import clean_by_report_workbooks
from formsieve.plans.republishing import get_changes_since, publish_cleaned_dataset
from formsieve.plans.resume import ResumableWorkflow
from formsieve.plans.stages import RoomPolicy, run_workflow
from formsieve.plans.workbooks import clean_exports, write_cleaned_workbooks
from formsieve.session import get_session, shuffle_settings, unless_configured
from formsieve.sources.export_folder import ExportFolder
from formsieve.sources.publishing import list_replaced_versions, restore_version
from formsieve.sources.scratch import require_disjoint_dirs
from formsieve.sources.tables import (
    read_bundle,
    read_sheets,
    read_table,
    write_bundle,
    write_table,
)
from formsieve.spec import FormSpec


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (SchemaError, FileExistsError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith(
                    ("_", "read_")
                ):
                    jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    cluster_args = argparse.ArgumentParser(add_help=False)
    cluster_args.add_argument(
        "--master", help="a Spark master URL, if spark-submit does not set one"
    )
    published_args = argparse.ArgumentParser(add_help=False, parents=[cluster_args])
    published_args.add_argument(
        "--folder", required=True, help="a folder of published tables"
    )
    io_args = argparse.ArgumentParser(add_help=False, parents=[cluster_args])
    io_args.add_argument("--input", required=True, help="the folder to read")
    io_args.add_argument("--output", required=True, help="the folder to write")
    form_args = argparse.ArgumentParser(add_help=False, parents=[io_args])
    form_args.add_argument(
        "--form",
        type=Path,
        help="a JSON form description; the hygiene checklist by default",
    )
    cleaning_args = argparse.ArgumentParser(add_help=False, parents=[form_args])
    cleaning_args.add_argument(
        "--policy",
        type=RoomPolicy,
        choices=list(RoomPolicy),
        default=RoomPolicy.DROP_OLDEST,
    )

    parser = argparse.ArgumentParser(prog="formsieve", description=__doc__)
    commands = parser.add_subparsers(required=True)
    clean = commands.add_parser(
        "clean", parents=[cleaning_args], help="run the workflow on Parquet tables"
    )
    mode_group = clean.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resumable",
        action="store_true",
        help="record progress, and skip finished stages",
    )
    mode_group.add_argument(
        "--bucketed",
        help="the folder in which bucket-rooms has laid out the same room sheets",
    )
    clean.set_defaults(action=_clean)
    workbooks = commands.add_parser(
        "clean-workbooks",
        parents=[cleaning_args],
        help="run the workflow on .xlsx files",
    )
    workbooks.add_argument(
        "--write-workbooks",
        action="store_true",
        help="also write each cleaned export as .xlsx",
    )
    workbooks.set_defaults(action=_clean_workbooks)
    for name in (
        "audit_submissions",
        "clean_submissions",
        "audit_rooms",
        "clean_rooms",
    ):
        stage = getattr(EditableWorkflow, name)
        command = commands.add_parser(
            name.replace("_", "-"), parents=[form_args], help=inspect.getdoc(stage)
        )
        command.set_defaults(action=_run_stage, stage=stage)
        if "report_path" in inspect.signature(stage).parameters:
            command.add_argument(
                "--report",
                required=True,
                help="a file or folder with the report as CSV or .xlsx",
            )
    for action, option, settings in [
        (
            _publish,
            "--edits",
            {"help": "the table of the input folder that holds later edits"},
        ),
        (
            _changes,
            "--version",
            {"help": "a name that 'versions' lists; the last one by default"},
        ),
        (
            _clean_by_reports,
            "--reports",
            {"required": True, "help": "the folder of the .xlsx reports"},
        ),
        (
            _audit_in_parts,
            "--values-per-part",
            {"type": int, "default": 500, "help": "the ids of a list in one row"},
        ),
        (_clean_evolving, None, {}),
        (_bucket_rooms, None, {}),
    ]:
        command = commands.add_parser(
            action.__name__[1:].replace("_", "-"),
            parents=[form_args],
            help=action.__doc__,
        )
        command.set_defaults(action=action)
        if option:
            command.add_argument(option, **settings)
    versions = commands.add_parser(
        "versions",
        parents=[published_args],
        help="list the versions that were replaced",
    )
    versions.set_defaults(action=_list_versions)
    restore = commands.add_parser(
        "restore", parents=[published_args], help="publish a replaced version again"
    )
    restore.add_argument(
        "--version", help="a name that 'versions' lists; the last one by default"
    )
    restore.set_defaults(action=_restore)
    run = commands.add_parser(
        "run",
        parents=[io_args],
        help="run one job and store what it returns as 'result'",
    )
    run.add_argument("job", choices=find_jobs(), metavar="job")
    run.set_defaults(action=_run)
    commands.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def _clean(options: argparse.Namespace) -> None:
    spec = _load_form_spec(options)
    with _configured_session(options) as spark:
        if options.resumable:
            ResumableWorkflow(
                spark, options.input, options.output, spec, options.policy
            ).run()
        else:
            tables = read_bundle(spark, options.input, spec.all_sheets)
            bucketed = (
                BucketedRooms.open(spark, options.bucketed, spec)
                if options.bucketed
                else None
            )
            run_workflow(tables, spec, options.output, options.policy, bucketed)


def _publish(options: argparse.Namespace) -> None:
    """Atomically replace the cleaned dataset in the output folder."""
    spec = _load_form_spec(options)
    with _configured_session(options) as spark:
        edits = (
            read_table(spark, options.input, options.edits) if options.edits else None
        )
        publish_cleaned_dataset(
            read_bundle(spark, options.input, spec.all_sheets),
            options.output,
            spec,
            edits,
        )


def _changes(options: argparse.Namespace) -> None:
    """Write the row-level diff between a published dataset and a previous version to the 'changes' table."""
    with _configured_session(options) as spark:
        write_table(
            get_changes_since(
                spark, options.input, _load_form_spec(options), options.version
            ),
            options.output,
            "changes",
        )


def _list_versions(options: argparse.Namespace) -> None:
    for version, table_names in list_replaced_versions(
        get_session(options.master), options.folder
    ).items():
        print(version, ", ".join(table_names))


def _restore(options: argparse.Namespace) -> None:
    print(
        "restored",
        ", ".join(
            restore_version(
                get_session(options.master), options.folder, options.version
            )
        ),
    )


def _clean_by_reports(options: argparse.Namespace) -> None:
    """Clean the dataset using the lists and flags in user-supplied report workbooks."""
    with _configured_session(options) as spark:
        clean_by_report_workbooks(
            spark,
            options.input,
            options.reports,
            options.output,
            _load_form_spec(options),
        )


def _audit_in_parts(options: argparse.Namespace) -> None:
    """Write both audit reports, splitting long lists across rows to support groups of any size."""
    spec = _load_form_spec(options)
    with _configured_session(options) as spark:
        reports = build_reports_in_parts(
            read_sheets(spark, options.input, spec), spec, options.values_per_part
        )
        write_bundle(reports, options.output)


def _clean_evolving(options: argparse.Namespace) -> None:
    """Audit and clean a table whose input files use different versions of the form schema."""
    with _configured_session(options) as spark:
        clean_evolving_table(
            spark, options.input, options.output, _load_form_spec(options)
        )


def _bucket_rooms(options: argparse.Namespace) -> None:
    """Write the room sheets, bucketed by submission, to the 'bucketed' subfolder."""
    spec = _load_form_spec(options)
    with _configured_session(options) as spark:
        write_bucketed_rooms(
            read_sheets(spark, options.input, spec), spec, options.output
        )


def _clean_workbooks(options: argparse.Namespace) -> None:
    spec = _load_form_spec(options)
    schemas = None if options.form else EXPORT_SCHEMAS
    with _configured_session(options) as spark:
        exports = ExportFolder(spark, options.input).read()
        cleaned = clean_exports(exports, options.output, spec, schemas, options.policy)
        if options.write_workbooks:
            write_cleaned_workbooks(exports, cleaned, options.output)


def _run_stage(options: argparse.Namespace) -> None:
    with _configured_session(options) as spark:
        workflow = EditableWorkflow(
            spark, options.input, options.output, _load_form_spec(options)
        )
        if "report" in options:
            options.stage(workflow, options.report)
        else:
            print(options.stage(workflow))


def _run(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    job_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    with _configured_session(options) as spark:
        write_table(job(spark, options.input, **job_kwargs), options.output, "result")


@contextmanager
def _configured_session(options: argparse.Namespace) -> Iterator[SparkSession]:
    spark = get_session(options.master)
    require_disjoint_dirs(spark, options.input, options.output)
    with unless_configured(spark, shuffle_settings(spark, [options.input])):
        yield spark


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _load_form_spec(options: argparse.Namespace) -> FormSpec:
    return (
        FormSpec.from_dict(json.loads(options.form.read_text(encoding="utf-8")))
        if options.form
        else CHECKLIST
    )
