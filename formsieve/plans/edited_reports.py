"""Human-in-the-loop workflow: export each audit as CSV for review, then clean using the edited report.

Deleting a report row excludes that group from cleaning, and removing an ID from its ``indexes`` excludes that
submission. Reports with more than ``spark.formsieve.plainReportLines`` rows are exported as ``.csv.gz``. Edited
reports can be plain CSV, compressed CSV or spreadsheets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST
from formsieve.functions.columns import SchemaError, quote_columns
from formsieve.functions.parsing import to_integer
from formsieve.operators.resolve import get_superseded_rows
from formsieve.operators.review import expand_report
from formsieve.operators.rooms import combine_children, stack_rooms
from formsieve.operators.submissions import label_submissions
from formsieve.plans import stages
from formsieve.settings import PLAIN_REPORT_LINES
from formsieve.sources import files
from formsieve.sources.returned_reports import LINE_ID, read_report, cast_key_columns
from formsieve.sources.scratch import stash
from formsieve.sources.tables import (
    Bundle,
    read_sheets,
    read_submissions,
    run_concurrently,
    write_bundle,
)
from formsieve.sources.text_files import write_csv
from formsieve.spec import ROOM_NUMBER, UPLOAD_TIME, FormSpec


@dataclass(frozen=True)
class EditableWorkflow:
    """Four-stage workflow for a form. Each stage can run separately on the tables written by earlier stages.

    CSV reports are written to ``handouts`` under ``output_dir``, and table bundles to ``cleaned`` and ``final``.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    spec: FormSpec = CHECKLIST

    def audit_submissions(self) -> str:
        """Stage 1: export both submission reports and return the discrepancy report's directory."""
        reports = stages.submission_reports(
            read_submissions(self.spark, self.data_dir, self.spec), self.spec
        )
        return self._hand_out(reports, "submission_report")

    def clean_submissions(self, report_path: str) -> Bundle:
        """Stage 2: keep the latest upload listed in each report row and cascade the deletes."""
        spec = self.spec
        tables = read_sheets(self.spark, self.data_dir, self.spec)
        report = self._take_back(
            report_path,
            "submission_report",
            tables[spec.sheet],
            spec.scope,
            ["indexes"],
        )
        uploads = label_submissions(tables[spec.sheet], spec).select(
            *quote_columns(spec.row_id), UPLOAD_TIME
        )
        listed = stash(expand_report(report, "indexes", uploads, spec))
        superseded = get_superseded_rows(
            listed, [LINE_ID], UPLOAD_TIME, spec.index
        ).select(*quote_columns(spec.row_id))
        return write_bundle(
            stages.clean_sheets(tables, spec, superseded),
            files.join(self.output_dir, "cleaned"),
        )

    def audit_rooms(self) -> str:
        """Stage 3: export both room reports and return the discrepancy report's directory."""
        reports = stages.room_reports(
            combine_children(self._cleaned(), self.spec), self.spec
        )
        return self._hand_out(reports, "room_report")

    def clean_rooms(self, report_path: str) -> Bundle:
        """Stage 4: delete duplicate room entries and write the final tables.

        For each report row with multiple entries from one submission, the oldest entry is deleted.
        """
        spec, tables = self.spec, self._cleaned()
        keys = [*spec.scope, ROOM_NUMBER]
        report = self._take_back(
            report_path,
            "room_report",
            stack_rooms(tables, spec),
            keys,
            ["submissions", "indexes"],
        )
        tables |= stages.without_oldest(
            tables,
            stash(report.withColumn("submissions", to_integer("submissions"))),
            spec,
        )
        tables |= read_sheets(self.spark, self.data_dir, spec, spec.other_sheets)
        return write_bundle(tables, files.join(self.output_dir, "final"))

    def _cleaned(self) -> Bundle:
        if not self.spec.room_sheets:
            raise SchemaError(
                "the form has no room sheets, so its workflow ends with stage two"
            )
        return read_sheets(
            self.spark, files.join(self.output_dir, "cleaned"), self.spec
        )

    def _hand_out(self, reports: Mapping[str, DataFrame], editable_name: str) -> str:
        """Export ``reports`` as CSV and return the directory for ``editable_name``. Assumes equal row counts."""
        paths = {
            name: files.join(self.output_dir, "handouts", name) for name in reports
        }
        for path in paths.values():
            if files.is_modified_since_write(self.spark, path):
                raise FileExistsError(
                    f"the report in {path} has been edited; move it away before running this again"
                )
        write = partial(
            write_csv,
            compressed=reports[editable_name].count()
            > PLAIN_REPORT_LINES.get(self.spark),
        )
        run_concurrently(
            self.spark,
            {name: partial(write, reports[name], path) for name, path in paths.items()},
        )
        return paths[editable_name]

    def _take_back(
        self,
        path: str,
        name: str,
        reference_df: DataFrame,
        keys: Sequence[str],
        texts: Sequence[str],
    ) -> DataFrame:
        """Read an edited report, keeping ``texts`` as strings and casting ``keys`` to match ``reference_df``."""
        report = read_report(self.spark, path, name, [*keys, *texts])
        return cast_key_columns(
            report, {key: reference_df.schema[key].dataType for key in keys}
        )
