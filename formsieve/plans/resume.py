"""A resumable workflow that skips completed stages on restart."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import CHECKLIST
from formsieve.operators.reshape import stack_tables
from formsieve.operators.rooms import combine_children
from formsieve.plans import stages
from formsieve.sources import files
from formsieve.sources.scratch import resolve_state_dir
from formsieve.sources.tables import Bundle, read_bundle, write_bundle
from formsieve.spec import FormSpec


@dataclass(frozen=True)
class FinishedStage:
    """Completion marker recording that all of a stage's tables were written, and by which run."""

    stage: int
    run: int
    tables: list[str]


@dataclass(frozen=True)
class ResumableWorkflow:
    """Four-stage workflow for a form with room sheets that persists its tables and progress in ``output_dir``."""

    spark: SparkSession
    data_dir: str
    output_dir: str
    spec: FormSpec = CHECKLIST
    policy: stages.RoomPolicy = stages.RoomPolicy.KEEP_LATEST

    def run(self, should_stop: Callable[[int], bool] = lambda stage: False) -> bool:
        """Run every stage not yet marked complete, and return whether all stages have completed.

        ``should_stop`` is called with the stage number before that stage is marked complete. If the run stops
        there, or fails at any other point, the next run overwrites the incomplete stage's tables.
        """
        tables = read_bundle(self.spark, self.data_dir, self.spec.all_sheets)
        stages.validate_dataset(tables, self.spec)
        run_id = self._register_run()
        finished = {record.stage: record for record in self.finished_stages()}
        for stage, stage_fn in enumerate(
            [self._audit, self._clean, self._audit_rooms, self._clean_rooms], start=1
        ):
            if stage in finished:
                tables |= read_bundle(
                    self.spark, self.output_dir, finished[stage].tables
                )
                continue
            outputs = write_bundle(stage_fn(tables), self.output_dir)
            if should_stop(stage):
                return False
            self._record(
                "stages", stage, asdict(FinishedStage(stage, run_id, list(outputs)))
            )
            tables |= outputs
        return True

    def finished_stages(self) -> list[FinishedStage]:
        return [FinishedStage(**record) for record in self._records("stages")]

    def inventory(self) -> DataFrame:
        """Return the stage, row count and run ID for each table written by a completed stage."""
        records = {
            name: record for record in self.finished_stages() for name in record.tables
        }
        counts = {
            name: table.select(
                F.lit(records[name].stage).alias("stage"),
                F.count("*").alias("row_count"),
                F.lit(records[name].run).alias("written_by_run"),
            )
            for name, table in read_bundle(self.spark, self.output_dir, records).items()
        }
        return stack_tables(counts, "table_name")

    def _audit(self, tables: Bundle) -> Bundle:
        reports = stages.submission_reports(tables[self.spec.sheet], self.spec)
        return {"submission_report": reports["submission_report"]}

    def _clean(self, tables: Bundle) -> Bundle:
        return {
            f"{name}_cleaned": table
            for name, table in stages.clean_sheets(tables, self.spec).items()
        }

    def _audit_rooms(self, tables: Bundle) -> Bundle:
        reports = stages.room_reports(
            combine_children(self._cleaned(tables), self.spec), self.spec
        )
        return {"room_report": reports["room_report"]}

    def _clean_rooms(self, tables: Bundle) -> Bundle:
        final = stages.deduplicate_room_sheets(
            self._cleaned(tables), tables["room_report"], self.spec, self.policy
        )
        final |= {name: tables[name] for name in self.spec.other_sheets}
        return {f"{name}_final": table for name, table in final.items()}

    def _cleaned(self, tables: Bundle) -> Bundle:
        return {name: tables[f"{name}_cleaned"] for name in self.spec.linked_sheets}

    def _register_run(self) -> int:
        """Record this run and return its ID. Raise if previous runs used a different input path or policy."""
        settings = {
            "input": files.qualify_path(self.spark, self.data_dir),
            "policy": stages.RoomPolicy(self.policy),
        }
        previous_runs = self._records("runs")
        if previous_runs and previous_runs[0] != settings:
            raise ValueError(
                f"{self.output_dir} holds a run with other settings: {previous_runs[0]}"
            )
        self._record("runs", len(previous_runs) + 1, settings)
        return len(previous_runs) + 1

    def _record(self, record_type: str, record_id: int, payload: dict) -> None:
        path = files.join(
            self.output_dir, "_progress", record_type, f"{record_id:06d}.json"
        )
        files.write_note(self.spark, path, json.dumps(payload))

    def _records(self, record_type: str) -> list[dict]:
        records_dir = files.join(self.output_dir, "_progress", record_type)
        paths = (
            files.join(records_dir, name)
            for name in files.list_metadata_files(self.spark, records_dir)
        )
        return [
            json.loads(files.read_metadata_file(self.spark, path)) for path in paths
        ]


def resume_cleaning_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise recovery: stop the workflow during the room audit, resume it, and report which run wrote each table."""
    workflow = ResumableWorkflow(
        spark,
        data_dir,
        resolve_state_dir(spark, "resume_cleaning_run", data_dir, output_dir),
    )
    workflow.run(should_stop=lambda stage: stage == 3)
    workflow.run()
    return workflow.inventory()
