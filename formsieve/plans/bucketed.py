"""Workflow jobs for room sheets bucketed by parent submission. See :mod:`formsieve.operators.bucketed_rooms`.

Each job first writes the bucketed room sheets to ``<output_dir>/bucketed``, where later runs can reuse them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST
from formsieve.operators.bucketed_rooms import BucketedRooms, bucket_rooms
from formsieve.plans import stages
from formsieve.plans.workflow import select_final_ids
from formsieve.sources import files
from formsieve.sources.scratch import resolve_output_dir
from formsieve.sources.tables import read_sheets
from formsieve.spec import FormSpec


def write_bucketed_rooms(
    tables: Mapping[str, DataFrame], spec: FormSpec, output_dir: str
) -> BucketedRooms:
    """Write the room sheets to ``<output_dir>/bucketed``, with one bucket per shuffle partition."""
    num_buckets = int(
        tables[spec.sheet].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return bucket_rooms(tables, spec, files.join(output_dir, "bucketed"), num_buckets)


def date_bucketed_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket room rows by submission, then add the room key and visit date without reshuffling them."""
    tables = read_sheets(spark, data_dir, CHECKLIST)
    rooms = write_bucketed_rooms(
        tables,
        CHECKLIST,
        resolve_output_dir(spark, "date_bucketed_rooms", data_dir, output_dir),
    )
    return rooms.combined(tables[CHECKLIST.sheet]).select(
        *CHECKLIST.room_id, "_parent_index", *CHECKLIST.room_key
    )


def clean_bucketed_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: str = stages.RoomPolicy.DROP_OLDEST,
) -> DataFrame:
    """Run the full workflow with bucket-local visit date joins, cascade deletes and room deduplication."""
    output_path = resolve_output_dir(
        spark, "clean_bucketed_dataset", data_dir, output_dir
    )
    tables = read_sheets(spark, data_dir, CHECKLIST, CHECKLIST.all_sheets)
    stages.validate_dataset(tables, CHECKLIST)
    return select_final_ids(
        stages.run_workflow(
            tables,
            CHECKLIST,
            output_path,
            policy,
            write_bucketed_rooms(tables, CHECKLIST, output_path),
        )
    )
