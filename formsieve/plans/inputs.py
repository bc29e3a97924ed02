"""Readers for the checklist input tables shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST
from formsieve.operators.rooms import stack_rooms
from formsieve.operators.submissions import label_submissions
from formsieve.sources.tables import Bundle, read_sheets, read_submissions


def read_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw checklist submissions."""
    return read_submissions(spark, data_dir, CHECKLIST)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submissions and add hospital, unit, visit day and upload time columns."""
    return label_submissions(read_checklists(spark, data_dir), CHECKLIST)


def read_room_sheets(spark: SparkSession, data_dir: str) -> Bundle:
    """Read both raw room sheets."""
    return read_sheets(spark, data_dir, CHECKLIST, CHECKLIST.room_sheet_names)


def read_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both room sheets, adding sheet, hospital, unit and room number columns."""
    return stack_rooms(read_room_sheets(spark, data_dir), CHECKLIST)
