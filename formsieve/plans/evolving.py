"""Schema evolution: audit and clean submissions whose files use different versions of the form."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from formsieve.checklist import CHECKLIST
from formsieve.functions.columns import quote_columns, require_columns
from formsieve.operators.joins import inner_join
from formsieve.operators.submissions import compared_columns, label_submissions
from formsieve.plans import stages
from formsieve.sources.editions import (
    SchemaVersion,
    find_schema_versions,
    merge_schema_versions,
)
from formsieve.sources.scratch import require_disjoint_dirs
from formsieve.sources.tables import Bundle, write_bundle
from formsieve.spec import ColumnRange, FormSpec


def clean_evolving_table(
    spark: SparkSession, table_dir: str, output_dir: str, spec: FormSpec = CHECKLIST
) -> Bundle:
    """Audit and clean the Parquet files in ``table_dir`` as one table with a merged schema.

    Writes both submission reports and the cleaned table to ``output_dir`` and returns them. The cleaned table
    has the union of all files' columns. A column present in only some files is compared regardless of position,
    unless ``spec`` ignores it or it is metadata (prefixed with an underscore). Missing columns are read as null,
    which counts as a discrepancy against a non-null answer and is never backfilled from a duplicate. Column order
    can vary between schema versions, so discrepancies are sorted by name. A nested group or repeat whose questions
    differ between files is also compared, as a single column.

    Nothing is written if a key column is missing or a column has incompatible types across files.
    """
    require_disjoint_dirs(spark, table_dir, output_dir)
    versions = find_schema_versions(spark, table_dir)
    submissions = spark.read.schema(merge_schema_versions(versions)).parquet(table_dir)
    require_columns(submissions.columns, spec.needed_columns(spec.sheet), table_dir)

    extra_columns = [
        *spec.compared.also,
        *_find_evolving_questions(versions, submissions.columns),
    ]
    columns = compared_columns(
        submissions, replace(spec, compared=replace(spec.compared, also=extra_columns))
    )
    report_spec = replace(
        spec, compared=ColumnRange(columns[0], columns[0], also=columns)
    )
    reports = stages.submission_reports(
        submissions.select(*quote_columns(sorted(submissions.columns))), report_spec
    )
    return write_bundle(
        {**reports, spec.sheet: stages.deduplicate_submissions(submissions, spec)},
        output_dir,
    )


def get_kept_with_discrepancies(
    tables: Bundle, spec: FormSpec = CHECKLIST
) -> DataFrame:
    """Return the labelled rows kept by :func:`clean_evolving_table`, with ``submissions`` and ``col_discrep``."""
    report = tables["submission_report"].select(
        *quote_columns(spec.visit_key), "submissions", "col_discrep"
    )
    return inner_join(
        label_submissions(tables[spec.sheet], spec), report, spec.visit_key
    )


def _find_evolving_questions(
    versions: Sequence[SchemaVersion], columns: Sequence[str]
) -> list[str]:
    version_counts = Counter(
        question for version in versions for question in version.questions
    )
    evolving_columns = {
        question[0]
        for question, count in version_counts.items()
        if count < len(versions)
    }
    return [
        name
        for name in columns
        if name.lower() in evolving_columns and not name.startswith("_")
    ]
