"""Read and write tables as CSV and JSON Lines for partners who cannot read Parquet."""

import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from formsieve.operators.cells import normalize_text
from formsieve.sources import files
from formsieve.sources.publishing import staged

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
_CSV_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``df`` as CSV files with headers, replacing existing output only after all files are written.

    If ``compressed`` is True, write ``.csv.gz`` files, which this module's readers decompress automatically.
    """
    writer = df.write.format("csv").options(
        **_CSV_DIALECT,
        lineSep="\n",
        compression="gzip" if compressed else "none",
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    )
    _publish(df.sparkSession, writer, path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files, trimming strings and converting blanks to null.

    If ``schema`` is given, each file's header must match its column names and order. Otherwise, the schema is
    inferred in an extra pass. A malformed row fails the job. ``line_sep`` is set explicitly because
    auto-detection rewrites line breaks inside values.
    """
    df = spark.read.options(
        **_CSV_DIALECT,
        lineSep=line_sep,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        inferSchema=schema is None,
    ).csv(path, schema=schema)
    return normalize_text(df)


def read_edited_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually edited CSV file or directory with all columns as strings, accepting any line ending."""
    # Skip checksum verification for local files, since manual edits leave their checksum files stale.
    no_checksum_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": True,
    }
    reader = spark.read.options(
        **_CSV_DIALECT,
        **no_checksum_options,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
    return normalize_text(reader.csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, replacing existing output only after all files are written."""
    _publish(df.sparkSession, df.write.format("json"), path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema. A malformed record fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    folder, name = posixpath.split(files.qualify_path(spark, path))
    with staged(spark, folder) as staging_dir:
        writer.save(files.join(staging_dir, name))
