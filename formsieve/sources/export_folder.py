"""Read directories of ``.xlsx`` exports as DataFrames with one row per file, and write them back to files."""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.functions.columns import col
from formsieve.operators.skew import spread
from formsieve.sources import files, task_files
from formsieve.sources.workbooks import FILE_BYTES, FILE_ID, FILE_NAME

# Output files are named like site3-file17-any-title.xlsx and bucketed into subdirectories by ranges of 1,000 IDs.
_NAME_PATTERN = r"/site(-?[0-9]*)-file(-?[0-9]+)(?:-[^/]*)?\.xlsx$"
_MAX_TITLE_LENGTH = 150
_IDS_PER_SUBFOLDER, _SUBFOLDERS = 1000, 4096

_FOLDER_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]", **files.ALL_FILES_OPTIONS}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

cloudpickle.register_pickle_by_value(task_files)


@dataclass(frozen=True)
class ExportFolder:
    """Reader for the exports in the directory ``path`` and its subdirectories.

    By default, the file name is the full path and the file ID is a hash of that path. For files restored from
    an ``archive`` table, the ID is parsed from the file name, and the archive table holds the original names.
    """

    spark: SparkSession
    path: str
    archive: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read all exports under ``path``, or a single export if ``path`` is a file."""
        exports_df = self._as_exports(spread(self._filled_files()))
        return (
            exports_df
            if files.is_file(self.spark, self.path)
            else exports_df.unionByName(self.empty_files())
        )

    def holds_any(self) -> bool:
        """Return whether at least one non-empty export exists."""
        return not self._filled_files().isEmpty()

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream exports as they arrive, excluding :meth:`empty_files`."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return self._as_exports(
            reader.options(**_FOLDER_OPTIONS, maxFilesPerTrigger=files_per_batch).load(
                self.path
            )
        )

    def empty_files(self) -> DataFrame:
        """Return the zero-byte exports, which Spark's file source skips. Subdirectories are listed on executors."""
        uri = files.qualify_path(self.spark, self.path)
        list_root, list_subdirs = (
            partial(task_files.find_empty, folder_uri=uri, recursive=recursive)
            for recursive in (False, True)
        )
        entries_df = self.spark.sql("SELECT '/' AS path").mapInArrow(
            list_root, "path string"
        )
        empty_files_df = entries_df.repartition(
            self.spark.sparkContext.defaultParallelism
        ).mapInArrow(list_subdirs, "path string")
        paths_df = empty_files_df.filter("path ILIKE '%.xlsx'").select(
            F.concat(F.lit(uri), "path").alias("path")
        )
        return self._as_exports(paths_df.withColumn("content", F.lit(b"")))

    def _filled_files(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .options(**_FOLDER_OPTIONS)
            .load(self.path)
        )

    def _as_exports(self, files_df: DataFrame) -> DataFrame:
        site_id, file_id = (
            F.regexp_extract("path", _NAME_PATTERN, group).try_cast("bigint")
            for group in (1, 2)
        )
        return files_df.select(
            (
                F.xxhash64("path")
                if self.archive is None
                else F.coalesce(file_id, F.xxhash64("path"))
            ).alias(FILE_ID),
            site_id.alias("site_id"),
            col("path").alias(FILE_NAME),
            col("content").alias(FILE_BYTES),
        )


def write_files_lazily(exports_df: DataFrame, folder: str) -> DataFrame:
    """Return ``exports_df`` with the file bytes replaced by a ``path`` relative to ``folder``.

    Executors write the files when an action runs on the result.
    """
    spark = exports_df.sparkSession
    write_partition = partial(
        task_files.write_files,
        folder_uri=files.qualify_path(spark, files.make_folder(spark, folder)),
    )
    stem = F.regexp_replace(
        F.coalesce(FILE_NAME, F.lit("export")), r"(?s)^.*/|\.[^./]*$", ""
    )
    title = F.substring(
        F.regexp_replace(stem, "[^A-Za-z0-9]+", "-"), 1, _MAX_TITLE_LENGTH
    )
    site = F.coalesce(col("site_id").cast("string"), F.lit(""))
    subfolder = F.expr(f"pmod({FILE_ID} div {_IDS_PER_SUBFOLDER}, {_SUBFOLDERS})")
    with_paths_df = exports_df.withColumn(
        "path",
        F.format_string("%d/site%s-file%d-%s.xlsx", subfolder, site, FILE_ID, title),
    )
    return with_paths_df.mapInArrow(
        write_partition, with_paths_df.drop(FILE_BYTES).schema
    )


def write_folder(exports_df: DataFrame, folder: str) -> int:
    """Restore the files in an archive table to ``folder`` and return the file count."""
    return write_files_lazily(exports_df, folder).count()
