"""File system utilities for any storage accessible to the Spark session."""

import posixpath

from pyspark.sql import SparkSession

# Options for streaming from a directory. By default, Spark skips files more than a week older than the newest file.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that equivalent paths compare equal."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def make_folder(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, failing if it already exists.

    Without this check, Hadoop would move the source inside an existing target directory.
    """
    file_system, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(
            f"{target} is in the way; is another run writing to the same folder?"
        )
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(_get_fs_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Callers must only delete directories they created."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_modified_since_write(spark: SparkSession, folder: str) -> bool:
    """Return whether any file in a table directory is newer than Spark's ``_SUCCESS`` marker."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    mtimes = {
        entry.getPath().getName(): entry.getModificationTime() for entry in entries
    }
    return "_SUCCESS" in mtimes and max(mtimes.values()) > mtimes["_SUCCESS"]


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small metadata file."""
    folder, name = posixpath.split(path)
    file_system, temp_path = _get_fs_and_path(spark, join(folder, f".{name}.draft"))
    stream = file_system.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise FileExistsError(
            f"could not create {path}; is another run writing to the same folder?"
        )


def list_metadata_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted metadata file names in ``folder``, excluding hidden temporary files."""
    return [name for name in list_names(spark, folder) if not name.startswith(".")]


def read_metadata_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` through the JVM, since PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
