"""Atomically replace multiple tables in a directory.

New tables are written to a hidden staging directory. Once all writes finish, a single rename to ``_ready``
commits them and makes the new version of every table visible. The tables are then moved to their final paths
one at a time. Readers check ``_ready`` first, so they see a consistent version even if the job is killed
between moves. The next run completes any pending moves.

Data from earlier runs is never deleted. It is archived in ``_replaced``, and :func:`restore_version` restores it
using the same rename protocol. This requires atomic directory renames, as on HDFS and local file systems, and a
single writer per directory at a time.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from formsieve.sources import files

READY, REPLACED = "_ready", "_replaced"
_PREVIOUS_DIR = "_earlier"

_PUBLISH_LOCK = threading.Lock()


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory and publish its contents to ``folder`` if the block succeeds.

    If the block raises, the staging directory is deleted and ``folder`` is left unchanged.
    """
    staging_dir = files.make_folder(
        spark, files.join(folder, f"_draft-{uuid.uuid4().hex}")
    )
    try:
        yield staging_dir
    except BaseException:
        files.remove(spark, staging_dir)
        raise
    ready_dir = files.join(folder, READY)
    with _PUBLISH_LOCK:
        _finish_pending_publish(spark, folder)
        files.rename(spark, staging_dir, ready_dir)
        _swap_ready_tables(spark, folder)
        if files.list_names(spark, ready_dir):
            _archive_replaced_version(spark, folder)
        else:
            files.remove(spark, ready_dir)


def list_replaced_versions(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the table names in each replaced version, oldest version first.

    Each version is named after the UTC timestamp of the write that replaced it.
    """
    versions = files.list_names(spark, files.join(folder, REPLACED))
    tables_by_version = {
        version: files.list_names(spark, version_folder(folder, version))
        for version in versions
    }
    return {
        version: table_names
        for version, table_names in tables_by_version.items()
        if table_names
    }


def find_version(
    spark: SparkSession, folder: str, version: str | None = None
) -> tuple[str, list[str]]:
    """Return the path and table names of a replaced version, defaulting to the latest.

    Raises :class:`FileNotFoundError` if the version does not exist.
    """
    versions = list_replaced_versions(spark, folder)
    version = max(versions, default="") if version is None else version
    if version not in versions:
        raise FileNotFoundError(f"{folder} has no replaced version {version}".strip())
    return version_folder(folder, version), versions[version]


def version_folder(folder: str, version: str) -> str:
    """Return the directory of a replaced version, which can be read as a bundle."""
    return files.join(folder, REPLACED, version, _PREVIOUS_DIR)


def restore_version(
    spark: SparkSession, folder: str, version: str | None = None
) -> list[str]:
    """Restore a version from :func:`list_replaced_versions` (the latest by default) and return its table names.

    The restore is atomic, like any other write, and copies no data. The tables it replaces become the latest
    replaced version, so a second restore undoes the first. Tables not in the version are left unchanged. Raises
    :class:`FileNotFoundError` if the version does not exist.
    """
    with _PUBLISH_LOCK:
        _finish_pending_publish(spark, folder)
        version_dir, table_names = find_version(spark, folder, version)
        files.rename(spark, version_dir, files.join(folder, READY))
        _finish_pending_publish(spark, folder)
    return table_names


def _finish_pending_publish(spark: SparkSession, folder: str) -> None:
    """Move any tables pending in ``_ready`` to their final paths and archive the tables they replace."""
    if files.exists(spark, files.join(folder, READY)):
        _swap_ready_tables(spark, folder)
        _archive_replaced_version(spark, folder)


def _swap_ready_tables(spark: SparkSession, folder: str) -> None:
    """Swap each entry in ``_ready`` with the one it replaces. Safe to resume after a failure at any step."""
    ready_dir = files.join(folder, READY)
    for name in files.list_names(spark, ready_dir):
        if name != _PREVIOUS_DIR:
            if files.exists(spark, target_path := files.join(folder, name)):
                files.rename(
                    spark, target_path, files.join(ready_dir, _PREVIOUS_DIR, name)
                )
            files.rename(spark, files.join(ready_dir, name), target_path)


def _archive_replaced_version(spark: SparkSession, folder: str) -> None:
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    files.rename(
        spark, files.join(folder, READY), files.join(folder, REPLACED, version)
    )
