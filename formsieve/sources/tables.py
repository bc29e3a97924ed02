"""Read and write Parquet tables and bundles (named tables stored together, one per subdirectory).

A table's schema is merged across all of its files (:mod:`formsieve.sources.editions`). Tables written together
replace their previous versions atomically (:mod:`formsieve.sources.publishing`).
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formsieve.functions.columns import SchemaError, require_columns
from formsieve.sources import files
from formsieve.sources.editions import read_parquet
from formsieve.sources.publishing import READY, staged
from formsieve.sources.scratch import parquet_writer
from formsieve.spec import FormSpec

Bundle = dict[str, DataFrame]
Result = TypeVar("Result")

_CONCURRENT_ACTIONS = 8


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table stored in ``folder`` as ``<name>.parquet`` or ``<name>``, or None if not found."""
    candidate_paths = (
        files.join(folder, entry)
        for entry in (f"{READY}/{name}", f"{name}.parquet", name)
    )
    return next((path for path in candidate_paths if files.exists(spark, path)), None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from a bundle."""
    return read_bundle(spark, folder, [name])[name]


def read_bundle(spark: SparkSession, folder: str, table_names: Iterable[str]) -> Bundle:
    """Read the given tables from a bundle. Raises :class:`SchemaError` listing any missing tables."""
    paths = {name: find_table(spark, folder, name) for name in table_names}
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise SchemaError(f"{folder} lacks the table(s) {', '.join(missing)}")
    return run_concurrently(
        spark,
        {name: partial(read_parquet, spark, path) for name, path in paths.items()},
    )


def read_sheets(
    spark: SparkSession,
    folder: str,
    spec: FormSpec,
    sheet_names: Iterable[str] | None = None,
) -> Bundle:
    """Read form sheets and check for required key and ID columns. Defaults to the submissions and room sheets."""
    tables = read_bundle(
        spark, folder, spec.linked_sheets if sheet_names is None else sheet_names
    )
    for name, df in tables.items():
        require_columns(df.columns, spec.needed_columns(name), name)
    return tables


def read_submissions(spark: SparkSession, folder: str, spec: FormSpec) -> DataFrame:
    """Read a form's submissions and check for required key and ID columns."""
    return read_sheets(spark, folder, spec, [spec.sheet])[spec.sheet]


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the working directory ``path`` and read it back. The directory must have no other readers."""
    parquet_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class DraftBundle:
    """Tables staged in ``path`` to be published atomically to ``folder``."""

    spark: SparkSession
    folder: str
    path: str
    schemas: dict[str, StructType] = field(default_factory=dict)

    def write(self, tables: Mapping[str, DataFrame]) -> Bundle:
        """Stage ``tables`` and return the staged DataFrames, which are readable until the bundle is published."""
        for name in tables:
            if not name or name.startswith((".", "_")) or "/" in name:
                raise ValueError(f"{name!r} cannot be the name of a table")
        self.schemas.update({name: df.schema for name, df in tables.items()})
        write_actions = {
            name: partial(store, df, files.join(self.path, name))
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_actions)

    def published(self) -> Bundle:
        """Read the published tables from their final paths."""
        paths = {name: files.join(self.folder, name) for name in self.schemas}
        return {
            name: self.spark.read.schema(self.schemas[name]).parquet(path)
            for name, path in paths.items()
        }


@contextmanager
def draft_bundle(spark: SparkSession, folder: str) -> Iterator[DraftBundle]:
    """Yield a staged bundle for multi-step writes, and publish it if the block succeeds."""
    with staged(spark, folder) as staging_dir:
        yield DraftBundle(spark, folder, staging_dir)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a single table using :func:`write_bundle`."""
    return write_bundle({name: df}, folder)[name]


def write_bundle(tables: Mapping[str, DataFrame], folder: str) -> Bundle:
    """Write each table under its name and read it back. If any write fails, all previous versions remain in place."""
    if not tables:
        return {}
    with draft_bundle(
        next(iter(tables.values())).sparkSession, folder
    ) as staged_bundle:
        staged_bundle.write(tables)
    return staged_bundle.published()


def extend_bundle(
    existing_tables: Mapping[str, DataFrame],
    new_tables: Mapping[str, DataFrame],
    folder: str,
) -> Bundle:
    """Write a new bundle containing the unchanged ``existing_tables`` plus ``new_tables``."""
    duplicate_names = sorted(set(existing_tables) & set(new_tables))
    if duplicate_names:
        raise SchemaError(
            f"the bundle already has the table(s) {', '.join(duplicate_names)}"
        )
    return write_bundle({**existing_tables, **new_tables}, folder)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
