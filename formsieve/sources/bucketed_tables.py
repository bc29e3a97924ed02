"""Parquet tables bucketed by a key, so that Spark can avoid shuffling on that key again.

Spark only supports bucketing through its catalog. The bucket spec is therefore saved in a sidecar file, and the
table is registered only while it is being written or opened. Later sessions can read it without a metastore.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formsieve.functions.columns import SchemaError, quoted
from formsieve.sources import files
from formsieve.sources.scratch import parquet_writer

_BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` to the new folder ``path``. Repartition by ``key`` first, or every task writes to every bucket."""
    spark = df.sparkSession
    writer = parquet_writer(df).bucketBy(num_buckets, key).sortBy(key)
    with _temp_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", path=files.qualify_path(spark, path))
    metadata = {"key": key, "buckets": num_buckets, "schema": df.schema.jsonValue()}
    files.write_note(
        spark, files.join(path, _BUCKET_METADATA_FILE), json.dumps(metadata)
    )


def read_bucketed(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Read a table written by :func:`write_bucketed` and return it with its bucket count."""
    if not files.exists(spark, files.join(path, _BUCKET_METADATA_FILE)):
        raise SchemaError(f"{path} holds no bucketed table")
    metadata = json.loads(
        files.read_metadata_file(spark, files.join(path, _BUCKET_METADATA_FILE))
    )
    schema_ddl = StructType.fromJson(metadata["schema"]).toNullable().toDDL()
    key = quoted(metadata["key"])
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(metadata['buckets'])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name), metadata["buckets"]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table, leaving its data files in place."""
    name = f"formsieve_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
