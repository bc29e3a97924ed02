"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from formsieve.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
PARQUET_CODEC = "spark.sql.parquet.compression.codec"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="formsieve-")
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return _get_application_dir(spark, f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_dir(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: str | None
) -> str:
    """Return the output directory for a job's tables.

    If ``output_dir`` is None, use a path under the checkpoint directory that is deterministic for a given
    application, job and input, so a rerun overwrites the previous output.
    """
    if output_dir is None:
        input_path_hash = hashlib.sha256(
            files.qualify_path(spark, data_dir).encode()
        ).hexdigest()[:16]
        return _get_application_dir(spark, f"{job_name}-{input_path_hash}")
    require_disjoint_dirs(spark, data_dir, output_dir)
    return str(output_dir)


def require_disjoint_dirs(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Raise if ``output_dir`` is or contains ``data_dir``, since overwriting a table could destroy the input."""
    input_uri, output_uri = (
        files.join(files.qualify_path(spark, folder), "")
        for folder in (data_dir, output_dir)
    )
    if input_uri.startswith(output_uri):
        raise ValueError(
            f"the output folder {output_dir} holds the input {data_dir}; choose another one"
        )


def resolve_state_dir(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: str | None
) -> str:
    """Return a stateful job's directory. Like :func:`resolve_output_dir`, but defaults to a new path with no state."""
    return (
        new_scratch_dir(spark, job_name)
        if output_dir is None
        else resolve_output_dir(spark, job_name, data_dir, output_dir)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for reuse, preserving its partitioning and ordering."""
    spark_context = df.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size statistics, which
    also prevents size estimates from compounding across loop iterations.
    """
    path = new_scratch_dir(df.sparkSession, "stash")
    parquet_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec, or Zstandard if unset. Spark's default compresses UUIDs poorly."""
    return df.write.option(
        "compression", df.sparkSession.conf.get(PARQUET_CODEC, None) or "zstd"
    )


def _get_application_dir(spark: SparkSession, name: str) -> str:
    return files.join(
        get_checkpoint_dir(spark), "formsieve", spark.sparkContext.applicationId, name
    )
