"""Executor-side file operations that distribute the listing and writing of exports across the cluster."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs, parquet


def write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``file_bytes`` to its ``path`` under ``folder_uri`` and yield the remaining columns.

    Each file is written atomically, and task retries are idempotent.
    """
    file_system, folder = _get_arrow_fs_and_path(folder_uri)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
            subfolder = posixpath.join(folder, posixpath.dirname(path))
            file_system.create_dir(subfolder)
            temp_path = posixpath.join(subfolder, f".{uuid.uuid4().hex}.draft")
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_py() or b"")
            file_system.move(temp_path, posixpath.join(folder, path))
        yield batch.drop_columns("file_bytes")


def find_empty(
    batches: Iterator[pa.RecordBatch], folder_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory ``path`` (marked by a trailing slash) into the zero-byte files it contains.

    If ``recursive`` is False, also include its subdirectories. Other paths pass through unchanged.
    """
    file_system, folder = _get_arrow_fs_and_path(folder_uri)
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        matches = [path]
        if path.endswith("/"):
            entries = file_system.get_file_info(
                fs.FileSelector(folder + path[:-1], recursive=recursive)
            )
            matches = [
                entry.path for entry in entries if entry.is_file and entry.size == 0
            ]
            matches += [
                entry.path + "/"
                for entry in entries
                if entry.type == fs.FileType.Directory and not recursive
            ]
            matches = [entry.removeprefix(folder) for entry in matches]
        yield pa.record_batch({"path": pa.array(matches, pa.string())})


def describe_parquet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a JSON ``columns`` field with the column names and types from the Parquet footer at each ``path``."""

    def read_schema_json(uri: str) -> str:
        folder_uri, name = posixpath.split(uri)
        file_system, folder = _get_arrow_fs_and_path(folder_uri)
        schema = parquet.read_schema(
            posixpath.join(folder, name), filesystem=file_system
        )
        return json.dumps([(field.name, str(field.type)) for field in schema])

    for batch in batches:
        yield batch.append_column(
            "columns",
            pa.array(map(read_schema_json, batch["path"].to_pylist()), pa.string()),
        )


def _get_arrow_fs_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
