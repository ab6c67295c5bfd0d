"""Direct file I/O from Spark tasks, on any file system that PyArrow supports (local, HDFS, S3, GCS)."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from eventweir.storage import Folder

_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the output folder. Raise if it is not empty, so existing files are never overwritten."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder


def open_file(uri: str) -> io.BufferedReader:
    fs, path = FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task leaves at most a hidden temporary file, and its retry writes to the same final name.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, f"{folder}/{name}")
