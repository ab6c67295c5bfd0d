"""Folder utilities for the cluster's shared file system.

Only an ``OwnedFolder`` can be moved or deleted, and the only way to get one is to create it. Paths supplied by
callers or configuration are plain ``Folder`` objects, so the library cannot delete them.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any file system that Spark can access. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that accesses the folder without Spark."""
        return self._files.makeQualified(self._handle).toUri().toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def new_child(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        subfolder = OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(subfolder._handle)
        return subfolder

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark's readers ignore."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._handle).getLength()

    def write_bytes(self, name: str, data: bytes) -> None:
        """Write ``data`` to a new file. Intended for a few megabytes at most."""
        with closing(
            self._files.create(self._handle.suffix(f"/{name}"), False)
        ) as file:
            file.write(data)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._handle.suffix(f"/{name}"))) as file:
            return file.readAllBytes()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))


class OwnedFolder(Folder):
    """A folder that this process created with ``Folder.new_child``."""

    def own_child(self, name: str) -> OwnedFolder:
        """Return a subfolder written under this folder as an ``OwnedFolder``."""
        return OwnedFolder(self.spark, f"{self.path}/{name}")

    def commit_as(self, target: Folder) -> OwnedFolder | None:
        """Commit this folder by atomically renaming it to ``target``.

        If an earlier attempt already committed ``target``, leave it unchanged, delete this folder and
        return None.
        """
        if target.exists():
            self.remove()
            return None
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")
        return OwnedFolder(self.spark, target.path)

    def remove(self) -> None:
        self._files.delete(self._handle, True)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder for intermediate data that the cluster names in ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder; a cluster must have it.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="eventweir-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder and return its path."""
    return get_shared_folder(spark).new_child(prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, where it survives executor loss, and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that the optimizer gets accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative self-joins, the number of digits in that estimate
    grows exponentially until query planning stalls.
    """
    return _write_and_read_back(df, create_work_folder(df.sparkSession, "step"))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_table``, but delete the table when the ``with`` block exits."""
    folder = get_shared_folder(df.sparkSession).new_child("step")
    try:
        yield _write_and_read_back(df, folder.path)
    finally:
        folder.remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
