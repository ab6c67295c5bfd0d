"""Parquet tables with atomic, idempotent commits.

Each commit is written to a hidden staging folder and then renamed, so a failed job exposes no partial output
and repeating a commit has no effect. A table supports only one writer at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from eventweir.storage import Folder, OwnedFolder

BATCH = "batch"
# The change type column of a changelog table, followed by its possible values.
REVISION = "revision"
RESULT = "result"
RETRACTION = "retraction"
CORRECTION = "correction"
# Output of at least this size is guaranteed to contain rows.
_NON_EMPTY_THRESHOLD_BYTES = 1 << 13
_COMPACTION_THRESHOLD = 8
_STAGING_DIR = "_staging"
_METADATA_FILE = "_notes.json"
_PART = "part"


def append_batch(
    df: DataFrame,
    folder: str,
    batch: int | str,
    file_format: str = "parquet",
    **options: Any,
) -> None:
    """Append ``df`` to a table as the partition ``batch``, unless that partition already exists.

    Empty batches are skipped, except on a new table, where they establish the schema.
    """
    table = Folder(df.sparkSession, folder)
    # Write replayed micro-batches too: Spark only commits streaming state when the rows are consumed.
    staging = table.new_child(_STAGING_DIR)
    df.write.save(staging.path, file_format, "append", **options)
    needs_empty_check = staging.size() < _NON_EMPTY_THRESHOLD_BYTES and table.names()
    if (
        needs_empty_check
        and df.sparkSession.read.load(
            _list_file_paths(staging), file_format, df.schema
        ).isEmpty()
    ):
        staging.remove()
    else:
        staging.commit_as(table.child(f"{BATCH}={quote(str(batch), safe='')}"))


def append_new_rows(df: DataFrame, folder: str) -> None:
    """Append the rows of ``df`` whose ``seq`` is not already in the table."""
    if Folder(df.sparkSession, folder).names():
        min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
        existing_df = read_table(df.sparkSession, folder).where(
            col("seq").between(min_seq, max_seq)
        )
        df = df.join(existing_df, "seq", "left_anti")
        if df.isEmpty():
            return
    append_batch(df, folder, f"added-{uuid.uuid4().hex}")


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows appended to a table."""
    return spark.read.parquet(folder).drop(BATCH)


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Read a table of appended updates and return each key's row from its latest batch."""
    updates_df = spark.read.parquet(folder)
    row_struct = struct(*updates_df.drop(BATCH).columns)
    return (
        updates_df.groupBy(*keys)
        .agg(max_by(row_struct, BATCH).alias("row"))
        .select("row.*")
    )


def read_revised(spark: SparkSession, folder: str) -> DataFrame:
    """Read a changelog table and return its results with retractions and corrections applied."""
    changelog_df = read_table(spark, folder)
    is_retraction = col(REVISION) == RETRACTION
    return (
        changelog_df.where(~is_retraction)
        .drop(REVISION)
        .exceptAll(changelog_df.where(is_retraction).drop(REVISION))
    )


def _list_file_paths(folder: Folder) -> list[str]:
    return [folder.child(name).path for name in folder.names()]


class VersionedTable:
    """A table of versioned snapshots. Readers see the previous version until the new one is committed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder)
        self._written: dict[int, OwnedFolder] = {}

    def latest(self, before_version: float = math.inf) -> int:
        """Return the latest version number, optionally below ``before_version``, or -1 if there is none."""
        versions = (
            int(name[1:])
            for name in self._folder.names()
            if re.fullmatch(r"v\d+", name)
        )
        return max(
            (version for version in versions if version < before_version), default=-1
        )

    def path(self, version: int) -> str:
        return self._version(version).path

    def current(self) -> Folder:
        """Return the folder of the current version."""
        return self._version(self._existing(self.latest()))

    def notes(self, version: int) -> dict[str, Any]:
        """Return a version's metadata, including its ``schema``."""
        return self._version(version).read_json(_METADATA_FILE)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = self._existing(self.latest() if version is None else version)
        return self._folder.spark.read.schema(self.notes(version)["schema"]).parquet(
            self.path(version)
        )

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit ``df`` as ``version`` (the next one by default), unless that version already exists."""

        def write_snapshot(staging: Folder) -> None:
            df.write.mode("append").partitionBy(*partition_by).parquet(staging.path)
            staging.write_json(
                _METADATA_FILE, {**(notes or {}), "schema": df.schema.toDDL()}
            )

        self.commit(write_snapshot, version)

    def commit(
        self, write_fn: Callable[[Folder], None], version: int | None = None
    ) -> str:
        """Call ``write_fn`` on an empty staging folder, commit it as a version and return the version's path."""
        version = self.latest() + 1 if version is None else version
        staging = self._folder.new_child(_STAGING_DIR)
        write_fn(staging)
        if committed := staging.commit_as(self._version(version)):
            self._written[version] = committed
        return self.path(version)

    def discard(self, version: int) -> None:
        """Delete an old version if this instance wrote it. Versions from earlier runs are retained."""
        if version in self._written:
            self._written.pop(version).remove()

    def _existing(self, version: int) -> int:
        if version < 0:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return version

    def _version(self, version: int) -> Folder:
        return self._folder.child(f"v{version:08d}")


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Commit ``df`` as the current version of a ``VersionedTable`` and read it back."""
    table = VersionedTable(df.sparkSession, folder)
    table.replace(df)
    return table.read()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a ``VersionedTable``, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.latest() >= 0 else spark.read.parquet(path)


class LayeredTable:
    """A log-structured table that appends changes as layers to avoid rewriting unchanged rows.

    ``combine`` merges the rows of several layers into their net result. Once the layer count reaches a threshold,
    size-tiered compaction merges the newest layers of similar size into the next commit. This keeps both the
    number of rewrites per row and the number of layers per read logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark, self._combine = spark, combine
        self._versions = VersionedTable(spark, folder)
        self._folded: list[list[int]] = []

    def notes(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        version = self._versions.latest()
        return self._versions.notes(version) if version >= 0 else {}

    def layers(self, before_version: float = math.inf) -> DataFrame | None:
        """Return the unmerged rows of the layers active just before ``before_version``, or None if there were none."""
        layers = self._layers(before_version)
        return self._read(layers) if layers else None

    def add(
        self,
        df: DataFrame,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit ``df`` as a layer at ``version`` (the next one by default), unless the table has reached it."""
        version = self._versions.latest() + 1 if version is None else version
        if version <= self._versions.latest():
            return
        retained, to_compact = self._layers(version), []
        if len(retained) >= _COMPACTION_THRESHOLD:
            sizes = {
                layer: Folder(self._spark, self._versions.path(layer)).size()
                for layer in retained
            }
            while retained and (
                not to_compact
                or sizes[retained[-1]] <= 2 * sum(map(sizes.get, to_compact))
            ):
                to_compact.append(retained.pop())
            if len(to_compact) > 1:
                df = self._combine(self._read(to_compact).unionByName(df))
            else:
                retained.append(to_compact.pop())
        self._versions.replace(
            df, version, {**(notes or {}), "layers": [*retained, version]}
        )
        # Defer deletion: the last few commits may be replayed and would need the layers they compacted.
        self._folded.append(to_compact)
        for layer in self._folded.pop(0) if len(self._folded) > 2 else ():
            self._versions.discard(layer)

    def _layers(self, before_version: float) -> list[int]:
        version = self._versions.latest(before_version)
        return self._versions.notes(version)["layers"] if version >= 0 else []

    def _read(self, layers: Sequence[int]) -> DataFrame:
        schema = self._versions.notes(max(layers))["schema"]
        return self._spark.read.schema(schema).parquet(
            *map(self._versions.path, layers)
        )


class MergedTable:
    """An aggregate table with one row per key, updated by upserting named loads.

    ``aggregations`` maps each value column to the aggregate function that combines existing and incoming values.
    ``part`` is a non-null integer partition expression over the keys. A load rewrites only the affected partitions;
    each version's metadata tracks where every partition is stored and which loads have been merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        aggregations: Mapping[str, Callable[[str], Column]],
        part: Column,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._merge = aggregations
        self._part = part
        self._versions = VersionedTable(spark, folder)

    def loads(self) -> list[str]:
        """Return the names of the loads merged so far."""
        return self._notes(self._versions.latest())["loads"]

    def read(self) -> DataFrame:
        return self._read_parts(self._notes(self._versions.latest())["parts"])

    def merge_load(self, load_name: str, df: DataFrame) -> None:
        """Upsert ``df``, which must have the table's columns, unless ``load_name`` has already been merged."""
        version = self._versions.latest() + 1
        previous = self._notes(version - 1)
        if load_name in previous["loads"]:
            return
        affected = self._parts_of(df)
        existing_df = self._read_parts(
            {
                partition: v
                for partition, v in previous["parts"].items()
                if partition in affected
            }
        )
        key_cols = [
            column for column in existing_df.columns if column not in self._merge
        ]
        merged_df = (
            existing_df.unionByName(df)
            .groupBy(*key_cols)
            .agg(
                *(
                    agg_fn(column).alias(column)
                    for column, agg_fn in self._merge.items()
                )
            )
            .withColumn(_PART, self._part)
        )
        metadata = {
            "loads": [*previous["loads"], load_name],
            "parts": previous["parts"] | dict.fromkeys(affected, version),
        }
        self._versions.replace(merged_df, version, metadata, partition_by=[_PART])

    def _parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df`` as they appear in folder names."""
        return {
            str(partition)
            for (partition,) in df.select(self._part).distinct().collect()
        }

    def _notes(self, version: int) -> dict[str, Any]:
        return (
            self._versions.notes(version)
            if version >= 0
            else {"loads": [], "parts": {}}
        )

    def _read_parts(self, versions: Mapping[str, int]) -> DataFrame:
        paths = [
            f"{self._versions.path(version)}/{_PART}={partition}"
            for partition, version in versions.items()
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)
