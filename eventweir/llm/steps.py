"""Materialize intermediate results as Parquet tables in the shared folder so they survive executor loss."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventweir.session import with_settings
from eventweir.storage import OwnedFolder, get_shared_folder

# Keep Arrow batches small: each task holds several copies of a batch, off-heap and in its Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(6 << 20)
_SETTINGS = {
    # Shuffle files are not needed once a step's table is written. Spark would keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_SETTING: _BATCH_BYTES,
}
# A single value can be several megabytes, so check sizes after every row and keep row groups small.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class MaterializedStep:
    """A materialized intermediate table. As a context manager, returns ``rows`` and deletes the table on exit."""

    rows: DataFrame
    folder: OwnedFolder

    @classmethod
    def of(cls, *dfs: DataFrame) -> MaterializedStep:
        """Append the DataFrames to one table sequentially, so only one has shuffle files on disk at a time."""
        spark = dfs[0].sparkSession
        folder = get_shared_folder(spark).new_child("step")
        with with_settings(spark, _SETTINGS):
            for df in dfs:
                df.write.mode("append").options(**_TABLE_OPTIONS).parquet(folder.path)
        return cls(spark.read.schema(dfs[0].schema).parquet(folder.path), folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *error: object) -> None:
        self.folder.remove()


def prefer_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to the one used by materialized steps, unless already configured.

    This covers lazy results that the caller evaluates later, outside any step. Batch size does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
