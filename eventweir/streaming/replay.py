"""Replay historical data through a streaming job for backfills or testing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from eventweir.session import parallelism
from eventweir.sinks.files import with_byte_order_marks
from eventweir.sources.feeds import Feed
from eventweir.sources.landing import close_feed
from eventweir.storage import Folder, OwnedFolder, get_shared_folder
from eventweir.streaming.run import StreamRun

MIN_BATCHES_SETTING = "spark.eventweir.replayBatches"
MIN_BATCHES = 2
MIN_FILE_BYTES = 256 << 10
BATCH_BYTES_PER_CORE = 64 << 20
# Late-data repairs may scan the full history, so a replay runs only about this many, regardless of its length.
MAX_REPAIRS = 8


@dataclass(frozen=True)
class _ReplayRun(StreamRun):
    """A run that drains its landing folders each time ``landings`` adds new files to them."""

    landings: Iterator[bool] = field(default_factory=lambda: iter(()))

    def _has_more(self) -> bool:
        return next(self.landings, False)


class Replay:
    """Replays stored feeds into landing folders (``sources``) and provides a ``run`` and an ``output`` for a job.

    Rows matching ``where`` are range-partitioned by ``order`` into the same number of parts for each feed. A part
    lands only after the job has processed the previous one, so the job cannot read ahead and nothing depends on file
    modification times. The last part closes the feed. A feed without ``seq`` lands as text files. Exiting the
    ``with`` block deletes the landed copies and the checkpoint but keeps the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *feeds: Feed,
        where: Column | str = "true",
        order: Sequence[Column | str] = ("seq",),
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._feeds = feeds
        self._where = where
        self._order = order
        max_feed_bytes = max(map(self._size, feeds))
        min_batches = int(spark.conf.get(MIN_BATCHES_SETTING, str(MIN_BATCHES)))
        self._batches = max(
            min_batches,
            math.ceil(max_feed_bytes / (parallelism(spark) * BATCH_BYTES_PER_CORE)),
        )
        self._root = get_shared_folder(spark).new_child("replay")
        self._scratch = self._root.new_child("scratch")
        repair_every = math.ceil(self._batches / MAX_REPAIRS)
        self.run = _ReplayRun(
            self.scratch("checkpoint"), repair_every=repair_every, landings=self._land()
        )
        self.sources = [self._scratch.new_child(feed.name).path for feed in feeds]
        self.source = self.sources[0]
        self.output = self.folder("output")

    def __enter__(self) -> Replay:
        next(self.run.landings)
        return self

    def __exit__(self, *error: object) -> None:
        self._scratch.remove()

    def parts(self) -> Iterator[bool]:
        """Yield once per landed part. Intended for chained jobs that execute in turn, each with its own run."""
        yield True
        yield from self.run.landings

    def folder(self, name: str) -> str:
        """Return a path for an additional output."""
        return self._root.child(name).path

    def scratch(self, name: str) -> str:
        """Return a temporary path that is deleted when the replay exits."""
        return self._scratch.child(name).path

    def _size(self, feed: Feed) -> int:
        return Folder(self._spark, feed.path_in(self._data_dir)).size()

    def _land(self) -> Iterator[bool]:
        """Move one part of each feed to its landing folder per iteration."""
        staging_folders = [self._cut(feed) for feed in self._feeds]
        for part_id in range(self._batches):
            for feed, staging, source in zip(
                self._feeds, staging_folders, self.sources
            ):
                if (part_folder := staging.own_child(f"part={part_id}")).exists():
                    part_folder.commit_as(
                        Folder(self._spark, f"{source}/{part_id:08d}")
                    )
                if part_id == self._batches - 1 and feed.is_numbered:
                    close_feed(self._spark, feed, source)
            yield True

    def _cut(self, feed: Feed) -> OwnedFolder:
        df = feed.stored_in(self._spark, self._data_dir).where(self._where)
        staging = self._scratch.new_child("parts")
        files_per_part = min(
            max(self._size(feed) // MIN_FILE_BYTES // self._batches, 1),
            parallelism(self._spark),
        )
        num_files = self._batches * files_per_part
        part_id = expr(f"spark_partition_id() DIV {files_per_part}")
        if feed.is_numbered:
            writer = (
                df.repartitionByRange(num_files, *self._order)
                .withColumn("part", part_id)
                .write.format("parquet")
            )
        else:
            lines = (
                df.repartition(num_files)
                .withColumn("part", part_id)
                .sortWithinPartitions("part")
            )
            writer = with_byte_order_marks(lines).write.format("text")
        writer.partitionBy("part").save(
            staging.path, mode="append", maxRecordsPerFile=0
        )
        if not feed.is_numbered and not staging.names():
            # Text feeds have no close marker, so write an empty file to trigger the job.
            df.write.text(staging.child("part=0").path)
        return staging
