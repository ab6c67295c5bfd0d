"""Predefined queries over a directory of stored feeds. Each is a function ``(spark, data_dir) -> DataFrame``.

A ``stream_*`` query replays the stored feed through a streaming job and returns the job's output. Queries that
write data do so in a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent, over
views named after the feeds. It is the reference implementation that the tests compare against, and is not
designed to scale.
"""
