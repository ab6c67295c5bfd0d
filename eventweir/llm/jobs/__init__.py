"""Jobs over text corpora, which read from and write to paths. ``python -m eventweir.llm`` offers each as a command.

A source is Parquet with ``doc_id`` and ``text``, or the output of another job that has them. Tables and models are
written as new versions of their folders, so a job that fails leaves the last good one in place.
"""
