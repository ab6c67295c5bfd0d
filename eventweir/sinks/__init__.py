"""Sinks for Parquet tables, files and external stores."""
