"""Batch and streaming readers for input feeds."""
