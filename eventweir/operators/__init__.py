"""Transformations on event DataFrames. Inputs must have ``seq`` and ``ts`` columns unless stated otherwise."""
