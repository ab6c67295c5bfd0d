"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty. Rows with a null ID cannot be referenced and are dropped.
- Rows with duplicate IDs are each processed, and none takes precedence over another.
- Other columns are ignored regardless of their names, and empty input produces an empty result.
- The input may be scanned more than once, so it should be a stored table or be cheap to recompute from one.
"""
