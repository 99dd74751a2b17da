"""Operators that turn a corpus of documents into training data for language models.

Each top-level module implements one Spark job on DataFrames with ``doc_id`` and ``text`` columns. ``kernels`` contains
the array algorithms that run inside tasks, and ``support`` contains shared utilities.

Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Columns that the operator doesn't reference are ignored, regardless of their names.
- Each row is a separate document, even if its ``doc_id`` is null or duplicated. Null IDs sort last.
- Empty input produces an empty result.
"""
