"""Operators that prepare a text corpus for training language models.

All take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and share these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ID is treated like any other ID. Operators that report on documents return one row per
  input row, so duplicate rows produce duplicate results unless documented otherwise.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of their names, and filters pass them through unchanged.
"""
