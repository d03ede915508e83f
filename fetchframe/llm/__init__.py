"""Operators that turn a fetched corpus into training data for language models.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- It returns one row per input row, preserving the input columns and adding its own. An output
  column replaces an input column of the same name; no other name collisions are possible.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Ids may be null or duplicated. Rows with the same id and text get the same results.
- Empty input produces an empty DataFrame with the usual output schema.
- A word is a contiguous sequence of characters other than ASCII whitespace.
"""
