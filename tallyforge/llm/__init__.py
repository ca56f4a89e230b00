"""Operators that turn a raw text corpus into training data for language models.

All operators take and return DataFrames and follow these conventions:

- A word is a sequence of characters other than ASCII whitespace. Text offsets are zero-based and
  measured in code points, and span ends are exclusive.
- Null text is treated as empty, and text is never truncated.
- IDs are integers.
- An output column overwrites any input column of the same name. Unrelated input columns
  never affect the result, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
