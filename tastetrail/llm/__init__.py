"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column; some operators also read
``lang`` and ``source``. These rules apply to every operator, and each documents any additions:

- Operators read only their documented columns, so other columns may have any name. Operators
  that filter rows return them with all columns unchanged.
- Texts are never truncated, regardless of length. Null text is treated as an empty string.
- A null ``doc_id`` is passed through like any other value.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
