"""Operators that turn a table of documents into training data for language models.

A *document table* has an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null or not unique;
- empty input produces an empty result with the usual schema;
- extra columns are ignored or passed through unchanged, regardless of their names.
"""
